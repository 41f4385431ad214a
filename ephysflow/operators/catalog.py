"""Session catalog, config forms and the session registry.

The catalog has one row per recorded session folder, so its tables are small
compared with spikes or file listings; the heavy inputs (the file inventory)
are reduced to per-folder flags with map-side aggregation before any join.
Windows run per subject over those per-session rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ephysflow.functions import names
from ephysflow.functions.paths import last_component
from ephysflow.sources import docs as sdocs

# Default values and allowed values of the session config form.
PROJECTS = ("DynamicRouting", "TempletonPilotSession")
SESSION_TYPES = ("ephys", "behavior_with_sync")
DEFAULT_PROJECT = "DynamicRouting"
DEFAULT_SESSION_TYPE = "ephys"
BOOL_DEFAULTS = {
    "is_production": True,
    "is_split_recording": False,
    "is_context_naive": False,
    "is_injection_perturbation": False,
    "is_opto_perturbation": False,
    "is_deep_insertion": False,
}
LETTER_FIELDS = ("probe_letters_to_skip", "surface_recording_probe_letters_to_skip")
PROBE_LETTERS = r"^[A-F]{0,6}\z"
FORM_COLUMNS = ("folder", "project", "session_type", "ephys_day", "perturbation_day",
                *BOOL_DEFAULTS, *LETTER_FIELDS, "submitted_at")
SETTINGS_XML = r"(?s)^settings.*\.xml\z"
UPLOAD_ANY = r"^uploads/(main|legacy)/([^/]+)/upload\.[^/]*\z"


# --------------------------------------------------------------------------- forms

def with_form_defaults(forms: DataFrame) -> DataFrame:
    """Fill form nulls with defaults and upper-case the probe-letter fields."""
    cols = [F.col("folder"),
            F.coalesce(F.col("project"), F.lit(DEFAULT_PROJECT)).alias("project"),
            F.coalesce(F.col("session_type"), F.lit(DEFAULT_SESSION_TYPE)).alias("session_type"),
            F.col("ephys_day").cast("int").alias("ephys_day"),
            F.col("perturbation_day").cast("int").alias("perturbation_day")]
    cols += [F.coalesce(F.col(c), F.lit(v)).alias(c) for c, v in BOOL_DEFAULTS.items()]
    cols += [F.upper(F.coalesce(F.col(c), F.lit(""))).alias(c) for c in LETTER_FIELDS]
    cols += [F.col("submitted_at")]
    return forms.select(*cols)


def form_errors(df: DataFrame) -> Column:
    """Names of the failed fields of a defaulted form row, in form order, or null."""
    checks = [
        ("project", ~F.col("project").isin(*PROJECTS)),
        ("session_type", ~F.col("session_type").isin(*SESSION_TYPES)),
        ("ephys_day", F.coalesce(F.col("ephys_day") <= 0, F.lit(False))),
        ("perturbation_day", F.coalesce(F.col("perturbation_day") <= 0, F.lit(False))),
    ] + [(c, ~F.col(c).rlike(PROBE_LETTERS)) for c in LETTER_FIELDS]
    failed = F.array_compact(F.array(*[F.when(bad, F.lit(name)) for name, bad in checks]))
    return F.when(F.size(failed) > 0, F.array_join(failed, "; "))


def validate_configs(forms: DataFrame) -> DataFrame:
    """Every submission validated on its own: folder, time, valid flag and errors."""
    d = with_form_defaults(forms)
    errors = form_errors(d)
    return d.select("folder", "submitted_at", errors.isNull().alias("valid"), errors.alias("errors"))


def latest_forms(forms: DataFrame) -> DataFrame:
    """The latest submission per folder (folder trimmed; greatest ``submitted_at``).

    A grouped ``max_by`` aggregates partially on each task, so a folder with
    many submissions never gathers all of them in one place.
    """
    others = [c for c in FORM_COLUMNS if c != "folder"]
    latest = F.max_by(F.struct(*others), F.col("submitted_at"))
    return (forms.withColumn("folder", names.trimmed("folder")).groupBy("folder").agg(latest.alias("f"))
            .select("folder", *[F.col(f"f.{c}").alias(c) for c in others]))


def config_intake(forms: DataFrame) -> DataFrame:
    """Current config per folder: latest submission, defaulted and validated."""
    d = with_form_defaults(latest_forms(forms))
    errors = form_errors(d)
    return d.select(*FORM_COLUMNS, errors.isNull().alias("valid"), errors.alias("errors"))


def skip_letters(forms: DataFrame) -> DataFrame:
    """Probe-letter skip fields reduced to the valid letters they name (order, repeats kept)."""
    def keep(c: str) -> Column:
        return F.regexp_replace(F.upper(F.col(c)), "[^A-F]", "")
    return forms.select("folder", "submitted_at", keep(LETTER_FIELDS[0]).alias("probe_letters"),
                        keep(LETTER_FIELDS[1]).alias("surface_letters"))


def registry_entries(forms: DataFrame) -> DataFrame:
    """Each valid current config as a registry entry: non-default settings as JSON."""
    cur = config_intake(forms).where(F.col("valid"))
    fields = [F.when(F.col(c) != F.lit(v), F.col(c)).alias(c) for c, v in BOOL_DEFAULTS.items()]
    fields += [F.when(F.col(c) != "", F.col(c)).alias(c) for c in LETTER_FIELDS]
    return cur.select("folder", F.col("session_type").alias("type"), "project", "ephys_day",
                      "perturbation_day", F.to_json(F.struct(*fields)).alias("kwargs_json"))


# --------------------------------------------------------------------------- catalog

def npexp_folders(files: DataFrame, folder_filter: Column) -> DataFrame:
    """Working-store folders passing ``folder_filter``, with subject, date and ephys flag.

    ``ephys``: some entry's last path component matches ``settings*.xml``.
    """
    npexp = files.where((F.col("store") == "npexp") & folder_filter)
    ephys = last_component("rel_path").rlike(SETTINGS_XML)
    return (npexp.groupBy("folder").agg(F.max(ephys).alias("ephys"))
            .select("folder", names.session_subject("folder").alias("subject"),
                    names.session_date("folder").alias("date"), F.col("ephys")))


def catalog_sessions(files: DataFrame) -> DataFrame:
    """Working-store folders that start with a session name (real date), with subject, date and ephys flag."""
    return npexp_folders(files, names.starts_with_session("folder"))


def with_ephys_day(catalog: DataFrame) -> DataFrame:
    """1-based ephys day per subject by date then folder, as text; null when not ephys."""
    w = Window.partitionBy("subject", "ephys").orderBy("date", "folder")
    return catalog.withColumn("ephys_day", F.when(F.col("ephys"), F.row_number().over(w).cast("string")))


def session_catalog(files: DataFrame, docs: DataFrame) -> DataFrame:
    """One row per session folder: subject, date, ephys, upload record, asset id, ephys day."""
    cat = with_ephys_day(catalog_sessions(files))
    rec = sdocs.first_upload_record(docs)
    out = cat.join(rec, "folder", "left")
    return out.select("folder", "subject", "date", "ephys",
                      F.col("upload_doc").isNotNull().alias("created"), "acq_datetime",
                      names.asset_id(F.col("subject"), F.col("acq_datetime")).alias("asset_id"),
                      "ephys_day")


def catalog_listing(files: DataFrame, n: int = 20) -> DataFrame:
    """The newest ``n`` session folders by date, subject and folder, descending.

    ``orderBy().limit()`` runs as a per-partition top-k merged once, never a
    full sort of every folder.
    """
    sessions = catalog_sessions(files).select("folder", "subject", "date")
    top = sessions.orderBy(F.desc("date"), F.desc("subject"), F.desc("folder")).limit(n)
    w = Window.orderBy(F.desc("date"), F.desc("subject"), F.desc("folder"))
    return top.select(F.row_number().over(w).cast("int").alias("position"), "folder", "subject", "date")


def next_ephys_day(files: DataFrame) -> DataFrame:
    """Per subject, the ephys day the next recording gets."""
    ephys = catalog_sessions(files).where(F.col("ephys"))
    return (ephys.groupBy("subject")
            .agg(F.count(F.lit(1)).alias("n_ephys"), F.max("date").alias("last_date"))
            .withColumn("next_day", F.col("n_ephys") + 1))


def _upload_folders(docs: DataFrame, pattern: str = UPLOAD_ANY) -> DataFrame:
    return (docs.where(F.col("doc_path").rlike(pattern))
            .select(F.regexp_extract("doc_path", pattern, 2).alias("folder")).distinct())


def select_sessions(files: DataFrame, docs: DataFrame, ephys_only: bool = True,
                    unstarted_only: bool = True, like: str = "") -> DataFrame:
    """Pilot sessions for the upload form, test mouse removed, optional filters."""
    cat = npexp_folders(files, F.col("folder").rlike(names.PILOT_WHOLE))
    cat = cat.where(F.col("subject") != names.TEST_MOUSE)
    if ephys_only:
        cat = cat.where(F.col("ephys"))
    if unstarted_only:
        cat = cat.join(_upload_folders(docs, sdocs.UPLOAD_RECORD), "folder", "left_anti")
    if like:
        cat = cat.where(F.col("folder").contains(like))
    return cat.select("folder")


def sessions_with_units(units: DataFrame, docs: DataFrame) -> DataFrame:
    """Sessions with an upload record and sorted units, with their unit count."""
    counts = units.groupBy("session_id").agg(F.count(F.lit(1)).alias("n_units"))
    recs = _upload_folders(docs, sdocs.UPLOAD_RECORD).withColumnRenamed("folder", "session_id")
    return counts.join(recs, "session_id", "left_semi")


def eligible_sessions(files: DataFrame, forms: DataFrame, skip=("366122",)) -> DataFrame:
    """Whole-name sessions without problem substrings and not split recordings."""
    sessions = (files.where((F.col("store") == "npexp") & names.is_session_name("folder"))
                .select("folder").distinct())
    for s in skip:
        sessions = sessions.where(~F.col("folder").contains(s))
    split = (latest_forms(forms).where(F.coalesce(F.col("is_split_recording"), F.lit(False)))
             .select("folder"))
    return sessions.join(split, "folder", "left_anti")


def day_conflicts(forms: DataFrame) -> DataFrame:
    """Ephys day numbers a subject reuses on a date after the first date that used them."""
    cur = (latest_forms(forms)
           .where(names.starts_with_session("folder") & F.col("ephys_day").isNotNull())
           .select("folder", names.session_subject("folder").alias("subject"),
                   F.col("ephys_day").cast("int").alias("ephys_day"),
                   names.session_date("folder").alias("date")))
    first = cur.groupBy("subject", "ephys_day").agg(F.min("date").alias("first_date"))
    return (cur.join(first, ["subject", "ephys_day"]).where(F.col("date") > F.col("first_date"))
            .select("folder", "subject", "ephys_day", "date", "first_date"))


def session_readiness(files: DataFrame, forms: DataFrame, docs: DataFrame) -> DataFrame:
    """Per session, the reasons it is not ready to upload (empty when ready)."""
    from ephysflow.operators.storage import folder_completeness

    cat = npexp_folders(files, names.is_session_name("folder"))
    complete = folder_completeness(files).select("folder", "complete")
    cfg = config_intake(forms).select("folder", "valid", "is_split_recording")
    up = _upload_folders(docs).withColumn("uploaded", F.lit(True))
    j = cat.join(complete, "folder", "left").join(cfg, "folder", "left").join(up, "folder", "left")
    reasons = F.array_compact(F.array(
        F.when(~F.col("ephys"), F.lit("not_ephys")),
        F.when(~F.coalesce(F.col("complete"), F.lit(True)), F.lit("incomplete")),
        F.when(~F.coalesce(F.col("valid"), F.lit(False)), F.lit("no_valid_config")),
        F.when(F.coalesce(F.col("is_split_recording"), F.lit(False)), F.lit("split")),
        F.when(F.col("uploaded").isNotNull(), F.lit("uploaded"))))
    return j.select("folder", reasons.alias("reasons"), (F.size(reasons) == 0).alias("ready"))


def resolve_configs(files: DataFrame, docs: DataFrame) -> DataFrame:
    """Each catalog session's config: catalog defaults overlaid by every key its saved document sets."""
    cat = with_ephys_day(catalog_sessions(files)).where(~F.col("folder").contains("surface_channel"))
    saved = sdocs.read_session_configs(docs)
    j = cat.join(saved.withColumnRenamed("project", "s_project")
                 .withColumnRenamed("session_type", "s_session_type")
                 .withColumnRenamed("ephys_day", "s_ephys_day")
                 .withColumnRenamed("is_production", "s_is_production")
                 .withColumnRenamed("probe_letters_to_skip", "s_letters"), "folder", "left")

    def overlay(key: str, saved_col: str, default: Column) -> Column:
        present = F.coalesce(F.array_contains(F.col("keys"), key), F.lit(False))
        return F.when(present, F.col(saved_col)).otherwise(default)

    return j.select(
        "folder",
        overlay("project", "s_project", F.lit(DEFAULT_PROJECT)).alias("project"),
        overlay("session_type", "s_session_type",
                F.when(F.col("ephys"), F.lit("ephys")).otherwise(F.lit("behavior_with_sync"))).alias("session_type"),
        overlay("ephys_day", "s_ephys_day", F.col("ephys_day").cast("int")).alias("ephys_day"),
        overlay("is_production", "s_is_production", F.lit(True)).alias("is_production"),
        overlay("probe_letters_to_skip", "s_letters", F.lit("")).alias("probe_letters_to_skip"))


def session_registration(forms: DataFrame, docs: DataFrame) -> DataFrame:
    """A batch of new configs against the registry: tracked folders and batch acceptance.

    The batch verdict is one boolean; it is computed as a one-row aggregate and
    joined back on a constant key (a broadcast of a single row).
    """
    batch = (latest_forms(forms).where(F.col("project").isin(*PROJECTS)).select("folder"))
    tracked = sdocs.read_registry(docs).select("folder").distinct().withColumn("tracked", F.lit(True))
    rows = batch.join(tracked, "folder", "left").select(
        "folder", F.coalesce(F.col("tracked"), F.lit(False)).alias("tracked"), F.lit(0).alias("k"))
    verdict = rows.groupBy("k").agg((~F.max("tracked")).alias("accepted"))
    return rows.join(F.broadcast(verdict), "k").select("folder", "tracked", "accepted")


# --------------------------------------------------------------------------- reconciliation

UPLOAD_REQUEST = r"^uploads/(?:main|legacy)/([^/]+)/upload\.(?:csv|json)\z"


def session_reconciliation(events: DataFrame, files: DataFrame, forms: DataFrame, docs: DataFrame,
                           mice: DataFrame, units: DataFrame) -> DataFrame:
    """Every session that any place knows, with a flag for each place that holds it.

    Names lose the white space around them; what is then no session name is left out.
    """
    places = {
        "recorded": events.select("session_id"),
        "on_working_store": files.where("store = 'npexp'").select("folder"),
        "archived": files.where("store = 'archive'").select("folder"),
        "configured": forms.select("folder"),
        "upload_requested": docs.select(F.regexp_extract("doc_path", UPLOAD_REQUEST, 1)),
        "tracked": sdocs.read_registry(docs).select("folder"),
        "in_training_record": mice.select(F.explode("behavior_sessions.session_id")),
        "has_units": units.select("session_id"),
    }
    known = [held.toDF("name").select(names.trimmed("name").alias("session_id"), F.lit(place).alias("place"))
             for place, held in places.items()]
    return (reduce(DataFrame.union, known).where(names.is_session_name("session_id"))
            .groupBy("session_id").agg(*[F.bool_or(F.col("place") == place).alias(place) for place in places]))


def ephys_session_check(mice: DataFrame, files: DataFrame) -> DataFrame:
    """Whether each ephys recording of a training record has its folder, platform file and QC output."""
    recordings = (mice.select("subject", F.explode("behavior_sessions").alias("run"))
                  .select("subject", "run.session_id", "run.stimulus_name")
                  .where(F.col("session_id").isNotNull() & F.col("stimulus_name").startswith("EPHYS_")).distinct())
    path = F.col("rel_path")
    platform_json = ~F.col("is_dir") & (path == F.concat("folder", F.lit("_platformD1.json")))
    found = (files.where("store = 'npexp'").groupBy(F.col("folder").alias("session_id"))
             .agg(F.lit(True).alias("on_store"), F.bool_or(platform_json).alias("has_platform_json"),
                  F.bool_or((path == "qc") | path.startswith("qc/")).alias("has_qc")))
    return (recordings.join(found, "session_id", "left")
            .select("subject", "session_id", "stimulus_name",
                    *[F.coalesce(flag, F.lit(False)).alias(flag) for flag in ("on_store", "has_platform_json", "has_qc")]))


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables stating what each job returns; the
# tests run both and compare.

_START_SQL = ("try_strptime(regexp_extract(folder, '^(DRpilot|[0-9]{10})_[0-9]{6}_([0-9]{8})', 2), "
              "'%Y%m%d') IS NOT NULL")
_DATE_SQL = ("CAST(try_strptime(regexp_extract(folder, '^(DRpilot|[0-9]{10})_[0-9]{6}_([0-9]{8})', 2), "
             "'%Y%m%d') AS DATE)")
_SUBJECT_SQL = "regexp_extract(folder, '^(DRpilot|[0-9]{10})_([0-9]{6})_', 2)"
_WHOLE_SQL = "regexp_full_match(folder, '(DRpilot|[0-9]{10})_[0-9]{6}_[0-9]{8}')"

# Upload documents parsed to (doc_path, folder, root, format, acq_datetime).
_UPLOAD_DOCS_SQL = r"""
ud0 AS (SELECT doc_path, body,
               regexp_extract(doc_path, '^uploads/(.*/)?([^/]+)/upload\.(csv|json)$', 2) AS folder,
               regexp_extract(doc_path, '^uploads/(.*/)?([^/]+)/upload\.(csv|json)$', 3) AS format,
               regexp_extract(doc_path, '^uploads/(main|legacy)/[^/]+/upload\.(csv|json)$', 1) AS root
        FROM share_docs WHERE regexp_full_match(doc_path, 'uploads/(.*/)?[^/]+/upload\.(csv|json)')),
ud1 AS (SELECT *, string_split_regex(body, '\r?\n') AS lines FROM ud0),
ud2 AS (SELECT *, list_transform(string_split(lines[1], ','), lambda h: lower(trim(h))) AS header,
               list_filter(lines[2:], lambda l: trim(l) <> '') AS rows FROM ud1),
ud3 AS (SELECT *, list_position(list_transform(header, lambda h: contains(h, 'acq-datetime')), true) AS idx,
               list_position(header, 'acq-date') AS d_idx, list_position(header, 'acq-time') AS t_idx FROM ud2),
ud AS (SELECT doc_path, folder, root, format,
              CASE WHEN format = 'json'
                   THEN replace(json_extract_string(try_cast(body AS JSON), '$.upload_jobs[0].acq_datetime'), 'T', '_')
                   WHEN coalesce(idx, 0) > 0
                   THEN list_filter(list_transform(rows, lambda r: string_split(r, ',')[idx]),
                                    lambda v: v IS NOT NULL AND v <> '')[1]
                   WHEN coalesce(d_idx, 0) > 0 AND coalesce(t_idx, 0) > 0
                   THEN nullif(string_split(rows[1], ',')[d_idx], '') || '_' || nullif(string_split(rows[1], ',')[t_idx], '')
              END AS acq_datetime
       FROM ud3)"""

UPLOAD_ACQ_TIMES_SQL = f"""
WITH {_UPLOAD_DOCS_SQL}
SELECT doc_path, folder, format, acq_datetime,
       'ecephys_' || nullif({_SUBJECT_SQL}, '') || '_' || replace(replace(acq_datetime, ':', '-'), ' ', '_') AS asset_id
FROM ud
"""

_CATALOG_CORE_SQL = f"""
cs AS (SELECT folder, bool_or(regexp_full_match(regexp_extract(rel_path, '[^/]*$'), 'settings.*\\.xml')) AS ephys
       FROM file_inventory WHERE store = 'npexp' AND {_START_SQL} GROUP BY folder),
cat AS (SELECT folder, {_SUBJECT_SQL} AS subject, {_DATE_SQL} AS date, ephys,
               CASE WHEN ephys THEN CAST(row_number() OVER (PARTITION BY {_SUBJECT_SQL}, ephys ORDER BY {_DATE_SQL}, folder) AS VARCHAR) END AS ephys_day
        FROM cs)"""

SESSION_CATALOG_SQL = f"""
WITH {_UPLOAD_DOCS_SQL}, {_CATALOG_CORE_SQL},
rec AS (SELECT folder, arg_min(acq_datetime, (CASE WHEN root = 'main' THEN 0 ELSE 2 END) + (CASE WHEN format = 'csv' THEN 0 ELSE 1 END)) AS acq_datetime
        FROM ud WHERE root <> '' AND regexp_full_match(doc_path, 'uploads/(main|legacy)/[^/]+/upload\\.(csv|json)') GROUP BY folder)
SELECT cat.folder, subject, date, ephys, rec.folder IS NOT NULL AS created, rec.acq_datetime,
       'ecephys_' || subject || '_' || replace(replace(rec.acq_datetime, ':', '-'), ' ', '_') AS asset_id, ephys_day
FROM cat LEFT JOIN rec USING (folder)
"""

CATALOG_LISTING_SQL = f"""
WITH {_CATALOG_CORE_SQL}
SELECT CAST(row_number() OVER (ORDER BY date DESC, subject DESC, folder DESC) AS INTEGER) AS position, folder, subject, date
FROM cat ORDER BY date DESC, subject DESC, folder DESC LIMIT 20
"""

NEXT_EPHYS_DAY_SQL = f"""
WITH {_CATALOG_CORE_SQL}
SELECT subject, count(*) AS n_ephys, max(date) AS last_date, count(*) + 1 AS next_day FROM cat WHERE ephys GROUP BY subject
"""

SELECT_SESSIONS_SQL = """
WITH cs AS (SELECT folder, bool_or(regexp_full_match(regexp_extract(rel_path, '[^/]*$'), 'settings.*\\.xml')) AS ephys
            FROM file_inventory WHERE store = 'npexp' AND regexp_full_match(folder, 'DRpilot_[0-9]{6}_[0-9]{8}')
            GROUP BY folder)
SELECT folder FROM cs
WHERE split_part(folder, '_', 2) <> '366122' AND ephys
  AND NOT EXISTS (SELECT 1 FROM share_docs d WHERE d.doc_path IN (
        'uploads/main/' || folder || '/upload.csv', 'uploads/main/' || folder || '/upload.json',
        'uploads/legacy/' || folder || '/upload.csv', 'uploads/legacy/' || folder || '/upload.json'))
"""

SESSIONS_WITH_UNITS_SQL = """
SELECT session_id, count(*) AS n_units FROM probe_units u
WHERE EXISTS (SELECT 1 FROM share_docs d WHERE d.doc_path IN (
        'uploads/main/' || u.session_id || '/upload.csv', 'uploads/main/' || u.session_id || '/upload.json',
        'uploads/legacy/' || u.session_id || '/upload.csv', 'uploads/legacy/' || u.session_id || '/upload.json'))
GROUP BY session_id
"""

_DEFAULTED_SQL = """
SELECT folder, coalesce(project, 'DynamicRouting') AS project, coalesce(session_type, 'ephys') AS session_type,
       ephys_day, perturbation_day, coalesce(is_production, true) AS is_production,
       coalesce(is_split_recording, false) AS is_split_recording, coalesce(is_context_naive, false) AS is_context_naive,
       coalesce(is_injection_perturbation, false) AS is_injection_perturbation,
       coalesce(is_opto_perturbation, false) AS is_opto_perturbation, coalesce(is_deep_insertion, false) AS is_deep_insertion,
       upper(coalesce(probe_letters_to_skip, '')) AS probe_letters_to_skip,
       upper(coalesce(surface_recording_probe_letters_to_skip, '')) AS surface_recording_probe_letters_to_skip,
       submitted_at"""

_ERRORS_SQL = """nullif(concat_ws('; ',
   CASE WHEN project NOT IN ('DynamicRouting', 'TempletonPilotSession') THEN 'project' END,
   CASE WHEN session_type NOT IN ('ephys', 'behavior_with_sync') THEN 'session_type' END,
   CASE WHEN ephys_day <= 0 THEN 'ephys_day' END,
   CASE WHEN perturbation_day <= 0 THEN 'perturbation_day' END,
   CASE WHEN NOT regexp_full_match(probe_letters_to_skip, '[A-F]{0,6}') THEN 'probe_letters_to_skip' END,
   CASE WHEN NOT regexp_full_match(surface_recording_probe_letters_to_skip, '[A-F]{0,6}')
        THEN 'surface_recording_probe_letters_to_skip' END), '')"""

VALIDATE_CONFIGS_SQL = f"""
WITH d AS ({_DEFAULTED_SQL} FROM session_forms)
SELECT folder, submitted_at, {_ERRORS_SQL} IS NULL AS valid, {_ERRORS_SQL} AS errors FROM d
"""

_LATEST_FORMS_SQL = """
lf AS (SELECT * EXCLUDE (folder), trim(folder) AS folder FROM session_forms
       QUALIFY row_number() OVER (PARTITION BY trim(folder) ORDER BY submitted_at DESC) = 1)"""

CONFIG_INTAKE_SQL = f"""
WITH {_LATEST_FORMS_SQL}, d AS ({_DEFAULTED_SQL} FROM lf)
SELECT *, {_ERRORS_SQL} IS NULL AS valid, {_ERRORS_SQL} AS errors FROM d
"""

SKIP_LETTERS_SQL = """
SELECT folder, submitted_at, regexp_replace(upper(probe_letters_to_skip), '[^A-F]', '', 'g') AS probe_letters,
       regexp_replace(upper(surface_recording_probe_letters_to_skip), '[^A-F]', '', 'g') AS surface_letters
FROM session_forms
"""

ELIGIBLE_SESSIONS_SQL = f"""
WITH {_LATEST_FORMS_SQL},
s AS (SELECT DISTINCT folder FROM file_inventory WHERE store = 'npexp' AND {_WHOLE_SQL})
SELECT folder FROM s WHERE NOT contains(folder, '366122')
  AND NOT EXISTS (SELECT 1 FROM lf WHERE lf.folder = s.folder AND lf.is_split_recording)
"""

DAY_CONFLICTS_SQL = f"""
WITH {_LATEST_FORMS_SQL},
c AS (SELECT folder, {_SUBJECT_SQL} AS subject, CAST(ephys_day AS INTEGER) AS ephys_day, {_DATE_SQL} AS date
      FROM lf WHERE {_START_SQL} AND ephys_day IS NOT NULL),
f AS (SELECT *, min(date) OVER (PARTITION BY subject, ephys_day) AS first_date FROM c)
SELECT folder, subject, ephys_day, date, first_date FROM f WHERE date > first_date
"""

READ_SESSION_CONFIGS_SQL = """
WITH d AS (SELECT regexp_extract(doc_path, '^configs/([^/]+)\\.json$', 1) AS folder, try_cast(body AS JSON) AS j
           FROM share_docs WHERE regexp_full_match(doc_path, 'configs/[^/]+\\.json')),
o AS (SELECT * FROM d WHERE j IS NOT NULL AND json_type(j) = 'OBJECT')
SELECT folder,
       CASE WHEN json_type(j, '$.project') = 'VARCHAR' THEN json_extract_string(j, '$.project') END AS project,
       CASE WHEN json_type(j, '$.session_type') = 'VARCHAR' THEN json_extract_string(j, '$.session_type') END AS session_type,
       CASE WHEN json_type(j, '$.ephys_day') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.ephys_day') AS INTEGER) END AS ephys_day,
       CASE WHEN json_type(j, '$.is_production') = 'BOOLEAN' THEN CAST(json_extract_string(j, '$.is_production') AS BOOLEAN) END AS is_production,
       CASE WHEN json_type(j, '$.probe_letters_to_skip') = 'VARCHAR' THEN json_extract_string(j, '$.probe_letters_to_skip') END AS probe_letters_to_skip,
       list_sort(json_keys(j)) AS keys
FROM o
"""

RESOLVE_CONFIGS_SQL = f"""
WITH {_CATALOG_CORE_SQL}, rc AS ({READ_SESSION_CONFIGS_SQL})
SELECT cat.folder,
       CASE WHEN list_contains(rc.keys, 'project') THEN rc.project ELSE 'DynamicRouting' END AS project,
       CASE WHEN list_contains(rc.keys, 'session_type') THEN rc.session_type
            WHEN ephys THEN 'ephys' ELSE 'behavior_with_sync' END AS session_type,
       CASE WHEN list_contains(rc.keys, 'ephys_day') THEN rc.ephys_day ELSE CAST(cat.ephys_day AS INTEGER) END AS ephys_day,
       CASE WHEN list_contains(rc.keys, 'is_production') THEN rc.is_production ELSE true END AS is_production,
       CASE WHEN list_contains(rc.keys, 'probe_letters_to_skip') THEN rc.probe_letters_to_skip ELSE '' END AS probe_letters_to_skip
FROM cat LEFT JOIN rc USING (folder) WHERE NOT contains(cat.folder, 'surface_channel')
"""

SESSION_READINESS_SQL = f"""
WITH {_CATALOG_CORE_SQL}, {_LATEST_FORMS_SQL},
ci AS (SELECT *, {_ERRORS_SQL} IS NULL AS valid FROM ({_DEFAULTED_SQL} FROM lf)),
k AS (SELECT folder, list(DISTINCT kind) AS present FROM (
        SELECT folder, CASE WHEN is_dir AND starts_with(rel_path, 'Record Node') THEN 'ephys'
                            WHEN NOT is_dir AND (ends_with(rel_path, '.h5') OR ends_with(rel_path, '.sync')) THEN 'sync'
                            WHEN NOT is_dir AND ends_with(rel_path, '.hdf5') THEN 'stim'
                            WHEN NOT is_dir AND ends_with(rel_path, '.mp4') THEN 'video' END AS kind
        FROM file_inventory WHERE store = 'npexp' AND rel_path <> '' AND NOT contains(rel_path, '/'))
      WHERE kind IS NOT NULL GROUP BY folder),
r AS (SELECT cat.folder, cat.ephys,
             len(list_filter(CASE WHEN ends_with(cat.folder, '_surface_channels') THEN ['ephys'] ELSE ['ephys', 'sync', 'stim', 'video'] END,
                             lambda x: NOT list_contains(coalesce(k.present, []), x))) = 0 AS complete,
             coalesce(ci.valid, false) AS valid, coalesce(ci.is_split_recording, false) AS split,
             EXISTS (SELECT 1 FROM share_docs d WHERE regexp_full_match(d.doc_path, 'uploads/(main|legacy)/[^/]+/upload\\.[^/]*')
                     AND split_part(d.doc_path, '/', 3) = cat.folder) AS uploaded
      FROM cat LEFT JOIN k USING (folder) LEFT JOIN ci USING (folder) WHERE {_WHOLE_SQL.replace('folder', 'cat.folder')})
SELECT folder, list_filter([CASE WHEN NOT ephys THEN 'not_ephys' END, CASE WHEN NOT complete THEN 'incomplete' END,
                            CASE WHEN NOT valid THEN 'no_valid_config' END, CASE WHEN split THEN 'split' END,
                            CASE WHEN uploaded THEN 'uploaded' END], lambda x: x IS NOT NULL) AS reasons,
       NOT ephys AND false OR (ephys AND complete AND valid AND NOT split AND NOT uploaded) AS ready
FROM r
"""

REGISTRY_ENTRIES_SQL = f"""
WITH {_LATEST_FORMS_SQL}, d AS ({_DEFAULTED_SQL} FROM lf),
v AS (SELECT * FROM d WHERE {_ERRORS_SQL} IS NULL)
SELECT folder, session_type AS type, project, ephys_day, perturbation_day,
       '{{' || concat_ws(',',
         CASE WHEN NOT is_production THEN '"is_production":false' END,
         CASE WHEN is_split_recording THEN '"is_split_recording":true' END,
         CASE WHEN is_context_naive THEN '"is_context_naive":true' END,
         CASE WHEN is_injection_perturbation THEN '"is_injection_perturbation":true' END,
         CASE WHEN is_opto_perturbation THEN '"is_opto_perturbation":true' END,
         CASE WHEN is_deep_insertion THEN '"is_deep_insertion":true' END,
         CASE WHEN probe_letters_to_skip <> '' THEN '"probe_letters_to_skip":"' || probe_letters_to_skip || '"' END,
         CASE WHEN surface_recording_probe_letters_to_skip <> ''
              THEN '"surface_recording_probe_letters_to_skip":"' || surface_recording_probe_letters_to_skip || '"' END)
       || '}}' AS kwargs_json
FROM v
"""
