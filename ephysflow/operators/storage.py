"""Storage reconciliation over the file inventory.

The inventory lists one row per entry per store (``incoming``, ``npexp`` - the
working store -, ``archive``, ``vast`` - the tier store).  Every job returns a
*plan* as a table; nothing here moves or deletes a file.

Scale notes.  All joins between stores are equi-joins on
``(folder, rel_path)`` (sort-merge or, when one side is small at run time, a
broadcast chosen by adaptive execution).  Prefix relations ("every file below
this directory") are turned into equi-joins by exploding each file into its
ancestor directories.  The expected-files template may have any length.  Per-folder aggregates run with map-side partial aggregation, so a
folder holding a large share of all rows costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ephysflow.functions import names
from ephysflow.functions.paths import (ancestors, depth, first_component, glob_regex,
                                       glob_to_regex, is_top_level, last_component,
                                       parent_dir, stem, suffix)
from ephysflow.operators.running import running_total

GB = 1 << 30
MB = 1 << 20
SORTED_DIR = r"^(.+)_probe([A-F])_sorted/"


def store_files(files: DataFrame, store: str, *cols: str, dirs: bool = False) -> DataFrame:
    """Distinct entries of one store (files only unless ``dirs``); repeated listing rows once."""
    df = files.where(F.col("store") == store)
    if not dirs:
        df = df.where(~F.col("is_dir"))
    return df.select(*(cols or ("folder", "rel_path"))).distinct()


def npexp_sessions(files: DataFrame, whole: bool = True, check_date: bool = False) -> DataFrame:
    """Distinct working-store folders named as sessions.

    ``whole``: the full name is a session name; otherwise the name only has
    to start with one (with a real date), so ``_surface_channels`` folders count.
    """
    folder = F.col("folder")
    cond = names.is_session_name(folder, check_date) if whole else names.starts_with_session(folder)
    return files.where((F.col("store") == "npexp") & cond).select("folder").distinct()


# --------------------------------------------------------------------------- names and paths

def parse_session_folders(files: DataFrame) -> DataFrame:
    """Every distinct top-level folder parsed into session id, subject, date and lab id."""
    folders = files.select("folder").distinct()
    parsed = names.parse_session("folder")
    return folders.select("folder", parsed.session_id.alias("session_id"),
                          parsed.subject.alias("subject"), parsed.date.alias("date"),
                          parsed.lims_id.alias("lims_id"),
                          F.col("folder").endswith(names.SURFACE_SUFFIX).alias("is_surface"))


def path_parts(files: DataFrame) -> DataFrame:
    """Every listed path split into name, stem, suffix, parent and depth."""
    entries = files.where(F.col("rel_path") != "").select("store", "folder", "rel_path").distinct()
    name = last_component("rel_path")
    return entries.select("store", "folder", "rel_path", name.alias("name"),
                          stem(name).alias("stem"), suffix(name).alias("suffix"),
                          parent_dir("rel_path").alias("parent"), depth("rel_path").alias("depth"))


def directory_sizes(files: DataFrame) -> DataFrame:
    """Recursive bytes and file count for every directory with a file below it."""
    entries = files.where(~F.col("is_dir")).select("store", "folder", "rel_path", "size").distinct()
    return (entries.select("store", "folder", "size", F.explode(ancestors("rel_path")).alias("dir"))
            .groupBy("store", "folder", "dir")
            .agg(F.sum("size").cast("long").alias("bytes"), F.count(F.lit(1)).alias("n_files")))


# --------------------------------------------------------------------------- expected files

def merge_manifests(expected: DataFrame) -> DataFrame:
    """D1 and D2 templates keyed by name, D2 winning on a shared name."""
    best = F.max_by(F.struct("manifest", "glob", "type"), F.col("manifest") == "D2")
    return (expected.groupBy("name").agg(best.alias("w"))
            .select("name", F.col("w.manifest").alias("manifest"), F.col("w.glob").alias("glob"),
                    F.col("w.type").alias("type")))


# Globs are looked up by so many of the characters before their first wildcard.
GLOB_HEADS = (0, 3, 8)


def match_expected(entries: DataFrame, items: DataFrame) -> DataFrame:
    """Entries that match an expected item: glob matched in full, dir-ness equal to type.

    ``*`` and ``?`` never cross ``/``, so a match needs equal path depth.  Depth,
    dir-ness and the first characters, as far as a glob names them, make an
    equi-join key, so an entry meets few items of a long template.  A glob's
    literal start and end are compared next, and the regular expression sees
    few pairs.
    """
    def begin(text: str, length: int) -> Column:
        return F.concat(F.lit(f"{length}:"), F.substring(text, 1, length))

    known = begin("head", 0)
    for length in GLOB_HEADS[1:]:
        known = F.when(F.length("head") >= length, begin("head", length)).otherwise(known)
    tpl = (items.withColumn("pattern", glob_regex("glob"))
           .withColumn("depth", depth("glob"))
           .withColumn("is_dir", F.col("type") == "dir")
           .withColumn("head", F.regexp_extract("glob", r"^[^*?]*", 0))
           .withColumn("tail", F.regexp_extract("glob", r"[^*?]*\z", 0))
           .withColumn("begin", known))
    ent = (entries.withColumn("depth", depth("rel_path"))
           .withColumn("begin", F.explode(F.array(*(begin("rel_path", length) for length in GLOB_HEADS)))))
    return (ent.join(tpl, ["depth", "is_dir", "begin"])
            .where(F.col("rel_path").startswith(F.col("head")) & F.col("rel_path").endswith(F.col("tail"))
                   & F.expr("rel_path RLIKE pattern"))
            .drop("depth", "begin", "pattern", "head", "tail"))


def _session_entries(files: DataFrame) -> DataFrame:
    return (files.where((F.col("store") == "npexp") & names.is_session_name("folder"))
            .select("folder", "rel_path", "is_dir", "size").distinct())


def missing_files(files: DataFrame, expected: DataFrame) -> DataFrame:
    """Per session and expected item (D1 and D2 apart): matching entries and missing flag."""
    items = expected.select("manifest", "name", "glob", "type").distinct()
    matches = (match_expected(_session_entries(files), items)
               .groupBy("folder", "manifest", "name").agg(F.count(F.lit(1)).alias("n")))
    # The answer itself is this grid: one row per session and item.
    grid = npexp_sessions(files, whole=True).crossJoin(items.select("manifest", "name"))
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return (grid.join(matches, ["folder", "manifest", "name"], "left")
            .select("folder", "manifest", "name", n.alias("n_matches"), (n == 0).alias("missing")))


def misnamed_files(files: DataFrame, expected: DataFrame) -> DataFrame:
    """Files matched by a file item whose name lacks the session folder name."""
    items = expected.where(F.col("type") == "file").select("name", "glob", "type").distinct()
    m = match_expected(_session_entries(files), items)
    return (m.where(~last_component("rel_path").contains(F.col("folder")))
            .groupBy("folder", "rel_path").agg(F.min("name").alias("item")))


def upload_manifest(files: DataFrame, expected: DataFrame) -> DataFrame:
    """Per session, the files to upload: matched items, directories expanded, archived removed."""
    items = merge_manifests(expected)
    entries = _session_entries(files)
    matched = match_expected(entries, items)
    single = matched.where(~F.col("is_dir")).select("folder", "name", "rel_path", "size")
    dirs = matched.where(F.col("is_dir")).select("folder", "name", F.col("rel_path").alias("dir"))
    below = (entries.where(~F.col("is_dir"))
             .select("folder", "rel_path", "size", F.explode(ancestors("rel_path")).alias("dir"))
             .where(F.col("dir") != ""))
    expanded = below.join(dirs, ["folder", "dir"]).select("folder", "name", "rel_path", "size")
    archived = store_files(files, "archive", "folder", "rel_path", dirs=True)
    return (single.unionByName(expanded)
            .join(archived, ["folder", "rel_path"], "left_anti")
            .select("folder", "name", "rel_path", "size").distinct())


def manifest_text(files: DataFrame, expected: DataFrame) -> DataFrame:
    """Per session, the manifest text: sorted paths, platform JSON last, newline-joined."""
    return manifest_texts(upload_manifest(files, expected))


def manifest_texts(manifest: DataFrame) -> DataFrame:
    """The manifest text of each session of an already built upload manifest."""
    paths = (manifest.select("folder", "rel_path").distinct()
             .groupBy("folder").agg(F.sort_array(F.collect_list("rel_path")).alias("paths")))
    platform = F.concat(F.col("folder"), F.lit("_platformD1.json"))
    ordered = F.concat(F.filter("paths", lambda p: p != platform), F.filter("paths", lambda p: p == platform))
    return paths.select("folder", F.size("paths").cast("long").alias("n_paths"),
                        F.array_join(ordered, "\n").alias("text"))


def platform_manifest(files: DataFrame) -> DataFrame:
    """Per session, the platform manifest JSON naming each sorted probe folder."""
    dirs = (files.where((F.col("store") == "npexp") & F.col("is_dir") & is_top_level("rel_path"))
            .select("folder", "rel_path").distinct())
    letter = F.regexp_extract("rel_path", r"_probe([A-F])_sorted\z", 1)
    dirs = dirs.where(F.col("rel_path") == F.concat(F.col("folder"), F.lit("_probe"), letter, F.lit("_sorted")))
    dirs = dirs.where(letter != "").withColumn("probe", letter)
    grouped = dirs.groupBy("folder").agg(F.sort_array(F.collect_list(F.struct("probe", "rel_path"))).alias("p"))
    entries = F.transform("p", lambda x: F.struct(
        F.concat(F.lit("ephys_raw_data_probe_"), x.probe, F.lit("_sorted")).alias("key"),
        F.struct(x.rel_path.alias("directory_name")).alias("value")))
    return grouped.select("folder", F.transform("p", lambda x: x.probe).alias("probes"),
                          F.to_json(F.struct(F.map_from_entries(entries).alias("files"))).alias("manifest_json"))


# --------------------------------------------------------------------------- clean-up plans

def _sorted_letter(folder: Column, rel_path: Column) -> Column:
    """Probe letter when the path lies under ``<folder>_probe<X>_sorted/``, else ''."""
    top = F.substring_index(rel_path, "/", 1)
    letter = F.regexp_extract(rel_path, r"^[^/]*_probe([A-F])_sorted/", 1)
    ok = (F.instr(rel_path, "/") > 0) & (top == F.concat(folder, F.lit("_probe"), letter, F.lit("_sorted")))
    return F.when(ok & (letter != ""), letter).otherwise(F.lit(""))


def _with_archive(cands: DataFrame, files: DataFrame) -> DataFrame:
    arch = (files.where((F.col("store") == "archive") & ~F.col("is_dir"))
            .select("folder", "rel_path", F.col("size").alias("a_size"), F.col("mtime").alias("a_mtime"))
            .distinct())
    flags = (cands.join(arch, ["folder", "rel_path"], "left")
             .groupBy("folder", "rel_path", "size", "mtime", "letter")
             .agg(F.coalesce(F.max(F.col("a_size") == F.col("size")), F.lit(False)).alias("same_size"),
                  F.coalesce(F.max((F.col("a_size") == F.col("size")) & (F.col("a_mtime") == F.col("mtime"))),
                             F.lit(False)).alias("same_copy")))
    return flags


def incoming_cleanup_plan(files: DataFrame) -> DataFrame:
    """Incoming-store files that may be freed: verified archive copies and orphan probe folders."""
    cands = (files.where((F.col("store") == "incoming") & ~F.col("is_dir"))
             .select("folder", "rel_path", "size", "mtime").distinct()
             .withColumn("letter", _sorted_letter(F.col("folder"), F.col("rel_path"))))
    flags = _with_archive(cands, files)
    inserted = (files.where(F.col("store") == "incoming")
                .select("folder", F.explode(F.regexp_extract_all("rel_path", F.lit(r"Probe([A-F])-AP/"), 1))
                        .alias("letter"))
                .distinct().withColumn("inserted", F.lit(True)))
    sorted_ = F.col("letter") != ""
    reason = (F.when(sorted_ & F.col("same_copy"), "sorted_replica")
              .when(~sorted_ & F.col("same_size"), "raw_replica")
              .when(sorted_ & F.col("inserted").isNull(), "orphan_probe"))
    return (flags.join(inserted, ["folder", "letter"], "left")
            .select("folder", "rel_path", "size", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def reclaimable_bytes(files: DataFrame) -> DataFrame:
    """Bytes and files the incoming clean-up plan frees, per folder and reason."""
    return (incoming_cleanup_plan(files).groupBy("folder", "reason")
            .agg(F.count(F.lit(1)).alias("n_files"), F.sum("size").cast("long").alias("bytes")))


def working_store_cleanup_plan(files: DataFrame, suffixes=(".dat",)) -> DataFrame:
    """Working-store raw and sorted files with archived replicas (suffixes a parameter)."""
    cond = F.lit(False)
    for s in suffixes:
        cond = cond | F.col("rel_path").endswith(s)
    cands = (files.where((F.col("store") == "npexp") & ~F.col("is_dir") & ~F.col("is_symlink") & cond)
             .select("folder", "rel_path", "size", "mtime").distinct()
             .withColumn("letter", _sorted_letter(F.col("folder"), F.col("rel_path"))))
    flags = _with_archive(cands, files)
    qc = (files.where(F.col("store") == "npexp")
          .select("folder", F.regexp_extract("rel_path", r"^qc/probe([A-F])/", 1).alias("letter"))
          .where(F.col("letter") != "").distinct().withColumn("has_qc", F.lit(True)))
    sorted_ = F.col("letter") != ""
    reason = (F.when(sorted_ & F.col("same_copy") & F.col("has_qc").isNotNull(), "sorted_replica")
              .when(F.col("same_size"), "raw_replica"))
    return (flags.join(qc, ["folder", "letter"], "left")
            .select("folder", "rel_path", "size", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def cleanup_renames(files: DataFrame) -> DataFrame:
    """Pre-transfer tidying plan: renames and deletions of top-level files."""
    top = (files.where(~F.col("is_dir") & is_top_level("rel_path"))
           .select("store", "folder", "rel_path").distinct())
    name = F.col("rel_path")
    npexp = F.col("store") == "npexp"
    lr = F.col("rel_path").contains("-left") | F.col("rel_path").contains("-right")
    surface = npexp & F.col("folder").startswith("DRpilot_") & name.contains("surface-image") & lr
    stale = npexp & (name.rlike(glob_to_regex("*platform*.bak", star=".*"))
                     | name.rlike(glob_to_regex("*platform*D0*json", star=".*")))
    incoming = (F.col("store") == "incoming") & name.rlike(glob_to_regex("*platform*.json", star=".*"))
    action = F.when(surface | incoming, "rename").when(stale, "delete")
    new = (F.when(surface, F.regexp_replace(name, "-left|-right", ""))
           .when(incoming, F.concat(name, F.lit(".bak"))))
    return (top.select("store", "folder", "rel_path", action.alias("action"), new.alias("new_rel_path"))
            .where(F.col("action").isNotNull()))


# --------------------------------------------------------------------------- budgets

def session_sizes(files: DataFrame, store: str) -> DataFrame:
    """Bytes per folder of a store over its distinct file entries."""
    return (files.where((F.col("store") == store) & ~F.col("is_dir"))
            .select("folder", "rel_path", "size").distinct()
            .groupBy("folder").agg(F.sum("size").cast("long").alias("size_bytes")))


def _budget(df: DataFrame, order: list, budget_bytes: int | None) -> DataFrame:
    # The running sum runs over one row per session (never over files), and
    # it is spread over range partitions, so no single task holds every session.
    df = running_total(df, order, "size_bytes", "cum_bytes")
    if budget_bytes is not None:
        df = df.where(F.col("cum_bytes") - F.col("size_bytes") < F.lit(budget_bytes))
    return df


def tiering_plan(files: DataFrame, min_gb: float = 1000, target_gb: float = 5120) -> DataFrame:
    """Oldest large working-store sessions to move to the tier store, up to a budget."""
    sizes = session_sizes(files, "npexp").where(names.is_session_name("folder", check_date=True))
    sizes = sizes.withColumn("date", names.session_date("folder"))
    eligible = sizes.where(F.col("size_bytes") >= F.lit(int(min_gb * GB)))
    plan = _budget(eligible, [F.col("date"), F.col("folder")], int(target_gb * GB))
    return plan.select("folder", "date", "size_bytes", "cum_bytes")


def plan_folder_text(plan: DataFrame, order: str = "cum_bytes", prefix: str = "") -> DataFrame:
    """One row: the plan's folders in plan order, as newline-joined paths (the job's manifest).

    Meant for budgeted plans, whose row count the budget bounds; the single
    text is one global aggregate over those rows.
    """
    rows = plan.select(F.struct(F.col(order).alias("o"), F.col("folder").alias("f")).alias("r"))
    paths = F.transform(F.array_sort(F.collect_list("r")), lambda r: F.concat(F.lit(prefix), r.f))
    return rows.agg(F.count(F.lit(1)).alias("n_folders"), F.array_join(paths, "\n").alias("text"))


def restore_plan(files: DataFrame, max_tb: float | None = None) -> DataFrame:
    """Tier-store sessions to bring back, by folder name, optionally capped."""
    sizes = session_sizes(files, "vast").where(F.col("size_bytes") > 0)
    cap = None if max_tb is None else int(max_tb * 1024 * GB)
    return _budget(sizes, [F.col("folder")], cap).select("folder", "size_bytes", "cum_bytes")


# --------------------------------------------------------------------------- comparisons

def compare_copies(files: DataFrame) -> DataFrame:
    """Working-store files beside their incoming originals: sizes, mtimes, agreement."""
    a = store_files(files, "npexp", "folder", "rel_path", "size", "mtime")
    b = store_files(files, "incoming", "folder", "rel_path", "size", "mtime")
    return (a.join(b.withColumnRenamed("size", "incoming_size").withColumnRenamed("mtime", "incoming_mtime"),
                   ["folder", "rel_path"])
            .select("folder", "rel_path", F.col("size").alias("npexp_size"), "incoming_size",
                    F.col("mtime").alias("npexp_mtime"), "incoming_mtime",
                    (F.col("size") == F.col("incoming_size")).alias("same_size")))


def transfer_status(files: DataFrame) -> DataFrame:
    """Per session, working-store files already in the archive and whether all are."""
    expected = (store_files(files, "npexp", "folder", "rel_path")
                .where(names.is_session_name("folder")))
    arrived = store_files(files, "archive", "folder", "rel_path", dirs=True).withColumn("arrived", F.lit(True))
    return (expected.join(arrived, ["folder", "rel_path"], "left")
            .groupBy("folder")
            .agg(F.count(F.lit(1)).alias("n_expected"), F.count("arrived").alias("n_arrived"))
            .withColumn("complete", F.col("n_arrived") == F.col("n_expected")))


def session_storage_summary(files: DataFrame) -> DataFrame:
    """Per store and session folder: files, bytes, and how much of it the archive already holds.

    Session folders are those starting with a session name (so surface-channel
    folders count); the archive itself is left out.  An entry counts as
    archived when the archive lists the same folder and rel_path with the
    same size.  Sessions with the most ``unarchived_bytes`` need upload
    before their space can be freed; those with ``archived_share`` 1 can be
    cleaned up first.  One shuffle per side on ``(folder, rel_path)``, then a
    partially aggregated group-by, so a folder holding a large share of all
    files adds one partial row per task.
    """
    entries = (files.where((F.col("store") != "archive") & ~F.col("is_dir") & names.starts_with_session("folder"))
               .select("store", "folder", "rel_path", "size").distinct())
    archived = (files.where((F.col("store") == "archive") & ~F.col("is_dir"))
                .select("folder", "rel_path", "size").distinct().withColumn("archived", F.lit(True)))
    j = entries.join(archived, ["folder", "rel_path", "size"], "left")
    is_arch = F.col("archived").isNotNull()
    out = (j.groupBy("store", "folder")
           .agg(F.count(F.lit(1)).alias("n_files"), F.sum("size").cast("long").alias("total_bytes"),
                F.count_if(is_arch).alias("n_archived"),
                F.coalesce(F.sum(F.when(is_arch, F.col("size"))), F.lit(0)).cast("long").alias("archived_bytes")))
    return out.select("store", "folder", "n_files", "total_bytes", "n_archived", "archived_bytes",
                      (F.col("total_bytes") - F.col("archived_bytes")).alias("unarchived_bytes"),
                      F.when(F.col("total_bytes") > 0, F.col("archived_bytes") / F.col("total_bytes"))
                      .alias("archived_share"))


def trigger_record(sessions: DataFrame, root: str = "incoming") -> DataFrame:
    """``folder``, ``file_name`` (``<folder>.ecp``) and the two-line trigger ``text`` per row."""
    text = F.concat(F.lit("sessionid: "), F.col("folder"), F.lit("\nlocation: '"), F.lit(root), F.lit("'"))
    return sessions.select("folder", F.concat(F.col("folder"), F.lit(".ecp")).alias("file_name"),
                           text.alias("text"))


def trigger_records(files: DataFrame, root: str = "incoming") -> DataFrame:
    """A trigger record (file name and text) per session whose transfer is complete."""
    return trigger_record(transfer_status(files).where(F.col("complete")), root)


def latest_ccf_per_probe(files: DataFrame) -> DataFrame:
    """Newest CCF coordinates file per session and probe, and whether it is archived."""
    ents = store_files(files, "npexp", "folder", "rel_path", "mtime")
    probe = F.regexp_extract(last_component("rel_path"), r"(?s)^.*_probe([A-F])_ccf_.*\.csv\z", 1)
    ents = ents.withColumn("probe", probe).where(F.col("probe") != "")
    best = (ents.groupBy("folder", "probe")
            .agg(F.max(F.struct("mtime", "rel_path")).alias("b"))
            .select("folder", "probe", F.col("b.rel_path").alias("rel_path"), F.col("b.mtime").alias("mtime")))
    arch = store_files(files, "archive", "folder", "rel_path", dirs=True).withColumn("a", F.lit(True))
    return (best.join(arch, ["folder", "rel_path"], "left")
            .select("folder", "probe", "rel_path", "mtime", F.col("a").isNotNull().alias("archived")))


def latest_output(files: DataFrame, kind: str = "*.pkl") -> DataFrame:
    """Most recent working-store file per folder whose name matches a glob."""
    pattern = glob_to_regex(kind, star=".*", question=".")
    ents = store_files(files, "npexp", "folder", "rel_path", "mtime")
    ents = ents.where(last_component("rel_path").rlike("(?s)" + pattern))
    return (ents.groupBy("folder").agg(F.max(F.struct("mtime", "rel_path")).alias("b"))
            .select("folder", F.col("b.rel_path").alias("rel_path"), F.col("b.mtime").alias("mtime")))


# Salt groups of the first top-k step (see previous_photodocs).
TOP_K_SALTS = 16


def previous_photodocs(files: DataFrame, k: int = 4) -> DataFrame:
    """Per mouse, the first ``k`` surface-image photos by stem across its sessions.

    Top-k in two steps, salted: first per (mouse, salt), where the salt
    deals a mouse's photos into :data:`TOP_K_SALTS` groups by a hash of
    their path, then per mouse over at most ``TOP_K_SALTS * k`` survivors.
    The first ``k`` of the whole set are among the first ``k`` of every
    part, so the answer is exact, and neither a prolific mouse nor one huge
    folder is ever ordered in a single task.
    """
    ents = (files.where((F.col("store") == "npexp") & ~F.col("is_dir") & is_top_level("rel_path")
                        & F.col("rel_path").contains("surface-image") & F.col("rel_path").endswith(".png")
                        & names.starts_with_session("folder"))
            .select("folder", "rel_path").distinct()
            .withColumn("subject", names.session_subject("folder"))
            .withColumn("stem", F.expr("substring(rel_path, 1, length(rel_path) - 4)")))
    salt = F.pmod(F.xxhash64("folder", "rel_path"), F.lit(TOP_K_SALTS))
    w1 = Window.partitionBy("subject", "salt").orderBy("stem", "folder")
    local = ents.withColumn("salt", salt).withColumn("r", F.row_number().over(w1)).where(F.col("r") <= k)
    w2 = Window.partitionBy("subject").orderBy("stem", "folder")
    return (local.withColumn("rank", F.row_number().over(w2)).where(F.col("rank") <= k)
            .select("subject", "rank", "folder", "rel_path"))


def collision_names(files: DataFrame, stores=("incoming", "npexp", "archive")) -> DataFrame:
    """Collision-free destination names for top-level files gathered from several stores."""
    ents = (files.where(F.col("store").isin(*stores) & ~F.col("is_dir") & is_top_level("rel_path"))
            .select("folder", "store", "rel_path").distinct())
    w = Window.partitionBy("folder", "rel_path").orderBy("store")
    i = F.row_number().over(w) - 1
    ents = ents.withColumn("i", i)
    sfx = F.regexp_extract("rel_path", r"(?s)(\.[^.]*)\z", 1)
    base = F.expr("substring(rel_path, 1, length(rel_path) - length(regexp_extract(rel_path, '(?s)(\\\\.[^.]*)\\\\z', 1)))")
    chain = F.array_join(F.transform(F.sequence(F.lit(1), F.greatest(F.col("i"), F.lit(1))),
                                     lambda j: F.concat(F.lit("."), j.cast("string"))), "")
    dest = F.when(F.col("i") == 0, F.col("rel_path")).otherwise(F.concat(base, chain, sfx))
    return ents.select("folder", "store", "rel_path", dest.alias("dest_name"))


def near_duplicate_outputs(files: DataFrame, tolerance: int = 1_000_000) -> DataFrame:
    """Non-session pickles within ``tolerance`` bytes of the session's foraging pickle."""
    sess = names.is_session_name("folder")
    pkls = (files.where((F.col("store") == "npexp") & ~F.col("is_dir") & is_top_level("rel_path")
                        & F.col("rel_path").endswith(".pkl") & sess)
            .select("folder", "rel_path", "size").distinct())
    yymmdd = F.substring(F.regexp_extract("folder", names.SESSION_WHOLE, 3), 3, 6)
    subject = F.regexp_extract("folder", names.SESSION_WHOLE, 2)
    pattern = F.concat(F.lit("^"), yymmdd, F.lit("[0-9]+_"), subject, F.lit(r"_([0-9]+)\.pkl\z"))
    pkls = pkls.withColumn("fpat", pattern)
    foraging = (pkls.where(F.expr("rel_path RLIKE fpat"))
                .groupBy("folder").agg(F.min(F.struct("rel_path", "size")).alias("f"))
                .select("folder", F.col("f.rel_path").alias("f_path"), F.col("f.size").alias("f_size"),
                        F.regexp_extract(F.col("f.rel_path"), r"_([0-9]+)\.pkl\z", 1).alias("foraging_id")))
    others = pkls.where(~F.col("rel_path").startswith(F.col("folder")))
    diff = F.abs(F.col("size") - F.col("f_size"))
    return (others.join(foraging, "folder").where(F.col("rel_path") != F.col("f_path"))
            .select("folder", "rel_path", "foraging_id", diff.cast("long").alias("size_diff"),
                    (diff < tolerance).alias("near_duplicate")))


def probe_files(units: DataFrame, files: DataFrame) -> DataFrame:
    """Each probe with sorted units located to its probe_info.json, or reported missing."""
    req = units.select("session_id", F.substring("device_name", -1, 1).alias("probe")).distinct()
    req = req.withColumn("path", F.concat(F.col("session_id"), F.lit("_probe"), F.col("probe"),
                                          F.lit("_sorted/probe_info.json")))
    have = (files.where(F.col("store") == "npexp")
            .select(F.col("folder").alias("session_id"), F.col("rel_path").alias("path")).distinct()
            .withColumn("found", F.lit(True)))
    j = req.join(have, ["session_id", "path"], "left")
    return j.select("session_id", "probe", F.when(F.col("found"), F.col("path")).alias("rel_path"),
                    F.when(F.col("found").isNull(), F.lit("missing")).alias("error"))


# --------------------------------------------------------------------------- folder contents

def _kind(rel_path: Column, is_dir: Column) -> Column:
    return (F.when(is_dir & rel_path.startswith("Record Node"), "ephys")
            .when(is_dir, "dir")
            .when(rel_path.endswith(".h5") | rel_path.endswith(".sync"), "sync")
            .when(rel_path.endswith(".hdf5"), "stim")
            .when(rel_path.endswith(".mp4"), "video"))


def folder_contents(files: DataFrame) -> DataFrame:
    """Top-level contents of each session folder by kind, with sizes in bytes, MB and GB."""
    ents = (files.where((F.col("store") == "npexp") & names.starts_with_session("folder"))
            .select("folder", "rel_path", "is_dir", "size").distinct())
    top = ents.where(is_top_level("rel_path")).withColumn("kind", _kind(F.col("rel_path"), F.col("is_dir")))
    top = top.where(F.col("kind").isNotNull())
    below = (ents.where(F.instr("rel_path", "/") > 0)
             .groupBy("folder", first_component("rel_path").alias("rel_path"))
             .agg(F.sum("size").alias("below")))
    nbytes = F.when(F.col("is_dir"), F.coalesce(F.col("below"), F.lit(0))).otherwise(F.col("size")).cast("long")
    out = top.join(below, ["folder", "rel_path"], "left").withColumn("bytes", nbytes)
    return out.select("folder", "rel_path", "kind", "bytes",
                      F.floor(F.col("bytes") / F.lit(MB)).cast("long").alias("size_mb"),
                      F.round(F.col("bytes") / F.lit(float(GB)), 1).alias("size_gb"))


REQUIRED_KINDS = ("ephys", "sync", "stim", "video")


def folder_completeness(files: DataFrame) -> DataFrame:
    """Per session folder, required kinds missing; surface-channel folders need only ephys."""
    folders = files.where((F.col("store") == "npexp") & names.starts_with_session("folder")).select("folder").distinct()
    kinds = (files.where((F.col("store") == "npexp") & is_top_level("rel_path"))
             .select("folder", _kind(F.col("rel_path"), F.col("is_dir")).alias("kind"))
             .where(F.col("kind").isin(*REQUIRED_KINDS))
             .groupBy("folder").agg(F.collect_set("kind").alias("present")))
    required = F.when(F.col("folder").endswith(names.SURFACE_SUFFIX), F.array(F.lit("ephys"))) \
        .otherwise(F.array(*[F.lit(k) for k in REQUIRED_KINDS]))
    present = F.coalesce(F.col("present"), F.array().cast("array<string>"))
    missing = F.filter(required, lambda k: ~F.array_contains(present, k))
    return (folders.join(kinds, "folder", "left")
            .select("folder", missing.alias("missing"), (F.size(missing) == 0).alias("complete")))


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables stating what each job returns; the
# tests run both and compare.

_SESSION_WHOLE_SQL = "regexp_full_match(folder, '(DRpilot|[0-9]{10})_[0-9]{6}_[0-9]{8}')"
_SESSION_START_SQL = ("try_strptime(regexp_extract(folder, '^(DRpilot|[0-9]{10})_[0-9]{6}_([0-9]{8})', 2), "
                      "'%Y%m%d') IS NOT NULL")
_GLOB_REGEX_SQL = ("'^' || replace(replace(regexp_replace(\"glob\", '([.\\[\\]{}()+^$|\\\\])', '\\\\\\1', 'g'), "
                   "'*', '[^/]*'), '?', '[^/]') || '$'")

PARSE_SESSION_SQL = """
WITH f AS (SELECT DISTINCT folder FROM file_inventory),
p AS (SELECT folder, regexp_extract(folder, '^((DRpilot|[0-9]{10})_([0-9]{6})_([0-9]{8}))', ['sid', 'lab', 'subject', 'd']) AS m FROM f),
q AS (SELECT folder, m, CAST(try_strptime(m.d, '%Y%m%d') AS DATE) AS date FROM p)
SELECT folder, CASE WHEN date IS NOT NULL THEN m.sid END AS session_id,
       CASE WHEN date IS NOT NULL THEN m.subject END AS subject, date,
       CASE WHEN date IS NOT NULL AND m.lab <> 'DRpilot' THEN TRY_CAST(m.lab AS BIGINT) END AS lims_id,
       ends_with(folder, '_surface_channels') AS is_surface
FROM q
"""

PATH_PARTS_SQL = """
WITH e AS (SELECT DISTINCT store, folder, rel_path FROM file_inventory WHERE rel_path <> ''),
n AS (SELECT *, regexp_extract(rel_path, '[^/]*$') AS name FROM e),
s AS (SELECT *, regexp_extract(name, '^.+(\\.[^.]*)$', 1) AS suffix FROM n)
SELECT store, folder, rel_path, name, left(name, length(name) - length(suffix)) AS stem, suffix,
       CASE WHEN contains(rel_path, '/') THEN regexp_replace(rel_path, '/[^/]*$', '') ELSE '' END AS parent,
       CAST(length(rel_path) - length(replace(rel_path, '/', '')) + 1 AS INTEGER) AS depth
FROM s
"""

DIRECTORY_SIZES_SQL = """
WITH e AS (SELECT DISTINCT store, folder, rel_path, size FROM file_inventory WHERE NOT is_dir),
a AS (SELECT store, folder, size, string_split(rel_path, '/') AS parts FROM e),
d AS (SELECT store, folder, size, array_to_string(parts[1:i], '/') AS dir
      FROM a, LATERAL (SELECT unnest(range(0, len(parts))) AS i))
SELECT store, folder, dir, sum(size) AS bytes, count(*) AS n_files FROM d GROUP BY ALL
"""

MERGE_MANIFESTS_SQL = """
SELECT DISTINCT ON (name) name, manifest, "glob", "type" FROM expected_files ORDER BY name, manifest DESC
"""

_ENTRIES_SQL = f"""
ent AS (SELECT DISTINCT folder, rel_path, is_dir, size FROM file_inventory
        WHERE store = 'npexp' AND {_SESSION_WHOLE_SQL})"""

MISSING_FILES_SQL = f"""
WITH {_ENTRIES_SQL},
items AS (SELECT DISTINCT manifest, name, "glob", "type", {_GLOB_REGEX_SQL} AS pattern FROM expected_files),
s AS (SELECT DISTINCT folder FROM ent),
m AS (SELECT e.folder, i.manifest, i.name, count(*) AS n FROM ent e
      JOIN items i ON regexp_matches(e.rel_path, i.pattern) AND e.is_dir = (i."type" = 'dir') GROUP BY ALL)
SELECT s.folder, i.manifest, i.name, coalesce(m.n, 0) AS n_matches, coalesce(m.n, 0) = 0 AS missing
FROM s CROSS JOIN items i LEFT JOIN m ON m.folder = s.folder AND m.manifest = i.manifest AND m.name = i.name
"""

MISNAMED_FILES_SQL = f"""
WITH {_ENTRIES_SQL},
items AS (SELECT DISTINCT name, {_GLOB_REGEX_SQL} AS pattern FROM expected_files WHERE "type" = 'file')
SELECT e.folder, e.rel_path, min(i.name) AS item FROM ent e
JOIN items i ON regexp_matches(e.rel_path, i.pattern) AND NOT e.is_dir
WHERE NOT contains(regexp_extract(e.rel_path, '[^/]*$'), e.folder)
GROUP BY e.folder, e.rel_path
"""

UPLOAD_MANIFEST_SQL = f"""
WITH {_ENTRIES_SQL},
items AS (SELECT *, {_GLOB_REGEX_SQL} AS pattern FROM (
  SELECT DISTINCT ON (name) name, manifest, "glob", "type" FROM expected_files ORDER BY name, manifest DESC)),
m AS (SELECT e.folder, i.name, e.rel_path, e.is_dir, e.size FROM ent e
      JOIN items i ON regexp_matches(e.rel_path, i.pattern) AND e.is_dir = (i."type" = 'dir')),
f AS (SELECT folder, name, rel_path, size FROM m WHERE NOT is_dir
      UNION ALL
      SELECT m.folder, m.name, e.rel_path, e.size FROM m JOIN ent e
        ON e.folder = m.folder AND NOT e.is_dir AND starts_with(e.rel_path, m.rel_path || '/')
      WHERE m.is_dir)
SELECT DISTINCT f.folder, f.name, f.rel_path, f.size FROM f
WHERE NOT EXISTS (SELECT 1 FROM file_inventory a
                  WHERE a.store = 'archive' AND a.folder = f.folder AND a.rel_path = f.rel_path)
"""

MANIFEST_TEXT_SQL = f"""
WITH u AS ({UPLOAD_MANIFEST_SQL}),
p AS (SELECT DISTINCT folder, rel_path FROM u)
SELECT folder, count(*) AS n_paths,
       string_agg(rel_path, chr(10) ORDER BY rel_path = folder || '_platformD1.json', rel_path) AS text
FROM p GROUP BY folder
"""

PLATFORM_MANIFEST_SQL = """
WITH d AS (SELECT DISTINCT folder, rel_path, regexp_extract(rel_path, '_probe([A-F])_sorted$', 1) AS probe
           FROM file_inventory WHERE store = 'npexp' AND is_dir AND rel_path <> '' AND NOT contains(rel_path, '/')),
k AS (SELECT * FROM d WHERE probe <> '' AND rel_path = folder || '_probe' || probe || '_sorted')
SELECT folder, list_sort(list(probe)) AS probes,
       '{"files":{' || string_agg('"ephys_raw_data_probe_' || probe || '_sorted":{"directory_name":"'
                                  || rel_path || '"}', ',' ORDER BY probe) || '}}' AS manifest_json
FROM k GROUP BY folder
"""

_CLEANUP_BASE_SQL = """
arch AS (SELECT DISTINCT folder, rel_path, size AS a_size, mtime AS a_mtime FROM file_inventory
         WHERE store = 'archive' AND NOT is_dir),
lc AS (SELECT *, CASE WHEN contains(rel_path, '/') AND regexp_extract(rel_path, '^[^/]*_probe([A-F])_sorted/', 1) <> ''
                       AND split_part(rel_path, '/', 1) = folder || '_probe' || regexp_extract(rel_path, '^[^/]*_probe([A-F])_sorted/', 1) || '_sorted'
                      THEN regexp_extract(rel_path, '^[^/]*_probe([A-F])_sorted/', 1) ELSE '' END AS letter FROM c),
fl AS (SELECT lc.folder, lc.rel_path, lc.size, lc.letter,
              coalesce(bool_or(a.a_size = lc.size), false) AS same_size,
              coalesce(bool_or(a.a_size = lc.size AND a.a_mtime = lc.mtime), false) AS same_copy
       FROM lc LEFT JOIN arch a ON a.folder = lc.folder AND a.rel_path = lc.rel_path
       GROUP BY lc.folder, lc.rel_path, lc.size, lc.mtime, lc.letter)"""

INCOMING_CLEANUP_PLAN_SQL = f"""
WITH c AS (SELECT DISTINCT folder, rel_path, size, mtime FROM file_inventory WHERE store = 'incoming' AND NOT is_dir),
{_CLEANUP_BASE_SQL},
ins AS (SELECT DISTINCT folder, unnest(regexp_extract_all(rel_path, 'Probe([A-F])-AP/', 1)) AS letter
        FROM file_inventory WHERE store = 'incoming'),
r AS (SELECT fl.folder, fl.rel_path, fl.size,
             CASE WHEN fl.letter <> '' AND fl.same_copy THEN 'sorted_replica'
                  WHEN fl.letter = '' AND fl.same_size THEN 'raw_replica'
                  WHEN fl.letter <> '' AND ins.letter IS NULL THEN 'orphan_probe' END AS reason
      FROM fl LEFT JOIN ins ON ins.folder = fl.folder AND ins.letter = fl.letter)
SELECT * FROM r WHERE reason IS NOT NULL
"""

RECLAIMABLE_BYTES_SQL = f"""
WITH p AS ({INCOMING_CLEANUP_PLAN_SQL})
SELECT folder, reason, count(*) AS n_files, sum(size) AS bytes FROM p GROUP BY ALL
"""

WORKING_STORE_CLEANUP_PLAN_SQL = f"""
WITH c AS (SELECT DISTINCT folder, rel_path, size, mtime FROM file_inventory
           WHERE store = 'npexp' AND NOT is_dir AND NOT is_symlink AND ends_with(rel_path, '.dat')),
{_CLEANUP_BASE_SQL},
qc AS (SELECT DISTINCT folder, regexp_extract(rel_path, '^qc/probe([A-F])/', 1) AS letter
       FROM file_inventory WHERE store = 'npexp' AND regexp_extract(rel_path, '^qc/probe([A-F])/', 1) <> ''),
r AS (SELECT fl.folder, fl.rel_path, fl.size,
             CASE WHEN fl.letter <> '' AND fl.same_copy AND qc.letter IS NOT NULL THEN 'sorted_replica'
                  WHEN fl.same_size THEN 'raw_replica' END AS reason
      FROM fl LEFT JOIN qc ON qc.folder = fl.folder AND qc.letter = fl.letter)
SELECT * FROM r WHERE reason IS NOT NULL
"""

CLEANUP_RENAMES_SQL = """
WITH t AS (SELECT DISTINCT store, folder, rel_path FROM file_inventory
           WHERE NOT is_dir AND rel_path <> '' AND NOT contains(rel_path, '/')),
k AS (SELECT *,
        store = 'npexp' AND starts_with(folder, 'DRpilot_') AND contains(rel_path, 'surface-image')
          AND (contains(rel_path, '-left') OR contains(rel_path, '-right')) AS surface,
        store = 'npexp' AND (regexp_full_match(rel_path, '.*platform.*\\.bak')
                             OR regexp_full_match(rel_path, '.*platform.*D0.*json')) AS stale,
        store = 'incoming' AND regexp_full_match(rel_path, '.*platform.*\\.json') AS inc
      FROM t)
SELECT store, folder, rel_path,
       CASE WHEN surface OR inc THEN 'rename' WHEN stale THEN 'delete' END AS action,
       CASE WHEN surface THEN regexp_replace(rel_path, '-left|-right', '', 'g')
            WHEN inc THEN rel_path || '.bak' END AS new_rel_path
FROM k WHERE surface OR inc OR stale
"""

TIERING_PLAN_SQL = f"""
WITH s AS (SELECT folder, sum(size) AS size_bytes FROM (
             SELECT DISTINCT folder, rel_path, size FROM file_inventory WHERE store = 'npexp' AND NOT is_dir)
           WHERE {_SESSION_WHOLE_SQL} AND {_SESSION_START_SQL} GROUP BY folder),
e AS (SELECT folder, CAST(strptime(right(folder, 8), '%Y%m%d') AS DATE) AS date, CAST(size_bytes AS BIGINT) AS size_bytes
      FROM s WHERE size_bytes >= 1000 * 1073741824::BIGINT),
c AS (SELECT *, CAST(sum(size_bytes) OVER (ORDER BY date, folder ROWS UNBOUNDED PRECEDING) AS BIGINT) AS cum_bytes FROM e)
SELECT folder, date, size_bytes, cum_bytes FROM c WHERE cum_bytes - size_bytes < 5120 * 1073741824::BIGINT
"""

RESTORE_PLAN_SQL = """
WITH s AS (SELECT folder, CAST(sum(size) AS BIGINT) AS size_bytes FROM (
             SELECT DISTINCT folder, rel_path, size FROM file_inventory WHERE store = 'vast' AND NOT is_dir)
           GROUP BY folder HAVING sum(size) > 0)
SELECT folder, size_bytes, CAST(sum(size_bytes) OVER (ORDER BY folder ROWS UNBOUNDED PRECEDING) AS BIGINT) AS cum_bytes
FROM s
"""

COMPARE_COPIES_SQL = """
WITH a AS (SELECT DISTINCT folder, rel_path, size, mtime FROM file_inventory WHERE store = 'npexp' AND NOT is_dir),
b AS (SELECT DISTINCT folder, rel_path, size, mtime FROM file_inventory WHERE store = 'incoming' AND NOT is_dir)
SELECT a.folder, a.rel_path, a.size AS npexp_size, b.size AS incoming_size, a.mtime AS npexp_mtime,
       b.mtime AS incoming_mtime, a.size = b.size AS same_size
FROM a JOIN b USING (folder, rel_path)
"""

TRANSFER_STATUS_SQL = f"""
WITH e AS (SELECT DISTINCT folder, rel_path FROM file_inventory
           WHERE store = 'npexp' AND NOT is_dir AND {_SESSION_WHOLE_SQL}),
a AS (SELECT DISTINCT folder, rel_path FROM file_inventory WHERE store = 'archive')
SELECT e.folder, count(*) AS n_expected, count(a.rel_path) AS n_arrived, count(*) = count(a.rel_path) AS complete
FROM e LEFT JOIN a USING (folder, rel_path) GROUP BY e.folder
"""

TRIGGER_RECORDS_SQL = f"""
WITH t AS ({TRANSFER_STATUS_SQL})
SELECT folder, folder || '.ecp' AS file_name, 'sessionid: ' || folder || chr(10) || 'location: ''incoming''' AS text
FROM t WHERE complete
"""

LATEST_CCF_PER_PROBE_SQL = """
WITH e AS (SELECT DISTINCT folder, rel_path, mtime FROM file_inventory WHERE store = 'npexp' AND NOT is_dir),
c AS (SELECT *, regexp_extract(regexp_extract(rel_path, '[^/]*$'), '^.*_probe([A-F])_ccf_.*\\.csv$', 1) AS probe FROM e),
b AS (SELECT folder, probe, arg_max(rel_path, (mtime, rel_path)) AS rel_path, max(mtime) AS mtime
      FROM c WHERE probe <> '' GROUP BY folder, probe)
SELECT b.folder, b.probe, b.rel_path, b.mtime,
       EXISTS (SELECT 1 FROM file_inventory a WHERE a.store = 'archive' AND a.folder = b.folder AND a.rel_path = b.rel_path) AS archived
FROM b
"""

LATEST_OUTPUT_SQL = """
WITH e AS (SELECT DISTINCT folder, rel_path, mtime FROM file_inventory
           WHERE store = 'npexp' AND NOT is_dir AND ends_with(regexp_extract(rel_path, '[^/]*$'), '.pkl'))
SELECT folder, arg_max(rel_path, (mtime, rel_path)) AS rel_path, max(mtime) AS mtime FROM e GROUP BY folder
"""

PREVIOUS_PHOTODOCS_SQL = f"""
WITH e AS (SELECT DISTINCT folder, rel_path FROM file_inventory
           WHERE store = 'npexp' AND NOT is_dir AND rel_path <> '' AND NOT contains(rel_path, '/')
             AND contains(rel_path, 'surface-image') AND ends_with(rel_path, '.png') AND {_SESSION_START_SQL}),
r AS (SELECT regexp_extract(folder, '^(DRpilot|[0-9]{{10}})_([0-9]{{6}})_', 2) AS subject, folder, rel_path,
             CAST(row_number() OVER (PARTITION BY regexp_extract(folder, '^(DRpilot|[0-9]{{10}})_([0-9]{{6}})_', 2)
                                     ORDER BY left(rel_path, length(rel_path) - 4), folder) AS INTEGER) AS rank
      FROM e)
SELECT subject, rank, folder, rel_path FROM r WHERE rank <= 4
"""

COLLISION_NAMES_SQL = """
WITH e AS (SELECT DISTINCT folder, store, rel_path FROM file_inventory
           WHERE store IN ('incoming', 'npexp', 'archive') AND NOT is_dir AND rel_path <> '' AND NOT contains(rel_path, '/')),
r AS (SELECT *, row_number() OVER (PARTITION BY folder, rel_path ORDER BY store) - 1 AS i,
             regexp_extract(rel_path, '(\\.[^.]*)$', 1) AS sfx FROM e)
SELECT folder, store, rel_path,
       CASE WHEN i = 0 THEN rel_path
            ELSE left(rel_path, length(rel_path) - length(sfx))
                 || list_aggregate(list_transform(range(1, i + 1), lambda j: '.' || j), 'string_agg', '') || sfx END AS dest_name
FROM r
"""

NEAR_DUPLICATE_OUTPUTS_SQL = f"""
WITH p AS (SELECT DISTINCT folder, rel_path, size FROM file_inventory
           WHERE store = 'npexp' AND NOT is_dir AND rel_path <> '' AND NOT contains(rel_path, '/')
             AND ends_with(rel_path, '.pkl') AND {_SESSION_WHOLE_SQL}),
k AS (SELECT *, substr(right(folder, 8), 3, 6) AS yymmdd, regexp_extract(folder, '_([0-9]{{6}})_', 1) AS subject FROM p),
f AS (SELECT folder, arg_min(rel_path, rel_path) AS f_path, arg_min(size, rel_path) AS f_size FROM k
      WHERE regexp_full_match(rel_path, yymmdd || '[0-9]+_' || subject || '_[0-9]+\\.pkl') GROUP BY folder)
SELECT k.folder, k.rel_path, regexp_extract(f.f_path, '_([0-9]+)\\.pkl$', 1) AS foraging_id,
       abs(k.size - f.f_size) AS size_diff, abs(k.size - f.f_size) < 1000000 AS near_duplicate
FROM k JOIN f USING (folder) WHERE k.rel_path <> f.f_path AND NOT starts_with(k.rel_path, k.folder)
"""

PROBE_FILES_SQL = """
WITH r AS (SELECT DISTINCT session_id, right(device_name, 1) AS probe FROM probe_units),
q AS (SELECT *, session_id || '_probe' || probe || '_sorted/probe_info.json' AS path FROM r)
SELECT q.session_id, q.probe,
       CASE WHEN EXISTS (SELECT 1 FROM file_inventory f WHERE f.store = 'npexp' AND f.folder = q.session_id AND f.rel_path = q.path)
            THEN q.path END AS rel_path,
       CASE WHEN NOT EXISTS (SELECT 1 FROM file_inventory f WHERE f.store = 'npexp' AND f.folder = q.session_id AND f.rel_path = q.path)
            THEN 'missing' END AS error
FROM q
"""

_KIND_SQL = """CASE WHEN is_dir AND starts_with(rel_path, 'Record Node') THEN 'ephys' WHEN is_dir THEN 'dir'
     WHEN ends_with(rel_path, '.h5') OR ends_with(rel_path, '.sync') THEN 'sync'
     WHEN ends_with(rel_path, '.hdf5') THEN 'stim' WHEN ends_with(rel_path, '.mp4') THEN 'video' END"""

FOLDER_CONTENTS_SQL = f"""
WITH e AS (SELECT DISTINCT folder, rel_path, is_dir, size FROM file_inventory WHERE store = 'npexp' AND {_SESSION_START_SQL}),
t AS (SELECT *, {_KIND_SQL} AS kind FROM e WHERE rel_path <> '' AND NOT contains(rel_path, '/')),
b AS (SELECT folder, split_part(rel_path, '/', 1) AS top, sum(size) AS below FROM e WHERE contains(rel_path, '/') GROUP BY ALL),
o AS (SELECT t.folder, t.rel_path, t.kind,
             CAST(CASE WHEN t.is_dir THEN coalesce(b.below, 0) ELSE t.size END AS BIGINT) AS bytes
      FROM t LEFT JOIN b ON b.folder = t.folder AND b.top = t.rel_path WHERE t.kind IS NOT NULL)
SELECT folder, rel_path, kind, bytes, CAST(floor(bytes / 1048576) AS BIGINT) AS size_mb,
       round(bytes / 1073741824.0, 1) AS size_gb
FROM o
"""

FOLDER_COMPLETENESS_SQL = f"""
WITH f AS (SELECT DISTINCT folder FROM file_inventory WHERE store = 'npexp' AND {_SESSION_START_SQL}),
k AS (SELECT folder, list(DISTINCT kind) AS present FROM (
        SELECT folder, {_KIND_SQL} AS kind FROM file_inventory
        WHERE store = 'npexp' AND rel_path <> '' AND NOT contains(rel_path, '/')) WHERE kind IN ('ephys', 'sync', 'stim', 'video')
      GROUP BY folder),
r AS (SELECT f.folder, CASE WHEN ends_with(f.folder, '_surface_channels') THEN ['ephys']
                           ELSE ['ephys', 'sync', 'stim', 'video'] END AS req, coalesce(k.present, []) AS present
      FROM f LEFT JOIN k USING (folder))
SELECT folder, list_filter(req, lambda x: NOT list_contains(present, x)) AS missing,
       len(list_filter(req, lambda x: NOT list_contains(present, x))) = 0 AS complete
FROM r
"""

SESSION_STORAGE_SUMMARY_SQL = f"""
WITH e AS (SELECT DISTINCT store, folder, rel_path, size FROM file_inventory
           WHERE store <> 'archive' AND NOT is_dir AND {_SESSION_START_SQL}),
a AS (SELECT DISTINCT folder, rel_path, size FROM file_inventory WHERE store = 'archive' AND NOT is_dir),
j AS (SELECT e.*, a.folder IS NOT NULL AS archived FROM e LEFT JOIN a USING (folder, rel_path, size))
SELECT store, folder, count(*) AS n_files, sum(size) AS total_bytes, count(*) FILTER (WHERE archived) AS n_archived,
       coalesce(sum(size) FILTER (WHERE archived), 0) AS archived_bytes,
       sum(size) - coalesce(sum(size) FILTER (WHERE archived), 0) AS unarchived_bytes,
       CASE WHEN sum(size) > 0 THEN coalesce(sum(size) FILTER (WHERE archived), 0) / sum(size) END AS archived_share
FROM j GROUP BY store, folder
"""
