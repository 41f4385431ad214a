"""Rig history: workflow milestone events and raw rig logs.

Milestone events are small per session but arrive late, repeated and out of
order, so every job is written as an order-independent aggregate (latest
``ts`` wins, repeats collapse in ``max``) and gives the same answer in batch
and in the streaming forms of :mod:`ephysflow.streaming`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ephysflow.functions.names import TEST_MOUSE, trimmed
from ephysflow.functions.paths import is_top_level
from ephysflow.operators.intervals import join_spans

# The six workflow milestones in the order a session passes them, with the
# output column each becomes.
MILESTONES = (
    ("workflow_start_time", "workflow_start_time"),
    ("HeadFrameEntryTime", "head_frame_entry_time"),
    ("CartridgeLowerTime", "cartridge_lower_time"),
    ("ProbeInsertionStartTime", "probe_insertion_start_time"),
    ("HeadFrameExitTime", "head_frame_exit_time"),
    ("workflow_complete_time", "workflow_complete_time"),
)
RECORDED_WORKFLOWS = ("ephys", "hab")


def clean_events(events: DataFrame) -> DataFrame:
    """Events with the subject trimmed of surrounding white space."""
    return events.withColumn("subject", trimmed("subject"))


def dedupe_events(events: DataFrame) -> DataFrame:
    """One row per event id (repeated rows are identical), subject trimmed."""
    return clean_events(events).dropDuplicates(["event_id"])


def _seconds_between(a: Column, b: Column) -> Column:
    return (F.unix_micros(b) - F.unix_micros(a)) / F.lit(1e6)


def workflow_timeline(events: DataFrame) -> DataFrame:
    """One row per recorded session: latest time of each milestone and total duration."""
    ev = clean_events(events).where(F.col("session_id").isNotNull()
                                    & F.col("workflow").isin(*RECORDED_WORKFLOWS))
    aggs = [F.max("subject").alias("subject"), F.max("workflow").alias("workflow")]
    aggs += [F.max(F.when(F.col("event") == e, F.col("ts"))).alias(c) for e, c in MILESTONES]
    out = ev.groupBy("session_id").agg(*aggs)
    total = _seconds_between(F.col("workflow_start_time"), F.col("workflow_complete_time"))
    return out.withColumn("total_s", total)


def workflow_stage_durations(events: DataFrame) -> DataFrame:
    """One row per recorded session and stage between consecutive milestones, with its length.

    Stage ``i`` runs from milestone ``i`` to milestone ``i + 1`` of the
    timeline (start, head-frame entry, cartridge lowered, probe insertion,
    head-frame exit, completion).  ``seconds`` is null when either milestone
    is missing; a negative value flags milestones recorded out of order.
    Built from the timeline's one row per session with narrow operations only.
    """
    cols = [c for _, c in MILESTONES]
    stages = F.array(*[
        F.struct(F.lit(i + 1).alias("stage_index"), F.lit(cols[i]).alias("from_milestone"),
                 F.lit(cols[i + 1]).alias("to_milestone"),
                 _seconds_between(F.col(cols[i]), F.col(cols[i + 1])).alias("seconds"))
        for i in range(len(cols) - 1)])
    return (workflow_timeline(events)
            .select("session_id", "subject", "workflow", F.inline(stages)))


def session_times(events: DataFrame) -> DataFrame:
    """Latest event time per (subject, project, session, workflow), pretests and test mouse excluded."""
    ev = clean_events(events).where(F.col("session_id").isNotNull() & (F.col("workflow") != "pretest")
                                    & (F.col("subject") != TEST_MOUSE))
    return ev.groupBy("subject", "project", "session_id", "workflow").agg(F.max("ts").alias("t"))


def summarize_subjects(times: DataFrame, with_list: bool = True) -> DataFrame:
    """Latest hab, latest ephys, last session and the sessions of each (subject, project)."""
    def latest(cond: Column) -> Column:
        return F.max(F.when(cond, F.struct(F.col("t"), F.col("session_id")))).getField("session_id")

    aggs = [latest(F.col("workflow") == "hab").alias("latest_hab"),
            latest(F.col("workflow") == "ephys").alias("latest_ephys"),
            latest(F.col("workflow").isin("hab", "ephys")).alias("last_session")]
    if with_list:
        aggs.append(F.array_sort(F.collect_set("session_id")).alias("sessions"))
    else:
        aggs.append(F.count_distinct("session_id").alias("n_sessions"))
    return times.groupBy("subject", "project").agg(*aggs)


def subject_state(events: DataFrame) -> DataFrame:
    """Per subject and project: latest habituation, latest ephys, last session, session list."""
    return summarize_subjects(session_times(events))


def job_queue(events: DataFrame) -> DataFrame:
    """One queue entry per completed session: habituation to QC, ephys to upload."""
    done = events.where(F.col("session_id").isNotNull() & (F.col("event") == "workflow_complete_time")
                        & F.col("workflow").isin(*RECORDED_WORKFLOWS))
    queue = F.when(F.col("workflow") == "hab", "qc").otherwise("upload")
    return (done.groupBy(queue.alias("queue"), "session_id")
            .agg(F.max("ts").alias("completed_at"), F.max("received_at").alias("updated_at")))


def stale_outputs(events: DataFrame, files: DataFrame) -> DataFrame:
    """Session output pickles written before the session's latest workflow start."""
    starts = (events.where(F.col("session_id").isNotNull() & (F.col("event") == "workflow_start_time"))
              .groupBy(F.col("session_id").alias("folder")).agg(F.max("ts").alias("run_start")))
    pkls = (files.where((F.col("store") == "npexp") & ~F.col("is_dir") & is_top_level("rel_path")
                        & F.col("rel_path").endswith(".pkl"))
            .select("folder", "rel_path", "mtime").distinct())
    return (pkls.join(starts, "folder")
            .select("folder", "rel_path", "mtime", "run_start", (F.col("mtime") < F.col("run_start")).alias("stale")))


def recorded_spans(events: DataFrame) -> DataFrame:
    """Per session: first workflow start and last completion, null where it has none."""
    return events.where(F.col("session_id").isNotNull()).groupBy("session_id").agg(
        F.min(F.when(F.col("event") == "workflow_start_time", F.col("ts"))).alias("start"),
        F.max(F.when(F.col("event") == "workflow_complete_time", F.col("ts"))).alias("end"))


def workflow_spans(events: DataFrame, as_of: str = "2026-01-01 00:00:00") -> DataFrame:
    """Per session: first workflow start to last completion (``as_of``, in UTC, when not complete)."""
    return (recorded_spans(events).where(F.col("start").isNotNull())
            .withColumn("end", F.coalesce(F.col("end"), F.to_timestamp(F.lit(f"{as_of}+00:00")))))


def files_created_between(events: DataFrame, files: DataFrame,
                          as_of: str = "2026-01-01 00:00:00") -> DataFrame:
    """Every listed file created inside a session's workflow span (closed bounds).

    Overlapping spans each get the file.  Files and spans meet on blocks of
    time (see :mod:`ephysflow.operators.intervals`).
    """
    ents = (files.where(~F.col("is_dir") & F.col("ctime").isNotNull())
            .select("store", "folder", "rel_path", "ctime").distinct())
    return (join_spans(ents, "ctime", workflow_spans(events, as_of))
            .select("session_id", "store", "folder", "rel_path", "ctime"))


# --------------------------------------------------------------------------- rig logs

LOG_LINE = r"(?s)^(.*?) \| (.*?) \| (.*?) \| (.*?) \| (.*)\z"
LOG_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
LOG_LOCATION = r"^([^ ]+):([0-9]+) ([^ ]+) ([^ ]+)\z"


def parse_log_lines(logs: DataFrame) -> DataFrame:
    """Every raw line with its parsed fields and an ``ok`` flag."""
    v = F.col("value")
    part = [F.regexp_extract(v, LOG_LINE, i) for i in range(1, 6)]
    loc = part[3]
    ts = F.try_to_timestamp(F.concat(part[0], F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ssxxx"))
    line = F.regexp_extract(loc, LOG_LOCATION, 2).try_cast("int")
    ok = (v.rlike(LOG_LINE) & part[0].rlike(LOG_TIME) & ts.isNotNull()
          & loc.rlike(LOG_LOCATION) & line.isNotNull())
    return logs.select(
        "value", F.coalesce(ok, F.lit(False)).alias("ok"), ts.alias("ts"),
        part[1].alias("logger"), part[2].alias("level"),
        F.regexp_extract(loc, LOG_LOCATION, 1).alias("file"), line.alias("line"),
        F.regexp_extract(loc, LOG_LOCATION, 3).alias("function"),
        F.regexp_extract(loc, LOG_LOCATION, 4).alias("thread"), part[4].alias("message"))


LOG_COLUMNS = ("ts", "logger", "level", "file", "line", "function", "thread", "message")


def log_ingest(logs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(records, quarantine)``: typed log records and the raw lines that do not parse."""
    parsed = parse_log_lines(logs)
    return (parsed.where(F.col("ok")).select(*LOG_COLUMNS),
            parsed.where(~F.col("ok")).select("value"))


def log_level_counts(logs: DataFrame) -> DataFrame:
    """Parsed log records per hour, logger and level."""
    records, _ = log_ingest(logs)
    return (records.groupBy(F.timestamp_seconds(F.floor(F.unix_seconds("ts") / 3600) * 3600).alias("hour"), "logger", "level")
            .agg(F.count(F.lit(1)).alias("n")))


def session_log_issues(logs: DataFrame, events: DataFrame) -> DataFrame:
    """Per recorded session, the warnings and errors logged between its first and last event.

    Logs name no session, so a record counts for every session that ran at its
    time.  Records are counted by second first: a burst of errors is one row.
    """
    hour = 3600
    error = F.col("level").isin("ERROR", "CRITICAL")
    issues = (log_ingest(logs)[0].where(error | (F.col("level") == "WARNING"))
              .groupBy("ts").agg(F.count_if(~error).alias("warnings"), F.count_if(error).alias("errors"))
              .withColumn("hour", F.floor(F.unix_seconds("ts") / hour)))
    spans = (events.where("session_id is not null").groupBy("session_id")
             .agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
             .withColumn("hour", F.explode(F.sequence(F.floor(F.unix_seconds("first") / hour),
                                                      F.floor(F.unix_seconds("last") / hour)))))
    meets = (spans["hour"] == issues["hour"]) & F.col("ts").between(F.col("first"), F.col("last"))
    return (spans.join(issues, meets, "left").groupBy("session_id")
            .agg(F.coalesce(F.sum("warnings"), F.lit(0)).alias("n_warnings"),
                 F.coalesce(F.sum("errors"), F.lit(0)).alias("n_errors"),
                 F.min(F.when(F.col("errors") > 0, F.col("ts"))).alias("first_error_at")))


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables stating what each job returns.

WORKFLOW_TIMELINE_SQL = """
WITH e AS (SELECT * FROM rig_events WHERE session_id IS NOT NULL AND workflow IN ('ephys', 'hab')),
g AS (SELECT session_id, max(trim(subject)) AS subject, max(workflow) AS workflow,
             max(ts) FILTER (WHERE event = 'workflow_start_time') AS workflow_start_time,
             max(ts) FILTER (WHERE event = 'HeadFrameEntryTime') AS head_frame_entry_time,
             max(ts) FILTER (WHERE event = 'CartridgeLowerTime') AS cartridge_lower_time,
             max(ts) FILTER (WHERE event = 'ProbeInsertionStartTime') AS probe_insertion_start_time,
             max(ts) FILTER (WHERE event = 'HeadFrameExitTime') AS head_frame_exit_time,
             max(ts) FILTER (WHERE event = 'workflow_complete_time') AS workflow_complete_time
      FROM e GROUP BY session_id)
SELECT *, (epoch_us(workflow_complete_time) - epoch_us(workflow_start_time)) / 1e6 AS total_s FROM g
"""

SUBJECT_STATE_SQL = """
WITH e AS (SELECT trim(subject) AS subject, project, session_id, workflow, ts FROM rig_events
           WHERE session_id IS NOT NULL AND workflow <> 'pretest' AND trim(subject) <> '366122'),
t AS (SELECT subject, project, session_id, workflow, max(ts) AS t FROM e GROUP BY ALL)
SELECT subject, project,
       arg_max(session_id, (t, session_id)) FILTER (WHERE workflow = 'hab') AS latest_hab,
       arg_max(session_id, (t, session_id)) FILTER (WHERE workflow = 'ephys') AS latest_ephys,
       arg_max(session_id, (t, session_id)) FILTER (WHERE workflow IN ('hab', 'ephys')) AS last_session,
       list_sort(list(DISTINCT session_id)) AS sessions
FROM t GROUP BY subject, project
"""

JOB_QUEUE_SQL = """
SELECT CASE WHEN workflow = 'hab' THEN 'qc' ELSE 'upload' END AS queue, session_id,
       max(ts) AS completed_at, max(received_at) AS updated_at
FROM rig_events WHERE session_id IS NOT NULL AND event = 'workflow_complete_time' AND workflow IN ('hab', 'ephys')
GROUP BY ALL
"""

STALE_OUTPUTS_SQL = """
WITH s AS (SELECT session_id AS folder, max(ts) AS run_start FROM rig_events
           WHERE session_id IS NOT NULL AND event = 'workflow_start_time' GROUP BY 1),
p AS (SELECT DISTINCT folder, rel_path, mtime FROM file_inventory
      WHERE store = 'npexp' AND NOT is_dir AND rel_path <> '' AND NOT contains(rel_path, '/') AND ends_with(rel_path, '.pkl'))
SELECT p.folder, p.rel_path, p.mtime, s.run_start, p.mtime < s.run_start AS stale FROM p JOIN s USING (folder)
"""

FILES_CREATED_BETWEEN_SQL = """
WITH s AS (SELECT session_id, min(ts) FILTER (WHERE event = 'workflow_start_time') AS start,
                  coalesce(max(ts) FILTER (WHERE event = 'workflow_complete_time'), TIMESTAMPTZ '2026-01-01 00:00:00+00') AS "end"
           FROM rig_events WHERE session_id IS NOT NULL GROUP BY session_id),
e AS (SELECT DISTINCT store, folder, rel_path, ctime FROM file_inventory WHERE NOT is_dir AND ctime IS NOT NULL)
SELECT s.session_id, e.store, e.folder, e.rel_path, e.ctime FROM e JOIN s
  ON s.start IS NOT NULL AND e.ctime >= s.start AND e.ctime <= s."end"
"""

_LOG_PARSE_SQL = r"""
p AS (SELECT value, regexp_extract(value, '(?s)^(.*?) \| (.*?) \| (.*?) \| (.*?) \| (.*)$', ['t', 'logger', 'level', 'loc', 'message']) AS m
      FROM rig_logs),
q AS (SELECT value, m, regexp_extract(m.loc, '^([^ ]+):([0-9]+) ([^ ]+) ([^ ]+)$', ['file', 'line', 'function', 'thread']) AS l,
             try_strptime(m.t, '%Y-%m-%d %H:%M:%S') AS ts
      FROM p),
r AS (SELECT ts, m.logger AS logger, m.level AS level, l.file AS file, TRY_CAST(l.line AS INTEGER) AS line,
             l.function AS function, l.thread AS thread, m.message AS message,
             regexp_matches(value, '(?s)^(.*?) \| (.*?) \| (.*?) \| (.*?) \| (.*)$')
             AND regexp_full_match(m.t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             AND ts IS NOT NULL AND regexp_full_match(m.loc, '[^ ]+:[0-9]+ [^ ]+ [^ ]+')
             AND TRY_CAST(l.line AS INTEGER) IS NOT NULL AS ok
      FROM q)"""

LOG_INGEST_SQL = f"""
WITH {_LOG_PARSE_SQL}
SELECT ts, logger, level, file, line, function, thread, message FROM r WHERE ok
"""

LOG_LEVEL_COUNTS_SQL = f"""
WITH {_LOG_PARSE_SQL}
SELECT date_trunc('hour', ts) AS hour, logger, level, count(*) AS n FROM r WHERE ok GROUP BY ALL
"""

WORKFLOW_STAGE_DURATIONS_SQL = f"""
WITH t AS ({WORKFLOW_TIMELINE_SQL})
SELECT session_id, subject, workflow, 1 AS stage_index, 'workflow_start_time' AS from_milestone,
       'head_frame_entry_time' AS to_milestone,
       (epoch_us(head_frame_entry_time) - epoch_us(workflow_start_time)) / 1e6 AS seconds FROM t
UNION ALL SELECT session_id, subject, workflow, 2, 'head_frame_entry_time', 'cartridge_lower_time',
       (epoch_us(cartridge_lower_time) - epoch_us(head_frame_entry_time)) / 1e6 FROM t
UNION ALL SELECT session_id, subject, workflow, 3, 'cartridge_lower_time', 'probe_insertion_start_time',
       (epoch_us(probe_insertion_start_time) - epoch_us(cartridge_lower_time)) / 1e6 FROM t
UNION ALL SELECT session_id, subject, workflow, 4, 'probe_insertion_start_time', 'head_frame_exit_time',
       (epoch_us(head_frame_exit_time) - epoch_us(probe_insertion_start_time)) / 1e6 FROM t
UNION ALL SELECT session_id, subject, workflow, 5, 'head_frame_exit_time', 'workflow_complete_time',
       (epoch_us(workflow_complete_time) - epoch_us(head_frame_exit_time)) / 1e6 FROM t
"""
