"""Streaming jobs: rig event ingest, transfer status, subject state, spike histogram."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ephysflow.functions import names
from ephysflow.operators import history, storage
from ephysflow.session import exists
from ephysflow.sources.tables import STREAM_SCHEMAS, read_stream


def _run(stream: DataFrame, write_batch, checkpoint: str, output_mode: str = "update") -> None:
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _write_batch_rows(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write a micro-batch as its own partition, which a replay of the batch replaces."""
    (batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def _read_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What the micro-batches have written so far.

    Before the first one, and where batches had nothing to write or were
    killed while writing, there are no files to take a schema from.
    """
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)


# --------------------------------------------------------------------------- rig events

def ingest_rig_events(spark: SparkSession, root: str, table: str, checkpoint: str) -> None:
    """Append the rig milestone stream to ``table``, each event id exactly once.

    Each micro-batch is deduplicated on ``event_id`` and anti-joined against
    the ids that other batches have written (a pruned scan), so no streaming
    state grows with the number of events.  A batch replayed after a failure
    replaces what it has written.  Late rows are never dropped.
    """
    stream = read_stream(spark, root, "rig_events")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        before = _read_written(spark, table, "event_id long, batch_id long").where(F.col("batch_id") != batch_id)
        _write_batch_rows(history.dedupe_events(batch).join(before, "event_id", "left_anti"), batch_id, table)

    _run(stream, write_batch, checkpoint, "append")


def rig_event_ingest(spark: SparkSession, root: str, work: str) -> DataFrame:
    """Run the rig event ingest into ``work`` and return the event table."""
    table = f"{work}/rig_events"
    ingest_rig_events(spark, root, table, f"{work}/_checkpoints/rig_events")
    return _read_written(spark, table, STREAM_SCHEMAS["rig_events"]).drop("batch_id")


# --------------------------------------------------------------------------- transfer status

STATUS = "folder string, n_expected long, n_arrived long"


def new_transfers(files: DataFrame, parts: int = 32) -> DataFrame:
    """How many files of each session each micro-batch adds to the expected and to the arrived ones.

    ``files`` is a streamed listing.  Files on the working store are expected,
    and arrive when the archive lists the same path.  Each file counts once,
    whichever listing comes first.  The state holds the paths seen so far, in
    ``parts`` for each session, so a session with very many files is dealt out.
    """
    def count(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        expected, archived = map(set, state.get if state.exists else ([], []))
        before = len(expected), len(expected & archived)
        for batch in batches:
            expected.update(batch.rel_path[~batch.archived])
            archived.update(batch.rel_path[batch.archived])
        state.update((list(expected), list(archived)))
        yield pd.DataFrame({"folder": [key[0]], "n_expected": [len(expected) - before[0]],
                            "n_arrived": [len(expected & archived) - before[1]]})

    archived = F.col("store") == "archive"
    listed = (files.where((archived | ((F.col("store") == "npexp") & ~F.col("is_dir"))) & names.is_session_name("folder"))
              .select("folder", "rel_path", archived.alias("archived"),
                      F.pmod(F.xxhash64("rel_path"), F.lit(parts)).alias("part")))
    return listed.groupBy("folder", "part").applyInPandasWithState(
        count, STATUS, "expected array<string>, archived array<string>", "update", GroupStateTimeout.NoTimeout)


def transfer_totals(written: DataFrame) -> DataFrame:
    """Expected and arrived files per session over all micro-batches."""
    return (written.groupBy("folder").agg(F.sum("n_expected").alias("n_expected"), F.sum("n_arrived").alias("n_arrived"))
            .where("n_expected > 0").withColumn("complete", F.col("n_arrived") == F.col("n_expected")))


def track_transfers(spark: SparkSession, root: str, status: str, triggers: str, checkpoint: str) -> None:
    """Follow the listings of working store and archive, and send a trigger for each complete session.

    Each micro-batch reads new listings only, and writes what they add.  A
    session gets its trigger once, when all its files listed so far have
    arrived.  A batch replayed after a failure replaces what it has written.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _write_batch_rows(batch.groupBy("folder").agg(F.sum("n_expected").alias("n_expected"),
                                                      F.sum("n_arrived").alias("n_arrived")), batch_id, status)
        written = _read_written(spark, status, f"{STATUS}, batch_id long").where(F.col("batch_id") <= batch_id)
        sent = _read_written(spark, triggers, "folder string, batch_id long").where(F.col("batch_id") < batch_id)
        done = transfer_totals(written).where("complete").join(sent, "folder", "left_anti")
        _write_batch_rows(storage.trigger_record(done), batch_id, triggers)

    _run(new_transfers(read_stream(spark, root, "file_inventory")), write_batch, checkpoint)


def transfer_status_stream(spark: SparkSession, root: str, work: str) -> DataFrame:
    """Run the transfer tracker into ``work`` and return the status per session."""
    status = f"{work}/transfer_status"
    track_transfers(spark, root, status, f"{work}/transfer_triggers", f"{work}/_checkpoints/transfer_status")
    return transfer_totals(_read_written(spark, status, STATUS))


# --------------------------------------------------------------------------- subject state

def track_subjects(spark: SparkSession, root: str, table: str, checkpoint: str) -> None:
    """Keep the latest event time per (subject, project, session, workflow) current."""
    ev = read_stream(spark, root, "rig_events")
    ev = history.clean_events(ev).where(F.col("session_id").isNotNull() & (F.col("workflow") != "pretest")
                                        & (F.col("subject") != names.TEST_MOUSE))
    times = ev.groupBy("subject", "project", "session_id", "workflow").agg(F.max("ts").alias("t"))
    _run(times, lambda b, i: _write_batch_rows(b, i, table), checkpoint)


def subject_state_stream(spark: SparkSession, root: str, work: str) -> DataFrame:
    """Run the subject tracker into ``work`` and return the per-subject state."""
    table = f"{work}/session_times"
    track_subjects(spark, root, table, f"{work}/_checkpoints/subject_state")
    written = "subject string, project string, session_id string, workflow string, t timestamp"
    times = (_read_written(spark, table, written).groupBy("subject", "project", "session_id", "workflow")
             .agg(F.max("t").alias("t")))
    return history.summarize_subjects(times, with_list=False)


# --------------------------------------------------------------------------- spike histogram

def spike_count_rows(spikes: DataFrame) -> DataFrame:
    """Spike rows counted per (session, probe, second); probe = first character of the unit name."""
    return (spikes.groupBy("session_id", F.substring("unit_name", 1, 1).alias("probe"),
                           F.floor("spike_time").cast("long").alias("second"))
            .agg(F.count(F.lit(1)).alias("n_spikes")))


def write_partial_counts(batch: DataFrame, batch_id: int, table: str) -> None:
    """Write one micro-batch's counts as the ``batch_id`` partition of ``table``.

    Only that partition is replaced (dynamic partition overwrite), so a batch
    replayed after a failure rewrites its own counts and nothing is counted
    twice.
    """
    (spike_count_rows(batch).withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(table))


def track_spike_counts(spark: SparkSession, root: str, table: str, checkpoint: str) -> None:
    """Spike counts per (session, probe, second), extended as spike rows arrive.

    No streaming state is kept: each micro-batch counts its own rows
    (partially aggregated per task, one shuffle) and writes them as its own
    partition of ``table``.  The current count of a bin is the sum over all
    partitions, so rows arriving late for an old bin simply add to it, and
    the state store does not grow with every second of every recording.
    """
    spikes = read_stream(spark, root, "spike_events")
    _run(spikes, lambda b, i: write_partial_counts(b, i, table), checkpoint, "append")


def current_spike_counts(spark: SparkSession, table: str) -> DataFrame:
    """Counts per (session, probe, second) over every batch written so far."""
    return (_read_written(spark, table, "session_id string, probe string, second long, n_spikes long")
            .groupBy("session_id", "probe", "second")
            .agg(F.sum("n_spikes").cast("long").alias("n_spikes")))


def spike_histogram_stream(spark: SparkSession, root: str, work: str) -> DataFrame:
    """Run the spike counter into ``work`` and return the counts per bin."""
    table = f"{work}/spike_counts"
    track_spike_counts(spark, root, table, f"{work}/_checkpoints/spike_counts")
    return current_spike_counts(spark, table)


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables stating each stream's final result.

RIG_EVENT_INGEST_SQL = """
SELECT DISTINCT ON (event_id) event_id, session_id, trim(subject) AS subject, project, workflow, event, ts, received_at
FROM rig_events ORDER BY event_id, received_at
"""

TRANSFER_STATUS_STREAM_SQL = """
WITH e AS (SELECT DISTINCT folder, rel_path FROM file_inventory
           WHERE store = 'npexp' AND NOT is_dir AND regexp_full_match(folder, '(DRpilot|[0-9]{10})_[0-9]{6}_[0-9]{8}')),
a AS (SELECT DISTINCT folder, rel_path FROM file_inventory WHERE store = 'archive')
SELECT e.folder, count(*) AS n_expected, count(a.rel_path) AS n_arrived, count(*) = count(a.rel_path) AS complete
FROM e LEFT JOIN a USING (folder, rel_path) GROUP BY e.folder
"""

SUBJECT_STATE_STREAM_SQL = """
WITH e AS (SELECT trim(subject) AS subject, project, session_id, workflow, ts FROM rig_events
           WHERE session_id IS NOT NULL AND workflow <> 'pretest' AND trim(subject) <> '366122'),
t AS (SELECT subject, project, session_id, workflow, max(ts) AS t FROM e GROUP BY ALL)
SELECT subject, project,
       arg_max(session_id, (t, session_id)) FILTER (WHERE workflow = 'hab') AS latest_hab,
       arg_max(session_id, (t, session_id)) FILTER (WHERE workflow = 'ephys') AS latest_ephys,
       arg_max(session_id, (t, session_id)) FILTER (WHERE workflow IN ('hab', 'ephys')) AS last_session,
       count(DISTINCT session_id) AS n_sessions
FROM t GROUP BY subject, project
"""

SPIKE_HISTOGRAM_STREAM_SQL = """
SELECT session_id, left(unit_name, 1) AS probe, CAST(floor(spike_time) AS BIGINT) AS second, count(*) AS n_spikes
FROM spike_events GROUP BY ALL
"""
