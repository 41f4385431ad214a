"""Streaming jobs: final results equal their batch statements, and restarts add nothing."""

from __future__ import annotations

import os
import shutil
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from ephysflow.functions.names import is_session_name
from ephysflow.plans import streams
from ephysflow.streaming import jobs
from oracle import assert_same, data_root, duckdb_frame


@pytest.mark.parametrize("name", ["rig_event_ingest", "transfer_status_stream",
                                  "subject_state_stream", "spike_histogram_stream"])
def test_stream_matches_sql(spark, name):
    root = data_root("sf0.01")
    assert_same(getattr(streams, name)(spark, root), duckdb_frame(root, getattr(jobs, f"{name.upper()}_SQL")))


def test_rig_event_ingest_survives_restart(spark):
    """Events arriving in two files, a restart in between, and a replayed run: each id once."""
    work = tempfile.mkdtemp(prefix="ephysflow-test-")
    try:
        src = os.path.join(data_root("sf0.01"), "rig_events.parquet")
        root = os.path.join(work, "in")
        table_dir = os.path.join(root, "rig_events.parquet")
        os.makedirs(table_dir)
        con = duckdb.connect()
        con.execute(f"COPY (SELECT * FROM read_parquet('{src}') WHERE event_id % 2 = 0) "
                    f"TO '{table_dir}/part-0.parquet' (FORMAT parquet)")
        out, ckpt = os.path.join(work, "events"), os.path.join(work, "ckpt")
        jobs.ingest_rig_events(spark, root, out, ckpt)
        first = spark.read.parquet(out).count()
        # the second half arrives later, and its first rows repeat ids already written
        con.execute(f"COPY (SELECT * FROM read_parquet('{src}') WHERE event_id % 2 = 1 "
                    f"UNION ALL SELECT * FROM read_parquet('{src}') WHERE event_id % 2 = 0) "
                    f"TO '{table_dir}/part-1.parquet' (FORMAT parquet)")
        jobs.ingest_rig_events(spark, root, out, ckpt)
        jobs.ingest_rig_events(spark, root, out, ckpt)
        table = spark.read.parquet(out)
        n_ids = con.execute(f"SELECT count(DISTINCT event_id) FROM read_parquet('{src}')").fetchone()[0]
        assert first > 0
        assert table.count() == n_ids
        assert table.select("event_id").distinct().count() == n_ids
        assert table.where(F.col("subject") != F.trim("subject")).count() == 0
    finally:
        shutil.rmtree(work)


def test_spike_counts_survive_restart_and_replay(spark):
    """Spikes arriving in two files, a restart, a rerun, and one batch written twice: exact counts."""
    work = tempfile.mkdtemp(prefix="ephysflow-test-")
    try:
        src = os.path.join(data_root("sf0.01"), "spike_events.parquet")
        root = os.path.join(work, "in")
        table_dir = os.path.join(root, "spike_events.parquet")
        os.makedirs(table_dir)
        con = duckdb.connect()
        # the first file holds the spikes before 1000 s, the second the rest, late rows for early bins included
        con.execute(f"COPY (SELECT * FROM read_parquet('{src}') WHERE spike_time < 1000) "
                    f"TO '{table_dir}/part-0.parquet' (FORMAT parquet)")
        out, ckpt = os.path.join(work, "counts"), os.path.join(work, "ckpt")
        jobs.track_spike_counts(spark, root, out, ckpt)
        con.execute(f"COPY (SELECT * FROM read_parquet('{src}') WHERE spike_time >= 1000 "
                    f"UNION ALL SELECT * FROM read_parquet('{src}') WHERE spike_time < 1000 LIMIT 50) "
                    f"TO '{table_dir}/part-1.parquet' (FORMAT parquet)")
        jobs.track_spike_counts(spark, root, out, ckpt)
        jobs.track_spike_counts(spark, root, out, ckpt)
        # a replayed batch rewrites its own partition
        replay = spark.read.parquet(f"{table_dir}/part-1.parquet")
        jobs.write_partial_counts(replay, 1, out)
        got = jobs.current_spike_counts(spark, out)
        want = duckdb_frame(root, jobs.SPIKE_HISTOGRAM_STREAM_SQL)
        assert_same(got, want)
    finally:
        shutil.rmtree(work)


@pytest.mark.parametrize("name", ["rig_event_ingest", "transfer_status_stream", "subject_state_stream", "spike_histogram_stream"])
def test_streams_start_from_nothing(spark, tmp_path, name):
    """No rows at all, a first batch killed while writing, and tables whose rows the stream leaves out."""
    source, empty, useless = data_root("sf0.001"), tmp_path / "empty", tmp_path / "useless"
    nothing = {"rig_events": "session_id IS NULL", "spike_events": "false", "file_inventory": "store = 'npexp'"}
    for table, condition in nothing.items():
        rows = spark.read.parquet(f"{source}/{table}.parquet")
        rows.limit(0).write.parquet(f"{empty}/{table}.parquet")
        rows.where(condition).write.parquet(f"{useless}/{table}.parquet")
    for root in (empty, useless):
        want = duckdb_frame(str(root), getattr(jobs, f"{name.upper()}_SQL"))
        for written in ("rig_events", "transfer_status", "session_times", "spike_counts"):
            (tmp_path / root.name / "work" / written / "_temporary" / "0").mkdir(parents=True)
        assert_same(getattr(jobs, name)(spark, str(root), f"{tmp_path}/{root.name}/work"), want)


def test_transfer_triggers_are_sent_once(spark, tmp_path):
    """Archive copies arrive in two files, with a restart between and after them."""
    rows = spark.read.parquet(f"{data_root('sf0.001')}/file_inventory.parquet")
    expected = (rows.where((F.col("store") == "npexp") & ~F.col("is_dir") & is_session_name("folder"))
                .select("folder", "rel_path").distinct())
    folder = expected.groupBy("folder").count().where("count > 1").orderBy("folder").first().folder
    own = rows.where(F.col("folder") == folder).where("store = 'npexp'").dropDuplicates(["rel_path"])
    copies = own.withColumn("store", F.lit("archive"))
    half = F.xxhash64("rel_path") % 2 == 0
    table, work = f"{tmp_path}/in/file_inventory.parquet", f"{tmp_path}/work"
    own.union(copies.where(half)).coalesce(1).write.parquet(table)
    first = jobs.transfer_status_stream(spark, f"{tmp_path}/in", work).first()
    assert not first.complete and 0 <= first.n_arrived < first.n_expected
    copies.where(~half).union(copies.where(half)).coalesce(1).write.mode("append").parquet(table)
    for _ in range(2):
        last = jobs.transfer_status_stream(spark, f"{tmp_path}/in", work).first()
        assert last.complete and last.n_arrived == first.n_expected
    assert spark.read.parquet(f"{work}/transfer_triggers").count() == 1


def test_archive_may_be_listed_first_and_sessions_may_grow(spark, tmp_path):
    """Copies seen before their originals count once, and a session that grows again sends no second trigger."""
    table, work = f"{tmp_path}/in/file_inventory.parquet", f"{tmp_path}/work"
    session = "DRpilot_500001_20240101"

    def listing(*files: tuple[str, str]) -> None:
        rows = [(store, session, path, False) for store, path in files]
        spark.createDataFrame(rows, "store string, folder string, rel_path string, is_dir boolean").coalesce(1).write.mode(
            "append").parquet(table)

    def status() -> tuple | None:
        return jobs.transfer_status_stream(spark, f"{tmp_path}/in", work).first()

    listing(("archive", "a"), ("archive", "a"), ("archive", "other"))
    assert status() is None
    listing(("npexp", "a"), ("npexp", "a"))
    assert status() == (session, 1, 1, True)
    listing(("npexp", "b"), ("archive", "a"))
    assert status() == (session, 2, 1, False)
    listing(("archive", "b"))
    assert status() == (session, 2, 2, True)
    assert spark.read.parquet(f"{work}/transfer_triggers").count() == 1
