"""Writers: partitioned tables, quarantines, text files without trailing newline, idempotent upserts."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from ephysflow.plans import outputs
from oracle import data_root


@pytest.fixture()
def work():
    path = tempfile.mkdtemp(prefix="ephysflow-out-")
    yield path
    shutil.rmtree(path)


def test_spike_ingest_outputs(spark, work):
    root = data_root("sf0.01")
    repeated = outputs.run_spike_ingest(spark, root, work)
    clean = spark.read.parquet(f"{work}/spikes")
    raw = spark.read.parquet(f"{root}/spike_events.parquet")
    quarantine = spark.read.parquet(f"{work}/spikes_quarantine")
    assert glob.glob(f"{work}/spikes/session_id=*")
    assert repeated > 0
    assert clean.count() + repeated <= raw.count()
    assert quarantine.count() > 0
    assert clean.groupBy("session_id", "unit_name", "t_us").count().where("count > 1").count() == 0
    # range-partitioned writes: no session is scattered over every task's files
    n_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    per_session = [len(glob.glob(f"{d}/*.parquet")) for d in glob.glob(f"{work}/spikes/session_id=*")]
    assert per_session and sum(per_session) <= len(per_session) + n_tasks


def test_text_files_have_no_trailing_newline(spark, work):
    df = spark.createDataFrame([("a", "x\ny"), ("b", "z")], "k string, text string")
    outputs.write_text_files(df, "k", "text", work)
    assert open(f"{work}/a").read() == "x\ny"
    assert open(f"{work}/b").read() == "z"


def test_trigger_files(spark, work):
    outputs.run_trigger_files(spark, data_root("sf0.01"), work)
    files = sorted(os.listdir(f"{work}/triggers"))
    assert files and all(f.endswith(".ecp") for f in files)
    body = open(f"{work}/triggers/{files[0]}").read()
    assert body == f"sessionid: {files[0][:-4]}\nlocation: 'incoming'"


def test_upsert_is_idempotent(spark, work):
    t0 = dt.datetime(2024, 1, 1)
    first = spark.createDataFrame([("a", 1, t0), ("b", 1, t0)], "k string, v int, ts timestamp")
    outputs.upsert(spark, first, None, f"{work}/v1", ["k"], "ts")
    later = spark.createDataFrame([("a", 2, t0 + dt.timedelta(days=1))], "k string, v int, ts timestamp")
    outputs.upsert(spark, later, f"{work}/v1", f"{work}/v2", ["k"], "ts")
    outputs.upsert(spark, later, f"{work}/v2", f"{work}/v3", ["k"], "ts")
    got = {r.k: r.v for r in spark.read.parquet(f"{work}/v3").collect()}
    assert got == {"a": 2, "b": 1}


def test_config_intake_outputs(spark, work):
    outputs.run_config_intake(spark, data_root("sf0.01"), None, work)
    good = spark.read.parquet(f"{work}/configs")
    bad = spark.read.parquet(f"{work}/configs_quarantine")
    assert good.count() > 0 and bad.count() > 0
    assert bad.where(F.col("errors").isNull()).count() == 0


def test_rejected_registration_writes_nothing(spark, work):
    accepted = outputs.run_session_registration(spark, data_root("sf0.01"), f"{work}/registry")
    assert accepted is False
    assert not os.path.exists(f"{work}/registry")


def _write_inventory(spark, root, rows):
    schema = ("store string, folder string, rel_path string, size long, mtime timestamp, "
              "ctime timestamp, is_dir boolean, is_symlink boolean")
    spark.createDataFrame(rows, schema).write.parquet(f"{root}/file_inventory.parquet")


def test_tiering_outputs(spark, work):
    ts = dt.datetime(2024, 1, 1)
    gb = 1 << 30
    rows = [("npexp", f"DRpilot_500000_2024010{i}", "a.dat", size * gb, ts, ts, False, False)
            for i, size in ((3, 3000), (1, 2500), (2, 1200), (4, 1100), (5, 999))]
    rows.append(rows[0])  # listed twice
    tables = f"{work}/tables"
    _write_inventory(spark, tables, rows)
    outputs.run_tiering_plan(spark, tables, f"{work}/out", source_root="/stores/npexp/")
    plan = spark.read.parquet(f"{work}/out/tiering_plan").orderBy("cum_bytes").collect()
    assert [r.folder for r in plan] == ["DRpilot_500000_20240101", "DRpilot_500000_20240102",
                                        "DRpilot_500000_20240103"]
    text = open(f"{work}/out/tiering_manifest/tiering_plan.txt").read()
    assert text == "\n".join(f"/stores/npexp/{r.folder}" for r in plan)


def test_restore_and_working_store_plans(spark, work):
    root = data_root("sf0.01")
    outputs.run_restore_plan(spark, root, work, max_tb=1)
    outputs.run_working_store_cleanup(spark, root, work)
    restore = spark.read.parquet(f"{work}/restore_plan")
    assert restore.where(F.col("cum_bytes") - F.col("size_bytes") >= 1 << 40).count() == 0
    cleanup = spark.read.parquet(f"{work}/working_store_cleanup_plan")
    assert set(cleanup.columns) == {"folder", "rel_path", "size", "reason"}
    assert cleanup.groupBy("folder", "rel_path").count().where("count > 1").count() == 0


def test_session_readiness_outputs(spark, work):
    outputs.run_session_readiness(spark, data_root("sf0.01"), work)
    ready = spark.read.parquet(f"{work}/session_readiness")
    want = sorted(f"{r.folder}.ecp" for r in ready.where("ready").collect())
    got = sorted(os.listdir(f"{work}/ready_triggers")) if os.path.exists(f"{work}/ready_triggers") else []
    assert got == want
    for name in got:
        assert open(f"{work}/ready_triggers/{name}").read() == \
            f"sessionid: {name[:-4]}\nlocation: 'incoming'"


FORMS_SCHEMA = ("folder string, project string, session_type string, ephys_day int, perturbation_day int, "
                "is_production boolean, is_split_recording boolean, is_context_naive boolean, "
                "is_injection_perturbation boolean, is_opto_perturbation boolean, is_deep_insertion boolean, "
                "probe_letters_to_skip string, surface_recording_probe_letters_to_skip string, "
                "submitted_at timestamp")


def test_ready_session_gets_a_trigger_file(spark, work):
    ts = dt.datetime(2024, 1, 5)
    ready, split, uploaded = "DRpilot_500000_20240105", "DRpilot_500000_20240106", "DRpilot_500000_20240107"
    rows = []
    for folder in (ready, split, uploaded):
        rows += [("npexp", folder, "Record Node 101", 0, ts, ts, True, False),
                 ("npexp", folder, "Record Node 101/settings.xml", 10, ts, ts, False, False),
                 ("npexp", folder, f"{folder}.h5", 10, ts, ts, False, False),
                 ("npexp", folder, f"{folder}.hdf5", 10, ts, ts, False, False),
                 ("npexp", folder, f"{folder}.behavior.mp4", 10, ts, ts, False, False)]
    rows.append(("npexp", "DRpilot_500000_20240108", "x.h5", 10, ts, ts, False, False))  # no ephys data
    tables = f"{work}/tables"
    _write_inventory(spark, tables, rows)
    forms = [(f, "DynamicRouting", "ephys", None, None, None, f == split, None, None, None, None, "", "", ts)
             for f in (ready, split, uploaded)]
    spark.createDataFrame(forms, FORMS_SCHEMA).write.parquet(f"{tables}/session_forms.parquet")
    spark.createDataFrame([(f"uploads/main/{uploaded}/upload.csv", "acq-datetime\n2024-01-07 10:00:00")],
                          "doc_path string, body string").write.parquet(f"{tables}/share_docs.parquet")
    outputs.run_session_readiness(spark, tables, f"{work}/out")
    got = {r.folder: (r.ready, r.reasons) for r in spark.read.parquet(f"{work}/out/session_readiness").collect()}
    assert got[ready] == (True, [])
    assert got[split] == (False, ["split"])
    assert got[uploaded] == (False, ["uploaded"])
    assert got["DRpilot_500000_20240108"][0] is False
    assert os.listdir(f"{work}/out/ready_triggers") == [f"{ready}.ecp"]
    assert open(f"{work}/out/ready_triggers/{ready}.ecp").read() == f"sessionid: {ready}\nlocation: 'incoming'"


def test_upload_manifest_texts_with_stamp(spark, work):
    outputs.run_upload_manifests(spark, data_root("sf0.01"), work, stamp=dt.datetime(2024, 3, 5, 7, 9))
    names = os.listdir(f"{work}/manifest_text")
    assert names and all(n.endswith("_2024-03-05_0709.txt") for n in names)
    from ephysflow.plans import storage as storage_jobs

    want = {r.folder: r.text for r in storage_jobs.manifest_text(spark, data_root("sf0.01")).collect()}
    got = {n[:-len("_2024-03-05_0709.txt")]: open(f"{work}/manifest_text/{n}").read() for n in names}
    assert got == want


def test_log_cleanup_stimulus_queue_and_catalog_outputs(spark, work):
    root = data_root("sf0.01")
    read = spark.read.parquet

    outputs.run_log_ingest(spark, root, work)
    n_lines = read(f"{root}/rig_logs.parquet").count()
    n_parsed, n_bad = read(f"{work}/rig_logs").count(), read(f"{work}/rig_logs_quarantine").count()
    assert n_parsed > 0 and n_parsed + n_bad == n_lines

    outputs.run_incoming_cleanup(spark, root, work)
    plan = read(f"{work}/incoming_cleanup_plan")
    per_folder = read(f"{work}/reclaimable")
    assert plan.count() > 0
    assert per_folder.agg(F.sum("bytes")).first()[0] == plan.agg(F.sum("size")).first()[0]

    outputs.run_stimulus_outputs(spark, root, work)
    assert glob.glob(f"{work}/sweeps/session_id=*")
    assert read(f"{work}/frame_lists").count() == read(f"{root}/stim_blocks.parquet").count()

    outputs.run_job_queue(spark, root, None, f"{work}/queue1")
    outputs.run_job_queue(spark, root, f"{work}/queue1", f"{work}/queue2")
    q1, q2 = read(f"{work}/queue1"), read(f"{work}/queue2")
    assert q1.count() > 0 and q1.exceptAll(q2).count() == 0 and q2.exceptAll(q1).count() == 0
    assert q2.groupBy("queue", "session_id").count().where("count > 1").count() == 0

    outputs.run_catalog(spark, root, f"{work}/catalog")
    cat = read(f"{work}/catalog")
    assert cat.count() > 0 and cat.groupBy("folder").count().where("count > 1").count() == 0


def test_inventory_partitioned_by_store_gives_the_same_answers(spark, work):
    from ephysflow.plans import storage as storage_jobs

    root = data_root("sf0.01")
    outputs.write_inventory_by_store(spark, root, work)
    stores = {d for d in os.listdir(f"{work}/file_inventory.parquet") if d.startswith("store=")}
    assert {"store=npexp", "store=archive", "store=incoming"} <= stores
    for job in (storage_jobs.transfer_status, storage_jobs.incoming_cleanup_plan, storage_jobs.tiering_plan):
        a, b = job(spark, root), job(spark, work)
        cols = sorted(a.columns)
        assert a.select(cols).exceptAll(b.select(cols)).count() == 0
        assert b.select(cols).exceptAll(a.select(cols)).count() == 0
    plan = storage_jobs.transfer_status(spark, work)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(store" in plan
    # the streaming file source reads the partitioned folder too
    from ephysflow.plans import streams

    cols = ["folder", "n_expected", "n_arrived", "complete"]
    streamed = streams.transfer_status_stream(spark, work).select(cols)
    batch = storage_jobs.transfer_status(spark, root).select(cols)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_command_line_runs_a_job(spark, work):
    import pytest as _pytest

    from ephysflow.__main__ import find_job, main
    from ephysflow.plans import spikes as spike_jobs

    root = data_root("sf0.01")
    main(["spikes.opto_durations", root, f"{work}/durations"])
    written = spark.read.parquet(f"{work}/durations")
    assert written.exceptAll(spike_jobs.opto_durations(spark, root)).count() == 0
    assert written.count() == spike_jobs.opto_durations(spark, root).count()
    with _pytest.raises(ValueError):
        find_job("spikes.no_such_job")
    with _pytest.raises(ValueError):
        find_job("nowhere.trial_psth")

    from ephysflow.__main__ import find_step

    main(["outputs.run_log_ingest", root, f"{work}/logs"])
    n_lines = spark.read.parquet(f"{root}/rig_logs.parquet").count()
    assert (spark.read.parquet(f"{work}/logs/rig_logs").count()
            + spark.read.parquet(f"{work}/logs/rig_logs_quarantine").count()) == n_lines
    with _pytest.raises(ValueError):
        find_step("outputs.run_config_intake")  # needs the current config table as well
