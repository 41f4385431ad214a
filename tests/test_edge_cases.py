"""Small hand-built inputs with known answers, including odd rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Row
from pyspark.sql import functions as F

from ephysflow.operators import catalog, rig, spikes, stimuli, storage

TS = dt.datetime(2024, 1, 1, 12, 0, 0)
GB = 1 << 30


def _files(spark, rows):
    schema = ("store string, folder string, rel_path string, size long, mtime timestamp, "
              "ctime timestamp, is_dir boolean, is_symlink boolean")
    return spark.createDataFrame(rows, schema)


def test_extract_times_closed_window(spark):
    sp = spark.createDataFrame([("s", "A-1", t) for t in (0.0, 1.0, 1.5, 2.0, 2.0000001)],
                               "session_id string, unit_name string, spike_time double")
    got = spikes.extract_times(sp, 1.0, 2.0).collect()
    assert [r.times for r in got] == [[1.0, 1.5, 2.0]]


def test_align_spikes_half_open(spark):
    sp = spark.createDataFrame([("s", "A-1", t) for t in (0.5, 1.0, 1.5)],
                               "session_id string, unit_name string, spike_time double")
    tr = spark.createDataFrame([("s", 0, 1.0), ("s", 1, None), ("other", 2, 1.0)],
                               "session_id string, trial_index long, stim_start_time double")
    got = sorted(r.offset_us for r in spikes.align_spikes(sp, tr, 500_000, 500_000).collect())
    assert got == [-500_000, 0]


def test_align_spikes_repeats_and_overlaps(spark):
    # an exactly repeated spike row and two overlapping trials
    sp = spark.createDataFrame([("s", "A-1", 1.2), ("s", "A-1", 1.2)],
                               "session_id string, unit_name string, spike_time double")
    tr = spark.createDataFrame([("s", 0, 1.0), ("s", 1, 1.1)],
                               "session_id string, trial_index long, stim_start_time double")
    assert spikes.align_spikes(sp, tr).count() == 4


def test_tiering_includes_crossing_session(spark):
    rows = []
    for i, gb in enumerate((3000, 2000, 1500, 1200)):
        folder = f"DRpilot_500000_2024010{i + 1}"
        rows.append(("npexp", folder, "a.dat", gb * GB, TS, TS, False, False))
        rows.append(("npexp", folder, "a.dat", gb * GB, TS, TS, False, False))  # listed twice
    rows.append(("npexp", "DRpilot_500000_20240230", "a.dat", 4000 * GB, TS, TS, False, False))  # no such date
    got = storage.tiering_plan(_files(spark, rows)).orderBy("date").collect()
    assert [r.folder[-8:] for r in got] == ["20240101", "20240102", "20240103"]
    assert got[-1].cum_bytes == 6500 * GB


def test_restore_plan_cap(spark):
    rows = [("vast", f"f{i}", "x", gb * GB, TS, None, False, False) for i, gb in enumerate((600, 600, 0, 600))]
    got = storage.restore_plan(_files(spark, rows), max_tb=1).orderBy("folder").collect()
    assert [r.folder for r in got] == ["f0", "f1"]
    assert len(storage.restore_plan(_files(spark, rows)).collect()) == 3


def test_ephys_day_counts_only_ephys(spark):
    rows = [("npexp", "DRpilot_500000_20240101", "Record Node 101/settings.xml", 1, TS, TS, False, False),
            ("npexp", "DRpilot_500000_20240102", "x.txt", 1, TS, TS, False, False),
            ("npexp", "DRpilot_500000_20240103", "Record Node 101/settings_2.xml", 1, TS, TS, False, False)]
    got = catalog.with_ephys_day(catalog.catalog_sessions(_files(spark, rows))).orderBy("date").collect()
    assert [r.ephys_day for r in got] == ["1", None, "2"]


def test_validate_letters_and_days(spark):
    forms = spark.createDataFrame(
        [("a", "abc", None, 1), ("b", "AAB", "", None), ("c", "AG", None, 2), ("d", None, "A B", 0)],
        "folder string, probe_letters_to_skip string, surface_recording_probe_letters_to_skip string, ephys_day int")
    for c in ("project", "session_type"):
        forms = forms.withColumn(c, F.lit(None).cast("string"))
    forms = forms.withColumn("perturbation_day", F.lit(None).cast("int")).withColumn("submitted_at", F.lit(TS))
    for c in catalog.BOOL_DEFAULTS:
        forms = forms.withColumn(c, F.lit(None).cast("boolean"))
    got = {r.folder: r for r in catalog.validate_configs(forms).collect()}
    assert got["a"].valid and got["b"].valid
    assert got["c"].errors == "probe_letters_to_skip"
    assert got["d"].errors == "ephys_day; surface_recording_probe_letters_to_skip"
    cur = {r.folder: r for r in catalog.config_intake(forms).collect()}
    assert cur["a"].probe_letters_to_skip == "ABC"


def test_folder_completeness_empty_folders(spark):
    rows = [("npexp", "DRpilot_500000_20240101", "", 0, TS, TS, True, False),
            ("npexp", "DRpilot_500000_20240101_surface_channels", "", 0, TS, TS, True, False),
            ("npexp", "DRpilot_500000_20240102", "Record Node 101", 0, TS, TS, True, False),
            ("npexp", "DRpilot_500000_20240102", "x.sync", 5, TS, TS, False, False)]
    got = {r.folder: r.missing for r in storage.folder_completeness(_files(spark, rows)).collect()}
    assert got["DRpilot_500000_20240101"] == ["ephys", "sync", "stim", "video"]
    assert got["DRpilot_500000_20240101_surface_channels"] == ["ephys"]
    assert got["DRpilot_500000_20240102"] == ["stim", "video"]


def test_sorted_replica_needs_equal_mtime(spark):
    later = TS + dt.timedelta(hours=1)
    f = "DRpilot_500000_20240101"
    path = f"{f}_probeA_sorted/continuous/x.dat"
    rows = [("incoming", f, path, 10, TS, TS, False, False),
            ("archive", f, path, 10, later, None, False, False),
            ("incoming", f, "raw.npx2", 7, TS, TS, False, False),
            ("archive", f, "raw.npx2", 7, later, None, False, False),
            ("incoming", f, "Record Node 101/continuous/Neuropix-PXI-100.ProbeA-AP/x", 1, TS, TS, False, False)]
    got = {r.rel_path: r.reason for r in storage.incoming_cleanup_plan(_files(spark, rows)).collect()}
    assert path not in got
    assert got["raw.npx2"] == "raw_replica"


def test_stimulus_expansion(spark):
    st = spark.createDataFrame([Row(session_id="s", stim_idx=0, display_sequence=[[1.0, 2.0]], fps=4.0,
                                    frame_length=0.5, runs=2, stim_path="a/b/x.stim.pkl", total_frames=8)])
    sweeps = stimuli.stimulus_sweep_table(st).orderBy("sweep").collect()
    assert [(r.start_frame, r.stop_frame) for r in sweeps] == [(0, 1), (2, 3), (4, 5), (6, 7)]
    assert [r.sweep_order for r in sweeps] == [0, 1, 0, 1]
    fl = stimuli.stimulus_frame_list(st).collect()[0].frame_list
    assert fl == [-1, -1, -1, -1, 0, 0, 1, 1]
    assert stimuli.stimulus_epochs(st).collect()[0].name == "x.stim"


def test_stage_day_single_digit(spark):
    df = spark.createDataFrame([("ephys_day_12",), ("Ephys_Day_3",), ("hab",)], "name string")
    got = [r.d for r in df.select(rig.stage_day("name").alias("d")).collect()]
    assert got[0].day == 1 and got[1].day == 3
    assert got[2].day is None and got[2].error


def _units(spark, rows):
    schema = ("unit_id long, session_id string, unit_name string, device_name string, peak_channel long, "
              "structure_acronym string, default_qc boolean, firing_rate double")
    return spark.createDataFrame(rows, schema)


def test_opto_tagged_units(spark):
    units = _units(spark, [
        (1, "s", "A-1", "ProbeA", 10, "VISp", True, 5.0),     # driven by light: tagged
        (2, "s", "A-2", "ProbeA", 11, "VISp", True, 500.0),   # same spikes, but fires fast anyway
        (3, "s", "B-1", "ProbeB", 12, "VISp", True, 1.0),     # its probe is never lit
        (4, "s", "A-3", "ProbeA", 13, "VISp", False, 1.0),    # fails QC: no row
    ])
    opto = spark.createDataFrame(
        [("s", "b1", i, 10.0 * i, 10.0 * i + 0.01, "AC") for i in range(1, 5)],
        "session_id string, block string, trial_index long, start_time double, stop_time double, location string")
    # one spike 2 ms after each onset, one 20 ms after (outside the 10 ms window), one just before
    times = [t for i in range(1, 5) for t in (10.0 * i + 0.002, 10.0 * i + 0.02, 10.0 * i - 0.001)]
    sp = spark.createDataFrame([(u, t) for u in ("A-1", "A-2", "A-3", "B-1") for t in times],
                               "unit_name string, spike_time double").withColumn("session_id", F.lit("s"))
    got = {r.unit_name: r for r in spikes.opto_tagged_units(units, sp, opto).collect()}
    assert set(got) == {"A-1", "A-2"}
    assert got["A-1"].n_trials == 4 and got["A-1"].evoked_spikes == 4
    assert got["A-1"].evoked_rate == 4 / (4 * 0.01)
    assert got["A-1"].tagged and not got["A-2"].tagged


def test_psth_by_condition_keeps_null_response_apart(spark):
    units = _units(spark, [(1, "s", "A-1", "ProbeA", 10, "VISp", True, 5.0)])
    trials = spark.createDataFrame(
        [("s", 0, 1.0, True, False, True, True), ("s", 1, 3.0, True, False, True, None),
         ("s", 2, 5.0, False, True, False, None)],
        "session_id string, trial_index long, stim_start_time double, is_vis_stim boolean, "
        "is_aud_stim boolean, is_vis_target boolean, is_response boolean")
    sp = spark.createDataFrame([("s", "A-1", t) for t in (1.01, 3.01, 3.02, 5.01)],
                               "session_id string, unit_name string, spike_time double")
    rows = spikes.psth_by_condition(units, sp, trials).where("bin = 0").collect()
    got = {(r.modality, r.is_target, r.is_response): (r.spike_count, r.n_trials) for r in rows}
    assert got == {("vis", True, True): (1, 1), ("vis", True, None): (2, 1), ("aud", False, None): (1, 1)}


def test_session_storage_summary_needs_equal_size(spark):
    rows = [("npexp", "DRpilot_500000_20240101", "a.dat", 100, TS, TS, False, False),
            ("npexp", "DRpilot_500000_20240101", "a.dat", 100, TS, TS, False, False),  # listed twice
            ("npexp", "DRpilot_500000_20240101", "b.dat", 50, TS, TS, False, False),
            ("npexp", "DRpilot_500000_20240101", "d", 0, TS, TS, True, False),
            ("archive", "DRpilot_500000_20240101", "a.dat", 100, TS, TS, False, False),
            ("archive", "DRpilot_500000_20240101", "b.dat", 49, TS, TS, False, False),  # size differs
            ("npexp", "scratch", "x.dat", 7, TS, TS, False, False)]
    got = storage.session_storage_summary(_files(spark, rows)).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.store, r.n_files, r.total_bytes, r.n_archived, r.archived_bytes, r.unarchived_bytes) == \
        ("npexp", 2, 150, 1, 100, 50)
    assert abs(r.archived_share - 100 / 150) < 1e-12


def test_opto_first_spike_latency(spark):
    units = _units(spark, [(1, "s", "A-1", "ProbeA", 10, "VISp", True, 5.0)])
    opto = spark.createDataFrame(
        [("s", "b1", i, 10.0 * i, 10.0 * i + 0.01, "A") for i in range(1, 5)],
        "session_id string, block string, trial_index long, start_time double, stop_time double, location string")
    # trial 1: spikes 4 ms and 2 ms after onset (first counts); trial 2: 10 ms; trial 3: 60 ms (outside
    # the 50 ms window) and one before onset; trial 4: 30 ms
    times = [10.004, 10.002, 20.010, 30.060, 29.999, 40.030]
    sp = spark.createDataFrame([("s", "A-1", t) for t in times], "session_id string, unit_name string, spike_time double")
    (r,) = spikes.opto_first_spike_latency(units, sp, opto).collect()
    assert (r.n_trials, r.n_responding) == (4, 3)
    assert abs(r.median_latency_ms - 10.0) < 1e-9 and abs(r.min_latency_ms - 2.0) < 1e-9


def test_probe_unit_yield(spark):
    units = _units(spark, [(1, "s", "A-1", "ProbeA", 10, "VISp", True, 5.0),
                           (2, "s", "A-2", "ProbeA", 300, "CA1", True, 5.0),
                           (3, "s", "A-3", "ProbeA", 500, "VISp", False, 5.0),
                           (4, "s", "A-4", "ProbeA", 20, None, True, 5.0),
                           (5, "s", "B-1", "ProbeB", 7, "LGd", False, 5.0)])
    got = {r.probe: r for r in spikes.probe_unit_yield(units).collect()}
    a, b = got["A"], got["B"]
    assert (a.n_units, a.n_qc_units, a.qc_structures, a.qc_min_channel, a.qc_max_channel) == \
        (4, 3, ["CA1", "VISp"], 10, 300)
    assert (b.n_units, b.n_qc_units, b.qc_structures, b.qc_min_channel) == (1, 0, [], None)


def test_rebase_and_timestamped_name(spark):
    from ephysflow.functions.paths import rebase, timestamped_name

    df = spark.createDataFrame([("DRpilot_500000_20240101/a/b.dat", dt.datetime(2024, 3, 5, 7, 9, 59))],
                               "rel_path string, ts timestamp")
    r = df.select(rebase("/stores/incoming/", "rel_path").alias("dest"),
                  timestamped_name(F.lit("DRpilot_500000_20240101"), F.col("ts")).alias("name")).first()
    assert r.dest == "/stores/incoming/DRpilot_500000_20240101/a/b.dat"
    assert r.name == "DRpilot_500000_20240101_2024-03-05_0709.txt"


def test_canonical_name_rules(spark):
    folder = "DRpilot_500000_20240101"
    names_in = ["rig.h5", "Behavior_2024.mp4", "EYE_cam.json", "Face_a.avi", "motor_locs_x.csv",
                "x_brain_surface_image_left.png", "notes.txt", "Behavior_motor.csv"]
    rows = [("npexp", folder, n, 1, TS, TS, False, False) for n in names_in]
    rows += [("npexp", folder, "sub/rig.h5", 1, TS, TS, False, False),   # not top level
             ("npexp", folder, "rig.h5", 1, TS, TS, False, False)]       # listed twice
    got = {r.rel_path: (r.canonical_name, r.rule) for r in rig.canonical_name(_files(spark, rows)).collect()}
    assert got == {
        "rig.h5": (f"{folder}.sync", "sync"),
        "Behavior_2024.mp4": (f"{folder}.behavior.mp4", "camera"),
        "EYE_cam.json": (f"{folder}.eye.json", "camera"),
        "Face_a.avi": ("Face_a.avi", None),
        "motor_locs_x.csv": (f"{folder}.motor-locs.csv", "motor_log"),
        "x_brain_surface_image_left.png": (f"{folder}_surface-image2-left.png", "surface_image"),
        "notes.txt": ("notes.txt", None),
        "Behavior_motor.csv": (f"{folder}.motor-locs.csv", "motor_log"),
    }


def test_script_params_per_workflow(spark):
    import json

    sessions = spark.createDataFrame([("500000", "s_hab", "hab"), ("500000", "s_pre", "pretest"),
                                      ("500000", "s_eph", "ephys")],
                                     "subject string, session_id string, workflow string")
    got = {(r.session_id, r.script): json.loads(r.params_json) for r in rig.script_params(sessions).collect()}
    assert sorted(s for (sid, s) in got if sid == "s_hab") == ["behavior", "mapping", "replay"]
    assert sorted(s for (sid, s) in got if sid == "s_eph") == ["behavior", "mapping", "optotagging", "replay"]
    assert got[("s_pre", "behavior")]["max_task_duration_min"] == 1
    assert got[("s_pre", "mapping")]["max_mapping_duration_min"] == 1
    assert got[("s_pre", "optotagging")]["operation_mode"] == "pretest"
    assert got[("s_eph", "optotagging")] == {"mouseID": "500000", "level_list": [1.0, 1.2, 1.3]}
    assert "max_task_duration_min" not in got[("s_eph", "behavior")]
    assert got[("s_eph", "behavior")]["task"] == {"id": "replay", "sub_id": "behavior"}


def test_isi_violations_across_bucket_edges(spark):
    units = spark.createDataFrame(
        [("s", "A-1", 0.1), ("s", "A-2", 0.0), ("s", "A-3", 0.0)],
        "session_id string, unit_name string, isi_violations_ratio double")
    # A-1: 9.9995 and 10.0005 straddle a 10 s bucket edge 1 ms apart (a violation); 10.0005 repeats
    # exactly (collapses); 10.0030 is 2.5 ms later (no violation); 25.0 sits alone in a later bucket.
    # A-2 fires once, A-3 never.
    times = [("A-1", 9.9995), ("A-1", 10.0005), ("A-1", 10.0005), ("A-1", 10.0030), ("A-1", 25.0), ("A-2", 3.0)]
    sp = spark.createDataFrame([("s", u, t) for u, t in times], "session_id string, unit_name string, spike_time double")
    got = {r.unit_name: (r.n_spikes, r.n_violations, r.violation_fraction)
           for r in spikes.unit_isi_violations(units, sp, bucket_us=10_000_000).collect()}
    assert got == {"A-1": (4, 1, 1 / 3), "A-2": (1, 0, None), "A-3": (0, 0, None)}


def test_previous_photodocs_exact_with_one_crowded_folder(spark):
    import random

    rng = random.Random(7)
    rows, photos = [], []
    for folder, n in (("DRpilot_500000_20240101", 60), ("DRpilot_500000_20240102", 3),
                      ("DRpilot_500001_20240103", 5)):
        for i in range(n):
            stem = f"{folder}_surface-image{rng.randint(1, 9)}-{i:03d}"
            rows.append(("npexp", folder, f"{stem}.png", 1, TS, TS, False, False))
            photos.append((folder[8:14], stem, folder))
    got = [(r.subject, r.rank, r.folder, r.rel_path)
           for r in storage.previous_photodocs(_files(spark, rows)).orderBy("subject", "rank").collect()]
    want = []
    for subject in sorted({p[0] for p in photos}):
        mine = sorted((stem, folder) for s, stem, folder in photos if s == subject)[:4]
        want += [(subject, i + 1, folder, f"{stem}.png") for i, (stem, folder) in enumerate(mine)]
    assert got == want


def test_workflow_stage_durations(spark):
    from ephysflow.operators import history

    t0 = dt.datetime(2024, 1, 1, 10, 0, 0)
    at = {"workflow_start_time": 0, "HeadFrameEntryTime": 60, "CartridgeLowerTime": 90,
          "HeadFrameExitTime": 4000, "workflow_complete_time": 4100}  # no probe insertion recorded
    rows = [(i, "s", " 500000 ", "p", "ephys", ev, t0 + dt.timedelta(seconds=sec), t0)
            for i, (ev, sec) in enumerate(at.items())]
    rows.append((99, "s", "500000", "p", "ephys", "HeadFrameEntryTime", t0 + dt.timedelta(seconds=30), t0))
    ev = spark.createDataFrame(rows, "event_id long, session_id string, subject string, project string, "
                                     "workflow string, event string, ts timestamp, received_at timestamp")
    got = {r.stage_index: (r.from_milestone, r.to_milestone, r.seconds)
           for r in history.workflow_stage_durations(ev).collect()}
    # the latest head-frame entry (60 s) counts; both stages next to the missing milestone are null
    assert got == {1: ("workflow_start_time", "head_frame_entry_time", 60.0),
                   2: ("head_frame_entry_time", "cartridge_lower_time", 30.0),
                   3: ("cartridge_lower_time", "probe_insertion_start_time", None),
                   4: ("probe_insertion_start_time", "head_frame_exit_time", None),
                   5: ("head_frame_exit_time", "workflow_complete_time", 100.0)}
