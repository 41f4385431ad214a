"""Jobs on small tables whose answers follow from the rows by hand."""

import datetime as dt
import itertools
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from ephysflow.functions.names import trimmed
from ephysflow.operators import catalog, history, rig, spikes, storage
from ephysflow.operators.correlations import noise_correlations
from ephysflow.operators.intervals import join_spans, span_keys
from ephysflow.operators.originals import missing_file_originals
from ephysflow.sources.tables import interval_tables

DAY = dt.datetime(2024, 1, 2, 9)
S = "DRpilot_500000_20240102"


def utc(hour, minute=0, second=0):
    return dt.datetime(2024, 1, 2, hour, minute, second)


def files(spark, rows):
    return spark.createDataFrame([(s, f, p, n, DAY, DAY, d, False) for s, f, p, n, d in rows],
                                 "store string, folder string, rel_path string, size long, mtime timestamp, "
                                 "ctime timestamp, is_dir boolean, is_symlink boolean")


def test_white_space_of_any_kind_is_trimmed(spark):
    row = spark.createDataFrame([("\t a b\n\r",)], "x string").select(trimmed("x")).first()
    assert row[0] == "a b"
    events = spark.createDataFrame(
        [(i, S, m, "p", "ephys", "workflow_start_time", DAY, DAY) for i, m in enumerate(["500000", "500000\n", "\t500000"])],
        "event_id long, session_id string, subject string, project string, workflow string, event string, "
        "ts timestamp, received_at timestamp")
    assert history.subject_state(events).count() == 1


def test_latest_form_of_a_folder_with_line_breaks(spark):
    columns = ", ".join(f"{c} string" for c in catalog.FORM_COLUMNS if c not in ("folder", "submitted_at"))
    n = len(catalog.FORM_COLUMNS) - ("submitted_at" in catalog.FORM_COLUMNS) - 1
    forms = spark.createDataFrame([("X", DAY, *["a"] * n), ("X\n", utc(10), *["b"] * n)],
                                  f"folder string, submitted_at timestamp, {columns}")
    assert [r.folder for r in catalog.latest_forms(forms).collect()] == ["X"]


def test_log_times_are_utc_in_any_session_time_zone(spark):
    logs = spark.createDataFrame([("2024-01-02 09:30:00 | a | INFO | f.py:1 g h | x",)], "value string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        counts = history.log_level_counts(logs).selectExpr("unix_seconds(hour) s").first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert counts.s == int(utc(9).replace(tzinfo=dt.UTC).timestamp())


def test_templates_of_any_length(spark):
    expected = spark.createDataFrame([("D1", f"n{i}", f"f{i}_*.bin", "file") for i in range(20_000)],
                                     "manifest string, name string, glob string, type string")
    listing = files(spark, [("npexp", S, "", 0, True), ("npexp", S, "f7_x.bin", 1, False)])
    found = storage.missing_files(listing, expected)
    assert found.count() == 20_000
    assert [(r.name, r.n_matches) for r in found.where("not missing").collect()] == [("n7", 1)]


def test_pretest_caps_the_replay_too(spark):
    sessions = spark.createDataFrame([("1", None, "pretest")], "subject string, session_id string, workflow string")
    capped = rig.script_params(sessions).where("params_json LIKE '%max_task_duration_min%'")
    assert {r.script for r in capped.collect()} == {"behavior", "replay"} & {
        r.script for r in rig.script_params(sessions).collect()}


def test_structure_psth_and_presence(spark):
    units = spark.createDataFrame([(f"{S}_A-{i}", S, f"A-{i}", a) for i, a in enumerate(["VISp", "VISp", None])],
                                  "unit_id string, session_id string, unit_name string, structure_acronym string")
    times = spark.createDataFrame([(S, "A-0", 9.5), (S, "A-0", 9.5), (S, "A-1", 10.5), (S, "A-2", 10.0), (S, "B-9", 10.0)],
                                  "session_id string, unit_name string, spike_time double")
    trials = spark.createDataFrame([(S, 0, 10.0, True), (S, 1, None, True), (S, 2, 10.0, False)],
                                   "session_id string, trial_index long, stim_start_time double, is_vis_stim boolean")
    found = spikes.structure_psth(units, times, trials)
    assert found.count() == 40
    assert {(r.structure_acronym, r.bin, r.n_units, r.n_unit_trials, r.spike_count, round(r.rate, 6))
            for r in found.where("spike_count > 0").collect()} == {("VISp", -10, 2, 2, 2, 20.0), (None, 0, 1, 1, 1, 20.0)}

    epochs = spark.createDataFrame([(S, 0, "mapping", 0.0, 10.0), (S, 1, "replay", 10.0, None), (S, 2, "x", 10.0, 200.0)],
                                   "session_id string, epoch long, script_name string, start_time double, stop_time double")
    rows = spikes.unit_presence_by_epoch(units, times, epochs).where("unit_name <> 'A-1'").collect()
    assert {(r.unit_name, r.epoch): (r.spike_count, r.rate) for r in rows} == {
        ("A-0", 0): (2, 0.2), ("A-0", 1): (None, None), ("A-0", 2): (0, 0.0),
        ("A-2", 0): (0, 0.0), ("A-2", 1): (None, None), ("A-2", 2): (1, 1 / 190)}


def test_originals_of_missing_files(spark):
    events = spark.createDataFrame([(S, "workflow_start_time", utc(9, 0, 1)), (S, "workflow_complete_time", utc(11))],
                                   "session_id string, event string, ts timestamp")
    expected = spark.createDataFrame([("D1", "sync", "*.sync", "file"), ("D1", "video", "v/*.mp4", "file"),
                                      ("D2", "here", "*.json", "file")],
                                     "manifest string, name string, glob string, type string")
    listing = files(spark, [("npexp", S, "a.json", 1, False), ("archive", S, "a.sync", 1, False)])
    made = [("r1", "Sync", "x/a.h5", 5, utc(10), False), ("r1", "Sync", "x/a.h5", 5, utc(10), False),
            ("r2", "Sync", "b.h5", 5, utc(12), False), ("r1", "Sync", "folder.sync", 0, utc(10), True)]
    originals = spark.createDataFrame(made, "rig string, program string, rel_path string, size long, ctime timestamp, "
                                            "is_dir boolean")
    found = missing_file_originals(events, expected, listing, originals)
    assert {(r.name, r.rig, r.rel_path) for r in found.collect()} == {("sync", "r1", "x/a.h5"), ("video", None, None)}
    assert found.count() == 2


def test_session_is_found_in_every_place_that_holds_it(spark):
    other = "1000000001_500001_20240103"
    row = catalog.session_reconciliation(
        spark.createDataFrame([(S + "\n",), (None,)], "session_id string"),
        files(spark, [("npexp", S, "", 0, True), ("archive", "_tmp", "", 0, True), ("archive", other, "", 0, True)]),
        spark.createDataFrame([("\t" + other,), (other,)], "folder string"),
        spark.createDataFrame([(f"uploads/main/{S}/upload.csv", ""), (f"uploads/main/{other}/upload.csv.tmp", ""),
                               ("registry/a.yaml", f"ephys:\n  p:\n  - {other}\n")], "doc_path string, body string"),
        spark.createDataFrame([([(S,), None],), (None,)], "behavior_sessions array<struct<session_id string>>"),
        spark.createDataFrame([(S,), (S,)], "session_id string")).collect()
    assert {r.session_id: [k for k, v in r.asDict().items() if v is True] for r in row} == {
        S: ["recorded", "on_working_store", "upload_requested", "in_training_record", "has_units"],
        other: ["archived", "configured", "tracked"]}


def test_ephys_recordings_are_checked_on_the_working_store(spark):
    runs = [(S, "EPHYS_1"), (S, "EPHYS_1"), (S, "ephys_2"), ("gone", "EPHYS_1"), (None, "EPHYS_1"), (S, None), None]
    mice = spark.createDataFrame([("m", runs), ("n", None)], "subject string, behavior_sessions "
                                 "array<struct<session_id string, stimulus_name string>>")
    listed = files(spark, [("npexp", S, f"{S}_platformD1.json", 1, False), ("npexp", S, "qcs/a", 1, False),
                           ("archive", "gone", "qc", 0, True)])
    assert sorted(map(tuple, catalog.ephys_session_check(mice, listed).collect())) == [
        ("m", S, "EPHYS_1", True, True, False), ("m", "gone", "EPHYS_1", False, False, False)]


def test_log_issues_count_for_every_session_that_ran(spark):
    lines = [("09:00:00", "WARNING"), ("10:30:00", "ERROR"), ("10:30:00", "ERROR"), ("10:10:00", "INFO"), ("12:00:01", "CRITICAL")]
    logs = spark.createDataFrame([(f"2024-01-02 {t} | rig | {level} | a.py:1 f main | made up",) for t, level in lines]
                                 + [("no record",)], "value string")
    events = spark.createDataFrame([("a", "09:00:00"), ("a", "12:00:00"), ("b", "10:30:00"), ("c", "11:00:00"), (None, "12:00:01")],
                                   "session_id string, at string")
    events = events.selectExpr("session_id", "timestamp(concat('2024-01-02 ', at, '+00:00')) ts")
    found = history.session_log_issues(logs, events).selectExpr("session_id", "n_warnings", "n_errors", "unix_seconds(first_error_at)")
    at = 1704191400  # 10:30 UTC
    assert sorted(map(tuple, found.collect())) == [("a", 1, 2, at), ("b", 0, 2, at), ("c", 0, 0, None)]


def test_script_parameters_lie_over_those_of_the_training_stage(spark):
    stage = {"a": None, "max_task_duration_min": 60, "max_mapping_duration_min": None, "nested": {"x": [1, 2.5]},
             "mapping": {"gabor_path": "g", "other": 1}, "opto_params": {"level_list": [9], "operation_mode": "x"}, "task": "old"}
    mice = spark.createDataFrame(
        [("1", "r", "s", json.dumps(stage)), ("2", "r", "s", '{"opto_params": null}'), ("3", "r", "s", '{"cut": '), ("4", "r", "s", None),
         ("5", "r", "s", "[1]"), ("6", "r", "s", "{} {}")],
        "subject string, regimen_name string, stage_name string, stage_params string")
    events = spark.createDataFrame([("1\n", "pretest"), ("1", "pretest"), ("1", "hab"), ("2", "ephys"), *((str(i), "hab") for i in (3, 4, 5, 6))],
                                   "subject string, workflow string")
    found = {(r.subject, r.workflow, r.script): json.loads(r.params_json) for r in rig.session_script_params(mice, events).collect()}
    assert len(found) == 4 + 3 + 4

    def own(mouse, script):
        return {"mouseID": mouse, "mouse_id": mouse} | ({"task": {"id": "replay", "sub_id": script}} if script != "optotagging" else {})

    assert found["1", "pretest", "behavior"] == stage | own("1", "behavior") | {"max_task_duration_min": 1}
    assert found["1", "hab", "replay"] == stage | own("1", "replay")
    place = {"regimen": "r", "stage": "s"}
    assert found["1", "hab", "mapping"] == {"gabor_path": "g", "max_mapping_duration_min": None} | own("1", "mapping") | place
    assert found["1", "pretest", "mapping"] == {"gabor_path": "g", "max_mapping_duration_min": 1} | own("1", "mapping") | place
    assert found["1", "pretest", "optotagging"] == {"level_list": [9], "operation_mode": "pretest"} | own("1", "optotagging")
    assert found["2", "ephys", "optotagging"] == {"level_list": [1.0, 1.2, 1.3]} | own("2", "optotagging")
    assert found["2", "ephys", "mapping"] == own("2", "mapping") | place


def test_noise_correlations_match_numpy(spark):
    random = np.random.default_rng(2)
    n_trials, n_units = 30, 9
    trials = [(s, t, t * 2.0 if t else None, bool(t % 2), bool(t % 3 == 0), None if t == 4 else False)
              for s in ("s1", "s2") for t in range(n_trials)]
    units = [(f"{s}_A-{u}", s, f"A-{u}", u != 3) for s in ("s1", "s2", "s3") for u in range(n_units)]
    counts = random.poisson(2, (2, n_units, n_trials))
    counts[:, 5] = 0
    spikes_ = [(s, f"A-{u}", t * 2.0 + 0.5 * k / 40) for i, s in enumerate(("s1", "s2")) for u in range(n_units)
               for t in range(1, n_trials) for k in range(counts[i, u, t])] + [("s1", "A-0", 2.5), ("s1", "A-0", 1.999999)]
    found = noise_correlations(
        spark.createDataFrame(units, "unit_id string, session_id string, unit_name string, default_qc boolean"),
        spark.createDataFrame(spikes_, "session_id string, unit_name string, spike_time double"),
        spark.createDataFrame(trials + trials[:5], "session_id string, trial_index long, stim_start_time double, is_vis_stim boolean, "
                              "is_aud_stim boolean, is_vis_target boolean"), block=3).collect()
    want = {}
    groups = [str(t[3:]) for t in trials[1:n_trials]]
    for i, s in enumerate(("s1", "s2")):
        left = counts[i, :, 1:].astype(float)
        for g in set(groups):
            at = [k for k, x in enumerate(groups) if x == g]
            left[:, at] -= left[:, at].mean(axis=1, keepdims=True)
        for a, b in itertools.combinations([u for u in range(n_units) if u != 3], 2):
            want[f"{s}_A-{a}", f"{s}_A-{b}"] = None if 5 in (a, b) else np.corrcoef(left[a], left[b])[0, 1]
    assert len(found) == len(want) and {(r.unit_a, r.unit_b) for r in found} == set(want)
    for r in found:
        assert r.n_trials == n_trials - 1
        assert r.correlation == (None if want[r.unit_a, r.unit_b] is None else pytest.approx(want[r.unit_a, r.unit_b], abs=1e-6))


def test_interval_tables_are_chosen_by_name(spark):
    trials = spark.createDataFrame([(S, 0, 1.0, 2.0)], "session_id string, trial_index long, start_time double, stop_time double")
    opto = spark.createDataFrame([(S, "OptoTagging_1", 5, 1.0, 2.0), (S, "100%", 6, 3.0, 4.0)],
                                 "session_id string, block string, trial_index long, start_time double, stop_time double")
    epochs = spark.createDataFrame([(S, 3, 1.0, None)], "session_id string, epoch long, start_time double, stop_time double")
    for pattern, indexes in (("", {0, 5, 6, 3}), ("Opto", {5}), ("opto", set()), ("%", {6}), ("s", {0, 3}), ("epochs", {3})):
        assert {r.interval_index for r in interval_tables(trials, opto, epochs, pattern).collect()} == indexes


def test_long_spans_take_few_blocks(spark):
    spans = spark.sql("""SELECT timestamp'2023-01-02 09:00:00' AS start, start + make_interval(0, 0, 0, 0, 0, 0, s) AS end, s
                         FROM VALUES (0), (1), (4000), (90000), (40000000), (400000000) AS t(s)""")
    sizes = spans.select(F.size(span_keys(F.col("start"), F.col("end"))).alias("n")).collect()
    assert all(1 <= r.n <= 100 for r in sizes)
    points = spark.sql("SELECT explode(sequence(timestamp'2022-12-30', timestamp'2036-01-01', interval 37 hours)) AS at")
    points = points.union(spans.select("start")).union(spans.select("end"))
    want = points.crossJoin(spans).where("at between start and end")
    got = join_spans(points, "at", spans)
    assert sorted(map(tuple, got.select("at", "s").collect())) == sorted(map(tuple, want.select("at", "s").collect()))
