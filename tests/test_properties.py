"""Range join and byte budget checked against plain Python on generated rows."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ephysflow.operators import spikes, storage

times = st.lists(st.integers(min_value=0, max_value=40_000), min_size=0, max_size=30)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(spike_ms=times, onset_ms=times, pre=st.integers(0, 3000), post=st.integers(1, 3000))
def test_align_matches_brute_force(spark, spike_ms, onset_ms, pre, post):
    sp = spark.createDataFrame([("s", "u", t / 1000) for t in spike_ms],
                               "session_id string, unit_name string, spike_time double")
    tr = spark.createDataFrame([("s", i, t / 1000) for i, t in enumerate(onset_ms)],
                               "session_id string, trial_index long, stim_start_time double")
    got = sorted((r.trial_index, r.offset_us) for r in
                 spikes.align_spikes(sp, tr, pre * 1000, post * 1000).collect())
    want = sorted((i, (s - o) * 1000) for s in spike_ms for i, o in enumerate(onset_ms)
                  if -pre * 1000 <= (s - o) * 1000 < post * 1000)
    assert got == want


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(sizes=st.lists(st.integers(0, 4000), min_size=1, max_size=12), target=st.integers(1, 8000))
def test_budget_matches_loop(spark, sizes, target):
    import datetime as dt
    ts = dt.datetime(2024, 1, 1)
    rows = [("npexp", f"DRpilot_500000_202401{i + 1:02d}", "x", gb << 30, ts, ts, False, False)
            for i, gb in enumerate(sizes)]
    df = spark.createDataFrame(rows, "store string, folder string, rel_path string, size long, mtime timestamp, "
                                     "ctime timestamp, is_dir boolean, is_symlink boolean")
    got = [r.folder for r in storage.tiering_plan(df, min_gb=1000, target_gb=target).orderBy("date").collect()]
    want, total = [], 0
    for i, gb in enumerate(sizes):
        if gb < 1000:
            continue
        if total < target:
            want.append(f"DRpilot_500000_202401{i + 1:02d}")
        total += gb
    assert got == want


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.tuples(st.integers(0, 50), st.integers(-1000, 10**12)), min_size=0, max_size=40),
       parts=st.integers(1, 6))
def test_running_total_matches_cumsum(spark, values, parts):
    from pyspark.sql import functions as F

    from ephysflow.operators.running import running_total

    # repeated order values are told apart by the row id, as the order must be total
    rows = [(k, i, v) for i, (k, v) in enumerate(values)]
    df = spark.createDataFrame(rows, "k int, id int, v long")
    got = [(r.k, r.id, r.cum) for r in
           running_total(df, [F.col("k"), F.col("id")], "v", "cum", partitions=parts).orderBy("k", "id").collect()]
    want, total = [], 0
    for k, i, v in sorted(rows):
        total += v
        want.append((k, i, total))
    assert got == want


def test_spike_arrays_round_trip(spark):
    from ephysflow.sources.tables import spikes_from_trains
    from oracle import data_root

    root = data_root("sf0.01")
    units = spark.read.parquet(f"{root}/probe_units.parquet")
    raw = spark.read.parquet(f"{root}/spike_events.parquet")
    known = raw.join(units.select("session_id", "unit_name"), ["session_id", "unit_name"], "left_semi")
    back = spikes_from_trains(spikes.unit_spike_trains(units, raw))
    # repeated spike rows must survive the trip as repeats
    assert known.exceptAll(back).count() == 0 and back.exceptAll(known).count() == 0


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pos=st.lists(st.integers(-20, 20), min_size=0, max_size=3),
       tf=st.lists(st.floats(0.5, 8), min_size=1, max_size=2),
       sf=st.lists(st.floats(0.01, 0.5), min_size=1, max_size=2),
       contrast=st.lists(st.floats(0, 1), min_size=1, max_size=2),
       step=st.integers(-30, 400), runs=st.integers(-1, 3))
def test_sweep_grid_matches_product(spark, pos, tf, sf, contrast, step, runs):
    import itertools

    from ephysflow.operators import stimuli

    params = spark.createDataFrame(
        [("g", pos, tf, sf, contrast, step, runs)],
        "stim_id string, pos array<int>, tf array<double>, sf array<double>, contrast array<double>, "
        "ori_step int, runs int")
    got = [(r.run, r.sweep, r.pos, r.tf, r.sf, r.ori, r.contrast)
           for r in stimuli.sweep_grid(params).orderBy("run", "sweep").collect()]
    oris = list(range(0, 360 - step, step)) if step > 0 else []
    want = [(run, i, *combo) for run in range(max(runs, 0))
            for i, combo in enumerate(itertools.product(pos, tf, sf, oris, contrast))]
    assert got == want


def test_tables_by_name_pattern(spark):
    from ephysflow.sources.tables import read_tables_matching
    from oracle import data_root

    tables = read_tables_matching(spark, data_root("sf0.01"), "trials")
    assert sorted(tables) == ["opto_trials", "task_trials"]
    assert "trial_index" in tables["task_trials"].columns
    assert read_tables_matching(spark, data_root("sf0.01"), "no_such_table") == {}


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(spike_us=st.lists(st.tuples(st.sampled_from(["A-1", "A-2"]), st.integers(0, 60_000)), max_size=40),
       bucket_us=st.integers(500, 20_000), refractory_us=st.integers(1, 3_000))
def test_isi_violations_match_brute_force(spark, spike_us, bucket_us, refractory_us):
    units = spark.createDataFrame([("s", "A-1", 0.0), ("s", "A-2", 0.0)],
                                  "session_id string, unit_name string, isi_violations_ratio double")
    sp = spark.createDataFrame([("s", u, t / 1e6) for u, t in spike_us],
                               "session_id string, unit_name string, spike_time double")
    got = {r.unit_name: (r.n_spikes, r.n_violations) for r in
           spikes.unit_isi_violations(units, sp, refractory_us=refractory_us, bucket_us=bucket_us).collect()}
    want = {}
    for unit in ("A-1", "A-2"):
        ts = sorted({t for u, t in spike_us if u == unit})
        want[unit] = (len(ts), sum(1 for a, b in zip(ts, ts[1:]) if b - a < refractory_us))
    assert got == want


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(seconds=st.lists(st.tuples(st.sampled_from(["A-1", "B-1"]), st.floats(-5, 40)), max_size=40))
def test_population_histogram_matches_brute_force(spark, seconds):
    import math

    units = spark.createDataFrame([("s", "A-1", "ProbeA"), ("s", "B-1", "ProbeB")],
                                  "session_id string, unit_name string, device_name string")
    sp = spark.createDataFrame([("s", u, t) for u, t in seconds],
                               "session_id string, unit_name string, spike_time double")
    got = sorted((r.probe, r.bin, r.n_spikes) for r in spikes.spike_histogram(units, sp).collect())
    want = []
    for probe, unit in (("A", "A-1"), ("B", "B-1")):
        bins = [math.floor(t) for u, t in seconds if u == unit]
        top = max(bins, default=-1)
        want += [(probe, b, bins.count(b)) for b in range(0, top + 1)]
    assert got == sorted(want)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(spans=st.lists(st.tuples(st.integers(0, 4 * 86_400), st.one_of(st.none(), st.integers(0, 2 * 86_400))),
                      max_size=4),
       ctimes=st.lists(st.integers(0, 7 * 86_400), max_size=12))
def test_files_created_between_matches_brute_force(spark, spans, ctimes):
    import datetime as dt

    from ephysflow.operators import history

    t0 = dt.datetime(2024, 1, 1)
    as_of = t0 + dt.timedelta(days=6)
    events = []
    for i, (start, length) in enumerate(spans):
        events.append((i, f"s{i}", "500000", "p", "ephys", "workflow_start_time", t0 + dt.timedelta(seconds=start)))
        if length is not None:
            events.append((100 + i, f"s{i}", "500000", "p", "ephys", "workflow_complete_time",
                           t0 + dt.timedelta(seconds=start + length)))
    ev = spark.createDataFrame(
        [(*e, e[-1]) for e in events],
        "event_id long, session_id string, subject string, project string, workflow string, event string, "
        "ts timestamp, received_at timestamp")
    files = spark.createDataFrame(
        [("npexp", "f", f"x{j}", 1, t0, t0 + dt.timedelta(seconds=c), False, False) for j, c in enumerate(ctimes)],
        "store string, folder string, rel_path string, size long, mtime timestamp, ctime timestamp, "
        "is_dir boolean, is_symlink boolean")
    got = sorted((r.session_id, r.rel_path) for r in
                 history.files_created_between(ev, files, as_of.strftime("%Y-%m-%d %H:%M:%S")).collect())
    want = []
    for i, (start, length) in enumerate(spans):
        end = start + length if length is not None else 6 * 86_400
        want += [(f"s{i}", f"x{j}") for j, c in enumerate(ctimes) if start <= c <= end]
    assert got == sorted(want)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(trials=st.lists(st.tuples(st.integers(0, 4_000), st.sampled_from([10, 20]), st.sampled_from(["A", "B", "AB"])),
                       min_size=1, max_size=5),
       spike_ms=st.lists(st.tuples(st.sampled_from(["A-1", "B-1"]), st.integers(0, 5_000)), max_size=30),
       bucket_ms=st.sampled_from([7, 50, 1000]))
def test_opto_psth_matches_brute_force(spark, trials, spike_ms, bucket_ms):
    units = spark.createDataFrame(
        [(1, "s", "A-1", "ProbeA", 1, "VISp", True, 1.0), (2, "s", "B-1", "ProbeB", 2, "VISp", True, 1.0)],
        "unit_id long, session_id string, unit_name string, device_name string, peak_channel long, "
        "structure_acronym string, default_qc boolean, firing_rate double")
    opto = spark.createDataFrame(
        [("s", "b1", i, start / 1000, (start + dur) / 1000, loc) for i, (start, dur, loc) in enumerate(trials)],
        "session_id string, block string, trial_index long, start_time double, stop_time double, location string")
    sp = spark.createDataFrame([("s", u, t / 1000) for u, t in spike_ms],
                               "session_id string, unit_name string, spike_time double")
    got = {(r.unit_name, r.duration, r.bin): (r.n_trials, r.spike_count)
           for r in spikes.opto_psth(units, sp, opto, bucket_us=bucket_ms * 1000).collect()}
    want = {}
    for unit, letter in (("A-1", "A"), ("B-1", "B")):
        mine = [(start, dur) for start, dur, loc in trials if letter in loc]
        for dur in {d for _, d in mine}:
            starts = [s for s, d in mine if d == dur]
            for b in range(-3, 60):
                n = sum(1 for u, t in spike_ms if u == unit for s in starts
                        if -30 <= t - s < 600 and (t - s) // 10 == b)
                want[(unit, dur / 1000, b)] = (len(starts), n)
    assert got == want


def _glob_matches(glob: str, path: str) -> bool:
    """Reference matcher: ``*`` any run without ``/``, ``?`` one such character, the rest literal."""
    if not glob:
        return not path
    head, rest = glob[0], glob[1:]
    if head == "*":
        return any(_glob_matches(rest, path[i:]) for i in range(len(path) + 1) if "/" not in path[:i])
    if head == "?":
        return bool(path) and path[0] != "/" and _glob_matches(rest, path[1:])
    return bool(path) and path[0] == head and _glob_matches(rest, path[1:])


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(globs=st.lists(st.text(alphabet="ab./*?+(]$\\", min_size=1, max_size=6), min_size=1, max_size=4, unique=True),
       paths=st.lists(st.text(alphabet="ab./+(]$\\", min_size=1, max_size=6), min_size=1, max_size=8, unique=True))
def test_glob_matching_matches_reference(spark, globs, paths):
    from ephysflow.operators import storage

    entries = spark.createDataFrame([("f", p, False, 1) for p in paths],
                                    "folder string, rel_path string, is_dir boolean, size long")
    items = spark.createDataFrame([("D1", f"item{i}", g, "file") for i, g in enumerate(globs)],
                                  "manifest string, name string, glob string, type string")
    got = sorted((r.rel_path, r.name) for r in storage.match_expected(entries, items).collect())
    want = sorted((p, f"item{i}") for i, g in enumerate(globs) for p in paths if _glob_matches(g, p))
    assert got == want


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(start=st.sampled_from([0.0, 0.5, 1.0, 2.25]), length=st.sampled_from([0.0, 0.3, 1.0, 2.5]),
       fps=st.sampled_from([4.0, 30.0, 60.0]), frame_length=st.sampled_from([0.01, 0.05, 0.25, 0.5, 1.0]),
       runs=st.integers(0, 3))
def test_stimulus_expansion_matches_reference_arithmetic(spark, start, length, fps, frame_length, runs):
    from pyspark.sql import Row

    from ephysflow.operators import stimuli

    stim = spark.createDataFrame([Row(session_id="s", stim_idx=0, display_sequence=[[start, start + length]],
                                      fps=fps, frame_length=frame_length, runs=runs, stim_path="x.stim.pkl",
                                      total_frames=0)])
    n = int(((start + length) - start) * fps)
    k = int(fps * frame_length)
    frames = [f for r in range(runs) for f in range(n * r, n * (r + 1), k)] if k > 0 else []
    order = [int(i % (n / k)) for i in range(len(frames))] if k > 0 and n > 0 else []
    frame_list = [-1] * int(start * fps) + ([o for o in range(int(n / k)) for _ in range(k)] if k > 0 else [])
    got = stimuli.stimulus_sweep_table(stim).orderBy("sweep").collect()
    assert [(r.start_frame, r.stop_frame) for r in got] == [(f, f + 1) for f in frames]
    assert [r.sweep_order for r in got] == order
    assert stimuli.stimulus_frame_list(stim).first().frame_list == frame_list
