"""Responses, decoding, double units and session checks against plain Python on random tables."""

import itertools
from statistics import NormalDist

import numpy as np
import pytest

from ephysflow.operators.responses import beta_share, duplicate_units, modality_decoding, responsive_units
from ephysflow.operators.session_checks import context_performance, frame_clock_check

N_TRIALS, N_UNITS = 40, 8


@pytest.fixture(scope="module")
def session():
    """Units whose firing depends on the stimulus more or less; the last one is silent.  Onsets lie 2 s apart."""
    random = np.random.default_rng(7)
    visual = random.random(N_TRIALS) < 0.5
    times = {u: [] for u in range(N_UNITS)}
    for u, t in itertools.product(range(N_UNITS - 1), range(N_TRIALS)):
        before, after = random.poisson(2), random.poisson(2 + u * visual[t])
        times[u] += [2.0 * t + 10 - 0.5 + 0.01 * k for k in range(before)] + [2.0 * t + 10 + 0.01 * k for k in range(after)]
    times[1] += times[0][:7]
    return visual, times


@pytest.fixture(scope="module")
def tables(spark, session):
    visual, times = session
    units = [(f"s_A-{u}", "s", f"A-{u}", "ProbeA", True, "VISp" if u % 2 else "CA1") for u in times]
    units += [("s_B-0", "s", "B-0", "ProbeB", False, "VISp"), ("e_A-0", "e", "A-0", "ProbeA", True, "VISp")]
    trials = [("s", t, 2.0 * t + 10, bool(v), not v) for t, v in enumerate(visual)] + [("s", 99, None, True, False), ("e", 0, 1.0, True, False)]
    return (spark.createDataFrame(units, "unit_id string, session_id string, unit_name string, device_name string, default_qc boolean, "
                                         "structure_acronym string"),
            spark.createDataFrame([("s", f"A-{u}", t) for u, own in times.items() for t in own] + [("s", "B-0", 10.0), ("s", "X", 10.0)],
                                  "session_id string, unit_name string, spike_time double"),
            spark.createDataFrame(trials, "session_id string, trial_index long, stim_start_time double, is_vis_stim boolean, "
                                          "is_aud_stim boolean").selectExpr("*", "false AS is_vis_target"))


def counts(times, onset, start, stop):
    return sum(round((onset + start) * 1e6) <= round(t * 1e6) < round((onset + stop) * 1e6) for t in times)


def t_tail(t, freedom):
    """Both tails of Student's distribution beyond ``t``, by adding up its density over an angle."""
    angle = np.linspace(np.arctan(t / np.sqrt(freedom)), np.pi / 2, 200_001)
    whole = np.linspace(0, np.pi / 2, 200_001)
    return np.trapezoid(np.cos(angle) ** (freedom - 1), angle) / np.trapezoid(np.cos(whole) ** (freedom - 1), whole)


def test_p_values_match_the_density():
    for t, freedom in itertools.product((0.0, 0.3, 2.0, 9.0), (1, 2, 30, 419, 5000)):
        x = freedom / (freedom + t * t)
        assert beta_share(freedom / 2, 0.5, x, t * t / (freedom + t * t)) == pytest.approx(t_tail(t, freedom), rel=1e-6, abs=1e-12)


def test_responsive_units_match_plain_tests(tables, session):
    visual, times = session
    onsets = [2.0 * t + 10 for t in np.flatnonzero(visual)]
    want = {}
    for u, own in times.items():
        changes = np.array([counts(own, o, 0, 0.5) - counts(own, o, -0.5, 0) for o in onsets])
        spread = changes.std(ddof=1)
        p = None if spread == 0 else t_tail(abs(changes.mean()) / spread * len(changes) ** 0.5, len(changes) - 1)
        want[f"s_A-{u}"] = (changes.mean() * 2, p)
    ranked = sorted(p for _, p in want.values() if p is not None)
    rows = {r.unit_id: r for r in responsive_units(*tables).collect()}
    assert set(rows) == set(want) and {r.n_trials for r in rows.values()} == {len(onsets)}
    for unit, (change, p) in want.items():
        row = rows[unit]
        q = None if p is None else min(x * len(ranked) / i for i, x in enumerate(ranked, 1) if x >= p)
        assert row.rate_change == pytest.approx(change) and row.p_value == (p if p is None else pytest.approx(p, rel=1e-5))
        assert row.q_value == (q if q is None else pytest.approx(q, rel=1e-5)) and row.responsive == (q is not None and q < 0.05)
    assert any(r.responsive for r in rows.values()) and not all(r.responsive for r in rows.values())


def test_decoding_matches_plain_least_squares(tables, session):
    visual, times = session
    wanted = np.where(visual, 1.0, -1.0)
    rows = {r.structure_acronym: r for r in modality_decoding(*tables).collect()}
    assert set(rows) == {"VISp", "CA1"}
    for structure, odd in (("VISp", 1), ("CA1", 0)):
        x = np.array([[counts(times[u], 2.0 * t + 10, 0, 0.5) for u in times if u % 2 == odd] for t in range(N_TRIALS)], float)
        right = 0
        for k in range(5):
            seen = np.arange(N_TRIALS) % 5 != k
            # The penalty on the weights is one more row for each, with a wanted value of 0.
            system = np.block([[np.ones((seen.sum(), 1)), x[seen]], [np.zeros((x.shape[1], 1)), np.eye(x.shape[1])]])
            best = np.linalg.lstsq(system, np.append(wanted[seen], np.zeros(x.shape[1])), rcond=None)[0]
            right += ((best[0] + x[~seen] @ best[1:] > 1e-9) == visual[~seen]).sum()
        row = rows[structure]
        assert (row.n_units, row.n_trials, row.accuracy) == (4, N_TRIALS, pytest.approx(right / N_TRIALS))
        assert row.majority == pytest.approx(max(visual.mean(), 1 - visual.mean()))


def test_double_units_match_comparing_all_spikes(spark, tables, session):
    _, times = session
    ticks = {f"s_A-{u}": {round(t * 1e6) for t in own} for u, own in times.items()}
    want = {}
    for a, b in itertools.combinations(sorted(ticks), 2):
        if shared := sum(abs(x - y) <= 500 for x in ticks[a] for y in ticks[b]):
            want[a, b] = (shared, shared / min(len(ticks[a]), len(ticks[b])))
    units, spikes, _ = tables
    found = duplicate_units(units, spikes.union(spikes.limit(50))).collect()
    assert {(r.unit_a, r.unit_b): (r.n_shared, r.share) for r in found} == want and len(found) == len(want)
    edge = spark.createDataFrame([("s", "A-0", 0.0047), ("s", "A-1", 0.0052), ("s", "A-2", 0.005201)], spikes.schema)
    assert [(r.unit_a, r.unit_b) for r in duplicate_units(units, edge).orderBy("unit_a").collect()] == [("s_A-0", "s_A-1"), ("s_A-1", "s_A-2")]


def test_frame_clock(spark):
    frames = spark.createDataFrame([("a", f, t) for f, t in ((3, 1.0), (4, 1.5), (7, 1.5), (8, 3.0), (10, 4.5))] + [("b", 1, 1.0)],
                                   "session_id string, frame long, time double")
    opto = spark.createDataFrame([("a", 4), ("a", 5), ("a", 99), ("c", 1)], "session_id string, onset_frame long")
    assert sorted(map(tuple, frame_clock_check(frames, opto).collect())) == [
        ("a", 5, 3, 2, 1, 2.0, 2), ("b", 1, 0, 0, 0, None, 0), ("c", 0, 0, 0, 0, None, 1)]


def test_context_performance(spark):
    rows = [("a", 0, 1.0, True, True, True), ("a", 1, 1.0, True, True, False), ("a", 2, 1.0, True, False, False), ("a", 3, None, True, False, True),
            ("a", 4, 1.0, True, True, None), ("a", 5, 1.0, False, True, True), ("b", 0, 1.0, True, True, True)]
    trials = spark.createDataFrame(rows, "session_id string, trial_index long, stim_start_time double, is_vis_target boolean, "
                                         "is_vis_context boolean, is_response boolean")
    a, b = context_performance(trials).orderBy("session_id").collect()
    z = NormalDist().inv_cdf
    assert tuple(a) == ("a", 3, 2, 1, 0.5, 0.0, pytest.approx(z(1.5 / 3) - z(0.5 / 2)))
    assert tuple(b) == ("b", 1, 1, 0, 1.0, None, None)
