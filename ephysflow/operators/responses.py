"""Which units respond to stimuli, what they tell about them, and which are the same neuron twice."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from ephysflow.operators.correlations import response_matrix, trial_responses
from ephysflow.operators.spikes import align_spikes, to_us


def beta_share(a: float, b: float, x: float, y: float) -> float:
    """The regularized incomplete beta function at ``x``, with ``y`` = 1 - ``x``."""
    if x > (a + 1) / (a + b + 2):
        return 1 - beta_share(b, a, y, x)
    if x == 0:
        return 0.0
    fraction = 1.0
    for k in range(200, 0, -1):
        m = k // 2
        part = m * (b - m) / ((a + k - 1) * (a + k)) if k % 2 == 0 else -(a + m) * (a + b + m) / ((a + k - 1) * (a + k))
        fraction = 1 + part * x / fraction
    scale = a * math.log(x) + b * math.log(y) + math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
    return math.exp(scale) / (a * fraction)


@F.arrow_udf(DoubleType())
def t_test(n: pa.Array, total: pa.Array, squares: pa.Array) -> pa.Array:
    """Two-sided p-value of ``n`` whole numbers with this sum and sum of squares having mean 0; null if all are equal."""
    return pa.array([None if n * squares == total * total else
                     beta_share((n - 1) / 2, 0.5, (n * squares - total * total) / (n * squares), total * total / (n * squares))
                     for n, total, squares in zip(n.to_pylist(), total.to_pylist(), squares.to_pylist(), strict=True)], pa.float64())


def responsive_units(units: DataFrame, spikes: DataFrame, trials: DataFrame, window_us: int = 500_000,
                     level: float = 0.05) -> DataFrame:
    """Per QC-passing unit, whether its firing changes at visual stimulus onset.

    A trial's change is the number of spikes in the ``window_us`` after onset
    less that before.  A t-test compares the mean change with zero, and the
    p-values of a session are adjusted for the number of its units (Benjamini
    and Hochberg).  Silent units stay, without a p-value.  Sessions with fewer
    than two visual trials are left out.
    """
    shown = trials.where("is_vis_stim and stim_start_time is not null")
    n_trials = shown.groupBy("session_id").agg(F.count("*").alias("n_trials")).where("n_trials >= 2")
    changes = (align_spikes(spikes, shown, window_us, window_us).groupBy("session_id", "unit_name", "trial_index")
               .agg(F.sum(F.when(F.col("offset_us") >= 0, 1).otherwise(-1)).alias("change")))
    sums = (changes.groupBy("session_id", "unit_name")
            .agg(F.sum("change").alias("total"), F.sum(F.col("change") * F.col("change")).alias("squares")))
    tested = (units.where("default_qc").select("unit_id", "session_id", "unit_name").join(n_trials, "session_id")
              .join(sums, ["session_id", "unit_name"], "left").fillna(0, ["total", "squares"])
              .withColumn("p_value", t_test("n_trials", "total", "squares")))
    # From the largest p-value down; the rank from the smallest up is what is left of the count.
    by_session = Window.partitionBy("session_id", F.isnull("p_value"))
    down = by_session.orderBy(F.desc("p_value"), "unit_id")
    tests = F.count("*").over(by_session)
    adjusted = (tested.withColumn("scaled", F.col("p_value") * tests / (tests + 1 - F.row_number().over(down)))
                .withColumn("q_value", F.min("scaled").over(down.rowsBetween(Window.unboundedPreceding, 0))))
    return adjusted.select("unit_id", "session_id", "n_trials",
                           (F.col("total") / F.col("n_trials") / (window_us / 1e6)).alias("rate_change"), "p_value", "q_value",
                           F.coalesce(F.col("q_value") < level, F.lit(False)).alias("responsive"))


def decode_modality(units: pa.Table, folds: int = 5) -> pa.Table:
    """How many trials of one session the units of one structure tell right, each trial by a decoder that hasn't seen it."""
    counts, conditions = response_matrix(units)
    counts, visual = counts.T, np.array([c.startswith("true") for c in conditions])
    wanted, fold = np.where(visual, 1.0, -1.0), np.arange(len(visual)) % folds
    right = 0
    for k in range(folds):
        seen, left = fold != k, fold == k
        if not left.any():
            continue
        means, mean = counts[seen].mean(axis=0), wanted[seen].mean()
        centred = counts[seen] - means
        weights = np.linalg.solve(centred.T @ centred + np.eye(counts.shape[1]), centred.T @ (wanted[seen] - mean))
        right += int(((mean + (counts[left] - means) @ weights > 1e-9) == visual[left]).sum())
    share = visual.mean()
    return pa.table({"session_id": units["session_id"][:1], "structure_acronym": units["structure_acronym"][:1],
                     "n_units": [len(units)], "n_trials": [len(visual)], "accuracy": [right / len(visual)],
                     "majority": [max(share, 1 - share)]})


def modality_decoding(units: DataFrame, spikes: DataFrame, trials: DataFrame, window_us: int = 500_000) -> DataFrame:
    """Per session and brain structure, how well its QC-passing units tell visual from auditory trials.

    A linear decoder (ridge regression on spike counts after onset) is fitted
    five times, each time without a fifth of the trials, and tested on those.
    ``majority`` is the share of the more frequent kind, which any decoder
    should beat.  A task holds one structure of one session.
    """
    either = trials.where("stim_start_time is not null and is_vis_stim <> is_aud_stim").dropDuplicates(["session_id", "trial_index"])
    several = either.groupBy("session_id").count().where("count >= 2")
    good = (units.where("default_qc and structure_acronym is not null")
            .select("session_id", "unit_id", "unit_name", "structure_acronym"))
    return (trial_responses(good, spikes, either.join(several, "session_id", "left_semi"), window_us)
            .groupBy("session_id", "structure_acronym").applyInArrow(
                lambda structure: decode_modality(structure),
                "session_id string, structure_acronym string, n_units long, n_trials long, accuracy double, majority double"))


def count_shared(spikes: pa.Table, within_us: int, chunk_us: int) -> pa.Table:
    """How many spikes each two units of a probe share in one stretch of time; a unit with itself: its own spikes.

    A pair belongs to the stretch of its later spike.
    """
    names = spikes["unit_id"].combine_chunks().dictionary_encode()
    order = np.argsort(np.argsort(np.array(names.dictionary.to_pylist(), object)))
    ordered, n = sorted(names.dictionary.to_pylist()), len(names.dictionary)
    # Sorted by time, then unit, each spike once.
    t, unit = spikes["t_us"].to_numpy(), order[names.indices.to_numpy()]
    by_time = np.lexsort((unit, t))
    t, unit = t[by_time], unit[by_time]
    new = np.append(True, (np.diff(t) != 0) | (np.diff(unit) != 0))
    t, unit = t[new], unit[new]
    here = t // chunk_us == spikes["chunk"][0].as_py()
    shared = np.zeros(n * n, np.int64)
    np.add.at(shared, unit[here] * (n + 1), 1)
    first, step = np.arange(len(t)), 1
    while len(first := first[first + step < len(t)]) and len(first := first[t[first + step] - t[first] <= within_us]):
        a, b = unit[first], unit[first + step]
        counted = here[first + step] & (a != b)
        np.add.at(shared, (np.minimum(a, b) * n + np.maximum(a, b))[counted], 1)
        step += 1
    found = np.flatnonzero(shared)
    ordered = pa.array(ordered, pa.string())
    return pa.table({"session_id": pa.repeat(spikes["session_id"][0], len(found)), "device_name": pa.repeat(spikes["device_name"][0], len(found)),
                     "unit_a": ordered.take(pa.array(found // n)), "unit_b": ordered.take(pa.array(found % n)), "n_shared": shared[found]})


def duplicate_units(units: DataFrame, spikes: DataFrame, within_us: int = 500, chunk_us: int = 60_000_000) -> DataFrame:
    """Pairs of units on one probe with spikes at most ``within_us`` apart, and how many.

    ``share`` is their number over the spikes of the unit that has fewer.  Near
    1 it means that one neuron was sorted as two.  Spikes are shuffled once, by
    probe and minute, and a task compares those of one minute in order of time.
    """
    at = F.col("t_us")
    # A spike just before a minute ends also meets those of the next.
    minutes = F.sequence(F.floor(at / chunk_us), F.floor((at + within_us) / chunk_us))
    times = (spikes.select("session_id", "unit_name", to_us("spike_time").alias("t_us"))
             .join(units.select("session_id", "unit_name", "unit_id", "device_name").dropna(), ["session_id", "unit_name"])
             .select("session_id", "device_name", "unit_id", "t_us", F.explode(minutes).alias("chunk")))
    counts = (times.groupBy("chunk", "session_id", "device_name")
              .applyInArrow(lambda minute: count_shared(minute, within_us, chunk_us),
                            "session_id string, device_name string, unit_a string, unit_b string, n_shared long")
              .groupBy("session_id", "device_name", "unit_a", "unit_b").agg(F.sum("n_shared").alias("n_shared")))
    own = F.when(F.col("unit_a") == F.col("unit_b"), F.col("n_shared"))
    return (counts.withColumn("n_a", F.max(own).over(Window.partitionBy("unit_a")))
            .withColumn("n_b", F.max(own).over(Window.partitionBy("unit_b"))).where("unit_a < unit_b")
            .select("session_id", "device_name", "unit_a", "unit_b", "n_shared",
                    (F.col("n_shared") / F.least("n_a", "n_b")).alias("share")))
