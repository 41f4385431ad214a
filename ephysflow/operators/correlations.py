"""How units of a session vary together from trial to trial."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ephysflow.operators.spikes import align_spikes

CONDITION = ("is_vis_stim", "is_aud_stim", "is_vis_target")


def trial_responses(units: DataFrame, spikes: DataFrame, trials: DataFrame, window_us: int = 500_000) -> DataFrame:
    """Per unit, its spike count in each trial of its session, from stimulus onset on.

    Adds ``trials`` (trial_index and condition, in order) and ``responses``
    (trial_index and n_spikes, only trials with spikes) to ``units``.  Units of
    sessions without stimuli are left out.  Both arrays are bounded by the
    trials of one session.
    """
    shown = trials.where("stim_start_time is not null").dropDuplicates(["session_id", "trial_index"])
    condition = F.concat_ws(",", *(F.coalesce(F.col(c).cast("string"), F.lit("?")) for c in CONDITION))
    by_session = shown.groupBy("session_id").agg(F.sort_array(F.collect_list(
        F.struct("trial_index", condition.alias("condition")))).alias("trials"))
    counts = (align_spikes(spikes, shown, 0, window_us).groupBy("session_id", "unit_name", "trial_index")
              .agg(F.count("*").alias("n_spikes")))
    by_unit = counts.groupBy("session_id", "unit_name").agg(
        F.collect_list(F.struct("trial_index", "n_spikes")).alias("responses"))
    return units.join(by_session, "session_id").join(by_unit, ["session_id", "unit_name"], "left")


def response_matrix(units: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The response of each unit (a row) in each trial of its session, and the condition of each trial."""
    shown = units["trials"][0].values
    index = shown.field("trial_index").to_numpy()
    counts = np.zeros((len(units), len(index)))
    for row, responses in enumerate(units["responses"]):
        if responses.is_valid:
            at = np.searchsorted(index, responses.values.field("trial_index").to_numpy())
            counts[row, at] = responses.values.field("n_spikes").to_numpy()
    return counts, shown.field("condition").to_numpy(zero_copy_only=False)


def residuals(units: pa.Table) -> np.ndarray:
    """A row for each unit: its response in each trial, less its mean response in that trial's condition."""
    counts, conditions = response_matrix(units)
    _, condition = np.unique(conditions, return_inverse=True)
    belongs = np.eye(condition.max() + 1)[condition]
    return counts - (counts @ belongs / belongs.sum(axis=0))[:, condition]


def correlate_blocks(units: pa.Table) -> pa.Table:
    """Correlations of the pairs of units whose blocks meet in this task."""
    units = units.sort_by("unit_id")
    left = residuals(units)
    norms = np.sqrt((left ** 2).sum(axis=1))
    # A unit that never departs from its means correlates with none.
    varies = norms > 0
    left[varies] /= norms[varies, None]
    own, ids = units["own"].to_numpy(), units["unit_id"].combine_chunks()
    meets = np.triu(np.ones((len(units), len(units)), bool), 1)
    if own.min() != own.max():
        meets &= own[:, None] != own
    a, b = np.nonzero(meets)
    found = np.round(np.clip((left @ left.T)[a, b], -1, 1), 6) + 0.0
    return pa.table({"session_id": units["session_id"].combine_chunks().take(pa.array(a)), "unit_a": ids.take(pa.array(a)),
                     "unit_b": ids.take(pa.array(b)), "n_trials": pa.array(np.full(len(a), left.shape[1])),
                     "correlation": pa.array(found, mask=~(varies[a] & varies[b]))})


def noise_correlations(units: DataFrame, spikes: DataFrame, trials: DataFrame, window_us: int = 500_000,
                       block: int = 128) -> DataFrame:
    """Per pair of QC-passing units of a session, the correlation of their responses with the stimulus effect removed.

    A unit's response is its spike count in the ``window_us`` after stimulus
    onset, less its mean over the trials with the same stimuli and target.
    Null if either unit never departs from these means.

    The units of a session are dealt into blocks of about ``block``.  Every two
    blocks are one matrix product, so a task holds two blocks of units, however
    many the session has.
    """
    good = units.where("default_qc").select("session_id", "unit_id", "unit_name")
    blocks = good.groupBy("session_id").agg(F.ceil(F.count("*") / block).alias("n_blocks"))
    own = F.pmod(F.xxhash64("unit_id"), F.col("n_blocks"))
    dealt = (trial_responses(good.join(blocks, "session_id"), spikes, trials, window_us)
             .select("session_id", "unit_id", "trials", "responses", own.alias("own"),
                     F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)).alias("other"))
             .withColumn("first", F.least("own", "other")).withColumn("second", F.greatest("own", "other")))
    return dealt.groupBy("session_id", "first", "second").applyInArrow(
        correlate_blocks, "session_id string, unit_a string, unit_b string, n_trials long, correlation double")
