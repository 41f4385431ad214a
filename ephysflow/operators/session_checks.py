"""Checks of one recording session as a whole: its display clock, and how the mouse did."""

from __future__ import annotations

from statistics import NormalDist

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


def frame_clock_check(frames: DataFrame, opto: DataFrame) -> DataFrame:
    """Per session, dropped display frames, and light pulses whose frame was dropped.

    Returns the number of frames, of those missing between the first and the
    last, the most missing in a row, frames that aren't later than the one
    before, frames per second (null without a time span), and light pulses
    without a frame.
    """
    order = Window.partitionBy("session_id").orderBy("frame")
    skipped = F.col("frame") - F.lag("frame").over(order) - 1
    by_session = (frames.withColumn("skipped", skipped).withColumn("backward", F.col("time") <= F.lag("time").over(order))
                  .groupBy("session_id").agg(
                      F.count("*").alias("n_frames"), F.sum("skipped").alias("n_missing"), F.max("skipped").alias("longest_gap"),
                      F.count_if("backward").alias("n_backward"), F.min(F.struct("frame", "time")).alias("first"),
                      F.max(F.struct("frame", "time")).alias("last")))
    seconds = F.col("last.time") - F.col("first.time")
    shown = frames.select("session_id", F.col("frame").alias("onset_frame"), F.lit(True).alias("shown")).distinct()
    pulses = (opto.join(shown, ["session_id", "onset_frame"], "left").groupBy("session_id")
              .agg(F.count_if(F.isnull("shown")).alias("n_unaligned")))

    def counted(name: str):
        return F.coalesce(name, F.lit(0)).cast("long").alias(name)

    return by_session.join(pulses, "session_id", "full").select(
        "session_id", *map(counted, ("n_frames", "n_missing", "longest_gap", "n_backward")),
        F.when(seconds > 0, (F.col("last.frame") - F.col("first.frame")) / seconds).alias("frame_rate"), counted("n_unaligned"))


@F.arrow_udf(DoubleType())
def normal_quantile(share: pa.Array) -> pa.Array:
    """Where the standard normal distribution reaches a share between 0 and 1."""
    return pa.array([None if p is None else NormalDist().inv_cdf(p) for p in share.to_pylist()], pa.float64())


def context_performance(trials: DataFrame) -> DataFrame:
    """Per session, how well the mouse responds to the visual target in the visual context only.

    Responses in that context are hits, those in the other one false alarms.
    ``dprime`` tells how well the mouse keeps them apart: 0 is chance.  Rates
    are null for a context without target trials, and then so is ``dprime``.
    """
    order = Window.partitionBy("session_id").orderBy("trial_index")
    begins = F.coalesce(F.col("is_vis_context") != F.lag("is_vis_context").over(order), F.lit(True))
    target = F.col("is_vis_target") & F.col("stim_start_time").isNotNull() & F.col("is_response").isNotNull()
    vis, other = target & F.col("is_vis_context"), target & ~F.col("is_vis_context")
    counts = (trials.withColumn("begins", begins).groupBy("session_id").agg(
        F.count_if("begins").alias("n_blocks"), F.count_if(vis).alias("n_vis"), F.count_if(other).alias("n_other"),
        F.count_if(vis & F.col("is_response")).alias("hits"), F.count_if(other & F.col("is_response")).alias("false_alarms")))

    def z(count: str, n: str):
        # Half a trial more on either side keeps rates of 0 and 1 finite.
        return normal_quantile(F.when(F.col(n) > 0, (F.col(count) + 0.5) / (F.col(n) + 1)))

    return counts.select("session_id", "n_blocks", "n_vis", "n_other", F.try_divide("hits", "n_vis").alias("hit_rate"),
                         F.try_divide("false_alarms", "n_other").alias("false_alarm_rate"),
                         (z("hits", "n_vis") - z("false_alarms", "n_other")).alias("dprime"))
