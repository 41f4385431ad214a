"""Spike and trial analytics over all sessions at once.

Spikes are the largest table (one row per spike; a single session may hold a
large share of all rows), so every job here keeps spikes on the streaming side
of a partitioned join and aggregates them map-side before any further shuffle.

Range joins (a spike against every trial window that contains it) have no
native Spark operator.  They are written as an equi-join on
``(session, time bucket)``: each trial window is exploded into the few buckets
it touches, each spike falls in exactly one bucket, and a filter on the exact
bounds keeps the true pairs.  With buckets as wide as the window, every trial
produces at most two or three rows, every pair is found exactly once, and no
nested-loop join appears in the plan.  Times are compared in integer
microseconds where the analysis calls for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ephysflow.functions.names import probe_letter

US_PER_S = 1_000_000


def to_us(seconds: str | Column) -> Column:
    """Seconds (double) to integer microseconds, rounded to nearest (halves away from zero).

    Written with ``floor`` on doubles, which stays in generated code;
    ``round`` on doubles goes through a decimal per row and is several times
    slower on the spike table.
    """
    col = F.col(seconds) if isinstance(seconds, str) else seconds
    us = col * F.lit(1e6)
    return F.when(us >= 0, F.floor(us + F.lit(0.5))).otherwise(-F.floor(-us + F.lit(0.5))).cast("long")


def _floor_div(value: Column, width: int | float) -> Column:
    # floor, not truncation: negative offsets must fall in the lower bucket
    return F.floor(value / F.lit(width)).cast("long")


# --------------------------------------------------------------------------- ingest

def spike_ingest(spikes: DataFrame, units: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean long spike table in integer microseconds, plus quarantined rows.

    Returns ``(clean, quarantine)``.  ``clean`` holds one row per distinct
    ``(session_id, unit_name, t_us)`` of a unit listed in ``units``; exact
    repeats collapse.  ``quarantine`` holds the raw rows of unknown units.
    The known-unit test is a semi join against the unit keys, so spikes are filtered
    inside the scan tasks and shuffled only once, for the distinct.
    """
    keys = units.select("session_id", "unit_name").distinct()
    longs = spikes.select("session_id", "unit_name", to_us("spike_time").alias("t_us"))
    clean = longs.join(keys, ["session_id", "unit_name"], "left_semi").distinct()
    quarantine = spikes.join(keys, ["session_id", "unit_name"], "left_anti")
    return clean, quarantine


def repeated_spike_rows(spikes: DataFrame) -> DataFrame:
    """How many raw spike rows repeat an earlier row exactly (one-row report)."""
    per_key = (spikes.select("session_id", "unit_name", to_us("spike_time").alias("t_us"))
               .groupBy("session_id", "unit_name", "t_us").count())
    return per_key.agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("long").alias("repeated_rows"))


# --------------------------------------------------------------------------- filters

def filter_units(units: DataFrame, qc: bool | None = True, structure_prefix: str | None = "VIS",
                 channels: tuple[int, int] | None = (100, 300)) -> DataFrame:
    """Units by QC flag, structure prefix (case-sensitive) and inclusive channel range."""
    cond = F.lit(True)
    if qc is not None:
        cond = cond & (F.col("default_qc") == F.lit(qc))
    if structure_prefix is not None:
        cond = cond & F.coalesce(F.col("structure_acronym").startswith(structure_prefix), F.lit(False))
    if channels is not None:
        cond = cond & F.col("peak_channel").between(channels[0], channels[1])
    return units.where(cond).select("unit_id", "session_id", "unit_name", "device_name",
                                    "peak_channel", "structure_acronym", "firing_rate")


def filter_trials(trials: DataFrame, flags=("is_vis_stim", "is_vis_context")) -> DataFrame:
    """Trials where every listed flag is true (a null flag does not match)."""
    cond = F.lit(True)
    for flag in flags:
        cond = cond & F.coalesce(F.col(flag), F.lit(False))
    return trials.where(cond).select("session_id", "trial_index", "start_time", "stop_time",
                                     "stim_start_time")


def extract_times(spikes: DataFrame, start: float = 1000.0, stop: float = 1100.0) -> DataFrame:
    """Per unit, sorted spike times in the closed window ``[start, stop]``.

    The filter is pushed into the Parquet scan; only in-window spikes are
    shuffled, and each array is bounded by the window length.
    """
    return (spikes.where(F.col("spike_time").between(start, stop))
            .groupBy("session_id", "unit_name")
            .agg(F.sort_array(F.collect_list("spike_time")).alias("times")))


# --------------------------------------------------------------------------- range joins

def trial_onsets(trials: DataFrame, carry: dict[str, Column] | None = None) -> DataFrame:
    """Stimulus onsets in microseconds (aborted trials without onset left out).

    ``carry`` adds trial-level columns (such as condition labels) that then
    travel with every aligned spike, so no later join back to the trials is needed.
    """
    extra = [c.alias(name) for name, c in (carry or {}).items()]
    return (trials.where(F.col("stim_start_time").isNotNull())
            .select("session_id", "trial_index", to_us("stim_start_time").alias("onset_us"), *extra))


def align_spikes(spikes: DataFrame, trials: DataFrame, pre_us: int = 500_000,
                 post_us: int = 1_000_000, bucket_us: int | None = None,
                 carry: dict[str, Column] | None = None) -> DataFrame:
    """Every (spike row, trial) with ``-pre <= spike - onset < post``.

    Overlapping trials each get the spike; repeated spike rows stay repeated.
    """
    width = bucket_us or (pre_us + post_us)
    onsets = trial_onsets(trials, carry)
    # the exclusive end is onset + post, so the last bucket is floor((onset + post - 1) / w)
    windows = onsets.withColumn(
        "bucket", F.explode(F.sequence(_floor_div(F.col("onset_us") - pre_us, width),
                                       _floor_div(F.col("onset_us") + post_us - 1, width))))
    points = (spikes.select("session_id", "unit_name", to_us("spike_time").alias("t_us"))
              .withColumn("bucket", _floor_div(F.col("t_us"), width)))
    offset = F.col("t_us") - F.col("onset_us")
    return (points.join(windows, ["session_id", "bucket"])
            .where((offset >= -pre_us) & (offset < post_us))
            .select("session_id", "unit_name", "trial_index", offset.alias("offset_us"), *(carry or {})))


def trial_psth(units: DataFrame, spikes: DataFrame, trials: DataFrame, pre_us: int = 500_000,
               post_us: int = 1_000_000, bin_us: int = 50_000) -> DataFrame:
    """Peri-stimulus time histogram per unit, zero bins included.

    Spike counts are aggregated map-side right after the range join, so only
    one row per (unit, bin) per task crosses the final shuffle.  The bin grid
    is generated per unit (not joined), then left-joined to the counts.
    """
    lo_bin = -((pre_us + bin_us - 1) // bin_us)
    hi_bin = (post_us - 1) // bin_us
    aligned = align_spikes(spikes, trials, pre_us, post_us)
    counts = (aligned.groupBy("session_id", "unit_name",
                              _floor_div(F.col("offset_us"), bin_us).cast("int").alias("bin"))
              .agg(F.count(F.lit(1)).alias("spike_count")))
    n_trials = trial_onsets(trials).groupBy("session_id").agg(F.count(F.lit(1)).alias("n_trials"))
    grid = (units.select("session_id", "unit_name").join(n_trials, "session_id")
            .withColumn("bin", F.explode(F.sequence(F.lit(lo_bin), F.lit(hi_bin)))))
    bin_s = bin_us / US_PER_S
    return (grid.join(counts, ["session_id", "unit_name", "bin"], "left")
            .select("session_id", "unit_name", "bin",
                    (F.col("bin") * F.lit(bin_s)).alias("bin_start"),
                    F.coalesce(F.col("spike_count"), F.lit(0)).cast("long").alias("spike_count"),
                    F.col("n_trials").cast("long").alias("n_trials"),
                    (F.coalesce(F.col("spike_count"), F.lit(0)) / (F.col("n_trials") * F.lit(bin_s)))
                    .alias("rate")))


# Trial conditions for split PSTHs: stimulus modality, target and response.
def trial_conditions() -> dict[str, Column]:
    vis, aud = F.col("is_vis_stim"), F.col("is_aud_stim")
    modality = (F.when(vis & aud, "both").when(vis, "vis").when(aud, "aud").otherwise("none"))
    return {"modality": modality, "is_target": F.col("is_vis_target"), "is_response": F.col("is_response")}


def psth_by_condition(units: DataFrame, spikes: DataFrame, trials: DataFrame, pre_us: int = 500_000,
                      post_us: int = 1_000_000, bin_us: int = 50_000) -> DataFrame:
    """Trial PSTH per unit, split by trial condition (modality, target, response), zeros included.

    Windows, bins and rates are those of :func:`trial_psth`; ``n_trials``
    counts the session's onsets of that condition.  The condition labels ride
    on the trial side of the range join, so spikes are still shuffled once.
    A null response flag is a condition of its own.
    """
    conds = trial_conditions()
    keys = list(conds)
    lo_bin = -((pre_us + bin_us - 1) // bin_us)
    hi_bin = (post_us - 1) // bin_us
    aligned = align_spikes(spikes, trials, pre_us, post_us, carry=conds)
    counts = (aligned.groupBy("session_id", "unit_name", *keys,
                              _floor_div(F.col("offset_us"), bin_us).cast("int").alias("bin"))
              .agg(F.count(F.lit(1)).alias("spike_count")))
    n_trials = (trial_onsets(trials, conds).groupBy("session_id", *keys)
                .agg(F.count(F.lit(1)).alias("n_trials")))
    grid = (units.select("session_id", "unit_name").join(n_trials, "session_id")
            .withColumn("bin", F.explode(F.sequence(F.lit(lo_bin), F.lit(hi_bin)))))
    c = counts.select(*[F.col(k).alias(f"c_{k}") for k in ["session_id", "unit_name", *keys, "bin"]],
                      "spike_count")
    same = [grid[k].eqNullSafe(c[f"c_{k}"]) for k in ["session_id", "unit_name", *keys, "bin"]]
    bin_s = bin_us / US_PER_S
    count = F.coalesce(F.col("spike_count"), F.lit(0)).cast("long")
    return (grid.join(c, same, "left")
            .select("session_id", "unit_name", *keys, "bin",
                    (F.col("bin") * F.lit(bin_s)).alias("bin_start"),
                    count.alias("spike_count"), F.col("n_trials").cast("long").alias("n_trials"),
                    (count / (F.col("n_trials") * F.lit(bin_s))).alias("rate")))


# --------------------------------------------------------------------------- opto-tagging

def qc_unit_letters(units: DataFrame) -> DataFrame:
    """QC-passing units with their probe letter."""
    return (units.where(F.col("default_qc"))
            .select("session_id", "unit_name", probe_letter("device_name").alias("letter")))


def opto_trial_letters(opto: DataFrame, half_even: bool = True) -> DataFrame:
    """Opto trials exploded to each distinct character of their location.

    "location contains the unit's probe letter" becomes an equi-join on
    ``(session, letter)`` instead of a theta join.
    """
    dur = F.col("stop_time") - F.col("start_time")
    duration = F.bround(dur, 4) if half_even else F.round(dur, 4)
    return (opto.select("session_id", "block", "trial_index", "start_time", "stop_time",
                        duration.alias("duration"),
                        F.explode(F.array_distinct(F.split("location", ""))).alias("letter"))
            .where(F.col("letter") != ""))


def opto_windows(opto: DataFrame, lo: Column, hi: Column, width: float, half_even: bool) -> DataFrame:
    """One row per trial, probe letter in its location, and bucket that its window touches."""
    return (opto_trial_letters(opto, half_even).withColumn("lo", lo).withColumn("hi", hi)
            .withColumn("bucket", F.explode(F.sequence(_floor_div(F.col("lo"), width),
                                                       _floor_div(F.col("hi"), width)))))


def on_probes(spikes: DataFrame, units: DataFrame) -> DataFrame:
    """Spikes of QC-passing units with their probe's letter, to meet the trials aimed at that probe."""
    return spikes.join(qc_unit_letters(units), ["session_id", "unit_name"])


def opto_raster(units: DataFrame, spikes: DataFrame, opto: DataFrame,
                pre_s: float = 0.03, post_s: float = 0.6, bucket_s: float = 1.0) -> DataFrame:
    """Each QC unit's spikes aligned to the opto trials aimed at its probe.

    Window ``start - pre <= t < stop + post - duration``; ``rel_time`` is the
    spike time minus trial start.  Spikes of unknown or failing units drop
    out at the join.
    """
    lo = F.col("start_time") - F.lit(pre_s)
    hi = F.col("stop_time") + F.lit(post_s) - F.col("duration")
    windows = opto_windows(opto, lo, hi, bucket_s, True)
    points = on_probes(spikes.withColumn("bucket", _floor_div(F.col("spike_time"), bucket_s)),
                       units)
    return (points.join(windows, ["session_id", "letter", "bucket"])
            .where((F.col("spike_time") >= F.col("lo")) & (F.col("spike_time") < F.col("hi")))
            .select("session_id", "unit_name", "block", "trial_index", "duration",
                    (F.col("spike_time") - F.col("start_time")).alias("rel_time")))


def opto_psth(units: DataFrame, spikes: DataFrame, opto: DataFrame, pre_us: int = 30_000,
              post_us: int = 600_000, bin_us: int = 10_000, bucket_us: int = 1_000_000) -> DataFrame:
    """Opto PSTH per QC unit, block, pulse duration and bin, zero bins included."""
    start_us = to_us("start_time")
    lo = start_us - F.lit(pre_us)
    hi = start_us + F.lit(post_us - 1)
    windows = opto_windows(opto, lo, hi, bucket_us, False)
    windows = windows.withColumn("start_us", start_us)
    points = on_probes(spikes.select("session_id", "unit_name", to_us("spike_time").alias("t_us"))
                       .withColumn("bucket", _floor_div(F.col("t_us"), bucket_us)), units)
    rel = F.col("t_us") - F.col("start_us")
    counts = (points.join(windows, ["session_id", "letter", "bucket"])
              .where((rel >= -pre_us) & (rel < post_us))
              .groupBy("session_id", "unit_name", "block", "duration",
                       _floor_div(rel, bin_us).cast("int").alias("bin"))
              .agg(F.count(F.lit(1)).alias("spike_count")))
    groups = (opto_trial_letters(opto, False)
              .groupBy("session_id", "block", "duration", "letter")
              .agg(F.count(F.lit(1)).alias("n_trials")))
    lo_bin = -((pre_us + bin_us - 1) // bin_us)
    hi_bin = (post_us - 1) // bin_us
    grid = (qc_unit_letters(units).join(groups, ["session_id", "letter"])
            .withColumn("bin", F.explode(F.sequence(F.lit(lo_bin), F.lit(hi_bin)))))
    bin_s = bin_us / US_PER_S
    count = F.coalesce(F.col("spike_count"), F.lit(0)).cast("long")
    return (grid.join(counts, ["session_id", "unit_name", "block", "duration", "bin"], "left")
            .select("session_id", "unit_name", "block", "duration", "bin",
                    F.col("n_trials").cast("long").alias("n_trials"),
                    count.alias("spike_count"),
                    (count / (F.col("n_trials") * F.lit(bin_s))).alias("rate")))


def opto_tagged_units(units: DataFrame, spikes: DataFrame, opto: DataFrame, evoked_us: int = 10_000,
                      factor: float = 2.0, bucket_us: int = 1_000_000) -> DataFrame:
    """Per QC unit and opto block: is the light-evoked rate at least ``factor`` x the unit's firing rate?

    The evoked window is ``[onset, onset + evoked_us)`` in integer
    microseconds, over every trial of the block aimed at the unit's probe (all
    pulse durations together).  ``evoked_rate`` = evoked spikes / (trials x
    window length).  A unit is tagged when it fired in the window at all and
    its evoked rate reaches ``factor`` times its overall ``firing_rate``.
    """
    start_us = to_us("start_time")
    windows = opto_windows(opto, start_us, start_us + F.lit(evoked_us - 1), bucket_us, False)
    windows = windows.withColumn("start_us", start_us)
    points = on_probes(spikes.select("session_id", "unit_name", to_us("spike_time").alias("t_us"))
                       .withColumn("bucket", _floor_div(F.col("t_us"), bucket_us)), units)
    rel = F.col("t_us") - F.col("start_us")
    evoked = (points.join(windows, ["session_id", "letter", "bucket"])
              .where((rel >= 0) & (rel < evoked_us))
              .groupBy("session_id", "unit_name", "block").agg(F.count(F.lit(1)).alias("evoked_spikes")))
    trials = (opto_trial_letters(opto, False).groupBy("session_id", "block", "letter")
              .agg(F.count(F.lit(1)).alias("n_trials")))
    rates = (units.where(F.col("default_qc"))
             .select("session_id", "unit_name", "firing_rate", probe_letter("device_name").alias("letter")))
    n = F.coalesce(F.col("evoked_spikes"), F.lit(0)).cast("long")
    rate = n / (F.col("n_trials") * F.lit(evoked_us / US_PER_S))
    return (rates.join(trials, ["session_id", "letter"])
            .join(evoked, ["session_id", "unit_name", "block"], "left")
            .select("session_id", "unit_name", "block", F.col("n_trials").cast("long").alias("n_trials"),
                    n.alias("evoked_spikes"), rate.alias("evoked_rate"), "firing_rate",
                    ((n > 0) & (rate >= F.lit(factor) * F.col("firing_rate"))).alias("tagged")))


def trial_durations(trials: DataFrame) -> DataFrame:
    """Trials with ``duration`` = stop - start, rounded to 4 decimals (halves away from zero)."""
    return trials.withColumn("duration", F.round(F.col("stop_time") - F.col("start_time"), 4))


def opto_first_spike_latency(units: DataFrame, spikes: DataFrame, opto: DataFrame, window_us: int = 50_000,
                             bucket_us: int = 1_000_000) -> DataFrame:
    """Per QC unit and opto block: how soon after light onset the unit fires.

    For each trial aimed at the unit's probe, the latency is the first spike
    in ``[onset, onset + window_us)`` (integer microseconds).  Per unit and
    block: ``n_trials``, ``n_responding`` (trials with such a spike), and the
    median and minimum latency in milliseconds over responding trials (null
    when none responds).  Short, consistent latencies point to units driven
    by the light directly.  The first spike per trial is a ``min`` that
    aggregates map-side after the bucketed range join; the exact median then
    runs over one value per trial.
    """
    start_us = to_us("start_time")
    windows = opto_windows(opto, start_us, start_us + F.lit(window_us - 1), bucket_us, False)
    windows = windows.withColumn("start_us", start_us)
    points = on_probes(spikes.select("session_id", "unit_name", to_us("spike_time").alias("t_us"))
                       .withColumn("bucket", _floor_div(F.col("t_us"), bucket_us)), units)
    rel = F.col("t_us") - F.col("start_us")
    first = (points.join(windows, ["session_id", "letter", "bucket"])
             .where((rel >= 0) & (rel < window_us))
             .groupBy("session_id", "unit_name", "block", "trial_index").agg(F.min(rel).alias("first_us")))
    per_block = (first.groupBy("session_id", "unit_name", "block")
                 .agg(F.count(F.lit(1)).alias("n_responding"),
                      F.median(F.col("first_us") / F.lit(1000.0)).alias("median_latency_ms"),
                      F.min(F.col("first_us") / F.lit(1000.0)).alias("min_latency_ms")))
    trials = (qc_unit_letters(units).join(opto_trial_letters(opto, False), ["session_id", "letter"])
              .groupBy("session_id", "unit_name", "block").agg(F.count(F.lit(1)).alias("n_trials")))
    return (trials.join(per_block, ["session_id", "unit_name", "block"], "left")
            .select("session_id", "unit_name", "block", F.col("n_trials").cast("long").alias("n_trials"),
                    F.coalesce(F.col("n_responding"), F.lit(0)).cast("long").alias("n_responding"),
                    "median_latency_ms", "min_latency_ms"))


def probe_unit_yield(units: DataFrame) -> DataFrame:
    """Per session and probe: units, QC-passing units, their structures and channel span.

    The structure list is sorted and distinct (bounded by the atlas, not by
    the data); a partial aggregate per task keeps a probe with very many
    units cheap.
    """
    qc = F.col("default_qc")
    return (units.groupBy("session_id", probe_letter("device_name").alias("probe"))
            .agg(F.count(F.lit(1)).alias("n_units"), F.count_if(qc).alias("n_qc_units"),
                 F.array_sort(F.collect_set(F.when(qc, F.col("structure_acronym")))).alias("qc_structures"),
                 F.min(F.when(qc, F.col("peak_channel"))).alias("qc_min_channel"),
                 F.max(F.when(qc, F.col("peak_channel"))).alias("qc_max_channel")))


def opto_durations(opto: DataFrame) -> DataFrame:
    """Per session, the sorted distinct pulse durations (4 decimals) and trial count."""
    return (trial_durations(opto).groupBy("session_id")
            .agg(F.count(F.lit(1)).alias("n_trials"),
                 F.array_sort(F.collect_set("duration")).alias("durations")))


def opto_conditions(opto: DataFrame) -> DataFrame:
    """Per session and block: span, trial count and sorted distinct locations."""
    return (opto.groupBy("session_id", "block")
            .agg(F.min("start_time").alias("start"), F.max("stop_time").alias("stop"),
                 F.count(F.lit(1)).alias("n_trials"),
                 F.array_sort(F.collect_set("location")).alias("locations")))


def frame_times(opto: DataFrame, frames: DataFrame) -> DataFrame:
    """Each opto trial's onset frame mapped to its display clock time (null if missing)."""
    f = frames.select("session_id", F.col("frame").alias("onset_frame"), F.col("time").alias("frame_time"))
    return (opto.select("session_id", "trial_index", "onset_frame")
            .join(f, ["session_id", "onset_frame"], "left")
            .select("session_id", "trial_index", "onset_frame", "frame_time"))


def onset_latency(opto: DataFrame, frames: DataFrame) -> DataFrame:
    """Per session, mean of trial start minus display frame time, over trials with a frame."""
    f = frames.select("session_id", F.col("frame").alias("onset_frame"), F.col("time").alias("frame_time"))
    return (opto.join(f, ["session_id", "onset_frame"])
            .groupBy("session_id")
            .agg(F.count(F.lit(1)).alias("n_trials"),
                 F.avg(F.col("start_time") - F.col("frame_time")).alias("mean_latency")))


# --------------------------------------------------------------------------- per-unit aggregates

def response_delta(units: DataFrame, spikes: DataFrame, start: float = 948.39387,
                   stop: float = 948.69637) -> DataFrame:
    """Rate in a closed window minus the unit's overall firing rate."""
    counts = (spikes.where(F.col("spike_time").between(start, stop))
              .groupBy("session_id", "unit_name").agg(F.count(F.lit(1)).alias("n_window")))
    n = F.coalesce(F.col("n_window"), F.lit(0)).cast("long")
    rate = n / F.lit(stop - start)
    return (units.select("session_id", "unit_name", "firing_rate")
            .join(counts, ["session_id", "unit_name"], "left")
            .select("session_id", "unit_name", n.alias("n_window"), rate.alias("window_rate"),
                    (rate - F.col("firing_rate")).alias("delta")))


def spike_histogram(units: DataFrame, spikes: DataFrame, bin_s: float = 1.0,
                    channels: tuple[int, int] | None = None) -> DataFrame:
    """Population spike count per probe per one-second bin, from 0, empty bins as 0."""
    u = units
    if channels is not None:
        u = u.where(F.col("peak_channel").between(channels[0], channels[1]))
    u = u.select("session_id", "unit_name", probe_letter("device_name").alias("probe"))
    counts = (spikes.join(u, ["session_id", "unit_name"])
              .groupBy("session_id", "probe", F.floor(F.col("spike_time") / F.lit(bin_s)).alias("bin"))
              .agg(F.count(F.lit(1)).alias("n_spikes"))
              .where(F.col("bin") >= 0))
    # Empty bins: each non-empty bin also emits the empty ones since the
    # previous non-empty bin (or since 0).  The window runs over one row per
    # probe and second, so spikes are scanned and shuffled once, and no grid
    # is joined back to the counts.
    order = Window.partitionBy("session_id", "probe").orderBy("bin")
    prev = F.coalesce(F.lag("bin").over(order), F.lit(-1).cast("long"))
    filled = (counts.withColumn("prev", prev)
              .select("session_id", "probe", "bin", "n_spikes",
                      F.explode(F.sequence(F.col("prev") + 1, F.col("bin"))).alias("b")))
    return filled.select("session_id", "probe", F.col("b").alias("bin"),
                         F.when(F.col("b") == F.col("bin"), F.col("n_spikes")).otherwise(F.lit(0))
                         .cast("long").alias("n_spikes"))


def structure_psth(units: DataFrame, spikes: DataFrame, trials: DataFrame, half_us: int = 500_000,
                   bin_us: int = 50_000) -> DataFrame:
    """Spike counts and rates per brain structure around visual stimulus onset, over all sessions.

    Spikes are counted per unit and bin before they meet the structures, so
    few rows are shuffled.  Units without a structure are a group of their own.
    """
    shown = trials.where("is_vis_stim")
    n_onsets = trial_onsets(shown).groupBy("session_id").agg(F.count(F.lit(1)).alias("n_onsets"))
    placed = units.select("session_id", "unit_name", "structure_acronym").join(n_onsets, "session_id")
    counts = (align_spikes(spikes, shown, half_us, half_us)
              .groupBy("session_id", "unit_name", _floor_div(F.col("offset_us"), bin_us).cast("int").alias("bin"))
              .agg(F.count(F.lit(1)).alias("spike_count")).join(placed, ["session_id", "unit_name"])
              .select("structure_acronym", "bin", "spike_count", F.lit(0).alias("n_units"), F.lit(0).alias("n_trials")))
    bins = F.sequence(F.lit(-half_us // bin_us), F.lit(half_us // bin_us - 1))
    silent = (placed.groupBy("structure_acronym")
              .agg(F.count(F.lit(1)).alias("n_units"), F.sum("n_onsets").alias("n_trials"))
              .select("structure_acronym", F.explode(bins).alias("bin"), F.lit(0).alias("spike_count"), "n_units",
                      "n_trials"))
    total = {c: F.sum(c).cast("long") for c in ("n_units", "n_trials", "spike_count")}
    return (counts.unionByName(silent).groupBy("structure_acronym", "bin")
            .agg(total["n_units"].alias("n_units"), total["n_trials"].alias("n_unit_trials"),
                 total["spike_count"].alias("spike_count"))
            .withColumn("rate", F.col("spike_count") / (F.col("n_unit_trials") * F.lit(bin_us / US_PER_S))))


def unit_presence_by_epoch(units: DataFrame, spikes: DataFrame, epochs: DataFrame,
                           bucket_us: int = 60_000_000) -> DataFrame:
    """Per unit and stimulus epoch of its session, spike count and rate.

    Silent units count 0.  Both are null for an epoch without a stop after its start.
    """
    start, stop = to_us("start_time"), to_us("stop_time")
    spans = epochs.select("session_id", "epoch", "script_name", start.alias("lo"), stop.alias("hi"),
                          (F.col("stop_time") - F.col("start_time")).alias("length"))
    timed = spans.where("hi > lo").select("session_id", "epoch", "lo", "hi", F.explode(F.sequence(
        _floor_div(F.col("lo"), bucket_us), _floor_div(F.col("hi") - 1, bucket_us))).alias("bucket"))
    counts = (spikes.select("session_id", "unit_name", to_us("spike_time").alias("t_us"))
              .withColumn("bucket", _floor_div(F.col("t_us"), bucket_us))
              .join(timed, ["session_id", "bucket"]).where("t_us >= lo and t_us < hi")
              .groupBy("session_id", "unit_name", "epoch").agg(F.count(F.lit(1)).alias("n")))
    count = F.when(F.col("hi") > F.col("lo"), F.coalesce("n", F.lit(0))).cast("long")
    return (units.select("unit_id", "session_id", "unit_name").join(spans, "session_id")
            .join(counts, ["session_id", "unit_name", "epoch"], "left")
            .select("unit_id", "session_id", "unit_name", "epoch", "script_name", count.alias("spike_count"),
                    (count / F.when(F.col("length") > 0, F.col("length"))).alias("rate")))


METRICS = ("drift_ptp", "isi_violations_ratio", "amplitude", "amplitude_cutoff", "presence_ratio")


def metric_histograms(units: DataFrame, metrics=METRICS, bins: int = 20) -> DataFrame:
    """Per probe and metric, ``bins`` equal-width bins over the probe's own range."""
    stack = ", ".join(f"'{m}', cast({m} as double)" for m in metrics)
    long = (units.select("session_id", probe_letter("device_name").alias("probe"),
                         F.expr(f"stack({len(metrics)}, {stack}) as (metric, value)"))
            .where(F.col("value").isNotNull()))
    rng = (long.groupBy("session_id", "probe", "metric")
           .agg(F.min("value").alias("mn"), F.max("value").alias("mx")))
    flat = F.col("mn") == F.col("mx")
    rng = rng.select("session_id", "probe", "metric",
                     F.when(flat, F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
                     F.when(flat, F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"))
    rng = rng.withColumn("width", (F.col("hi") - F.col("lo")) / F.lit(bins))
    binned = (long.join(rng, ["session_id", "probe", "metric"])
              .select("session_id", "probe", "metric",
                      F.least(F.floor((F.col("value") - F.col("lo")) / F.col("width")),
                              F.lit(bins - 1)).cast("int").alias("bin"))
              .groupBy("session_id", "probe", "metric", "bin").agg(F.count(F.lit(1)).alias("n")))
    grid = rng.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    return (grid.join(binned, ["session_id", "probe", "metric", "bin"], "left")
            .select("session_id", "probe", "metric", "bin",
                    (F.col("lo") + F.col("bin") * F.col("width")).alias("bin_lo"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_units")))


def unit_spike_trains(units: DataFrame, spikes: DataFrame) -> DataFrame:
    """Each unit's spike times as one sorted array (empty for silent units).

    Spikes are grouped by unit (partial aggregation per task), then joined to
    the unit table; one array is bounded by one unit's recording.
    """
    trains = (spikes.groupBy("session_id", "unit_name")
              .agg(F.sort_array(F.collect_list("spike_time")).alias("spike_times")))
    times = F.coalesce(F.col("spike_times"), F.array().cast("array<double>"))
    return (units.select("session_id", "unit_name")
            .join(trains, ["session_id", "unit_name"], "left")
            .select("session_id", "unit_name", F.size(times).cast("long").alias("n_spikes"),
                    times.alias("spike_times")))


def session_qc_summary(units: DataFrame, spikes: DataFrame) -> DataFrame:
    """Units against spikes per session: counts and units missing on either side.

    Spikes are first reduced to one row per (session, unit) map-side; a single
    full outer join against the unit table then yields every count.
    """
    spike_units = spikes.groupBy("session_id", "unit_name").agg(F.count(F.lit(1)).alias("rows"))
    u = units.select("session_id", "unit_name", F.col("default_qc").alias("qc"), F.lit(True).alias("listed"))
    both = u.join(spike_units, ["session_id", "unit_name"], "full")
    listed = F.coalesce(F.col("listed"), F.lit(False))
    spiking = F.col("rows").isNotNull()
    out = both.groupBy("session_id").agg(
        F.count_if(listed).alias("n_units"),
        F.count_if(listed & F.coalesce(F.col("qc"), F.lit(False))).alias("n_qc_units"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("n_spike_rows"),
        F.count_if(spiking).alias("n_spike_units"),
        F.count_if(listed & ~spiking).alias("n_silent_units"),
        F.count_if(~listed & spiking).alias("n_unknown_units"))
    return out.withColumn("consistent", (F.col("n_silent_units") == 0) & (F.col("n_unknown_units") == 0))


def unit_isi_violations(units: DataFrame, spikes: DataFrame, refractory_us: int = 1_500,
                        bucket_us: int = 60_000_000) -> DataFrame:
    """Per unit: distinct spike times, consecutive intervals shorter than ``refractory_us``, and their share.

    A check of spike sorting against the stored ``isi_violations_ratio``.
    Spike times are integer microseconds, repeats collapse.  No task ever
    orders a whole unit's spikes: times are gathered per unit and time bucket
    into sorted distinct arrays (``collect_set`` merges map-side, so repeated
    rows collapse before the shuffle; an array is bounded by one bucket's
    duration), intervals inside a bucket come from neighbouring array
    elements, and the one interval across each bucket edge comes from a
    ``lag`` over one summary row per bucket.
    """
    t_us = to_us("spike_time")
    per_bucket = (spikes.select("session_id", "unit_name", t_us.alias("t_us"))
                  .groupBy("session_id", "unit_name", _floor_div(F.col("t_us"), bucket_us).alias("bucket"))
                  .agg(F.array_sort(F.collect_set("t_us")).alias("ts")))
    n = F.size("ts")
    gaps = F.zip_with(F.slice("ts", 2, F.greatest(n - 1, F.lit(1))), F.slice("ts", 1, F.greatest(n - 1, F.lit(1))),
                      lambda later, earlier: later - earlier)
    inner = F.size(F.filter(gaps, lambda g: g < refractory_us))
    summary = per_bucket.select("session_id", "unit_name", "bucket", n.alias("n"),
                                F.when(n > 1, inner).otherwise(F.lit(0)).alias("inner"),
                                F.element_at("ts", 1).alias("first_us"), F.element_at("ts", -1).alias("last_us"))
    edge = F.col("first_us") - F.lag("last_us").over(Window.partitionBy("session_id", "unit_name").orderBy("bucket"))
    counts = (summary.withColumn("edge_violation", F.coalesce((edge < refractory_us).cast("int"), F.lit(0)))
              .groupBy("session_id", "unit_name")
              .agg(F.sum("n").alias("n_spikes"), (F.sum("inner") + F.sum("edge_violation")).alias("n_violations")))
    n_spikes = F.coalesce(F.col("n_spikes"), F.lit(0)).cast("long")
    n_viol = F.coalesce(F.col("n_violations"), F.lit(0)).cast("long")
    return (units.select("session_id", "unit_name", "isi_violations_ratio")
            .join(counts, ["session_id", "unit_name"], "left")
            .select("session_id", "unit_name", n_spikes.alias("n_spikes"), n_viol.alias("n_violations"),
                    F.when(n_spikes > 1, n_viol / (n_spikes - 1)).alias("violation_fraction"),
                    "isi_violations_ratio"))


def structure_unit_summary(units: DataFrame) -> DataFrame:
    """Per structure acronym (null its own group): units, QC units, fraction, mean rate."""
    return (units.groupBy("structure_acronym")
            .agg(F.count(F.lit(1)).alias("n_units"),
                 F.count_if(F.col("default_qc")).alias("n_qc"),
                 F.avg("firing_rate").alias("mean_firing_rate"))
            .withColumn("qc_fraction", F.col("n_qc") / F.col("n_units"))
            .select("structure_acronym", "n_units", "n_qc", "qc_fraction", "mean_firing_rate"))


# --------------------------------------------------------------------------- reference SQL
# Each constant states, in plain DuckDB SQL over the raw tables, what the job
# of the same name returns.  The tests run both and compare.

ALIGN_SPIKES_SQL = """
WITH o AS (SELECT session_id, trial_index, CAST(round(stim_start_time * 1e6) AS BIGINT) AS onset_us
           FROM task_trials WHERE stim_start_time IS NOT NULL),
s AS (SELECT session_id, unit_name, CAST(round(spike_time * 1e6) AS BIGINT) AS t_us FROM spike_events)
SELECT s.session_id, s.unit_name, o.trial_index, s.t_us - o.onset_us AS offset_us
FROM s JOIN o ON s.session_id = o.session_id
 AND s.t_us - o.onset_us >= -500000 AND s.t_us - o.onset_us < 1000000
"""

TRIAL_PSTH_SQL = """
WITH o AS (SELECT session_id, CAST(round(stim_start_time * 1e6) AS BIGINT) AS onset_us
           FROM task_trials WHERE stim_start_time IS NOT NULL),
n AS (SELECT session_id, count(*) AS n_trials FROM o GROUP BY session_id),
s AS (SELECT session_id, unit_name, CAST(round(spike_time * 1e6) AS BIGINT) AS t_us FROM spike_events),
c AS (SELECT s.session_id, s.unit_name,
             CAST(floor((s.t_us - o.onset_us) / 50000.0) AS INTEGER) AS bin, count(*) AS spike_count
      FROM s JOIN o ON s.session_id = o.session_id
       AND s.t_us - o.onset_us >= -500000 AND s.t_us - o.onset_us < 1000000
      GROUP BY ALL),
g AS (SELECT u.session_id, u.unit_name, n.n_trials, b.bin
      FROM probe_units u JOIN n USING (session_id)
      CROSS JOIN (SELECT CAST(range AS INTEGER) AS bin FROM range(-10, 20)) b)
SELECT g.session_id, g.unit_name, g.bin, g.bin * 0.05::DOUBLE AS bin_start,
       coalesce(c.spike_count, 0) AS spike_count, g.n_trials,
       coalesce(c.spike_count, 0) / (g.n_trials * 0.05::DOUBLE) AS rate
FROM g LEFT JOIN c USING (session_id, unit_name, bin)
"""

OPTO_RASTER_SQL = """
WITH u AS (SELECT session_id, unit_name, right(device_name, 1) AS letter FROM probe_units WHERE default_qc),
t AS (SELECT session_id, block, trial_index, start_time, stop_time, location,
             round_even(stop_time - start_time, 4) AS duration FROM opto_trials)
SELECT s.session_id, s.unit_name, t.block, t.trial_index, t.duration, s.spike_time - t.start_time AS rel_time
FROM spike_events s JOIN u USING (session_id, unit_name)
JOIN t ON t.session_id = s.session_id AND contains(t.location, u.letter)
 AND s.spike_time >= t.start_time - 0.03::DOUBLE
 AND s.spike_time < t.stop_time + 0.6::DOUBLE - t.duration
"""

OPTO_PSTH_SQL = """
WITH u AS (SELECT session_id, unit_name, right(device_name, 1) AS letter FROM probe_units WHERE default_qc),
t AS (SELECT session_id, block, location, round(stop_time - start_time, 4) AS duration,
             CAST(round(start_time * 1e6) AS BIGINT) AS start_us FROM opto_trials),
ut AS (SELECT u.session_id, u.unit_name, t.block, t.duration, t.start_us
       FROM u JOIN t ON t.session_id = u.session_id AND contains(t.location, u.letter)),
grp AS (SELECT session_id, unit_name, block, duration, count(*) AS n_trials FROM ut GROUP BY ALL),
s AS (SELECT session_id, unit_name, CAST(round(spike_time * 1e6) AS BIGINT) AS t_us FROM spike_events),
c AS (SELECT ut.session_id, ut.unit_name, ut.block, ut.duration,
             CAST(floor((s.t_us - ut.start_us) / 10000.0) AS INTEGER) AS bin, count(*) AS spike_count
      FROM s JOIN ut ON s.session_id = ut.session_id AND s.unit_name = ut.unit_name
       AND s.t_us - ut.start_us >= -30000 AND s.t_us - ut.start_us < 600000
      GROUP BY ALL),
g AS (SELECT grp.*, b.bin FROM grp CROSS JOIN (SELECT CAST(range AS INTEGER) AS bin FROM range(-3, 60)) b)
SELECT g.session_id, g.unit_name, g.block, g.duration, g.bin, g.n_trials,
       coalesce(c.spike_count, 0) AS spike_count,
       coalesce(c.spike_count, 0) / (g.n_trials * 0.01::DOUBLE) AS rate
FROM g LEFT JOIN c USING (session_id, unit_name, block, duration, bin)
"""

SPIKE_INGEST_SQL = """
SELECT DISTINCT s.session_id, s.unit_name, CAST(round(s.spike_time * 1e6) AS BIGINT) AS t_us
FROM spike_events s SEMI JOIN probe_units u USING (session_id, unit_name)
"""

FILTER_UNITS_SQL = """
SELECT unit_id, session_id, unit_name, device_name, peak_channel, structure_acronym, firing_rate
FROM probe_units
WHERE default_qc = true AND starts_with(structure_acronym, 'VIS') AND peak_channel BETWEEN 100 AND 300
"""

FILTER_TRIALS_SQL = """
SELECT session_id, trial_index, start_time, stop_time, stim_start_time FROM task_trials
WHERE coalesce(is_vis_stim, false) AND coalesce(is_vis_context, false)
"""

EXTRACT_TIMES_SQL = """
SELECT session_id, unit_name, list_sort(list(spike_time)) AS times FROM spike_events
WHERE spike_time BETWEEN 1000.0 AND 1100.0 GROUP BY session_id, unit_name
"""

OPTO_DURATIONS_SQL = """
SELECT session_id, count(*) AS n_trials, list_sort(list(DISTINCT round(stop_time - start_time, 4))) AS durations
FROM opto_trials GROUP BY session_id
"""

OPTO_CONDITIONS_SQL = """
SELECT session_id, block, min(start_time) AS start, max(stop_time) AS stop, count(*) AS n_trials,
       list_sort(list(DISTINCT location)) AS locations
FROM opto_trials GROUP BY session_id, block
"""

FRAME_TIMES_SQL = """
SELECT o.session_id, o.trial_index, o.onset_frame, f.time AS frame_time
FROM opto_trials o LEFT JOIN sync_frames f ON f.session_id = o.session_id AND f.frame = o.onset_frame
"""

ONSET_LATENCY_SQL = """
SELECT o.session_id, count(*) AS n_trials, avg(o.start_time - f.time) AS mean_latency
FROM opto_trials o JOIN sync_frames f ON f.session_id = o.session_id AND f.frame = o.onset_frame
GROUP BY o.session_id
"""

RESPONSE_DELTA_SQL = """
WITH c AS (SELECT session_id, unit_name, count(*) AS n FROM spike_events
           WHERE spike_time BETWEEN 948.39387 AND 948.69637 GROUP BY ALL)
SELECT u.session_id, u.unit_name, coalesce(c.n, 0) AS n_window,
       coalesce(c.n, 0) / (948.69637::DOUBLE - 948.39387::DOUBLE) AS window_rate,
       coalesce(c.n, 0) / (948.69637::DOUBLE - 948.39387::DOUBLE) - u.firing_rate AS delta
FROM probe_units u LEFT JOIN c USING (session_id, unit_name)
"""

SPIKE_HISTOGRAM_SQL = """
WITH u AS (SELECT session_id, unit_name, right(device_name, 1) AS probe FROM probe_units),
c AS (SELECT s.session_id, u.probe, CAST(floor(s.spike_time) AS BIGINT) AS bin, count(*) AS n
      FROM spike_events s JOIN u USING (session_id, unit_name) GROUP BY ALL),
m AS (SELECT session_id, probe, max(bin) AS mx FROM c GROUP BY ALL),
g AS (SELECT session_id, probe, unnest(range(0, mx + 1)) AS bin FROM m WHERE mx >= 0)
SELECT g.session_id, g.probe, g.bin, coalesce(c.n, 0) AS n_spikes
FROM g LEFT JOIN c USING (session_id, probe, bin)
"""

METRIC_HISTOGRAMS_SQL = """
WITH l AS (
  SELECT session_id, right(device_name, 1) AS probe, metric, value FROM (
    SELECT session_id, device_name, 'drift_ptp' AS metric, drift_ptp AS value FROM probe_units
    UNION ALL SELECT session_id, device_name, 'isi_violations_ratio', isi_violations_ratio FROM probe_units
    UNION ALL SELECT session_id, device_name, 'amplitude', amplitude FROM probe_units
    UNION ALL SELECT session_id, device_name, 'amplitude_cutoff', amplitude_cutoff FROM probe_units
    UNION ALL SELECT session_id, device_name, 'presence_ratio', presence_ratio FROM probe_units)
  WHERE value IS NOT NULL),
r AS (SELECT session_id, probe, metric,
             CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
             CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
      FROM l GROUP BY ALL),
w AS (SELECT *, (hi - lo) / 20 AS width FROM r),
b AS (SELECT l.session_id, l.probe, l.metric,
             least(CAST(floor((l.value - w.lo) / w.width) AS INTEGER), 19) AS bin, count(*) AS n
      FROM l JOIN w USING (session_id, probe, metric) GROUP BY ALL),
g AS (SELECT w.*, x.bin FROM w CROSS JOIN (SELECT CAST(range AS INTEGER) AS bin FROM range(0, 20)) x)
SELECT g.session_id, g.probe, g.metric, g.bin, g.lo + g.bin * g.width AS bin_lo, coalesce(b.n, 0) AS n_units
FROM g LEFT JOIN b USING (session_id, probe, metric, bin)
"""

UNIT_SPIKE_TRAINS_SQL = """
SELECT u.session_id, u.unit_name, coalesce(len(t.x), 0) AS n_spikes, coalesce(t.x, []::DOUBLE[]) AS spike_times
FROM probe_units u LEFT JOIN (
  SELECT session_id, unit_name, list_sort(list(spike_time)) AS x FROM spike_events GROUP BY ALL
) t USING (session_id, unit_name)
"""

SESSION_QC_SUMMARY_SQL = """
WITH s AS (SELECT session_id, unit_name, count(*) AS n FROM spike_events GROUP BY ALL),
j AS (SELECT coalesce(u.session_id, s.session_id) AS session_id, u.unit_name IS NOT NULL AS listed,
             coalesce(u.default_qc, false) AS qc, s.n
      FROM probe_units u FULL JOIN s ON u.session_id = s.session_id AND u.unit_name = s.unit_name)
SELECT session_id, count(*) FILTER (WHERE listed) AS n_units,
       count(*) FILTER (WHERE listed AND qc) AS n_qc_units,
       coalesce(sum(n), 0) AS n_spike_rows,
       count(*) FILTER (WHERE n IS NOT NULL) AS n_spike_units,
       count(*) FILTER (WHERE listed AND n IS NULL) AS n_silent_units,
       count(*) FILTER (WHERE NOT listed AND n IS NOT NULL) AS n_unknown_units,
       count(*) FILTER (WHERE listed AND n IS NULL) = 0
         AND count(*) FILTER (WHERE NOT listed AND n IS NOT NULL) = 0 AS consistent
FROM j GROUP BY session_id
"""

STRUCTURE_UNIT_SUMMARY_SQL = """
SELECT structure_acronym, count(*) AS n_units, count(*) FILTER (WHERE default_qc) AS n_qc,
       count(*) FILTER (WHERE default_qc) / count(*) AS qc_fraction, avg(firing_rate) AS mean_firing_rate
FROM probe_units GROUP BY structure_acronym
"""

PSTH_BY_CONDITION_SQL = """
WITH o AS (SELECT session_id, CAST(round(stim_start_time * 1e6) AS BIGINT) AS onset_us,
                  CASE WHEN is_vis_stim AND is_aud_stim THEN 'both' WHEN is_vis_stim THEN 'vis'
                       WHEN is_aud_stim THEN 'aud' ELSE 'none' END AS modality,
                  is_vis_target AS is_target, is_response
           FROM task_trials WHERE stim_start_time IS NOT NULL),
n AS (SELECT session_id, modality, is_target, is_response, count(*) AS n_trials FROM o GROUP BY ALL),
s AS (SELECT session_id, unit_name, CAST(round(spike_time * 1e6) AS BIGINT) AS t_us FROM spike_events),
c AS (SELECT s.session_id, s.unit_name, o.modality, o.is_target, o.is_response,
             CAST(floor((s.t_us - o.onset_us) / 50000.0) AS INTEGER) AS bin, count(*) AS spike_count
      FROM s JOIN o ON s.session_id = o.session_id
       AND s.t_us - o.onset_us >= -500000 AND s.t_us - o.onset_us < 1000000
      GROUP BY ALL),
g AS (SELECT u.session_id, u.unit_name, n.modality, n.is_target, n.is_response, n.n_trials, b.bin
      FROM probe_units u JOIN n USING (session_id)
      CROSS JOIN (SELECT CAST(range AS INTEGER) AS bin FROM range(-10, 20)) b)
SELECT g.session_id, g.unit_name, g.modality, g.is_target, g.is_response, g.bin,
       g.bin * 0.05::DOUBLE AS bin_start, coalesce(c.spike_count, 0) AS spike_count, g.n_trials,
       coalesce(c.spike_count, 0) / (g.n_trials * 0.05::DOUBLE) AS rate
FROM g LEFT JOIN c ON g.session_id = c.session_id AND g.unit_name = c.unit_name AND g.bin = c.bin
 AND g.modality = c.modality AND g.is_target = c.is_target AND g.is_response IS NOT DISTINCT FROM c.is_response
"""

OPTO_TAGGED_UNITS_SQL = """
WITH u AS (SELECT session_id, unit_name, firing_rate, right(device_name, 1) AS letter
           FROM probe_units WHERE default_qc),
t AS (SELECT session_id, block, location, CAST(round(start_time * 1e6) AS BIGINT) AS start_us FROM opto_trials),
ut AS (SELECT u.session_id, u.unit_name, u.firing_rate, t.block, t.start_us
       FROM u JOIN t ON t.session_id = u.session_id AND contains(t.location, u.letter)),
s AS (SELECT session_id, unit_name, CAST(round(spike_time * 1e6) AS BIGINT) AS t_us FROM spike_events),
e AS (SELECT ut.session_id, ut.unit_name, ut.block, count(*) AS n
      FROM s JOIN ut ON s.session_id = ut.session_id AND s.unit_name = ut.unit_name
       AND s.t_us - ut.start_us >= 0 AND s.t_us - ut.start_us < 10000
      GROUP BY ALL),
g AS (SELECT session_id, unit_name, block, any_value(firing_rate) AS firing_rate, count(*) AS n_trials
      FROM ut GROUP BY session_id, unit_name, block)
SELECT g.session_id, g.unit_name, g.block, g.n_trials, coalesce(e.n, 0) AS evoked_spikes,
       coalesce(e.n, 0) / (g.n_trials * 0.01::DOUBLE) AS evoked_rate, g.firing_rate,
       coalesce(e.n, 0) > 0 AND coalesce(e.n, 0) / (g.n_trials * 0.01::DOUBLE) >= 2.0 * g.firing_rate AS tagged
FROM g LEFT JOIN e USING (session_id, unit_name, block)
"""

OPTO_FIRST_SPIKE_LATENCY_SQL = """
WITH u AS (SELECT session_id, unit_name, right(device_name, 1) AS letter FROM probe_units WHERE default_qc),
t AS (SELECT session_id, block, trial_index, location, CAST(round(start_time * 1e6) AS BIGINT) AS start_us
      FROM opto_trials),
ut AS (SELECT u.session_id, u.unit_name, t.block, t.trial_index, t.start_us
       FROM u JOIN t ON t.session_id = u.session_id AND contains(t.location, u.letter)),
s AS (SELECT session_id, unit_name, CAST(round(spike_time * 1e6) AS BIGINT) AS t_us FROM spike_events),
f AS (SELECT ut.session_id, ut.unit_name, ut.block, ut.trial_index, min(s.t_us - ut.start_us) AS first_us
      FROM s JOIN ut ON s.session_id = ut.session_id AND s.unit_name = ut.unit_name
       AND s.t_us - ut.start_us >= 0 AND s.t_us - ut.start_us < 50000
      GROUP BY ALL),
b AS (SELECT session_id, unit_name, block, count(*) AS n_responding,
             median(first_us / 1000.0) AS median_latency_ms, min(first_us / 1000.0) AS min_latency_ms
      FROM f GROUP BY ALL),
n AS (SELECT session_id, unit_name, block, count(*) AS n_trials FROM ut GROUP BY ALL)
SELECT n.session_id, n.unit_name, n.block, n.n_trials, coalesce(b.n_responding, 0) AS n_responding,
       b.median_latency_ms, b.min_latency_ms
FROM n LEFT JOIN b USING (session_id, unit_name, block)
"""

PROBE_UNIT_YIELD_SQL = """
SELECT session_id, right(device_name, 1) AS probe, count(*) AS n_units,
       count(*) FILTER (WHERE default_qc) AS n_qc_units,
       list_sort(coalesce(list(DISTINCT structure_acronym) FILTER (WHERE default_qc AND structure_acronym IS NOT NULL), []))
         AS qc_structures,
       min(peak_channel) FILTER (WHERE default_qc) AS qc_min_channel,
       max(peak_channel) FILTER (WHERE default_qc) AS qc_max_channel
FROM probe_units GROUP BY ALL
"""

UNIT_ISI_VIOLATIONS_SQL = """
WITH s AS (SELECT DISTINCT session_id, unit_name, CAST(round(spike_time * 1e6) AS BIGINT) AS t_us FROM spike_events),
d AS (SELECT session_id, unit_name,
             t_us - lag(t_us) OVER (PARTITION BY session_id, unit_name ORDER BY t_us) AS dt FROM s),
c AS (SELECT session_id, unit_name, count(*) AS n_spikes, count(*) FILTER (WHERE dt < 1500) AS n_violations
      FROM d GROUP BY ALL)
SELECT u.session_id, u.unit_name, coalesce(c.n_spikes, 0) AS n_spikes, coalesce(c.n_violations, 0) AS n_violations,
       CASE WHEN coalesce(c.n_spikes, 0) > 1 THEN c.n_violations / (c.n_spikes - 1) END AS violation_fraction,
       u.isi_violations_ratio
FROM probe_units u LEFT JOIN c USING (session_id, unit_name)
"""
