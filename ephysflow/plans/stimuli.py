"""Stimulus timeline jobs over a folder of lab tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ephysflow.operators import stimuli as ops
from ephysflow.sources.tables import read_table


def _stim(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stim_blocks")


def stimulus_sweep_table(spark: SparkSession, root: str) -> DataFrame:
    """Each stimulus expanded into its sweeps."""
    return ops.stimulus_sweep_table(_stim(spark, root))


def stimulus_frame_list(spark: SparkSession, root: str) -> DataFrame:
    """Each stimulus's per-frame sweep-order list."""
    return ops.stimulus_frame_list(_stim(spark, root))


def verify_stimuli(spark: SparkSession, root: str) -> DataFrame:
    """Stored stimulus lists checked against the rebuilt ones."""
    return ops.verify_stimuli(_stim(spark, root))


def stimulus_intervals(spark: SparkSession, root: str) -> DataFrame:
    """One row per stimulus display interval."""
    return ops.stimulus_intervals(_stim(spark, root))


def stimulus_epochs(spark: SparkSession, root: str) -> DataFrame:
    """A session's stimuli laid end to end in frames."""
    return ops.stimulus_epochs(_stim(spark, root))


def sweep_grid(spark: SparkSession, root: str) -> DataFrame:
    """Every single grating of the wide-field grating runs."""
    runs = read_table(spark, root, "grating_runs").selectExpr(
        "grating_id AS stim_id", "positions AS pos", "temporal_freqs AS tf", "spatial_freqs AS sf", "contrasts AS contrast",
        "orientation_step AS ori_step", "runs")
    return ops.sweep_grid(runs).selectExpr(
        "stim_id AS grating_id", "run", "pos AS position", "tf AS temporal_freq", "sf AS spatial_freq", "contrast",
        "ori AS orientation")
