"""Rig naming and script-parameter jobs over a folder of lab tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ephysflow.functions.names import trimmed
from ephysflow.operators import rig as ops
from ephysflow.sources.tables import read_table


def canonical_name(spark: SparkSession, root: str) -> DataFrame:
    """Canonical upload names of every listed top-level rig file."""
    return ops.canonical_name(read_table(spark, root, "file_inventory"))


def script_params(spark: SparkSession, root: str) -> DataFrame:
    """Per-script parameter overlays of every session (and pretest) in the rig milestone records."""
    ev = read_table(spark, root, "rig_events")
    sessions = ev.select(trimmed("subject").alias("subject"), "session_id", "workflow").distinct()
    return ops.script_params(sessions)


def session_script_params(spark: SparkSession, root: str) -> DataFrame:
    """The full parameters each stimulus script runs with, per mouse and workflow."""
    return ops.session_script_params(read_table(spark, root, "mouse_records"), read_table(spark, root, "rig_events"))
