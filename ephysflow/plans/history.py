"""Rig history and rig log jobs over a folder of lab tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ephysflow.operators import history as ops
from ephysflow.sources.tables import read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def workflow_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Per recorded session, the time of each workflow milestone and the total duration."""
    return ops.workflow_timeline(_t(spark, root, "rig_events"))


def subject_state(spark: SparkSession, root: str) -> DataFrame:
    """Per subject and project, the latest habituation and ephys sessions."""
    return ops.subject_state(_t(spark, root, "rig_events"))


def job_queue(spark: SparkSession, root: str) -> DataFrame:
    """QC and upload queue entries of completed sessions."""
    return ops.job_queue(_t(spark, root, "rig_events"))


def stale_outputs(spark: SparkSession, root: str) -> DataFrame:
    """Session pickles written before the session's workflow started."""
    return ops.stale_outputs(_t(spark, root, "rig_events"), _t(spark, root, "file_inventory"))


def files_created_between(spark: SparkSession, root: str) -> DataFrame:
    """Files created during each session's workflow span."""
    return ops.files_created_between(_t(spark, root, "rig_events"), _t(spark, root, "file_inventory"))


def log_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Rig log lines parsed into typed records (unparsed lines go to quarantine)."""
    records, _ = ops.log_ingest(_t(spark, root, "rig_logs"))
    return records


def log_level_counts(spark: SparkSession, root: str) -> DataFrame:
    """Parsed rig log records per hour, logger and level."""
    return ops.log_level_counts(_t(spark, root, "rig_logs"))


def workflow_stage_durations(spark: SparkSession, root: str) -> DataFrame:
    """Per recorded session, the length of each stage between consecutive workflow milestones."""
    return ops.workflow_stage_durations(read_table(spark, root, "rig_events"))


def session_log_issues(spark: SparkSession, root: str) -> DataFrame:
    """Per recorded session, the warnings and errors that the rig logged while it ran."""
    return ops.session_log_issues(_t(spark, root, "rig_logs"), _t(spark, root, "rig_events"))
