"""Streaming jobs run to completion over a folder of lab tables.

Each run takes a fresh folder below the cluster's shared checkpoint folder
for its checkpoint and output tables, and returns the output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ephysflow.session import new_work_dir
from ephysflow.streaming import jobs


def rig_event_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The rig milestone stream ingested once per event id."""
    return jobs.rig_event_ingest(spark, root, new_work_dir(spark, "rig_event_ingest"))


def transfer_status_stream(spark: SparkSession, root: str) -> DataFrame:
    """Archive transfer status per session, maintained as arrivals stream in."""
    return jobs.transfer_status_stream(spark, root, new_work_dir(spark, "transfer_status"))


def subject_state_stream(spark: SparkSession, root: str) -> DataFrame:
    """Per-subject session state maintained as rig events stream in."""
    return jobs.subject_state_stream(spark, root, new_work_dir(spark, "subject_state"))


def spike_histogram_stream(spark: SparkSession, root: str) -> DataFrame:
    """Spike counts per probe and second maintained as spike rows stream in."""
    return jobs.spike_histogram_stream(spark, root, new_work_dir(spark, "spike_histogram"))
