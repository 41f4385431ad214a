"""Session catalog, config and registry jobs over a folder of lab tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ephysflow.operators import catalog as ops
from ephysflow.operators import registry_drift as drift
from ephysflow.sources import docs as sdocs
from ephysflow.sources.tables import read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def session_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The session catalog: subject, date, ephys flag, upload record, asset id, ephys day."""
    return ops.session_catalog(_t(spark, root, "file_inventory"), _t(spark, root, "share_docs"))


def catalog_listing(spark: SparkSession, root: str) -> DataFrame:
    """The newest 20 session folders for display."""
    return ops.catalog_listing(_t(spark, root, "file_inventory"))


def next_ephys_day(spark: SparkSession, root: str) -> DataFrame:
    """Per subject, the ephys day number of the next recording."""
    return ops.next_ephys_day(_t(spark, root, "file_inventory"))


def select_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Pilot ephys sessions not yet uploaded, for the upload form."""
    return ops.select_sessions(_t(spark, root, "file_inventory"), _t(spark, root, "share_docs"))


def sessions_with_units(spark: SparkSession, root: str) -> DataFrame:
    """Uploaded sessions that have sorted units."""
    return ops.sessions_with_units(_t(spark, root, "probe_units"), _t(spark, root, "share_docs"))


def upload_acq_times(spark: SparkSession, root: str) -> DataFrame:
    """Every upload record's acquisition datetime and asset id."""
    return sdocs.upload_acq_times(_t(spark, root, "share_docs"))


def validate_configs(spark: SparkSession, root: str) -> DataFrame:
    """Every config form submission validated on its own."""
    return ops.validate_configs(_t(spark, root, "session_forms"))


def config_intake(spark: SparkSession, root: str) -> DataFrame:
    """Current config per folder: latest submission, defaulted and validated."""
    return ops.config_intake(_t(spark, root, "session_forms"))


def skip_letters(spark: SparkSession, root: str) -> DataFrame:
    """Probe-letter skip fields normalized to valid letters."""
    return ops.skip_letters(_t(spark, root, "session_forms"))


def registry_entries(spark: SparkSession, root: str) -> DataFrame:
    """Valid current configs rendered as registry entries."""
    return ops.registry_entries(_t(spark, root, "session_forms"))


def eligible_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions eligible for storage processing."""
    return ops.eligible_sessions(_t(spark, root, "file_inventory"), _t(spark, root, "session_forms"))


def day_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Ephys day numbers reused on a later date by the same subject."""
    return ops.day_conflicts(_t(spark, root, "session_forms"))


def session_readiness(spark: SparkSession, root: str) -> DataFrame:
    """Per session, whether it is ready to upload and why not."""
    return ops.session_readiness(_t(spark, root, "file_inventory"), _t(spark, root, "session_forms"),
                                 _t(spark, root, "share_docs"))


def read_session_configs(spark: SparkSession, root: str) -> DataFrame:
    """Saved per-session config documents as typed rows."""
    return sdocs.read_session_configs(_t(spark, root, "share_docs"))


def resolve_configs(spark: SparkSession, root: str) -> DataFrame:
    """Each catalog session's config with saved keys overriding catalog defaults."""
    return ops.resolve_configs(_t(spark, root, "file_inventory"), _t(spark, root, "share_docs"))


def read_registry(spark: SparkSession, root: str) -> DataFrame:
    """The YAML session registry flattened to one row per tracked folder."""
    return sdocs.read_registry(_t(spark, root, "share_docs"))


def session_registration(spark: SparkSession, root: str) -> DataFrame:
    """A batch of new configs checked against the registry."""
    return ops.session_registration(_t(spark, root, "session_forms"), _t(spark, root, "share_docs"))


def session_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Every session known anywhere, and which places hold it."""
    tables = ("rig_events", "file_inventory", "session_forms", "share_docs", "mouse_records", "probe_units")
    return ops.session_reconciliation(*[_t(spark, root, name) for name in tables])


def ephys_session_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether the ephys recordings in training records have their files on the working store."""
    return ops.ephys_session_check(_t(spark, root, "mouse_records"), _t(spark, root, "file_inventory"))


def registry_drift(spark: SparkSession, root: str) -> DataFrame:
    """Tracked sessions whose settings in the registry and in their config document differ."""
    return drift.registry_drift(_t(spark, root, "share_docs"))
