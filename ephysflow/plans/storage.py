"""Storage reconciliation jobs over a folder of lab tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ephysflow.operators import originals, rig_copies
from ephysflow.operators import storage as ops
from ephysflow.sources.tables import read_table


def _files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "file_inventory")


def _expected(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "expected_files")


def parse_session(spark: SparkSession, root: str) -> DataFrame:
    """Every storage folder name parsed into session id, subject, date and lab id."""
    return ops.parse_session_folders(_files(spark, root))


def path_parts(spark: SparkSession, root: str) -> DataFrame:
    """Every listed path split into name, stem, suffix, parent and depth."""
    return ops.path_parts(_files(spark, root))


def directory_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Recursive byte totals of every directory of every store."""
    return ops.directory_sizes(_files(spark, root))


def merge_manifests(spark: SparkSession, root: str) -> DataFrame:
    """D1 and D2 expected-file templates merged by name, D2 winning."""
    return ops.merge_manifests(_expected(spark, root))


def missing_files(spark: SparkSession, root: str) -> DataFrame:
    """Per session and expected item: matching entries and whether it is missing."""
    return ops.missing_files(_files(spark, root), _expected(spark, root))


def misnamed_files(spark: SparkSession, root: str) -> DataFrame:
    """Expected files whose name lacks the session id."""
    return ops.misnamed_files(_files(spark, root), _expected(spark, root))


def upload_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Per session, the files an archive upload must carry."""
    return ops.upload_manifest(_files(spark, root), _expected(spark, root))


def manifest_text(spark: SparkSession, root: str) -> DataFrame:
    """Per session, the upload manifest as newline-joined text, platform file last."""
    return ops.manifest_text(_files(spark, root), _expected(spark, root))


def platform_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Per session, the platform manifest JSON of its sorted probe folders."""
    return ops.platform_manifest(_files(spark, root))


def incoming_cleanup_plan(spark: SparkSession, root: str) -> DataFrame:
    """Incoming-store files that verified archive copies make free to remove."""
    return ops.incoming_cleanup_plan(_files(spark, root))


def reclaimable_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Bytes the incoming clean-up plan frees per folder and reason."""
    return ops.reclaimable_bytes(_files(spark, root))


def working_store_cleanup_plan(spark: SparkSession, root: str) -> DataFrame:
    """Working-store .dat files whose archived replicas make them free to remove."""
    return ops.working_store_cleanup_plan(_files(spark, root))


def cleanup_renames(spark: SparkSession, root: str) -> DataFrame:
    """Pre-transfer renames and deletions of top-level files."""
    return ops.cleanup_renames(_files(spark, root))


def tiering_plan(spark: SparkSession, root: str) -> DataFrame:
    """Oldest large sessions to move to the tier store within a 5 TB budget."""
    return ops.tiering_plan(_files(spark, root))


def restore_plan(spark: SparkSession, root: str) -> DataFrame:
    """Tier-store sessions to bring back, in folder order."""
    return ops.restore_plan(_files(spark, root))


def compare_copies(spark: SparkSession, root: str) -> DataFrame:
    """Working-store files beside their incoming originals."""
    return ops.compare_copies(_files(spark, root))


def transfer_status(spark: SparkSession, root: str) -> DataFrame:
    """Per session, working-store files already present in the archive."""
    return ops.transfer_status(_files(spark, root))


def trigger_records(spark: SparkSession, root: str) -> DataFrame:
    """Trigger records for sessions whose archive transfer is complete."""
    return ops.trigger_records(_files(spark, root))


def latest_ccf_per_probe(spark: SparkSession, root: str) -> DataFrame:
    """Newest CCF coordinates file per session and probe."""
    return ops.latest_ccf_per_probe(_files(spark, root))


def latest_output(spark: SparkSession, root: str) -> DataFrame:
    """Most recent pickle per working-store folder."""
    return ops.latest_output(_files(spark, root))


def previous_photodocs(spark: SparkSession, root: str) -> DataFrame:
    """Per mouse, the first four surface-image photos by stem."""
    return ops.previous_photodocs(_files(spark, root))


def collision_names(spark: SparkSession, root: str) -> DataFrame:
    """Collision-free names for top-level files merged from several stores."""
    return ops.collision_names(_files(spark, root))


def near_duplicate_outputs(spark: SparkSession, root: str) -> DataFrame:
    """Non-session pickles nearly as large as the session's foraging pickle."""
    return ops.near_duplicate_outputs(_files(spark, root))


def probe_files(spark: SparkSession, root: str) -> DataFrame:
    """Each probe with sorted units located to its probe_info.json."""
    return ops.probe_files(read_table(spark, root, "probe_units"), _files(spark, root))


def folder_contents(spark: SparkSession, root: str) -> DataFrame:
    """Top-level contents of each session folder by kind with sizes."""
    return ops.folder_contents(_files(spark, root))


def folder_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per session folder, which required kinds are missing."""
    return ops.folder_completeness(_files(spark, root))


def session_storage_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per store and session folder: files and bytes, and the share already archived."""
    return ops.session_storage_summary(_files(spark, root))


def missing_file_originals(spark: SparkSession, root: str) -> DataFrame:
    """Rig files that could fill the gaps of each session's working-store folder."""
    return originals.missing_file_originals(*(read_table(spark, root, t) for t in (
        "rig_events", "expected_files", "file_inventory", "rig_files")))


def rig_copy_plan(spark: SparkSession, root: str) -> DataFrame:
    """What to copy from the rigs to the working store for every finished session, and under which name."""
    return rig_copies.rig_copy_plan(*(read_table(spark, root, t) for t in ("rig_events", "rig_files", "file_inventory")))
