"""Writers: plan tables, quarantine tables, one text file per key, upserts.

Outputs go to folders the caller names (on a cluster, a shared store).
Writes are whole Spark jobs: a failed task is retried, and a job either
commits its files or leaves the target as it was.  Upserts never rewrite the
table they read; they write a new snapshot next to it, so a rerun after a
failure starts again from the same input and gives the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ephysflow.functions import paths
from ephysflow.operators import catalog, history, rig_copies, spikes, stimuli, storage
from ephysflow.session import exists
from ephysflow.sources.tables import read_table


def write_table(df: DataFrame, path: str, partition_by: str | list[str] | None = None) -> None:
    """Write a table as Parquet, replacing what ``path`` held."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    writer.parquet(path)


def write_text_files(df: DataFrame, name: str, text: str, path: str) -> None:
    """Write each row's ``text`` as one file ``path/<name>``, byte for byte (no added newline).

    Executors write their own rows straight to the target file system (local,
    HDFS or object store, through Arrow's file-system layer), so nothing passes
    through the driver.  A retried task rewrites the same files with the same
    content.
    """
    def write_partition(rows) -> None:
        from pyarrow import fs as pafs

        filesystem, base = pafs.FileSystem.from_uri(path if "://" in path else "file://" + path)
        filesystem.create_dir(base, recursive=True)
        for row in rows:
            with filesystem.open_output_stream(f"{base}/{row[0]}") as out:
                out.write((row[1] or "").encode("utf-8"))

    df.select(name, text).foreachPartition(write_partition)


def upsert(spark: SparkSession, new: DataFrame, current: str | None, target: str,
           keys: list[str], order: str) -> None:
    """Merge ``new`` rows into the table at ``current`` by ``keys`` and write the result to ``target``.

    For each key the row with the greatest ``order`` value wins, so applying
    the same batch twice changes nothing.
    """
    merged = new
    if current and exists(spark, current):
        merged = spark.read.parquet(current).unionByName(new, allowMissingColumns=True)
    cols = [c for c in merged.columns if c not in keys]
    latest = F.max_by(F.struct(*cols), F.col(order))
    out = merged.groupBy(*keys).agg(latest.alias("r")).select(*keys, *[F.col(f"r.{c}").alias(c) for c in cols])
    write_table(out, target)


def append_new(spark: SparkSession, rows: DataFrame, table: str, keys: list[str]) -> None:
    """Append rows whose keys are not yet in ``table`` (a repeated run appends nothing)."""
    if exists(spark, table):
        rows = rows.join(spark.read.parquet(table).select(*keys).distinct(), keys, "left_anti")
    rows.write.mode("append").parquet(table)


# --------------------------------------------------------------------------- job runs

def run_spike_ingest(spark: SparkSession, root: str, out: str) -> int:
    """Write the clean spike table (partitioned by session) and the unknown-unit quarantine.

    Returns the number of repeated raw rows dropped.
    """
    raw = read_table(spark, root, "spike_events")
    clean, quarantine = spikes.spike_ingest(raw, read_table(spark, root, "probe_units"))
    # Range partitions over (session, unit, time): each task writes a contiguous
    # key range, so a session lands in as many files as its size needs (not one
    # file per task and session), a very large session still spreads over many
    # tasks, and sorted files give tight min/max statistics per unit.
    keys = ["session_id", "unit_name", "t_us"]
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    clean = clean.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    write_table(clean, f"{out}/spikes", partition_by="session_id")
    write_table(quarantine, f"{out}/spikes_quarantine")
    return spikes.repeated_spike_rows(raw).first()["repeated_rows"]


def run_config_intake(spark: SparkSession, root: str, current: str | None, out: str) -> None:
    """Upsert valid current configs by folder into a new snapshot; quarantine invalid ones."""
    intake = catalog.config_intake(read_table(spark, root, "session_forms")).persist()
    upsert(spark, intake.where(F.col("valid")).drop("valid", "errors"), current, f"{out}/configs",
           ["folder"], "submitted_at")
    write_table(intake.where(~F.col("valid")), f"{out}/configs_quarantine")
    intake.unpersist()


def run_log_ingest(spark: SparkSession, root: str, out: str) -> None:
    """Write parsed rig log records and the lines that did not parse."""
    records, bad = history.log_ingest(read_table(spark, root, "rig_logs"))
    write_table(records, f"{out}/rig_logs")
    write_table(bad, f"{out}/rig_logs_quarantine")


def run_upload_manifests(spark: SparkSession, root: str, out: str, stamp=None) -> None:
    """Write the manifest table, one manifest text per session, and missing expected items.

    Texts are named ``<folder>.txt``, or ``<folder>_<yyyy-MM-dd_HHmm>.txt`` when a
    ``stamp`` (a datetime) is given.  The stamp is a literal fixed when the job
    is built, so a retried task writes the same name.
    """
    files, expected = read_table(spark, root, "file_inventory"), read_table(spark, root, "expected_files")
    # The manifest feeds both the table and the texts: built once, kept
    # (memory, spilling to disk) for the second write.
    manifest = storage.upload_manifest(files, expected).persist()
    write_table(manifest, f"{out}/upload_manifest")
    name = (F.concat("folder", F.lit(".txt")) if stamp is None
            else paths.timestamped_name("folder", F.lit(stamp).cast("timestamp")))
    texts = storage.manifest_texts(manifest).select(name.alias("name"), "text")
    write_text_files(texts, "name", "text", f"{out}/manifest_text")
    manifest.unpersist()
    write_table(storage.missing_files(files, expected).where(F.col("missing")), f"{out}/missing_items")


def run_incoming_cleanup(spark: SparkSession, root: str, out: str) -> None:
    """Write the incoming clean-up plan and the reclaimable bytes per folder."""
    files = read_table(spark, root, "file_inventory")
    plan = storage.incoming_cleanup_plan(files).persist()
    write_table(plan, f"{out}/incoming_cleanup_plan")
    write_table(plan.groupBy("folder").agg(F.sum("size").cast("long").alias("bytes")), f"{out}/reclaimable")
    plan.unpersist()


def run_trigger_files(spark: SparkSession, root: str, out: str, location: str = "incoming") -> None:
    """Write one trigger file per session whose archive transfer is complete."""
    trig = storage.trigger_records(read_table(spark, root, "file_inventory"), location)
    write_text_files(trig, "file_name", "text", f"{out}/triggers")


def run_stimulus_outputs(spark: SparkSession, root: str, out: str) -> None:
    """Write sweep tables, per-frame lists and the stimuli whose stored lists differ."""
    stim = read_table(spark, root, "stim_blocks")
    write_table(stimuli.stimulus_sweep_table(stim), f"{out}/sweeps", partition_by="session_id")
    write_table(stimuli.stimulus_frame_list(stim), f"{out}/frame_lists")
    write_table(stimuli.verify_stimuli(stim).where(~F.col("ok")), f"{out}/stimuli_flagged")


def run_session_registration(spark: SparkSession, root: str, registry_table: str) -> bool:
    """Append an accepted batch to the registry table; write nothing when it is rejected."""
    forms, docs = read_table(spark, root, "session_forms"), read_table(spark, root, "share_docs")
    verdict = catalog.session_registration(forms, docs)
    if not verdict.where(~F.col("accepted")).isEmpty():
        return False
    # Earlier batches may have registered a folder that no document names yet.
    if exists(spark, registry_table) and not verdict.join(
            spark.read.parquet(registry_table), "folder", "left_semi").isEmpty():
        return False
    entries = catalog.registry_entries(forms).join(verdict.select("folder"), "folder", "left_semi")
    append_new(spark, entries, registry_table, ["folder"])
    return True


def run_job_queue(spark: SparkSession, root: str, current: str | None, out: str) -> None:
    """Upsert queue entries by (queue, session) into a new snapshot of the queue table."""
    upsert(spark, history.job_queue(read_table(spark, root, "rig_events")), current, out,
           ["queue", "session_id"], "updated_at")


def run_catalog(spark: SparkSession, root: str, out: str) -> None:
    """Write the session catalog table."""
    write_table(catalog.session_catalog(read_table(spark, root, "file_inventory"),
                                        read_table(spark, root, "share_docs")), out)



def run_tiering_plan(spark: SparkSession, root: str, out: str, source_root: str = "") -> None:
    """Write the tiering plan table and the plan's manifest: folder paths, one per line, in plan order.

    ``source_root`` is put before each folder name (for example the working
    store's mount point), so the transfer job can read the paths as they are.
    """
    plan = storage.tiering_plan(read_table(spark, root, "file_inventory")).persist()
    write_table(plan, f"{out}/tiering_plan")
    prefix = f"{source_root.rstrip('/')}/" if source_root else ""
    text = storage.plan_folder_text(plan, prefix=prefix).where(F.col("n_folders") > 0)
    write_text_files(text.select(F.lit("tiering_plan.txt").alias("name"), "text"), "name", "text",
                     f"{out}/tiering_manifest")
    plan.unpersist()


def run_restore_plan(spark: SparkSession, root: str, out: str, max_tb: float | None = None) -> None:
    """Write the restore plan table (optionally capped by ``max_tb``)."""
    write_table(storage.restore_plan(read_table(spark, root, "file_inventory"), max_tb), f"{out}/restore_plan")


def run_working_store_cleanup(spark: SparkSession, root: str, out: str, suffixes=(".dat",)) -> None:
    """Write the working-store clean-up plan table."""
    plan = storage.working_store_cleanup_plan(read_table(spark, root, "file_inventory"), suffixes)
    write_table(plan, f"{out}/working_store_cleanup_plan")


def run_session_readiness(spark: SparkSession, root: str, out: str, location: str = "incoming") -> None:
    """Write every session's readiness with its reasons, and a trigger file per ready session."""
    ready = catalog.session_readiness(read_table(spark, root, "file_inventory"),
                                      read_table(spark, root, "session_forms"),
                                      read_table(spark, root, "share_docs")).persist()
    write_table(ready, f"{out}/session_readiness")
    triggers = storage.trigger_record(ready.where(F.col("ready")), location)
    write_text_files(triggers, "file_name", "text", f"{out}/ready_triggers")
    ready.unpersist()


# Keys of a saved session config document, in the order they are written.
CONFIG_KEYS = ("folder", "project", "session_type", "ephys_day", "is_production", "probe_letters_to_skip")


def session_config_json(configs: DataFrame) -> DataFrame:
    """``folder`` and the JSON ``text`` of its saved config document.

    When ``configs`` has a ``keys`` column (as read back by the config reader),
    exactly those keys are written, explicit nulls included; otherwise every
    config key is written.
    """
    has_keys = "keys" in configs.columns
    parts = []
    for key in CONFIG_KEYS:
        pair = F.regexp_extract(F.to_json(F.struct(F.col(key).alias(key)), {"ignoreNullFields": "false"}),
                                r"^\{(.*)\}$", 1)
        keep = F.coalesce(F.array_contains("keys", key), F.lit(False)) if has_keys else F.lit(True)
        parts.append(F.when(keep, pair))
    text = F.concat(F.lit("{"), F.array_join(F.array_compact(F.array(*parts)), ","), F.lit("}"))
    return configs.select("folder", text.alias("text"))


def write_session_configs(configs: DataFrame, path: str) -> None:
    """Write one ``<folder>.json`` config document per session below ``path``."""
    docs = session_config_json(configs).select(F.concat("folder", F.lit(".json")).alias("name"), "text")
    write_text_files(docs, "name", "text", path)


def write_inventory_by_store(spark: SparkSession, root: str, out: str) -> None:
    """Rewrite the file inventory as ``out/file_inventory.parquet`` partitioned by store.

    Every storage job filters the inventory by store (working store against
    archive, incoming against archive).  Stored this way, each of those scans
    reads only its own store's files: the ``store`` filter becomes a
    partition filter.  Rows within a store are range-partitioned on
    ``(folder, rel_path)``, so a folder lands in few files and joins on
    ``(folder, rel_path)`` read sorted, tightly bounded row groups.
    """
    inv = read_table(spark, root, "file_inventory")
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = ["store", "folder", "rel_path"]
    write_table(inv.repartitionByRange(n, *keys).sortWithinPartitions(*keys),
                f"{out}/file_inventory.parquet", partition_by="store")


def run_rig_copy_plan(spark: SparkSession, root: str, out: str) -> None:
    """Write the plan of what to copy from the rigs, by session."""
    tables = (read_table(spark, root, name) for name in ("rig_events", "rig_files", "file_inventory"))
    write_table(rig_copies.rig_copy_plan(*tables), f"{out}/rig_copy_plan", partition_by="session_id")
