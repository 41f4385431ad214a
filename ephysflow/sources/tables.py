"""Load the lab tables from a folder of Parquet files.

Each table is one Parquet file (or folder) named ``<table>.parquet`` below a
root folder.  Reading is lazy: Catalyst prunes columns and pushes filters into
the scan of whatever the calling job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LAB_TABLES = (
    "probe_units", "spike_events", "task_trials", "opto_trials", "sync_frames",
    "stim_blocks", "file_inventory", "share_docs", "session_forms",
    "expected_files", "rig_events", "rig_logs", "stim_epochs", "mouse_records",
    "grating_runs", "rig_files",
)

# Schemas of the tables read as streams (a stream source needs its schema up front).
STREAM_SCHEMAS = {
    "spike_events": "session_id string, unit_name string, spike_time double",
    "rig_events": ("event_id long, session_id string, subject string, project string, "
                   "workflow string, event string, ts timestamp, received_at timestamp"),
    "file_inventory": ("store string, folder string, rel_path string, size long, "
                       "mtime timestamp, ctime timestamp, is_dir boolean, is_symlink boolean"),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One lab table as a DataFrame.

    The scan is split by Parquet row groups and files; a table written as many
    files (as at cluster scale) scans in as many tasks.  No repartition is
    added here: the first join or aggregation of each job shuffles on its own
    keys anyway.
    """
    return spark.read.parquet(table_path(root, name))


def read_tables_matching(spark: SparkSession, root: str, pattern: str) -> dict[str, DataFrame]:
    """Every ``<name>.parquet`` table below ``root`` whose name contains ``pattern``.

    For example ``"trials"`` gives the behavior and the opto-tagging trial
    tables.  Only the folder listing is read on the driver (names, not rows);
    each table comes back as a lazy DataFrame.
    """
    jvm = spark.sparkContext._jvm
    hroot = jvm.org.apache.hadoop.fs.Path(root)
    fs = hroot.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/*{pattern}*.parquet")) or []
    names = sorted(st.getPath().getName()[:-len(".parquet")] for st in found)
    return {name: read_table(spark, root, name) for name in names}


def spikes_from_trains(trains: DataFrame, times: str = "spike_times") -> DataFrame:
    """Per-unit spike-time arrays (as analysis code stores them) to the long spike table.

    One output row per array element: ``session_id``, ``unit_name``,
    ``spike_time``.  The explode runs per row inside each task; a unit with
    an empty or null array yields no rows.
    """
    return trains.select("session_id", "unit_name", F.explode(times).alias("spike_time"))


def numbered_spikes(trains: DataFrame, times: str = "spike_times") -> DataFrame:
    """Per-unit spike-time arrays to one row per spike: its place in the array from 0, and its time in microseconds.

    All other columns of the unit stay.  Units without spikes have no rows.
    """
    others = [c for c in trains.columns if c != times]
    return (trains.select(*others, F.posexplode(times).alias("spike_index", "seconds"))
            .select(*others, F.col("spike_index").cast("long").alias("spike_index"),
                    F.round(F.col("seconds") * 1_000_000).cast("long").alias("t_us")))


def interval_tables(trials: DataFrame, opto: DataFrame, epochs: DataFrame, pattern: str = "") -> DataFrame:
    """The interval tables of each session whose name contains ``pattern``, one row per interval.

    The tables are ``trials``, one for each opto-tagging block, and ``epochs``.
    The pattern is plain text, upper and lower case told apart.  A table whose
    name can't match isn't read.
    """
    named = [(trials, F.lit("trials"), "trial_index"), (opto, F.col("block"), "trial_index"),
             (epochs, F.lit("epochs"), "epoch")]
    parts = [table.select("session_id", name.alias("table_name"), F.col(index).alias("interval_index"), "start_time", "stop_time")
             .where(F.contains("table_name", F.lit(pattern))) for table, name, index in named]
    return parts[0].union(parts[1]).union(parts[2])


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def read_stream(spark: SparkSession, root: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """One lab table as a streaming DataFrame (new files become new rows).

    A table stored as a folder of Parquet files is watched as that folder; a
    table stored as one file is picked out of its root folder by name.
    """
    reader = spark.readStream.schema(STREAM_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(root, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
