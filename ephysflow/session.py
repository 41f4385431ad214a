"""Spark session and shared-folder helpers."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

# Settings every job here is written for: UTC wall clocks (all lab timestamps
# are UTC), adaptive execution so small shuffles coalesce and skewed join
# partitions split at run time, and Arrow for the few pandas steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Unit, trial and template tables are small beside the spikes and listings
    # they meet.  Up to this size Spark copies them to every task by itself.
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.ui.enabled": "false",
    # Streaming state (dedupe keys, running counts) lives in RocksDB, off-heap
    # and spilled to local disk, so it can outgrow executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app: str = "ephysflow",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with :data:`DEFAULT_CONF` applied."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder)
    as the cluster configures it.  Only when neither is set in a local run -
    a test, say - a private folder is created and registered as checkpoint
    dir.  A cluster run without the setting stops with an error: a folder
    on one machine is not visible to the executors of another.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach "
                               "(for example on HDFS or an object store)")
        root = tempfile.mkdtemp(prefix="ephysflow-")
    if not sc.getCheckpointDir():
        # DataFrame.checkpoint() writes below the context's folder.
        sc.setCheckpointDir(root)
    return root


_scratch: ContextVar[str | None] = ContextVar("scratch", default=None)


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below :func:`shared_root` for one job run."""
    root = _scratch.get() or shared_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def temporary_dir(spark: SparkSession, name: str) -> Iterator[str]:
    """A new work folder that is deleted at the end."""
    folder = new_work_dir(spark, name)
    try:
        yield folder
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """All work folders made inside are deleted at the end.

    Results that are needed later must be written elsewhere by then.
    """
    with temporary_dir(spark, "scratch") as folder:
        outer = _scratch.set(folder)
        try:
            yield
        finally:
            _scratch.reset(outer)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local folders can be listed."""
    return path[len("file:"):] if path.startswith("file:") else path


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked through Hadoop's file system API."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


__all__ = ["build_session", "shared_root", "new_work_dir", "exists", "local_path", "os"]
