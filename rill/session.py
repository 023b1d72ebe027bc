"""Spark session set-up shared by jobs and tests."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for all time formatting, ANSI arithmetic,
# adaptive execution (partition coalescing and skew-join splitting) and Arrow
# for the few pandas-based operators.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app: str = "rill", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, in which all outputs are stated."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def parallelism(spark: SparkSession) -> int:
    """Cores the job can use: the context's default parallelism, or the shuffle
    partition count where no SparkContext is reachable (remote sessions)."""
    try:
        return spark.sparkContext.defaultParallelism
    except Exception:
        return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate data: ``spark.checkpoint.dir``, else the session's warehouse."""
    return (spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def file_system(spark: SparkSession, path: str):
    """Hadoop's path object and the file system that holds it."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark._jsc.hadoopConfiguration())


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared root, removed when the application ends."""
    root = checkpoint_root(spark)
    path = f"{root}/{name}-{uuid.uuid4().hex}"
    place, files = file_system(spark, path)
    files.mkdirs(place)
    files.deleteOnExit(place)
    return path.removeprefix("file:") if "://" not in path else path.removeprefix("file://")


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Operators that run Python code on executors call this, so the functions
    they send can be unpickled there even when the package is not installed
    on the cluster nodes.
    """
    try:
        context = spark.sparkContext
    except Exception:
        return  # remote sessions ship code through their own artifact mechanism
    app = context.applicationId
    if app in _shipped:
        return
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="rill-pkg-"), "rill.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
    context.addPyFile(target)
    _shipped.add(app)


_watchers: list[list] = []


@contextmanager
def stored_tables() -> Iterator[list]:
    """List the tables that ``materialize`` stores inside the block, so that the caller can discard them later."""
    tables: list = []
    _watchers.append(tables)
    try:
        yield tables
    finally:
        _watchers.pop()


def materialize(df):
    """Cut the lineage of an intermediate result by writing it as a Parquet table.

    Used between chained ordered scans, whose plans would otherwise repeat
    every earlier scan.  The table goes to a fresh folder under the shared
    checkpoint root, so a lost executor does not lose it, and reading it back
    keeps column pruning and filter pushdown.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "stage")
    df.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    stored.staged_at = path
    for tables in _watchers:
        tables.append(stored)
    return stored


def discard(stored) -> None:
    """Remove a table that ``materialize`` wrote, once nothing reads it any more."""
    place, files = file_system(stored.sparkSession, stored.staged_at)
    files.delete(place, True)
