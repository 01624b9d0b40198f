"""Snapshot folders and versioned tables on plain files.

A snapshot or table version lives in its own folder ``<root>/<key>=<id>/``.
Spark writes ``_SUCCESS`` when the write job commits, so a folder without it
is incomplete and ignored.  Readers take the greatest committed id: a new
version becomes visible only once it is whole, and an empty batch still leaves
a committed folder, so it is not mistaken for the previous one.

Listing folders touches only file metadata on the driver, never rows.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from pitchpulse.session import run_id


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def committed_ids(spark: SparkSession, root: str, key: str = "snapshot_id") -> list[str]:
    """Ids of the committed ``<key>=<id>`` folders under ``root``, sorted."""
    fs, p, jvm = _fs(spark, root)
    if not fs.exists(p):
        return []
    ids = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(key + "="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                ids.append(name[len(key) + 1:])
    return sorted(ids)


def latest_committed(spark: SparkSession, root: str, key: str = "snapshot_id",
                     below: str | None = None) -> str | None:
    """Greatest committed id, optionally strictly below ``below``."""
    ids = [i for i in committed_ids(spark, root, key) if below is None or i < below]
    return ids[-1] if ids else None


def write_snapshot(df: DataFrame, root: str, fmt: str = "parquet",
                   snapshot_id: str | None = None, key: str = "snapshot_id",
                   options: dict[str, str] | None = None, rewrite: bool = False) -> str:
    """Write ``df`` as a new committed folder under ``root``; returns its id.

    The default id is the UTC time to the microsecond plus a random suffix,
    so ids sort by time.  The folder is written even when ``df`` is empty.
    An existing folder is an error unless ``rewrite`` is set, which a job
    replaying its own version (a streaming batch) uses.
    """
    sid = snapshot_id or run_id()
    mode = "overwrite" if rewrite else "errorifexists"
    (df.write.mode(mode).format(fmt).options(**(options or {}))
     .save(f"{root.rstrip('/')}/{key}={sid}"))
    return sid


def read_snapshot(spark: SparkSession, root: str, snapshot_id: str, schema,
                  fmt: str = "parquet", key: str = "snapshot_id",
                  options: dict[str, str] | None = None) -> DataFrame:
    """Read one snapshot folder with an explicit schema."""
    return (spark.read.format(fmt).schema(schema).options(**(options or {}))
            .load(f"{root.rstrip('/')}/{key}={snapshot_id}"))


def read_latest(spark: SparkSession, root: str, schema, fmt: str = "parquet",
                key: str = "snapshot_id", options: dict[str, str] | None = None) -> DataFrame | None:
    """The newest committed snapshot under ``root``, or None if there is none."""
    sid = latest_committed(spark, root, key)
    if sid is None:
        return None
    return read_snapshot(spark, root, sid, schema, fmt, key, options)


class VersionedTable:
    """A table kept as committed versions ``<root>/version=<id>``.

    ``replace`` writes the complete new content as a new version; the current
    version is the greatest committed one, so readers never see a half-written
    table and a failed write leaves the old version current.
    """

    KEY = "version"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def current_id(self, below: str | None = None) -> str | None:
        return latest_committed(self.spark, self.root, self.KEY, below)

    def read(self, version: str | None = None) -> DataFrame | None:
        vid = version or self.current_id()
        if vid is None:
            return None
        return self.spark.read.parquet(f"{self.root}/{self.KEY}={vid}")

    def next_id(self) -> str:
        """A 20-digit id above every existing one, from the clock in nanoseconds."""
        current = self.current_id()
        floor = int(current) + 1 if current and current.isdigit() else 0
        return f"{max(time.time_ns(), floor):020d}"

    def replace(self, df: DataFrame, version: str | None = None, rewrite: bool = False) -> str:
        """Write ``df`` as a new version (or rewrite ``version`` when replaying it)."""
        return write_snapshot(df, self.root, "parquet", version or self.next_id(), self.KEY,
                              rewrite=rewrite)
