"""Several tables that change together.

A dashboard reads many tables that belong to one another.  A release writes all of
them into a folder of its own and names them in one manifest at the end; readers take
the newest manifest.  They see either all new tables or none, whenever a run stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchpulse.sources.snapshots import VersionedTable


class Publication:
    """A set of named tables under ``root``, published release by release."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")
        self.manifests = VersionedTable(spark, f"{self.root}/manifests")

    def release(self) -> Release:
        """A new release, invisible until it is published."""
        return Release(self, self.manifests.next_id())

    def tables(self) -> dict[str, str]:
        """The names and folders of the current release's tables."""
        current = self.manifests.read()
        return {} if current is None else {r["name"]: r["folder"] for r in current.collect()}

    def read(self, name: str) -> DataFrame:
        """A table of the current release."""
        return self.spark.read.parquet(f"{self.root}/{self.tables()[name]}")


class Release:
    """Tables written side by side, then published at once."""

    def __init__(self, publication: Publication, version: str) -> None:
        self.publication, self.version, self.folders = publication, version, {}

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table of this release; returns it as read back."""
        folder = f"releases/{self.version}/{name}"
        path = f"{self.publication.root}/{folder}"
        df.write.mode("errorifexists").parquet(path)
        self.folders[name] = folder
        return self.publication.spark.read.parquet(path)

    def publish(self) -> None:
        """Make all tables of this release the current ones."""
        rows = self.publication.spark.createDataFrame(
            sorted(self.folders.items()), "name string, folder string")
        self.publication.manifests.replace(rows.coalesce(1), self.version)
