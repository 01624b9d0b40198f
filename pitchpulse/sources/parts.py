"""Tables in parts: a write touches only the parts that change.

The rows of a part lie in folders ``<root>/data/version=<id>/part=<value>``.
Each version of the table has a manifest that names every part's folders, and
the newest committed manifest is the table.  A write adds folders for the parts
it changes and a manifest that takes over all others, so files of unchanged
parts stay as they are, and a run that stops half-way changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitchpulse.sources.snapshots import VersionedTable, _fs

MANIFEST = pa.schema({"part": pa.string(), "folder": pa.string()})
PART = "part"


class PartitionedTable:
    """A table with the columns ``schema``, cut into parts by the value of ``part``.

    ``part`` is a column expression over the table's own columns, such as the day
    of a timestamp or a hash bucket of a key.  The driver handles one manifest row
    per part and folder, never the table's rows.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType | str,
                 part: Column) -> None:
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self.part = F.coalesce(part.cast("string"), F.lit("none"))
        self.manifests = VersionedTable(spark, f"{self.root}/manifests")

    def folders(self, below: str | None = None) -> list[tuple[str, str]]:
        """Parts and folders of the current version, or of the newest one below ``below``."""
        current = self.manifests.current_id(below)
        if current is None:
            return []
        return sorted(map(tuple, self.manifests.read(current).collect()))

    def parts_of(self, df: DataFrame) -> list[str]:
        """The parts into which the rows of ``df`` fall."""
        return [r[0] for r in df.select(self.part).distinct().collect()]

    def read(self, parts: Iterable[str] | None = None, below: str | None = None) -> DataFrame:
        """The table's rows, or those of some parts; empty before the first write."""
        wanted = None if parts is None else set(parts)
        found = [f"{self.root}/data/{folder}" for part, folder in self.folders(below)
                 if wanted is None or part in wanted]
        if not found:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*found)

    def replace_parts(self, df: DataFrame, version: str | None = None,
                      parts: Iterable[str] = ()) -> str:
        """Let ``df`` take the place of every part that it has rows of; others stay.

        ``parts`` names parts that are replaced even if no row of them is left.
        """
        return self._write(df, version, keep=False, gone=set(parts))

    def append(self, df: DataFrame, version: str | None = None) -> str:
        """Add the rows of ``df`` in new files; stored files stay."""
        return self._write(df, version, keep=True)

    def _write(self, df: DataFrame, version: str | None, keep: bool,
               gone: set[str] = frozenset()) -> str:
        """Write as a new version; a streaming batch that is replayed writes its own again."""
        own = version or self.manifests.next_id()
        folder = f"version={own}"
        # Rebalancing gives small parts one file and splits large ones.
        df.withColumn(PART, self.part).hint("rebalance", PART) \
            .write.mode("overwrite" if version else "errorifexists").partitionBy(PART) \
            .parquet(f"{self.root}/data/{folder}")
        fs, path, _ = _fs(self.spark, f"{self.root}/data/{folder}")
        names = [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()]
        written = {name.removeprefix(f"{PART}="): f"{folder}/{name}" for name in names}
        rows = [(part, old) for part, old in self.folders(below=own)
                if keep or part not in written and part not in gone] + list(written.items())
        # From an Arrow table, no Python worker has to start for these few rows.
        manifest = pa.table({"part": [r[0] for r in rows], "folder": [r[1] for r in rows]},
                            MANIFEST)
        self.manifests.replace(self.spark.createDataFrame(manifest).coalesce(1), own,
                               rewrite=version is not None)
        return own
