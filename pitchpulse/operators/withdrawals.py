"""Posts that their authors withdraw: out of the collection and of all figures.

A withdrawal remembers its ids first, then corrects the figures and takes the
documents out of the collection last.  A run that stops half-way can be repeated: as
long as a document is stored, its hours are found and counted anew.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchpulse.operators.marts import HOURLY_KEYS, with_hour
from pitchpulse.sources.parts import PartitionedTable


def withdrawn_ids(spark: SparkSession, root: str, buckets: int = 16) -> PartitionedTable:
    """The stored list of withdrawn post ids; empty before the first withdrawal."""
    return PartitionedTable(spark, root, "post_id STRING",
                            F.pmod(F.xxhash64("post_id"), F.lit(buckets)))


def remember(withdrawn: PartitionedTable, ids: DataFrame) -> None:
    """Add ids to the list, each once; null ids say nothing."""
    new = ids.select("post_id").where("post_id IS NOT NULL").distinct() \
        .join(withdrawn.read(), "post_id", "left_anti")
    if not new.isEmpty():
        withdrawn.append(new)


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id is not among ``ids``."""
    return docs.join(ids.select("post_id"), "post_id", "left_anti").select(docs.columns)


def counted_hours(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The hours and matches in which documents of ``ids`` were counted."""
    return with_hour(docs.join(ids.select("post_id"), "post_id", "left_semi")) \
        .select(*HOURLY_KEYS).distinct()


def recount(stored: DataFrame, measure: Callable[[DataFrame], DataFrame], remaining: DataFrame,
            hours: DataFrame) -> DataFrame:
    """``stored`` with the rows of ``hours`` measured anew over the remaining documents.

    An hour without remaining documents loses its rows; all other rows stay.
    """
    again = measure(with_hour(remaining).join(hours, HOURLY_KEYS, "left_semi").drop("hour_ts"))
    return stored.join(hours, HOURLY_KEYS, "left_anti").select(stored.columns) \
        .unionByName(again.select(stored.columns))


def remove_documents(collection: PartitionedTable, ids: DataFrame) -> None:
    """Rewrite the buckets that hold documents of ``ids`` without them; others stay."""
    ids = ids.select("post_id")
    stored = collection.read(collection.parts_of(ids))
    touched = collection.parts_of(stored.join(ids, "post_id", "left_semi"))
    if touched:
        collection.replace_parts(without(collection.read(touched), ids), parts=touched)
