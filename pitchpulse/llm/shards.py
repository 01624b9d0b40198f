"""Contiguous shards of near equal size from global prefix sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchpulse.session import run_dir


def assign_shards(documents: DataFrame, shards: int = 8, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Each document's shard and slot, so that shards hold nearly equal bytes.

    A document's size is its text's UTF-8 bytes plus one; a null text has none.
    Documents are put in the order of their ids by range partitions.  Each
    partition's total gives the bytes before it, a running sum inside the
    partition gives those before each document, and the document goes to the
    shard in which its middle byte falls.  Shards are therefore contiguous in
    id order, and their sizes differ from an equal share by one document at
    most.  Only ids, sizes and checksums are shuffled, never texts.

    Returns ``id_col``, ``size``, ``text_crc32`` (0 for null), ``shard`` and
    ``slot``, gapless from 0 in each shard.  Null and repeated ids, ties and
    empty tables are fine; equal ids are ordered by checksum and size.
    """
    spark = documents.sparkSession
    folder = run_dir(spark, "shards")
    order = ["id", "text_crc32", "size"]
    documents.select(
        F.col(id_col).alias("id"),
        (F.coalesce(F.octet_length(text_col), F.lit(0)) + 1).cast("long").alias("size"),
        F.coalesce(F.crc32(F.col(text_col).cast("binary")), F.lit(0)).alias("text_crc32")) \
        .repartitionByRange(*order).withColumn("part", F.spark_partition_id()) \
        .write.parquet(f"{folder}/sizes")
    sizes = spark.read.parquet(f"{folder}/sizes")

    # One row per partition, so a single task can sum them.
    parts = sizes.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes"),
                         F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows"))
    total = sizes.agg(F.sum("size")).first()[0] or 1

    inside = Window.partitionBy("part").orderBy(*order)
    placed = sizes.withColumn("up_to", F.sum("size").over(
        inside.rowsBetween(Window.unboundedPreceding, 0))) \
        .withColumn("row", F.row_number().over(inside)) \
        .join(F.broadcast(parts), "part") \
        .withColumn("middle", 2 * (F.col("bytes") + F.col("up_to")) - F.col("size")) \
        .withColumn("shard", F.expr(f"cast(least(middle * {shards} div (2 * {total}), "
                                    f"{shards - 1}) as int)")) \
        .withColumn("place", F.col("rows") + F.col("row") - 1)
    starts = placed.groupBy("shard").agg(F.min("place").alias("start"))
    return placed.join(F.broadcast(starts), "shard").select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard",
        (F.col("place") - F.col("start")).cast("long").alias("slot"))


def write_shards(documents: DataFrame, assigned: DataFrame, path: str,
                 id_col: str = "doc_id") -> None:
    """Write whole documents to ``path``, one folder per shard, in slot order.

    ``assigned`` comes from :func:`assign_shards`; ids must be unique.
    """
    documents.drop("shard", "slot").join(assigned.select(id_col, "shard", "slot"), id_col) \
        .repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot") \
        .write.partitionBy("shard").parquet(path)
