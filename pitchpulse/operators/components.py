"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchpulse.session import run_dir


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) for every id in a link.

    ``links`` has the columns ``a`` and ``b``.  Each round ties every node to
    the smallest neighbour, first on the side of larger nodes, then of smaller
    ones, until only stars are left: the rounds grow with the logarithm of the
    component size.  Links stay distributed; the driver sees two numbers a round.
    """
    folder = run_dir(spark, "components")
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"),
                                         F.least("a", "b").alias("v")).distinct()
    seen, turn = None, 0
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")) \
            .select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u") \
            .select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(
            F.struct("u", F.col("m").alias("v")),
            F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e")) \
            .select("e.*").where("u <> v").distinct()
        small.write.parquet(path := f"{folder}/{turn}")
        edges = spark.read.schema(small.schema).parquet(path)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == seen or not now[0]:
            break
        seen, turn = now, turn + 1
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")) \
        .union(edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())
