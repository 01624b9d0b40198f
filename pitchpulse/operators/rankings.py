"""Frequency counts and top-k rankings.

Counting is a partial aggregation; ranking within a group uses
``row_number`` with a ``<= k`` filter, which Spark turns into a per-partition
group limit before the shuffle, so no group's full list is ever gathered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ranked_counts(df: DataFrame, value_col: str, k: int | None, by: Sequence[str] = (),
                  count_col: str = "n", out_col: str | None = None) -> DataFrame:
    """Count rows per ``by`` and non-null value, rank by count desc then value.

    Returns ``*by, rank, value, count`` with ranks 1..k (all when k is None).
    """
    value = out_col or value_col
    counts = (df.filter(F.col(value_col).isNotNull())
              .groupBy(*by, F.col(value_col).alias(value))
              .agg(F.count(F.lit(1)).alias(count_col)))
    w = Window.partitionBy(*by).orderBy(F.desc(count_col), F.asc(value)) if by else \
        Window.orderBy(F.desc(count_col), F.asc(value))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    if k is not None:
        ranked = ranked.filter(F.col("rank") <= k)
    return ranked.select(*by, "rank", value, count_col)


def top_by_total(df: DataFrame, key: str, total_col: str, k: int,
                 key_out: str | None = None) -> DataFrame:
    """Rank pre-computed totals: total desc, then key asc; ranks 1..k."""
    w = Window.orderBy(F.desc(total_col), F.asc(key))
    out = df.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return out.select("rank", F.col(key).alias(key_out or key), total_col)
