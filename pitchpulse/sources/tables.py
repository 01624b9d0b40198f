"""Reading the input tables, and SQL over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def run_sql(spark: SparkSession, query: str, tables: dict[str, DataFrame],
            args: dict | None = None) -> DataFrame:
    """Run parameterised SQL over named DataFrames.

    Each DataFrame is registered as a temporary view under its name, and
    ``args`` binds ``:name`` markers, so values never enter the SQL text.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query, args=args or {})
