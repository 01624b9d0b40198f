"""The match event sheet: a CSV file whose order of records matters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHEET_FIELDS = ["event_time", "match", "event_type", "team", "player"]

# Quotes are doubled inside quoted fields, and white space belongs to its field.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
               "lineSep": "\n", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}


def read_event_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read one sheet or a folder of sheets and number the records from 1.

    ``event_order`` is a record's place in its file, with the files in the order of
    their names.  A file is read by one task, because a line break may lie inside a
    quoted field; files are read side by side, and sums of their sizes give the
    numbers, whatever task reads which file.  All fields are text: ``00:05`` stays
    as it is, and an empty field is null.  A header with other names, or a record
    with too few or too many fields, fails the run.
    """
    schema = ", ".join(f"{name} STRING" for name in SHEET_FIELDS)
    records = spark.read.schema(schema).options(
        **CSV_OPTIONS, multiLine="true", enforceSchema="false", mode="FAILFAST").csv(path) \
        .select("*", F.col("_metadata.file_path").alias("file"),
                F.monotonically_increasing_id().alias("at"))
    # One row per file.
    files = records.groupBy("file").agg(F.min("at").alias("first"), F.count("*").alias("size"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("file", (F.coalesce(F.sum("size").over(before), F.lit(0))
                                   - F.col("first") + 1).alias("shift"))
    return records.join(F.broadcast(starts), "file").select(
        (F.col("at") + F.col("shift")).cast("int").alias("event_order"),
        *[F.nullif(F.col(name), F.lit("")).alias(name) for name in SHEET_FIELDS])


def write_event_sheet(events: DataFrame, path: str) -> None:
    """Write one sheet file with the records in ascending ``event_order``, which is left out."""
    events.repartition(1).sortWithinPartitions("event_order").select(*SHEET_FIELDS) \
        .write.options(**CSV_OPTIONS).csv(path)
