"""Silver input checks and the preparation of rows for enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchpulse.functions.text import has_text, is_blank, match_slug
from pitchpulse.operators.lake import ENRICH_SILVER_COLUMNS, run_timestamp

# Columns enrichment requires, in the order they are reported when missing.
REQUIRED_COLUMNS = list(ENRICH_SILVER_COLUMNS)

VALIDATION_COLUMNS = ["missing_columns", "total_rows", "null_post_ids", "null_texts",
                      "duplicate_ids", "blank_texts", "valid_rows", "first_failure"]


class SilverValidationError(ValueError):
    """A quality check failed; ``check`` names it and ``count`` is its count."""

    def __init__(self, check: str, count):
        super().__init__(f"silver validation failed: {check} ({count})")
        self.check = check
        self.count = count


def is_valid_flag(flag) -> F.Column:
    """True when the validity text, lower-cased, is exactly ``true``."""
    return F.lower(F.col(flag) if isinstance(flag, str) else flag) == "true"


def validate_silver(silver: DataFrame) -> DataFrame:
    """The six ordered checks as one row of counts, in a single aggregation.

    Missing columns come from the schema.  ``duplicate_ids`` is rows minus
    distinct ids, a null id counting as one value.  ``first_failure`` names
    the first check that fails, or is null.
    """
    missing = [c for c in REQUIRED_COLUMNS if c not in silver.columns]
    missing_col = F.array(*[F.lit(c) for c in missing]).cast("array<string>")
    if missing:
        zero = F.lit(None).cast("bigint")
        return silver.agg(F.count(F.lit(1)).alias("total_rows")).select(
            missing_col.alias("missing_columns"), "total_rows",
            *[zero.alias(c) for c in VALIDATION_COLUMNS[2:7]],
            F.lit("missing_columns").alias("first_failure"))
    pid, text = F.col("post_id"), F.col("text_clean")
    counts = silver.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(pid.isNull()).alias("null_post_ids"),
        F.count_if(text.isNull()).alias("null_texts"),
        F.count_distinct(pid).alias("_distinct"),
        F.count_if(text.isNotNull() & is_blank(text)).alias("blank_texts"),
        F.count_if(is_valid_flag("is_valid")).alias("valid_rows"),
    )
    distinct = F.col("_distinct") + F.when(F.col("null_post_ids") > 0, 1).otherwise(0)
    counts = counts.withColumn("duplicate_ids", (F.col("total_rows") - distinct).cast("bigint"))
    first = (F.when(F.col("total_rows") == 0, F.lit("empty"))
             .when(F.col("null_post_ids") > 0, F.lit("null_post_id"))
             .when(F.col("null_texts") > 0, F.lit("null_text"))
             .when(F.col("duplicate_ids") > 0, F.lit("duplicate_ids"))
             .when(F.col("blank_texts") > 0, F.lit("blank_text")))
    return counts.select(missing_col.alias("missing_columns"), "total_rows", "null_post_ids",
                         "null_texts", "duplicate_ids", "blank_texts", "valid_rows",
                         first.alias("first_failure"))


_FAILURE_COUNT = {"empty": "total_rows", "null_post_id": "null_post_ids",
                  "null_text": "null_texts", "duplicate_ids": "duplicate_ids",
                  "blank_text": "blank_texts", "missing_columns": "missing_columns"}


# Checks that make scoring impossible: no columns to read, nothing to score,
# or no text to score.
SCORING_CHECKS = ("missing_columns", "empty")
ALL_CHECKS = ("missing_columns", "empty", "null_post_id", "null_text", "duplicate_ids",
              "blank_text")


def require_valid(report: DataFrame, checks=ALL_CHECKS) -> dict:
    """Raise ``SilverValidationError`` for the first failing check in ``checks``.

    Checks run in their fixed order; ``checks`` selects which of them stop
    the run.  Returns the report row.
    """
    row = report.first().asDict()
    counts = {"missing_columns": len(row["missing_columns"] or []),
              **{k: row[v] or 0 for k, v in _FAILURE_COUNT.items() if k != "missing_columns"}}
    for check in ALL_CHECKS:
        if check in checks and (counts[check] == 0 if check == "empty" else counts[check] > 0):
            raise SilverValidationError(check, row[_FAILURE_COUNT[check]])
    return row


def valid_posts(silver: DataFrame) -> DataFrame:
    """Rows whose flag reads ``true`` in any case and whose text is not blank."""
    return silver.filter(is_valid_flag("is_valid") & has_text(F.col("text_clean")))


def prepare_enrich_input(silver: DataFrame, run_ts=None) -> DataFrame:
    """Valid rows with the match slug, a copy of the language group and the run time."""
    return valid_posts(silver).select(
        *REQUIRED_COLUMNS,
        match_slug(F.col("match_name")).alias("match_id"),
        F.col("language_group").alias("lang"),
        run_timestamp(run_ts).alias("processed_at"),
    )


def head_posts(silver: DataFrame, n: int = 3000) -> DataFrame:
    """The first ``n`` valid rows in stored file order, with their position.

    File order is the file path, then the row index within the file, both
    from the scan's metadata, so the choice does not depend on partitioning.
    Valid rows are counted per file (one row per file), a running sum over
    files finds the files that hold the first ``n``, and only rows of those
    files are ranked, at most ``n`` per file; no task gathers rows from
    every partition.
    """
    valid = valid_posts(silver).select(
        *REQUIRED_COLUMNS, F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"))
    per_file = valid.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1))
    # Files whose first valid row is within the first n: at most n of them.
    starts = (per_file.withColumn("_before", F.coalesce(before, F.lit(0)))
              .filter(F.col("_before") < n).select("_file", "_before"))
    in_file = F.row_number().over(Window.partitionBy("_file").orderBy("_row"))
    ranked = (valid.join(F.broadcast(starts), "_file")
              .withColumn("_in_file", in_file).filter(F.col("_in_file") <= n)
              .withColumn("position", (F.col("_before") + F.col("_in_file")).cast("bigint"))
              .filter(F.col("position") <= n))
    return ranked.select("position", *REQUIRED_COLUMNS)
