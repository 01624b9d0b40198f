"""Post documents: nesting flat enriched rows, loading and searching.

A document nests sentiment and topic as structs.  Loading appends only posts
whose id is not stored yet, found with an anti-join, so repeated loads are
idempotent.  Lookups are filters on plain and nested fields that Spark pushes
down to the Parquet scan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchpulse.functions.text import parse_iso_timestamp
from pitchpulse.sources.parts import PartitionedTable

DOCUMENT_COLUMNS = ["post_id", "match_id", "match_name", "source", "created_at", "text_raw",
                    "text_clean", "language", "sentiment", "topic", "processed_at"]
DOCUMENT_SCHEMA = ("post_id STRING, match_id STRING, match_name STRING, source STRING, "
                   "created_at STRING, text_raw STRING, text_clean STRING, language STRING, "
                   "sentiment STRUCT<label: STRING, score: DOUBLE, method: STRING>, "
                   "topic STRUCT<id: INT, label: STRING, method: STRING>, processed_at TIMESTAMP")


def nest_documents(enriched: DataFrame) -> DataFrame:
    """Flat enriched rows as nested documents.

    ``language`` falls back to ``lang``; ``text_raw`` is kept when present.
    """
    text_raw = F.col("text_raw") if "text_raw" in enriched.columns else F.lit(None)
    return enriched.select(
        "post_id", "match_id", "match_name", "source",
        F.col("created_at").cast("string").alias("created_at"),
        text_raw.cast("string").alias("text_raw"),
        "text_clean",
        F.coalesce(F.col("language"), F.col("lang")).alias("language"),
        F.struct(F.col("sentiment_label").alias("label"),
                 F.col("sentiment_score").cast("double").alias("score"),
                 F.col("sentiment_method").alias("method")).alias("sentiment"),
        F.struct(F.col("topic_id").cast("int").alias("id"),
                 F.col("topic_label").alias("label"),
                 F.col("topic_method").alias("method")).alias("topic"),
        F.col("processed_at").cast("timestamp").alias("processed_at"),
    )


class DuplicatePostError(ValueError):
    """A load in ``error`` mode met a post id that is repeated or stored."""


def fresh_documents(stored_ids: DataFrame, new_docs: DataFrame,
                    on_duplicate: str = "skip") -> tuple[DataFrame, DataFrame]:
    """The documents of a batch that are to be added, and the skipped rows.

    Stored documents win.  In ``skip`` mode a new document whose id is stored,
    or repeats an earlier id of the batch, is skipped; in ``error`` mode any
    such id raises ``DuplicatePostError`` before anything is written.
    """
    if on_duplicate not in ("skip", "error"):
        raise ValueError("on_duplicate must be 'skip' or 'error'")
    stored = stored_ids.select("post_id")
    fresh = new_docs.join(stored, "post_id", "left_anti")
    first_of_id = fresh.groupBy("post_id").agg(
        F.min_by(F.struct(*[c for c in DOCUMENT_COLUMNS if c != "post_id"]),
                 F.struct("processed_at", "text_clean", "created_at")).alias("_d"),
        F.count(F.lit(1)).alias("_n"))
    if on_duplicate == "error":
        clash = (new_docs.join(stored, "post_id", "left_semi").limit(1).count()
                 + first_of_id.filter(F.col("_n") > 1).limit(1).count())
        if clash:
            raise DuplicatePostError("the batch holds post ids that are repeated or already stored")
    added = first_of_id.select("post_id", "_d.*").select(*DOCUMENT_COLUMNS)
    # Every row beyond the first of an id that is added, and all rows of stored ids.
    again = F.row_number().over(Window.partitionBy("post_id").orderBy(
        "processed_at", "text_clean", "created_at"))
    skipped = new_docs.join(stored.withColumn("_stored", F.lit(True)), "post_id", "left") \
        .withColumn("_again", again).where("_stored OR _again > 1").drop("_stored", "_again")
    return added, skipped


def append_documents(stored: DataFrame, new_docs: DataFrame,
                     on_duplicate: str = "skip") -> tuple[DataFrame, DataFrame]:
    """The collection after appending ``new_docs``, and the skipped rows; see above."""
    added, skipped = fresh_documents(stored, new_docs, on_duplicate)
    return stored.select(*DOCUMENT_COLUMNS).unionByName(added), skipped


def document_collection(spark: SparkSession, root: str, buckets: int = 16) -> PartitionedTable:
    """A stored collection, in hash buckets of the post id."""
    return PartitionedTable(spark, root, DOCUMENT_SCHEMA,
                            F.pmod(F.xxhash64("post_id"), F.lit(buckets)))


def load_documents(collection: PartitionedTable, new_docs: DataFrame,
                   on_duplicate: str = "skip") -> DataFrame:
    """Append a batch to the stored collection; returns the skipped rows.

    Only the ids of the buckets that the batch touches are read, and only new files
    are written: stored files keep their names and times.
    """
    stored = collection.read(collection.parts_of(new_docs)).select("post_id")
    added, skipped = fresh_documents(stored, new_docs, on_duplicate)
    collection.append(added)
    return skipped


def posts_by_match(docs: DataFrame, match_id: str) -> DataFrame:
    """Documents of one match, compared exactly."""
    return docs.filter(F.col("match_id") == F.lit(match_id))


def _ts(v) -> F.Column:
    if isinstance(v, _dt.datetime) and v.tzinfo is None:
        v = v.replace(tzinfo=_dt.timezone.utc)
    return F.lit(v).cast("timestamp")


def search_posts(docs: DataFrame, match_id: str | None = None,
                 created_from=None, created_to=None,
                 sentiment_label: str | None = None, topic_label: str | None = None,
                 language: str | None = None, source: str | None = None,
                 processed_from=None, processed_to=None) -> DataFrame:
    """Documents matching every given criterion (half-open time ranges).

    Times given as naive ``datetime`` are UTC.  A document whose
    ``created_at`` does not parse never matches a creation-time filter.
    """
    cond = F.lit(True)
    for col, v in (("match_id", match_id), ("sentiment.label", sentiment_label),
                   ("topic.label", topic_label), ("language", language), ("source", source)):
        if v is not None:
            cond = cond & (F.col(col) == F.lit(v))
    if created_from is not None or created_to is not None:
        t = parse_iso_timestamp(F.col("created_at"))
        cond = cond & t.isNotNull()
        if created_from is not None:
            cond = cond & (t >= _ts(created_from))
        if created_to is not None:
            cond = cond & (t < _ts(created_to))
    if processed_from is not None:
        cond = cond & (F.col("processed_at") >= _ts(processed_from))
    if processed_to is not None:
        cond = cond & (F.col("processed_at") < _ts(processed_to))
    return docs.filter(cond)


def count_documents(docs: DataFrame) -> DataFrame:
    """One row: the number of documents, whatever their content."""
    return docs.agg(F.count(F.lit(1)).alias("n"))
