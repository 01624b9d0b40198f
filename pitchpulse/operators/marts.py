"""Hourly mart tables built from post documents.

One grouping by ``(hour_ts, match_id)`` feeds both the hourly sentiment table
and the sentiment timeline.  Aggregation is partial on the map side, so a hot
match or hour only adds rows to combine, not to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchpulse.functions.labels import (NEGATIVE_FR, NEUTRAL_FR, POSITIVE_FR,
                                         round_half_even, sentiment_value)
from pitchpulse.functions.text import hour_floor, parse_iso_timestamp

HOURLY_KEYS = ["hour_ts", "match_id"]
SENTIMENT_HOURLY_COLUMNS = ["hour_ts", "match_id", "post_count", "positive_count",
                            "neutral_count", "negative_count", "avg_sentiment"]
SENTIMENT_HOURLY_SCHEMA = ("hour_ts TIMESTAMP, match_id STRING, post_count BIGINT, "
                           "positive_count BIGINT, neutral_count BIGINT, negative_count BIGINT, "
                           "avg_sentiment DOUBLE")
SENTIMENT_TIMELINE_COLUMNS = ["hour_ts", "match_id", "sentiment_index",
                              "dominant_sentiment", "total_posts"]


def with_hour(docs: DataFrame, created_col: str = "created_at") -> DataFrame:
    """Documents with a parseable time and a match, with their UTC hour."""
    ts = parse_iso_timestamp(F.col(created_col))
    return (docs.withColumn("_ts", ts)
            .filter(F.col("_ts").isNotNull() & F.col("match_id").isNotNull())
            .withColumn("hour_ts", hour_floor(F.col("_ts"))).drop("_ts"))


def _hourly_measures(label) -> list:
    """Post count, exact-label counts and the signed sum of a group."""
    return [
        F.count(F.lit(1)).alias("post_count"),
        F.count_if(label == POSITIVE_FR).alias("positive_count"),
        F.count_if(label == NEUTRAL_FR).alias("neutral_count"),
        F.count_if(label == NEGATIVE_FR).alias("negative_count"),
        F.sum(sentiment_value(label)).alias("_value_sum"),
    ]


def _with_mean(agg: DataFrame) -> DataFrame:
    return agg.withColumn("avg_sentiment",
                          round_half_even(F.col("_value_sum") / F.col("post_count"), 3))


def hourly_sentiment_stats(docs: DataFrame, label_col: str = "sentiment.label") -> DataFrame:
    """Per hour and match: counts, signed mean and most frequent label."""
    label = F.col(label_col)
    return _with_mean(with_hour(docs).groupBy(*HOURLY_KEYS).agg(
        *_hourly_measures(label), F.mode(label, True).alias("dominant_sentiment")))


def sentiment_hourly(docs: DataFrame) -> DataFrame:
    """Post count, exact-label counts and mean signed sentiment (3 places)."""
    agg = with_hour(docs).groupBy(*HOURLY_KEYS).agg(*_hourly_measures(F.col("sentiment.label")))
    return _with_mean(agg).select(*SENTIMENT_HOURLY_COLUMNS)


def sentiment_timeline(docs: DataFrame) -> DataFrame:
    """Sentiment index, most frequent exact label (ties to the smallest), total."""
    stats = hourly_sentiment_stats(docs)
    return stats.select(
        "hour_ts", "match_id",
        F.col("avg_sentiment").alias("sentiment_index"),
        "dominant_sentiment",
        F.col("post_count").alias("total_posts"),
    )


def topic_hourly(docs: DataFrame, label_col: str = "topic.label") -> DataFrame:
    """Posts per hour, match and exact topic label; null or empty labels skipped."""
    label = F.col(label_col)
    return (with_hour(docs).filter(label.isNotNull() & (label != ""))
            .groupBy("hour_ts", "match_id", label.alias("topic"))
            .agg(F.count(F.lit(1)).alias("occurrences")))


def trending_topics(hourly: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` topics with the largest gain per hour and match.

    ``hourly`` comes from :func:`topic_hourly`.  A topic's gain is its posts
    less those of exactly one hour before, or less 0 without such a row.
    """
    before = hourly.select((F.col("hour_ts") + F.expr("INTERVAL 1 HOUR")).alias("hour_ts"),
                           "match_id", "topic", F.col("occurrences").alias("_before"))
    gained = hourly.join(before, ["hour_ts", "match_id", "topic"], "left").withColumn(
        "gain", F.col("occurrences") - F.coalesce("_before", F.lit(0))).where("gain > 0")
    best = Window.partitionBy("hour_ts", "match_id").orderBy(F.desc("gain"), "topic")
    return gained.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("hour_ts", "match_id", "rank", "topic", "occurrences", "gain")
