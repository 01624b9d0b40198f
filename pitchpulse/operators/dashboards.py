"""Queries behind the dashboard charts, figures and tables.

Inputs are the gold posts, the hourly tables and the stored event reaction
table.  Each is a small aggregation or projection; rankings use the same
top-k rule everywhere: larger total first, then the smaller key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchpulse.functions.labels import NEGATIVE_EN, POSITIVE_EN
from pitchpulse.operators.rankings import top_by_total


# Charts over gold posts.

def sentiment_distribution(gold: DataFrame) -> DataFrame:
    """Posts and share of each non-null sentiment label."""
    counts = (gold.filter(F.col("sentiment_label").isNotNull())
              .groupBy("sentiment_label").agg(F.count(F.lit(1)).alias("posts")))
    total = counts.agg(F.sum("posts")).scalar()
    return counts.withColumn("share", F.col("posts") / total)


def sentiment_summary(gold: DataFrame) -> DataFrame:
    """Gold posts per non-null sentiment label."""
    return (gold.filter(F.col("sentiment_label").isNotNull())
            .groupBy("sentiment_label").agg(F.count(F.lit(1)).alias("total_posts")))


def player_popularity(gold: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` players tagged on the most gold posts."""
    counts = (gold.filter(F.col("player").isNotNull())
              .groupBy("player").agg(F.count(F.lit(1)).alias("posts")))
    return top_by_total(counts, "player", "posts", k)


def match_engagement(gold: DataFrame) -> DataFrame:
    """Posts and likes per tagged match name."""
    return (gold.filter(F.col("match_name").isNotNull()).groupBy("match_name")
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.coalesce(F.sum("likes"), F.lit(0)).cast("bigint").alias("likes")))


def event_type_sentiment(gold: DataFrame) -> DataFrame:
    """Posts and mean signed lexicon score per tagged event type."""
    return (gold.filter(F.col("event_type").isNotNull()).groupBy("event_type")
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.avg("sentiment_score").alias("avg_sentiment")))


def topic_distribution(gold: DataFrame) -> DataFrame:
    """Gold posts per non-null topic."""
    return (gold.filter(F.col("topic").isNotNull())
            .groupBy("topic").agg(F.count(F.lit(1)).alias("posts")))


def team_summary(gold: DataFrame) -> DataFrame:
    """Posts and mean signed lexicon score per tagged team."""
    return (gold.filter(F.col("team").isNotNull()).groupBy("team")
            .agg(F.count(F.lit(1)).alias("total_posts"),
                 F.avg("sentiment_score").alias("avg_sentiment")))


def match_summary(gold: DataFrame) -> DataFrame:
    """All, positive and negative posts per tagged match name."""
    label = F.col("sentiment_label")
    return (gold.filter(F.col("match_name").isNotNull()).groupBy("match_name")
            .agg(F.count(F.lit(1)).alias("total_posts"),
                 F.count_if(label == POSITIVE_EN).alias("positive_posts"),
                 F.count_if(label == NEGATIVE_EN).alias("negative_posts")))


# Figures and series over the hourly tables.

def kpi_total_posts(timeline: DataFrame) -> DataFrame:
    return timeline.agg(F.coalesce(F.sum("total_posts"), F.lit(0)).cast("bigint")
                        .alias("total_posts"))


def kpi_avg_sentiment(timeline: DataFrame) -> DataFrame:
    """Unweighted mean of the rounded hourly indexes."""
    return timeline.agg(F.avg("sentiment_index").alias("avg_sentiment"))


def sentiment_evolution(timeline: DataFrame) -> DataFrame:
    return timeline.groupBy("hour_ts").agg(F.avg("sentiment_index").alias("sentiment_index"))


def hourly_volume(timeline: DataFrame) -> DataFrame:
    return (timeline.groupBy("hour_ts")
            .agg(F.sum("total_posts").cast("bigint").alias("total_posts")))


def activity_peaks(timeline: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest hours across all matches."""
    return top_by_total(hourly_volume(timeline), "hour_ts", "total_posts", k)


def sentiment_breakdown(hourly: DataFrame) -> DataFrame:
    def total(c: str, name: str):
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(name)

    return hourly.agg(total("positive_count", "positive"), total("neutral_count", "neutral"),
                      total("negative_count", "negative"))


def match_sentiment_series(hourly: DataFrame) -> DataFrame:
    return hourly.select("hour_ts", "match_id", "avg_sentiment")


def topic_leaderboard(topic_hourly: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` topics with the most occurrences over all hours and matches."""
    totals = topic_hourly.groupBy("topic").agg(
        F.sum("occurrences").cast("bigint").alias("occurrences"))
    return top_by_total(totals, "topic", "occurrences", k)


def language_distribution(docs: DataFrame) -> DataFrame:
    return (docs.filter(F.col("language").isNotNull())
            .groupBy("language").agg(F.count(F.lit(1)).alias("posts")))


# Figures and tables over the stored event reactions.

def kpi_event_count(correlations: DataFrame) -> DataFrame:
    return correlations.agg(F.count("event_id").alias("event_count"))


def strength_distribution(correlations: DataFrame) -> DataFrame:
    return (correlations.filter(F.col("correlation_strength").isNotNull())
            .groupBy("correlation_strength").agg(F.count("event_id").alias("event_count")))


def event_impact_table(correlations: DataFrame) -> DataFrame:
    return correlations.select("event_id", "event_type", "volume_delta", "sentiment_delta",
                               "correlation_strength")
