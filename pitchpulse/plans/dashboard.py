"""From the raw post file to every dashboard table in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchpulse.functions.labels import to_french_label
from pitchpulse.functions.rules import rule_topic
from pitchpulse.operators import documents, marts, quality, reactions, summaries
from pitchpulse.operators.lexicon import lexicon_sentiment
from pitchpulse.plans.lake import lake_to_enrich_silver
from pitchpulse.session import run_dir
from pitchpulse.sources.publication import Publication
from pitchpulse.sources.tables import read_table

REACTION_COLUMNS = ["event_id", "match_id", "event_time", "event_type", "posts_before",
                    "posts_after", "volume_delta", "sentiment_before", "sentiment_after",
                    "sentiment_delta", "dominant_topic_after", "correlation_strength"]


def enrich_by_rules(silver: DataFrame, lexicon: DataFrame, run_ts=None) -> DataFrame:
    """Valid posts with lexicon sentiment and keyword topics, without any trained model."""
    posts = lexicon_sentiment(quality.prepare_enrich_input(silver, run_ts), lexicon)
    return posts.select(
        "*", rule_topic(F.col("text_clean")).alias("_topic"),
        F.lit("lexicon").alias("sentiment_method")) \
        .withColumn("sentiment_label", to_french_label("sentiment_label")) \
        .select("*", "_topic.*").drop("_topic")


def raw_posts_to_dashboard(spark: SparkSession, tables_dir: str, run_ts=None,
                           out_dir: str | None = None) -> DataFrame:
    """Collect, clean, enrich and count the raw posts, and publish all dashboard tables at once.

    The run writes the documents, the three hourly tables, the trend context, one
    summary per match, the event reactions and its counters.  None of them is visible
    before all are written, so a run that stops half-way changes nothing.  Returns how
    the public reacted to each match event.
    """
    board = Publication(spark, out_dir or run_dir(spark, "dashboard"))
    release = board.release()
    silver = release.write("silver_posts", lake_to_enrich_silver(spark, tables_dir))
    posts = release.write("enriched_posts", enrich_by_rules(
        silver, read_table(spark, tables_dir, "sentiment_lexicon"), run_ts))
    docs = release.write("posts", documents.nest_documents(posts))
    release.write("sentiment_hourly", marts.sentiment_hourly(docs))
    release.write("sentiment_timeline", marts.sentiment_timeline(docs))
    release.write("topic_hourly", marts.topic_hourly(docs))
    context = release.write("trend_context", summaries.trend_context(posts))
    release.write("trend_summary", summaries.trend_summaries(context, run_ts))
    release.write("event_correlations", reactions.reaction_report(
        posts, read_table(spark, tables_dir, "match_timeline")).select(*REACTION_COLUMNS))
    release.write("run_counters", silver.agg(
        F.count("*").alias("posts_read"),
        F.count_if(F.col("is_valid") == "False").alias("dropped_as_short"),
        F.count_if((F.col("is_valid") == "True") & F.col("match_name").isNotNull())
        .alias("tagged_with_match")))
    release.publish()
    return board.read("event_correlations")
