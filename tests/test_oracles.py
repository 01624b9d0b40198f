"""Queries compared with their DuckDB reference SQL, on sf0.01 and on the odd tables."""

import pytest

from pitchpulse.plans import enrich, lake, marts
from tests.compare import assert_same
from tests.conftest import duck

CASES = [
    (marts.sentiment_hourly, marts.SENTIMENT_HOURLY_SQL),
    (marts.sentiment_timeline, marts.SENTIMENT_TIMELINE_SQL),
    (marts.topic_hourly, marts.TOPIC_HOURLY_SQL),
    (marts.kpi_total_posts, marts.KPI_TOTAL_POSTS_SQL),
    (marts.kpi_avg_sentiment, marts.KPI_AVG_SENTIMENT_SQL),
    (marts.sentiment_evolution, marts.SENTIMENT_EVOLUTION_SQL),
    (marts.hourly_volume, marts.HOURLY_VOLUME_SQL),
    (marts.activity_peaks, marts.ACTIVITY_PEAKS_SQL),
    (marts.topic_leaderboard, marts.TOPIC_LEADERBOARD_SQL),
    (marts.upsert_sentiment_hourly, marts.UPSERT_SENTIMENT_HOURLY_SQL),
    (marts.upsert_topic_hourly, marts.UPSERT_TOPIC_HOURLY_SQL),
    (marts.upsert_sentiment_timeline, marts.UPSERT_SENTIMENT_TIMELINE_SQL),
    (marts.trending_topics, marts.TRENDING_TOPICS_SQL),
    (marts.sentiment_breakdown, marts.SENTIMENT_BREAKDOWN_SQL),
    (marts.match_sentiment_series, marts.MATCH_SENTIMENT_SERIES_SQL),
    (marts.count_posts, marts.COUNT_POSTS_SQL),
    (marts.posts_by_match, marts.POSTS_BY_MATCH_SQL),
    (marts.search_posts, marts.SEARCH_POSTS_SQL),
    (marts.language_distribution, marts.LANGUAGE_DISTRIBUTION_SQL),
    (enrich.validate_silver, enrich.VALIDATE_SILVER_SQL),
    (enrich.rule_topic, enrich.RULE_TOPIC_SQL),
    (enrich.top_topics, enrich.TOP_TOPICS_SQL),
    (enrich.top_visible_topics, enrich.TOP_VISIBLE_TOPICS_SQL),
    (enrich.top_negative_topics, enrich.TOP_NEGATIVE_TOPICS_SQL),
    (enrich.top_sources, enrich.TOP_SOURCES_SQL),
    (enrich.event_window_join, enrich.EVENT_WINDOW_JOIN_SQL),
    (enrich.event_reaction_window_sweep, enrich.EVENT_REACTION_WINDOW_SWEEP_SQL),
    (enrich.event_reaction_report, enrich.EVENT_REACTION_REPORT_SQL),
    (enrich.event_explanation, enrich.EVENT_EXPLANATION_SQL),
    (enrich.head_posts, enrich.HEAD_POSTS_SQL),
    (enrich.match_reaction_summary, enrich.MATCH_REACTION_SUMMARY_SQL),
    (marts.load_event_correlations, marts.LOAD_EVENT_CORRELATIONS_SQL),
    (marts.kpi_event_count, marts.KPI_EVENT_COUNT_SQL),
    (marts.strength_distribution, marts.STRENGTH_DISTRIBUTION_SQL),
    (marts.event_impact_table, marts.EVENT_IMPACT_TABLE_SQL),
    (marts.load_enriched_documents, marts.LOAD_ENRICHED_DOCUMENTS_SQL),
    (enrich.label_topics, enrich.LABEL_TOPICS_SQL),
    (enrich.trend_context, enrich.TREND_CONTEXT_SQL),
    (enrich.activity_bursts, enrich.ACTIVITY_BURSTS_SQL),
    (enrich.event_reaction_chance, enrich.EVENT_REACTION_CHANCE_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_reference_sql(spark, request, which, query, sql):
    tables = request.getfixturevalue(which)
    assert_same(query(spark, tables), duck(tables), sql)


LAKE_CASES = [
    (lake.raw_to_silver, lake.RAW_TO_SILVER_SQL),
    (lake.first_match_event_join, lake.FIRST_MATCH_EVENT_JOIN_SQL),
    (lake.match_event_dimensions, lake.MATCH_EVENT_DIMENSIONS_SQL),
    (lake.event_timeline, lake.EVENT_TIMELINE_SQL),
    (lake.lexicon_sentiment, lake.LEXICON_SENTIMENT_SQL),
    (lake.polarity_sentiment, lake.POLARITY_SENTIMENT_SQL),
    (lake.annotate_posts, lake.ANNOTATE_POSTS_SQL),
    (lake.sentiment_summary, lake.SENTIMENT_SUMMARY_SQL),
    (lake.sentiment_distribution, lake.SENTIMENT_DISTRIBUTION_SQL),
    (lake.player_popularity, lake.PLAYER_POPULARITY_SQL),
    (lake.match_engagement, lake.MATCH_ENGAGEMENT_SQL),
    (lake.event_type_sentiment, lake.EVENT_TYPE_SENTIMENT_SQL),
    (lake.topic_distribution, lake.TOPIC_DISTRIBUTION_SQL),
    (lake.team_summary, lake.TEAM_SUMMARY_SQL),
    (lake.match_summary, lake.MATCH_SUMMARY_SQL),
    (lake.normalize_sentiment_labels, lake.NORMALIZE_SENTIMENT_LABELS_SQL),
    (lake.gold_sentiment_hourly, lake.GOLD_SENTIMENT_HOURLY_SQL),
    (lake.clean_stream_to_silver, lake.CLEAN_STREAM_TO_SILVER_SQL),
    (lake.run_counters, lake.RUN_COUNTERS_SQL),
    (lake.live_event_tags, lake.LIVE_EVENT_TAGS_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", LAKE_CASES, ids=[q.__name__ for q, _ in LAKE_CASES])
def test_lake_query_matches_reference_sql(spark, request, which, query, sql):
    tables = request.getfixturevalue(which)
    assert_same(query(spark, tables), duck(tables), sql)
