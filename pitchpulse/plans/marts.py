"""Mart jobs: documents, hourly tables, upserts into the stores and dashboards.

Stored tables (``hourly_store``, ``summary_store``, ``correlation_store``,
``post_documents``) are read from the tables folder; a merged table is
written as a new committed version and returned as read back.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchpulse.operators import dashboards, documents, marts, withdrawals
from pitchpulse.operators.upserts import upsert_columns, upsert_replace
from pitchpulse.plans import enrich, sql_parts
from pitchpulse.session import run_dir
from pitchpulse.sources.snapshots import VersionedTable
from pitchpulse.sources.tables import read_table

CORRELATION_KEEP = ["match_id", "event_time", "event_type"]
CORRELATION_UPDATE = ["volume_delta", "sentiment_delta", "dominant_topic_after",
                      "correlation_strength", "explanation"]
CORRELATION_COLUMNS = ["event_id", *CORRELATION_KEEP, *CORRELATION_UPDATE]
SUMMARY_COLUMNS = ["match_id", "match_name", "summary_text", "generated_at"]
DEFAULT_MATCH_ID = "aldoria_vs_brevland"


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read(spark, tables_dir, "post_documents")


def _replace(spark: SparkSession, df: DataFrame, root: str) -> DataFrame:
    table = VersionedTable(spark, root)
    table.replace(df)
    return table.read()


def sentiment_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.sentiment_hourly(_docs(spark, tables_dir))


def sentiment_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.sentiment_timeline(_docs(spark, tables_dir))


def topic_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.topic_hourly(_docs(spark, tables_dir))


def merged_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored hourly table after upserting the recomputed hours (lazy)."""
    store = _read(spark, tables_dir, "hourly_store").select(*marts.SENTIMENT_HOURLY_COLUMNS)
    return upsert_replace(store, marts.sentiment_hourly(_docs(spark, tables_dir)),
                          marts.HOURLY_KEYS)


def upsert_sentiment_hourly(spark: SparkSession, tables_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Recompute hourly sentiment and upsert it into the stored hourly table."""
    out = out_dir or run_dir(spark, "upsert_sentiment_hourly")
    return _replace(spark, merged_hourly(spark, tables_dir), f"{out}/sentiment_hourly")


def _stored_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A topic table as of the last load: the stored hours, all under ``autre``."""
    return _read(spark, tables_dir, "hourly_store").select(
        "hour_ts", "match_id", F.lit("autre").alias("topic"),
        F.col("post_count").alias("occurrences"))


def _stored_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A timeline as of the last load: the stored hours, all ``neutre``."""
    return _read(spark, tables_dir, "hourly_store").select(
        "hour_ts", "match_id", F.col("avg_sentiment").alias("sentiment_index"),
        F.lit("neutre").alias("dominant_sentiment"), F.col("post_count").alias("total_posts"))


def merged_topics(spark: SparkSession, tables_dir: str, docs: DataFrame) -> DataFrame:
    """The stored topic table after upserting the hours of ``docs`` (lazy)."""
    return upsert_replace(_stored_topics(spark, tables_dir), marts.topic_hourly(docs),
                          ["hour_ts", "match_id", "topic"])


def merged_timeline(spark: SparkSession, tables_dir: str, docs: DataFrame) -> DataFrame:
    """The stored timeline after upserting the hours of ``docs`` (lazy)."""
    return upsert_replace(_stored_timeline(spark, tables_dir), marts.sentiment_timeline(docs),
                          marts.HOURLY_KEYS)


def upsert_topic_hourly(spark: SparkSession, tables_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Recompute hourly topic counts and upsert them by hour, match and topic."""
    out = out_dir or run_dir(spark, "upsert_topic_hourly")
    return _replace(spark, merged_topics(spark, tables_dir, _docs(spark, tables_dir)),
                    f"{out}/topic_hourly")


def upsert_sentiment_timeline(spark: SparkSession, tables_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Recompute the hourly sentiment timeline and upsert it by hour and match."""
    out = out_dir or run_dir(spark, "upsert_sentiment_timeline")
    return _replace(spark, merged_timeline(spark, tables_dir, _docs(spark, tables_dir)),
                    f"{out}/sentiment_timeline")


def trending_topics(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Per match and hour, the topics that gained most posts over the hour before."""
    return marts.trending_topics(marts.topic_hourly(_docs(spark, tables_dir)), k)


def load_enriched_documents(spark: SparkSession, tables_dir: str, on_duplicate: str = "skip",
                            out_dir: str | None = None) -> DataFrame:
    """Append enriched posts to the document collection, skipping ids already stored.

    The collection lies in ``out_dir``.  The first load there takes over the stored
    documents; later loads only add files.  Posts withdrawn there never come back.
    """
    out = out_dir or run_dir(spark, "load_enriched_documents")
    collection = documents.document_collection(spark, f"{out}/posts")
    if not collection.folders():
        collection.append(_docs(spark, tables_dir).select(*documents.DOCUMENT_COLUMNS))
    new_docs = withdrawals.without(
        documents.nest_documents(_read(spark, tables_dir, "enriched_posts")),
        withdrawals.withdrawn_ids(spark, f"{out}/withdrawn").read())
    skipped = documents.load_documents(collection, new_docs, on_duplicate)
    skipped.agg(F.count(F.lit(1)).alias("skipped_repeated_ids")).write.mode(
        "append").json(f"{out}/load_counters")
    return collection.read()


def withdraw_posts(spark: SparkSession, tables_dir: str, ids: DataFrame,
                   out_dir: str | None = None) -> DataFrame:
    """Remove withdrawn posts from the collection, and from every hourly figure.

    ``ids`` holds a ``post_id`` per withdrawn post; unknown ones change nothing.
    The collection and the tables lie in ``out_dir``; the first run there takes over the
    stored documents without the withdrawn ones.  Later loads into the same folder
    skip withdrawn posts.  ``withdrawal_report`` there counts the ids found and not found.

    Files of buckets replaced in a collection from earlier runs are not deleted: the report
    names them, and they hold withdrawn texts until the folder's owner deletes them.

    Returns the corrected hourly sentiment table.
    """
    out = out_dir or run_dir(spark, "withdraw_posts")
    ids = ids.select("post_id").where("post_id IS NOT NULL").distinct()
    withdrawals.remember(withdrawals.withdrawn_ids(spark, f"{out}/withdrawn"), ids)
    collection = documents.document_collection(spark, f"{out}/posts")
    before = collection.folders()
    docs = collection.read() if before else \
        _docs(spark, tables_dir).select(*documents.DOCUMENT_COLUMNS)
    hours, remaining = withdrawals.counted_hours(docs, ids), withdrawals.without(docs, ids)
    found = docs.join(ids, "post_id", "left_semi").select("post_id").distinct().count()
    tables = {
        "sentiment_hourly": (merged_hourly(spark, tables_dir), marts.sentiment_hourly),
        "sentiment_timeline": (merged_timeline(spark, tables_dir, _docs(spark, tables_dir)),
                               marts.sentiment_timeline),
        "topic_hourly": (merged_topics(spark, tables_dir, _docs(spark, tables_dir)),
                         marts.topic_hourly),
    }
    for name, (first, measure) in tables.items():
        stored = VersionedTable(spark, f"{out}/{name}").read()
        _replace(spark, withdrawals.recount(first if stored is None else stored, measure,
                                            remaining, hours), f"{out}/{name}")
    if before:
        withdrawals.remove_documents(collection, ids)
    else:
        collection.append(remaining)
    replaced = sorted({folder for _, folder in before} - {f for _, f in collection.folders()})
    spark.createDataFrame([(found, ids.count() - found, replaced)],
                          "ids_found long, ids_not_found long, replaced_folders array<string>") \
        .coalesce(1).write.mode("append").json(f"{out}/withdrawal_report")
    return VersionedTable(spark, f"{out}/sentiment_hourly").read()


def merged_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored reaction table after upserting the new report (lazy)."""
    report = enrich.reaction_report(spark, tables_dir).select(*CORRELATION_COLUMNS)
    store = _read(spark, tables_dir, "correlation_store").select(*CORRELATION_COLUMNS)
    return upsert_columns(store, report, ["event_id"], CORRELATION_KEEP, CORRELATION_UPDATE)


def load_event_correlations(spark: SparkSession, tables_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    out = out_dir or run_dir(spark, "load_event_correlations")
    return _replace(spark, merged_correlations(spark, tables_dir), f"{out}/event_correlations")


def merged_summaries(spark: SparkSession, tables_dir: str, run_ts=None) -> DataFrame:
    new = enrich.summaries_of(spark, tables_dir, run_ts).select(*SUMMARY_COLUMNS)
    store = _read(spark, tables_dir, "summary_store").select(*SUMMARY_COLUMNS)
    return upsert_columns(store, new, ["match_id"], ["match_name"],
                          ["summary_text", "generated_at"])


def load_trend_summaries(spark: SparkSession, tables_dir: str, run_ts=None,
                         out_dir: str | None = None) -> DataFrame:
    """Upsert new summaries, keeping stored match names."""
    out = out_dir or run_dir(spark, "load_trend_summaries")
    return _replace(spark, merged_summaries(spark, tables_dir, run_ts), f"{out}/trend_summary")


def marts_full_refresh(spark: SparkSession, tables_dir: str, run_ts=None,
                       out_dir: str | None = None) -> DataFrame:
    """Load documents, rebuild the hourly tables and upsert every store.

    Returns one row per table written: its name, rows and location.
    """
    out = out_dir or run_dir(spark, "marts_full_refresh")
    docs = load_enriched_documents(spark, tables_dir, "skip", f"{out}/documents")
    store = _read(spark, tables_dir, "hourly_store").select(*marts.SENTIMENT_HOURLY_COLUMNS)
    results = {
        "posts": docs,
        "sentiment_hourly": _replace(spark, upsert_replace(
            store, marts.sentiment_hourly(docs), marts.HOURLY_KEYS), f"{out}/sentiment_hourly"),
        "sentiment_timeline": _replace(spark, merged_timeline(spark, tables_dir, docs),
                                       f"{out}/sentiment_timeline"),
        "topic_hourly": _replace(spark, merged_topics(spark, tables_dir, docs),
                                 f"{out}/topic_hourly"),
        "trend_summary": _replace(spark, merged_summaries(spark, tables_dir, run_ts),
                                  f"{out}/trend_summary"),
        "event_correlations": _replace(spark, merged_correlations(spark, tables_dir),
                                       f"{out}/event_correlations"),
    }
    places = {"posts": "documents/posts"}
    rows = [(name, df.count(), f"{out}/{places.get(name, name)}") for name, df in results.items()]
    return spark.createDataFrame(rows, "table string, rows bigint, location string")


def count_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents.count_documents(_docs(spark, tables_dir))


def posts_by_match(spark: SparkSession, tables_dir: str,
                   match_id: str = DEFAULT_MATCH_ID) -> DataFrame:
    return documents.posts_by_match(_docs(spark, tables_dir), match_id)


def search_posts(spark: SparkSession, tables_dir: str, match_id: str | None = DEFAULT_MATCH_ID,
                 created_from=_dt.datetime(2030, 12, 16, 20, 0, tzinfo=_dt.timezone.utc),
                 created_to=_dt.datetime(2030, 12, 16, 23, 0, tzinfo=_dt.timezone.utc),
                 sentiment_label: str | None = "négatif", **criteria) -> DataFrame:
    return documents.search_posts(_docs(spark, tables_dir), match_id, created_from, created_to,
                                  sentiment_label, **criteria)


def language_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboards.language_distribution(_docs(spark, tables_dir))


def _timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.sentiment_timeline(_docs(spark, tables_dir))


def kpi_total_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboards.kpi_total_posts(_timeline(spark, tables_dir))


def kpi_avg_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboards.kpi_avg_sentiment(_timeline(spark, tables_dir))


def sentiment_evolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboards.sentiment_evolution(_timeline(spark, tables_dir))


def hourly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboards.hourly_volume(_timeline(spark, tables_dir))


def activity_peaks(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return dashboards.activity_peaks(_timeline(spark, tables_dir), k)


def sentiment_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboards.sentiment_breakdown(merged_hourly(spark, tables_dir))


def match_sentiment_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboards.match_sentiment_series(merged_hourly(spark, tables_dir))


def topic_leaderboard(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return dashboards.topic_leaderboard(marts.topic_hourly(_docs(spark, tables_dir)), k)


def kpi_event_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboards.kpi_event_count(merged_correlations(spark, tables_dir))


def strength_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboards.strength_distribution(merged_correlations(spark, tables_dir))


def event_impact_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboards.event_impact_table(merged_correlations(spark, tables_dir))


# Reference SQL (DuckDB) over the input tables, used by the tests.

_HOURLY_DOCS = sql_parts.documents_with_hour()

SENTIMENT_HOURLY_SQL = f"""
WITH h AS ({_HOURLY_DOCS})
SELECT hour_ts, match_id,
       count(*) AS post_count,
       count(*) FILTER (WHERE sentiment.label = 'positif') AS positive_count,
       count(*) FILTER (WHERE sentiment.label = 'neutre') AS neutral_count,
       count(*) FILTER (WHERE sentiment.label = 'négatif') AS negative_count,
       {sql_parts.round3("sum(" + sql_parts.label_value("sentiment.label") + ")::DOUBLE / count(*)")}
         AS avg_sentiment
FROM h GROUP BY hour_ts, match_id
"""

SENTIMENT_TIMELINE_SQL = f"""
WITH h AS ({_HOURLY_DOCS}),
base AS (
  SELECT hour_ts, match_id, count(*) AS total_posts,
         {sql_parts.round3("sum(" + sql_parts.label_value("sentiment.label") + ")::DOUBLE / count(*)")}
           AS sentiment_index
  FROM h GROUP BY hour_ts, match_id),
labels AS (
  SELECT hour_ts, match_id, sentiment.label AS label, count(*) AS n
  FROM h WHERE sentiment.label IS NOT NULL GROUP BY ALL),
top AS (
  SELECT hour_ts, match_id, label FROM (
    SELECT *, row_number() OVER (PARTITION BY hour_ts, match_id ORDER BY n DESC, label) AS r
    FROM labels) WHERE r = 1)
SELECT b.hour_ts, b.match_id, b.sentiment_index, t.label AS dominant_sentiment, b.total_posts
FROM base b LEFT JOIN top t ON b.hour_ts = t.hour_ts AND b.match_id = t.match_id
"""

TOPIC_HOURLY_SQL = f"""
WITH h AS ({_HOURLY_DOCS})
SELECT hour_ts, match_id, topic.label AS topic, count(*) AS occurrences
FROM h WHERE topic.label IS NOT NULL AND topic.label <> ''
GROUP BY hour_ts, match_id, topic.label
"""

KPI_TOTAL_POSTS_SQL = f"""
SELECT coalesce(sum(total_posts), 0)::BIGINT AS total_posts FROM ({SENTIMENT_TIMELINE_SQL})
"""

KPI_AVG_SENTIMENT_SQL = f"""
SELECT avg(sentiment_index) AS avg_sentiment FROM ({SENTIMENT_TIMELINE_SQL})
"""

SENTIMENT_EVOLUTION_SQL = f"""
SELECT hour_ts, avg(sentiment_index) AS sentiment_index
FROM ({SENTIMENT_TIMELINE_SQL}) GROUP BY hour_ts
"""

HOURLY_VOLUME_SQL = f"""
SELECT hour_ts, sum(total_posts)::BIGINT AS total_posts
FROM ({SENTIMENT_TIMELINE_SQL}) GROUP BY hour_ts
"""

ACTIVITY_PEAKS_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY total_posts DESC, hour_ts) AS INTEGER) AS rank,
         hour_ts, total_posts
  FROM ({HOURLY_VOLUME_SQL})) WHERE rank <= 10
"""

TOPIC_LEADERBOARD_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, topic) AS INTEGER) AS rank,
         topic, occurrences
  FROM (SELECT topic, sum(occurrences)::BIGINT AS occurrences
        FROM ({TOPIC_HOURLY_SQL}) GROUP BY topic)) WHERE rank <= 10
"""

UPSERT_SENTIMENT_HOURLY_SQL = f"""
WITH new AS ({SENTIMENT_HOURLY_SQL})
SELECT s.hour_ts AT TIME ZONE 'UTC' AS hour_ts, s.match_id, s.post_count, s.positive_count,
       s.neutral_count, s.negative_count, s.avg_sentiment
FROM hourly_store s
WHERE NOT EXISTS (SELECT 1 FROM new n
                  WHERE n.hour_ts = s.hour_ts AT TIME ZONE 'UTC' AND n.match_id = s.match_id)
UNION ALL
SELECT * FROM new
"""

SENTIMENT_BREAKDOWN_SQL = f"""
SELECT coalesce(sum(positive_count), 0)::BIGINT AS positive,
       coalesce(sum(neutral_count), 0)::BIGINT AS neutral,
       coalesce(sum(negative_count), 0)::BIGINT AS negative
FROM ({UPSERT_SENTIMENT_HOURLY_SQL})
"""

MATCH_SENTIMENT_SERIES_SQL = f"""
SELECT hour_ts, match_id, avg_sentiment FROM ({UPSERT_SENTIMENT_HOURLY_SQL})
"""

COUNT_POSTS_SQL = "SELECT count(*) AS n FROM post_documents"

POSTS_BY_MATCH_SQL = """
SELECT * REPLACE (processed_at AT TIME ZONE 'UTC' AS processed_at)
FROM post_documents WHERE match_id = 'aldoria_vs_brevland'
"""

SEARCH_POSTS_SQL = f"""
SELECT * REPLACE (processed_at AT TIME ZONE 'UTC' AS processed_at) FROM post_documents
WHERE match_id = 'aldoria_vs_brevland' AND sentiment.label = 'négatif'
  AND {sql_parts.iso_ts('created_at')} >= TIMESTAMP '2030-12-16 20:00:00'
  AND {sql_parts.iso_ts('created_at')} < TIMESTAMP '2030-12-16 23:00:00'
"""

LANGUAGE_DISTRIBUTION_SQL = """
SELECT language, count(*) AS posts FROM post_documents
WHERE language IS NOT NULL GROUP BY language
"""

LOAD_EVENT_CORRELATIONS_SQL = f"""
WITH r AS ({enrich.EVENT_REACTION_REPORT_SQL}),
s AS (SELECT * REPLACE (event_time AT TIME ZONE 'UTC' AS event_time) FROM correlation_store)
SELECT coalesce(s.event_id, r.event_id) AS event_id,
       CASE WHEN s.event_id IS NOT NULL THEN s.match_id ELSE r.match_id END AS match_id,
       CASE WHEN s.event_id IS NOT NULL THEN s.event_time ELSE r.event_time END AS event_time,
       CASE WHEN s.event_id IS NOT NULL THEN s.event_type ELSE r.event_type END AS event_type,
       CASE WHEN r.event_id IS NOT NULL THEN r.volume_delta ELSE s.volume_delta END
         AS volume_delta,
       CASE WHEN r.event_id IS NOT NULL THEN r.sentiment_delta ELSE s.sentiment_delta END
         AS sentiment_delta,
       CASE WHEN r.event_id IS NOT NULL THEN r.dominant_topic_after ELSE s.dominant_topic_after END
         AS dominant_topic_after,
       CASE WHEN r.event_id IS NOT NULL THEN r.correlation_strength
            ELSE s.correlation_strength END AS correlation_strength,
       CASE WHEN r.event_id IS NOT NULL THEN r.explanation ELSE s.explanation END AS explanation
FROM s FULL OUTER JOIN r ON s.event_id = r.event_id
"""

KPI_EVENT_COUNT_SQL = f"SELECT count(event_id) AS event_count FROM ({LOAD_EVENT_CORRELATIONS_SQL})"

STRENGTH_DISTRIBUTION_SQL = f"""
SELECT correlation_strength, count(event_id) AS event_count
FROM ({LOAD_EVENT_CORRELATIONS_SQL}) WHERE correlation_strength IS NOT NULL
GROUP BY correlation_strength
"""

EVENT_IMPACT_TABLE_SQL = f"""
SELECT event_id, event_type, volume_delta, sentiment_delta, correlation_strength
FROM ({LOAD_EVENT_CORRELATIONS_SQL})
"""

LOAD_ENRICHED_DOCUMENTS_SQL = """
WITH new AS (
  SELECT post_id, match_id, match_name, source, CAST(created_at AS VARCHAR) AS created_at,
         CAST(NULL AS VARCHAR) AS text_raw, text_clean, coalesce(language, lang) AS language,
         struct_pack(label := sentiment_label, score := CAST(sentiment_score AS DOUBLE),
                     method := sentiment_method) AS sentiment,
         struct_pack(id := CAST(topic_id AS INTEGER), label := topic_label,
                     method := topic_method) AS topic,
         processed_at AT TIME ZONE 'UTC' AS processed_at
  FROM enriched_posts
  WHERE post_id NOT IN (SELECT post_id FROM post_documents WHERE post_id IS NOT NULL))
SELECT * REPLACE (processed_at AT TIME ZONE 'UTC' AS processed_at) FROM post_documents
UNION ALL
SELECT * FROM new
"""

UPSERT_TOPIC_HOURLY_SQL = f"""
WITH fresh AS ({TOPIC_HOURLY_SQL}),
stored AS (SELECT hour_ts, match_id, 'autre' AS topic, post_count AS occurrences FROM hourly_store)
SELECT * FROM fresh
UNION ALL SELECT * FROM stored s WHERE NOT EXISTS (
  SELECT 1 FROM fresh f WHERE f.hour_ts = s.hour_ts AND f.match_id = s.match_id
                          AND f.topic = s.topic)
"""

UPSERT_SENTIMENT_TIMELINE_SQL = f"""
WITH fresh AS ({SENTIMENT_TIMELINE_SQL}),
stored AS (SELECT hour_ts, match_id, avg_sentiment AS sentiment_index,
                  'neutre' AS dominant_sentiment, post_count AS total_posts FROM hourly_store)
SELECT * FROM fresh
UNION ALL SELECT * FROM stored s WHERE NOT EXISTS (
  SELECT 1 FROM fresh f WHERE f.hour_ts = s.hour_ts AND f.match_id = s.match_id)
"""

TRENDING_TOPICS_SQL = f"""
WITH t AS ({TOPIC_HOURLY_SQL}),
g AS (SELECT t.*, t.occurrences - coalesce(p.occurrences, 0) AS gain
      FROM t LEFT JOIN t p ON p.match_id = t.match_id AND p.topic = t.topic
                          AND p.hour_ts = t.hour_ts - INTERVAL 1 HOUR)
SELECT hour_ts, match_id, CAST(rank AS INT) AS rank, topic, occurrences, gain
FROM (SELECT *, row_number() OVER (PARTITION BY hour_ts, match_id
                                   ORDER BY gain DESC, topic) AS rank FROM g WHERE gain > 0)
WHERE rank <= 5
"""
