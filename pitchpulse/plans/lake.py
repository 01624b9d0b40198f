"""Lake jobs: raw posts and messages to silver, NLP posts and gold posts.

Each function takes a session and the folder holding the input tables, and
returns a DataFrame.  Jobs that must persist their result write it under a
fresh run folder in the shared checkpoint location and return what they
wrote, read back.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchpulse.functions.labels import to_french_label
from pitchpulse.functions.rules import keyword_topic
from pitchpulse.functions.text import clean_text, hour_floor, long_enough
from pitchpulse.operators import dashboards, live_tags
from pitchpulse.operators import event_tagging
from pitchpulse.operators import lake as ops
from pitchpulse.operators.lexicon import lexicon_sentiment as score_lexicon
from pitchpulse.operators.lexicon import polarity_sentiment as score_polarity
from pitchpulse.plans import sql_parts
from pitchpulse.session import run_dir
from pitchpulse.sources.messages import decode_messages, publish_messages, raw_to_messages
from pitchpulse.sources.snapshots import VersionedTable, read_latest, write_snapshot
from pitchpulse.sources.tables import read_table

SILVER_SCHEMA = ("post_id BIGINT, created_at STRING, source STRING, number_of_likes BIGINT, "
                 "text_raw STRING, text_clean STRING")


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def raw_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned raw posts whose text keeps at least five characters."""
    return ops.raw_to_silver(_read(spark, tables_dir, "raw_tweets"))


def collect_raw_posts(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      message_format: str = "json",
                      message_options: dict[str, str] | None = None) -> DataFrame:
    """Snapshot the raw file to bronze and publish one message per row.

    The bronze snapshot is written unchanged under ``snapshot_id`` =
    ``yyyyMMdd_HHmmss`` (UTC).  Messages go to ``message_format``: a Kafka
    sink (with ``message_options``) or, by default, JSON files.
    """
    out = out_dir or run_dir(spark, "collect_raw_posts")
    raw = _read(spark, tables_dir, "raw_tweets")
    sid = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d_%H%M%S")
    write_snapshot(raw, f"{out}/bronze", "parquet", sid)
    messages = raw_to_messages(raw)
    if message_format == "kafka":
        publish_messages(messages, "kafka", None, message_options)
        return messages
    publish_messages(messages.select("row_index", "topic", "value"), message_format,
                     f"{out}/messages/raw_posts", message_options)
    return spark.read.schema("row_index BIGINT, topic STRING, value STRING").json(
        f"{out}/messages/raw_posts")


def _keep_counters(spark: SparkSession, counters: dict, path: str) -> None:
    """Write a run's counters as one JSON row beside its data."""
    spark.createDataFrame([tuple(counters.values())], list(counters)).coalesce(1) \
        .write.mode("append").json(path)


def clean_messages(spark: SparkSession, messages: DataFrame, out_dir: str) -> dict:
    """Decode, clean and filter one batch of messages into a silver snapshot.

    Writes the silver snapshot (JSON, even when empty) and the quarantined
    messages, and returns the snapshot id and the run counters.
    """
    decoded = decode_messages(messages).persist()
    try:
        sid = write_snapshot(ops.decoded_to_silver(decoded), f"{out_dir}/silver", "json")
        write_snapshot(decoded.filter(~F.col("is_object")).select(
            "topic", "partition", "offset", "timestamp", "value"),
            f"{out_dir}/quarantine", "json", sid)
        counters = ops.cleaning_counters(decoded).first().asDict()
    finally:
        decoded.unpersist()
    counters = {"snapshot_id": sid, **counters}
    _keep_counters(spark, counters, f"{out_dir}/cleaning_counters")
    return counters


def _latest_silver(spark: SparkSession, out_dir: str) -> DataFrame | None:
    return read_latest(spark, f"{out_dir}/silver", SILVER_SCHEMA, "json")


def clean_stream_to_silver(spark: SparkSession, tables_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Silver snapshot of the raw post messages, read back from where it was written."""
    out = out_dir or run_dir(spark, "clean_stream_to_silver")
    clean_messages(spark, _read(spark, tables_dir, "tweet_stream"), out)
    return _latest_silver(spark, out)


def refresh_nlp_posts(spark: SparkSession, silver_root: str, lexicon: DataFrame,
                      collection_root: str, run_ts=None) -> DataFrame | None:
    """Enrich the newest silver snapshot and replace the NLP post collection.

    Does nothing and returns None when there is no snapshot; an empty
    snapshot replaces the collection with no rows.
    """
    silver = _latest_silver(spark, silver_root)
    if silver is None:
        return None
    table = VersionedTable(spark, collection_root)
    table.replace(ops.nlp_posts(silver, lexicon, run_ts).select(*ops.NLP_POST_COLUMNS))
    return table.read()


def nlp_posts_refresh(spark: SparkSession, tables_dir: str, run_ts=None,
                      out_dir: str | None = None) -> DataFrame:
    """Flat NLP posts: language, lexicon sentiment and topic ``unknown``."""
    out = out_dir or run_dir(spark, "nlp_posts_refresh")
    clean_messages(spark, _read(spark, tables_dir, "tweet_stream"), out)
    return refresh_nlp_posts(spark, out, _read(spark, tables_dir, "sentiment_lexicon"),
                             f"{out}/nlp_posts", run_ts)


def refresh_gold(spark: SparkSession, posts: DataFrame, clock: DataFrame,
                 gold_root: str) -> tuple[DataFrame, dict]:
    """Tag posts with events and replace the gold table as one new version."""
    table = VersionedTable(spark, gold_root)
    table.replace(ops.gold_posts(posts, clock))
    gold = table.read()
    counts = gold.agg(F.count(F.lit(1)).alias("inserted"),
                      F.count_if(F.col("event_type").isNotNull()).alias("matched")).first()
    return gold, counts.asDict()


def gold_refresh(spark: SparkSession, tables_dir: str, run_ts=None,
                 out_dir: str | None = None) -> DataFrame:
    """Gold posts from the NLP posts of the message stream, fully reloaded."""
    out = out_dir or run_dir(spark, "gold_refresh")
    posts = nlp_posts_refresh(spark, tables_dir, run_ts, out)
    gold, counters = refresh_gold(spark, posts, _read(spark, tables_dir, "match_clock"),
                                  f"{out}/gold")
    _keep_counters(spark, counters, f"{out}/gold_counters")
    return gold


def gold_from_raw(spark: SparkSession, tables_dir: str, run_ts=None) -> DataFrame:
    """Gold rows computed from the raw file (not written)."""
    silver = ops.raw_to_silver(_read(spark, tables_dir, "raw_tweets"))
    posts = ops.nlp_posts(silver, _read(spark, tables_dir, "sentiment_lexicon"), run_ts)
    return ops.gold_posts(posts, _read(spark, tables_dir, "match_clock"))


def lake_raw_to_gold(spark: SparkSession, tables_dir: str, run_ts=None,
                     out_dir: str | None = None) -> DataFrame:
    """The whole lake flow from the raw file, gold written as a full replacement."""
    out = out_dir or run_dir(spark, "lake_raw_to_gold")
    table = VersionedTable(spark, f"{out}/gold")
    table.replace(gold_from_raw(spark, tables_dir, run_ts))
    return table.read()


def first_match_event_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each silver post with the first matching event of the sheet."""
    tagged = event_tagging.tag_posts(_read(spark, tables_dir, "silver_posts"),
                                     _read(spark, tables_dir, "match_clock"))
    return tagged.select("post_id", "text_clean", *event_tagging.EVENT_FIELDS)


def lake_to_enrich_silver(spark: SparkSession, tables_dir: str,
                          default_match: str | None = None) -> DataFrame:
    """Lake silver rows in the column layout enrichment requires."""
    silver = ops.raw_to_silver(_read(spark, tables_dir, "raw_tweets"), keep_short=True)
    return ops.lake_to_enrich_silver(silver, _read(spark, tables_dir, "match_clock"),
                                     default_match)


def live_event_tags(spark: SparkSession, tables_dir: str, minutes: int = 15) -> DataFrame:
    """Each cleaned post with the event that its time and its words point to."""
    return live_tags.live_event_tags(ops.raw_to_silver(_read(spark, tables_dir, "raw_tweets")),
                                     _read(spark, tables_dir, "match_timeline"), minutes)


def lexicon_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compound lexicon score and label of each silver post."""
    scored = score_lexicon(_read(spark, tables_dir, "silver_posts"),
                           _read(spark, tables_dir, "sentiment_lexicon"))
    return scored.select("post_id", "text_clean", "sentiment_score", "sentiment_label")


def polarity_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean lexicon polarity and strict label of each silver post."""
    scored = score_polarity(_read(spark, tables_dir, "silver_posts"),
                            _read(spark, tables_dir, "sentiment_lexicon"))
    return scored.select("post_id", "text_clean", "polarity", "sentiment_label")


def annotate_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polarity sentiment and four-class keyword topic of each silver post."""
    scored = score_polarity(_read(spark, tables_dir, "silver_posts"),
                            _read(spark, tables_dir, "sentiment_lexicon"))
    return scored.select("post_id", "text_clean", F.col("sentiment_label").alias("sentiment"),
                         keyword_topic(F.col("text_clean")).alias("topic"))


def run_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaning and gold counters of one run over all messages, in one pass."""
    decoded = decode_messages(_read(spark, tables_dir, "tweet_stream"))
    cleaned = decoded.withColumn("text_clean", clean_text(F.col("text_raw")))
    tagged = event_tagging.first_match_event(cleaned, _read(spark, tables_dir, "match_clock"))
    obj = F.col("is_object")
    saved = obj & long_enough("text_clean")
    return tagged.agg(
        F.count(F.lit(1)).alias("messages_read"),
        F.count_if(~obj).alias("quarantined"),
        F.count_if(obj & ~long_enough("text_clean")).alias("skipped_short"),
        F.count_if(saved).alias("saved"),
        F.count_if(saved).alias("gold_inserted"),
        F.count_if(saved & F.col("event.event_type").isNotNull()).alias("gold_matched"),
    )


def normalize_sentiment_labels(spark: SparkSession, tables_dir: str, run_ts=None) -> DataFrame:
    """Gold labels mapped onto the French three-label set."""
    gold = gold_from_raw(spark, tables_dir, run_ts)
    return gold.select("post_id", "sentiment_label",
                       to_french_label(F.col("sentiment_label")).alias("label_fr"))


def _gold(spark: SparkSession, tables_dir: str, gold_dir: str | None) -> DataFrame:
    """The newest gold version in ``gold_dir``, or gold rows from the raw file.

    Nothing is written, and Spark computes only the columns that a chart uses.
    """
    stored = VersionedTable(spark, gold_dir).read() if gold_dir else None
    return stored if stored is not None else gold_from_raw(spark, tables_dir)


def sentiment_distribution(spark: SparkSession, tables_dir: str,
                           gold_dir: str | None = None) -> DataFrame:
    return dashboards.sentiment_distribution(_gold(spark, tables_dir, gold_dir))


def sentiment_summary(spark: SparkSession, tables_dir: str,
                      gold_dir: str | None = None) -> DataFrame:
    return dashboards.sentiment_summary(_gold(spark, tables_dir, gold_dir))


def player_popularity(spark: SparkSession, tables_dir: str, k: int = 10,
                      gold_dir: str | None = None) -> DataFrame:
    return dashboards.player_popularity(_gold(spark, tables_dir, gold_dir), k)


def match_engagement(spark: SparkSession, tables_dir: str,
                     gold_dir: str | None = None) -> DataFrame:
    return dashboards.match_engagement(_gold(spark, tables_dir, gold_dir))


def event_type_sentiment(spark: SparkSession, tables_dir: str,
                         gold_dir: str | None = None) -> DataFrame:
    return dashboards.event_type_sentiment(_gold(spark, tables_dir, gold_dir))


def topic_distribution(spark: SparkSession, tables_dir: str,
                       gold_dir: str | None = None) -> DataFrame:
    return dashboards.topic_distribution(_gold(spark, tables_dir, gold_dir))


def team_summary(spark: SparkSession, tables_dir: str,
                 gold_dir: str | None = None) -> DataFrame:
    return dashboards.team_summary(_gold(spark, tables_dir, gold_dir))


def match_summary(spark: SparkSession, tables_dir: str,
                  gold_dir: str | None = None) -> DataFrame:
    return dashboards.match_summary(_gold(spark, tables_dir, gold_dir))


def gold_sentiment_hourly(spark: SparkSession, tables_dir: str,
                          gold_dir: str | None = None) -> DataFrame:
    """Per hour and tagged match name: gold posts, lexicon labels and mean score.

    Lets the lake's lexicon sentiment be read next to the marts' model
    sentiment; posts without a parseable time or a tagged match are left out.
    """
    gold = _gold(spark, tables_dir, gold_dir)
    label = F.col("sentiment_label")
    return (gold.filter(F.col("created_at").isNotNull() & F.col("match_name").isNotNull())
            .groupBy(hour_floor(F.col("created_at")).alias("hour_ts"), "match_name")
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.count_if(label == "positive").alias("positive_posts"),
                 F.count_if(label == "neutral").alias("neutral_posts"),
                 F.count_if(label == "negative").alias("negative_posts"),
                 F.avg("sentiment_score").alias("avg_sentiment_score")))


def match_event_dimensions(spark: SparkSession, tables_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Match and match-event dimensions from the sheet; both are written.

    Raises when an event row's match is missing from the matches table.
    """
    out = out_dir or run_dir(spark, "match_event_dimensions")
    clock = _read(spark, tables_dir, "match_clock")
    matches = VersionedTable(spark, f"{out}/matches")
    matches.replace(event_tagging.match_rows(clock))
    events = VersionedTable(spark, f"{out}/match_events")
    events.replace(event_tagging.match_event_rows(clock))
    if event_tagging.orphan_events(events.read(), matches.read()).limit(1).count():
        raise ValueError("match events refer to matches that are missing")
    return events.read()


def event_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sheet events in time order within each match, with their position."""
    rows = event_tagging.match_event_rows(_read(spark, tables_dir, "match_clock"))
    w = Window.orderBy(F.asc("match_id"), F.asc_nulls_last("minute"), F.asc("event_order"))
    return rows.select(F.row_number().over(w).cast("bigint").alias("position"),
                       "event_order", "match_id", "minute", "event_type", "team", "player")


# Reference SQL (DuckDB) over the input tables, used by the tests.

RAW_TO_SILVER_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_index AS BIGINT) AS post_id, date_created AS created_at,
         source_of_tweet AS source, CAST(number_of_likes AS BIGINT) AS number_of_likes,
         tweet AS text_raw, {sql_parts.clean_text('tweet')} AS text_clean
  FROM raw_tweets)
WHERE length(text_clean) >= 5
"""

FIRST_MATCH_EVENT_JOIN_SQL = """
WITH p AS MATERIALIZED (SELECT row_number() OVER () AS rid, post_id, text_clean,
                  lower(coalesce(text_clean, '')) AS t FROM silver_posts),
hit AS (
  SELECT p.rid, min(c.event_order) AS event_order
  FROM p JOIN match_clock c
    ON (coalesce(c.player, '') <> '' AND contains(p.t, lower(c.player)))
    OR (contains(p.t, 'goal') AND contains(lower(c.event_type), 'goal'))
    OR (coalesce(c.team, '') <> '' AND contains(p.t, lower(c.team)))
  GROUP BY p.rid),
ev AS (SELECT DISTINCT event_order, match, event_type, team, player FROM match_clock)
SELECT p.post_id, p.text_clean, CAST(h.event_order AS INTEGER) AS event_order,
       ev.match, ev.event_type, ev.team, ev.player
FROM p LEFT JOIN hit h ON h.rid = p.rid LEFT JOIN ev ON ev.event_order = h.event_order
"""

MATCH_EVENT_DIMENSIONS_SQL = r"""
SELECT CAST(event_order AS INTEGER) AS event_order,
       trim(regexp_replace(lower(match), '[^a-z0-9]+', '_', 'g'), '_') AS match_id,
       CASE WHEN strpos(match, ' vs ') > 0 THEN substr(match, 1, strpos(match, ' vs ') - 1) END
         AS home_team,
       CASE WHEN strpos(match, ' vs ') > 0 THEN substr(match, strpos(match, ' vs ') + 4) END
         AS away_team,
       CASE WHEN regexp_matches(event_time, '^00:\d+$')
            THEN try_cast(substr(event_time, 4) AS INTEGER) END AS minute,
       event_type, team, player
FROM match_clock
"""

EVENT_TIMELINE_SQL = f"""
SELECT row_number() OVER (ORDER BY match_id, minute NULLS LAST, event_order) AS position,
       event_order, match_id, minute, event_type, team, player
FROM ({MATCH_EVENT_DIMENSIONS_SQL})
"""

def _lexicon_tokens_sql(posts_sql: str) -> str:
    """CTEs ``p`` (posts with a row id) and ``k`` (each token with its lexicon
    kind and weight and the kinds of the three tokens before it)."""
    return f"""
WITH p AS MATERIALIZED (
  SELECT row_number() OVER () AS rid, *,
         list_filter(regexp_split_to_array(lower(coalesce(text_clean, '')), '{sql_parts.SQL_WS}+'),
                     lambda x: x <> '') AS toks
  FROM ({posts_sql})),
t AS (SELECT rid, unnest(toks) AS tok, generate_subscripts(toks, 1) AS i FROM p),
k AS (
  SELECT t.rid, t.i, l.kind, l.weight,
         lag(l.kind, 1) OVER w AS k1, lag(l.weight, 1) OVER w AS w1,
         lag(l.kind, 2) OVER w AS k2, lag(l.kind, 3) OVER w AS k3
  FROM t LEFT JOIN sentiment_lexicon l ON l.term = t.tok
  WINDOW w AS (PARTITION BY t.rid ORDER BY t.i)),
v AS (
  SELECT rid, sum((weight + CASE WHEN k1 = 'booster' THEN w1 * sign(weight) ELSE 0 END)
                  * CASE WHEN 'negator' IN (k1, k2, k3) THEN -0.74 ELSE 1 END) AS s
  FROM k WHERE kind = 'valence' GROUP BY rid)
"""


_LEXICON_TOKENS_SQL = _lexicon_tokens_sql("SELECT post_id, text_clean FROM silver_posts")

LEXICON_SENTIMENT_SQL = _LEXICON_TOKENS_SQL + """,
scored AS (
  SELECT p.post_id, p.text_clean, coalesce(v.s, 0) / sqrt(coalesce(v.s, 0) ^ 2 + 15)
           AS sentiment_score
  FROM p LEFT JOIN v ON v.rid = p.rid)
SELECT post_id, text_clean, sentiment_score,
       CASE WHEN sentiment_score >= 0.05 THEN 'positive'
            WHEN sentiment_score <= -0.05 THEN 'negative' ELSE 'neutral' END AS sentiment_label
FROM scored
"""

_POLARITY_SQL = _LEXICON_TOKENS_SQL + """,
pol AS (SELECT rid, sum(CAST(round(weight * 10000) AS BIGINT))::DOUBLE / count(*) / 40000.0
             AS polarity
        FROM k WHERE kind = 'valence' GROUP BY rid),
scored AS (
  SELECT p.post_id, p.text_clean, coalesce(pol.polarity, 0.0) AS polarity
  FROM p LEFT JOIN pol ON pol.rid = p.rid),
labelled AS (
  SELECT *, CASE WHEN polarity > 0.1 THEN 'positive' WHEN polarity < -0.1 THEN 'negative'
                 ELSE 'neutral' END AS sentiment_label
  FROM scored)
"""

POLARITY_SENTIMENT_SQL = _POLARITY_SQL + """
SELECT post_id, text_clean, polarity, sentiment_label FROM labelled
"""

ANNOTATE_POSTS_SQL = _POLARITY_SQL + """
SELECT post_id, text_clean, sentiment_label AS sentiment,
  CASE
    WHEN contains(lower(coalesce(text_clean, '')), 'goal')
      OR contains(lower(coalesce(text_clean, '')), 'score')
      OR contains(lower(coalesce(text_clean, '')), 'penalty')
      OR contains(lower(coalesce(text_clean, '')), 'striker') THEN 'match_action'
    WHEN contains(lower(coalesce(text_clean, '')), 'referee')
      OR contains(lower(coalesce(text_clean, '')), 'var')
      OR contains(lower(coalesce(text_clean, '')), 'offside') THEN 'officiating'
    WHEN contains(lower(coalesce(text_clean, '')), 'coach')
      OR contains(lower(coalesce(text_clean, '')), 'manager')
      OR contains(lower(coalesce(text_clean, '')), 'tactics') THEN 'tactics'
    ELSE 'general' END AS topic
FROM labelled
"""

# Gold rows from the raw file: cleaned posts of at least five characters,
# lexicon-scored and tagged with their earliest matching sheet event.
# Language is left out: its values are open.
_GOLD_SQL = _lexicon_tokens_sql(f"""
SELECT * FROM (
  SELECT CAST(row_index AS BIGINT) AS post_id, date_created, source_of_tweet AS source,
         number_of_likes, {sql_parts.clean_text('tweet')} AS text_clean
  FROM raw_tweets) WHERE length(text_clean) >= 5""") + f""",
hit AS (
  SELECT p.rid, min(c.event_order) AS event_order
  FROM p JOIN match_clock c
    ON (coalesce(c.player, '') <> '' AND contains(lower(p.text_clean), lower(c.player)))
    OR (contains(lower(p.text_clean), 'goal') AND contains(lower(c.event_type), 'goal'))
    OR (coalesce(c.team, '') <> '' AND contains(lower(p.text_clean), lower(c.team)))
  GROUP BY p.rid),
ev AS (SELECT event_order, min(match) AS match, min(event_type) AS event_type,
              min(team) AS team, min(player) AS player FROM match_clock GROUP BY event_order),
gold AS (
  SELECT p.post_id, {sql_parts.iso_ts('p.date_created')} AS created_at, p.text_clean,
         coalesce(v.s, 0) / sqrt(coalesce(v.s, 0) ^ 2 + 15) AS sentiment_score,
         'unknown' AS topic, CAST(coalesce(p.number_of_likes, 0) AS INTEGER) AS likes,
         p.source, ev.match AS match_name, ev.team, ev.player, ev.event_type
  FROM p LEFT JOIN v ON v.rid = p.rid LEFT JOIN hit ON hit.rid = p.rid
  LEFT JOIN ev ON ev.event_order = hit.event_order),
labelled AS (
  SELECT *, CASE WHEN sentiment_score >= 0.05 THEN 'positive'
                 WHEN sentiment_score <= -0.05 THEN 'negative' ELSE 'neutral' END
              AS sentiment_label
  FROM gold)
"""

SENTIMENT_SUMMARY_SQL = _GOLD_SQL + """
SELECT sentiment_label, count(*) AS total_posts FROM labelled
WHERE sentiment_label IS NOT NULL GROUP BY sentiment_label
"""

SENTIMENT_DISTRIBUTION_SQL = _GOLD_SQL + """
SELECT sentiment_label, count(*) AS posts,
       count(*)::DOUBLE / sum(count(*)) OVER () AS share
FROM labelled WHERE sentiment_label IS NOT NULL GROUP BY sentiment_label
"""

PLAYER_POPULARITY_SQL = _GOLD_SQL + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, player) AS INTEGER) AS rank,
         player, count(*) AS posts
  FROM labelled WHERE player IS NOT NULL GROUP BY player) WHERE rank <= 10
"""

MATCH_ENGAGEMENT_SQL = _GOLD_SQL + """
SELECT match_name, count(*) AS posts, coalesce(sum(likes), 0)::BIGINT AS likes
FROM labelled WHERE match_name IS NOT NULL GROUP BY match_name
"""

EVENT_TYPE_SENTIMENT_SQL = _GOLD_SQL + """
SELECT event_type, count(*) AS posts, avg(sentiment_score) AS avg_sentiment
FROM labelled WHERE event_type IS NOT NULL GROUP BY event_type
"""

TOPIC_DISTRIBUTION_SQL = _GOLD_SQL + """
SELECT topic, count(*) AS posts FROM labelled WHERE topic IS NOT NULL GROUP BY topic
"""

TEAM_SUMMARY_SQL = _GOLD_SQL + """
SELECT team, count(*) AS total_posts, avg(sentiment_score) AS avg_sentiment
FROM labelled WHERE team IS NOT NULL GROUP BY team
"""

MATCH_SUMMARY_SQL = _GOLD_SQL + """
SELECT match_name, count(*) AS total_posts,
       count(*) FILTER (WHERE sentiment_label = 'positive') AS positive_posts,
       count(*) FILTER (WHERE sentiment_label = 'negative') AS negative_posts
FROM labelled WHERE match_name IS NOT NULL GROUP BY match_name
"""

NORMALIZE_SENTIMENT_LABELS_SQL = _GOLD_SQL + """
SELECT post_id, sentiment_label,
       CASE WHEN lower(sentiment_label) IN ('positive', 'label_2') THEN 'positif'
            WHEN lower(sentiment_label) IN ('negative', 'label_0') THEN 'négatif'
            ELSE 'neutre' END AS label_fr
FROM labelled
"""

GOLD_SENTIMENT_HOURLY_SQL = _GOLD_SQL + """
SELECT date_trunc('hour', created_at) AS hour_ts, match_name, count(*) AS posts,
       count(*) FILTER (WHERE sentiment_label = 'positive') AS positive_posts,
       count(*) FILTER (WHERE sentiment_label = 'neutral') AS neutral_posts,
       count(*) FILTER (WHERE sentiment_label = 'negative') AS negative_posts,
       avg(sentiment_score) AS avg_sentiment_score
FROM labelled WHERE created_at IS NOT NULL AND match_name IS NOT NULL
GROUP BY ALL
"""


def _whole_number(field: str) -> str:
    text = f"json_extract_string(value, '$.\"{field}\"')"
    return rf"try_cast(regexp_replace(trim({text}), '\.0*$', '') AS BIGINT)"


# Raw post messages decoded by key; values that are not JSON objects are left out.
_DECODED_SQL = f"""
SELECT * FROM (
  SELECT {_whole_number('Unnamed: 0')} AS post_id,
         json_extract_string(value, '$."Date Created"') AS created_at,
         json_extract_string(value, '$."Source of Tweet"') AS source,
         {_whole_number('Number of Likes')} AS number_of_likes,
         json_extract_string(value, '$."Tweet"') AS text_raw
  FROM tweet_stream
  WHERE topic = 'raw_posts' AND json_valid(value) AND json_type(value) = 'OBJECT')
"""

CLEAN_STREAM_TO_SILVER_SQL = f"""
SELECT * FROM (
  SELECT post_id, created_at, source, number_of_likes, text_raw,
         {sql_parts.clean_text('text_raw')} AS text_clean
  FROM ({_DECODED_SQL}))
WHERE length(text_clean) >= 5
"""

STREAM_BOUNDED_DRAIN_SQL = """
SELECT partition, "offset", "timestamp" AT TIME ZONE 'UTC' AS "timestamp", value
FROM tweet_stream WHERE topic = 'raw_posts'
"""

RUN_COUNTERS_SQL = f"""
WITH m AS MATERIALIZED (
  SELECT row_number() OVER () AS rid, value,
         CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END
           AS is_object
  FROM tweet_stream WHERE topic = 'raw_posts'),
obj AS MATERIALIZED (
  SELECT rid, json_extract_string(value, '$."Tweet"') AS tweet FROM m WHERE is_object),
c AS (SELECT rid, {sql_parts.clean_text('tweet')} AS text_clean FROM obj),
saved AS (SELECT * FROM c WHERE length(text_clean) >= 5),
hit AS (
  SELECT s.rid FROM saved s JOIN match_clock k
    ON (coalesce(k.player, '') <> '' AND contains(lower(s.text_clean), lower(k.player)))
    OR (contains(lower(s.text_clean), 'goal') AND contains(lower(k.event_type), 'goal'))
    OR (coalesce(k.team, '') <> '' AND contains(lower(s.text_clean), lower(k.team)))
  GROUP BY s.rid)
SELECT (SELECT count(*) FROM m) AS messages_read,
       (SELECT count(*) FROM m WHERE NOT is_object) AS quarantined,
       (SELECT count(*) FROM c WHERE length(text_clean) < 5) AS skipped_short,
       (SELECT count(*) FROM saved) AS saved,
       (SELECT count(*) FROM saved) AS gold_inserted,
       (SELECT count(*) FROM hit) AS gold_matched
"""

LIVE_EVENT_TAGS_SQL = f"""
WITH p AS (
  SELECT post_id, {sql_parts.iso_ts('created_at')} AS created_at, text_clean
  FROM ({RAW_TO_SILVER_SQL})),
pw AS (SELECT DISTINCT post_id, created_at, unnest(string_split(text_clean, ' ')) AS word FROM p),
ew AS (
  SELECT DISTINCT event_id, match_id, event_type, event_time,
         unnest(string_split({sql_parts.clean_text('description')}, ' ')) AS word
  FROM match_timeline),
s AS (
  SELECT post_id, event_id, match_id, event_type, event_time, count(*) AS n
  FROM pw JOIN ew ON pw.word = ew.word AND pw.word <> '' AND event_time <= created_at
                 AND created_at < event_time + INTERVAL 15 MINUTE
  GROUP BY ALL),
best AS (SELECT *, row_number() OVER (PARTITION BY post_id
                                      ORDER BY n DESC, event_time DESC, event_id) AS place FROM s)
SELECT p.post_id, p.created_at, p.text_clean, event_id, match_id, event_type,
       coalesce(n, 0) AS shared_words
FROM p LEFT JOIN best ON p.post_id = best.post_id AND place = 1
"""
