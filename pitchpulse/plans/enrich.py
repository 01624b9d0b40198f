"""Enrichment jobs: validation, model sentiment, topics, summaries and event reactions.

Rows held out for model quality checks are those whose ``post_id`` ends in
``f``; models never train on them.
"""

from __future__ import annotations

import traceback

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchpulse.functions.rules import rule_topic as rule_topic_struct
from pitchpulse.functions.text import has_text
from pitchpulse.operators import density_topics as density
from pitchpulse.operators import bursts, models, quality, quotes, reactions, summaries
from pitchpulse.operators.given_model import LexiconModel, Model, score_with_model
from pitchpulse.operators.language import train_language_model, with_language_group
from pitchpulse.operators.rankings import ranked_counts
from pitchpulse.plans import sql_parts
from pitchpulse.session import run_dir
from pitchpulse.sources.reports import read_csv, write_csv, write_texts
from pitchpulse.sources.tables import read_table

HELD_OUT_SUFFIX = "f"
EMBEDDING_METHOD = "embedding_clusters"
TOPIC_COLUMNS = ["topic_id", "topic_label", "topic_method"]
TOP_TOPICS_COLUMNS = ["rank", "topic_id", "topic_label", "topic_method", "topic_post_count",
                      "avg_sentiment_score"]


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def training_rows(df: DataFrame) -> DataFrame:
    """Rows a model may learn from: ids not ending in the held-out suffix."""
    return df.filter(F.col("post_id").isNotNull()
                     & ~F.col("post_id").endswith(HELD_OUT_SUFFIX))


def held_out_rows(df: DataFrame) -> DataFrame:
    return df.filter(F.col("post_id").endswith(HELD_OUT_SUFFIX))


def validate_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six ordered quality checks over all silver posts."""
    return quality.validate_silver(_read(spark, tables_dir, "silver_posts"))


def prepare_enrich_input(spark: SparkSession, tables_dir: str, run_ts=None) -> DataFrame:
    return quality.prepare_enrich_input(_read(spark, tables_dir, "silver_posts"), run_ts)


def head_posts(spark: SparkSession, tables_dir: str, n: int = 3000) -> DataFrame:
    return quality.head_posts(_read(spark, tables_dir, "silver_posts"), n)


def detect_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each silver post from n-gram profiles learnt on labelled posts."""
    silver = _read(spark, tables_dir, "silver_posts")
    model = train_language_model(training_rows(silver))
    out = with_language_group(model.predict(silver))
    return out.select("post_id", "text_clean", "language", "language_group")


def language_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per given language, how often the trained detector agrees on held-out posts.

    The detector learns from silver posts whose id does not end in the
    held-out suffix and is measured on those that do; rows with no given
    language or ``unknown`` are left out.
    """
    silver = _read(spark, tables_dir, "silver_posts")
    model = train_language_model(training_rows(silver))
    held = held_out_rows(silver).filter(F.col("language").isNotNull()
                                        & (F.col("language") != "unknown"))
    scored = model.predict(held, "predicted_language")
    agree = F.col("predicted_language") == F.col("language")
    return (scored.groupBy("language")
            .agg(F.count(F.lit(1)).alias("posts"), F.count_if(agree).alias("agreeing"))
            .withColumn("agreement", F.col("agreeing") / F.col("posts")))


def rule_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    silver = _read(spark, tables_dir, "silver_posts")
    return silver.select("post_id", "text_clean",
                         rule_topic_struct(F.col("text_clean")).alias("_t")).select(
        "post_id", "text_clean", "_t.topic_id", "_t.topic_label", "_t.topic_method")


def gate_silver(silver: DataFrame, out_dir: str, strict: bool = False) -> dict:
    """Check the silver table, keep the report with the run, and stop on a failure.

    Missing columns and an empty table stop every run, by name.  The other
    checks stop it if ``strict``: rows without a usable text are left out
    before scoring, and no row is joined back by its id.
    """
    report = quality.validate_silver(silver)
    report.coalesce(1).write.mode("errorifexists").json(f"{out_dir}/validation")
    return quality.require_valid(
        report, quality.ALL_CHECKS if strict else quality.SCORING_CHECKS)


def score_sentiment(spark: SparkSession, tables_dir: str, run_ts=None) -> DataFrame:
    """Prepared silver rows scored by a model trained on enriched labels (lazy)."""
    prepared = quality.prepare_enrich_input(_read(spark, tables_dir, "silver_posts"), run_ts)
    labelled = training_rows(_read(spark, tables_dir, "enriched_posts"))
    model = models.train_sentiment_model(labelled)
    return model.score(prepared)


def enrich_sentiment_run(spark: SparkSession, tables_dir: str, run_ts=None,
                         out_dir: str | None = None, gate: str = "input") -> DataFrame:
    """Validate, score every valid silver post, and write the scored file.

    All six checks run on the silver table and their report is written with the
    run.  ``gate`` says which of them stop it: ``input`` (missing columns, no
    rows), ``silver`` (any) or ``none``.
    """
    out = out_dir or run_dir(spark, "enrich_sentiment_run")
    silver = _read(spark, tables_dir, "silver_posts")
    if gate != "none":
        gate_silver(silver, out, gate == "silver")
    scored = score_sentiment(spark, tables_dir, run_ts)
    scored.write.mode("errorifexists").parquet(f"{out}/posts_with_sentiment")
    return spark.read.parquet(f"{out}/posts_with_sentiment")


def overlay_topics(posts: DataFrame, text_col: str = "text_clean",
                   min_rows: int = models.MIN_TOPIC_ROWS, **topic_kwargs) -> DataFrame:
    """Rule topics for every row, replaced by model topics on usable rows.

    With at least ``min_rows`` non-blank texts, those rows take their cluster,
    its c-TF-IDF label and the ``cluster_sample`` method.  Rows keep their
    place: the model assigns topics row by row and labels join on topic id.
    """
    text = F.col(text_col)
    ruled = posts.withColumn("_rule", rule_topic_struct(text))
    usable = has_text(text)
    if ruled.filter(usable).limit(min_rows).count() < min_rows:
        return ruled.select("*", "_rule.*").drop("_rule")
    model = models.fit_topics(ruled.filter(usable), text_col, **topic_kwargs)
    assigned = model.assign(ruled.withColumn("_usable", usable), text_col, "_model_id")
    labels = models.label_topics(assigned.filter("_usable").select(
        F.col("_model_id").alias("topic_id"), text), "topic_id", text_col)
    # One label per cluster: at most k + 1 rows.
    joined = assigned.join(F.broadcast(labels.withColumnRenamed("topic_id", "_model_id")),
                           "_model_id", "left")
    model_topic = F.struct(F.col("_model_id").alias("topic_id"),
                           F.col("topic_label").alias("topic_label"),
                           F.lit(models.TOPIC_METHOD).alias("topic_method"))
    chosen = F.when(F.col("_usable"), model_topic).otherwise(F.col("_rule"))
    return (joined.withColumn("_topic", chosen).drop("topic_label")
            .select("*", "_topic.*").drop("_rule", "_topic", "_model_id", "_usable"))


def top_topics_of(enriched: DataFrame) -> DataFrame:
    """Posts and mean score per (topic id, label, method), largest first."""
    keys = [F.col(c).isNotNull() for c in TOPIC_COLUMNS]
    grouped = (enriched.filter(keys[0] & keys[1] & keys[2]).groupBy(*TOPIC_COLUMNS)
               .agg(F.count("post_id").alias("topic_post_count"),
                    F.avg("sentiment_score").alias("avg_sentiment_score")))
    w = Window.orderBy(F.desc("topic_post_count"), "topic_method", "topic_id", "topic_label")
    return grouped.withColumn("rank", F.row_number().over(w).cast("int")).select(
        *TOP_TOPICS_COLUMNS)


def enrich_topic_run(spark: SparkSession, tables_dir: str, run_ts=None,
                     out_dir: str | None = None, seed: int = 42) -> DataFrame:
    """Topics for every scored post; writes the enriched file and the topic summary."""
    out = out_dir or run_dir(spark, "enrich_topic_run")
    scored = enrich_sentiment_run(spark, tables_dir, run_ts, f"{out}/sentiment")
    return write_topics(scored, out, seed).select("post_id", "text_clean", "sentiment_label",
                                                  *TOPIC_COLUMNS)


def write_topics(scored: DataFrame, out: str, seed: int = 42) -> DataFrame:
    """Give scored posts their topics; writes the enriched posts and the topic summary."""
    overlay_topics(scored, seed=seed).write.mode("errorifexists").parquet(f"{out}/enriched_posts")
    written = scored.sparkSession.read.parquet(f"{out}/enriched_posts")
    write_csv(top_topics_of(written), f"{out}/top_topics", single_file=True)
    return written


def discover_topics(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    enriched = _read(spark, tables_dir, "enriched_posts")
    return models.discover_topics(enriched, seed=seed).select("post_id", "text_clean",
                                                              "topic_id")


def density_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As many topics as the enriched posts form by density, with stray posts as outliers."""
    return density.density_topics(_read(spark, tables_dir, "enriched_posts"))


def label_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    enriched = _read(spark, tables_dir, "enriched_posts")
    return models.label_topics(enriched.filter(F.col("topic_method") == EMBEDDING_METHOD))


def top_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_topics_of(_read(spark, tables_dir, "enriched_posts"))


def _per_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read(spark, tables_dir, "enriched_posts").filter(F.col("match_id").isNotNull())


def top_visible_topics(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return ranked_counts(_per_match(spark, tables_dir), "topic_label", k, ["match_id"])


def top_negative_topics(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    negative = _per_match(spark, tables_dir).filter(F.col("sentiment_label") == "négatif")
    return ranked_counts(negative, "topic_label", k, ["match_id"])


def top_sources(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return ranked_counts(_per_match(spark, tables_dir), "source", k, ["match_id"])


def trend_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.trend_context(_read(spark, tables_dir, "enriched_posts"))


def summaries_of(spark: SparkSession, tables_dir: str, run_ts=None, generator=None) -> DataFrame:
    ctx = summaries.trend_context(_read(spark, tables_dir, "enriched_posts"))
    return summaries.trend_summaries(ctx, run_ts, generator)


def trend_summary_report(spark: SparkSession, tables_dir: str, run_ts=None, generator=None,
                         out_dir: str | None = None) -> DataFrame:
    """One summary per match, written as CSV and as one text file per match."""
    out = out_dir or run_dir(spark, "trend_summary_report")
    result = summaries_of(spark, tables_dir, run_ts, generator)
    write_csv(result, f"{out}/trend_summary", single_file=True)
    written = read_csv(spark, f"{out}/trend_summary", result.schema)
    write_texts(written, "match_id", "summary_text", f"{out}/summary_texts")
    return written


def reaction_report(spark: SparkSession, tables_dir: str, minutes: int = 15) -> DataFrame:
    """The event reaction report, computed and not written."""
    return reactions.reaction_report(_read(spark, tables_dir, "enriched_posts"),
                                     _read(spark, tables_dir, "match_timeline"), minutes)


def event_reaction_report(spark: SparkSession, tables_dir: str, minutes: int = 15,
                          out_dir: str | None = None) -> DataFrame:
    """The report, written as a headered UTF-8 CSV and read back from it."""
    out = out_dir or run_dir(spark, "event_reaction_report")
    report = reaction_report(spark, tables_dir, minutes)
    write_csv(report, f"{out}/event_correlation_report")
    return read_csv(spark, f"{out}/event_correlation_report", report.schema)


def event_window_join(spark: SparkSession, tables_dir: str, minutes: int = 15) -> DataFrame:
    posts = reactions.reaction_posts(_read(spark, tables_dir, "enriched_posts"))
    return reactions.window_join(posts, _read(spark, tables_dir, "match_timeline"), minutes)


def event_explanation(spark: SparkSession, tables_dir: str, minutes: int = 15) -> DataFrame:
    return reaction_report(spark, tables_dir, minutes).select("event_id", "explanation")


def event_reaction_window_sweep(spark: SparkSession, tables_dir: str,
                                widths=reactions.DEFAULT_SWEEP_MINUTES) -> DataFrame:
    return reactions.reaction_sweep(_read(spark, tables_dir, "enriched_posts"),
                                    _read(spark, tables_dir, "match_timeline"), widths)


def event_reaction_chance(spark: SparkSession, tables_dir: str, minutes: int = 15) -> DataFrame:
    """Per event, how often talk changes as much when nothing happens in its match."""
    return reactions.reaction_chance(_read(spark, tables_dir, "enriched_posts"),
                                     _read(spark, tables_dir, "match_timeline"), minutes)


def match_reaction_summary(spark: SparkSession, tables_dir: str, minutes: int = 15) -> DataFrame:
    """Per match: events by reaction strength and the mean volume and sentiment change."""
    report = reaction_report(spark, tables_dir, minutes)
    grade = F.col("correlation_strength")
    return (report.filter(F.col("match_id").isNotNull()).groupBy("match_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(grade == reactions.STRONG).alias("strong_events"),
        F.count_if(grade == reactions.MEDIUM).alias("medium_events"),
        F.count_if(grade == reactions.WEAK).alias("weak_events"),
        F.avg("volume_delta").alias("mean_volume_delta"),
        F.avg("sentiment_delta").alias("mean_sentiment_delta")))


def activity_bursts(spark: SparkSession, tables_dir: str, min_posts: int = 5) -> DataFrame:
    """Bursts of talk per match, with the timed events that may explain each."""
    return bursts.activity_bursts(_read(spark, tables_dir, "enriched_posts"),
                                  _read(spark, tables_dir, "match_timeline"), min_posts=min_posts)


def score_with_given_model(spark: SparkSession, tables_dir: str, model: Model | None = None,
                           method: str = "given_model", run_ts=None,
                           out_dir: str | None = None) -> DataFrame:
    """Score every valid silver post with a ready-made model, and write the scored file.

    Without a ``model`` the word lexicon takes its place.
    """
    out = out_dir or run_dir(spark, "score_with_given_model")
    if model is None:
        model = LexiconModel(_read(spark, tables_dir, "sentiment_lexicon"))
    scored = score_with_model(prepare_enrich_input(spark, tables_dir, run_ts), model, method)
    scored.write.mode("errorifexists").parquet(f"{out}/posts_with_sentiment")
    return spark.read.parquet(f"{out}/posts_with_sentiment")


def match_quotes(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The few posts that best stand for all posts of their match."""
    return quotes.match_quotes(_read(spark, tables_dir, "enriched_posts"), k)


def export_reports(spark: SparkSession, tables_dir: str, run_ts=None,
                   out_dir: str | None = None) -> DataFrame:
    """Write the event report and the summaries; return the report as read back."""
    out = out_dir or run_dir(spark, "export_reports")
    trend_summary_report(spark, tables_dir, run_ts, None, f"{out}/summaries")
    return event_reaction_report(spark, tables_dir, 15, f"{out}/events")


def enrich_full_run(spark: SparkSession, tables_dir: str, run_ts=None,
                    out_dir: str | None = None) -> DataFrame:
    """Validation, sentiment, topics, summary and event reaction, in order.

    Each stage works on what the stages before it wrote.  After a failed stage the
    later ones don't run; its whole error is kept under ``errors/<stage>``.  Returns one
    row per stage: ``step``, ``stage``, ``status`` (``ok``, ``failed`` or ``skipped``) and
    ``rows_out``, null unless the stage is ``ok``.
    """
    out = out_dir or run_dir(spark, "enrich_full_run")

    def validation() -> int:
        return gate_silver(_read(spark, tables_dir, "silver_posts"), out)["total_rows"]

    def sentiment() -> int:
        return enrich_sentiment_run(spark, tables_dir, run_ts, out, gate="none").count()

    def topics() -> int:
        return write_topics(spark.read.parquet(f"{out}/posts_with_sentiment"), out).count()

    def summary() -> int:
        context = summaries.trend_context(spark.read.parquet(f"{out}/enriched_posts"))
        told = summaries.trend_summaries(context, run_ts)
        write_csv(told, f"{out}/trend_summary", single_file=True)
        return read_csv(spark, f"{out}/trend_summary", told.schema).count()

    def event_reaction() -> int:
        report = reactions.reaction_report(spark.read.parquet(f"{out}/enriched_posts"),
                                           _read(spark, tables_dir, "match_timeline"))
        write_csv(report, f"{out}/event_correlation_report")
        return read_csv(spark, f"{out}/event_correlation_report", report.schema).count()

    rows, failed = [], False
    for step, stage in enumerate((validation, sentiment, topics, summary, event_reaction), 1):
        status, count = "skipped", None
        if not failed:
            try:
                status, count = "ok", stage()
            except Exception:
                status, failed = "failed", True
                spark.createDataFrame([(traceback.format_exc(),)], "error string").coalesce(1) \
                    .write.text(f"{out}/errors/{stage.__name__}")
        rows.append((step, stage.__name__, status, count))
    return spark.createDataFrame(rows, "step int, stage string, status string, rows_out bigint")

VALIDATE_SILVER_SQL = f"""
WITH c AS (
  SELECT count(*) AS total_rows,
         count(*) FILTER (WHERE post_id IS NULL) AS null_post_ids,
         count(*) FILTER (WHERE text_clean IS NULL) AS null_texts,
         count(*) - (count(DISTINCT post_id)
                     + CASE WHEN count(*) FILTER (WHERE post_id IS NULL) > 0 THEN 1 ELSE 0 END)
           AS duplicate_ids,
         count(*) FILTER (WHERE text_clean IS NOT NULL
                          AND regexp_matches(text_clean, '^{sql_parts.SQL_WS}*$')) AS blank_texts,
         count(*) FILTER (WHERE lower(is_valid) = 'true') AS valid_rows
  FROM silver_posts)
SELECT CAST([] AS VARCHAR[]) AS missing_columns, total_rows, null_post_ids, null_texts,
       duplicate_ids, blank_texts, valid_rows,
       CASE WHEN total_rows = 0 THEN 'empty' WHEN null_post_ids > 0 THEN 'null_post_id'
            WHEN null_texts > 0 THEN 'null_text' WHEN duplicate_ids > 0 THEN 'duplicate_ids'
            WHEN blank_texts > 0 THEN 'blank_text' END AS first_failure
FROM c
"""

RULE_TOPIC_SQL = """
WITH t AS (SELECT post_id, text_clean, lower(coalesce(text_clean, '')) AS x FROM silver_posts)
SELECT post_id, text_clean,
  CAST(CASE
    WHEN contains(x, 'mbappe') OR contains(x, 'pulisic') OR contains(x, 'ronaldo')
      OR contains(x, 'messi') THEN 3
    WHEN contains(x, 'goal') OR contains(x, 'score') OR contains(x, 'win')
      OR contains(x, 'bring it home') THEN 8
    WHEN contains(x, 'england') OR contains(x, 'france') OR contains(x, 'italy')
      OR contains(x, 'ecuador') THEN 2
    WHEN contains(x, 'fan') OR contains(x, 'supporters') OR contains(x, 'passion') THEN 4
    WHEN contains(x, 'armband') OR contains(x, 'fine') OR contains(x, 'yellow card')
      OR contains(x, 'red card') OR contains(x, 'referee') OR contains(x, 'var')
      OR contains(x, 'offside') THEN 5
    WHEN contains(x, 'climate') OR contains(x, 'netzero') OR contains(x, 'fossil') THEN 6
    WHEN contains(x, 'crypto') OR contains(x, 'web3') OR contains(x, 'ebay') THEN 7
    WHEN contains(x, 'qatar') OR contains(x, 'worldcup2022') OR contains(x, 'fifaworldcup')
      OR contains(x, 'world cup') THEN 1
    ELSE 0 END AS INTEGER) AS topic_id,
  CASE
    WHEN contains(x, 'mbappe') OR contains(x, 'pulisic') OR contains(x, 'ronaldo')
      OR contains(x, 'messi') THEN 'joueurs'
    WHEN contains(x, 'goal') OR contains(x, 'score') OR contains(x, 'win')
      OR contains(x, 'bring it home') THEN 'victoire / performance'
    WHEN contains(x, 'england') OR contains(x, 'france') OR contains(x, 'italy')
      OR contains(x, 'ecuador') THEN 'équipes nationales'
    WHEN contains(x, 'fan') OR contains(x, 'supporters') OR contains(x, 'passion')
      THEN 'supporters / ambiance'
    WHEN contains(x, 'armband') OR contains(x, 'fine') OR contains(x, 'yellow card')
      OR contains(x, 'red card') OR contains(x, 'referee') OR contains(x, 'var')
      OR contains(x, 'offside') THEN 'polémique / arbitrage'
    WHEN contains(x, 'climate') OR contains(x, 'netzero') OR contains(x, 'fossil')
      THEN 'climat / politique'
    WHEN contains(x, 'crypto') OR contains(x, 'web3') OR contains(x, 'ebay')
      THEN 'promotion / publicité'
    WHEN contains(x, 'qatar') OR contains(x, 'worldcup2022') OR contains(x, 'fifaworldcup')
      OR contains(x, 'world cup') THEN 'coupe du monde / qatar'
    ELSE 'autre' END AS topic_label,
  'rule_based_fallback' AS topic_method
FROM t
"""

TOP_TOPICS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY topic_post_count DESC, topic_method, topic_id,
                                     topic_label) AS INTEGER) AS rank, *
FROM (SELECT topic_id, topic_label, topic_method, count(post_id) AS topic_post_count,
             avg(sentiment_score) AS avg_sentiment_score
      FROM enriched_posts
      WHERE topic_id IS NOT NULL AND topic_label IS NOT NULL AND topic_method IS NOT NULL
      GROUP BY ALL)
"""


def _ranked_sql(value: str, k: int, where: str = "") -> str:
    return f"""
SELECT match_id, rank, {value}, n FROM (
  SELECT match_id, {value}, n,
         CAST(row_number() OVER (PARTITION BY match_id ORDER BY n DESC, {value}) AS INTEGER)
           AS rank
  FROM (SELECT match_id, {value}, count(*) AS n FROM enriched_posts
        WHERE match_id IS NOT NULL AND {value} IS NOT NULL {where} GROUP BY ALL))
WHERE rank <= {k}
"""


TOP_VISIBLE_TOPICS_SQL = _ranked_sql("topic_label", 5)
TOP_NEGATIVE_TOPICS_SQL = _ranked_sql("topic_label", 3, "AND sentiment_label = 'négatif'")
TOP_SOURCES_SQL = _ranked_sql("source", 5)

# Plain range join between events and posts of the same match.
_PAIRS_SQL = f"""
WITH p AS (
  SELECT post_id, match_id, topic_label, {sql_parts.label_value('sentiment_label')} AS v,
         {sql_parts.iso_ts('created_at')} AS ts
  FROM enriched_posts),
e AS (SELECT event_id, match_id, event_time AT TIME ZONE 'UTC' AS t FROM match_timeline),
w AS (SELECT unnest([2, 5, 15]) AS window_minutes),
pairs AS (
  SELECT e.event_id, w.window_minutes, p.post_id, p.match_id, p.ts, p.v, p.topic_label,
         CASE WHEN p.ts < e.t THEN 'before' ELSE 'after' END AS side
  FROM e JOIN p ON p.match_id = e.match_id
  JOIN w ON p.ts >= e.t - to_minutes(w.window_minutes) AND p.ts < e.t + to_minutes(w.window_minutes))
"""

EVENT_WINDOW_JOIN_SQL = _PAIRS_SQL + """
SELECT event_id, match_id, post_id, side, ts AS created_at FROM pairs WHERE window_minutes = 15
"""

_SIDES_SQL = _PAIRS_SQL + """,
sides AS (
  SELECT m.event_id, w.window_minutes,
         count(pr.post_id) FILTER (WHERE pr.side = 'before') AS posts_before,
         count(pr.post_id) FILTER (WHERE pr.side = 'after') AS posts_after,
         coalesce(sum(pr.v) FILTER (WHERE pr.side = 'before'), 0) AS v_before,
         coalesce(sum(pr.v) FILTER (WHERE pr.side = 'after'), 0) AS v_after
  FROM match_timeline m CROSS JOIN w
  LEFT JOIN pairs pr ON pr.event_id = m.event_id AND pr.window_minutes = w.window_minutes
  GROUP BY m.event_id, w.window_minutes),
fig AS (
  SELECT *,
    CASE WHEN posts_before = 0 THEN (CASE WHEN posts_after > 0 THEN 1.0 ELSE 0.0 END)
         ELSE (posts_after - posts_before)::DOUBLE / posts_before END AS vd,
    CASE WHEN posts_before > 0 THEN v_before::DOUBLE / posts_before ELSE 0.0 END AS mb,
    CASE WHEN posts_after > 0 THEN v_after::DOUBLE / posts_after ELSE 0.0 END AS ma
  FROM sides),
graded AS (
  SELECT *, ma - mb AS sd,
    CASE WHEN vd >= 0.5 AND abs(ma - mb) >= 0.4 THEN 'forte'
         WHEN vd >= 0.2 OR abs(ma - mb) >= 0.25 THEN 'moyenne' ELSE 'faible' END AS grade
  FROM fig)
"""

EVENT_REACTION_WINDOW_SWEEP_SQL = _SIDES_SQL + f"""
SELECT event_id, CAST(window_minutes AS INTEGER) AS window_minutes, posts_before, posts_after,
       {sql_parts.round3('vd')} AS volume_delta, {sql_parts.round3('sd')} AS sentiment_delta,
       grade AS correlation_strength
FROM graded
"""


EVENT_REACTION_CHANCE_SQL = _SIDES_SQL + f""",
talk AS (
  SELECT match_id, {sql_parts.iso_ts('created_at')} AS ts,
         {sql_parts.label_value('sentiment_label')} AS v
  FROM enriched_posts
  WHERE match_id IS NOT NULL AND {sql_parts.iso_ts('created_at')} IS NOT NULL),
minutes AS (
  SELECT DISTINCT match_id, date_trunc('minute', ts) + to_minutes(k::INTEGER) AS t
  FROM talk, range(-16, 17) AS r(k)),
moments AS (
  SELECT m.match_id, m.t,
         count(*) FILTER (WHERE ts < t) AS b, count(*) FILTER (WHERE ts >= t) AS a,
         avg(v) FILTER (WHERE ts < t) AS vb, avg(v) FILTER (WHERE ts >= t) AS va
  FROM minutes m JOIN talk ON talk.match_id = m.match_id
    AND ts >= t - INTERVAL 15 MINUTE AND ts < t + INTERVAL 15 MINUTE
  GROUP BY ALL),
calm AS (
  SELECT match_id, CASE WHEN b = 0 THEN 1.0 ELSE (a - b)::DOUBLE / b END AS volume,
         abs(coalesce(va, 0) - coalesce(vb, 0)) AS mood
  FROM moments WHERE NOT EXISTS (
    FROM match_timeline e WHERE e.match_id = moments.match_id
      AND e.event_time AT TIME ZONE 'UTC' > t - INTERVAL 15 MINUTE
      AND e.event_time AT TIME ZONE 'UTC' < t + INTERVAL 15 MINUTE))
SELECT e.event_id, e.match_id, e.event_type, {sql_parts.round3('any_value(g.vd)')} AS volume_delta,
       {sql_parts.round3('any_value(g.sd)')} AS sentiment_delta,
       any_value(g.grade) AS correlation_strength, count(c.volume) AS calm_moments,
       CASE WHEN any_value(e.event_time) IS NOT NULL THEN
         (1 + count(*) FILTER (WHERE c.volume >= g.vd - 1e-9)) / (1 + count(c.volume)) END
         AS volume_p,
       CASE WHEN any_value(e.event_time) IS NOT NULL THEN
         (1 + count(*) FILTER (WHERE c.mood >= abs(g.sd) - 1e-9)) / (1 + count(c.volume)) END
         AS sentiment_p
FROM match_timeline e JOIN graded g ON g.event_id = e.event_id AND g.window_minutes = 15
LEFT JOIN calm c ON c.match_id = e.match_id
GROUP BY e.event_id, e.match_id, e.event_type
"""


def _short2(x: str) -> str:
    """SQL: a mean rounded half to even at 2 places, in shortest decimal form."""
    r = f"(CAST(round_even(({x}) * 100.0, 0) AS BIGINT))"
    frac = f"rtrim(lpad(CAST(abs({r}) % 100 AS VARCHAR), 2, '0'), '0')"
    return (f"((CASE WHEN ({x}) < 0 THEN '-' ELSE '' END) || CAST(abs({r}) // 100 AS VARCHAR)"
            f" || '.' || (CASE WHEN {frac} = '' THEN '0' ELSE {frac} END))")


EVENT_REACTION_REPORT_SQL = _SIDES_SQL + f""",
topics AS (
  SELECT event_id, side, topic_label, count(*) AS n FROM pairs
  WHERE window_minutes = 15 AND topic_label IS NOT NULL GROUP BY ALL),
dom AS (
  SELECT event_id, side, topic_label FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id, side ORDER BY n DESC, topic_label) AS r
    FROM topics) WHERE r = 1)
SELECT m.match_id, m.event_id, m.event_time AT TIME ZONE 'UTC' AS event_time, m.event_minute,
       m.event_type,
       m.description AS event_description, 15 AS window_minutes,
       g.posts_before, g.posts_after,
       {sql_parts.round3('g.vd')} AS volume_delta, {sql_parts.round3('g.mb')} AS sentiment_before,
       {sql_parts.round3('g.ma')} AS sentiment_after, {sql_parts.round3('g.sd')} AS sentiment_delta,
       coalesce(db.topic_label, 'aucun') AS dominant_topic_before,
       coalesce(da.topic_label, 'aucun') AS dominant_topic_after,
       g.grade AS correlation_strength,
       'Après l''événement ''' || coalesce(m.event_type, 'nan') || ''' à la minute '
         || coalesce(CAST(m.event_minute AS VARCHAR), 'nan') || ', le volume passe de '
         || g.posts_before || ' à ' || g.posts_after
         || ' posts dans une fenêtre de 15 minutes. L''indice de sentiment évolue de '
         || (CASE WHEN g.posts_before > 0 THEN {_short2('g.mb')} ELSE '0' END) || ' à '
         || (CASE WHEN g.posts_after > 0 THEN {_short2('g.ma')} ELSE '0' END)
         || '. Le sujet dominant après l''événement est '''
         || coalesce(da.topic_label, 'aucun') || '''.' AS explanation
FROM match_timeline m
JOIN graded g ON g.event_id = m.event_id AND g.window_minutes = 15
LEFT JOIN dom db ON db.event_id = m.event_id AND db.side = 'before'
LEFT JOIN dom da ON da.event_id = m.event_id AND da.side = 'after'
"""

EVENT_EXPLANATION_SQL = f"SELECT event_id, explanation FROM ({EVENT_REACTION_REPORT_SQL})"

HEAD_POSTS_SQL = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY file_row) AS position, post_id, source, created_at,
         match_name, text_clean, language, language_group, is_valid
  FROM (SELECT row_number() OVER () AS file_row, * FROM silver_posts)
  WHERE lower(is_valid) = 'true' AND text_clean IS NOT NULL
    AND NOT regexp_matches(text_clean, '^{sql_parts.SQL_WS}*$'))
WHERE position <= 3000
"""

MATCH_REACTION_SUMMARY_SQL = f"""
SELECT match_id, count(*) AS events,
       count(*) FILTER (WHERE correlation_strength = 'forte') AS strong_events,
       count(*) FILTER (WHERE correlation_strength = 'moyenne') AS medium_events,
       count(*) FILTER (WHERE correlation_strength = 'faible') AS weak_events,
       avg(volume_delta) AS mean_volume_delta, avg(sentiment_delta) AS mean_sentiment_delta
FROM ({EVENT_REACTION_REPORT_SQL}) WHERE match_id IS NOT NULL GROUP BY match_id
"""

LABEL_TOPICS_SQL = """
WITH e AS (SELECT topic_id, text_clean FROM enriched_posts
           WHERE topic_method = 'embedding_clusters'),
classes AS (SELECT DISTINCT topic_id FROM e),
toks AS (
  SELECT topic_id, unnest(regexp_extract_all(lower(coalesce(text_clean, '')),
                                             '[\\p{L}\\p{N}_]{2,}')) AS token FROM e),
n_tc AS (SELECT topic_id, token, count(*) AS n FROM toks GROUP BY ALL),
w AS (
  SELECT topic_id, token,
         n * ln(1 + ((SELECT sum(n) FROM n_tc)::DOUBLE / (SELECT count(*) FROM classes))
                    / sum(n) OVER (PARTITION BY token)) AS weight
  FROM n_tc),
top AS (
  SELECT topic_id, token,
         row_number() OVER (PARTITION BY topic_id ORDER BY weight DESC, token) AS r
  FROM w),
names AS (
  SELECT topic_id, string_agg(token, ' / ' ORDER BY r) AS label FROM top WHERE r <= 4
  GROUP BY topic_id)
SELECT CAST(c.topic_id AS INTEGER) AS topic_id,
       CASE WHEN c.topic_id = -1 OR n.label IS NULL THEN 'autre' ELSE n.label END AS topic_label
FROM classes c LEFT JOIN names n ON n.topic_id = c.topic_id
"""


def _counts_list_sql(value: str, k: int | None, where: str = "") -> str:
    limit = f"WHERE r <= {k}" if k else ""
    return f"""
SELECT match_id, list(struct_pack(label := {value}, n := n) ORDER BY r) AS l FROM (
  SELECT match_id, {value}, n,
         row_number() OVER (PARTITION BY match_id ORDER BY n DESC, {value}) AS r
  FROM (SELECT match_id, {value}, count(*) AS n FROM enriched_posts
        WHERE match_id IS NOT NULL AND {value} IS NOT NULL {where} GROUP BY ALL)) {limit}
GROUP BY match_id"""


TREND_CONTEXT_SQL = f"""
WITH base AS (
  SELECT match_id, min({sql_parts.iso_ts('created_at')}) AS start_date,
         max({sql_parts.iso_ts('created_at')}) AS end_date, count(*) AS total_posts
  FROM enriched_posts WHERE match_id IS NOT NULL GROUP BY match_id),
names AS (
  SELECT match_id, match_name FROM (
    SELECT match_id, match_name,
           row_number() OVER (PARTITION BY match_id ORDER BY count(*) DESC, match_name) AS r
    FROM enriched_posts WHERE match_id IS NOT NULL AND match_name IS NOT NULL
    GROUP BY match_id, match_name) WHERE r = 1),
sc AS ({_counts_list_sql('sentiment_label', None)}),
tt AS ({_counts_list_sql('topic_label', 5)}),
nt AS ({_counts_list_sql('topic_label', 3, "AND sentiment_label = 'négatif'")}),
ts AS ({_counts_list_sql('source', 5)})
SELECT b.match_id, n.match_name, b.start_date, b.end_date, b.total_posts,
       coalesce(sc.l, CAST([] AS STRUCT(label VARCHAR, n BIGINT)[])) AS sentiment_counts,
       coalesce(sc.l[1].label, 'non disponible') AS dominant_sentiment,
       coalesce(tt.l, CAST([] AS STRUCT(label VARCHAR, n BIGINT)[])) AS top_topics,
       coalesce(nt.l, CAST([] AS STRUCT(label VARCHAR, n BIGINT)[])) AS negative_topics,
       coalesce(ts.l, CAST([] AS STRUCT(label VARCHAR, n BIGINT)[])) AS top_sources
FROM base b LEFT JOIN names n USING (match_id) LEFT JOIN sc USING (match_id)
LEFT JOIN tt USING (match_id) LEFT JOIN nt USING (match_id) LEFT JOIN ts USING (match_id)
"""

ACTIVITY_BURSTS_SQL = f"""
WITH p AS (
  SELECT match_id, {sql_parts.iso_ts('created_at')} AS ts FROM enriched_posts
  WHERE match_id IS NOT NULL AND {sql_parts.iso_ts('created_at')} IS NOT NULL),
m AS (
  SELECT DISTINCT match_id, date_trunc('minute', ts) - to_minutes(k) AS minute
  FROM p CROSS JOIN range(15) r(k)),
counted AS (
  SELECT m.match_id, m.minute, count(*) FILTER (WHERE p.ts >= m.minute) AS after,
         count(*) FILTER (WHERE p.ts < m.minute) AS before
  FROM m JOIN p ON p.match_id = m.match_id AND p.ts >= m.minute - INTERVAL 15 MINUTE
                AND p.ts < m.minute + INTERVAL 15 MINUTE
  GROUP BY m.match_id, m.minute),
hot AS (
  SELECT *, minute - to_minutes(row_number() OVER (PARTITION BY match_id ORDER BY minute)) AS run
  FROM counted WHERE after >= 5 AND after >= 1.5 * before),
b AS (
  SELECT match_id, min(minute) AS start_ts, max(minute) AS end_ts, max(after) AS peak_posts,
         min(minute) FILTER (WHERE after = top) AS peak_ts
  FROM (SELECT *, max(after) OVER (PARTITION BY match_id, run) AS top FROM hot)
  GROUP BY match_id, run)
SELECT match_id, start_ts, end_ts, peak_ts, peak_posts,
       coalesce((SELECT list(event_id ORDER BY event_id) FROM match_timeline t
                 WHERE t.match_id = b.match_id AND t.event_time >= b.start_ts
                   AND t.event_time < b.end_ts + INTERVAL 15 MINUTE), []) AS event_ids
FROM b
"""
