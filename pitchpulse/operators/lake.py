"""The lake flow: raw posts to silver, NLP posts and gold posts.

Every step is a narrow transformation (no shuffle): cleaning, lexicon
scoring, language detection and event tagging all work row by row, with the
lexicon and event sheet shipped to tasks as bounded scalar values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchpulse.functions.labels import language_group
from pitchpulse.functions.text import clean_text, long_enough, parse_iso_timestamp
from pitchpulse.operators.event_tagging import first_match_event
from pitchpulse.operators.language import with_stopword_language
from pitchpulse.operators.lexicon import lexicon_sentiment
from pitchpulse.sources.messages import RAW_COLUMNS, RAW_HEADERS

SILVER_COLUMNS = ["post_id", "created_at", "source", "number_of_likes", "text_raw", "text_clean"]
NLP_POST_COLUMNS = ["post_id", "created_at", "source", "number_of_likes", "text_clean",
                    "language", "topic", "sentiment_label", "sentiment_score", "processed_at"]
GOLD_COLUMNS = ["post_id", "created_at", "text_clean", "language", "sentiment_label",
                "sentiment_score", "topic", "likes", "source", "match_name", "team", "player",
                "event_type", "processed_at"]
ENRICH_SILVER_COLUMNS = ["post_id", "source", "created_at", "match_name", "text_clean",
                         "language", "language_group", "is_valid"]
UNKNOWN = "unknown"


def normalize_raw_columns(raw: DataFrame) -> DataFrame:
    """Accept the collected file's original headers as well as snake case."""
    renames = {h: c for h, c in zip(RAW_HEADERS, RAW_COLUMNS) if h in raw.columns}
    return raw.withColumnsRenamed(renames) if renames else raw


def cleaned_long_enough(text: Column) -> Column:
    """Generator column: the cleaned text, or no row when it is too short.

    Used with ``select``/``withColumn`` it keeps a row only when its cleaned
    text has at least five characters.  The text is cleaned once, into a
    one-element array that is filtered and exploded; filtering on a derived
    column instead would be pushed below the projection and clean twice.
    """
    return F.explode(F.filter(F.array(clean_text(text)), lambda t: long_enough(t)))


def raw_to_silver(raw: DataFrame, keep_short: bool = False) -> DataFrame:
    """Rename raw columns, clean the text, and drop texts under 5 characters."""
    r = normalize_raw_columns(raw)
    text = clean_text(F.col("tweet")) if keep_short else cleaned_long_enough(F.col("tweet"))
    return r.select(
        F.col("row_index").cast("bigint").alias("post_id"),
        F.col("date_created").alias("created_at"),
        F.col("source_of_tweet").alias("source"),
        F.col("number_of_likes").cast("bigint").alias("number_of_likes"),
        F.col("tweet").alias("text_raw"),
        text.alias("text_clean"),
    )


def decoded_to_silver(decoded: DataFrame) -> DataFrame:
    """Silver rows from decoded messages that are JSON objects."""
    return (decoded.filter(F.col("is_object"))
            .withColumn("text_clean", cleaned_long_enough(F.col("text_raw")))
            .select(*SILVER_COLUMNS))


def cleaning_counters(decoded: DataFrame) -> DataFrame:
    """One row: messages read, quarantined, skipped as short and saved."""
    d = decoded.withColumn("_long", long_enough(clean_text(F.col("text_raw"))))
    short = F.col("is_object") & ~F.col("_long")
    saved = F.col("is_object") & F.col("_long")
    return d.agg(
        F.count(F.lit(1)).alias("messages_read"),
        F.count_if(~F.col("is_object")).alias("quarantined"),
        F.count_if(short).alias("skipped_short"),
        F.count_if(saved).alias("saved"),
    )


def run_timestamp(run_ts) -> Column:
    """The run time as a literal, or the query's start time when None."""
    return F.current_timestamp() if run_ts is None else F.lit(run_ts).cast("timestamp")


def nlp_posts(silver: DataFrame, lexicon: DataFrame, run_ts=None,
              detect_language=None, topic: Column | None = None) -> DataFrame:
    """Language, lexicon sentiment and a placeholder topic for silver posts.

    ``detect_language`` maps a DataFrame to one with a ``language`` column;
    it defaults to the training-free function-word detector.  ``topic``
    defaults to ``unknown``.  Likes default to 0.
    """
    detect = detect_language or with_stopword_language
    scored = detect(lexicon_sentiment(silver, lexicon))
    return scored.select(
        "post_id", "created_at", "source",
        F.coalesce(F.col("number_of_likes"), F.lit(0)).cast("bigint").alias("number_of_likes"),
        "text_clean",
        F.coalesce(F.col("language"), F.lit(UNKNOWN)).alias("language"),
        (topic if topic is not None else F.lit(UNKNOWN)).alias("topic"),
        "sentiment_label", "sentiment_score",
        run_timestamp(run_ts).alias("processed_at"),
    )


def gold_posts(posts: DataFrame, clock: DataFrame) -> DataFrame:
    """Gold rows: posts tagged with their first matching sheet event.

    Language and topic default to ``unknown`` and likes to 0; event columns
    are null when no event matches; ``created_at`` becomes a UTC timestamp,
    null when it is not an ISO date-time.
    """
    tagged = first_match_event(posts, clock, "text_clean", "_ev")
    return tagged.select(
        F.col("post_id").cast("bigint").alias("post_id"),
        parse_iso_timestamp(F.col("created_at")).alias("created_at"),
        "text_clean",
        F.coalesce(F.col("language"), F.lit(UNKNOWN)).alias("language"),
        "sentiment_label", "sentiment_score",
        F.coalesce(F.col("topic"), F.lit(UNKNOWN)).alias("topic"),
        F.coalesce(F.col("number_of_likes"), F.lit(0)).cast("int").alias("likes"),
        "source",
        F.col("_ev.match").alias("match_name"),
        F.col("_ev.team").alias("team"),
        F.col("_ev.player").alias("player"),
        F.col("_ev.event_type").alias("event_type"),
        "processed_at",
    )


def lake_to_enrich_silver(silver: DataFrame, clock: DataFrame, default_match: str | None = None,
                          detect_language=None) -> DataFrame:
    """Give lake silver rows the columns enrichment requires.

    ``silver`` holds every cleaned row, short ones included.  The match is
    that of the first matching sheet event, else ``default_match``; validity
    is the five-character rule.
    """
    detect = detect_language or with_stopword_language
    tagged = detect(first_match_event(silver, clock, "text_clean", "_ev"), "text_clean", "_lang")
    lang = F.col("_lang")
    return tagged.select(
        F.col("post_id").cast("string").alias("post_id"),
        "source", "created_at",
        F.coalesce(F.col("_ev.match"), F.lit(default_match).cast("string")).alias("match_name"),
        "text_clean",
        lang.alias("language"),
        language_group(lang).alias("language_group"),
        F.when(long_enough("text_clean"), F.lit("True")).otherwise(F.lit("False")).alias("is_valid"),
    )
