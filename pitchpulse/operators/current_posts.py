"""One current row per post from a topic that repeats every post again and again.

What is known of a post is its newest version, how many versions there were and
when they came.  Joining two such rows gives another, in any order, so a batch of
messages can be added to the stored rows whenever it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchpulse.functions.labels import NEGATIVE_EN, NEUTRAL_EN, POSITIVE_EN, round_half_even
from pitchpulse.functions.text import (clean_text, hour_floor, long_enough, match_slug,
                                       parse_iso_timestamp)
from pitchpulse.operators.event_tagging import first_match_event
from pitchpulse.operators.lexicon import lexicon_sentiment

VERSION_FIELDS = ("timestamp TIMESTAMP, partition INT, offset BIGINT, created_at STRING, "
                  "source STRING, number_of_likes BIGINT, text_raw STRING")
KNOWN_POSTS = (f"post_id BIGINT, newest STRUCT<{VERSION_FIELDS}>, text_clean STRING, "
               "versions BIGINT, first_seen TIMESTAMP, last_seen TIMESTAMP")
CURRENT_COLUMNS = ["post_id", "created_at", "source", "number_of_likes", "text_raw",
                   "text_clean", "versions", "first_seen", "last_seen"]


def join_versions(known: DataFrame) -> DataFrame:
    """Join all rows of a post: the newest version stays, counts add up.

    The newest version has the latest time, then the higher partition, then the
    higher offset.
    """
    best = F.max(F.struct("newest", "text_clean"))
    return known.groupBy("post_id").agg(
        best.alias("_best"), F.sum("versions").alias("versions"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")) \
        .select("post_id", "_best.newest", "_best.text_clean", "versions", "first_seen",
                "last_seen")


def post_versions(decoded: DataFrame) -> DataFrame:
    """What one batch of decoded messages says about each post that it names."""
    fields = [f.split()[0] for f in VERSION_FIELDS.split(", ")]
    single = decoded.where("is_object AND post_id IS NOT NULL").select(
        "post_id", F.struct(*fields).alias("newest"),
        F.lit(None).cast("string").alias("text_clean"), F.lit(1).cast("bigint").alias("versions"),
        F.col("timestamp").alias("first_seen"),
        F.col("timestamp").alias("last_seen"))
    # Only the newest version of a batch is cleaned.
    return join_versions(single).withColumn("text_clean", clean_text(F.col("newest.text_raw")))


def unusable(decoded: DataFrame) -> DataFrame:
    """Messages that are no JSON object or name no post."""
    return decoded.where("NOT is_object OR post_id IS NULL") \
        .select("topic", "partition", "offset", "timestamp", "value")


def current_posts(known: DataFrame, *more: str) -> DataFrame:
    """The current row of every post whose cleaned text has at least five characters.

    ``more`` names further columns of ``known`` to keep.
    """
    return known.where(long_enough("text_clean")).select("*", "newest.*") \
        .select(*CURRENT_COLUMNS, *more)


def mood_counts(known: DataFrame, lexicon: DataFrame, clock: DataFrame) -> DataFrame:
    """Current posts per hour, match and lexicon label.

    A row of ``known`` counts as often as its column ``sign`` says, if there is one: -1
    takes a post back.

    Posts without a parseable time, or that no event of the sheet fits, count nowhere.
    """
    if "sign" not in known.columns:
        known = known.withColumn("sign", F.lit(1))
    scored = first_match_event(lexicon_sentiment(current_posts(known, "sign"), lexicon), clock,
                               "text_clean", "_event")
    label, one = F.col("sentiment_label"), F.col("sign").cast("bigint")

    def count(name: str, condition):
        return F.sum(F.when(condition, one).otherwise(0)).alias(name)
    return scored.select(hour_floor(parse_iso_timestamp(F.col("created_at"))).alias("hour_ts"),
                         match_slug(F.col("_event.match")).alias("match_id"), "sentiment_label",
                         "sign") \
        .where("hour_ts IS NOT NULL AND match_id IS NOT NULL").groupBy("hour_ts", "match_id") \
        .agg(F.sum(one).alias("post_count"), count("positive_count", label == POSITIVE_EN),
             count("neutral_count", label == NEUTRAL_EN),
             count("negative_count", label == NEGATIVE_EN))


def add_counts(counts: DataFrame) -> DataFrame:
    """Hourly rows from counts that add up; an hour without posts has no row."""
    names = ["post_count", "positive_count", "neutral_count", "negative_count"]
    mood = (F.col("positive_count") - F.col("negative_count")) / F.col("post_count")
    return counts.groupBy("hour_ts", "match_id").agg(*[F.sum(n).alias(n) for n in names]) \
        .where("post_count > 0").withColumn("avg_sentiment", round_half_even(mood, 3))
