"""Match events that a post's time and its words both point to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchpulse.functions.text import clean_text, parse_iso_timestamp, split_tokens

LIVE_TAG_COLUMNS = ["post_id", "created_at", "text_clean", "event_id", "match_id", "event_type",
                    "shared_words"]
_MICROS_PER_MINUTE = 60_000_000


def live_event_tags(silver: DataFrame, events: DataFrame, minutes: int = 15) -> DataFrame:
    """Tag each post with the event of the last ``minutes`` that shares most words with it.

    Words are compared whole, after both texts were cleaned alike.  Ties go to the
    latest event, then to the smallest event id.  Posts and events meet in time bins as
    wide as the window, so a post is compared with the events of two bins at most; a
    post that no event fits keeps its row with nulls and 0 shared words.
    """
    width = minutes * _MICROS_PER_MINUTE
    at = F.unix_micros("event_time")
    known = events.where("event_time IS NOT NULL").select(
        "event_id", "match_id", "event_type", "event_time", at.alias("at"),
        F.array_distinct(split_tokens(clean_text(F.col("description")))).alias("said"),
        F.explode(F.array(F.floor(at / width), F.floor(at / width) + 1)).alias("bin"))
    # One row per bin, with the events that may fit a post there.
    bins = known.groupBy("bin").agg(F.collect_list(F.struct(
        "at", "event_id", "match_id", "event_type", "said")).alias("near"))
    posts = silver.select("post_id", parse_iso_timestamp(F.col("created_at")).alias("created_at"),
                          "text_clean")
    time = F.unix_micros("created_at")
    fitting = F.filter("near", lambda e: (e["at"] <= time) & (time < e["at"] + width))
    words = split_tokens("text_clean")
    ranked = F.transform(fitting, lambda e: F.struct(
        F.size(F.array_intersect(e["said"], F.col("words"))).cast("bigint").alias("shared"),
        e["at"].alias("at"), e["event_id"].alias("event_id"), e["match_id"].alias("match_id"),
        e["event_type"].alias("event_type")))

    def better(a, b):
        first = (b["shared"] > a["shared"]) | ((b["shared"] == a["shared"]) & (
            (b["at"] > a["at"]) | ((b["at"] == a["at"]) & (b["event_id"] < a["event_id"]))))
        return F.when(a.isNull() | first, b).otherwise(a)
    best = F.aggregate(F.filter("ranked", lambda e: e["shared"] > 0),
                       F.lit(None).cast("struct<shared: bigint, at: bigint, event_id: string, "
                                        "match_id: string, event_type: string>"), better)
    return posts.withColumn("bin", F.floor(time / width)).join(bins, "bin", "left") \
        .withColumn("words", words).withColumn("ranked", ranked).withColumn("best", best).select(
            "post_id", "created_at", "text_clean", "best.event_id", "best.match_id",
            "best.event_type", F.coalesce("best.shared", F.lit(0)).alias("shared_words"))
