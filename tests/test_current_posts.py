"""The current post table against a dictionary, in any order and across restarts."""

import json
import os

from pyspark.sql import functions as F

from pitchpulse.functions.text import clean_text
from pitchpulse.operators.current_posts import VERSION_FIELDS, current_posts, mood_counts


def expected(spark, msgs):
    """Row by row, the last version of every post in message order."""
    posts, bad = {}, 0
    rows = msgs.where("topic = 'raw_posts'").collect()
    for m in sorted(rows, key=lambda m: (m["timestamp"], m["partition"], m["offset"])):
        try:
            value = json.loads(m["value"] or "null")
        except json.JSONDecodeError:
            value = None
        if not isinstance(value, dict) or value.get("Unnamed: 0") is None:
            bad += 1
            continue
        old = posts.get(int(value["Unnamed: 0"]), (None, 0, m["timestamp"]))
        posts[int(value["Unnamed: 0"])] = (value, old[1] + 1, old[2], m["timestamp"])
    texts = spark.createDataFrame([(i, p[0].get("Tweet")) for i, p in posts.items()],
                                  "post_id long, t string")
    clean = dict(map(tuple, texts.select("post_id", clean_text(F.col("t"))).collect()))
    return sorted((i, p[0].get("Date Created"), p[0].get("Tweet"), clean[i], *p[1:])
                  for i, p in posts.items() if clean[i] is not None and len(clean[i]) >= 5), bad


def rows(table):
    return sorted(map(tuple, current_posts(table.read()).select(
        "post_id", "created_at", "text_raw", "text_clean", "versions", "first_seen",
        "last_seen").collect()))


def test_signs_take_posts_back(spark, odd):
    """Made-up posts: the old version of one leaves its hour, the new one enters another."""
    clock = spark.createDataFrame([(1, "A vs B", "Goal", "Kim Doe", "A")],
                                  "event_order int, match string, event_type string, player string, team string")
    clock = clock.withColumn("event_time", F.lit("00:10"))
    rows = [(1, "2030-11-19 10:05:00+00:00", -1), (1, "2030-11-19 11:05:00+00:00", 1),
            (2, "2030-11-19 11:09:00+00:00", 1)]
    known = spark.createDataFrame(rows, "post_id long, day string, sign int").select(
        "post_id", F.from_json(F.to_json(F.struct(F.col("day").alias("created_at"))), VERSION_FIELDS)
        .alias("newest"), F.lit("what a night kim doe").alias("text_clean"),
        F.lit(1).cast("long").alias("versions"), F.current_timestamp().alias("first_seen"),
        F.current_timestamp().alias("last_seen"), "sign")
    lexicon = spark.read.parquet(f"{odd}/sentiment_lexicon.parquet")
    found = mood_counts(known, lexicon, clock).orderBy("hour_ts").collect()
    assert [r["post_count"] for r in found] == [-1, 2]
