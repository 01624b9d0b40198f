"""Moments when talk about a match suddenly swells, and the events that may explain them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchpulse.functions.text import parse_iso_timestamp

BURST_COLUMNS = ["match_id", "start_ts", "end_ts", "peak_ts", "peak_posts", "event_ids"]
# Microseconds.
MINUTE, DAY = 60_000_000, 86_400_000_000


def hot_minutes(posts: DataFrame, width: int, min_posts: int, growth: float) -> DataFrame:
    """Spans of minutes in which a match was talked about far more than right before.

    A post counts towards the next ``width`` minutes of every minute shortly before
    it, and towards the last ``width`` minutes of every minute shortly after.  Where
    these stretches begin and end, the two counts change, so running sums over the
    changes give both counts for all minutes; between two changes they are constant.
    Posts are counted per minute first, which leaves a busy match few rows.

    Returns ``match_id``, ``minute`` (minutes since 1970) and ``until`` (the first
    minute after the span) with the posts ``after`` and the number of the unbroken
    ``run`` that the span belongs to.
    """
    def change(at: int, after: int, before: int):
        n = F.col("n")
        return F.struct((F.col("minute") + at).alias("minute"), (n * after).alias("after"),
                        (n * before).alias("before"))
    at = F.unix_micros(parse_iso_timestamp(F.col("created_at")))
    counts = posts.select("match_id", F.floor(at / MINUTE).alias("minute")) \
        .where("match_id IS NOT NULL AND minute IS NOT NULL") \
        .groupBy("match_id", "minute").agg(F.count("*").alias("n"))
    changes = counts.select("match_id", F.inline(F.array(
        change(1 - width, 1, 0), change(1, -1, 1), change(1 + width, 0, -1)))) \
        .groupBy("match_id", "minute").agg(F.sum("after").alias("after"),
                                           F.sum("before").alias("before"))
    order = Window.partitionBy("match_id").orderBy("minute")
    spans = changes.select(
        "match_id", "minute", F.lead("minute").over(order).alias("until"),
        F.sum("after").over(order).alias("after"), F.sum("before").over(order).alias("before"))
    hot = (F.col("after") >= min_posts) & (F.col("after") >= growth * F.col("before"))
    # Spans that are not hot part the runs.
    return spans.withColumn("hot", hot) \
        .withColumn("run", F.sum((~F.col("hot")).cast("int")).over(order)).where("hot") \
        .select("match_id", "minute", "until", "after", "run")


def activity_bursts(posts: DataFrame, events: DataFrame, width: int = 15, min_posts: int = 5,
                    growth: float = 1.5) -> DataFrame:
    """The longest unbroken runs of hot minutes per match, with the events behind them.

    A minute is hot if at least ``min_posts`` posts follow in the next ``width``
    minutes and at least ``growth`` times as many as in the ``width`` minutes before.
    ``event_ids`` lists the match's events from the burst's first minute up to
    ``width`` minutes after its last.
    """
    def time(minute):
        return F.timestamp_seconds(minute * 60)
    # The most posts, then the earliest minute.
    peak = F.max(F.struct("after", (-F.col("minute")).alias("early")))
    bursts = hot_minutes(posts, width, min_posts, growth).groupBy("match_id", "run").agg(
        F.min("minute").alias("first"), (F.max("until") - 1).alias("last"), peak.alias("peak"))
    # Bursts and events of a match meet by day, so that long tournaments stay cheap.
    start, end = F.col("first") * MINUTE, (F.col("last") + width) * MINUTE
    spread = bursts.withColumn("day", F.explode(F.sequence(F.floor(start / DAY),
                                                           F.floor(end / DAY))))
    at = F.unix_micros("event_time")
    timed = events.select("match_id", "event_id", at.alias("at"), F.floor(at / DAY).alias("day"))
    found = spread.join(timed, ["match_id", "day"]).where((F.col("at") >= start)
                                                          & (F.col("at") < end)) \
        .groupBy("match_id", "run").agg(F.sort_array(F.collect_list("event_id")).alias("event_ids"))
    return bursts.join(found, ["match_id", "run"], "left").select(
        "match_id", time(F.col("first")).alias("start_ts"), time(F.col("last")).alias("end_ts"),
        time(-F.col("peak.early")).alias("peak_ts"), F.col("peak.after").alias("peak_posts"),
        F.coalesce("event_ids", F.array().cast("array<string>")).alias("event_ids"))
