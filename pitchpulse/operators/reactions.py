"""Event reactions: posts in the windows before and after each match event.

For an event at ``t`` and width ``w``, a post of the same match is *before*
when ``t-w <= created_at < t`` and *after* when ``t <= created_at < t+w``.

Spark has no range join, so the join is binned: time is cut into bins as
wide as the largest window, each event is repeated for the (at most three)
bins its windows touch, and posts join on ``(match_id, bin)`` before the
exact range test.  The event side is bounded and broadcast after a size
check, so posts are not shuffled for the join; otherwise the join shuffles
on ``(match_id, bin)``, which splits a hot match into many keys.  Per-event
figures then come from two partial aggregations, so one busy event never
lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchpulse.functions.labels import round_half_even, sentiment_value, short_decimal
from pitchpulse.functions.text import parse_iso_timestamp

DEFAULT_WINDOW_MINUTES = 15
DEFAULT_SWEEP_MINUTES = (2, 5, 15)
NO_TOPIC = "aucun"
STRONG, MEDIUM, WEAK = "forte", "moyenne", "faible"

REPORT_COLUMNS = [
    "match_id", "event_id", "event_time", "event_minute", "event_type", "event_description",
    "window_minutes", "posts_before", "posts_after", "volume_delta", "sentiment_before",
    "sentiment_after", "sentiment_delta", "dominant_topic_before", "dominant_topic_after",
    "correlation_strength", "explanation",
]
_MICROS_PER_MINUTE = 60_000_000


def reaction_posts(enriched: DataFrame) -> DataFrame:
    """Posts usable in windows: a match, a parseable time, a signed value."""
    ts = parse_iso_timestamp(F.col("created_at"))
    return (enriched.select(
        "post_id", "match_id", "topic_label",
        ts.alias("created_ts"),
        sentiment_value(F.col("sentiment_label")).alias("value"))
        .filter(F.col("match_id").isNotNull() & F.col("created_ts").isNotNull()))


def window_pairs(posts: DataFrame, events: DataFrame, max_minutes: int) -> DataFrame:
    """Every (event, post) of one match with ``|offset| < max_minutes``.

    ``posts`` comes from ``reaction_posts``; ``events`` needs ``event_id``,
    ``match_id`` and ``event_time``.  Adds ``offset_us``, the post time minus
    the event time in microseconds.
    """
    width = max_minutes * _MICROS_PER_MINUTE
    t = F.unix_micros(F.col("event_time"))
    ev = (events.filter(F.col("event_time").isNotNull() & F.col("match_id").isNotNull())
          .select("event_id", "match_id", t.alias("_t_us"))
          .withColumn("_bin", F.explode(F.sequence(
              F.floor((F.col("_t_us") - width) / width),
              F.floor((F.col("_t_us") + width - 1) / width)))))
    p = posts.withColumns({"_p_us": F.unix_micros(F.col("created_ts"))})
    p = p.withColumn("_bin", F.floor(F.col("_p_us") / width))
    pairs = p.join(ev, ["match_id", "_bin"])
    offset = F.col("_p_us") - F.col("_t_us")
    return (pairs.withColumn("offset_us", offset)
            .filter((F.col("offset_us") >= -width) & (F.col("offset_us") < width))
            .drop("_bin", "_p_us", "_t_us"))


def side_for(minutes: int | Column) -> Column:
    """``before``, ``after`` or null for a pair at width ``minutes``."""
    w = (F.lit(minutes) if isinstance(minutes, int) else minutes) * F.lit(_MICROS_PER_MINUTE)
    off = F.col("offset_us")
    return (F.when((off >= -w) & (off < 0), F.lit("before"))
            .when((off >= 0) & (off < w), F.lit("after")))


def window_join(posts: DataFrame, events: DataFrame,
                minutes: int = DEFAULT_WINDOW_MINUTES) -> DataFrame:
    """One row per (event, post, side) within the windows of width ``minutes``."""
    pairs = window_pairs(posts, events, minutes)
    return (pairs.withColumn("side", side_for(minutes)).filter(F.col("side").isNotNull())
            .select("event_id", "match_id", "post_id", "side",
                    F.col("created_ts").alias("created_at")))


def _side_stats(posts: DataFrame, events: DataFrame, widths: Sequence[int],
                with_topics: bool) -> DataFrame:
    """Per (event, width): counts, value sums and optional dominant topics."""
    pairs = window_pairs(posts, events, max(widths))
    per_width = (pairs.withColumn("window_minutes",
                                  F.explode(F.array(*[F.lit(int(w)) for w in widths])))
                 .withColumn("side", side_for(F.col("window_minutes")))
                 .filter(F.col("side").isNotNull()))
    keys = ["event_id", "window_minutes", "side"]
    if with_topics:
        keys.append("topic_label")
    first = per_width.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"),
                                         F.sum("value").alias("v"))

    def on(side: str, c: Column) -> Column:
        return F.when(F.col("side") == side, c)

    aggs = [
        F.coalesce(F.sum(on("before", F.col("n"))), F.lit(0)).cast("bigint").alias("posts_before"),
        F.coalesce(F.sum(on("after", F.col("n"))), F.lit(0)).cast("bigint").alias("posts_after"),
        F.coalesce(F.sum(on("before", F.col("v"))), F.lit(0)).alias("_v_before"),
        F.coalesce(F.sum(on("after", F.col("v"))), F.lit(0)).alias("_v_after"),
    ]
    if with_topics:
        # Most frequent label: largest count, then smallest label.
        pick = F.struct((-F.col("n")).alias("k"), F.col("topic_label").alias("label"))
        has = F.col("topic_label").isNotNull()
        aggs += [F.min(F.when(has & (F.col("side") == s), pick))["label"].alias(f"_top_{s}")
                 for s in ("before", "after")]
    return first.groupBy("event_id", "window_minutes").agg(*aggs)


def _figures(stats: DataFrame) -> DataFrame:
    """Unrounded deltas, side means and strength from side counts and sums."""
    b, a = F.col("posts_before"), F.col("posts_after")
    volume = F.when(b == 0, F.when(a > 0, F.lit(1.0)).otherwise(F.lit(0.0))) \
        .otherwise((a - b) / b)
    mean_b = F.when(b > 0, F.col("_v_before") / b).otherwise(F.lit(0.0))
    mean_a = F.when(a > 0, F.col("_v_after") / a).otherwise(F.lit(0.0))
    d = stats.withColumns({"_volume": volume, "_mean_b": mean_b, "_mean_a": mean_a})
    d = d.withColumn("_sent", F.col("_mean_a") - F.col("_mean_b"))
    return d.withColumn("correlation_strength",
                        reaction_strength(F.col("_volume"), F.col("_sent")))


def reaction_strength(volume_delta: Column, sentiment_delta: Column) -> Column:
    """Grade a reaction from unrounded deltas (a threshold rule).

    ``forte`` when volume rises by half and sentiment moves by 0.4; else
    ``moyenne`` when volume rises by a fifth or sentiment moves by 0.25;
    else ``faible``.  A fall in volume never raises the grade.
    """
    s = F.abs(sentiment_delta)
    return (F.when((volume_delta >= 0.5) & (s >= 0.4), F.lit(STRONG))
            .when((volume_delta >= 0.2) | (s >= 0.25), F.lit(MEDIUM))
            .otherwise(F.lit(WEAK)))


def _all_events(events: DataFrame, stats: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Every event for every width, with zero figures where no post fell."""
    grid = events.withColumn("window_minutes",
                             F.explode(F.array(*[F.lit(int(w)) for w in widths])))
    return grid.join(stats, ["event_id", "window_minutes"], "left").fillna(
        {"posts_before": 0, "posts_after": 0, "_v_before": 0, "_v_after": 0})


def reaction_sweep(enriched: DataFrame, events: DataFrame,
                   widths: Sequence[int] = DEFAULT_SWEEP_MINUTES) -> DataFrame:
    """Counts, rounded deltas and grade per event and window width, in one pass."""
    stats = _side_stats(reaction_posts(enriched), events, widths, with_topics=False)
    d = _figures(_all_events(events.select("event_id"), stats, widths))
    return d.select(
        "event_id", F.col("window_minutes").cast("int").alias("window_minutes"),
        "posts_before", "posts_after",
        round_half_even(F.col("_volume")).alias("volume_delta"),
        round_half_even(F.col("_sent")).alias("sentiment_delta"),
        "correlation_strength")


def explanation_text(event_type: Column, event_minute: Column, posts_before: Column,
                     posts_after: Column, minutes: Column, mean_before: Column,
                     mean_after: Column, topic_after: Column) -> Column:
    """The French one-paragraph explanation of an event's reaction.

    Side means print rounded at 2 places in shortest form, or ``0`` for an
    empty side; null fields print as ``nan``.
    """
    def show(c: Column) -> Column:
        return F.coalesce(c.cast("string"), F.lit("nan"))

    sb = F.when(posts_before > 0, short_decimal(mean_before, 2)).otherwise(F.lit("0"))
    sa = F.when(posts_after > 0, short_decimal(mean_after, 2)).otherwise(F.lit("0"))
    return F.format_string(
        "Après l'événement '%s' à la minute %s, le volume passe de %s à %s posts dans une "
        "fenêtre de %s minutes. L'indice de sentiment évolue de %s à %s. "
        "Le sujet dominant après l'événement est '%s'.",
        show(event_type), show(event_minute), show(posts_before), show(posts_after),
        show(minutes), sb, sa, show(topic_after))


def reaction_report(enriched: DataFrame, events: DataFrame,
                    minutes: int = DEFAULT_WINDOW_MINUTES) -> DataFrame:
    """The 17-column reaction report: one row per event.

    Deltas and means are rounded half to even at 3 places; the grade uses the
    unrounded values.  Dominant topics are the most frequent non-null label
    of each side (ties to the smallest), ``aucun`` when there is none.
    """
    stats = _side_stats(reaction_posts(enriched), events, [minutes], with_topics=True)
    ev = events.select("event_id", "match_id", "event_time", "event_minute", "event_type",
                       F.col("description").alias("event_description"))
    d = _figures(_all_events(ev, stats, [minutes]))
    d = d.withColumns({
        "dominant_topic_before": F.coalesce(F.col("_top_before"), F.lit(NO_TOPIC)),
        "dominant_topic_after": F.coalesce(F.col("_top_after"), F.lit(NO_TOPIC)),
    })
    d = d.withColumn("explanation", explanation_text(
        F.col("event_type"), F.col("event_minute"), F.col("posts_before"),
        F.col("posts_after"), F.col("window_minutes"), F.col("_mean_b"), F.col("_mean_a"),
        F.col("dominant_topic_after")))
    return d.select(
        "match_id", "event_id", "event_time", "event_minute", "event_type", "event_description",
        F.col("window_minutes").cast("int").alias("window_minutes"),
        "posts_before", "posts_after",
        round_half_even(F.col("_volume")).alias("volume_delta"),
        round_half_even(F.col("_mean_b")).alias("sentiment_before"),
        round_half_even(F.col("_mean_a")).alias("sentiment_after"),
        round_half_even(F.col("_sent")).alias("sentiment_delta"),
        "dominant_topic_before", "dominant_topic_after", "correlation_strength", "explanation")


def calm_moments(posts: DataFrame, events: DataFrame, minutes: int) -> DataFrame:
    """Unrounded deltas at every whole minute at which a match is talked about and nothing happens.

    A minute counts if a post lies in one of its two windows and no event of the match
    is less than ``minutes`` away.  Posts are counted per minute first, and each such
    count is handed to the minutes whose windows it lies in, so the work behind that grows
    with the time talked about and not with the number of posts.
    """
    minute = F.floor(F.unix_micros("created_ts") / _MICROS_PER_MINUTE)
    counts = posts.groupBy("match_id", minute.alias("_at")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("value").alias("_v"))
    near = counts.withColumn("_step", F.explode(F.sequence(F.lit(1 - minutes), F.lit(minutes))))
    later = F.col("_step") > 0  # the moment lies after these posts

    def total(side: Column, c: str) -> Column:
        return F.sum(F.when(side, F.col(c)).otherwise(0))

    moments = near.groupBy("match_id", (F.col("_at") + F.col("_step")).alias("minute")).agg(
        total(later, "_n").alias("posts_before"), total(~later, "_n").alias("posts_after"),
        total(later, "_v").alias("_v_before"), total(~later, "_v").alias("_v_after"))
    at = F.unix_micros("event_time") / _MICROS_PER_MINUTE
    busy = events.where("event_time IS NOT NULL").select("match_id", at.alias("_at"), F.explode(
        F.sequence(F.floor(at) - minutes, F.floor(at) + minutes + 1)).alias("minute")) \
        .where(F.abs(F.col("minute") - F.col("_at")) < minutes).select("match_id", "minute")
    return _figures(moments.join(busy.distinct(), ["match_id", "minute"], "left_anti"))


def reaction_chance(enriched: DataFrame, events: DataFrame,
                    minutes: int = DEFAULT_WINDOW_MINUTES) -> DataFrame:
    """How often talk changes as much as at an event when nothing happens.

    Each event's reaction is ranked among all calm moments of its match:
    ``volume_p`` is the share of moments, the event included, whose volume rises at least
    as much, and ``sentiment_p`` that of at least as large a change in sentiment, up or
    down.  Small values mean that chance hardly explains the reaction.  Without calm
    moments both are 1; without an event time they are null.

    Equal changes are counted before they are ranked, and running sums over the
    changes of a match give all its ranks at once.
    """
    posts = reaction_posts(enriched)
    stats = _side_stats(posts, events, [minutes], with_topics=False)
    found = _figures(_all_events(events.select("event_id", "match_id", "event_type", "event_time"),
                                 stats, [minutes]))
    changes = F.inline(F.array(
        F.struct(F.lit("volume").alias("kind"), F.col("_volume").alias("change")),
        F.struct(F.lit("sentiment").alias("kind"), F.abs("_sent").alias("change"))))
    calm = calm_moments(posts, events, minutes).select("match_id", changes) \
        .groupBy("match_id", "kind", "change").agg(F.count(F.lit(1)).alias("n")) \
        .withColumn("event_id", F.lit(None).cast("string"))
    asked = found.select("match_id", "event_id", changes).withColumn("n", F.lit(0))
    match = Window.partitionBy("match_id", "kind")
    # Changes that differ by rounding only are equal.
    as_large = F.expr("sum(n) OVER (PARTITION BY match_id, kind ORDER BY change "
                      "RANGE BETWEEN 1e-9D PRECEDING AND UNBOUNDED FOLLOWING)")
    share = (1 + as_large) / (1 + F.sum("n").over(match))
    ranks = calm.unionByName(asked) \
        .withColumns({"calm_moments": F.sum("n").over(match), "share": share}) \
        .where("event_id IS NOT NULL").groupBy("event_id").agg(
            F.max("calm_moments").alias("calm_moments"),
            F.max(F.when(F.col("kind") == "volume", F.col("share"))).alias("volume_p"),
            F.max(F.when(F.col("kind") == "sentiment", F.col("share"))).alias("sentiment_p"))
    timed = F.col("event_time").isNotNull()
    return found.join(ranks, "event_id").select(
        "event_id", "match_id", "event_type",
        round_half_even(F.col("_volume")).alias("volume_delta"),
        round_half_even(F.col("_sent")).alias("sentiment_delta"), "correlation_strength",
        "calm_moments", F.when(timed, F.col("volume_p")).alias("volume_p"),
        F.when(timed, F.col("sentiment_p")).alias("sentiment_p"))
