"""Match event sheet: tagging posts by text, and the match dimensions.

Tagging reduces the sheet to its distinct names, each with the first event that
it stands for, and looks for all of them in one scan of a post's text.  The
scan's cost does not grow with the sheet.  Posts are never shuffled.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchpulse.functions.text import clean_text, match_slug

EVENT_FIELDS = ["event_order", "match", "event_type", "team", "player"]


def _sheet_terms(clock: DataFrame, by_rule: bool) -> list:
    """Distinct lower-cased terms, each with its best (kind of match, event order)."""
    kinds = [F.col("player"), F.when(F.lower("event_type").contains("goal"), "goal"),
             F.col("team")]
    found = F.explode(F.array(*[F.struct(
        F.lower(term).alias("term"),
        F.struct(F.lit(i if by_rule else 0).alias("kind"),
                 F.col("event_order").cast("long").alias("order")).alias("best"))
        for i, term in enumerate(kinds)]))
    return clock.where("event_order IS NOT NULL").select(found.alias("t")).where("t.term <> ''") \
        .groupBy("t.term").agg(F.min("t.best").alias("best")).collect()


def first_match_event(posts: DataFrame, clock: DataFrame, text_col: str = "text_clean",
                      out_col: str = "event", priority: str = "order",
                      clean_names: bool = False) -> DataFrame:
    """Add ``out_col``: struct of the first matching sheet event, or null.

    With text and event fields lower-cased, an event matches when its player
    is non-empty and a substring of the text, or ``goal`` occurs in both the
    text and the event type, or its team is non-empty and a substring of the
    text.  The smallest ``event_order`` wins.  There are no word boundaries.

    ``priority="rule"`` ranks by the kind of match first (any player, then a
    goal, then any team), each in sheet order, instead of by sheet order
    alone.  ``clean_names`` cleans player and team names like post texts, so
    hyphenated or accented names can match cleaned text.
    """
    if priority not in ("order", "rule"):
        raise ValueError("priority must be 'order' or 'rule'")
    if clean_names:
        clock = clock.withColumns({"player": clean_text(F.col("player")),
                                   "team": clean_text(F.col("team"))})
    import ahocorasick  # only event tagging needs this package

    terms = ahocorasick.Automaton()
    for row in _sheet_terms(clock, priority == "rule"):
        terms.add_word(row["term"], tuple(row["best"]))
    terms.make_automaton()
    shared = posts.sparkSession.sparkContext.broadcast(terms) if len(terms) else None

    @F.pandas_udf("long")
    def first_order(texts: pd.Series) -> pd.Series:
        scan = shared.value.iter
        best = [min((value for _, value in scan(t)), default=(0, None))[1] for t in texts]
        return pd.Series(best, dtype="Int64")

    text = F.lower(F.coalesce(F.col(text_col), F.lit("")))
    # Marked nondeterministic so that later filters do not repeat the scan.
    order = first_order.asNondeterministic()(text) if shared else F.lit(None).cast("long")
    events = (clock.groupBy(F.col("event_order").cast("long").alias("_order"))
              .agg(F.struct(F.col("_order").cast("int").alias("event_order"),
                            *[F.min(c).alias(c) for c in EVENT_FIELDS[1:]]).alias(out_col)))
    return posts.withColumn("_order", order).join(events, "_order", "left").drop("_order")


def tag_posts(posts: DataFrame, clock: DataFrame, text_col: str = "text_clean") -> DataFrame:
    """Posts with the flat event columns of their first matching event."""
    tagged = first_match_event(posts, clock, text_col, "_ev")
    return tagged.withColumns({c: F.col("_ev")[c] for c in EVENT_FIELDS}).drop("_ev")


def clock_minute(event_time: Column) -> Column:
    """Minute of a ``00:<minute>`` match clock; null if not a number.

    The clock is never read as a time of day.
    """
    digits = F.regexp_extract(event_time, r"^00:(\d+)$", 1)
    return F.when(digits != "", digits.try_cast("int"))


def match_event_rows(clock: DataFrame) -> DataFrame:
    """One dimension row per sheet row, with teams and minute split out."""
    name = F.col("match")
    at = F.instr(name, " vs ")
    return clock.select(
        F.col("event_order").cast("int").alias("event_order"),
        match_slug(name).alias("match_id"),
        F.when(at > 0, F.substring_index(name, " vs ", 1)).alias("home_team"),
        F.when(at > 0, F.expr("substring(match, instr(match, ' vs ') + 4)")).alias("away_team"),
        clock_minute(F.col("event_time")).alias("minute"),
        "event_type", "team", "player",
    )


def match_rows(clock: DataFrame) -> DataFrame:
    """The matches dimension: one row per distinct match id."""
    return (match_event_rows(clock).groupBy("match_id")
            .agg(F.min("home_team").alias("home_team"), F.min("away_team").alias("away_team")))


def orphan_events(events: DataFrame, matches: DataFrame) -> DataFrame:
    """Event rows whose match id is missing from the matches dimension."""
    return events.join(matches.select("match_id"), "match_id", "left_anti")
