"""Whole runs: their stages, what they write, and what a failure leaves."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from pitchpulse.operators import marts, reactions
from pitchpulse.plans import dashboard, enrich
from pitchpulse.sources.publication import Publication

RUN_TS = dt.datetime(2031, 1, 1, tzinfo=dt.timezone.utc)


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_full_run_counts_every_stage(spark, odd, scratch):
    rows = [tuple(r) for r in enrich.enrich_full_run(spark, odd, RUN_TS, scratch).collect()]
    prepared = enrich.prepare_enrich_input(spark, odd)
    counts = [spark.read.parquet(f"{odd}/silver_posts.parquet").count(), prepared.count(),
              prepared.count(), prepared.select("match_id").dropna().distinct().count(),
              spark.read.parquet(f"{odd}/match_timeline.parquet").count()]
    stages = ["validation", "sentiment", "topics", "summary", "event_reaction"]
    assert rows == [(i, s, "ok", n) for i, (s, n) in enumerate(zip(stages, counts), 1)]


def test_failed_stage_skips_the_later_ones(spark, odd, scratch, monkeypatch):
    def fail(*args, **kwargs):
        raise ValueError("no topics\ntoday")
    monkeypatch.setattr(enrich, "overlay_topics", fail)
    rows = enrich.enrich_full_run(spark, odd, RUN_TS, scratch).collect()
    assert [r["status"] for r in rows] == ["ok", "ok", "failed", "skipped", "skipped"]
    assert [r["rows_out"] is None for r in rows] == [False, False, True, True, True]
    error = "\n".join(r[0] for r in spark.read.text(f"{scratch}/errors/topics").collect())
    assert "ValueError: no topics\ntoday" in error
    assert not os.path.exists(f"{scratch}/trend_summary")


def test_dashboard_tables_belong_together(spark, odd, scratch):
    first = dashboard.raw_posts_to_dashboard(spark, odd, RUN_TS, scratch)
    board = Publication(spark, scratch)
    old = {name: board.read(name) for name in board.tables()}
    posts = old["enriched_posts"]
    assert first.count() == spark.read.parquet(f"{odd}/match_timeline.parquet").count()
    assert same(first, reactions.reaction_report(
        posts, spark.read.parquet(f"{odd}/match_timeline.parquet")).select(first.columns))
    assert same(old["sentiment_hourly"], marts.sentiment_hourly(old["posts"]))
    assert old["trend_summary"].count() == posts.select("match_id").dropna().distinct().count()
    counters = old["run_counters"].first()
    assert counters["posts_read"] == counters["dropped_as_short"] + posts.count()
    assert counters["tagged_with_match"] == posts.where(F.col("match_id").isNotNull()).count()
    # A second run writes new files with the same rows.
    dashboard.raw_posts_to_dashboard(spark, odd, RUN_TS, scratch)
    assert all(same(df, board.read(name)) for name, df in old.items() if name != "trend_context")
    assert set(board.tables().values()).isdisjoint(df.inputFiles()[0] for df in old.values())


def test_stopped_run_publishes_nothing(spark, odd, scratch, monkeypatch):
    dashboard.raw_posts_to_dashboard(spark, odd, RUN_TS, scratch)
    before = Publication(spark, scratch).tables()
    monkeypatch.setattr(dashboard.marts, "topic_hourly", lambda docs: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        dashboard.raw_posts_to_dashboard(spark, odd, RUN_TS, scratch)
    assert Publication(spark, scratch).tables() == before
