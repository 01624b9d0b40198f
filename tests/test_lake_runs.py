"""Hand-worked checks of jobs that write files, topics and summaries."""

import json

import numpy as np
import pytest

from pitchpulse.operators import quality
from pitchpulse.operators.documents import append_documents, nest_documents
from pitchpulse.operators.summaries import trend_context, trend_summaries
from pitchpulse.plans import enrich, lake
from pitchpulse.sources.messages import decode_messages
from pitchpulse.sources.reports import read_csv, read_texts, write_csv, write_texts


def test_every_raw_row_is_published_and_kept(spark, sf001, scratch):
    raw = spark.read.parquet(f"{sf001}/raw_tweets.parquet")
    sent = lake.collect_raw_posts(spark, sf001, scratch)
    back = {r["row_index"]: json.loads(r["value"]) for r in sent.collect()}
    rows = raw.collect()
    assert len(back) == len(rows)
    for r in rows:
        assert back[r["row_index"]] == {
            "Unnamed: 0": r["row_index"], "Date Created": r["date_created"],
            "Number of Likes": r["number_of_likes"], "Source of Tweet": r["source_of_tweet"],
            "Tweet": r["tweet"]}
    bronze = spark.read.parquet(f"{scratch}/bronze/*").select(raw.columns)
    assert bronze.exceptAll(raw).isEmpty() and raw.exceptAll(bronze).isEmpty()


def test_only_whole_json_objects_count(spark):
    # Made-up broken messages.
    values = ['{"Tweet": "a"}', ' {} ', '{"Tweet": "a"} trailing', '{}{}', '{}][{}', '{}},{"a":{}',
              '[{}]', '3', '{"Tweet": ', None]
    df = spark.createDataFrame([("raw_posts", v) for v in values], "topic string, value string")
    found = {r["value"]: r["is_object"] for r in decode_messages(df).collect()}
    assert [found[v] for v in values] == [True, True] + [False] * 8


def test_reports_read_back_exactly(spark, scratch):
    rows = [("a", " lead"), ("b", "x\n"), ("c", " "), ("d", 'q"u,o\nte'), ("e", "end ")]
    df = spark.createDataFrame(rows, "k string, t string")
    write_csv(df, f"{scratch}/csv")
    assert sorted(map(tuple, read_csv(spark, f"{scratch}/csv", df.schema).collect())) == rows
    write_texts(df, "k", "t", f"{scratch}/texts")
    assert sorted(map(tuple, read_texts(spark, f"{scratch}/texts", "k", "t").collect())) == rows
    path = next((__import__("pathlib").Path(scratch) / "texts" / "k=b").glob("*.txt"))
    assert path.read_bytes() == b"x\n"


def test_repeated_ids_in_a_batch_are_counted_as_skipped(spark, sf001):
    batch = nest_documents(spark.read.parquet(f"{sf001}/enriched_posts.parquet").limit(10))
    stored = spark.read.parquet(f"{sf001}/post_documents.parquet").join(
        batch.select("post_id"), "post_id", "left_anti")
    collection, skipped = append_documents(stored, batch.union(batch))
    assert (collection.count() - stored.count(), skipped.count()) == (10, 10)


def test_a_failing_prompt_costs_only_its_own_summary(spark, sf001):
    context = trend_context(spark.read.parquet(f"{sf001}/enriched_posts.parquet"))
    name = context.select("match_name").first()[0]

    def generator(prompts):
        if prompts.str.contains(name, regex=False).any():
            raise RuntimeError("no answer")
        return prompts.str.len().astype(str)
    methods = [r["summary_method"] for r in trend_summaries(context, None, generator).collect()]
    assert len(set(methods)) == 2 and methods.count(max(set(methods), key=methods.count)) > 1


def test_gate_names_the_failed_check(spark, sf001, scratch):
    silver = spark.read.parquet(f"{sf001}/silver_posts.parquet")
    with pytest.raises(quality.SilverValidationError, match="missing_columns"):
        enrich.gate_silver(silver.drop("is_valid"), f"{scratch}/a")
    with pytest.raises(quality.SilverValidationError, match="empty"):
        enrich.gate_silver(silver.limit(0), f"{scratch}/b")
    assert spark.read.json(f"{scratch}/a/validation").count() == 1


def test_charts_write_no_gold_table(spark, sf001):
    from pathlib import Path
    from pitchpulse.session import checkpoint_root
    root = Path(checkpoint_root(spark).removeprefix("file:"))
    before = set(root.glob("pitchpulse/*/*"))
    assert lake.match_summary(spark, sf001).count() > 0
    assert set(root.glob("pitchpulse/*/*")) == before
