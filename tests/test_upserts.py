import datetime as dt

import pytest

from pitchpulse.operators.documents import DuplicatePostError, append_documents, nest_documents
from pitchpulse.operators.upserts import upsert_columns, upsert_replace


def test_upsert_columns_keeps_and_updates(spark):
    # Made-up stored and new reaction rows.
    store = spark.createDataFrame([("e1", "m1", "GOAL", 0.5), ("e2", "m2", "Corner", 0.1)],
                                  "event_id string, match_id string, event_type string, delta double")
    new = spark.createDataFrame([("e1", "mX", "Goal", None), ("e3", "m3", "Goal", 0.9)],
                                "event_id string, match_id string, event_type string, delta double")
    merged = upsert_columns(store, new, ["event_id"], ["match_id", "event_type"], ["delta"])
    rows = {r["event_id"]: tuple(r) for r in merged.collect()}
    assert rows == {"e1": ("e1", "m1", "GOAL", None), "e2": ("e2", "m2", "Corner", 0.1),
                    "e3": ("e3", "m3", "Goal", 0.9)}
    again = upsert_columns(merged, new, ["event_id"], ["match_id", "event_type"], ["delta"])
    assert sorted(map(tuple, again.collect()), key=str) == sorted(rows.values(), key=str)


def test_upsert_replace_is_idempotent(spark):
    h = dt.datetime(2030, 12, 1, 20)
    store = spark.createDataFrame([(h, "a", 1), (h, "b", 2)], "hour_ts timestamp, match_id string, n int")
    new = spark.createDataFrame([(h, "a", 5), (h, "c", 7)], "hour_ts timestamp, match_id string, n int")
    once = upsert_replace(store, new, ["hour_ts", "match_id"])
    twice = upsert_replace(once, new, ["hour_ts", "match_id"])
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert {r["match_id"]: r["n"] for r in once.collect()} == {"a": 5, "b": 2, "c": 7}


def test_append_documents(spark, sf001):
    stored = spark.read.parquet(f"{sf001}/post_documents.parquet")
    enriched = spark.read.parquet(f"{sf001}/enriched_posts.parquet")
    new_docs = nest_documents(enriched)
    collection, skipped = append_documents(stored, new_docs)
    overlap = new_docs.join(stored.select("post_id"), "post_id", "left_semi").count()
    assert collection.count() == stored.count() + new_docs.count() - overlap
    assert skipped.count() == overlap
    assert collection.select("post_id").distinct().count() == collection.count()
    again, _ = append_documents(collection, new_docs)
    assert again.count() == collection.count()
    assert stored.exceptAll(collection.select(*stored.columns)).count() == 0
    with pytest.raises(DuplicatePostError):
        append_documents(stored, new_docs, on_duplicate="error")
