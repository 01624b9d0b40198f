"""Withdrawn posts leave the collection and every figure, and stay away."""

import json
from glob import glob

from pyspark.sql import functions as F

from pitchpulse.operators import documents, marts as tables
from pitchpulse.plans import marts


def rows(df):
    return sorted(map(str, df.collect()))


def test_withdrawn_posts_are_gone_from_all_tables(spark, odd, scratch):
    docs = spark.read.parquet(f"{odd}/post_documents.parquet")
    ids = docs.select("post_id").where("endswith(post_id, '0')").union(
        spark.createDataFrame([("no_such_post",), (None,)], "post_id string"))
    hourly = marts.withdraw_posts(spark, odd, ids, scratch)
    stored = documents.document_collection(spark, f"{scratch}/posts")
    left = docs.where("post_id IS NULL OR NOT endswith(post_id, '0')")
    assert rows(stored.read().select("post_id")) == rows(left.select("post_id"))
    # Hours that lost a post equal those measured over what is left.
    lost = tables.with_hour(docs.where("endswith(post_id, '0')")).select("hour_ts", "match_id")
    for name, measure in (("sentiment_hourly", tables.sentiment_hourly),
                          ("sentiment_timeline", tables.sentiment_timeline),
                          ("topic_hourly", tables.topic_hourly)):
        table = marts.VersionedTable(spark, f"{scratch}/{name}").read()
        assert rows(table.join(lost, ["hour_ts", "match_id"], "left_semi")) == \
            rows(measure(left).select(table.columns).join(lost, ["hour_ts", "match_id"],
                                                          "left_semi").select(table.columns))
    first = rows(hourly)
    assert rows(marts.withdraw_posts(spark, odd, ids, scratch)) == first
    # A later load skips withdrawn posts, also those that it would bring for the first time.
    new = spark.read.parquet(f"{odd}/enriched_posts.parquet").select("post_id").limit(5)
    marts.withdraw_posts(spark, odd, new, scratch)
    after = marts.load_enriched_documents(spark, odd, out_dir=scratch)
    assert after.join(ids.union(new), "post_id", "left_semi").count() == 0
    reports = [json.loads(x) for f in glob(f"{scratch}/withdrawal_report/*.json") for x in open(f)]
    found = docs.where("endswith(post_id, '0')").select("post_id").distinct().count()
    assert {(r["ids_found"], r["ids_not_found"]) for r in reports} >= {(found, 1), (0, found + 1)}


def test_an_empty_list_changes_nothing(spark, odd, scratch):
    none = spark.createDataFrame([], "post_id string")
    assert rows(marts.withdraw_posts(spark, odd, none, scratch)) == \
        rows(marts.merged_hourly(spark, odd))


def test_only_buckets_with_withdrawn_posts_are_written_again(spark, odd, scratch):
    docs = spark.read.parquet(f"{odd}/post_documents.parquet").where("post_id IS NOT NULL")
    marts.withdraw_posts(spark, odd, docs.select("post_id").limit(0), scratch)
    stored = documents.document_collection(spark, f"{scratch}/posts")
    before = dict(stored.folders())
    one = docs.orderBy("post_id").select("post_id").limit(1)
    marts.withdraw_posts(spark, odd, one, scratch)
    changed = {p for p, f in stored.folders() if before.get(p) != f}
    assert changed == set(stored.parts_of(one))
    assert stored.read().where(F.col("post_id") == one.first()[0]).count() == 0
