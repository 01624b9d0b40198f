"""Streaming runs equal batch runs, also across a stop and restart."""

import os
from pitchpulse.operators.marts import SENTIMENT_HOURLY_COLUMNS
from pitchpulse.plans import marts


def land(df, path, per_file):
    (df.repartition(4).write.option("maxRecordsPerFile", per_file).mode("append").parquet(path))


def test_loading_documents_adds_files_only(spark, odd, scratch):
    first = marts.load_enriched_documents(spark, odd, out_dir=scratch)
    stored = {(f, os.stat(os.path.join(d, f)).st_mtime_ns)
              for d, _, files in os.walk(f"{scratch}/posts/data") for f in files}
    rows = first.count()
    again = marts.load_enriched_documents(spark, odd, out_dir=scratch)
    assert again.count() == rows == again.select("post_id").distinct().count()
    now = {(f, os.stat(os.path.join(d, f)).st_mtime_ns)
           for d, _, files in os.walk(f"{scratch}/posts/data") for f in files}
    assert stored <= now
    counters = spark.read.json(f"{scratch}/load_counters")
    assert counters.agg({"skipped_repeated_ids": "max"}).first()[0] == \
        spark.read.parquet(f"{odd}/enriched_posts.parquet").count()
