from pyspark.sql import functions as F

from pitchpulse.operators.lake import decoded_to_silver, raw_to_silver
from pitchpulse.sources.messages import decode_messages, raw_to_messages
from pitchpulse.sources.reports import read_csv, read_texts, write_csv, write_texts
from pitchpulse.sources.snapshots import VersionedTable, read_latest, write_snapshot


def test_csv_round_trip_is_exact(spark, scratch):
    # Made-up awkward values: quotes, commas, line breaks, accents, empty and null.
    rows = [("a", 'say "hi", then\nleave', 1.0 / 3, 5), ("b", "", -0.0, None),
            ("c", None, 1e-7, 0), ("d", "é à ü — ok", None, -1)]
    df = spark.createDataFrame(rows, "k string, s string, x double, n bigint")
    df = df.withColumn("t", F.lit("2030-12-01 20:00:00.123456").cast("timestamp"))
    write_csv(df, f"{scratch}/r")
    back = read_csv(spark, f"{scratch}/r", df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_text_files_round_trip(spark, scratch):
    df = spark.createDataFrame([("m1", "line one\nline two\n"), ("m2", "x")], "match_id string, summary_text string")
    write_texts(df, "match_id", "summary_text", f"{scratch}/t")
    back = read_texts(spark, f"{scratch}/t", "match_id", "summary_text")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_messages_decode_back_to_raw(spark, odd):
    raw = spark.read.parquet(f"{odd}/raw_tweets.parquet")
    decoded = decode_messages(raw_to_messages(raw)).select(
        F.col("post_id").alias("row_index"), F.col("created_at").alias("date_created"),
        "number_of_likes", F.col("source").alias("source_of_tweet"), F.col("text_raw").alias("tweet"))
    assert decoded.exceptAll(raw).count() == 0 and raw.exceptAll(decoded).count() == 0
    assert decoded_to_silver(decode_messages(raw_to_messages(raw))).count() == raw_to_silver(raw).count()


def test_stream_decoding_quarantines_bad_json(spark, odd):
    msgs = spark.read.parquet(f"{odd}/tweet_stream.parquet")
    decoded = decode_messages(msgs)
    bad = decoded.filter(~F.col("is_object")).count()
    on_topic = msgs.filter("topic = 'raw_posts'").count()
    assert decoded.count() == on_topic and bad > 0
    assert decoded.filter("is_object AND post_id IS NULL").count() == 0


def test_latest_snapshot_even_when_empty(spark, scratch):
    df = spark.createDataFrame([(1,)], "x int")
    write_snapshot(df, f"{scratch}/s", "json", "20300101_000000")
    write_snapshot(df.limit(0), f"{scratch}/s", "json", "20300101_000001")
    latest = read_latest(spark, f"{scratch}/s", "x int", "json")
    assert latest is not None and latest.count() == 0
    assert read_latest(spark, f"{scratch}/none", "x int", "json") is None
    table = VersionedTable(spark, f"{scratch}/v")
    table.replace(df)
    table.replace(df.union(df))
    assert table.read().count() == 2
