"""Event sheets read back as written, numbered in file order."""

import pytest
from pyspark.sql import functions as F

from pitchpulse.operators.event_tagging import first_match_event
from pitchpulse.sources.event_sheet import SHEET_FIELDS, read_event_sheet, write_event_sheet

SCHEMA = ", ".join(f"{name} string" for name in SHEET_FIELDS) + ", event_order int"


def test_odd_fields_come_back(spark, scratch):
    """Made-up fields with all that can go wrong in a CSV file; gaps in the numbers close."""
    odd = ['a,b', 'say "hi"', "two\nlines", "cr\rinside", "crlf\r\ninside", " spaced ", "back\\slash",
           '\\"', "É, ø and 東京", "00:05", "007", '"', "'", "\t", "#", "null", "\n", ",,,", " "]
    rows = [(odd[i], odd[i - 1], odd[i - 2], None if i % 3 else "", odd[i - 4], 10 * i)
            for i in range(len(odd))] + [(None, "m", None, None, None, 995)] * 2
    write_event_sheet(spark.createDataFrame(rows, SCHEMA).repartition(5), f"{scratch}/sheet")
    found = read_event_sheet(spark, f"{scratch}/sheet").orderBy("event_order").collect()
    assert [r["event_order"] for r in found] == list(range(1, len(rows) + 1))
    assert [tuple(r)[1:] for r in found] == [tuple(v or None for v in r[:5]) for r in rows]


def test_numbers_run_through_files_of_any_size(spark, scratch):
    """Tasks take the largest file first; numbers follow the names."""
    sizes = {"a": 3, "b": 4000, "c": 1, "d": 700}
    want = []
    for name, size in sizes.items():
        lines = [f'00:{i},"{name}\n{i}",Goal,,' for i in range(size)]
        want += [f"{name}\n{i}" for i in range(size)]
        with open(f"{scratch}/{name}.csv", "w", encoding="utf-8") as f:
            f.write("\n".join([",".join(SHEET_FIELDS), *lines]) + "\n")
    found = read_event_sheet(spark, scratch).orderBy("event_order").collect()
    assert [(r["event_order"], r["match"]) for r in found] == list(enumerate(want, 1))


def test_wrong_records_stop_the_run(spark, scratch):
    for name, text in (("short", "event_time,match,event_type,team,player\n00:01,A vs B\n"),
                       ("header", "time,match,event_type,team,player\n00:01,A vs B,Goal,,\n")):
        with open(f"{scratch}/{name}.csv", "w", encoding="utf-8") as f:
            f.write(text)
        with pytest.raises(Exception):
            read_event_sheet(spark, f"{scratch}/{name}.csv").collect()


def test_tagging_takes_the_same_events(spark, sf001, scratch):
    clock = spark.read.parquet(f"{sf001}/match_clock.parquet")
    write_event_sheet(clock, f"{scratch}/sheet")
    posts = spark.read.parquet(f"{sf001}/silver_posts.parquet").select("post_id", "text_clean")
    fields = ["post_id", *[F.col(f"e.{c}").alias(c) for c in SHEET_FIELDS if c != "event_time"]]
    old = first_match_event(posts, clock, "text_clean", "e").select(*fields)
    new = first_match_event(posts, read_event_sheet(spark, f"{scratch}/sheet"), "text_clean", "e") \
        .select(*fields)
    assert old.where("match IS NOT NULL").count() > 100
    assert old.exceptAll(new).count() == 0 and new.exceptAll(old).count() == 0
