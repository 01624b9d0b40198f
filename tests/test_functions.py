import time

import pytest
from pyspark.sql import functions as F

from pitchpulse.functions import labels, rules, text


def one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"x {dtype}")
    return df.select(expr(F.col("x")).alias("y")).first()["y"]


@pytest.mark.parametrize("raw,clean", [
    ("GOAL!! @josé #Qatar2022 https://t.co/x", "goal qatar2022"),
    ("#one#two", "onetwo"),
    ("awwww nice", "a nice"),
    ("L'équipe cœur", "l équipe c ur"),
    ("  Tabs\tand　ideographic  spaces ", "tabs and ideographic spaces"),
    ("ht#tpx ok", "httpx ok"),
    ("×÷ stay", "×÷ stay"),
    ("emoji 🔥🔥 gone", "emoji gone"),
    (None, ""),
])
def test_clean_text(spark, raw, clean):
    assert one(spark, text.clean_text, raw) == clean


def test_cleaning_takes_no_longer_for_wide_gaps(spark):
    """A gap is read once, not again from each of its characters."""
    one(spark, text.clean_text, "warm up")
    began = time.monotonic()
    assert one(spark, text.clean_text, "goal" + " " * 400_000 + "now") == "goal now"
    assert time.monotonic() - began < 10


def test_clean_text_is_not_idempotent(spark):
    once = one(spark, text.clean_text, "ht#tpx value")
    assert once == "httpx value"
    assert one(spark, text.clean_text, once) == "value"


@pytest.mark.parametrize("name,slug", [
    ("FIFA World Cup 2022", "fifa_world_cup_2022"), ("Côte d'Ivoire!", "c_te_d_ivoire"),
    ("  Aldoria vs Brevland", "aldoria_vs_brevland"), (None, None)])
def test_match_slug(spark, name, slug):
    assert one(spark, text.match_slug, name) == slug


@pytest.mark.parametrize("label,fr", [("LABEL_2", "positif"), ("Negative", "négatif"),
                                      ("positif", "neutre"), ("label_0", "négatif"),
                                      (None, "neutre")])
def test_to_french_label(spark, label, fr):
    assert one(spark, labels.to_french_label, label) == fr


@pytest.mark.parametrize("label,v", [("POSITIF", 1), ("positive", 0), (None, 0),
                                     ("NÉGATIF", -1), ("neutre", 0)])
def test_sentiment_value(spark, label, v):
    assert one(spark, labels.sentiment_value, label) == v


@pytest.mark.parametrize("score,label", [(0.05, "positive"), (-0.05, "negative"),
                                         (0.049, "neutral")])
def test_compound_label(spark, score, label):
    assert one(spark, labels.compound_label, score, "double") == label


@pytest.mark.parametrize("p,label", [(0.1, "neutral"), (-0.1, "neutral"), (0.11, "positive"),
                                     (-0.11, "negative")])
def test_polarity_label(spark, p, label):
    assert one(spark, labels.polarity_label, p, "double") == label


@pytest.mark.parametrize("code,group", [("pt", "pt"), ("de", "other"), (None, "other")])
def test_language_group(spark, code, group):
    assert one(spark, labels.language_group, code) == group


@pytest.mark.parametrize("x,r", [(1 / 16, 0.062), (0.0625 * 3, 0.188), (-0.0005, 0.0),
                                 (2 / 3, 0.667)])
def test_round_half_even(spark, x, r):
    assert one(spark, lambda c: labels.round_half_even(c, 3), x, "double") == r


@pytest.mark.parametrize("x,s", [(0.5, "0.5"), (1.0, "1.0"), (-1 / 3, "-0.33"), (0.0, "0.0"),
                                 (-0.004, "-0.0"), (0.125, "0.12"), (0.05, "0.05")])
def test_short_decimal(spark, x, s):
    assert one(spark, lambda c: labels.short_decimal(c, 2), x, "double") == s


@pytest.mark.parametrize("value,ts", [
    ("2030-11-24 23:50:41+00:00", "2030-11-24 23:50:41"),
    ("2030-12-03T20:36:00Z", "2030-12-03 20:36:00"),
    ("2030-12-03 22:10:05+02:00", "2030-12-03 20:10:05"),
    ("2030-12-03 20:10:05.250", "2030-12-03 20:10:05.250000"),
    ("03/12/2030 20:10", None), ("", None), ("junk", None), (None, None)])
def test_parse_iso_timestamp(spark, value, ts):
    got = one(spark, text.parse_iso_timestamp, value)
    assert (got.isoformat(sep=" ") if got else None) == ts


@pytest.mark.parametrize("txt,topic", [("messi goal", 3), ("showing", 8), ("infantino", 4),
                                       ("hello", 0), (None, 0), ("messing about", 3),
                                       ("yellow card shown", 5)])
def test_rule_topic(spark, txt, topic):
    assert one(spark, lambda c: rules.rule_topic(c)["topic_id"], txt) == topic


@pytest.mark.parametrize("txt,topic", [("offside goal", "match_action"),
                                       ("alvarez", "officiating"), ("the coach", "tactics"),
                                       ("nothing", "general")])
def test_keyword_topic(spark, txt, topic):
    assert one(spark, rules.keyword_topic, txt) == topic


def test_is_blank(spark):
    df = spark.createDataFrame([("",), (" \t　",), ("a",), (None,)], "x string")
    got = [r[0] for r in df.select(text.is_blank("x")).collect()]
    assert got == [True, True, False, None]


@pytest.mark.parametrize("txt,topic", [("alvarez", "general"), ("var check", "officiating"),
                                       ("scored twice", "match_action"), ("goalie", "general")])
def test_keyword_topic_whole_words(spark, txt, topic):
    assert one(spark, lambda c: rules.keyword_topic(c, whole_word=True), txt) == topic
