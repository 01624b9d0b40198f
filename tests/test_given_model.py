"""Scoring with models that the caller passes in."""

import os

import pytest

from pitchpulse.operators.given_model import LoadedModel, score_with_model
from pitchpulse.operators.lexicon import lexicon_sentiment
from pitchpulse.plans import enrich


def test_lexicon_stands_in_for_a_model(spark, odd):
    found = enrich.score_with_given_model(spark, odd)
    want = lexicon_sentiment(enrich.prepare_enrich_input(spark, odd),
                             spark.read.parquet(f"{odd}/sentiment_lexicon.parquet"), score_col="s",
                             label_col="l").selectExpr(
        "post_id", "text_clean", "(1 + abs(s)) / 2",
        "map('positive', 'positif', 'negative', 'négatif', 'neutral', 'neutre')[l]")
    rows = found.select("post_id", "text_clean", "sentiment_score", "sentiment_label")
    assert sorted(map(str, map(tuple, rows.collect()))) == \
        sorted(map(str, map(tuple, want.collect())))
    assert {r[0] for r in found.select("sentiment_method").distinct().collect()} == {"given_model"}


def test_any_callable_scores_each_row_by_its_own_text(spark):
    """Made-up texts under one id; raw labels in any case, unknown and missing ones."""
    labels = {"a": "Positive", "b": "LABEL_0", "c": "odd", "d": None, "e": "label_2"}
    posts = spark.createDataFrame([(1, t) for t in [*labels, "a", "b"]], "post_id int, text_clean string")
    found = score_with_model(posts, lambda t: (labels[t], ord(t) / 128), "mine").collect()
    french = {"a": "positif", "b": "négatif", "c": "neutre", "d": "neutre", "e": "positif"}
    assert [(r["sentiment_label"], r["sentiment_score"], r["sentiment_method"]) for r in found] == \
        [(french[r["text_clean"]], ord(r["text_clean"]) / 128, "mine") for r in found]


def test_model_is_loaded_once_per_worker(spark, scratch):
    def load():
        with open(f"{scratch}/loads", "a", encoding="utf-8") as f:
            f.write(f"{os.getpid()}\n")
        return lambda text: ("positive", 0.5)
    posts = spark.range(5000).selectExpr("id", "cast(id as string) AS text_clean").repartition(12)
    assert score_with_model(posts, LoadedModel(load)).where("sentiment_score = 0.5").count() == 5000
    with open(f"{scratch}/loads", encoding="utf-8") as f:
        loads = f.read().split()
    assert len(loads) == len(set(loads)) <= 12


def test_failing_text_fails_the_run_and_leaves_no_result(spark, sf001, scratch):
    text = enrich.prepare_enrich_input(spark, sf001).first()["text_clean"]

    def model(t):
        if t == text:
            raise ValueError("no such word")
        return "positive", 0.9
    with pytest.raises(Exception, match="no such word"):
        enrich.score_with_given_model(spark, sf001, model, out_dir=f"{scratch}/out")
    left = [f for _, _, files in os.walk(f"{scratch}/out") for f in files]
    assert left == []
