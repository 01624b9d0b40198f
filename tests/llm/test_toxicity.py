"""Toxicity scores on made-up insults, and on labels that were held out."""

import os
import random

import pytest

from pitchpulse.llm import queries
from pitchpulse.llm.toxicity import fit_toxicity, score_toxicity

# Made-up words; two of them stand for insults.
CLEAN = ["ana", "bela", "corin", "dusta", "emeri", "folan", "girat", "hupen", "istol", "jarem"]
RUDE = ["vrakkel", "zumpfig"]


@pytest.fixture(scope="module")
def sample(spark):
    rng = random.Random(3)
    rows = []
    for i in range(900):
        words = rng.choices(CLEAN, k=30)
        if i % 6 == 0:
            words[rng.randrange(30)] = RUDE[i // 6 % 2] + rng.choice(["", "e", "!", "ER"])
        rows.append((i, " ".join(words)))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 6 == 0)) for i in range(500)] + [(None, 1)],
                                   "doc_id long, toxic int")
    return documents, labels


def test_rude_words_are_found(spark, sample):
    model = fit_toxicity(*sample)
    scores = {r["doc_id"]: r["score"] for r in score_toxicity(sample[0], model).collect()}
    for i in range(500, 900):
        assert (scores[i] >= 0.7) == (i % 6 == 0)


def test_odd_texts(spark, sample):
    """Null, empty and wordless texts score alike; a rude word at the end of a long text counts."""
    model = fit_toxicity(*sample)
    texts = [None, "", "123 !?", "bela", "bela " * 100_000 + "VRAKKEL", "vrakkel",
             "vrakkel vrakkel"]
    rows = spark.createDataFrame([(i, t, "old", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, score string, c0 int")
    found = {r["doc_id"]: r["score"] for r in score_toxicity(rows, model).collect()}
    assert found[0] == found[1] == found[2] < 0.3
    assert found[4] >= 0.7 and found[5] == found[6]
    assert score_toxicity(rows.where("false"), model).collect() == []


def test_nothing_to_learn_from(spark, sample):
    documents, labels = sample
    for none in (labels.where("false"), labels.where("toxic = 0")):
        found = score_toxicity(documents.limit(3), fit_toxicity(documents, none, prior=0.2))
        assert [round(r["score"], 6) for r in found.collect()] == [0.2] * 3


def test_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    found = queries.document_toxicity(spark, folder).where("held_out")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = found.join(labels, "doc_id").select("toxic", "predicted").collect()
    toxic = [r["predicted"] for r in rows if r["toxic"] == 1]
    clean = [r["predicted"] for r in rows if r["toxic"] == 0]
    assert sum(toxic) / len(toxic) > 0.8 and sum(clean) / len(clean) < 0.02
