"""Toxicity scores learned from confirmed toxic examples and unlabelled text."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchpulse.llm.words import hash_words, slices

FEATURES = 1 << 20
# Letters of any script; what stands between them (digits, signs, spaces) parts words.
WORD = re.compile(r"[^\W\d_]+")
# A word's first letters stand for its family: inflected and derived forms.
STEM = 6
# How strongly weights are pulled to zero while words are chosen, and while they are weighed.
SHRINK = (2, 0.05)


@dataclass
class ToxicityModel:
    """Weights of the hashed words that matter, in ascending order of ``words``."""

    words: np.ndarray
    weights: np.ndarray
    bias: float


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features, and the text that each belongs to.

    Every distinct word of a text gives itself and its stem; case is ignored.
    """
    words = [WORD.findall(t.lower()) if t else [] for t in texts.to_pylist()]
    word, bounds = hash_words(words)
    stem, _ = hash_words([[w[:STEM] + "-" for w in text] for text in words])
    owner = np.repeat(np.arange(len(words)), np.diff(bounds))
    word, stem = ((h % np.uint64(FEATURES)).astype(np.int64) for h in (word, stem))
    _, first = np.unique(owner * FEATURES + word, return_index=True)
    return np.stack([word[first], stem[first]], axis=1).ravel(), np.repeat(owner[first], 2)


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        feature, owner = _features(batch.column("text"))
        ends = np.searchsorted(owner, np.arange(batch.num_rows + 1))
        bags = pa.ListArray.from_arrays(ends.astype(np.int32), feature.astype(np.int32))
        yield pa.RecordBatch.from_arrays([batch.column("toxic"), bags], ["toxic", "words"])


def fit_toxicity(documents: DataFrame, labels: DataFrame, prior: float | None = None,
                 toxic_rows: int = 4000, unlabelled_rows: int = 12_000,
                 sample_chars: int = 20_000, rounds: int = 200) -> ToxicityModel:
    """Learn word weights from texts marked toxic and from unlabelled texts.

    ``documents`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``toxic``.  The model learns from at most ``toxic_rows`` toxic and
    ``unlabelled_rows`` other documents, those with the smallest hash of their
    id among the texts of up to ``sample_chars`` characters; their words are
    taken from the whole text.  Labels other than 1 only serve to estimate
    ``prior``, the share of toxic documents, if it isn't given.

    Unlabelled text holds toxic documents too.  Its loss as clean text is
    therefore reduced by the expected loss of these; where that falls below
    zero, the model has begun to learn single examples, and the step is taken
    back.  Without toxic examples the model scores every text with the prior.
    """
    marked = labels.where("toxic = 1").select("doc_id").distinct()
    if prior is None:
        known = labels.agg(F.avg((F.col("toxic") == 1).cast("int")), F.min("toxic")).first()
        prior = known[0] if known[0] and known[1] == 0 else 0.1
    rows = documents.where(F.length("text") <= sample_chars).select("doc_id").distinct()
    rank = F.xxhash64("doc_id")
    toxic = rows.join(marked, "doc_id", "left_semi").orderBy(rank, "doc_id").limit(toxic_rows)
    others = rows.orderBy(rank, "doc_id").limit(unlabelled_rows)
    chosen = toxic.withColumn("toxic", F.lit(True)).union(others.withColumn("toxic", F.lit(False)))
    sample = documents.where(F.length("text") <= sample_chars).select("doc_id", "text") \
        .join(F.broadcast(chosen), "doc_id").select("toxic", "text") \
        .mapInArrow(_bags, "toxic boolean, words array<int>").toArrow()
    return _fit(sample.column("toxic").to_numpy(), sample.column("words").combine_chunks(),
                float(prior), rounds)


def _fit(toxic: np.ndarray, bags: pa.ListArray, prior: float, rounds: int) -> ToxicityModel:
    """A first pass finds the telling words, a second one weighs them alone."""
    start = float(np.log(prior / (1 - prior)))
    sizes = np.diff(bags.offsets.to_numpy())
    owner, word = np.repeat(np.arange(len(bags)), sizes), bags.flatten().to_numpy()
    seen = np.bincount(word[toxic[owner]], minlength=FEATURES)
    # A word seen in few toxic texts says nothing certain.
    words = np.flatnonzero(seen >= 3)
    if not len(words) or toxic.all():
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), start)
    for strength in SHRINK:
        # Chance alone moves a word's count among the toxic texts by about its root.
        shrink = strength * prior * np.sqrt(seen[words]) / toxic.sum()
        keep = np.isin(word, words)
        weights, bias = _descend(toxic, owner[keep], np.searchsorted(words, word[keep]),
                                 prior, start, shrink, rounds)
        words, weights = words[weights > 0], weights[weights > 0]
    return ToxicityModel(words, weights, bias)


def _descend(toxic: np.ndarray, owner: np.ndarray, column: np.ndarray, prior: float, bias: float,
             shrink: np.ndarray, rounds: int) -> tuple[np.ndarray, float]:
    """Weights that minimise the non-negative risk, each pulled to zero by its ``shrink``."""
    size = len(shrink)
    weights, spread = np.zeros(size), np.full(size + 1, 1e-8)
    share = np.where(toxic, prior / toxic.sum(), 1 / (~toxic).sum())
    for _ in range(rounds):
        score = np.bincount(owner, weights[column], len(toxic)) + bias
        chance = 1 / (1 + np.exp(-np.clip(score, -50, 50)))
        as_clean = np.logaddexp(0, score) * share
        slope = np.where(toxic, -1, 1) * share * chance
        if as_clean[~toxic].sum() >= as_clean[toxic].sum():
            slope += np.where(toxic, share * (chance - 1), 0)
        else:
            slope = -slope
        step = np.append(np.bincount(column, slope[owner], size), slope.sum())
        spread += step ** 2
        rate = 0.3 / np.sqrt(spread)
        weights = weights - rate[:-1] * step[:-1]
        weights = np.sign(weights) * np.maximum(np.abs(weights) - rate[:-1] * shrink, 0)
        bias -= float(rate[-1] * step[-1])
    return weights, bias


def _scores(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        table = np.zeros(FEATURES)
        table[model.words] = model.weights
        for batch in slices(batches, "text"):
            feature, owner = _features(batch.column("text"))
            total = np.bincount(owner, table[feature], batch.num_rows)
            score = 1 / (1 + np.exp(-np.clip(total + model.bias, -50, 50)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)],
                                             [*batch.schema.names, "score"])
    return run


def score_toxicity(documents: DataFrame, model: ToxicityModel,
                   text_col: str = "text") -> DataFrame:
    """``documents`` with ``score``, from 0 to 1, higher where toxicity is likelier.

    Every distinct word of the whole text counts once.  Null and empty texts get
    the score of a text without telling words.  Other columns stay; an older
    ``score`` is replaced.
    """
    rows = documents.drop("score")
    names = [f"c{i}" if c != text_col else "text" for i, c in enumerate(rows.columns)]
    schema = ", ".join(f"{n} {f.dataType.simpleString()}" for n, f in zip(names, rows.schema))
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return rows.toDF(*names).mapInArrow(_scores(shared), f"{schema}, score double") \
        .toDF(*rows.columns, "score")
