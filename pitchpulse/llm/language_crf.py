"""Language identification by a linear-chain conditional random field over words."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchpulse.llm.words import kept, mix, slices

FEATURES = 1 << 18
# Consecutive words labelled as one chain; a text is a row of such chains.
CHAIN = 64
# Chains that are labelled together; each takes CHAIN scores per language in several arrays.
CHAINS_AT_ONCE = 1024
# Words whose scores a worker process remembers.
REMEMBERED = 200_000


@dataclass
class LanguageModel:
    """Learned weights: one row per hashed feature, and a score per pair of languages."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray


class _WordTable:
    """A worker's table of word scores under one model."""

    def __init__(self, model: LanguageModel) -> None:
        self.model = model
        self.known: dict[str, int] = {}
        self.table = np.zeros((0, len(model.languages)), np.float32)

    def word_scores(self, texts: list[list[str]]) -> tuple[list[np.ndarray], np.ndarray]:
        """For every text the table rows of its words with letters, and the table."""
        known, table = self.known, self.table
        rows = [np.fromiter((known.get(w, -2) for w in t), np.int64, len(t)) for t in texts]
        gaps = [np.flatnonzero(r == -2) for r in rows]
        new = sorted({t[i] for t, gap in zip(texts, gaps) for i in gap.tolist()})
        letters = [w for w in new if _has_letter(w)]
        if letters:
            scores = emissions(letters, self.model.weights)
            table = np.concatenate([table, scores.astype(np.float32)])
        places = dict.fromkeys(new, -1) | dict(zip(letters, range(len(self.table), len(table))))
        for t, r, gap in zip(texts, rows, gaps):
            r[gap] = [places[t[i]] for i in gap.tolist()]
        # The first words met hold the frequent ones; later ones are not kept.
        if len(known) < REMEMBERED:
            known.update(places)
            self.table = table
        return [r[r >= 0] for r in rows], table


def word_features(words: list[str], at_once: int = 10_000) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of non-empty words, and where each word's features start.

    Features are the runs of 1 to 4 characters of the word between two edge
    marks (those with a mark are its affixes) and the whole word, whose
    weight acts as a learned lexicon.  ``at_once`` words are worked on together.
    """
    if len(words) > at_once:
        parts = [word_features(words[i:i + at_once]) for i in range(0, len(words), at_once)]
        moved = np.cumsum([0] + [len(f) for f, _ in parts])
        return np.concatenate([f for f, _ in parts]), \
            np.concatenate([s + m for (_, s), m in zip(parts, moved)])
    text = "".join(f"\x02{w}\x03" for w in words)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    sizes = np.array([len(w) + 2 for w in words])
    ends = np.cumsum(sizes)
    left = np.repeat(ends, sizes) - np.arange(len(codes))  # characters up to the word's end
    owner = np.repeat(np.arange(len(words)), sizes)
    key, found, owners = np.zeros(len(codes), np.uint64), [], []
    for n in range(1, 5):
        shifted = np.zeros(len(codes), np.uint64)
        shifted[:len(codes) - n + 1] = codes[n - 1:]
        key = key * np.uint64(0x9E3779B97F4A7C15) + shifted + np.uint64(n)
        ok = left >= n
        found.append(mix(key[ok]))
        owners.append(owner[ok])
    powers = codes * mix((np.arange(len(codes)) - np.repeat(ends - sizes, sizes))
                         .astype(np.uint64) + np.uint64(99))
    found.append(mix(np.add.reduceat(powers, ends - sizes)))
    owners.append(np.arange(len(words)))
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    starts = np.searchsorted(owner[order], np.arange(len(words)))
    return (np.concatenate(found)[order] % np.uint64(FEATURES)).astype(np.int32), starts


def emissions(words: list[str], weights: np.ndarray) -> np.ndarray:
    """Each word's mean feature weight per language, times four."""
    found = []
    for i in range(0, len(words), 10_000):
        features, starts = word_features(words[i:i + 10_000])
        sizes = np.diff(np.append(starts, len(features)))
        found.append(np.add.reduceat(weights[features], starts, axis=0) * (4 / sizes[:, None]))
    return np.concatenate(found)


def forward_backward(scores: np.ndarray, sizes: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Every word's language probabilities given its whole chain.

    ``scores`` is (chains, CHAIN, languages); places past a chain's size are ignored.
    """
    step = np.exp(transitions)
    seen = np.exp(scores - scores.max(axis=2, keepdims=True))
    seen[np.arange(scores.shape[1])[None, :] >= sizes[:, None]] = 1
    ahead, behind = np.empty_like(seen), np.ones_like(seen)
    ahead[:, 0] = seen[:, 0] / seen[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, seen.shape[1]):
        now = (ahead[:, t - 1] @ step) * seen[:, t]
        ahead[:, t] = now / now.sum(axis=1, keepdims=True)
    for t in range(seen.shape[1] - 2, -1, -1):
        now = (behind[:, t + 1] * seen[:, t + 1]) @ step.T
        now[t + 1 >= sizes] = 1
        behind[:, t] = now / now.sum(axis=1, keepdims=True)
    both = ahead * behind
    return both / both.sum(axis=2, keepdims=True)


def letter_words(text: str | None) -> list[str]:
    """The text's words in lower case."""
    return text.lower().split() if text else []


def _has_letter(word: str) -> bool:
    return any(map(str.isalpha, word))


def fit_languages(documents: DataFrame, lang_col: str = "lang", text_col: str = "text",
                  order: str | Column = "text", per_language: int = 250,
                  sample_chars: int = 1500, rounds: int = 60) -> LanguageModel:
    """Learn a model from a bounded sample of labelled rows.

    Per language, ``per_language`` rows with the smallest hash of ``order``
    and ``sample_chars`` of each text are used, whatever the table's size.
    Passages of different languages are then put into common chains, so that
    the transitions learn switches of language.  Training follows the exact
    gradient of the chains' likelihood with steps scaled per weight.
    """
    rows = documents.select(F.col(lang_col).alias("lang"),
                            F.substring(text_col, 1, sample_chars).alias("text"),
                            F.xxhash64(order).alias("rank")) \
        .where("lang IS NOT NULL AND text <> ''")
    first = Window.partitionBy("lang").orderBy("rank", "text")
    rows = rows.withColumn("n", F.row_number().over(first)).where(F.col("n") <= per_language)
    sample = sorted((r["rank"], r["lang"], r["text"]) for r in rows.collect())
    languages = sorted({lang for _, lang, _ in sample})
    if not languages:
        return LanguageModel([], np.zeros((FEATURES, 0)), np.zeros((0, 0)))
    # Rows are in the order of a hash, so neighbouring passages differ in language.
    labelled = [(w, languages.index(lang)) for _, lang, text in sample
                for w in letter_words(text) if _has_letter(w)]
    if not labelled:
        return LanguageModel([], np.zeros((FEATURES, 0)), np.zeros((0, 0)))
    vocabulary = sorted({w for w, _ in labelled})
    place = {w: i for i, w in enumerate(vocabulary)}
    n, kinds = len(labelled), len(languages)
    chains = -(-n // CHAIN)
    word = np.zeros(chains * CHAIN, np.int64)
    word[:n] = [place[w] for w, _ in labelled]
    truth = np.zeros((chains * CHAIN, kinds))
    truth[np.arange(n), [k for _, k in labelled]] = 1
    sizes = np.full(chains, CHAIN)
    sizes[-1] = n - (chains - 1) * CHAIN
    both = truth.reshape(chains, CHAIN, kinds)
    switches = np.einsum("cti,ctj->ij", both[:, :-1], both[:, 1:])
    # Switches are counted; the floor leaves unseen ones possible.
    transitions = np.log((switches + 1) / (switches + 1).sum(axis=1, keepdims=True))

    features, starts = word_features(vocabulary)
    counts = np.diff(np.append(starts, len(features)))
    used, column = np.unique(features, return_inverse=True)
    weights, spread = np.zeros((len(used), kinds)), np.full((len(used), kinds), 1e-6)
    for _ in range(rounds):
        score = np.add.reduceat(weights[column], starts, axis=0) * (4 / counts[:, None])
        guess = forward_backward(score[word].reshape(chains, CHAIN, kinds), sizes, transitions)
        error = truth - guess.reshape(-1, kinds)
        error[n:] = 0
        for k in range(kinds):
            per_word = np.bincount(word, error[:, k], len(vocabulary)) * 4 / counts
            slope = np.bincount(column, np.repeat(per_word, counts), len(used)) \
                - 0.01 * weights[:, k]
            spread[:, k] += slope ** 2
            weights[:, k] += 0.3 * slope / np.sqrt(spread[:, k])
    full = np.zeros((FEATURES, kinds), np.float32)
    full[used] = weights
    return LanguageModel(languages, full, transitions)


def _labels(shared):
    key = ("languages", uuid.uuid4().hex)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        words = kept(key, lambda: _WordTable(model))
        kinds, transitions = len(model.languages), model.transitions.astype(np.float32)
        for batch in slices(batches, "text", 2 << 20):
            rows, table = words.word_scores(
                [letter_words(t) for t in batch.column("text").to_pylist()])
            # Every text is cut into chains of its own.
            sizes = [np.minimum(CHAIN, len(r) - np.arange(0, len(r), CHAIN)) for r in rows]
            owner = np.repeat(np.arange(len(rows)), [len(s) for s in sizes])
            sizes = np.concatenate([np.empty(0, np.int64), *sizes])
            total = np.zeros((len(rows), kinds))
            places = np.concatenate([np.empty(0, np.int64), *rows])
            for i in range(0, len(sizes) if kinds else 0, CHAINS_AT_ONCE):
                some = sizes[i:i + CHAINS_AT_ONCE]
                filled = np.arange(CHAIN)[None, :] < some[:, None]
                index = np.zeros(filled.shape, np.int64)
                index[filled], places = np.split(places, [some.sum()])
                chance = forward_backward(table[index], some, transitions) * filled[:, :, None]
                np.add.at(total, owner[i:i + CHAINS_AT_ONCE], chance.sum(axis=1))
            count = np.array([len(r) for r in rows])
            best = total.argmax(axis=1) if kinds else np.zeros(len(rows), int)
            langs = [model.languages[b] if c and kinds else "und" for b, c in zip(best, count)]
            score = [min(1.0, float(t[b] / c)) if c and kinds else 0.0
                     for t, b, c in zip(total, best, count)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(langs, pa.string()), pa.array(score, pa.float64())],
                [*batch.schema.names, "lang_pred", "score"])
    return run


def identify_languages(documents: DataFrame, model: LanguageModel,
                       text_col: str = "text") -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score``.

    Every word of the whole text gets language probabilities from its chain;
    the language with the largest mean wins, and the mean is the score.  Texts
    that are null or have no letter, and all texts if nothing was learned,
    give ``und`` and 0.  Other columns stay; these two are replaced.
    """
    rows = documents.drop("lang_pred", "score")
    names = [f"c{i}" if c != text_col else "text" for i, c in enumerate(rows.columns)]
    schema = ", ".join(f"{n} {f.dataType.simpleString()}" for n, f in zip(names, rows.schema))
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return rows.toDF(*names).mapInArrow(_labels(shared),
                                        f"{schema}, lang_pred string, score double") \
        .toDF(*rows.columns, "lang_pred", "score")
