"""Repeated passages: block anchors, rolling probes and exact repeated windows."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchpulse.llm.words import free_memory, hash_texts, slices, window_hashes
from pitchpulse.session import run_dir

# Text bytes whose hashes meet in one bucket, about 1.5 million words.
BUCKET_BYTES = 8 << 20
KEY = ["k1", "k2"]


def _inside(bounds: np.ndarray, length: int) -> np.ndarray:
    """Which of the runs of ``length`` words lie inside one text."""
    ok = np.ones(max(int(bounds[-1]) - length + 1, 0), bool)
    for end in bounds[1:-1]:
        ok[max(end - length + 1, 0):end] = False
    return ok


def _cut(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order that sorts hashes by bucket, and each bucket with its first place."""
    place = (((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)).astype(np.int64)
    order = np.argsort(place, kind="stable")
    place = place[order]
    first = np.flatnonzero(np.diff(place, prepend=-1))
    return order, place[first], np.append(first, len(order))


def _once_or_twice(hashes: np.ndarray) -> np.ndarray:
    """The sorted hashes, of which those that repeat stand there twice."""
    hashes = np.sort(hashes)
    third = np.zeros(len(hashes), bool)
    third[2:] = hashes[2:] == hashes[:-2]
    return hashes[~third]


def _probes(block: int, buckets: int):
    """Rolling block hashes by bucket, each once (twice if it repeats), and the anchors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 6 << 20):
            hashes, bounds = hash_texts(batch.column("text"))
            rolling = window_hashes(hashes, block)
            del hashes
            blocks = np.diff(bounds) // block
            doc = np.repeat(np.arange(batch.num_rows), blocks)
            number = np.arange(len(doc)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
            anchor = rolling[bounds[doc] + number * block]
            sent = _once_or_twice(rolling[_inside(bounds, block)])
            del rolling
            k1, k2 = (batch.column(k).to_numpy(zero_copy_only=False) for k in KEY)
            _, found, first = _cut(sent, buckets)
            order, owned, start = _cut(anchor, buckets)
            anchors = dict(zip(owned.tolist(), zip(start[:-1], start[1:])))
            rows = []
            for bucket, a, b in zip(found.tolist(), first[:-1], first[1:]):
                c, d = anchors.get(bucket, (0, 0))
                own = order[c:d]
                rows.append((bucket, sent[a:b].astype(np.uint32).tobytes(),
                             anchor[own].astype(np.uint32).tobytes(), k1[doc[own]].tobytes(),
                             k2[doc[own]].tobytes(), number[own].astype(np.int32).tobytes()))
            names = ["bucket", "probes", "anchors", "k1", "k2", "block"]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, pa.int64() if i == 0 else pa.binary())
                     for i, x in enumerate(zip(*rows))], names)
    return run


def _join(column: pd.Series, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind)


def _repeated_anchors(bucket: pd.DataFrame) -> pd.DataFrame:
    """The anchors whose hash was probed twice or more."""
    probes = np.sort(_join(bucket["probes"], np.uint32))
    twice = np.unique(probes[1:][probes[1:] == probes[:-1]])
    hit = np.isin(_join(bucket["anchors"], np.uint32), twice)
    return pd.DataFrame({"k1": _join(bucket["k1"], np.int64)[hit],
                         "k2": _join(bucket["k2"], np.int64)[hit],
                         "block": _join(bucket["block"], np.int32)[hit]}).drop_duplicates()


def _candidates(hashes: np.ndarray, bounds: np.ndarray, blocks: list, window: int,
                block: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the windows that hold one of their text's repeated anchors."""
    near = np.zeros(len(hashes) + 1, np.int64)
    for start, stop, own in zip(bounds[:-1], bounds[1:], blocks):
        at = np.asarray(own, np.int64) * block + start
        low = np.maximum(at + block - window, start)
        high = np.minimum(at, stop - window)
        fits = low <= high
        np.add.at(near, low[fits], 1)
        np.add.at(near, high[fits] + 1, -1)
    starts = np.flatnonzero(np.cumsum(near[:-1]) > 0)
    return starts, window_hashes(hashes, window)[starts]


def _packs(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The packs of texts in batches, of which only one at a time is held as objects."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]
            free_memory()
        del batch


def _windows(window: int, block: int, buckets: int):
    """Hashes of candidate windows, dealt to buckets in the order of their starts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _packs(batches):
            hashes, bounds = hash_texts(pa.array(row.pop("texts"), pa.string()))
            starts, found = _candidates(hashes, bounds, row["blocks"], window, block)
            owner = np.searchsorted(bounds, starts, side="right") - 1
            weight = np.asarray(row["counts"], np.int64)[owner] > 1
            order, owned, first = _cut(found, buckets)
            if len(owned):
                found, weight = found[order], weight[order]
                yield pa.RecordBatch.from_arrays([
                    pa.array(owned), pa.array([row["pack"]] * len(owned), pa.int64()),
                    pa.array([found[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]),
                    pa.array([np.packbits(weight[a:b]).tobytes()
                              for a, b in zip(first[:-1], first[1:])])],
                    ["bucket", "pack", "hashes", "copied"])
    return run


def _repeated_windows(bucket: pd.DataFrame) -> pd.DataFrame:
    """For every pack, one bit per window that says whether its hash occurs again."""
    parts = [np.frombuffer(h, np.uint64) for h in bucket["hashes"]]
    copied = [np.unpackbits(np.frombuffer(c, np.uint8), count=len(p)).astype(bool)
              for c, p in zip(bucket["copied"], parts)]
    _, group, times = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
    again = (times[group] > 1) | np.concatenate(copied)
    cuts = np.cumsum([len(p) for p in parts])[:-1]
    return pd.DataFrame({"bucket": bucket["bucket"], "pack": bucket["pack"],
                         "bits": [np.packbits(x).tobytes() for x in np.split(again, cuts)]})


def _covered(window: int, block: int, buckets: int):
    """Every text's repeated spans as word positions, from its pack's answers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _packs(batches):
            hashes, bounds = hash_texts(pa.array(row.pop("texts"), pa.string()))
            starts, found = _candidates(hashes, bounds, row["blocks"], window, block)
            order, owned, first = _cut(found, buckets)
            bits = {x["bucket"]: x["bits"] for x in row["answers"] or []}
            again = [np.unpackbits(np.frombuffer(bits[b], np.uint8), count=int(j - i))
                     for b, i, j in zip(owned.tolist(), first[:-1], first[1:])]
            hit = starts[order][np.concatenate(again).astype(bool)] if again else starts[:0]
            edge = np.zeros(len(hashes) + 1, np.int64)
            np.add.at(edge, hit, 1)
            np.add.at(edge, hit + window, -1)
            covered = np.concatenate([[0], np.cumsum(edge[:-1]) > 0, [0]]).astype(np.int8)
            turn = np.diff(covered)
            low, high = np.flatnonzero(turn == 1), np.flatnonzero(turn == -1)
            spans = [[] for _ in row["k1"]]
            # A span never runs on into the next text, but two may touch there.
            for a, b in zip(low.tolist(), high.tolist()):
                while a < b:
                    k = int(np.searchsorted(bounds, a, side="right")) - 1
                    stop = min(b, int(bounds[k + 1]))
                    spans[k].append({"start": a - int(bounds[k]), "end": stop - int(bounds[k])})
                    a = stop
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["k1"], pa.int64()), pa.array(row["k2"], pa.int64()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int32()),
                                                     ("end", pa.int32())])))],
                ["k1", "k2", "spans"])
    return run


def repeated_passages(documents: DataFrame, window: int = 35,
                      text_col: str = "text") -> DataFrame:
    """``documents`` with ``spans``: the word ranges that also stand elsewhere.

    Words are what spaces and the characters 9 to 13 part.  A word is covered
    if it lies in a run of ``window`` words that starts at a second place too,
    in the same or another document.  ``spans`` holds maximal ranges as structs
    of ``start`` and ``end`` (exclusive), counted in words; it is null or
    empty where nothing repeats.

    Texts are indexed by fixed blocks of half a window, so that every window
    holds a whole one.  All rolling runs of block length probe this index; a
    block probed twice makes the windows around it candidates.  Those windows
    are then compared by 64-bit hashes, and the repeated ones merge to maximal
    repeats.  Hashes travel packed and once per batch, so a passage shared by
    very many documents does not weigh on one task.

    Null, empty and short texts have no spans.  Equal texts share one answer.
    An existing column ``spans`` is replaced.
    """
    spark = documents.sparkSession
    folder = run_dir(spark, "repeated_passages")
    block = (window + 1) // 2
    text = F.col(text_col).cast("string")
    keys = [F.xxhash64(text).alias("k1"), F.xxhash64(F.lit(7), text).alias("k2")]
    rows = documents.select(text.alias("text"), *keys).where("text IS NOT NULL")
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = total // BUCKET_BYTES + 1

    flagged = rows.mapInArrow(
        _probes(block, buckets), "bucket long, probes binary, anchors binary, k1 binary, "
        "k2 binary, block binary").groupBy("bucket") \
        .applyInPandas(_repeated_anchors, "k1 long, k2 long, block int") \
        .groupBy(*KEY).agg(F.collect_set("block").alias("blocks"))
    flagged.write.parquet(f"{folder}/flagged")
    flagged = spark.read.schema("k1 long, k2 long, blocks array<int>") \
        .parquet(f"{folder}/flagged")

    # Texts with repeated blocks, one copy of each, in packs of bounded size.
    packs = buckets * 4
    rows.groupBy(*KEY).agg(F.count("*").alias("n"), F.first("text").alias("text")) \
        .join(flagged, KEY).groupBy(F.pmod("k1", F.lit(packs)).alias("pack")).agg(
            F.collect_list(F.struct("k1", "k2", "text", "n", "blocks")).alias("x")) \
        .select("pack", F.col("x.k1").alias("k1"), F.col("x.k2").alias("k2"),
                F.col("x.text").alias("texts"), F.col("x.n").alias("counts"),
                F.col("x.blocks").alias("blocks")).write.parquet(f"{folder}/packs")
    packed = spark.read.schema("pack long, k1 array<long>, k2 array<long>, texts array<string>, "
                               "counts array<long>, blocks array<array<int>>") \
        .parquet(f"{folder}/packs")
    answers = packed.mapInArrow(_windows(window, block, buckets),
                                "bucket long, pack long, hashes binary, copied binary") \
        .groupBy("bucket").applyInPandas(_repeated_windows, "bucket long, pack long, bits binary") \
        .groupBy("pack").agg(F.collect_list(F.struct("bucket", "bits")).alias("answers"))
    spans = packed.join(answers, "pack", "left").mapInArrow(
        _covered(window, block, buckets),
        "k1 long, k2 long, spans array<struct<start:int,end:int>>").where("size(spans) > 0")
    spans.write.parquet(f"{folder}/spans")
    spans = spark.read.schema(spans.schema).parquet(f"{folder}/spans") \
        .select(F.col("k1").alias("__k1"), F.col("k2").alias("__k2"), "spans")
    kept = [c for c in documents.columns if c != "spans"]
    return documents.select(*kept, keys[0].alias("__a"), keys[1].alias("__b")) \
        .join(spans, (F.col("__a") == F.col("__k1")) & (F.col("__b") == F.col("__k2")), "left") \
        .select(*kept, "spans")


def _without(text: str | None, spans: list | None) -> tuple[int, int, bytes]:
    """Words of a text, words inside its spans, and the rest joined by single spaces."""
    words = text.encode().split() if text else []
    n, removed = len(words), 0
    for span in reversed(spans if spans is not None else []):
        removed += span["end"] - span["start"]
        del words[span["start"]:span["end"]]
    return n, removed, b" ".join(words)


def passage_digests(documents: DataFrame, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``n_words``, ``n_removed`` and the kept words' SHA-256 per row with ``spans``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            out = [_without(t, s) for t, s in zip(batch.column("text").to_pylist(),
                                                  batch.column("spans").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([x[0] for x in out], pa.int64()),
                 pa.array([x[1] for x in out], pa.int64()),
                 pa.array([hashlib.sha256(x[2]).hexdigest() for x in out], pa.string())],
                ["id", "n_words", "n_removed", "kept_sha256"])
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), "spans")
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, n_words long, n_removed long, kept_sha256 string") \
        .withColumnRenamed("id", id_col)


def remove_passages(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """``documents`` without the words in ``spans``; untouched texts stay as they are."""
    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([None if s is None else _without(t, s)[2].decode()
                          for t, s in zip(texts, spans)], dtype=object)
    # Only texts with spans go to Python.  A later filter on the text would run a
    # deterministic function twice, and two branches would shuffle every text twice.
    text, spans = (F.when(F.size("spans") > 0, F.col(c)) for c in (text_col, "spans"))
    return documents.withColumn(text_col, F.coalesce(cut.asNondeterministic()(text, spans),
                                                     text_col)).drop("spans")
