"""Corpus operators against direct restatements of their rules, on odd and normal rows."""

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchpulse.llm import queries
from pitchpulse.llm.benchmark_overlap import benchmark_overlap
from pitchpulse.llm.language_crf import fit_languages, identify_languages
from pitchpulse.llm.near_duplicates import near_duplicates
from pitchpulse.llm.pieces import PieceModel, decode_pieces, encode_pieces
from pitchpulse.llm.repeated_passages import (passage_digests, remove_passages,
                                              repeated_passages)
from pitchpulse.llm.shards import assign_shards, write_shards
from pitchpulse.llm.token_counts import _Counter, count_tokens

LOWER = {c: c + 32 for c in range(65, 91)}
SPACED = r"[^\x20\x09-\x0D]+"
LETTERS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
TOKENIZERS = os.environ.get("TOKENIZER_DIR")
SCHEMA = "doc_id long, text string, lang string, n long, id string, size string, spans string"


def rows_with_odd_texts(spark):
    """Made-up texts: null, empty, blank, very long, repeated, and columns with clashing names."""
    base = " ".join(f"word{i}" for i in range(120))
    texts = [None, "", " \n ", "one", "One", base, base, base + " end", "x y " * 20_000,
             "é É über, straße 東京 😀", "... 123 !!"]
    return spark.createDataFrame([(i, t, "aa" if i % 2 else None, i, "id", "size", "spans")
                                  for i, t in enumerate(texts)], SCHEMA)


def texts_of(df):
    return {r["doc_id"]: r["text"] for r in df.select("doc_id", "text").collect()}


def brute_components(texts, size):
    sets = {}
    for i, text in texts.items():
        w = re.findall(SPACED, (text or "").translate(LOWER))
        sets[i] = {tuple(w[j:j + size]) for j in range(max(1, len(w) - size + 1))} if w else set()
    head = {i: i for i in sets}

    def top(i):
        while head[i] != i:
            i = head[i]
        return i
    ids = sorted(sets)
    for n, b in enumerate(ids):
        for a in ids[:n]:
            x, y = sets[a], sets[b]
            if x and y and 5 * min(len(x), len(y)) >= 4 * max(len(x), len(y)):
                both = len(x & y)
                if 100 * both >= 80 * (len(x) + len(y) - both):
                    p, q = top(a), top(b)
                    head[max(p, q)] = min(p, q)
    return {i: (len(sets[i]), top(i)) for i in sets}


def brute_repeats(texts, window):
    words = {i: re.findall(SPACED, t or "") for i, t in texts.items()}
    seen = Counter(tuple(w[i:i + window]) for w in words.values()
                   for i in range(len(w) - window + 1))
    out = {}
    for i, w in words.items():
        gone = bytearray(len(w))
        for j in range(len(w) - window + 1):
            if seen[tuple(w[j:j + window])] > 1:
                gone[j:j + window] = b"\1" * window
        rest = " ".join(x for x, g in zip(w, gone) if not g)
        out[i] = (len(w), sum(gone), hashlib.sha256(rest.encode()).hexdigest())
    return out


def brute_overlap(texts, items):
    windows, out = defaultdict(set), {}
    for item, text in items:
        w = re.findall(LETTERS, (text or "").translate(LOWER))
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i:i + 10])].add(str(item))
    sizes = {len(w) for w in windows}
    for i, text in texts.items():
        w = re.findall(LETTERS, (text or "").translate(LOWER))
        hit, found = bytearray(len(w)), set()
        for n in sizes:
            for j in range(len(w) - n + 1):
                if tuple(w[j:j + n]) in windows:
                    hit[j:j + n] = b"\1" * n
                    found |= windows[tuple(w[j:j + n])]
        out[i] = (len(w), sum(hit), sorted(found))
    return out


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates(spark, odd, size):
    for df in (rows_with_odd_texts(spark), spark.read.parquet(f"{odd}/documents.parquet")):
        want = brute_components(texts_of(df), size)
        found = near_duplicates(df, shingle_words=size).collect()
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == want
        assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_large_group_of_copies_is_linked_across_blocks(spark, monkeypatch):
    import random

    from pitchpulse.llm import near_duplicates as module
    monkeypatch.setattr(module, "BLOCK_SHINGLES", 2_000)
    draw = random.Random(5)
    base = [f"w{i}" for i in range(200)]
    # Made-up copies, each with up to a tenth of its words changed.
    texts = {k: " ".join(f"z{draw.random()}" if draw.random() < 0.001 * k else w for w in base)
             for k in range(1, 100)}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates(df, shingle_words=2).collect()}
    assert found == {i: c for i, (_, c) in brute_components(texts, 2).items()}


def test_pairs_among_half_similar_documents_are_found(spark):
    import random

    draw = random.Random(3)
    pool = [f"p{i}" for i in range(500)]
    # Made-up word lists: 300 of 500 common words each, and after every tenth a near copy.
    texts = {}
    for k in range(0, 6000, 2):
        own = draw.sample(pool, 300)
        texts[k] = " ".join(own)
        if k % 20 == 0:
            spare = draw.sample(sorted(set(pool) - set(own)), 29)
            texts[k + 1] = " ".join(own[29:] + spare)
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates(df, shingle_words=1).collect()}
    assert all(found[k + 1] == found[k] for k in range(0, 6000, 20))
    assert sum(i == c for i, c in found.items()) == 3000


def test_large_buckets_are_compared_in_chunks(spark, monkeypatch):
    import random

    from pitchpulse.llm import near_duplicates as module
    monkeypatch.setattr(module, "BLOCK_SHINGLES", 2_000)
    monkeypatch.setattr(module, "BLOCK_ROWS", 4)
    monkeypatch.setattr(module, "PACK_ROWS", 50)
    draw = random.Random(8)
    base = [f"w{i}" for i in range(200)]
    # Made-up variants of one text, most of them too far from it and from each other.
    texts = {k: " ".join(f"z{draw.random()}" if draw.random() < 0.003 * (k % 60) else w
                         for w in base) for k in range(1, 200)}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates(df, shingle_words=1).collect()}
    assert found == {i: c for i, (_, c) in brute_components(texts, 1).items()}


def test_repeated_passages(spark, odd):
    for df in (rows_with_odd_texts(spark), spark.read.parquet(f"{odd}/documents.parquet")):
        found = repeated_passages(df)
        got = {r["doc_id"]: tuple(r)[1:] for r in passage_digests(found).collect()}
        assert got == brute_repeats(texts_of(df), 35)
    left = texts_of(remove_passages(repeated_passages(rows_with_odd_texts(spark))))
    assert (left[5], left[7], left[2], left[0]) == ("", "end", " \n ", None)


def test_benchmark_overlap(spark, odd):
    items = spark.createDataFrame(
        [(1, "word3 WORD4 word5"), (2, " ".join(f"word{i}" for i in range(50, 62))),
         (3, None), (4, "..."), (5, "word3 word4 word5")], "item_id long, text string")
    cases = [(rows_with_odd_texts(spark), items),
             (spark.read.parquet(f"{odd}/documents.parquet"),
              spark.read.parquet(f"{odd}/benchmark.parquet"))]
    for df, benchmark in cases:
        want = brute_overlap(texts_of(df), [tuple(r) for r in benchmark.collect()])
        found = benchmark_overlap(df, benchmark).collect()
        assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in found} == want


def test_benchmark_overlap_within_slack(spark):
    docs = spark.createDataFrame([(1, "red green big blue"), (2, "red x x x x x blue green")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(7, "red green blue")], "item_id long, text string")
    near = {r["doc_id"]: r["items"] for r in benchmark_overlap(docs, items, slack=1).collect()}
    assert near == {1: ["7"], 2: []}


def test_shards(spark, sf001, scratch):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = assign_shards(docs, 8).collect()
    assert len(rows) == docs.count()
    total, largest = sum(r["size"] for r in rows), max(r["size"] for r in rows)
    shards = defaultdict(list)
    for r in rows:
        shards[r["shard"]].append(r)
    assert sorted(shards) == list(range(8))
    for own in shards.values():
        assert sorted(r["slot"] for r in own) == list(range(len(own)))
        assert abs(sum(r["size"] for r in own) - total / 8) <= largest
    write_shards(docs, assign_shards(docs, 8), f"{scratch}/shards")
    assert spark.read.parquet(f"{scratch}/shards").count() == len(rows)
    assert assign_shards(rows_with_odd_texts(spark), 3).count() == 11
    assert assign_shards(docs.limit(0), 3).count() == 0


@pytest.mark.skipif(not TOKENIZERS, reason="no tokenizer files")
def test_token_counts_equal_the_library(spark, odd):
    from tokenizers import Tokenizer

    path = f"{TOKENIZERS}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    special = spark.createDataFrame([(1, "a <|endoftext|> b  c\n\n d"), (2, "  x\t y")],
                                    "doc_id long, text string")
    for df in (special, rows_with_odd_texts(spark), spark.read.parquet(f"{odd}/documents.parquet")):
        texts = texts_of(df)
        for r in count_tokens(df, path).collect():
            text = texts[r["doc_id"]] or ""
            assert r["n_tokens"] == len(library.encode(text, add_special_tokens=False))
            assert (r["n_bytes"], r["over_limit"]) == (len(text.encode()), r["n_tokens"] > 1024)


@pytest.mark.skipif(not TOKENIZERS, reason="no tokenizer files")
def test_long_runs_take_time_in_proportion_and_no_lasting_memory():
    import sentencepiece

    path = f"{TOKENIZERS}/piece_bpe_32k.model"
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    model = PieceModel(path)
    for text in ("a" + " " * 300_000 + "b", " " * 77 + "word" + " " * 1001, "ab" * 5000):
        assert list(np.frombuffer(model.encode_texts([text])[0], np.int32)) == library.encode(text)
    assert max(map(len, model.known)) <= 64
    counter = _Counter(f"{TOKENIZERS}/byte_bpe_50k.json")
    texts = ["字" * 2000 + str(i) for i in range(20)]
    assert counter.count(texts) == counter.encode(texts)
    assert max(map(len, counter.known), default=0) <= 64


@pytest.mark.skipif(not TOKENIZERS, reason="no tokenizer files")
def test_pieces_equal_the_library_and_decode(spark, odd):
    import sentencepiece

    path = f"{TOKENIZERS}/piece_bpe_32k.model"
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for df in (rows_with_odd_texts(spark), spark.read.parquet(f"{odd}/documents.parquet")):
        texts = texts_of(df)
        encoded = encode_pieces(df, path)
        for r in encoded.collect():
            assert r["token_ids"] == library.encode(texts[r["doc_id"]] or "")
        back = texts_of(decode_pieces(encoded, path))
        assert all(back[i] == (t or "") for i, t in texts.items())


@pytest.mark.skipif(not TOKENIZERS, reason="no tokenizer files")
def test_unigram_scores_are_maximised(tmp_path):
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto()
    with open(f"{TOKENIZERS}/piece_bpe_32k.model", "rb") as file:
        proto.ParseFromString(file.read())
    proto.trainer_spec.model_type = 1
    for i, piece in enumerate(proto.pieces):  # scores without ties
        piece.score = -5 - (i * 7919 % 32003) / 3200
    path = tmp_path / "unigram.model"
    path.write_bytes(proto.SerializeToString())
    library = sentencepiece.SentencePieceProcessor(model_file=str(path))
    text = "the quick brown fox jumps over information theory and unbelievable things"
    model = PieceModel(str(path))
    words = model.marked_words(text)
    known = dict(model.encode_words(list(set(words))))
    assert [i for w in words for i in known[w]] == library.encode(text)


def test_languages_on_held_out_documents(spark, sf001):
    found = queries.document_languages(spark, sf001).join(
        spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id")
    rows = found.where("held_out AND lang IS NOT NULL").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.95 * len(rows)
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_languages_of_odd_and_unlabelled_rows(spark):
    odd = rows_with_odd_texts(spark)
    found = {r["doc_id"]: r["lang_pred"] for r in identify_languages(
        odd, fit_languages(odd)).collect()}
    assert [found[i] for i in (0, 1, 2, 10)] == ["und"] * 4 and found[5] == "aa"
    nothing = fit_languages(odd.withColumn("lang", F.lit(None).cast("string")))
    assert {r["lang_pred"] for r in identify_languages(odd, nothing).collect()} == {"und"}


def test_empty_tables_give_empty_results(spark):
    none = rows_with_odd_texts(spark).limit(0)
    items = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert near_duplicates(none).count() == 0
    assert repeated_passages(none).count() == 0
    assert benchmark_overlap(none, items).count() == 0
    assert benchmark_overlap(rows_with_odd_texts(spark), items.limit(0)).count() == 11
    assert identify_languages(none, fit_languages(none)).count() == 0


def test_overlap_with_capitals_of_any_script_and_missing_ids(spark):
    """Made-up words; a capital sigma has two small forms, and only A to Z are lower-cased."""
    items = spark.createDataFrame([("g", "\u0391\u03a3 \u03b2\u03b3"), ("e", "One Two")],
                                  "item_id string, text string")
    docs = spark.createDataFrame(
        [(1, "\u0391\u03a3.\u03b2\u03b3"), (2, "\u03b1\u03c2 \u03b2\u03b3"), (None, "x oNE two"),
         (None, "y"), (None, None)], "doc_id long, text string")
    found = benchmark_overlap(docs, items).select("doc_id", "text", "n_hit", "items").collect()
    assert sorted((r["n_hit"], r["items"], r["text"] or "") for r in found) == [
        (0, [], ""), (0, [], "y"), (0, [], "\u03b1\u03c2 \u03b2\u03b3"), (2, ["e"], "x oNE two"),
        (2, ["g"], "\u0391\u03a3.\u03b2\u03b3")]


def test_workers_give_memory_back_after_a_large_comparison(monkeypatch):
    """They outlive their tasks, so what they keep adds to that of later steps."""
    import numpy as np
    import pandas as pd

    from pitchpulse.llm import near_duplicates as module

    freed = []
    monkeypatch.setattr(module, "free_memory", lambda: freed.append(1))

    def links(size):
        sets = [np.arange(size, dtype=np.uint64)] * 2
        return module._links(0.8, ["centre", "block"])(pd.DataFrame({
            "centre": 1, "block": 0, "id": [1, 2], "n": size, "shingles": [s.tobytes() for s in sets],
            "registers": [r.tobytes() for r in module.sketch_sets(sets)]}))
    assert links(10).values.tolist() == [[1, 2]] and not freed
    assert links(module.FREE_SHINGLES).values.tolist() == [[1, 2]] and freed


def test_long_batches_are_probed_in_little_memory():
    """Words as objects would take many times their text's bytes in every worker."""
    import tracemalloc

    import pyarrow as pa

    from pitchpulse.llm import repeated_passages as module

    text = " ".join(f"w{i}" for i in range(2000))
    column = {"text": pa.array([f"{k} {text}" for k in range(400)]), "k1": pa.array(range(400)),
              "k2": pa.array(range(400))}
    batch = pa.RecordBatch.from_pydict(column)
    tracemalloc.start()
    found = list(module._probes(25, 4)(iter([batch])))
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert sum(b.num_rows for b in found) == 4
    assert most < 10 * batch.column("text").nbytes


def test_passages_are_cut_in_one_pass_over_the_texts(spark):
    """Further branches would each shuffle every text again."""
    run = " ".join(f"w{i}" for i in range(12))
    docs = spark.createDataFrame([(1, f"a  b {run}"), (2, f"{run} c"), (3, " d\n e "), (4, None),
                                  (5, run)], "doc_id long, text string")
    cut = remove_passages(repeated_passages(docs, window=10)).where("text <> '' OR text IS NULL")
    assert {r["doc_id"]: r["text"] for r in cut.collect()} == {
        1: "a b", 2: "c", 3: " d\n e ", 4: None}
    plan = cut._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1 and plan.count("ArrowEvalPython") == 1
