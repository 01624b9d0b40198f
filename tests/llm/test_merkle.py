"""The manifest against a direct restatement of its rules."""

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from pitchpulse.llm.merkle import dataset_manifest

COLUMNS = ["doc_id", "source", "text"]


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(values):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def climb_all(nodes):
    """The top of a tree, and per leaf the runs above it with its slot in each."""
    paths, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + 16] for i in range(0, len(nodes), 16)]
        for i, p in enumerate(place):
            paths[i].append((runs[p // 16], p % 16))
            place[i] = p // 16
        nodes = [sha(*run) for run in runs]
    return nodes[0], paths


def expected(rows, change):
    groups = defaultdict(list)
    for doc_id, source, text in rows:
        groups[source].append((doc_id, leaf_of((doc_id, source, text)),
                               leaf_of((doc_id, source, change(doc_id, text)))))
    trees = {}
    for source, leaves in groups.items():
        leaves.sort(key=lambda x: (x[0] is not None, x[0] or 0, x[1]))
        trees[source] = leaves, *climb_all([leaf for _, leaf, _ in leaves])
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    root, tops = climb_all([trees[s][1] for s in order])
    found = []
    for source, top in zip(order, tops):
        leaves, subroot, paths = trees[source]
        for (doc_id, leaf, node), path in zip(leaves, paths):
            others = []
            for run, slot in path + top:
                others += run[:slot] + run[slot + 1:]
                node = sha(*run[:slot], node, *run[slot + 1:])
            found.append((doc_id, leaf, subroot, root, sha(*others), node, node == root))
    return found


def test_manifest_restated(spark):
    """Trees of 1 to 5,000 leaves, more groups than one node takes, and odd rows."""
    rows = [(i, "big", f"Text {i}") for i in range(5000)]
    rows += [(i, f"s{i % 20}é", "A" * (i % 3)) for i in range(6000, 6200)]
    rows += [(7000, None, None), (7001, None, ""), (7002, "", "x" * 100_000), (None, "big", "N"),
             (7003, "dup", "Same"), (7003, "dup", "Same"), (7003, "dup", "Other"), (7004, "-", "a")]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string") \
        .withColumn("leaf", F.lit("clash")).withColumn("root", F.lit(1)).repartition(7)
    found = dataset_manifest(df, COLUMNS, received={
        "text": F.when(F.col("doc_id") % 5 == 0, F.lower("text")).otherwise(F.col("text"))})
    want = expected(rows, lambda i, t: t.lower() if t and i is not None and i % 5 == 0 else t)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, want))
    assert {w[-1] for w in want} == {True, False}


def test_single_and_no_rows(spark):
    one = spark.createDataFrame([(1, "a", "t")], "doc_id long, source string, text string")
    row, = dataset_manifest(one, COLUMNS).collect()
    assert row["leaf"] == row["subroot"] == row["root"] == row["folded_root"] and row["verified"]
    assert row["proof_sha256"] == sha()
    assert dataset_manifest(one.where("false"), COLUMNS).collect() == []
