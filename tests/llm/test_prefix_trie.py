"""The prefix trie against a dictionary of all openings."""

import hashlib
import random

import pytest

from pitchpulse.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def restated(conversations):
    """Every opening with its figures; ``conversations`` maps ids to lists of (role, text)."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    children, found = {}, []
    for seq in members:
        if seq:
            children.setdefault(seq[:-1], []).append(seq)

    def below(seq):
        yield seq
        for child in children.get(seq, []):
            yield from below(child)
    for seq, convs in members.items():
        tree = list(below(seq))
        ends = ",".join(map(str, sorted(c for c in convs if len(conversations[c]) == len(seq))))
        found.append((min(convs), len(seq), min(members[seq[:-1]]) if seq else None, len(convs),
                      len(children.get(seq, [])), sum(s not in children for s in tree),
                      sum((len(members[s]) - 1) * len(s[-1][1]) for s in tree if s),
                      hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(map(str, found))


def rows_of(conversations):
    return [(c, i, *turn, "x") for c, turns in conversations.items()
            for i, turn in enumerate(turns)]


@pytest.mark.parametrize("block_rows", [3, 20_000])
def test_trie_restated(spark, block_rows):
    """Made-up turns: few different texts, so that conversations share much, also across blocks."""
    rng = random.Random(5)
    conversations = {c: [(rng.choice(["user", ""]), rng.choice(["", "a", "ab€", "ab€" * 9]))
                         for _ in range(rng.choice([1, 2, 2, 3, 6]))] for c in range(-5, 400)}
    copied = [("user", "same"), ("assistant", "x" * 50_000)]
    conversations |= dict.fromkeys(range(5000, 14_000, 9), copied)
    conversations |= {c: [("user", "same")] * 300 for c in (20_000, 20_001)} | {30_000: []}
    turns = spark.createDataFrame(rows_of(conversations), SCHEMA).repartition(5)
    ids = spark.createDataFrame([(c,) for c in [*conversations, None]], "conv_id long")
    found = prefix_trie(turns, ids, block_rows).collect()
    assert sorted(str(tuple(r)) for r in found) == restated(conversations)


def test_odd_turns(spark):
    """Nulls count as empty and come first; repeated turns stay; no rows give no rows."""
    turns = spark.createDataFrame(
        [(1, 0, "a", "x", ""), (1, None, None, None, ""), (1, 0, "a", "x", ""),
         (None, 1, "a", "x", ""), (2, 5, "", "", ""), (2, 9, "a", "x", "")], SCHEMA)
    found = prefix_trie(turns).collect()
    assert sorted(str(tuple(r)) for r in found) == restated(
        {1: [("", ""), ("a", "x"), ("a", "x")], 2: [("", ""), ("a", "x")]})
    assert prefix_trie(turns.where("false")).collect() == []
