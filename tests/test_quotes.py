"""Quotes against a direct restatement that compares all posts."""

import math
import re
from collections import Counter, defaultdict

import pytest

from pitchpulse.operators import quotes
from pitchpulse.operators.quotes import match_quotes


def restated(rows, k):
    matches = defaultdict(list)
    for post_id, match, text in rows:
        if match is not None and text is not None and text.strip():
            matches[match].append((post_id, text))
    found = []
    for match, posts in matches.items():
        seen = Counter(w for _, t in posts for w in set(t.lower().split()))

        def vector(text):
            v = {w: c * math.log(len(posts) / seen[w]) for w, c in Counter(text.lower().split()).items()}
            size = math.sqrt(sum(x * x for x in v.values()))
            return {w: x / size for w, x in v.items()} if size else {}

        def like(a, b):
            return sum(x * b.get(w, 0) for w, x in a.items())
        vectors = {t: vector(t) for _, t in posts}
        copies = Counter(t for _, t in posts)
        centre = {t: sum(n * like(v, vectors[o]) for o, n in copies.items()) / len(posts)
                  for t, v in vectors.items()}
        taken = []
        left = set(vectors)
        while left and len(taken) < k:
            top = max(centre[t] for t in left)
            text = min(t for t in left if centre[t] >= top - 1e-9)
            taken.append(text)
            left = {t for t in left if t != text and like(vectors[t], vectors[text]) < 0.5}
        found += [(match, i, min(p for p, t in posts if t == text), text, copies[text],
                   round(centre[text], 9)) for i, text in enumerate(taken, 1)]
    return sorted(found)


@pytest.mark.parametrize("k", [3])
def test_quotes_restated(spark, odd, k):
    posts = spark.read.parquet(f"{odd}/enriched_posts.parquet") \
        .select("post_id", "match_id", "text_clean")
    rows = [tuple(r) for r in posts.collect()]
    # Made-up matches: copies of one text only, ties, and a single post.
    rows += [(f"x{i}", "one text", "same same") for i in range(4)]
    rows += [("y1", "ties", "b c"), ("y2", "ties", "a d"), ("z", "single", "Alone")]
    df = spark.createDataFrame(rows, posts.schema)
    found = [(*tuple(r)[:5], round(r["centrality"], 9)) for r in match_quotes(df, k).collect()]
    assert sorted(found) == restated(rows, k)


def test_planted_message_comes_first(spark):
    """Made-up posts: many say the same in slightly other words, the others nothing alike."""
    rows = [(f"a{i:03}", "m", f"what a goal by marsh number{i}") for i in range(60)]
    rows += [(f"b{i:03}", "m", f"w{i} x{i} y{i} z{i}") for i in range(200)]
    first, second = match_quotes(spark.createDataFrame(
        rows, "post_id string, match_id string, text_clean string"), 2).orderBy("rank").collect()
    assert first["text_clean"].startswith("what a goal by marsh")
    assert second["text_clean"].startswith("w")


def test_texts_are_not_shuffled_once_per_word(spark):
    """A small vocabulary goes to the texts, although the size of the posts is unknown."""
    posts = spark.createDataFrame([("m", "1", "a goal"), ("m", "2", "a save")],
                                  "match_id string, post_id string, text_clean string")
    plan = quotes.text_vectors(posts)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"BroadcastHashJoin \[match_id#\d+, word#", plan)
    assert not re.search(r"SortMergeJoin\S* \[match_id#\d+, word#", plan)
