import math

from pitchpulse.operators.lexicon import lexicon_sentiment, polarity_sentiment

# A made-up lexicon for the test, with each kind of entry.
LEXICON = [("good", "valence", 1.9), ("bad", "valence", -2.5), ("love", "valence", 3.2),
           ("not", "negator", -0.74), ("never", "negator", -0.74),
           ("very", "booster", 0.293), ("slightly", "booster", -0.293)]


def brute_force(text, lexicon):
    """Direct restatement of the scoring rule, one token at a time."""
    kinds = {t: (k, w) for t, k, w in lexicon}
    toks = [t for t in (text or "").lower().split() if t]
    s = 0.0
    for i, t in enumerate(toks):
        if kinds.get(t, ("", 0))[0] != "valence":
            continue
        v = kinds[t][1]
        if i > 0 and kinds.get(toks[i - 1], ("", 0))[0] == "booster":
            v += kinds[toks[i - 1]][1] * (1 if v > 0 else -1 if v < 0 else 0)
        if any(kinds.get(p, ("", 0))[0] == "negator" for p in toks[max(0, i - 3):i]):
            v *= -0.74
        s += v
    return s / math.sqrt(s * s + 15)


TEXTS = ["good", "not good", "not very good", "very bad", "slightly good", "never ever really good",
         "never a b c good", "good bad love", "", None, "GOOD good", "not not good"]


def test_lexicon_matches_brute_force(spark):
    lex = spark.createDataFrame(LEXICON, "term string, kind string, weight double")
    posts = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "post_id int, text_clean string")
    got = {r["post_id"]: r for r in lexicon_sentiment(posts, lex).collect()}
    for i, t in enumerate(TEXTS):
        want = brute_force(t, LEXICON)
        assert abs(got[i]["sentiment_score"] - want) < 1e-12, t
        label = "positive" if want >= 0.05 else "negative" if want <= -0.05 else "neutral"
        assert got[i]["sentiment_label"] == label


def test_lexicon_on_odd_tables(spark, odd):
    lex_df = spark.read.parquet(f"{odd}/sentiment_lexicon.parquet")
    lexicon = [tuple(r) for r in lex_df.select("term", "kind", "weight").collect()]
    silver = spark.read.parquet(f"{odd}/silver_posts.parquet")
    rows = lexicon_sentiment(silver, lex_df).select("text_clean", "sentiment_score").collect()
    assert len(rows) == silver.count()
    for r in rows:
        assert abs(r["sentiment_score"] - brute_force(r["text_clean"], lexicon)) < 1e-9


def test_polarity(spark):
    lex = spark.createDataFrame(LEXICON, "term string, kind string, weight double")
    posts = spark.createDataFrame([(1, "good bad good"), (2, "not very"), (3, None),
                                   (4, "love love")], "post_id int, text_clean string")
    got = {r["post_id"]: r for r in polarity_sentiment(posts, lex).collect()}
    assert abs(got[1]["polarity"] - (1.9 * 2 - 2.5) / 3 / 4) < 1e-12
    assert got[2]["polarity"] == 0.0 and got[2]["sentiment_label"] == "neutral"
    assert got[3]["polarity"] == 0.0
    assert got[4]["sentiment_label"] == "positive"


def test_weights_count_exactly_and_large_lexicons_work(spark):
    # Made-up filler terms and a weight of six decimals.
    rows = [(f"term{i}", "valence", 1.0) for i in range(7500)] + [("fine", "valence", 1.234567)]
    lex = spark.createDataFrame(rows, "term string, kind string, weight double")
    posts = spark.createDataFrame([("fine",), ("term7 fine",)], "text_clean string")
    got = [r["polarity"] for r in polarity_sentiment(posts, lex).collect()]
    assert got == [1.234567 / 4, (1.0 + 1.234567) / 2 / 4]
