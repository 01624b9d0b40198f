"""Stages of the corpus pipeline on small made-up tables."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, lang, "s", len(t or "")) for i, t, lang in rows], SCHEMA)


def test_unlabelled_texts_stay(spark):
    docs = documents(spark, [(1, "some words", None), (2, "12 !", None), (3, None, None),
                             (4, "\u00e9t\u00e9", None)])
    rows = corpus_pipeline.known_language(spark, docs, "").collect()
    assert sorted((r["doc_id"], r["lang"]) for r in rows) == [(1, None), (4, None)]


def test_repeated_rows_and_missing_ids_leave_one_copy(spark):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(80)) for x in "abcd")
    docs = documents(spark, [(1, a, "en"), (1, a, "en"), (2, b, "en"), (2, c, "en"), (3, a, "en"),
                             (None, d, "en"), (None, d, "en"), (None, b, "en")])
    rows = corpus_pipeline.one_of_each(spark, docs, "")
    assert sorted((r["doc_id"] or 0, r["text"]) for r in rows.collect()) == \
        [(0, d), (1, a), (2, b), (2, c)]
    left = corpus_pipeline.no_repeats(spark, rows, "").collect()
    assert sorted(r["text"] for r in left) == [a, b, c, d]
