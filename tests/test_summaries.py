import datetime as dt

import pandas as pd

from pitchpulse.operators import summaries
from pitchpulse.plans import enrich, marts
from pitchpulse.sources.tables import run_sql


def test_context_lists_equal_rankings(spark, sf001):
    ctx = enrich.trend_context(spark, sf001)
    top = enrich.top_visible_topics(spark, sf001)
    from_ctx = {(r["match_id"], i + 1, x["label"], x["n"]) for r in ctx.collect()
                for i, x in enumerate(r["top_topics"])}
    assert from_ctx == {tuple(r) for r in top.collect()}
    neg = {(r["match_id"], i + 1, x["label"], x["n"]) for r in ctx.collect()
           for i, x in enumerate(r["negative_topics"])}
    assert neg == {tuple(r) for r in enrich.top_negative_topics(spark, sf001).collect()}
    for r in ctx.collect():
        counts = r["sentiment_counts"]
        assert r["dominant_sentiment"] == (counts[0]["label"] if counts else "non disponible")
        assert [c["n"] for c in counts] == sorted((c["n"] for c in counts), reverse=True)


def test_summary_methods_and_fallbacks(spark, sf001):
    ctx = enrich.trend_context(spark, sf001).limit(3)
    ts = dt.datetime(2030, 12, 20, tzinfo=dt.timezone.utc)
    template = summaries.trend_summaries(ctx, ts).collect()
    assert {r["summary_method"] for r in template} == {summaries.METHOD_TEMPLATE}
    assert all("Posts analysés" in r["summary_text"] for r in template)

    # Made-up generators: one answers, one answers nothing, one fails.
    def echo(prompts: pd.Series) -> pd.Series:
        return prompts.str.len().astype(str)

    def empty(prompts: pd.Series) -> pd.Series:
        return pd.Series([""] * len(prompts))

    def broken(prompts: pd.Series) -> pd.Series:
        raise RuntimeError("generator unavailable")

    got = {f.__name__: summaries.trend_summaries(ctx, ts, f).collect() for f in (echo, empty, broken)}
    assert {r["summary_method"] for r in got["echo"]} == {summaries.METHOD_GENERATED}
    assert {r["summary_method"] for r in got["empty"]} == {summaries.METHOD_TEMPLATE_EMPTY}
    assert {r["summary_method"] for r in got["broken"]} == {summaries.METHOD_TEMPLATE_ERROR}
    texts = {r["match_id"]: r["summary_text"] for r in template}
    assert all(r["summary_text"] == texts[r["match_id"]] for r in got["broken"])


def test_summary_upsert_keeps_stored_names(spark, sf001):
    ts = dt.datetime(2030, 12, 21, tzinfo=dt.timezone.utc)
    merged = {r["match_id"]: r for r in marts.merged_summaries(spark, sf001, ts).collect()}
    stored = {r["match_id"]: r for r in spark.read.parquet(f"{sf001}/summary_store.parquet").collect()}
    new = {r["match_id"]: r for r in enrich.summaries_of(spark, sf001, ts).collect()}
    assert set(merged) == set(stored) | set(new)
    for k, r in merged.items():
        if k in stored:
            assert r["match_name"] == stored[k]["match_name"]
        if k in new:
            assert r["summary_text"] == new[k]["summary_text"]
        else:
            assert r["summary_text"] == stored[k]["summary_text"]


def test_export_reads_back_the_report(spark, sf001):
    exported = enrich.export_reports(spark, sf001)
    report = enrich.reaction_report(spark, sf001)
    assert [(f.name, f.dataType) for f in exported.schema] == \
        [(f.name, f.dataType) for f in report.schema]
    assert exported.exceptAll(report).count() == 0 and report.exceptAll(exported).count() == 0


def test_parameterised_sql(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/post_documents.parquet")
    out = run_sql(spark, "SELECT count(*) AS n FROM posts WHERE match_id = :m", {"posts": docs},
                  {"m": "aldoria_vs_brevland"})
    assert out.first()["n"] == docs.filter("match_id = 'aldoria_vs_brevland'").count()
