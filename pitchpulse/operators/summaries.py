"""Per-match trend context and trend summaries.

The context gathers, per match, the figures a summary describes: period,
totals, sentiment counts and the leading topics and sources.  Count lists
are built from top-k rankings, so no match's full list is collected.  The
summary is a fixed French template rendered with column functions; an
optional text generator may replace it, run with ``mapInPandas`` on the
executors, and each row records which produced it.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchpulse.functions.labels import NEGATIVE_FR
from pitchpulse.functions.text import parse_iso_timestamp

NOT_AVAILABLE = "non disponible"
NO_DATA = "aucune donnée"
# How a summary was produced.
METHOD_TEMPLATE = "template"
METHOD_GENERATED = "generated"
METHOD_TEMPLATE_EMPTY = "template_after_empty_reply"
METHOD_TEMPLATE_ERROR = "template_after_generator_error"

CONTEXT_COLUMNS = ["match_id", "match_name", "start_date", "end_date", "total_posts",
                   "sentiment_counts", "dominant_sentiment", "top_topics", "negative_topics",
                   "top_sources"]
_EMPTY_LIST = "array<struct<label:string,n:bigint>>"


def trend_context(enriched: DataFrame, top_topics: int = 5, negative_topics: int = 3,
                  top_sources: int = 5) -> DataFrame:
    """One row per match id with the figures a trend summary describes."""
    posts = enriched.filter(F.col("match_id").isNotNull())
    base = posts.groupBy("match_id").agg(
        F.mode("match_name", True).alias("match_name"),
        F.min(parse_iso_timestamp(F.col("created_at"))).alias("start_date"),
        F.max(parse_iso_timestamp(F.col("created_at"))).alias("end_date"),
        F.count(F.lit(1)).alias("total_posts"),
    )
    negative = F.when(F.col("sentiment_label") == NEGATIVE_FR, F.col("topic_label"))
    lists = {"sentiment_counts": (F.col("sentiment_label"), None),
             "top_topics": (F.col("topic_label"), top_topics),
             "negative_topics": (negative, negative_topics),
             "top_sources": (F.col("source"), top_sources)}
    # All lists are counted in one grouping, by list and label.
    labels = posts.select("match_id", F.inline(F.array(*[
        F.struct(F.lit(name).alias("list"), label.alias("label"))
        for name, (label, _) in lists.items()]))).where("label IS NOT NULL")
    order = Window.partitionBy("match_id", "list").orderBy(F.desc("n"), "label")
    within = F.lit(False)
    for name, (_, k) in lists.items():
        within |= (F.col("list") == name) & (F.col("rank") <= (k or 2 ** 31 - 1))
    ranked = labels.groupBy("match_id", "list", "label").agg(F.count(F.lit(1)).alias("n")) \
        .withColumn("rank", F.row_number().over(order)).where(within)
    found = ranked.groupBy("match_id").agg(*[F.transform(
        F.sort_array(F.collect_list(F.when(F.col("list") == name, F.struct("rank", "label", "n")))),
        lambda x: F.struct(x["label"].alias("label"), x["n"].alias("n"))).alias(name)
        for name in lists])
    empty = F.array().cast(_EMPTY_LIST)
    ctx = base.join(found, "match_id", "left") \
        .withColumns({name: F.coalesce(F.col(name), empty) for name in lists})
    ctx = ctx.withColumn("dominant_sentiment", F.coalesce(
        F.get(F.col("sentiment_counts"), 0)["label"], F.lit(NOT_AVAILABLE)))
    return ctx.select(*CONTEXT_COLUMNS)


def format_counts(counts: Column, empty: str = NO_DATA) -> Column:
    """``label: n, label: n`` in rank order, or a fixed phrase when empty."""
    parts = F.transform(counts, lambda x: F.concat(
        F.coalesce(x["label"], F.lit("")), F.lit(": "), x["n"].cast("string")))
    return F.when(F.size(counts) > 0, F.array_join(parts, ", ")).otherwise(F.lit(empty))


def _day(c: Column) -> Column:
    return F.coalesce(F.date_format(c, "yyyy-MM-dd HH:mm:ss"), F.lit(NOT_AVAILABLE))


def template_summary(ctx: DataFrame) -> Column:
    """The fixed French summary of a context row."""
    return F.concat_ws(
        "\n",
        F.concat(F.lit("Synthèse des réactions — "), F.coalesce(F.col("match_name"),
                                                               F.col("match_id"))),
        F.concat(F.lit("Période couverte : "), _day(F.col("start_date")), F.lit(" → "),
                 _day(F.col("end_date"))),
        F.concat(F.lit("Posts analysés : "), F.col("total_posts").cast("string")),
        F.concat(F.lit("Répartition des sentiments : "), format_counts(F.col("sentiment_counts"))),
        F.concat(F.lit("Tonalité dominante : "), F.col("dominant_sentiment")),
        F.concat(F.lit("Sujets les plus présents : "), format_counts(F.col("top_topics"))),
        F.concat(F.lit("Sujets des posts négatifs : "), format_counts(F.col("negative_topics"))),
        F.concat(F.lit("Sources principales : "), format_counts(F.col("top_sources"))),
    )


def summary_prompt(ctx: DataFrame) -> Column:
    """Instructions and figures handed to a text generator."""
    return F.concat(
        F.lit("Rédige en français un court résumé factuel (5 phrases au plus) des réactions "
              "des supporters pour le match suivant, sans inventer de chiffres.\n\n"),
        template_summary(ctx))


def trend_summaries(ctx: DataFrame, generated_at=None,
                    generator: Callable[[pd.Series], pd.Series] | None = None) -> DataFrame:
    """One summary per match: ``summary_text`` and ``summary_method``.

    ``generator`` maps a Series of prompts to a Series of texts; it runs on
    the executors.  An empty reply or an error falls back to the template.
    """
    from pitchpulse.operators.lake import run_timestamp

    base = ctx.select("match_id", "match_name",
                      template_summary(ctx).alias("_template"),
                      summary_prompt(ctx).alias("_prompt"))
    if generator is None:
        out = base.select("match_id", "match_name", F.col("_template").alias("summary_text"),
                          F.lit(METHOD_TEMPLATE).alias("summary_method"))
    else:
        def one_summary(prompt, template):
            """One prompt at a time, so a failure costs only its own summary."""
            try:
                text = pd.Series(generator(pd.Series([prompt]))).iloc[0]
            except Exception:
                return template, METHOD_TEMPLATE_ERROR
            if pd.isna(text) or not str(text).strip():
                return template, METHOD_TEMPLATE_EMPTY
            return str(text), METHOD_GENERATED

        def generate(batches):
            for pdf in batches:
                told = [one_summary(*row) for row in zip(pdf["_prompt"], pdf["_template"])]
                yield pd.DataFrame({"match_id": pdf["match_id"], "match_name": pdf["match_name"],
                                    "summary_text": [text for text, _ in told],
                                    "summary_method": [method for _, method in told]})

        out = base.mapInPandas(generate, "match_id string, match_name string, "
                                         "summary_text string, summary_method string")
    return out.select("match_id", "match_name", "summary_text",
                      run_timestamp(generated_at).alias("generated_at"), "summary_method")
