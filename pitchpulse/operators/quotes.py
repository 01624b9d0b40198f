"""A match in its public's own words: the few posts that best stand for all of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchpulse.functions.text import has_text, split_tokens
from pitchpulse.session import run_dir

QUOTE_COLUMNS = ["match_id", "rank", "post_id", "text_clean", "copies", "centrality"]
# Centralities closer than this count as equal, whatever the order of summing.
TIE = 1e-9


def text_vectors(posts: DataFrame) -> DataFrame:
    """Every distinct text of a match as a unit vector of its words, with its centrality.

    A word weighs its occurrences in the text times ``ln(N / n)``, for the match's
    ``N`` posts, ``n`` of them with the word.  The mean cosine between a text and all
    posts is the product of its unit vector with the mean of all unit vectors, so no
    two posts are ever compared.

    The tables by word are written before they are joined: Spark then knows their size and
    sends a small vocabulary to the texts, instead of shuffling every text once per word.
    """
    spark, folder = posts.sparkSession, run_dir(posts.sparkSession, "text_vectors")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")
    texts = posts.where(F.col("match_id").isNotNull() & has_text("text_clean")) \
        .groupBy("match_id", "text_clean") \
        .agg(F.min("post_id").alias("post_id"), F.count("*").alias("copies"))
    # Counted apart: a window would gather a busy match in one task.
    sizes = texts.groupBy("match_id").agg(F.sum("copies").alias("posts"))
    words = texts.select("match_id", "text_clean", "copies",
                         F.explode(split_tokens("text_clean")).alias("word")) \
        .groupBy("match_id", "text_clean", "copies", "word").agg(F.count("*").alias("times"))
    known = words.groupBy("match_id", "word").agg(F.sum("copies").alias("with_word")) \
        .join(sizes, "match_id") \
        .select("match_id", "word", F.log(F.col("posts") / F.col("with_word")).alias("rarity"))
    known = written(known, "rarity")
    weighed = words.join(known, ["match_id", "word"]).groupBy("match_id", "text_clean", "copies") \
        .agg(F.collect_list(F.struct("word", (F.col("times") * F.col("rarity")).alias("w")))
             .alias("v"))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x["w"] * x["w"]))
    unit = weighed.withColumn("length", length).withColumn("v", F.when(
        F.col("length") > 0, F.transform("v", lambda x: F.struct(
            x["word"].alias("word"), (x["w"] / F.col("length")).alias("w"))))).drop("length")
    unit = written(unit, "units")
    parts = unit.select("match_id", "text_clean", "copies", F.inline("v"))
    middle = parts.groupBy("match_id", "word").agg(F.sum(F.col("w") * F.col("copies")).alias("all"))
    middle = written(middle, "middle")
    central = parts.join(middle, ["match_id", "word"]).groupBy("match_id", "text_clean") \
        .agg(F.sum(F.col("w") * F.col("all")).alias("total"))
    return texts.join(unit.drop("copies"), ["match_id", "text_clean"]) \
        .join(central, ["match_id", "text_clean"], "left").join(sizes, "match_id") \
        .select("match_id", "text_clean", "post_id", "copies", "v",
                F.coalesce(F.col("total") / F.col("posts"), F.lit(0.0)).alias("centrality"))


def _cosine(v: Column, other: Column) -> Column:
    """The product of two unit vectors, the other one as a map from word to weight."""
    return F.aggregate(v, F.lit(0.0), lambda s, x: s + x["w"] * F.coalesce(
        F.element_at(other, x["word"]), F.lit(0.0)))


def match_quotes(posts: DataFrame, k: int = 5, likeness: float = 0.5) -> DataFrame:
    """The ``k`` most central texts of each match, none like another.

    Each round takes the most central text of every match (of equal ones the first by
    alphabet) among those whose similarity to all texts taken before is below
    ``likeness``.  A match with fewer such texts has fewer rows.
    """
    spark, folder = posts.sparkSession, run_dir(posts.sparkSession, "match_quotes")
    text_vectors(posts).write.parquet(f"{folder}/texts")
    texts, taken = spark.read.parquet(f"{folder}/texts"), None
    for rank in range(1, k + 1):
        left = texts
        if taken is not None:
            # One row per match.
            seen = taken.groupBy("match_id").agg(F.collect_list(F.struct(
                "text_clean", F.map_from_entries(F.coalesce("v", F.array().cast(
                    "array<struct<word: string, w: double>>"))).alias("m"))).alias("seen"))
            like = F.exists("seen", lambda t: (t["text_clean"] == F.col("text_clean"))
                            | (F.coalesce(_cosine(F.col("v"), t["m"]), F.lit(0.0)) >= likeness))
            left = texts.join(seen, "match_id").where(~like).drop("seen")
        top = left.groupBy("match_id").agg(F.max("centrality").alias("top"))
        best = left.join(top, "match_id").where(F.col("centrality") >= F.col("top") - TIE) \
            .groupBy("match_id").agg(F.min(F.struct("text_clean", "post_id", "copies",
                                                    "centrality", "v")).alias("t"))
        best.select("match_id", F.lit(rank).alias("rank"), "t.*") \
            .write.parquet(f"{folder}/taken/round={rank}")
        taken = spark.read.parquet(*[f"{folder}/taken/round={r}" for r in range(1, rank + 1)])
    return taken.select(*QUOTE_COLUMNS)
