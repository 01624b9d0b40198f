"""From raw documents to subword ids: a training corpus in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which
is written as Parquet and read again as the next stage's ``docs``.  Stages that
need large working files delete them before they return.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchpulse.llm.benchmark_overlap import benchmark_overlap
from pitchpulse.llm.language_crf import fit_languages, identify_languages
from pitchpulse.llm.near_duplicates import near_duplicates
from pitchpulse.llm.pieces import encode_pieces
from pitchpulse.llm.repeated_passages import remove_passages, repeated_passages
from pitchpulse.session import WorkingFiles, run_dir
from pitchpulse.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that are written in some language, and fill in languages not given.

    Texts that are null or have no letter go; a weak score alone rejects none.
    Languages stay null if no text is labelled to learn from.
    """
    found = identify_languages(docs, fit_languages(docs))
    return found.where(F.col("text").rlike(r"\p{L}")) \
        .withColumn("lang", F.coalesce("lang", F.expr("nullif(lang_pred, 'und')"))) \
        .select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of every near-duplicate group, that with the smallest id.

    Rows are told apart by id and text, so repeated and missing ids lose no
    document.  A row without an id stays only if none in its group has one.
    """
    rows = docs.withColumn("row_key", F.xxhash64(
        F.coalesce(F.col("doc_id").cast("string"), F.lit("-")), "text"))
    path, files = f"{run_dir(spark, 'one_of_each')}/kept", WorkingFiles()
    with files:
        groups = near_duplicates(rows, id_col="row_key").groupBy("row_key") \
            .agg(F.first("component_id").alias("component"), F.count("*").alias("copies"))
        first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key", "copies"))
        kept = rows.select("row_key", "doc_id").distinct().join(groups, "row_key") \
            .groupBy("component").agg(first.alias("first")).select("first.row_key", "first.copies")
        kept.write.parquet(path)
    files.delete(spark)
    kept = spark.read.schema("row_key long, copies long").parquet(path)
    once = rows.join(kept.where("copies = 1"), "row_key", "left_semi")
    again = rows.join(kept.where("copies > 1"), "row_key", "left_semi").dropDuplicates(["row_key"])
    return once.union(again).select(docs.columns)


def no_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 50 words and more that several places share; drop emptied documents."""
    path, files = f"{run_dir(spark, 'no_repeats')}/cut", WorkingFiles()
    with files:
        cut = remove_passages(repeated_passages(docs, window=50)).where("text <> ''")
        cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
            .select(docs.columns).write.parquet(path)
    files.delete(spark)
    return spark.read.schema(docs.schema).parquet(path)


def no_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a 10-word passage of a benchmark item."""
    found = benchmark_overlap(docs, read_table(spark, tables_dir, "benchmark"))
    return found.where("n_hit = 0").select(docs.columns)


def subword_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add every document's subword ids."""
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("repeated passages", no_repeats),
    ("benchmark passages", no_benchmark),
    ("subword ids", subword_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each stage's result is kept on disk."""
    docs, folder = read_table(spark, tables_dir, "documents"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '_')}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
