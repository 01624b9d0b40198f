"""Corpus jobs over the tables of one folder; each takes ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchpulse.llm.benchmark_overlap import benchmark_overlap
from pitchpulse.llm.html_text import extract_main_text
from pitchpulse.llm.language_crf import fit_languages, identify_languages
from pitchpulse.llm.near_duplicates import near_duplicates
from pitchpulse.llm.nearest_neighbours import nearest_neighbours
from pitchpulse.llm.pieces import decode_pieces, encode_pieces
from pitchpulse.llm.repeated_passages import passage_digests, repeated_passages
from pitchpulse.llm.shards import assign_shards
from pitchpulse.llm.token_counts import count_tokens
from pitchpulse.llm.toxicity import fit_toxicity, score_toxicity
from pitchpulse.llm.url_filter import judge_urls
from pitchpulse.sources.tables import read_table

# Host, path and verdict of the standing url rules.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
             ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of all documents, on 2-word shingles at 80 percent."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=2)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's url judged by the standing rules."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, tables_dir, "pages"), rules) \
        .select("page_id", "host", "path", "rule", "verdict")


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every page."""
    return extract_main_text(read_table(spark, tables_dir, "pages")) \
        .select("page_id", "url", "text", "n_chars")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents dealt into eight shards of near equal bytes."""
    return assign_shards(read_table(spark, tables_dir, "documents"), 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_token_counts(spark: SparkSession, tables_dir: str,
                          tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1,024 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(read_table(spark, tables_dir, "documents"),
                        os.path.join(folder, "byte_bpe_50k.json"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that stand in a 10-word benchmark passage."""
    found = benchmark_overlap(read_table(spark, tables_dir, "documents"),
                              read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without its repeated 35-word passages."""
    return passage_digests(repeated_passages(read_table(spark, tables_dir, "documents")))


def document_pieces(spark: SparkSession, tables_dir: str,
                    tokenizer_dir: str | None = None) -> DataFrame:
    """Subword ids of every document, and the text that they decode to."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return decode_pieces(encode_pieces(documents, model), model) \
        .select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids", "text")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is never learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    documents = read_table(spark, tables_dir, "documents")
    model = fit_languages(documents.where(~held_out))
    return identify_languages(documents.select("doc_id", held_out.alias("held_out"), "text"),
                              model).select("doc_id", "held_out", "lang_pred", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth embedding."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document; a third of them is never learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    documents = read_table(spark, tables_dir, "documents")
    model = fit_toxicity(documents.where(~held_out),
                         read_table(spark, tables_dir, "labels").where(~held_out))
    return score_toxicity(documents.select("doc_id", held_out.alias("held_out"), "text"), model) \
        .select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int")
                .alias("predicted"))
