"""Benchmark passages in documents, by a positional inverted index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchpulse.llm.url_filter import LOWER, UPPER
from pitchpulse.session import run_dir

# ASCII characters other than letters and digits part words; all others belong to them.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def word_array(text: Column) -> Column:
    """All pieces between separators.

    Only the first and the last can be empty, so places in the array stay
    comparable with each other.
    """
    return F.split(text, SEPARATORS)


def count_words(words: Column) -> Column:
    """How many pieces of a :func:`word_array` are words; null has none."""
    empty = (F.element_at(words, 1) == "").cast("int") + \
        ((F.size(words) > 1) & (F.element_at(words, -1) == "")).cast("int")
    return F.coalesce(F.size(words) - empty, F.lit(0)).cast("long")


def benchmark_phrases(items: DataFrame, length: int, item_col: str, text_col: str) -> DataFrame:
    """Distinct phrases of ``length`` consecutive item words, with their items.

    An item of fewer words, but not none, is one phrase.
    """
    words = F.filter(word_array(F.translate(text_col, UPPER, LOWER)), lambda w: w != "")
    return items.select(F.col(item_col).cast("string").alias("item"), words.alias("words")) \
        .where("size(words) > 0") \
        .select("item", F.explode(F.expr(
            f"transform(sequence(0, greatest(size(words) - {length}, 0)), "
            f"k -> slice(words, k + 1, {length}))")).alias("terms")) \
        .groupBy("terms").agg(F.collect_set("item").alias("items")) \
        .withColumn("phrase", F.array_join("terms", " "))


def benchmark_overlap(documents: DataFrame, items: DataFrame, length: int = 10, slack: int = 0,
                      id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                      item_text_col: str = "text") -> DataFrame:
    """``documents`` with the benchmark passages that they hold.

    Adds ``n_words``; ``hits``, the found passages as structs of ``start``
    (place in the word array from 1), ``size`` and ``items``; ``items``, the
    sorted ids of all items found; and ``n_hit``, the words inside any passage.

    The items' texts are cut into phrases of ``length`` words.  Documents give
    postings (term, document, position) for the two rarest terms of every
    phrase only.  The rarest term's list, moved back by the term's place in the
    phrase, is intersected with the second one's; what is left is compared with
    the whole phrase in the document.  With ``slack`` 0 the words must follow
    each other exactly; otherwise all of the phrase's words must lie within
    ``slack`` words of their run.

    A null text has no words; rows with repeated or missing ids are compared each
    with their own text; existing columns with the added names are replaced.
    """
    spark = documents.sparkSession
    folder = run_dir(spark, "benchmark_overlap")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    phrases = stored(benchmark_phrases(items, length, item_col, item_text_col), "phrases")
    # Terms are compared in upper case here, which unlike lower case does not depend on
    # the neighbouring letters; the last step is exact.
    terms = phrases.select("phrase", F.posexplode("terms").alias("offset", "word")) \
        .withColumn("term", F.upper("word"))
    known = stored(terms.select("term").distinct(), "terms")
    # Texts without an id are known by their hash.
    kind = "bigint" if documents.schema[id_col].dataType.typeName() in ("long", "integer") \
        else "string"
    key = F.coalesce(F.col(id_col).cast(kind), F.xxhash64(text_col).cast(kind))
    postings = documents.select(key.alias("id"),
                                F.posexplode(word_array(F.upper(text_col))).alias("pos", "term"))
    counts = stored(postings.join(known, "term", "left_semi").groupBy("term")
                    .agg(F.count("*").alias("uses")), "counts")
    # A phrase with a term that no document has is nowhere; others keep two terms.
    rare = terms.join(counts, "term", "left").groupBy("phrase").agg(F.sort_array(F.collect_list(
        F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "offset", "term"))).alias("t")) \
        .where("t[0].uses > 0") \
        .selectExpr("phrase", "t[0] as first", "t[least(1, size(t) - 1)] as second")
    rare = stored(rare, "rare")
    wanted = stored(rare.select(F.explode(F.array("first.term", "second.term")).alias("term"))
                    .distinct(), "wanted")
    postings = stored(postings.join(wanted, "term", "left_semi"), "postings")
    starts = postings.join(rare.select("phrase", "first.term", "first.offset", "second"), "term") \
        .select("id", "phrase", "second", (F.col("pos") - F.col("offset")).alias("start"))
    shift = F.explode(F.sequence(F.lit(-slack), F.lit(slack))) if slack else F.lit(0)
    both = starts.select("id", "phrase", "start", F.col("second.term").alias("term"),
                         (F.col("start") + F.col("second.offset")).alias("at"),
                         shift.alias("shift")) \
        .withColumn("pos", F.col("at") + F.col("shift")) \
        .join(postings, ["id", "term", "pos"]).select("id", "phrase", "start").distinct()
    found = both.join(phrases.select("phrase", "terms", "items"), "phrase").groupBy("id").agg(
        F.collect_list(F.struct((F.col("start") + 1).alias("start"), F.size("terms").alias("size"),
                                "items", "terms")).alias("__maybe")) \
        .withColumnRenamed("id", "__id")

    added = ["n_words", "hits", "items", "n_hit"]
    kept = [c for c in documents.columns if c not in added]
    if slack:
        near = "slice(__words, greatest(m.start - {0}, 1), m.size + 2 * {0})".format(slack)
        test = f"size(array_except(m.terms, transform({near}, x -> {_LOWER_SQL}))) = 0"
    else:
        test = ("m.start >= 1 and transform(slice(__words, greatest(m.start, 1), m.size), "
                f"x -> {_LOWER_SQL}) = m.terms")
    # Texts are split after the join: word arrays take several times their text's bytes.
    rows = documents.select(*kept).join(found, key == F.col("__id"), "left") \
        .withColumn("__words", word_array(F.col(text_col))) \
        .select(*kept, count_words(F.col("__words")).alias("n_words"), F.expr(
            f"array_sort(transform(filter(coalesce(__maybe, array()), m -> {test}), "
            "m -> named_struct('start', m.start, 'size', m.size, 'items', m.items)))")
            .alias("hits"))
    covered = ("aggregate(hits, named_struct('end', 0, 'n', 0L), (a, h) -> named_struct("
               "'end', greatest(a.end, h.start + h.size), "
               "'n', a.n + greatest(h.start + h.size - greatest(a.end, h.start), 0)), a -> a.n)")
    return rows.select(*kept, "n_words", "hits",
                       F.array_sort(F.array_distinct(F.flatten("hits.items"))).alias("items"),
                       F.expr(covered).alias("n_hit"))


_LOWER_SQL = f"translate(x, '{UPPER}', '{LOWER}')"
