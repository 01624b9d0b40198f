"""URL rules: hashed host and path expressions, joined by short prefixes and confirmed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Host after the first "://", then the path up to a query or fragment.
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
HASH_PREFIX = 8  # hex digits joined on


def url_host(url: Column) -> Column:
    """The lower-cased host; empty for null and for text without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, URL_PARTS, 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """The path without query and fragment; empty for null and for text without ``://``."""
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """``pages`` with the columns ``host``, ``path``, ``rule`` and ``verdict`` set.

    ``rules`` holds ``host``, ``path`` and ``verdict`` (``allow`` or
    ``block``).  A rule fits its host and all subdomains if the url's path
    starts with the rule's.  The longest fitting rule decides, ``block``
    before ``allow`` among equals; without one ``rule`` is null and the
    verdict ``default``.

    Every distinct url becomes its host suffixes combined with its path
    prefixes that end in a slash, no deeper than the deepest rule.  These meet
    the rules on the first digits of a SHA-256 digest; the whole digest and the
    rest of the rule's path are confirmed after the join.  Columns of ``pages``
    with the new names are replaced.  Null urls, and rules with a null host or
    path, fit nothing; repeated pages are judged alike.
    """
    folder = F.regexp_extract("path", r"(?s)^(.*/)?", 1)
    keyed = rules.where("host IS NOT NULL AND path IS NOT NULL").select(
        F.translate("host", UPPER, LOWER).alias("rule_host"), F.col("path").alias("rule_path"),
        F.col("verdict").alias("rule_verdict"),
        F.sha2(F.concat(F.translate("host", UPPER, LOWER), folder), 256).alias("rule_digest")) \
        .withColumn("short", F.substring("rule_digest", 1, HASH_PREFIX))
    depth = keyed.agg(F.max(F.size(F.split("rule_host", r"\."))),
                      F.max(F.size(F.split("rule_path", "/")))).first()
    labels, slashes = depth[0] or 1, depth[1] or 1

    urls = pages.select(F.col(url_col).alias("u")).where("u IS NOT NULL").distinct() \
        .select("u", url_host(F.col("u")).alias("h"), url_path(F.col("u")).alias("p"))
    suffixes = F.expr("explode(transform(sequence(1, least("
                      f"{labels}, size(split(h, '[.]')))), k -> substring_index(h, '.', -k)))")
    prefixes = F.expr("explode(transform(sequence(0, least("
                      f"{slashes}, size(split(p, '/')) - 1)), "
                      "k -> if(k = 0, '', concat(substring_index(p, '/', k), '/'))))")
    digests = urls.select("u", "p", suffixes.alias("suffix")) \
        .select("u", "p", "suffix", prefixes.alias("prefix")) \
        .select("u", "p", F.sha2(F.concat("suffix", "prefix"), 256).alias("digest"))
    rule = F.concat("rule_host", "rule_path")
    fits = digests.withColumn("short", F.substring("digest", 1, HASH_PREFIX)) \
        .join(keyed, "short") \
        .where((F.col("digest") == F.col("rule_digest")) & F.startswith("p", "rule_path")) \
        .groupBy("u").agg(F.max(F.struct(F.length(rule).alias("length"),
                                         F.col("rule_verdict").alias("verdict"),
                                         rule.alias("rule"))).alias("best"))
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    fits = fits.toDF("__u", "__best")
    left = pages.select(*[pages[c] for c in kept], pages[url_col].alias("__url"))
    return left.join(fits, F.col("__url") == F.col("__u"), "left").select(
        *kept, url_host(F.col("__url")).alias("host"), url_path(F.col("__url")).alias("path"),
        F.col("__best.rule").alias("rule"),
        F.coalesce("__best.verdict", F.lit(default)).alias("verdict"))
