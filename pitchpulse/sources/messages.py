"""Raw post messages: JSON encoding for publishing, and decoding on read.

A message value is a JSON object holding one raw post under the collected
file's original headers.  Messages carry no key.  Publishing writes through
any Spark sink (``kafka`` in production, files in tests), and reading accepts
any batch or streaming DataFrame with ``topic`` and ``value`` columns, as the
Kafka source produces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RAW_POSTS_TOPIC = "raw_posts"

# The collected file's original headers, in file order, and the snake-case
# names the raw table uses for them.
RAW_HEADERS = ["Unnamed: 0", "Date Created", "Number of Likes", "Source of Tweet", "Tweet"]
RAW_COLUMNS = ["row_index", "date_created", "number_of_likes", "source_of_tweet", "tweet"]

# Decoding reads every field as text, so a number written as ``4.0`` or as a
# quoted string still parses; whole numbers are converted afterwards.
_VALUE_SCHEMA = ", ".join(f"`{h}` STRING" for h in RAW_HEADERS)


RAW_CSV_SCHEMA = ("`Unnamed: 0` BIGINT, `Date Created` STRING, `Number of Likes` BIGINT, "
                  "`Source of Tweet` STRING, `Tweet` STRING")


def read_raw_csv(spark, path: str) -> DataFrame:
    """Read the collected post file: headered CSV with quoted multi-line fields.

    Columns keep the file's headers; ``normalize_raw_columns`` renames them.
    Such files cannot be split, so convert them to Parquet early.
    """
    return spark.read.schema(RAW_CSV_SCHEMA).csv(path, header=True, multiLine=True,
                                                  escape='"', quote='"', encoding="UTF-8")


def raw_to_messages(raw: DataFrame, topic: str = RAW_POSTS_TOPIC) -> DataFrame:
    """One message per raw row: ``row_index``, ``topic`` and JSON ``value``.

    Nulls are written as JSON null, not dropped, and text keeps its case,
    white space and Unicode.
    """
    body = F.struct(*[F.col(c).alias(h) for c, h in zip(RAW_COLUMNS, RAW_HEADERS)])
    return raw.select(
        F.col("row_index"),
        F.lit(topic).alias("topic"),
        F.to_json(body, {"ignoreNullFields": "false"}).alias("value"),
    )


def publish_messages(messages: DataFrame, fmt: str = "kafka", path: str | None = None,
                     options: dict[str, str] | None = None) -> None:
    """Write messages to a sink, unkeyed: ``topic`` and ``value``, or all columns to files."""
    if path is None:
        messages.select("topic", "value").write.format(fmt).options(**(options or {})).save()
    else:
        messages.write.format(fmt).options(**(options or {})).mode("append").save(path)


def whole_number(text: Column) -> Column:
    """A whole number written as ``12`` or ``12.0`` as BIGINT; else null."""
    return F.regexp_replace(F.trim(text), r"\.0*$", "").try_cast("bigint")


def is_json_object(text: Column) -> Column:
    """Whether the whole text is one JSON object.

    Spark's JSON functions stop reading after the first value; inside an array
    and inside an object, anything that follows it shows.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    inside = F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.coalesce(alone & (F.size(inside) == 1) & F.json_object_keys(text).isNotNull(),
                      F.lit(False))


def decode_messages(messages: DataFrame, topic: str = RAW_POSTS_TOPIC) -> DataFrame:
    """Decode the messages of ``topic`` into raw post fields.

    Adds ``is_object`` (the value is a JSON object) and the five raw fields
    read by key, a missing key giving null.  Other columns are kept.
    """
    on_topic = messages.filter(F.col("topic") == topic)
    parsed = F.from_json(F.col("value"), _VALUE_SCHEMA)
    return (
        on_topic
        .withColumn("is_object", is_json_object(F.col("value")))
        .withColumn("_m", parsed)
        .withColumns({
            "post_id": whole_number(F.col("_m")["Unnamed: 0"]),
            "created_at": F.col("_m")["Date Created"],
            "source": F.col("_m")["Source of Tweet"],
            "number_of_likes": whole_number(F.col("_m")["Number of Likes"]),
            "text_raw": F.col("_m")["Tweet"],
        })
        .drop("_m")
    )
