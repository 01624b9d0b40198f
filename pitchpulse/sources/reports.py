"""Report files: headered UTF-8 CSV and plain text, with exact read-back.

CSV fields are quoted with ``"`` and quotes doubled, so commas, quotes and
line breaks inside a field survive; a null is an empty field while an empty
string is written as ``""``.  On reading, quoted empty fields are marked and
turned back into empty strings, so null and empty stay distinct.  Timestamps
are written with microseconds and a zone.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_EMPTY_MARK = "\u0000"
CSV_WRITE_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
                     "timestampFormat": _TIMESTAMP_FORMAT, "nullValue": "",
                     "emptyValue": '""', "ignoreLeadingWhiteSpace": "false",
                     "ignoreTrailingWhiteSpace": "false"}
CSV_READ_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
                    "multiLine": "true", "timestampFormat": _TIMESTAMP_FORMAT,
                    "nullValue": "", "emptyValue": _EMPTY_MARK, "mode": "FAILFAST",
                    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as headered UTF-8 CSV under ``path``, which must not exist.

    ``single_file`` is for small reports (a summary per match), never posts.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV written by ``write_csv`` back with its schema."""
    df = spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
    fixes = {f.name: F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name))
             for f in schema.fields if isinstance(f.dataType, StringType)}
    return df.withColumns(fixes) if fixes else df


def write_texts(df: DataFrame, key_col: str, text_col: str, path: str) -> None:
    """Write each row's text as its own UTF-8 file under ``<path>/<key_col>=<key>/``.

    Files hold exactly the text.  Spark's text format would end each with a line
    break, so rows are fetched one after another and written through Hadoop's file
    system; this is for reports of one text per match, not for posts.
    """
    jvm = df.sparkSession._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    files = root.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration())
    if files.exists(root):
        raise FileExistsError(path)
    for n, (key, text) in enumerate(df.select(key_col, text_col).toLocalIterator()):
        name = "__HIVE_DEFAULT_PARTITION__" if key is None else quote(str(key), safe=" ")
        out = files.create(jvm.org.apache.hadoop.fs.Path(f"{path}/{key_col}={name}/part-{n:05}.txt"))
        out.write(bytearray((text or "").encode()))
        out.close()


def read_texts(spark: SparkSession, path: str, key_col: str, text_col: str) -> DataFrame:
    """Read files written by ``write_texts``: one row per file, text unchanged."""
    df = spark.read.text(path, wholetext=True)
    return df.select(F.col(key_col).cast("string").alias(key_col),
                     F.col("value").alias(text_col))
