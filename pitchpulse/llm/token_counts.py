"""Token counts of whole texts, without shipping tokens."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchpulse.llm.words import kept, slices

# A single space between two visible characters always starts a new token, so
# the parts of a text cut there can be encoded on their own.
BOUNDARY = re.compile(r"(?<=[\w!-~])(?= [\w!-~])")
# Parts whose token count a worker process remembers, and their characters at most.
REMEMBERED, LONGEST = 200_000, 64


class _Counter:
    """Counts a text's tokens from its parts."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, int] = {}

    def encode(self, texts: list[str]) -> list[int]:
        return list(map(len, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)))

    def count(self, texts: list[str | None]) -> list[int]:
        """Known parts add their counts; a text's other parts are encoded as one string."""
        parts = [BOUNDARY.split(t) if t else [] for t in texts]
        if len(self.known) < REMEMBERED:
            new = [p for p in set(chain.from_iterable(parts)).difference(self.known)
                   if len(p) <= LONGEST]
            self.known.update(zip(new, self.encode(new)))
        found = [list(map(self.known.get, p)) for p in parts]
        # A text's first part may start anyhow, so the rest is kept in order.
        rest = ["".join(x for x, n in zip(p, f) if n is None) if None in f else ""
                for p, f in zip(parts, found)]
        return [n + sum(filter(None, f)) for n, f in zip(self.encode(rest), found)]


def _counter(path: str) -> _Counter:
    return kept(("token counts", path), lambda: _Counter(path))


def _counts(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(path)
        for batch in slices(batches, "text", 2 << 20):
            sums = counter.count(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("n_bytes"), pa.array(sums, pa.int64())],
                ["id", "n_bytes", "n_tokens"])
    return run


def count_tokens(documents: DataFrame, tokenizer_file: str, limit: int = 1024,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_bytes``, ``n_tokens`` and ``over_limit`` for every document.

    ``tokenizer_file`` is a byte-level BPE tokenizer in the ``tokenizers``
    library's JSON format, readable on every executor.  No begin, end or other
    special tokens are added; special strings inside a text count as the library
    has it by default.  Texts are cut where a token always starts, frequent
    parts are encoded once, and batches hold equal bytes, so a very long text
    needs memory in proportion to its own size, and none once it is counted.  A null or empty
    text has no bytes and no tokens; repeated rows are counted alike.
    """
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                            F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
                            .alias("n_bytes"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_counts(tokenizer_file), f"id {kind}, n_bytes long, n_tokens long") \
        .select(F.col("id").alias(id_col), "n_bytes", "n_tokens",
                (F.col("n_tokens") > limit).alias("over_limit"))
