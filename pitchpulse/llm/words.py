"""Numpy helpers on the words of Arrow text batches, for code that runs inside tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes worked on at once inside a task; a longer single text is taken alone.
SLICE_BYTES = 4 << 20
# Text bytes split into words at once: as objects, words take many times as much.
SPLIT_BYTES = 1 << 19


_KEPT: dict = {}


def kept(key: tuple, make: Callable[[], object]):
    """An object that this worker process keeps between tasks.

    Only the last one is kept: workers outlive jobs, and the models and word
    tables of several operators would add up.
    """
    if key not in _KEPT:
        _KEPT.clear()
        _KEPT[key] = make()
    return _KEPT[key]


def forget() -> None:
    """Drop what this worker keeps for another operator."""
    _KEPT.clear()


def free_memory() -> None:
    """Give freed memory back: Arrow and the C library would keep it, and workers outlive tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only where the C library has it
    if trim:
        trim(0)


def cuts(texts: pa.Array, limit: int) -> Iterator[tuple[int, int]]:
    """Starts and lengths of runs of texts that hold about ``limit`` bytes each at most."""
    size = pc.fill_null(pc.binary_length(texts), 0)
    ends = np.cumsum(size.to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        base = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + limit, side="right")))
        yield start, stop - start
        start = stop


def slices(batches: Iterator[pa.RecordBatch], column: str,
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of ``column`` at most."""
    for batch in batches:
        for start, length in cuts(batch.column(column), limit):
            yield batch.slice(start, length)
        del batch
        free_memory()


def split_words(texts: pa.Array, lower: bool = False) -> list[list[bytes]]:
    """The words between spaces and the characters 9 to 13; null has none.

    ``lower`` lower-cases A to Z only.
    """
    raw = texts.cast(pa.binary()).to_pylist()
    if lower:
        return [t.lower().split() if t else [] for t in raw]
    return [t.split() if t else [] for t in raw]


def hash_words(words: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in a row, and where each text's words start and end."""
    bounds = np.zeros(len(words) + 1, np.int64)
    np.cumsum([len(w) for w in words], out=bounds[1:])
    flat = np.empty(int(bounds[-1]), dtype=object)
    flat[:] = list(chain.from_iterable(words))
    if not len(flat):
        return np.empty(0, np.uint64), bounds
    return pd.util.hash_array(flat, categorize=False), bounds


def hash_texts(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """:func:`hash_words` of :func:`split_words`, with few words held as objects at a time."""
    hashes, bounds = [np.empty(0, np.uint64)], [np.zeros(1, np.int64)]
    for start, length in cuts(texts, SPLIT_BYTES):
        some, ends = hash_words(split_words(texts.slice(start, length), lower))
        hashes.append(some)
        bounds.append(ends[1:] + bounds[-1][-1])
    return np.concatenate(hashes), np.concatenate(bounds)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of every run of ``length`` values, built from runs of doubling lengths.

    Runs may cross from one text to the next; the caller leaves those out.
    """
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    base = 0x9E3779B97F4A7C15
    part, size, done, total = hashes, 1, 0, None
    while True:
        if length & size:
            piece = part[done:done + n]
            total = piece if total is None else \
                total * np.uint64(pow(base, size, 1 << 64)) + piece
            done += size
        if done == length:
            return mix(total)
        part = part[:-size] * np.uint64(pow(base, size, 1 << 64)) + part[size:]
        size *= 2
