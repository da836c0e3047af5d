"""Vectorised word and shingle hashing over Arrow string columns.

A word is a run of ASCII letters, digits and non-ASCII bytes in the lower-cased
text. Hashes are 64-bit and depend on the word alone, so equal words hash alike in
every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# Text bytes hashed at once; about 50 bytes of working memory go to each.
SLICE_BYTES = 2 << 20
SHINGLE_WORDS = 5

_BASE = 0x9E3779B97F4A7C15
_WORD_BYTE = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_BYTE_VALUE = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)


class Words(NamedTuple):
    """Words of consecutive texts: text ``i`` owns ``hashes[bounds[i]:bounds[i + 1]]``."""

    first_text: int
    hashes: np.ndarray
    bounds: np.ndarray


def small_batches(spark: SparkSession, rows: int = 256) -> None:
    """Send few rows to Python at a time, so that long texts stay within worker memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of a well-known hash family)."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each text's bounds in them; null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def _powers(n: int, base: int) -> np.ndarray:
    powers = np.full(n + 1, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _hash_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and how many lie before each bound."""
    n = len(data)
    inside = np.concatenate([[False], _WORD_BYTE[data], [False]])
    first, last = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    cuts = bounds[1:-1][inside[bounds[1:-1]] & inside[bounds[1:-1] + 1]]  # a word ends with its text
    first[cuts] = last[cuts] = True
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * _powers(n, _BASE)[:n], out=sums[1:])
    inverse = _powers(n, pow(_BASE, -1, 1 << 64))
    return mix((sums[ends] - sums[starts]) * inverse[starts]), np.searchsorted(starts, bounds)


def words(column: pa.Array) -> Iterator[Words]:
    """Hash the words of every text, a few megabytes of whole texts at a time."""
    data, bounds = text_bytes(pc.utf8_lower(column))
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + SLICE_BYTES, "right")) - 1)
        hashes, counts = _hash_words(data[bounds[at] : bounds[to]], bounds[at : to + 1] - bounds[at])
        yield Words(at, hashes, counts)
        at = to


def shingles(found: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words and each text's bounds in them.

    A text of fewer words is one shingle of all its words; a text without words has none.
    """
    hashes, bounds = found.hashes, found.bounds
    counts = np.diff(bounds)
    own = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out = np.concatenate([[0], np.cumsum(own)])
    starts = np.repeat(bounds[:-1] - out[:-1], own) + np.arange(out[-1])
    stops = np.repeat(bounds[1:], own)
    total = np.zeros(len(starts), np.uint64)
    for k in range(size):
        at = starts + k
        there = at < stops
        value = hashes[np.minimum(at, max(len(hashes) - 1, 0))] if len(hashes) else total
        total = total * np.uint64(_BASE) + np.where(there, value, np.uint64(k + 1))
    return mix(total), out
