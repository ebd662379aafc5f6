"""Whole text columns as numpy arrays: word positions, 64-bit word hashes, hashes of runs.

Texts arrive as Arrow columns, whose UTF-8 bytes already lie in one buffer. Everything here
works on that buffer, a block of about a megabyte at a time, so that memory stays small
however long a batch or a text is. A word is a maximal run of bytes other than space, tab,
line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BLOCK_BYTES = 1 << 20

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def table(base: int) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)

    return table(_BASE), table(_INVERSE)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64 and of its inverse, at least n of each."""
    return _powers(max(2 * BLOCK_BYTES, 1 << int(n).bit_length()))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Sums from which `run_hashes` takes the hash of any run of values."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values))[0][: len(values)], out=out[1:])
    return out


def run_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash per run [start, end): equal runs have equal hashes wherever they lie."""
    return mix((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows; NULL is an empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Consecutive rows of about `limit` bytes: (first row, last row + 1, bytes, offsets in them).

    A text is never split: one longer than the limit forms a block of its own.
    """
    data, offsets = column_bytes(column)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        last = min(last, len(column))
        yield row, last, data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row]
        row = last


@dataclass
class Words:
    """The words of a block: byte positions, hashes, and the first word of each row (and the end)."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def split_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """The words of a block; with `lower`, A-Z count as a-z."""
    if lower:
        data = LOWER[data]
    gap = IS_SPACE[data]
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    opens, closes = ~gap, ~gap
    opens[1:] &= gap[:-1] | border[1:-1]
    closes[:-1] &= gap[1:] | border[1:-1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes = run_hashes(prefix_sums(BYTE_VALUES[data]), starts, ends)
    return Words(starts, ends, hashes, np.searchsorted(starts, offsets))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every `size` consecutive words of a row, and each row's first shingle (and the end).

    A row with fewer words, but at least one, has its whole word sequence as its only shingle.
    """
    count = np.diff(words.first)
    per_row = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    first = np.concatenate([[0], np.cumsum(per_row)])
    starts = np.arange(first[-1]) - np.repeat(first[:-1] - words.first[:-1], per_row)
    ends = np.minimum(starts + size, np.repeat(words.first[1:], per_row))
    return run_hashes(prefix_sums(words.hashes), starts, ends), first


def list_column(values: np.ndarray, first: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow list column whose row i holds values[first[i]:first[i + 1]]."""
    return pa.LargeListArray.from_arrays(pa.array(first, pa.int64()), pa.array(values, kind)).cast(pa.list_(kind))


def extended_schema(rows: DataFrame, without: list[str], added: str) -> StructType:
    """The columns of `rows` but for some, followed by those of a DDL string."""
    return StructType([*(field for field in rows.schema.fields if field.name not in without), *StructType.fromDDL(added).fields])
