"""Stretches of a text in which the same words come round again and again.

A run is a stretch of words with smallest period q (words q apart are equal), at least four
periods and six words long, that no neighbouring word extends. Runs of period q in [L, 2L),
for L = 1, 2, 4 and so on, are found from blocks of L words: inside such a run, a block occurs again
q words later. The sum of squared differences between a block and every place of the words that follow
is a convolution, computed for all blocks at once by an exact transform over the integers
modulo a prime; it is zero wherever the words agree. Distances at which two blocks in
succession recur are seeds, which a comparison of the words themselves extends to whole runs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quayside.llm.words import blocks, extended_schema, split_words

#: Modulus of the transform, with roots of unity of every order up to 2**16; 3 generates them.
PRIME = 65537
_GENERATOR = 3
#: Longest part of a block that is compared by a transform. Longer blocks are looked up by their beginning.
_LONGEST = 128
#: Blocks transformed at a time.
_BLOCK_WORDS = 1 << 15
LEAST_WORDS, LEAST_PERIODS = 6, 4


@cache
def _transforms(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Matrices of the transform of order 2 * size: of words, of words in reverse, and back to `size` sums.

    Entries stay below 2**17 and sums of their products below 2**53, so floating point is exact.
    """
    order = 2 * size
    root = pow(_GENERATOR, (PRIME - 1) // order, PRIME)
    powers = np.array([pow(root, k, PRIME) for k in range(order)], float)
    at, place = np.arange(order), np.arange(size)
    forward = powers[np.outer(place, at) % order]
    reverse = powers[np.outer(-place, at) % order]
    inverse = powers[np.outer(at, -place) % order] * pow(order, -1, PRIME) % PRIME
    return forward, reverse, inverse


def recurrences(values: np.ndarray, length: int) -> np.ndarray:
    """Whether block i of `length` words seems to occur again d words on, as (i, d - length), d < 2 * length.

    `values` holds a whole number of blocks of word values below the prime. Equal words are always found;
    others very rarely seem equal, when a sum of squares is a multiple of the prime.
    """
    size = min(length, _LONGEST)
    forward, reverse, inverse = _transforms(size)
    pieces = values.reshape(-1, size)
    per_block = length // size
    count = len(pieces) // per_block
    padded = np.vstack([pieces, np.zeros((2 * per_block + 1, size))])
    spectra = padded @ forward % PRIME
    alternating = np.where(np.arange(2 * size) % 2, -1.0, 1.0)  # moves a piece on by `size` places
    squares = np.concatenate([[0], np.cumsum(padded * padded % PRIME)])
    heads = pieces[::per_block]
    mirrored = heads @ reverse % PRIME
    own = (heads * heads % PRIME).sum(axis=1)
    found = np.empty((count, length), bool)
    for k in range(per_block):
        start = np.arange(count) * per_block + per_block + k
        window = spectra[start] + alternating * spectra[start + 1]
        products = (mirrored * (window % PRIME) % PRIME) @ inverse
        places = start[:, None] * size + np.arange(size)
        found[:, k * size : (k + 1) * size] = (own[:, None] + squares[places + size] - squares[places] - 2 * products) % PRIME == 0
    return found


def _agree(words: np.ndarray, at: int, distance: int, step: int) -> int:
    """How many words from `at` on (back from it, if step is -1) equal those `distance` further."""
    done, part = 0, 32
    while True:
        if step > 0:
            first, last = at + done, max(at + done, min(at + done + part, len(words) - distance))
            unequal = np.flatnonzero(words[first:last] != words[first + distance : last + distance])
        else:
            first, last = max(at - done - part + 1, 0), at - done + 1
            unequal = np.flatnonzero((words[first:last] != words[first + distance : last + distance])[::-1])
        if len(unequal):
            return done + int(unequal[0])
        if last - first < part:
            return done + max(last - first, 0)
        done, part = done + part, 2 * part


def runs_of(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """All runs in texts given as word numbers, row i being words[first[i]:first[i + 1]].

    One row (start, length, period) each, with starts counted over all texts, ordered by start and period.
    """
    texts = np.repeat(np.arange(len(first) - 1), np.diff(first))
    lengths = np.diff(first)
    found: list[tuple[int, int, int]] = []
    reach = np.zeros(len(words), np.int64)  # where a run around each word ends, its period being below `length`
    length = 1
    while True:
        long_enough = lengths >= max(LEAST_WORDS, LEAST_PERIODS * length)
        if not long_enough.any():
            break
        # The texts that can hold such a run one after another, with a word of its own before each.
        places = np.flatnonzero(long_enough[texts])
        border = np.flatnonzero(np.diff(texts[places], prepend=-1))
        line = np.insert(words[places], border, -1 - np.arange(len(border)))
        origin = np.insert(places, border, -1)
        new = set()
        for start, distance in _seeds(line, length):
            at = origin[start]
            if at >= 0 and reach[at] >= at + distance + length:
                continue  # part of a run with a shorter period
            after = _agree(line, start, distance, 1)
            if after < min(length, _LONGEST):
                continue
            before = _agree(line, start - 1, distance, -1) if start else 0
            total = before + after + distance
            if total >= max(LEAST_WORDS, LEAST_PERIODS * distance):
                new.add((int(origin[start - before]), total, distance))
        for begin, total, _ in new:
            reach[begin : begin + total] = np.maximum(reach[begin : begin + total], begin + total)
        found += new
        length *= 2
    return np.array(sorted(found, key=lambda run: (run[0], run[2])), np.int64).reshape(-1, 3)


def _seeds(line: np.ndarray, length: int) -> Iterator[tuple[int, int]]:
    """Places and distances at which a block of `length` words and the block after it both recur."""
    blocks_at_once = max(4, _BLOCK_WORDS // length)
    values = (line * 40503 % PRIME).astype(float)
    values = np.concatenate([values, np.zeros(-len(values) % length)])
    count = len(values) // length
    for first in range(0, count, blocks_at_once):
        # One block before, to see where a chain of recurrences begins, and three after, which are looked into.
        lead = min(first, 1)
        part = values[(first - lead) * length : (first + blocks_at_once + 3) * length]
        same = recurrences(part, length)
        here = same[lead : lead + min(blocks_at_once, count - first)]
        following = np.zeros_like(here)
        after = same[lead + 1 : lead + 1 + len(here)]
        following[: len(after)] = after
        chained = here & following
        chained[1:] &= ~here[:-1]
        if lead:
            chained[0] &= ~same[0]
        for block, extra in np.argwhere(chained):
            yield int(first + block) * length, int(extra) + length


def find_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds `runs`, `n_words` and `collapsed` to every row, in place of its text.

    `runs` lists (start, length, period), in words, by start and period. `collapsed` is the text's
    words joined by one space, without those that a run repeats: what any run
    contains after its first period. NULL counts as a text without words.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = [name for name in batch.schema.names if name != text]
            for start, end, data, offsets in blocks(batch.column(text)):
                part = batch.slice(start, end - start)
                yield pa.record_batch([*(part.column(name) for name in names), *_describe(data, offsets)], names=[*names, "runs", "n_words", "collapsed"])

    return docs.mapInArrow(find, extended_schema(docs, [text], "runs array<struct<start long, length long, period long>>, n_words long, collapsed string"))


def _describe(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
    found = split_words(data, offsets)
    numbers = np.unique(found.hashes, return_inverse=True)[1].astype(np.int64)
    runs = runs_of(numbers, found.first)
    dropped = np.zeros(len(numbers) + 1, np.int64)
    np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
    np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(dropped[:-1]) == 0
    texts = len(offsets) - 1
    text_of_run = np.searchsorted(found.first, runs[:, 0], "right") - 1
    at = np.concatenate([[0], np.cumsum(np.bincount(text_of_run, minlength=texts))])
    columns = [runs[:, 0] - found.first[text_of_run], runs[:, 1], runs[:, 2]]
    listed = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["start", "length", "period"]))
    return [listed, pa.array(np.diff(found.first), pa.int64()), _joined(data, found.starts[kept], found.ends[kept], np.concatenate([[0], np.cumsum(kept)])[found.first])]


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray) -> pa.Array:
    """Words given by their bytes, joined by spaces: text i has the words first[i] to first[i + 1]."""
    size = ends - starts + 1
    at = np.concatenate([[0], np.cumsum(size)])
    # Each word with the space after it; the space after a text's last word is left out.
    source = np.repeat(starts - at[:-1], size) + np.arange(at[-1])
    out = data[np.minimum(source, len(data) - 1)] if len(data) else np.zeros(0, np.uint8)
    out[at[1:] - 1] = 32
    nonempty = first[1:] > first[:-1]
    final = at[first[1:][nonempty]] - 1
    out = np.delete(out, final)
    sizes = at[first[1:]] - at[first[:-1]] - nonempty
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    return pa.LargeStringArray.from_buffers(len(first) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(out)).cast(pa.string())
