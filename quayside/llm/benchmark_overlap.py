"""Finds benchmark passages in documents, even with some of their words replaced.

A spaced seed is a mask over consecutive words: only the marked positions are hashed, so a
replaced word between them does not matter. Every seed of the documents is looked up among
those of the benchmark; around each hit both texts are laid side by side and compared word by
word. Benchmark items travel to the tasks in blocks of bounded size, one pass each, so the
documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.words import blocks, extended_schema, mix, split_words

#: Positions hashed by each seed; the gaps differ so that few replacements hit all of them.
MASKS = ((0, 1, 2, 3, 4, 5), (0, 1, 3, 4, 7, 9), (0, 2, 3, 6, 8, 9), (0, 1, 4, 6, 7, 10))
#: An overlap has so many words (or the whole item, if that is shorter), and so many in 100 are equal.
LEAST_WORDS, PERCENT = 13, 80
BLOCK_CHARS = 32_000_000
_FILTER_BITS = 22


def short_masks(n: int) -> list[tuple[int, ...]]:
    """Masks for an item of n words, fewer than LEAST_WORDS: however the replaced words lie, one mask avoids them.

    With m words to be replaced at most, the positions are dealt into m + 2 groups (one, if m
    is 0), and each mask leaves out m of them.
    """
    replaced = n - -(-n * PERCENT // 100)
    groups = replaced + 2 if replaced else 1
    return [tuple(i for i in range(n) if i % groups in kept) for kept in combinations(range(groups), groups - replaced)]


def _seeds(hashes: np.ndarray, mask: tuple[int, ...], number: int) -> np.ndarray:
    """The seed that starts at each word, as far as the mask fits."""
    n = max(0, len(hashes) - mask[-1])
    out = np.full(n, number + 1, np.uint64)
    for at in mask:
        out = (out + hashes[at : at + n]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return mix(out)


def _with_previous(seeds: np.ndarray, starts: np.ndarray, border: int) -> np.ndarray:
    """A hash of each seed and the one before it; `border` stands for that of a text's first seed."""
    before = np.concatenate([np.zeros(min(1, len(seeds)), np.uint64), seeds[:-1]])
    before[starts] = border
    return mix(seeds + mix(before))


def _runs(low: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers from each `low` on, `count` of them, in a row."""
    return np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())


@dataclass
class Seeds:
    """The places of a mask's seeds in the benchmark, sorted by seed and the seed before it."""

    mask: tuple[int, ...]
    number: int
    values: np.ndarray
    places: np.ndarray
    pairs: np.ndarray
    pair_first: np.ndarray
    pair_count: np.ndarray

    @staticmethod
    def build(mask: tuple[int, ...], number: int, words: np.ndarray, at: np.ndarray, starts: np.ndarray) -> Seeds:
        """Indexes the places `at`, of which `starts` are the first of their item."""
        found = _seeds(words, mask, number)
        pairs = _with_previous(found, starts[starts < len(found)], 1)
        at = at[np.lexsort((pairs[at], found[at]))]
        known, first, count = np.unique(pairs[at], return_index=True, return_counts=True)
        return Seeds(mask, number, found[at], at, known, first, count)

    def matches(self, seeds: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in a document, out of `at`, and in the benchmark where equal seeds begin.

        Where the seeds before them are equal too, the same alignment has been met already.
        Leaving those out keeps repeated words from pairing every place with every other.
        """
        low, high = np.searchsorted(self.values, seeds[at], "left"), np.searchsorted(self.values, seeds[at], "right")
        at, low, high = at[high > low], low[high > low], high[high > low]
        if not len(at):
            return at, at
        pairs = _with_previous(seeds, np.zeros(1, np.int64), 2)[at]
        near = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        same = self.pairs[near] == pairs
        skip, resume = np.where(same, self.pair_first[near], high), np.where(same, self.pair_first[near] + self.pair_count[near], high)
        here = np.concatenate([np.repeat(at, skip - low), np.repeat(at, high - resume)])
        return here, self.places[np.concatenate([_runs(low, skip - low), _runs(resume, high - resume)])]


@dataclass
class SeedIndex:
    """Benchmark words in a row, where each item starts, and the seeds of each mask."""

    ids: list[int]
    words: np.ndarray
    first: np.ndarray
    seeds: list[Seeds]
    present: np.ndarray

    @staticmethod
    def build(ids: list[int], texts: list[str]) -> SeedIndex:
        parts = [split_words(data, offsets, lower=True) for _, _, data, offsets in blocks(pa.array(texts, pa.string()))]
        words = np.concatenate([p.hashes for p in parts]) if parts else np.zeros(0, np.uint64)
        first = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(p.first) for p in parts]))]) if parts else np.zeros(1, np.int64)
        length = np.diff(first)
        item = np.repeat(np.arange(len(length)), length)
        seeds, present = [], np.zeros(1 << _FILTER_BITS, bool)
        for mask in MASKS:
            last = np.arange(max(0, len(words) - mask[-1])) + mask[-1]
            at = np.flatnonzero((item[: len(last)] == item[last]) & (length[item[last]] >= LEAST_WORDS))
            seeds.append(Seeds.build(mask, len(seeds), words, at, first[:-1]))
        for n in np.unique(length[(length > 0) & (length < LEAST_WORDS)]).tolist():
            for mask in short_masks(n):
                at = first[:-1][length == n]
                seeds.append(Seeds.build(mask, len(seeds), words, at, at))
        seeds = [found for found in seeds if len(found.values)]
        for found in seeds:
            present[found.values >> np.uint64(64 - _FILTER_BITS)] = True
        return SeedIndex(ids, words, first, seeds, present)

    def likely(self, hashes: np.ndarray) -> np.ndarray:
        """Per word, how many masks may have a hit there."""
        out = np.zeros(len(hashes) + 1, np.int64)
        for known in self.seeds:
            seeds = _seeds(hashes, known.mask, known.number)
            out[: len(seeds)] += self.present[seeds >> np.uint64(64 - _FILTER_BITS)]
        return out

    def hits(self, hashes: np.ndarray) -> np.ndarray:
        """Distinct (item, shift): where a document's words may run along an item's."""
        found = [np.zeros((0, 2), np.int64)]
        for known in self.seeds:
            seeds = _seeds(hashes, known.mask, known.number)
            here, there = known.matches(seeds, np.flatnonzero(self.present[seeds >> np.uint64(64 - _FILTER_BITS)]))
            item = np.searchsorted(self.first, there, "right") - 1
            found.append(np.stack([item, here - (there - self.first[item])], axis=1))
        return np.unique(np.concatenate(found), axis=0)

    def overlap(self, hashes: np.ndarray, item: int, shift: int) -> tuple[int, int, int] | None:
        """The words [start, end) of a document that repeat an item at this shift, and how many are equal."""
        own = self.words[self.first[item] : self.first[item + 1]]
        a, b = max(0, shift), min(len(hashes), shift + len(own))
        equal = hashes[a:b] == own[a - shift : b - shift]
        width = min(LEAST_WORDS, len(own))
        if len(equal) < width:
            return None
        sums = np.concatenate([[0], np.cumsum(equal)])
        good = np.flatnonzero((sums[width:] - sums[:-width]) * 100 >= PERCENT * width)
        if not len(good):
            return None
        start, end = int(good[0]), int(good[-1]) + width
        return a + start, a + end, int(sums[end] - sums[start])


def find_overlaps(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """(carried, overlaps): every row of `docs` as a struct, and its benchmark passages.

    An overlap holds `item_id`, the range of words `start` to `end` and the number of `equal`
    ones. Items of fewer than LEAST_WORDS words are found as a whole, however short. NULL and
    empty texts have no overlaps. Repeated rows of `docs` are compared one by one.
    """
    spark = docs.sparkSession
    items = benchmark.where(F.col(item_text).isNotNull() & F.col(item).isNotNull()).select(F.col(item).cast("long").alias("id"), F.col(item_text).alias("text")).distinct()
    size = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    passes = int(size // BLOCK_CHARS) + 1
    kind = "array<struct<item_id:bigint,start:int,end:int,equal:int>>"
    rows = docs.select(F.struct(*docs.columns).alias("carried"), F.col(text).alias("compared"), F.array().cast(kind).alias("overlaps"))
    for block in range(passes):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == block).orderBy("id", "text").collect()
        shared = spark.sparkContext.broadcast(SeedIndex.build([r["id"] for r in part], [r["text"] for r in part]))

        def look(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in batches:
                found: list[list[dict[str, int]]] = []
                for _, last, data, offsets in blocks(batch.column("compared")):
                    words = split_words(data, offsets, lower=True)
                    own = [[] for _ in range(len(offsets) - 1)]
                    if len(index.words):
                        total = np.concatenate([[0], np.cumsum(index.likely(words.hashes))])
                        for row in np.flatnonzero(total[words.first[1:]] > total[words.first[:-1]]).tolist():
                            hashes = words.hashes[words.first[row] : words.first[row + 1]]
                            for at, shift in index.hits(hashes).tolist():
                                if (overlap := index.overlap(hashes, at, shift)) is not None:
                                    own[row].append(dict(zip(("item_id", "start", "end", "equal"), (index.ids[at], *overlap), strict=True)))
                    found.extend(own)
                now = [[*(before.as_py() or []), *new] for before, new in zip(batch.column("overlaps"), found, strict=True)]
                column = pa.array(now, pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("equal", pa.int32())])))
                yield pa.record_batch([batch.column("carried"), batch.column("compared"), column], names=["carried", "compared", "overlaps"])

        rows = rows.mapInArrow(look, extended_schema(rows, ["overlaps"], f"overlaps {kind}"))
    return rows.select("carried", "overlaps")
