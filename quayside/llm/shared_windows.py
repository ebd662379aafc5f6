"""Finds where texts share windows of fixed length, without comparing every window.

Texts are sequences of units (words or bytes) and a window is `length` consecutive units.
Each window has a minimiser: the smallest hash among its runs of `gram` units. Consecutive
windows with the same minimiser form a tile, so the tiles of a text cover its windows once.
Equal windows have equal minimisers; windows can therefore only repeat within tiles whose
minimiser repeats, and tiles with equal contents repeat as a whole.

1. Only (minimiser, content hash, place) of each tile is shuffled. Of tiles with equal
   contents the first is kept with their number; the texts learn which of their tiles were
   first, and every other tile of theirs is a copy.
2. First tiles that share a minimiser with different contents travel as packed strings to
   the minimiser's bucket, where their windows are compared one by one.

A passage that a large part of all texts share would put all these texts' tiles into one
bucket. Runs that are frequent in a small sample are therefore chosen as minimisers only in
windows that hold no other run: such windows lie inside the passage, where tiles are equal
and count as one, while windows across its edges get minimisers outside it. The sample
decides how work is spread, never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.words import BYTE_VALUES, blocks, column_bytes, extended_schema, prefix_sums, run_hashes, split_words

#: What a text is told about one of its tiles.
ALONE, COPIED, COMPARED = 0, 1, 2
SAMPLE_TEXTS, MOST_FREQUENT = 2_000, 10_000


@dataclass(frozen=True)
class Units:
    """The unit of comparison: how a block is read, and the window and run lengths in units."""

    words: bool
    length: int
    gram: int

    def read(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Unit hashes, each row's first unit (and the end), and the units' byte positions."""
        if self.words:
            words = split_words(data, offsets)
            return words.hashes, words.first, words.starts, words.ends
        at = np.arange(len(data))
        return BYTE_VALUES[data], offsets, at, at + 1


def _sliding_minimum(values: np.ndarray, span: int) -> np.ndarray:
    """The minimum of every `span` consecutive values."""
    width, out = 1, values
    while width * 2 <= span:
        out = np.minimum(out[:-width], out[width:])
        width *= 2
    rest = span - width
    return np.minimum(out[: len(out) - rest], out[rest:]) if rest else out


@dataclass
class Tiles:
    """Tiles of a block: row, first window (in units from the row's start), number of windows."""

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    minimiser: np.ndarray
    content: np.ndarray


def find_tiles(hashes: np.ndarray, first: np.ndarray, units: Units, frequent: np.ndarray) -> Tiles:
    count = np.diff(first)
    windows = np.maximum(count - units.length + 1, 0)
    if not windows.sum():
        none = np.zeros(0, np.int64)
        return Tiles(none, none, none, none.view(np.uint64), none.view(np.uint64))
    sums = prefix_sums(hashes)
    at = np.arange(len(hashes) - units.gram + 1)
    grams = run_hashes(sums, at, at + units.gram)
    rank = grams >> np.uint64(33)
    if len(frequent):
        near = frequent[np.minimum(np.searchsorted(frequent, grams), len(frequent) - 1)] == grams
        rank |= near.astype(np.uint64) << np.uint64(31)
    # The later of two equal runs wins, so the choice depends on the window's content alone.
    order = rank << np.uint64(32) | (np.uint64(0xFFFFFFFF) - at.astype(np.uint64))
    best = 0xFFFFFFFF - (_sliding_minimum(order, units.length - units.gram + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    row = np.repeat(np.arange(len(count)), windows)
    start = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows) + np.repeat(first[:-1], windows)
    chosen = best[start]
    opens = np.flatnonzero(np.concatenate([[True], (chosen[1:] != chosen[:-1]) | (row[1:] != row[:-1])]))
    size = np.diff(np.append(opens, len(row)))
    begin = start[opens]
    content = run_hashes(sums, begin, begin + size + units.length - 1)
    return Tiles(row[opens], begin - first[row[opens]], size, grams[chosen[opens]], content)


def _frequent_runs(texts: DataFrame, units: Units) -> np.ndarray:
    """Minimisers that more than one in a hundred of some sampled texts share."""

    def minimisers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in blocks(batch.column(0)):
                hashes, first, _, _ = units.read(data, offsets)
                tiles = find_tiles(hashes, first, units, np.zeros(0, np.uint64))
                per_text = np.unique(np.stack([tiles.row.astype(np.uint64), tiles.minimiser]), axis=1)[1]
                yield pa.record_batch([pa.array(per_text.view(np.int64))], names=["minimiser"])

    share = min(1.0, SAMPLE_TEXTS / max(1, texts.count()))
    found = texts.select("text").sample(share, seed=7).mapInArrow(minimisers, "minimiser long").groupBy("minimiser").count()
    often = found.where(F.col("count") > SAMPLE_TEXTS // 100).orderBy(F.desc("count"), "minimiser").limit(MOST_FREQUENT)
    return np.sort(np.array([row["minimiser"] for row in often.collect()], np.int64).view(np.uint64))


def keyed_texts(docs: DataFrame, key: str, text: str, carried: list[str] | None = None) -> DataFrame:
    """(place, twin, text) and the `carried` columns: `place` orders texts, `twin` tells equal keys apart.

    NULL keys come before all others. Rows with equal key and text count as one text
    delivered several times: each is a copy of the others, and all get the same result.
    """
    place = F.coalesce(F.col(key).cast("long"), F.lit(-(2**63)))
    body = F.coalesce(F.col(text), F.lit(""))
    rest = [F.struct(*carried).alias("carried")] if carried else []
    return docs.select(place.alias("place"), F.xxhash64(body).alias("twin"), body.alias("text"), *rest)


def key_of(place: Column) -> Column:
    """The key that a `place` stands for."""
    return F.when(place != -(2**63), place)


def first_tiles(texts: DataFrame, units: Units) -> DataFrame:
    """(place, twin, start, windows, minimiser, kind) of the first tile of each content."""
    frequent = _frequent_runs(texts, units)

    def tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place, twin = batch.column("place").to_numpy(), batch.column("twin").to_numpy()
            for top, _, data, offsets in blocks(batch.column("text")):
                hashes, first, _, _ = units.read(data, offsets)
                t = find_tiles(hashes, first, units, frequent)
                where = place[top + t.row]
                order = np.lexsort((twin[top + t.row], t.start, where, t.content, t.minimiser))
                same = (t.minimiser[order][1:] == t.minimiser[order][:-1]) & (t.content[order][1:] == t.content[order][:-1])
                opens = np.flatnonzero(np.concatenate([[True], ~same])) if len(order) else order
                copies, at = np.diff(np.append(opens, len(order))), order[opens]
                columns = (t.minimiser[at].view(np.int64), t.content[at].view(np.int64), copies, where[at], twin[top + t.row[at]], t.start[at], t.windows[at])
                yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["minimiser", "content", "copies", "place", "twin", "start", "windows"])

    tiles = texts.select("place", "twin", "text").mapInArrow(tile, "minimiser long, content long, copies long, place long, twin long, start long, windows long")
    firsts = (
        tiles.repartition("minimiser")
        .groupBy("minimiser", "content")
        .agg(F.sum("copies").alias("copies"), F.min(F.struct("place", "start", "twin", "windows")).alias("at"))
    )
    bucket = Window.partitionBy("minimiser")
    mixed = F.min("content").over(bucket) != F.max("content").over(bucket)
    kind = F.when(mixed, F.lit(COMPARED)).otherwise(F.lit(ALONE)) + F.when(F.col("copies") > 1, 4 * COPIED).otherwise(0)
    return firsts.select("at.place", "at.twin", F.col("at.start").cast("int").alias("start"), F.col("at.windows").cast("int").alias("windows"), "minimiser", kind.cast("int").alias("kind"))


def _by_text(rows: DataFrame, *columns: str) -> DataFrame:
    return rows.groupBy("place", "twin").agg(F.collect_list(F.struct(*columns)).alias("found"))


def _lists(column: pa.Array, *names: str) -> tuple[np.ndarray, list[np.ndarray]]:
    """Offsets and flat fields of a column of struct lists; NULL is an empty list."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    flat = column.flatten()
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]), [flat.field(n).to_numpy(zero_copy_only=False) for n in names]


Compare = Callable[[list[bytes], np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def without_repeats(texts: DataFrame, units: Units, first_stays: bool, compare: Compare) -> DataFrame:
    """Takes out of `texts` (see `keyed_texts`) every unit that a repeated window covers.

    With `first_stays`, a window is repeated if an equal one starts earlier; otherwise if an
    equal one starts anywhere else. Replaces `text` by `kept`, the other units' bytes (words
    joined by one space), and adds `n_units` and `removed`, the ranges taken out, in units.

    `compare(strings, copied, place, start)` gets the packed tiles of whole buckets and
    returns rows (tile, window), in ascending order, of the repeated windows among them.
    """
    tiles = first_tiles(texts, units)
    mixed = _by_text(tiles.where(F.col("kind").bitwiseAND(2) > 0), "start", "windows", "minimiser", "kind")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds, (start, windows, minimiser, kind) = _lists(batch.column("found"), "start", "windows", "minimiser", "kind")
            for top, last, data, offsets in blocks(batch.column("text")):
                _, first, begins, ends = units.read(data, offsets)
                here = slice(bounds[top], bounds[last])
                row = np.repeat(np.arange(last - top), np.diff(bounds[top : last + 1]))
                a = first[row] + start[here]
                b = a + windows[here] + units.length - 2
                if units.words:
                    packed = [b" ".join(data[begins[i] : ends[j]].tobytes().split()) for i, j in zip(a, b, strict=True)]
                else:
                    packed = [data[i : j + 1].tobytes() for i, j in zip(a, b, strict=True)]
                fields = [batch.column(n).take(pa.array(top + row)) for n in ("place", "twin")]
                yield pa.record_batch(
                    [pa.array(minimiser[here]), *fields, pa.array(start[here], pa.int32()), pa.array(kind[here] >= 4), pa.array(packed, pa.binary())],
                    names=["minimiser", "place", "twin", "start", "copied", "packed"],
                )

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in whole_buckets(batches, "minimiser"):
            column = {n: part.column(n).to_numpy() for n in ("minimiser", "place", "twin", "start")}
            copied = part.column("copied").to_numpy(zero_copy_only=False)
            tile, window = compare(part.column("packed").to_pylist(), copied, column["place"], column["start"]).T
            begin = column["start"][tile] + window
            # Windows that follow each other make one range.
            joined = np.flatnonzero(np.concatenate([[True], (tile[1:] != tile[:-1]) | (window[1:] != window[:-1] + 1)])) if len(tile) else tile
            size = np.diff(np.append(joined, len(tile)))
            at = tile[joined]
            yield pa.record_batch(
                [pa.array(column["place"][at]), pa.array(column["twin"][at]), pa.array(begin[joined], pa.int32()), pa.array(size, pa.int32()), pa.array(np.full(len(at), -1), pa.int32())],
                names=["place", "twin", "start", "windows", "kind"],
            )

    packed = texts.join(mixed, ["place", "twin"]).select("place", "twin", "text", "found")
    strings = packed.mapInArrow(pack, "minimiser long, place long, twin long, start int, copied boolean, packed binary")
    buckets = strings.repartition("minimiser").sortWithinPartitions("minimiser")
    hits = buckets.mapInArrow(look, "place long, twin long, start int, windows int, kind int")
    told = _by_text(tiles.select("place", "twin", "start", "windows", "kind").unionByName(hits), "start", "windows", "kind")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranges = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            bounds, (start, windows, kind) = _lists(batch.column("found"), "start", "windows", "kind")
            data, offsets = column_bytes(batch.column("text"))
            kept, counts, removed = [], [], []
            for i in range(len(batch)):
                body = data[offsets[i] : offsets[i + 1]].tobytes()
                parts = body.split() if units.words else body
                here = slice(bounds[i], bounds[i + 1])
                spans = _covered(len(parts), units.length, start[here], windows[here], kind[here], first_stays)
                edges = [0, *(edge for span in spans for edge in (span["start"], span["end"])), len(parts)]
                left = [parts[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)]
                kept.append(b" ".join(chain.from_iterable(left)) if units.words else b"".join(left))
                counts.append(len(parts))
                removed.append(spans)
            names = [n for n in batch.schema.names if n not in ("found", "text")]
            yield pa.record_batch(
                [*(batch.column(n) for n in names), pa.array(kept, pa.binary()), pa.array(counts, pa.int64()), pa.array(removed, ranges)],
                names=[*names, "kept", "n_units", "removed"],
            )

    joined = texts.join(told, ["place", "twin"], "left")
    return joined.mapInArrow(cut, extended_schema(joined, ["found", "text"], "kept binary, n_units long, removed array<struct<start:int,end:int>>"))


def _covered(n: int, length: int, start: np.ndarray, windows: np.ndarray, kind: np.ndarray, first_stays: bool) -> list[dict[str, int]]:
    """Unit ranges below the repeated windows of one text."""
    total = n - length + 1
    if total <= 0:
        return []
    unique = np.zeros(total + 1, np.int64)
    own = kind >= 0
    kept = own if first_stays else own & (kind < 4)
    np.add.at(unique, start[kept], 1)
    np.add.at(unique, start[kept] + windows[kept], -1)
    repeated = np.cumsum(unique)[:-1] == 0
    for s, w in zip(start[~own], windows[~own], strict=True):
        repeated[s : s + w] = True
    edge = np.diff(np.concatenate([[0], repeated.astype(np.int8), [0]]))
    out: list[dict[str, int]] = []
    for a, b in zip(np.flatnonzero(edge == 1).tolist(), (np.flatnonzero(edge == -1) + length - 1).tolist(), strict=True):
        if out and a <= out[-1]["end"]:
            out[-1]["end"] = b
        else:
            out.append({"start": a, "end": b})
    return out


def whole_buckets(batches: Iterator[pa.RecordBatch], by: str, rows: int = 20_000) -> Iterator[pa.RecordBatch]:
    """Regroups rows that are sorted by a column so that equal values stay together."""
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        held.append(_wide(batch))
        count += len(batch)
        if count < rows:
            continue
        together = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        key = together.column(by).to_numpy()
        cut = int(np.argmax(key == key[-1]))
        if cut:
            yield together.slice(0, cut)
            together = together.slice(cut)
        held, count = [together], len(together)
    if count:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def _wide(batch: pa.RecordBatch) -> pa.RecordBatch:
    """A batch whose texts have offsets of 64 bits, as those of a bucket may exceed 2 GiB together."""
    wide = {pa.binary(): pa.large_binary(), pa.string(): pa.large_string()}
    return batch.cast(pa.schema([field.with_type(wide.get(field.type, field.type)) for field in batch.schema]))
