"""Groups of near-duplicate documents by SuperMinHash signatures.

A document is its set of word shingles. Every shingle offers each signature slot a value in
a random order of its own: its first offer lies between 0 and 1, its second between 1 and 2
and so on, so a document stops offering once all its slots hold smaller values. Documents
that agree in a band of slots meet in a bucket, where whole signatures tell likely pairs,
and full shingle sets confirm them.

Equal sets are one node from the start. First each node is compared with its most similar
predecessor only, which joins most of a group of copies with one pair per copy. Then the most
similar pair between any two groups of a bucket is compared, and last all likely pairs that
still lie in different groups. So no group is ever expanded into all pairs. A bucket of over
TASK_ROWS sets is split into blocks, and each pair of blocks that are not of one group is
compared by itself, wherever there is a free core.

The last comparison stays small by an exact bound: each set keeps the parity of its shingle
hashes in every position of a bitmap, and two sets differ in at least as many shingles as
their bitmaps in bits. Pairs that differ in too many bits cannot reach the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.shared_windows import whole_buckets
from quayside.llm.words import blocks, mix, shingles, split_words
from quayside.session import checkpoint_dir

SLOTS, BAND = 64, 3
#: Signatures of a bucket that are compared with each other at a time.
BUCKET_BLOCK = 1024
#: Sets of a bucket that are compared in one place; they take a few megabytes.
TASK_ROWS = 8192
#: Large buckets or blocks up to which their list is sent to every task.
BROADCAST_LIMIT = 100_000
#: Share of equal slots from which a pair is compared in full; four deviations below 0.8.
LIKELY = 0.6
#: Bits of a set's parity bitmap.
PARITY_BITS = 1024
#: Which likely pairs of a bucket are compared, in this order.
NEAREST, BETWEEN_GROUPS, ALL = range(3)


def signatures(hashes: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """SuperMinHash signatures (rows x SLOTS) of distinct shingle hashes and their rows.

    Slots of a row without shingles are infinite.
    """
    best = np.full(rows * SLOTS, np.inf)
    order: np.ndarray | None = None
    for step in range(SLOTS):
        if not len(hashes):
            break
        draw = mix(hashes + np.uint64(step * 0x9E3779B97F4A7C15 % 2**64))
        pick = step + ((draw & np.uint64(0xFFFF)) % np.uint64(SLOTS - step)).astype(np.int64)
        if order is None:
            slot = pick
        else:
            index = np.arange(len(hashes))
            slot = order[index, pick].astype(np.int64)
            order[index, pick] = order[index, step]
            order[index, step] = slot
        np.minimum.at(best, row * SLOTS + slot, step + (draw >> np.uint64(16)).astype(np.float64) / 2.0**48)
        open_rows = best.reshape(rows, SLOTS).max(axis=1) >= step + 1
        stay = open_rows[row]
        if order is None:
            hashes, row, pick = hashes[stay], row[stay], pick[stay]
            order = np.tile(np.arange(SLOTS, dtype=np.uint8), (len(hashes), 1))
            order[np.arange(len(hashes)), pick] = 0
            order[:, 0] = pick
        elif not stay.all():
            hashes, row, order = hashes[stay], row[stay], order[stay]
    return best.reshape(rows, SLOTS)


def _distinct(hashes: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    return [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]


def parities(hashes: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """For each row and bitmap position, whether an odd number of the row's distinct hashes fall there."""
    at, count = np.unique(row * PARITY_BITS + (hashes % np.uint64(PARITY_BITS)).astype(np.int64), return_counts=True)
    odd = at[count % 2 == 1]
    bits = np.zeros(rows * PARITY_BITS // 8, np.uint8)
    np.bitwise_or.at(bits, odd // 8, (1 << odd % 8).astype(np.uint8))
    return bits.reshape(rows, PARITY_BITS // 8)


def _describe(size: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for top, last, data, offsets in blocks(batch.column("text")):
                sets = _distinct(*shingles(split_words(data, offsets, lower=True), size))
                count = np.array([len(s) for s in sets], np.int64)
                flat = np.concatenate(sets)
                row = np.repeat(np.arange(last - top), count)
                best = signatures(flat, row, last - top).view(np.uint64)
                digest = mix(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64) * np.uint64(3) + count.astype(np.uint64))
                bands = [mix(best[:, i] + mix(best[:, i + 1] + mix(best[:, i + 2] + np.uint64(i)))) for i in range(0, SLOTS - BAND + 1, BAND)]
                keys = np.stack(bands, axis=1).view(np.int64)
                short = (mix(best) & np.uint64(0xFF)).astype(np.uint8)
                yield pa.record_batch(
                    [
                        *(batch.column(n).slice(top, last - top) for n in ("place", "twin")),
                        pa.array(count),
                        pa.array(digest.view(np.int64)),
                        pa.array([s.tobytes() for s in short], pa.binary()),
                        pa.array([s.tobytes() for s in parities(flat, row, last - top)], pa.binary()),
                        pa.array(list(keys), pa.list_(pa.int64())),
                    ],
                    names=["place", "twin", "n", "digest", "signature", "parity", "bands"],
                )

    return describe


def _pairs(which: int, percent: int):
    """Likely pairs of whole buckets: the best predecessor of each node, the best pair between
    any two groups, or all pairs in different groups.

    A large bucket is compared block by block. NEAREST looks for predecessors among
    neighbours in the order of some slots, other ones in every bucket. A node without one that
    is itself a likely predecessor, or lies in a large bucket, is paired with itself, so that
    the later rounds, which compare all blocks, see it.
    """

    def likely(later: np.ndarray, node: np.ndarray, other: np.ndarray, place: np.ndarray, group: np.ndarray, n: np.ndarray, signature: np.ndarray) -> np.ndarray:
        """Equal slots of the nodes `later` (rows) and their predecessors in `other`; 0 for unlikely pairs."""
        alike = np.zeros((len(later), len(other)), np.uint8)
        for i in range(SLOTS):
            alike += signature[later, i, None] == signature[None, other, i]
        size, less = n[later, None], n[None, other]
        when, before = place[later, None], place[None, other]
        earlier = (when > before) | ((when == before) & (node[later, None] > node[None, other]))
        fits = (alike >= LIKELY * SLOTS) & (np.minimum(size, less) * 10 >= np.maximum(size, less) * 8)
        alike[~(fits & earlier & (group[later, None] != group[None, other]))] = 0
        return alike

    def nearest_pairs(band: int, node: np.ndarray, place: np.ndarray, group: np.ndarray, n: np.ndarray, signature: np.ndarray, parity: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        large = len(node) > BUCKET_BLOCK
        order = np.lexsort((place, *np.roll(signature, band % SLOTS, axis=1)[:, :8].T)) if large else np.argsort(place)
        for at in range(0, len(order), BUCKET_BLOCK):
            # The last node of each block also meets the next block's, which ties the blocks together.
            here = order[max(0, at - 1) : at + BUCKET_BLOCK]
            alike = likely(here, node, here, place, group, n, signature)
            best, most = alike.argmax(axis=1), alike.max(axis=1)
            a = np.flatnonzero((most > 0) | (alike.max(axis=0) > 0) | large)
            yield node[here[a]], node[here[np.where(most > 0, best, np.arange(len(here)))[a]]], most[a]

    def group_pairs(band: int, node: np.ndarray, place: np.ndarray, group: np.ndarray, n: np.ndarray, signature: np.ndarray, parity: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        order = np.lexsort((n, group))
        parts = [order[at : at + BUCKET_BLOCK] for at in range(0, len(order), BUCKET_BLOCK)]
        spans = [(group[x[0]], group[x[-1]], n[x].min(), n[x].max()) for x in parts]
        for later, (first, last, least, most) in zip(parts, spans, strict=True):
            for other, (other_first, other_last, other_least, other_most) in zip(parts, spans, strict=True):
                if first == last == other_first == other_last or most * 10 < other_least * 8 or other_most * 10 < least * 8:
                    continue
                alike = likely(later, node, other, place, group, n, signature)
                a, b = np.nonzero(alike)
                alike, a, b = alike[a, b], later[a], other[b]
                apart = sum((np.bitwise_count(word[a] ^ word[b]).astype(np.int64) for word in parity.T), np.zeros(len(a), np.int64))
                possible = apart * (100 + percent) <= (n[a] + n[b]) * (100 - percent)
                alike, a, b = alike[possible], a[possible], b[possible]
                if which == BETWEEN_GROUPS and len(a):
                    low, high = np.minimum(group[a], group[b]), np.maximum(group[a], group[b])
                    best = np.lexsort((-alike.astype(np.int64), high, low))
                    opens = np.concatenate([[True], (low[best][1:] != low[best][:-1]) | (high[best][1:] != high[best][:-1])])
                    alike, a, b = alike[best[opens]], a[best[opens]], b[best[opens]]
                yield node[a], node[b], alike

    bucket_pairs = nearest_pairs if which == NEAREST else group_pairs

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in whole_buckets(batches, "band"):
            band, node, place, group, n = (part.column(c).to_numpy() for c in ("band", "digest", "place", "root", "n"))
            signature = np.frombuffer(b"".join(part.column("signature").to_pylist()), np.uint8).reshape(-1, SLOTS)
            parity = np.frombuffer(b"".join(part.column("parity").to_pylist()), np.uint64).reshape(len(part), 0 if which == NEAREST else PARITY_BITS // 64)
            edges = np.flatnonzero(np.concatenate([[True], band[1:] != band[:-1], [True]]))
            many = np.flatnonzero(np.diff(edges) > 1)
            found = [x for i in many for x in bucket_pairs(int(band[edges[i]]), *(v[edges[i] : edges[i + 1]] for v in (node, place, group, n, signature, parity)))]
            if found:
                a, b, alike = (np.concatenate(x) for x in zip(*found, strict=True))
                yield pa.record_batch([pa.array(a), pa.array(b), pa.array(alike.astype(np.int32))], names=["a", "b", "alike"])

    return pairs


def _confirm(size: int, percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sets(column: pa.Array) -> list[np.ndarray]:
            return [s for _, _, data, offsets in blocks(column) for s in _distinct(*shingles(split_words(data, offsets, lower=True), size))]

        for batch in batches:
            for at in range(0, len(batch), 2000):
                part = batch.slice(at, 2000)
                left, right = sets(part.column("text_a")), sets(part.column("text_b"))
                common = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(left, right, strict=True)], np.int64)
                union = np.array([len(x) + len(y) for x, y in zip(left, right, strict=True)], np.int64) - common
                linked = pa.array(100 * common >= percent * union)
                yield part.select(["a", "b"]).filter(linked)

    return confirm


def _listed(few: DataFrame) -> DataFrame:
    """A short list, stored and marked for broadcast unless it has grown long."""
    few = few.checkpoint()
    return F.broadcast(few) if few.count() <= BROADCAST_LIMIT else few


def deal_buckets(nodes: DataFrame, which: int) -> tuple[DataFrame, DataFrame | None]:
    """One row per node and shared band, where `band` stands for sets to be compared together; and the nodes of split buckets.

    For NEAREST, a split bucket's nodes are dealt out at random: the later comparisons bring
    the parts together. For those, groups of over half of TASK_ROWS have blocks of their own,
    smaller ones stay whole in common blocks, and two blocks of the same group never meet.
    """
    keys = nodes.select("digest", "root", F.explode("bands").alias("band"))
    # Only buckets in which different groups meet have anything to compare. They are found by their keys
    # alone, so that signatures travel to these buckets and no others.
    apart = F.count(F.lit(1)) > 1 if which == NEAREST else F.min("root") < F.max("root")
    mixed = keys.groupBy("band").agg(F.count(F.lit(1)).alias("size"), apart.alias("apart")).where("apart").select("band", "size").checkpoint()
    rows = keys.select("digest", "band").join(mixed.select("band"), "band").join(nodes.drop("bands"), "digest").select(*nodes.drop("bands").columns, "band")
    large = _listed(mixed.where(F.col("size") > TASK_ROWS))
    if large.isEmpty():
        return rows, None
    split = keys.join(large, "band").select("digest").distinct()

    def share(key: str, parts: Column) -> Column:
        return F.pmod(F.xxhash64(key, "band"), parts)

    def parts(size: str, limit: int) -> Column:
        return F.ceil(F.col(size) / limit).cast("long")

    if which == NEAREST:
        part = F.xxhash64("band", share("digest", parts("size", TASK_ROWS)))
        return rows.join(large, "band", "left").withColumn("band", F.when(F.col("size").isNull(), F.col("band")).otherwise(part)).drop("size"), split
    half = TASK_ROWS // 2
    groups = _listed(keys.join(large, "band").groupBy("band", "root").agg(F.count(F.lit(1)).alias("own")).where(F.col("own") > half))
    rest = _listed(large.join(groups.groupBy("band").agg(F.sum("own").alias("owned")), "band", "left").select("band", (F.col("size") - F.coalesce("owned", F.lit(0))).alias("rest")))
    number = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("no")
    own = groups.select("band", "root", parts("own", half).alias("parts")).select("band", "root", number).withColumn("block", F.xxhash64("band", "root", "no"))
    common = rest.where("rest > 0").select("band", F.lit(None).cast("long").alias("root"), parts("rest", half).alias("parts")).select("band", "root", number).withColumn("block", F.xxhash64("band", "no"))
    blocks_of = own.unionByName(common).select("band", "root", "block").checkpoint()
    other = blocks_of.select("band", F.col("root").alias("other_root"), F.col("block").alias("other"))
    meet = blocks_of.join(other, "band").where("block <= other and not coalesce(root = other_root, false)")
    cells = _listed(meet.select(F.xxhash64("block", "other").alias("cell"), F.explode(F.array_distinct(F.array("block", "other"))).alias("block")))
    placed = rows.join(rest, "band").join(groups, ["band", "root"], "left")
    block = F.when(F.col("own").isNull(), F.xxhash64("band", share("root", parts("rest", half)))).otherwise(F.xxhash64("band", "root", share("digest", parts("own", half))))
    dealt = placed.withColumn("block", block).join(cells, "block").withColumn("band", F.col("cell")).select(rows.columns)
    return rows.join(large, "band", "left_anti").select(rows.columns).unionByName(dealt), split


def connected(links: DataFrame) -> DataFrame:
    """(node, root) of every node in the links (a, b): all nodes of a component share one root.

    Alternates hanging larger and smaller neighbours below the smallest one until nothing
    changes; each round is written to the checkpoint folder. Up to BROADCAST_LIMIT links, the
    smallest neighbours are sent to every task instead of shuffling the links to them.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct().checkpoint()
    state = None
    while True:
        now = tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
        state, few = now, now[0] <= BROADCAST_LIMIT
        if few:
            edges = edges.coalesce(1)  # a short list needs no more tasks

        def told(least: DataFrame, few: bool = few) -> DataFrame:
            return F.broadcast(least) if few else least

        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.where("v > u").join(told(least), "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(told(least), "u")
        edges = small.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(small.select("u", F.col("m").alias("v"))).where("u <> v").distinct()
        edges = (edges.coalesce(1) if few else edges).checkpoint()


def near_duplicate_groups(texts: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(place, twin, n_shingles, component, first) of every text of `keyed_texts`.

    Texts are linked if the common shingles of `size` words (A-Z count as a-z) are at least
    `percent` in 100 of all their shingles. `component` is the smallest place reachable by
    links, and `first` marks the text there. A text with fewer words has them all as its one shingle; one without words is
    linked with nothing.
    """
    checkpoint_dir(texts.sparkSession)
    described = texts.select("place", "twin", "text").mapInArrow(_describe(size), "place long, twin long, n long, digest long, signature binary, parity binary, bands array<long>").checkpoint()
    nodes = (
        described.where("n > 0")
        .groupBy("digest")
        .agg(F.min(F.struct("place", "twin")).alias("at"), F.first("n").alias("n"), F.first("signature").alias("signature"), F.first("parity").alias("parity"), F.first("bands").alias("bands"))
        .select("digest", "at.place", "at.twin", "n", "signature", "parity", "bands")
        .checkpoint()
    )

    def likely(grouped: DataFrame, which: int) -> DataFrame:
        parity = F.lit(b"").alias("parity") if which == NEAREST else "parity"
        rows, split = deal_buckets(grouped.select("digest", "place", "root", "n", "signature", parity, "bands"), which)
        pairs = rows.repartition("band").sortWithinPartitions("band").mapInArrow(_pairs(which, percent), "a long, b long, alike int")
        if which != NEAREST or split is None:
            return pairs
        # Nodes whose partners lie in another part are compared later.
        return pairs.unionByName(split.select(F.col("digest").alias("a"), F.col("digest").alias("b"), F.lit(0).alias("alike")))

    best = likely(nodes.withColumn("root", F.col("digest")), NEAREST).groupBy("a").agg(F.max_by("b", F.struct("alike", "b")).alias("b")).checkpoint()
    used = best.select(F.col("a").alias("digest")).unionByName(best.select(F.col("b").alias("digest"))).distinct()
    candidates = nodes.join(used, "digest").checkpoint()
    bodies = texts.select("place", "twin", "text").join(candidates.select("place", "twin", "digest"), ["place", "twin"]).select("digest", "text").dropDuplicates(["digest"]).checkpoint()

    def confirmed(pairs: DataFrame) -> DataFrame:
        left, right = bodies.select(F.col("digest").alias("a"), F.col("text").alias("text_a")), bodies.select(F.col("digest").alias("b"), F.col("text").alias("text_b"))
        return pairs.select("a", "b").join(left, "a").join(right, "b").mapInArrow(_confirm(size, percent), "a long, b long")

    links = confirmed(best.where("a <> b")).checkpoint()
    roots = connected(links)
    for which in (BETWEEN_GROUPS, ALL):
        grouped = candidates.join(roots, F.col("digest") == F.col("node"), "left").withColumn("root", F.coalesce("root", "digest"))
        pairs = likely(grouped, which).select("a", "b").distinct().checkpoint()
        if pairs.isEmpty():
            break
        more = confirmed(pairs).checkpoint()
        if not more.isEmpty():
            links = links.unionByName(more)
            roots = connected(links)
    members = nodes.select("digest", F.struct("place", "twin").alias("at")).join(roots, F.col("digest") == F.col("node"), "left").withColumn("root", F.coalesce("root", "digest"))
    smallest = members.groupBy("root").agg(F.min("at").alias("component"))
    found = described.select("place", "twin", "n", "digest").join(members.join(smallest, "root").select("digest", "component"), "digest", "left")
    return found.select("place", "twin", F.col("n").alias("n_shingles"), F.coalesce("component.place", "place").alias("component"), F.coalesce((F.col("component.place") == F.col("place")) & (F.col("component.twin") == F.col("twin")), F.lit(True)).alias("first"))
