"""Byte-level BPE encoding and decoding of text columns with a published rank table.

A short pre-token is merged by searching its pairs for the lowest rank again and again, a
long one with a rank queue: the linked-list positions of its byte pairs lie in
one bucket per merge rank, and a hierarchical bitmap of the filled buckets yields the next
rank by find-first-set. A merge costs the same however long the pre-token is, so a megabyte
without any space takes little longer per byte than a short one.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Callable, Iterator
from heapq import heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.words import extended_schema, list_column

#: Splits a text into pre-tokens; merges never cross them.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pre-tokens remembered per Python worker. Longer ones are not remembered.
REMEMBERED, REMEMBERED_LENGTH = 150_000, 32
#: Misses after which a full memory is emptied, as the texts have changed.
MOST_MISSES = 10 * REMEMBERED
#: Bytes up to which a pre-token is merged without the rank queue.
SHORT = 48
#: Stands for the rank of a pair that is no token.
NEVER = 1 << 62


def read_ranks(path: str) -> dict[bytes, int]:
    """The token bytes and ranks of a `.tiktoken` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class RankQueue:
    """Positions by merge rank; the smallest rank, and in it the leftmost position, comes first.

    Bit r of the lower level tells whether rank r has positions, a bit of `top` whether any of
    the `SPAN` ranks below it has.
    """

    SPAN = 256

    def __init__(self, size: int) -> None:
        self.top = 0
        self.filled = [0] * (size // self.SPAN + 1)
        self.buckets: dict[int, list[int]] = {}

    def push(self, rank: int, position: int) -> None:
        bucket = self.buckets.get(rank)
        if bucket is not None:
            heappush(bucket, position)
            return
        self.buckets[rank] = [position]
        self.filled[rank >> 8] |= 1 << (rank & 255)
        self.top |= 1 << (rank >> 8)

    def pop(self) -> tuple[int, int]:
        """The next rank and position; the queue must hold one."""
        high = (self.top & -self.top).bit_length() - 1
        word = self.filled[high]
        lowest = word & -word
        rank = high << 8 | lowest.bit_length() - 1
        bucket = self.buckets[rank]
        if len(bucket) > 1:
            return rank, heappop(bucket)
        del self.buckets[rank]
        self.filled[high] = word = word ^ lowest
        if not word:
            self.top ^= 1 << high
        return rank, bucket[0]


class BytePairEncoder(dict):
    """Encodes texts by a rank table; as a dict, it holds the ids of pre-tokens met before.

    Ids are kept as the bytes of an int32 array, so that a text's ids are one joined string.
    A full memory keeps what it holds: frequent pre-tokens are met first, and most others hardly recur.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        super().__init__()
        self.ranks = ranks
        self.pattern = pattern
        self.split = regex.compile(pattern).findall
        self.queue = RankQueue(max(ranks.values()) + 1)
        self.misses = 0

    def __reduce__(self) -> tuple:
        return BytePairEncoder, (self.ranks, self.pattern)

    def __missing__(self, piece: str) -> bytes:
        ids = array("i", self.merge(piece.encode())).tobytes()
        if len(piece) <= REMEMBERED_LENGTH:
            if len(self) < REMEMBERED:
                self[piece] = ids
            else:
                self.misses += 1
                if self.misses >= MOST_MISSES:
                    self.clear()
                    self.misses = 0
        return ids

    def merge(self, piece: bytes) -> list[int]:
        """The ranks of one pre-token's tokens."""
        rank_of = self.ranks.get
        rank = rank_of(piece)
        if rank is not None:
            return [rank]
        if len(piece) <= SHORT:
            return self._merge_short(piece)
        queue, size = self.queue, len(piece)
        push, pop = queue.push, queue.pop
        after = list(range(1, size + 1))  # start of the next token
        before = list(range(-1, size - 1))
        pair = [rank_of(piece[i : i + 2], -1) for i in range(size)]  # rank of the pair that starts here, -1 if none
        pair[-1] = -1
        for i, rank in enumerate(pair):
            if rank >= 0:
                push(rank, i)
        while queue.top:
            rank, i = pop()
            if pair[i] != rank:
                continue  # a merge has changed this pair since it was queued
            gone = after[i]
            pair[gone] = -1
            after[i] = end = after[gone]
            if end < size:
                before[end] = i
                pair[i] = rank = rank_of(piece[i : after[end]], -1)
                if rank >= 0:
                    push(rank, i)
            else:
                pair[i] = -1
            start = before[i]
            if start >= 0:
                pair[start] = rank = rank_of(piece[start:end], -1)
                if rank >= 0:
                    push(rank, start)
        out, i = [], 0
        while i < size:
            out.append(self.ranks[piece[i : after[i]]])
            i = after[i]
        return out

    def _merge_short(self, piece: bytes) -> list[int]:
        rank_of = self.ranks.get
        edges = list(range(len(piece) + 1))
        pairs = [rank_of(piece[i : i + 2], NEVER) for i in range(len(piece) - 1)]  # rank of the pair that starts at each edge
        while pairs and (lowest := min(pairs)) != NEVER:
            i = pairs.index(lowest)
            del edges[i + 1], pairs[i]
            if i < len(pairs):
                pairs[i] = rank_of(piece[edges[i] : edges[i + 2]], NEVER)
            if i:
                pairs[i - 1] = rank_of(piece[edges[i - 1] : edges[i + 1]], NEVER)
        return [self.ranks[piece[a:b]] for a, b in pairwise(edges)]

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, self.split(text))), np.int32)


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], keys: list[str], text: str = "text", pattern: str = SPLIT_PATTERN, check: bool = False) -> DataFrame:
    """The `keys` columns of every row and `token_ids`; a NULL or empty text has no ids.

    With `check`, `decodes` tells whether the ids decode to the text again; this takes no
    further pass over the rows, nor further Python workers.

    The rank table must hold every single byte. It reaches the executors as one broadcast,
    whose size is that of the vocabulary. A Python worker keeps the encoder, and the
    pre-tokens it remembers, from one task of the job to the next, and no longer.
    """
    shared = docs.sparkSession.sparkContext.broadcast(BytePairEncoder(ranks, pattern))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value
        token = {rank: token for token, rank in encoder.ranks.items()}.__getitem__ if check else None
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                lists = [encoder.encode(t.as_py() or "") for t in part.column("encoded_text")]
                first = np.concatenate([[0], np.cumsum([len(x) for x in lists])])
                ids = list_column(np.concatenate(lists), first, pa.int32())
                names = [n for n in part.schema.names if n != "encoded_text"]
                columns, added = [ids], ["token_ids"]
                if check:
                    sent = pc.fill_null(part.column("encoded_text").cast(pa.binary()), b"").to_pylist()
                    columns.append(pa.array([a == b for a, b in zip(_decoded(ids, token), sent, strict=True)], pa.bool_()))
                    added.append("decodes")
                yield pa.record_batch([*(part.column(n) for n in names), *columns], names=[*names, *added])

    rows = docs.select(*[F.col(k) for k in keys], F.col(text).alias("encoded_text"))
    return rows.mapInArrow(encode, extended_schema(rows, ["encoded_text"], "token_ids array<int>" + (", decodes boolean" if check else "")))


def _decoded(ids: pa.Array, token: Callable[[int], bytes]) -> list[bytes]:
    return [b"".join(map(token, x.values.to_numpy().tolist())) if x.is_valid else b"" for x in ids]


def decode_tokens(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Adds `decoded`, the bytes that `token_ids` stand for; an id without a token fails the job."""
    vocabulary = encoded.sparkSession.sparkContext.broadcast({rank: token for token, rank in ranks.items()})

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = vocabulary.value.__getitem__
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                yield pa.record_batch([*part.columns, pa.array(_decoded(part.column("token_ids"), token), pa.binary())], names=[*part.schema.names, "decoded"])

    return encoded.mapInArrow(decode, extended_schema(encoded, [], "decoded binary"))


def tokenizer_file(name: str = "byte_bpe_50k.tiktoken", folder: str | None = None) -> str:
    """Path of a rank file in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
