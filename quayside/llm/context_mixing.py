"""Language-model scores of whole texts by logistic context mixing.

A text is a sequence of lower-case words and one end token. The first bit of a word tells
whether it is one of the most frequent ones, which have codes of CODE_BITS bits. Any other has
a class of CLASS_BITS bits, followed by its share among the words of that class. Each bit is predicted from several
contexts (none, the last word, the last two, the one before the last), hashed into count
tables over the training texts. The predictions are added as log-odds with weights picked by
a gate (bit position and how much the contexts have seen), and a table of how such
predictions turned out refines the result.

Counts, weights and refinement are learned online in one pass over all training texts: every
task predicts each block of text from what it has counted before, corrects its weights, and
only then counts the block. The tasks' results are added up by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.words import blocks, mix, split_words
from quayside.session import checkpoint_dir

CODE_BITS, CLASS_BITS = 8, 8
SLOT_BITS = 18
SLOTS = 1 << SLOT_BITS
CONTEXTS = 4
#: Most frequent words whose counts go to every task; the counts of others are joined.
SHARED_WORDS = 100_000
END = np.uint64(0x5DEECE66D1234567)
#: Bytes of text that are predicted from the same counts while learning.
LEARNED_AT_ONCE = 1 << 20
_DEPTHS = 1 + CODE_BITS + CLASS_BITS
_GATES = _DEPTHS * 16
_STEPS = 24


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of every row with one END after each row's words, and each row's first token."""
    words = split_words(data, offsets, lower=True)
    rows = len(offsets) - 1
    out = np.full(len(words.hashes) + rows, END, np.uint64)
    out[np.arange(len(words.hashes)) + words.rows] = words.hashes
    return out, words.first + np.arange(rows + 1)


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n): how often each token hash occurs in all of `text`; one END per row."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(tokens(data, offsets)[0], return_counts=True) for _, _, data, offsets in blocks(batch.column(0))]
            if found:
                word, at = np.unique(np.concatenate([w for w, _ in found]), return_inverse=True)
                n = np.bincount(at, np.concatenate([c for _, c in found])).astype(np.int64)
                yield pa.record_batch([pa.array(word.view(np.int64)), pa.array(n)], names=["word", "n"])

    return texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """The most frequent words (sorted hashes), their counts and codes (0: none), and totals.

    `class_sizes` holds, for each class, how many tokens and distinct words without a code of
    their own it has, plus one for words never seen.
    """

    words: np.ndarray
    counts: np.ndarray
    codes: np.ndarray
    total: int
    distinct: int
    class_sizes: np.ndarray

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Code and count of each word; the count is -1 for a word outside this vocabulary."""
        if not len(self.words):
            return np.zeros(len(hashes), np.int64), np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        same = self.words[at] == hashes
        return np.where(same, self.codes[at], 0), np.where(same, self.counts[at], -1)


def word_classes(hashes: np.ndarray) -> np.ndarray:
    """The class of each word: the first bits of its hash."""
    return (hashes >> np.uint64(64 - CLASS_BITS)).astype(np.int64)


def build_vocabulary(counts: DataFrame) -> Vocabulary:
    """Codes for the words of `count_words`, the most frequent first; equally frequent ones by hash."""
    sizes = np.zeros((1 << CLASS_BITS, 2), np.int64)
    for row in counts.groupBy(F.shiftrightunsigned("word", 64 - CLASS_BITS).alias("class")).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect():
        sizes[row["class"]] = row["n"], row["words"]
    top = counts.orderBy(F.desc("n"), "word").limit(SHARED_WORDS).toArrow()
    word, n = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy()
    coded = np.arange(len(n)) < 1 << CODE_BITS
    codes = np.where(coded, np.arange(len(n)) + 1, 0)
    total, distinct = sizes.sum(axis=0).tolist()
    np.subtract.at(sizes, word_classes(word[coded]), np.stack([n[coded], np.ones(coded.sum(), np.int64)], axis=1))
    order = np.argsort(word)
    return Vocabulary(word[order], n[order], codes[order], total, distinct, sizes.sum(axis=1) + 1)


def _history(hashes: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    """Hashes of the contexts of every token; a row never sees another row's tokens."""
    since = np.arange(len(hashes)) - np.repeat(first[:-1], np.diff(first))
    none = np.zeros(len(hashes), np.uint64)
    last, earlier = none.copy(), none.copy()
    last[1:], earlier[2:] = hashes[:-1], hashes[:-2]
    last[since < 1], earlier[since < 2] = 0, 0
    return [(mix(c + np.uint64(i)) >> np.uint64(32)).astype(np.uint32) for i, c in enumerate((none, last, mix(last) + earlier, earlier))]


def _bits(codes: np.ndarray, hashes: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, list[np.ndarray]]]:
    """Per bit position: the tokens that have such a bit, their bits and, for each context, the slots that predict them."""
    contexts = _history(hashes, first)
    common, rare = np.flatnonzero(codes), np.flatnonzero(codes == 0)
    parts = (0, 1, np.arange(len(codes)), (codes == 0).astype(np.int64)), (1, CODE_BITS, common, codes[common] - 1), (1 + CODE_BITS, CLASS_BITS, rare, word_classes(hashes[rare]))
    for top, width, at, values in parts:
        own = [c[at] for c in contexts]
        for step in range(width):
            node = (((values | 1 << width) >> (width - step)) + (top << 20)).astype(np.uint32) * np.uint32(0x9E3779B1)
            slots = [(((c ^ node) * np.uint32(0x85EBCA6B)) >> np.uint32(32 - SLOT_BITS)).astype(np.int64) for c in own]
            yield top + step, at, (values >> (width - 1 - step)) & 1, slots


@dataclass
class BitModel:
    """Log-odds and amount seen per slot, mixing weights per gate, and the refinement table."""

    odds: np.ndarray
    seen: np.ndarray
    weights: np.ndarray
    refined: np.ndarray

    def count(self, table: np.ndarray) -> None:
        """Takes log-odds from a table of how often each slot was followed by 0 and 1."""
        zeros, ones = table[:, 0::2].astype(np.float32), table[:, 1::2].astype(np.float32)
        self.odds = np.log((ones + np.float32(0.4)) / (zeros + np.float32(0.4)))
        total = zeros[1:3] + ones[1:3]
        self.seen = (total > 0).astype(np.int16) + (total > 3) + (total > 30)

    def inputs(self, depth: int, slots: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        gate = depth * 16 + self.seen[0][slots[1]] * 4 + self.seen[1][slots[2]]
        return np.stack([self.odds[i][slot] for i, slot in enumerate(slots)]), gate

    def refine(self, logit: np.ndarray, depth: int) -> np.ndarray:
        """Interpolates between the table's entries at steps of half a unit of log-odds."""
        at = np.clip((logit + 6) * 2, 0, _STEPS - 0.01)
        low = at.astype(np.int32)
        table = self.refined[depth]
        return (logit + table[low] + (at - low) * (table[low + 1] - table[low])) / 2

    def log_likelihood(self, codes: np.ndarray, hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Natural log-probability of every token's code or, if it has none, class."""
        out = np.zeros(len(codes), np.float64)
        for depth, at, bit, slots in _bits(codes, hashes, first):
            inputs, gate = self.inputs(depth, slots)
            logit = self.refine(np.einsum("ij,ij->j", inputs, self.weights.take(gate, axis=1)), depth)
            out[at] -= np.log(1 + np.exp(np.clip(np.where(bit == 1, -logit, logit), -30, 30)))
        return out


def _untrained() -> BitModel:
    steps = np.arange(_STEPS + 1, dtype=np.float32) / 2 - 6
    model = BitModel(np.zeros(0), np.zeros(0), np.full((CONTEXTS, _GATES), 0.3, np.float32), np.tile(steps, (_DEPTHS, 1)))
    model.count(np.zeros((CONTEXTS, 2 * SLOTS), np.int64))
    return model


class Learner:
    """Counts, mixing weights and outcomes, learned from one block of text after another."""

    def __init__(self) -> None:
        self.table = np.zeros((CONTEXTS, 2 * SLOTS), np.int64)
        self.model = _untrained()
        self.used = np.zeros(_GATES)
        self.outcomes = np.zeros((_DEPTHS, _STEPS + 1, 2))

    def learn(self, codes: np.ndarray, hashes: np.ndarray, first: np.ndarray, rate: float = 0.15, step: int = 16_384) -> None:
        """Predicts the bits of a block, corrects the weights by the errors, then counts the block."""
        counted: list[list[np.ndarray]] = [[] for _ in range(CONTEXTS)]
        weights = self.model.weights
        for depth, _, bit, slots in _bits(codes, hashes, first):
            inputs, gate = self.model.inputs(depth, slots)
            low = depth * 16
            for at in range(0, len(bit), step):
                x, g, y = inputs[:, at : at + step], gate[at : at + step], bit[at : at + step]
                logit = np.einsum("ij,ij->j", x, weights.take(g, axis=1))
                error = y.astype(np.float32) - 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
                n = np.bincount(g - low, minlength=16)
                change = np.stack([np.bincount(g - low, error * own, minlength=16) for own in x])
                weights[:, low : low + 16] += rate * change / (n + 64)
                self.used[low : low + 16] += n
                found = np.clip(np.rint((logit + 6) * 2), 0, _STEPS).astype(np.int64)
                self.outcomes[depth] += np.bincount(found * 2 + y, minlength=2 * _STEPS + 2).reshape(-1, 2)
            for i, slot in enumerate(slots):
                counted[i].append(slot * 2 + bit)
        for i, found in enumerate(counted):
            self.table[i] += np.bincount(np.concatenate(found), minlength=2 * SLOTS)
        self.model.count(self.table)

    def sums(self) -> np.ndarray:
        """All that was learned, as numbers that can be added to those of other learners."""
        return np.concatenate([self.table.ravel(), (self.model.weights * self.used).ravel(), self.used, self.outcomes.ravel()])


def combine(sums: np.ndarray) -> BitModel:
    """The model of added `Learner.sums`: common counts, and weights averaged by how often they were used."""
    table, weights, used, outcomes = np.split(sums, np.cumsum([CONTEXTS * 2 * SLOTS, _GATES * CONTEXTS, _GATES]))
    model = _untrained()
    model.count(table.reshape(CONTEXTS, -1))
    known = used > 0
    model.weights[:, known] = weights.reshape(CONTEXTS, _GATES)[:, known] / used[known]
    prior = 1 / (1 + np.exp(-(np.arange(_STEPS + 1) / 2 - 6)))
    zeros, ones = np.moveaxis(outcomes.reshape(_DEPTHS, _STEPS + 1, 2), 2, 0)
    model.refined = np.log((ones + 50 * prior) / (zeros + 50 * (1 - prior))).astype(np.float32)
    return model


def learn_bits(texts: DataFrame, vocabulary: Vocabulary) -> BitModel:
    """Learns the prediction of word codes from all of `text`, in one pass."""
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner = Learner()
        for batch in batches:
            for _, _, data, offsets in blocks(batch.column(0), LEARNED_AT_ONCE):
                hashes, first = tokens(data, offsets)
                learner.learn(shared.value.look_up(hashes)[0], hashes, first)
        sums = learner.sums()
        slot = np.flatnonzero(sums)
        yield pa.record_batch([pa.array(slot, pa.int32()), pa.array(sums[slot])], names=["slot", "n"])

    added = texts.select("text").mapInArrow(learn, "slot int, n double").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    sums = np.zeros(CONTEXTS * 2 * SLOTS + _GATES * (CONTEXTS + 1) + _DEPTHS * (_STEPS + 1) * 2)
    sums[added["slot"].to_numpy()] = added["n"].to_numpy()
    return combine(sums)


def score_texts(docs: DataFrame, training: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Scores every row of `docs` by a model learned from `training`.

    Returns `key`, `n_tokens`, `n_known` (tokens that training has), `train_tokens`,
    `base_score` (log10 by add-one word frequencies), `score` (log10 by the mixed model) and
    `bits_per_byte`. NULL counts as an empty text, which has its end token only. Repeated rows
    are scored one by one; without any training text, all words are equally new.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    learned = training.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    counts = count_words(learned).checkpoint()
    vocabulary = build_vocabulary(counts)
    model = learn_bits(learned, vocabulary)
    shared = spark.sparkContext.broadcast((vocabulary, model))
    per_token = np.log10(vocabulary.total + vocabulary.distinct + 1)
    per_class = np.log10(vocabulary.class_sizes)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, bits = shared.value
        for batch in batches:
            ids = batch.column("row").to_numpy()
            for top, last, data, offsets in blocks(batch.column("text")):
                hashes, first = tokens(data, offsets)
                codes, n = words.look_up(hashes)
                row = np.repeat(np.arange(last - top), np.diff(first))
                known = n >= 0
                base = np.where(known, np.log10(np.maximum(n, 0) + 1), 0) - per_token
                own = bits.log_likelihood(codes, hashes, first) / np.log(10)
                own += np.where(codes == 0, np.where(known, np.log10(np.maximum(n, 0) + 1), 0) - per_class[word_classes(hashes)], 0)
                sums = [np.bincount(row, x, minlength=last - top) for x in (base, own)]
                rare, times = np.unique(np.stack([row[~known].astype(np.uint64), hashes[~known]]), axis=1, return_counts=True) if (~known).any() else (np.zeros((2, 0), np.uint64), np.zeros(0))
                here = ids[top:last]
                count, extra = last - top, len(times)
                none = np.zeros(extra)
                yield pa.record_batch(
                    {
                        "row": pa.array(np.concatenate([here, here[rare[0].astype(np.int64)]])),
                        "word": pa.array(np.concatenate([mix(here.astype(np.uint64)), rare[1]]).view(np.int64)),
                        "times": pa.array(np.concatenate([np.zeros(count), times]).astype(np.int64)),
                        "n_tokens": pa.array(np.concatenate([np.diff(first), none]).astype(np.int64)),
                        "n_known": pa.array(np.concatenate([np.bincount(row, known, minlength=count), none]).astype(np.int64)),
                        "base_score": pa.array(np.concatenate([sums[0], none])),
                        "score": pa.array(np.concatenate([sums[1], none])),
                        "bytes": pa.array(np.concatenate([np.diff(offsets), none]).astype(np.int64)),
                        "key": pa.concat_arrays([batch.column("key").slice(top, count), pa.nulls(extra, batch.column("key").type)]),
                    }
                )

    # The row number ties a text's rare words to its other sums; it is fixed by the scan's splits.
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kind = dict(rows.dtypes)["key"]
    parts = rows.mapInArrow(score, f"row long, word long, times long, n_tokens long, n_known long, base_score double, score double, bytes long, key {kind}")
    joined = parts.join(counts.withColumnRenamed("n", "c"), "word", "left").withColumn("gain", F.col("times") * F.log10(F.coalesce("c", F.lit(0)) + 1))
    summed = joined.groupBy("row").agg(
        F.max("key").alias(key),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(F.col("c").isNotNull(), F.col("times")).otherwise(0)).alias("n_known"),
        F.sum(F.col("base_score") + F.col("gain")).alias("base_score"),
        F.sum(F.col("score") + F.col("gain")).alias("score"),
        F.sum("bytes").alias("bytes"),
    )
    bits = -F.col("score") * float(np.log2(10)) / F.greatest("bytes", F.lit(1))
    return summed.select(key, "n_tokens", "n_known", F.lit(vocabulary.total).cast("long").alias("train_tokens"), "base_score", "score", bits.alias("bits_per_byte"))
