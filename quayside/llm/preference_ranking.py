"""Text quality as a ranking learned from preferences.

Each labelled good text is preferred to every labelled bad one. A Bradley-Terry
model gives every text a strength, a weighted sum of its features, such that the difference of two
strengths is the log-odds of the first being preferred; the weights minimise the logistic
loss on feature differences. The strength above which a text counts as good is the quantile
that leaves as large a share of the labelled texts above it as are labelled good.

The loss of a pair depends on its two strengths alone. Texts are therefore summed up by
strength, at fixed points, and all pairs are compared as pairs of points: the work grows with
the number of texts, not of pairs, and only sums of a fixed size reach the driver.

The features describe form, not content: which characters a text consists of, how long its words
and lines are, and how much of it is repeated. They hold for any language.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.order_stats import kth_smallest
from quayside.llm.words import blocks, extended_schema, prefix_sums, run_hashes, split_words

#: Character classes whose shares are features.
_CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?'\"()-", b"!", b"|", b"#$%&*+/<=>@\\^_`{}[]~", b"\n")
_CLASS_OF = np.zeros(256, np.uint8)
for _number, _characters in enumerate(_CLASSES, 1):
    _CLASS_OF[list(_characters)] = _number

#: Lengths of word sequences whose repeated share is a feature.
_REPEATS = (1, 2, 5)
FEATURES = 2 * len(_CLASSES) + len(_REPEATS) + 5

#: The strengths at which texts are summed up; one between two points counts at both, by nearness.
_POINTS = np.linspace(-64, 64, 1025)
#: Steps per unit of strength that the threshold is found in.
_STEPS = 1 << 22


def _distinct_share(rows: np.ndarray, hashes: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Share of distinct values among each row's values; 1 without any."""
    order = np.lexsort((hashes, rows))
    r, h = rows[order], hashes[order]
    new = np.ones(len(r), bool)
    new[1:] = (r[1:] != r[:-1]) | (h[1:] != h[:-1])
    return np.where(count > 0, np.bincount(r[new], minlength=len(count)) / np.maximum(count, 1), 1.0)


def text_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Features of every text of a block of UTF-8 bytes, one row each; an empty text has fixed ones."""
    texts, size = len(offsets) - 1, np.diff(offsets)
    words = split_words(data, offsets)
    count, rows = np.diff(words.first), words.rows
    some, chars = np.maximum(count, 1), np.maximum(size, 1)
    kinds = _CLASS_OF[data]
    row_of_byte = np.repeat(np.arange(texts), size)
    shares = np.bincount(row_of_byte * (len(_CLASSES) + 1) + kinds, minlength=texts * (len(_CLASSES) + 1)).reshape(texts, -1)[:, 1:] / chars[:, None]
    sums = prefix_sums(words.hashes)
    found = [np.sqrt(shares), shares > 0.02]
    for length in _REPEATS:
        starts = np.arange(len(rows) - length + 1) if len(rows) >= length else np.zeros(0, int)
        starts = starts[rows[starts] == rows[starts + length - 1]]
        found.append(_distinct_share(rows[starts], run_hashes(sums, starts, starts + length), np.bincount(rows[starts], minlength=texts))[:, None])
    same = np.zeros(len(rows), bool)
    same[1:] = (words.hashes[1:] == words.hashes[:-1]) & (rows[1:] == rows[:-1])
    last = kinds[words.ends - 1] if len(rows) else np.zeros(0, np.uint8)
    length = words.ends - words.starts

    def mean(values: np.ndarray) -> np.ndarray:
        return np.bincount(rows, values, minlength=texts) / some

    found.append(np.stack([np.sqrt(mean(same)), np.log1p(mean(length)), mean(length > 25), np.log1p(count), mean(last > 0)], axis=1))
    return np.hstack(found).astype(float)


@dataclass
class Ranking:
    """Feature weights of the strength, and the strength that leaves the share of good texts above it."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    threshold: float

    def scaled(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.mean) / self.spread, -8, 8)

    def strengths(self, features: np.ndarray) -> np.ndarray:
        return self.scaled(features) @ self.weights


#: A function of features and whether each text is preferred, whose results for several blocks of texts add up.
Measure = Callable[[np.ndarray, np.ndarray], np.ndarray]


def _by_strength(weights: np.ndarray) -> Measure:
    """Number of texts and sums of their features, for the other and the preferred texts, at each point."""

    def measure(features: np.ndarray, preferred: np.ndarray) -> np.ndarray:
        at = np.interp(features @ weights, _POINTS, np.arange(len(_POINTS)))
        low = np.minimum(at.astype(int), len(_POINTS) - 2)
        slots = np.concatenate([low, low + 1]) + np.tile(preferred * len(_POINTS), 2)
        near = np.concatenate([1 - (at - low), at - low])
        columns = [near, *(near * np.tile(column, 2) for column in features.T)]
        return np.stack([np.bincount(slots, column, 2 * len(_POINTS)) for column in columns], axis=1)

    return measure


def _products(weights: np.ndarray, pull: np.ndarray) -> Measure:
    """Sums of products of features, each text weighted by the `pull` of its side at its strength."""

    def measure(features: np.ndarray, preferred: np.ndarray) -> np.ndarray:
        strength = features @ weights
        own = np.where(preferred, np.interp(strength, _POINTS, pull[1]), np.interp(strength, _POINTS, pull[0]))
        return (features * own[:, None]).T @ features

    return measure


def _fit(total: Callable[[Measure, tuple[int, ...]], np.ndarray], size: int, ridge: float) -> np.ndarray:
    """Bradley-Terry weights by Newton's method; `total` adds up a measure, of the given shape, over all texts."""
    lost = 1 / (1 + np.exp(_POINTS[:, None] - _POINTS))  # a preferred text at the row's point, another at the column's
    curve = lost * (1 - lost)
    weights = np.zeros(size)
    for _ in range(25):
        other, good = total(_by_strength(weights), (2 * len(_POINTS), size + 1)).reshape(2, len(_POINTS), size + 1)
        pairs = other[:, 0].sum() * good[:, 0].sum()
        gradient = ridge * weights - ((lost @ other[:, 0]) @ good[:, 1:] - (good[:, 0] @ lost) @ other[:, 1:]) / pairs
        pull = np.stack([good[:, 0] @ curve, curve @ other[:, 0]]) / pairs
        across = good[:, 1:].T @ curve @ other[:, 1:] / pairs
        curvature = total(_products(weights, pull), (size, size)) - across - across.T + ridge * np.eye(size)
        change = np.linalg.solve(curvature, gradient)
        weights = weights - change
        if np.abs(change).max() < 1e-7:
            break
    return weights


def fit_preferences(good: np.ndarray, bad: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Bradley-Terry weights from rows of good and bad features, each good row preferred to each bad one."""
    features, preferred = np.vstack([bad, good]), np.arange(len(bad) + len(good)) >= len(bad)
    return _fit(lambda measure, _: measure(features, preferred), features.shape[1], ridge)


def learn_ranking(docs: DataFrame, labels: DataFrame, keys: list[str], text: str = "text", label: str = "quality", ridge: float = 1e-3) -> Ranking | None:
    """Learns from all labelled texts; None without both labels.

    Rows without text or label are not learned from.
    """
    known = labels.where(F.col(label).isNotNull()).select(*keys, (F.col(label) == 1).alias("preferred"))
    texts = docs.select(*keys, F.col(text).alias("text")).where("text IS NOT NULL")
    # Features are much smaller than texts, so they are what is joined and kept for the passes to come.
    examples = _with_features(texts, "text").join(known, keys).select("features", "preferred")
    examples = examples.coalesce(docs.sparkSession.sparkContext.defaultParallelism).persist()
    try:
        return _learn(examples, ridge)
    finally:
        examples.unpersist()


def _learn(examples: DataFrame, ridge: float) -> Ranking | None:
    def moments(features: np.ndarray, preferred: np.ndarray) -> np.ndarray:
        return np.stack([np.full(FEATURES, len(features)), np.full(FEATURES, preferred.sum()), features.sum(axis=0), (features**2).sum(axis=0)])

    (n, *_), (good, *_), sums, squares = _total(examples, moments, (4, FEATURES))
    if good in (0, n):
        return None
    mean = sums / n
    model = Ranking(mean, np.maximum(np.sqrt(np.maximum(squares / n - mean**2, 0)), 1e-3), np.zeros(FEATURES), 0.0)

    def total(measure: Measure, shape: tuple[int, ...]) -> np.ndarray:
        return _total(examples, lambda features, preferred: measure(model.scaled(features), preferred), shape)

    # Spark adds up in any order; rounding takes away what that changes.
    weights = _fit(total, FEATURES, ridge).round(8)
    model.weights = weights

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for features, _ in _examples(batches):
            yield pa.record_batch([pa.array(np.floor(model.strengths(features) * _STEPS).astype(np.int64))], names=["strength"])

    bad, n = int(n - good), int(n)
    found = kth_smallest(examples.mapInArrow(steps, "strength long"), [], "strength", {"below": (bad, n), "above": (bad + 1, n)}).first()
    model.threshold = (found["below"] + (found["above"] - found["below"]) * (1 - bad / n)) / _STEPS
    return model


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        yield batch.column("features").flatten().to_numpy().reshape(-1, FEATURES), batch.column("preferred").to_numpy(zero_copy_only=False)


def _total(examples: DataFrame, measure: Measure, shape: tuple[int, ...]) -> np.ndarray:
    """A measure summed over all examples."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for features, preferred in _examples(batches):
            sums += measure(features, preferred)
        at = np.flatnonzero(sums)
        yield pa.record_batch([pa.array(at, pa.int32()), pa.array(sums.ravel()[at])], names=["at", "value"])

    found = examples.mapInArrow(add, "at int, value double").groupBy("at").agg(F.sum("value").alias("value")).toArrow()
    sums = np.zeros(int(np.prod(shape)))
    sums[found.column("at").to_numpy()] = found.column("value").to_numpy()
    return sums.reshape(shape)


def _with_features(rows: DataFrame, text: str) -> DataFrame:
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = [name for name in batch.schema.names if name != text]
            for first, last, data, offsets in blocks(batch.column(text)):
                part = batch.slice(first, last - first)
                features = text_features(data, offsets)
                at = pa.array(np.arange(last - first + 1) * FEATURES, pa.int32())
                yield pa.record_batch([*(part.column(name) for name in names), pa.ListArray.from_arrays(at, pa.array(features.ravel()))], names=[*names, "features"])

    return rows.mapInArrow(describe, extended_schema(rows, [text], "features array<double>"))


def score_quality(docs: DataFrame, model: Ranking | None, keys: list[str], text: str = "text", cut: float = 0.7) -> DataFrame:
    """The `keys` of every row and `score` (0 to 1), which is `cut` at the model's threshold.

    NULL counts as an empty text. Equal texts have equal scores. Without a model every score is `cut`.
    """
    base = float(np.log(cut / (1 - cut)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = [name for name in batch.schema.names if name != "scored_text"]
            scores = [np.zeros(0)]
            for first, last, data, offsets in blocks(batch.column("scored_text")):
                strength = model.strengths(text_features(data, offsets)) - model.threshold if model else np.zeros(last - first)
                scores.append(1 / (1 + np.exp(-np.clip(strength + base, -30, 30))))
            yield pa.record_batch([*(batch.column(name) for name in names), pa.array(np.concatenate(scores))], names=[*names, "score"])

    rows = docs.select(*[F.col(k) for k in keys], F.col(text).alias("scored_text"))
    return rows.mapInArrow(score, extended_schema(rows, ["scored_text"], "score double"))
