"""Language identification of documents that may mix several languages.

Every language is a distribution over hashed letter trigrams, counted over labelled
documents. The trigrams of a document are explained as a mixture of these distributions:
expectation-maximisation estimates the share of each language, then languages are dropped
one by one while the likelihood lost is smaller than the penalty of a further language. The
prediction is the remaining language with the largest share.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.words import LOWER, blocks, extended_schema

BUCKETS = 2048
UNDETERMINED = "und"

#: Letters keep their (lower-case) byte, everything else becomes a space.
_LETTER = LOWER.copy()
_LETTER[:128][~np.isin(np.arange(128), [*range(65, 91), *range(97, 123)])] = 32


@dataclass(frozen=True)
class LanguageModel:
    """Languages and, for each, the probability of every trigram bucket."""

    languages: list[str]
    probabilities: np.ndarray


def trigram_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per row, how often each bucket of letter trigrams occurs (spaces mark word borders)."""
    rows = len(offsets) - 1
    letters = _LETTER[data]
    if len(data) > 1:  # À-Þ become à-þ, as A-Z have become a-z
        capital = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
        letters[1:][capital] |= 0x20
    if len(data) < 3:
        return np.zeros((rows, BUCKETS), np.float32)
    wide = letters.astype(np.uint32)
    code = (wide[:-2] * np.uint32(0x01000193) + wide[1:-1]) * np.uint32(0x01000193) + wide[2:]
    bucket = (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - 11)
    row = np.repeat(np.arange(rows), np.diff(offsets))
    used = (letters[1:-1] != 32) & (row[:-2] == row[2:])
    flat = np.bincount(row[:-2][used] * BUCKETS + bucket[used], minlength=rows * BUCKETS)
    return flat.reshape(rows, BUCKETS).astype(np.float32)


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Counts the trigrams of every labelled document, by language.

    Rows without a language or text teach nothing. The model holds every language, at 8 kB
    each, so its size depends on the number of languages, not of documents.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("lang").to_pylist()
            kinds = sorted(set(names))
            index = {name: i for i, name in enumerate(kinds)}
            which = np.array([index[name] for name in names], np.int64)
            total = np.zeros((len(kinds), BUCKETS))
            for first, last, data, offsets in blocks(batch.column("text")):
                np.add.at(total, which[first:last], trigram_counts(data, offsets))
            kind, bucket = np.nonzero(total)
            yield pa.record_batch(
                {"lang": pa.array([kinds[k] for k in kind], pa.string()), "bucket": pa.array(bucket, pa.int32()), "n": total[kind, bucket].astype(np.int64)}
            )

    rows = labelled.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text")).where("lang IS NOT NULL AND text IS NOT NULL")
    counts = rows.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    found = counts.toArrow()
    languages, which = np.unique(np.array(found["lang"].to_pylist(), object).astype(str), return_inverse=True)
    probabilities = np.full((len(languages), BUCKETS), 0.5)
    probabilities[which, found["bucket"].to_numpy()] += found["n"].to_numpy()
    probabilities /= probabilities.sum(axis=1, keepdims=True)
    return LanguageModel(languages.tolist(), probabilities.astype(np.float32))


def _refine(counts: np.ndarray, share: np.ndarray, model: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation from the given shares; returns shares and log-likelihoods."""
    total = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    for _ in range(rounds):
        share = share * ((counts / (share @ model + 1e-20)) @ model.T) / total
        share /= np.maximum(share.sum(axis=1, keepdims=True), 1e-20)
    return share, (counts * np.log(share @ model + 1e-20)).sum(axis=1)


def mixture(counts: np.ndarray, model: np.ndarray, penalty: float = 8.0, at_once: int = 200) -> np.ndarray:
    """Per row, the shares of the languages that it is made of; each costs `penalty` nats.

    More than `at_once` languages are first tried in blocks of so many; those that remain of
    every block then compete with each other.
    """
    if len(model) > at_once:
        share = np.concatenate([mixture(counts, model[i : i + at_once], penalty, at_once) for i in range(0, len(model), at_once)], axis=1)
        share /= np.maximum(share.sum(axis=1, keepdims=True), 1e-20)
    else:
        share = np.full((len(counts), len(model)), 1 / len(model), np.float32)
    share, likelihood = _refine(counts, share, model, 12)
    open_rows = np.arange(len(counts))
    for _ in range(len(model) - 1):
        open_rows = open_rows[(share[open_rows] > 0).sum(axis=1) > 1]
        if not len(open_rows):
            break
        fewer = share[open_rows].copy()
        least = np.where(fewer > 0, fewer, np.inf).argmin(axis=1)
        fewer[np.arange(len(fewer)), least] = 0
        fewer /= np.maximum(fewer.sum(axis=1, keepdims=True), 1e-20)
        fewer, now = _refine(counts[open_rows], fewer, model, 3)
        better = now + penalty > likelihood[open_rows]
        open_rows = open_rows[better]
        share[open_rows], likelihood[open_rows] = fewer[better], now[better]
    return share


def _identifier(model: LanguageModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = np.array([*model.languages, UNDETERMINED], object)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, score = np.full(len(batch), len(names) - 1), np.zeros(len(batch))
            letters = batch.column("has_letter").to_numpy(zero_copy_only=False).astype(bool)
            for first, last, data, offsets in blocks(batch.column("identified_text")) if model.languages else ():
                share = mixture(trigram_counts(data, offsets), model.probabilities)
                best[first:last], score[first:last] = share.argmax(axis=1), share.max(axis=1)
            best[~letters], score[~letters] = len(names) - 1, 0
            kept = [batch.column(i) for i, name in enumerate(batch.schema.names) if name not in ("identified_text", "has_letter")]
            fields = [name for name in batch.schema.names if name not in ("identified_text", "has_letter")]
            yield pa.record_batch([*kept, pa.array(names[best], pa.string()), pa.array(np.clip(score, 0, 1))], names=[*fields, "lang_pred", "score"])

    return identify


def identify_languages(docs: DataFrame, model: LanguageModel, keys: list[str], text: str = "text") -> DataFrame:
    """The `keys` columns of every row with `lang_pred` and `score`, the share of that language.

    `lang_pred` is `und`, with score 0, for a text that is NULL or has no letter, and for every
    text when the model knows no language. A text whose letters form no trigram gets the first
    language by name, with score 0. Repeated rows are predicted one by one.
    """
    rows = docs.select(*[F.col(k) for k in keys], F.col(text).alias("identified_text"), F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))
    return rows.mapInArrow(_identifier(model), extended_schema(rows, ["identified_text", "has_letter"], "lang_pred string, score double"))
