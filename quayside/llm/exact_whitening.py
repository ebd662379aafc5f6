"""Whitening of embeddings from an exact covariance, counted bit by bit.

Entries become integers, and each distinct vector counts once. For every dimension the bits
of equal weight are packed across rows into machine words, so the sum of the products of
two dimensions is a weighted count of the bits that their words have in common: no rounding,
whatever the order of rows and partitions. The sums of all partitions are added up by Spark, centred
as integers, and only then turned into floating point for the eigenvectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.words import extended_schema

#: Sums travel as two decimals, as a product of two entries may need more digits than one holds.
_LOW_BITS = 90
#: Rows whose bits are packed at a time.
_BLOCK_ROWS = 1 << 14
#: Directions with less than this share of the greatest variance are rounding noise, not components.
_NOISE = 1e-13


def integer_entries(vector: str, scale: int) -> Column:
    """floor(scale * entry) of every entry, or NULL if the vector or an entry has no such value."""
    scaled = F.transform(vector, lambda c: F.floor(c.cast("double") * F.lit(float(scale))))
    fits = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double") * F.lit(float(scale))) < F.lit(2.0**63), F.lit(False)))
    return F.when(F.coalesce(fits, F.lit(False)), scaled)


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Bits of an array of rows and dimensions, as (bit, dimension, word): row r is bit r of the words."""
    bits = max(1, int(values.max(initial=0)).bit_length())
    padded = np.zeros((-(-len(values) // 64) * 64, values.shape[1]), np.uint64)
    padded[: len(values)] = values
    planes = [np.packbits((padded >> np.uint64(b) & np.uint64(1)).astype(np.uint8).T, axis=1) for b in range(bits)]
    return np.ascontiguousarray(planes).view(np.uint64)


def scatter(values: np.ndarray) -> tuple[list[int], list[list[int]]]:
    """Exact sums of each dimension and of the product of each two, for rows of long entries."""
    least = values.min(axis=0)
    planes = bit_planes(values.astype(np.uint64) - least.astype(np.uint64))  # the difference is right modulo 2**64
    bits, size = planes.shape[:2]
    sums = np.zeros(size, object)
    products = np.zeros((size, size), object)
    for i in range(bits):
        sums += np.bitwise_count(planes[i]).sum(axis=1, dtype=np.int64).astype(object) << i
        for j in range(i, bits):
            common = np.stack([np.bitwise_count(row & planes[j]).sum(axis=1, dtype=np.int64) for row in planes[i]]).astype(object) << (i + j)
            products += common if i == j else common + common.T
    shift, rows = least.astype(object), len(values)
    products += np.outer(shift, sums) + np.outer(sums, shift) + rows * np.outer(shift, shift)
    return list(sums + rows * shift), products.tolist()


@dataclass
class Whitening:
    """Count and sums of the distinct vectors, their components and the variance along each."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float

    @property
    def size(self) -> int:
        return len(self.sums)


def fit_whitening(rows: DataFrame, entries: str = "entries", components: int = 4) -> Whitening | None:
    """Components of the distinct integer vectors of a column; None without any vector.

    If vectors have different lengths, the length with the most distinct vectors counts
    (ties: the greatest). Only the sums of each pair of dimensions reach the driver.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            column = batch.column(0)
            lengths = np.diff(column.offsets.to_numpy())
            values = column.flatten().to_numpy()
            at = np.concatenate([[0], np.cumsum(lengths)])
            for size in np.unique(lengths):
                chosen = np.flatnonzero(lengths == size)
                for first in range(0, len(chosen), _BLOCK_ROWS):
                    part = chosen[first : first + _BLOCK_ROWS]
                    each, both = scatter(values[at[part][:, None] + np.arange(size)])
                    upper = [value for i, row in enumerate(both) for value in row[i:]]
                    total[size] = total.get(size, 0) + np.array([len(part), *each, *upper], object)
        for size, values in total.items():
            low = [int(v) % (1 << _LOW_BITS) for v in values]
            high = [int(v) >> _LOW_BITS for v in values]
            count = len(values)
            yield pa.record_batch(
                {
                    "size": pa.array([size] * count, pa.int32()),
                    "at": pa.array(range(count), pa.int32()),
                    "low": pa.array(low, pa.decimal128(38, 0)),
                    "high": pa.array(high, pa.decimal128(38, 0)),
                }
            )

    distinct = rows.where(F.size(entries) > 0).select(entries).distinct()
    added = distinct.mapInArrow(sums, "size int, at int, low decimal(38,0), high decimal(38,0)").groupBy("size", "at").agg(F.sum("low").alias("low"), F.sum("high").alias("high"))
    found: dict[int, dict[int, int]] = {}
    for row in added.collect():
        found.setdefault(row["size"], {})[row["at"]] = int(row["low"]) + (int(row["high"]) << _LOW_BITS)
    if not found:
        return None
    size = max(found, key=lambda s: (found[s][0], s))
    values = found[size]
    return _components(values[0], [values[1 + i] for i in range(size)], [values[1 + size + i] for i in range(size * (size + 1) // 2)], components)


def _components(n: int, sums: list[int], upper: list[int], limit: int) -> Whitening:
    """Eigenvectors of the covariance of n rows, from exact sums and sums of products."""
    size = len(sums)
    centred = np.zeros((size, size), object)
    for (i, j), product in zip(((i, j) for i in range(size) for j in range(i, size)), upper, strict=True):
        centred[i, j] = centred[j, i] = n * product - sums[i] * sums[j]
    # Integer division by n*n rounds once, correctly.
    covariance = np.array([[value / (n * n) for value in row] for row in centred.tolist()], float)
    values, vectors = np.linalg.eigh(covariance)
    order = np.argsort(-values, kind="stable")[:limit]
    order = order[values[order] > _NOISE * max(values.max(), 0.0)]
    variances, chosen = values[order], vectors[:, order].T
    whitened = chosen / np.sqrt(variances)[:, None]
    error = np.abs(whitened @ covariance @ whitened.T - np.eye(len(order))).max(initial=0.0)
    trace = sum(int(centred[i, i]) for i in range(size)) / (n * n)
    return Whitening(n, np.array(sums, object), chosen, variances, variances / trace if trace else variances, float(error))


def whiten(rows: DataFrame, fitted: Whitening, entries: str = "entries") -> DataFrame:
    """Every row's other columns with its `deviation` from the mean and its `whitened` coordinates.

    `deviation` is the sum of (n * entry - sum)**2 over the dimensions, exact, or NULL beyond
    the range of a long. Rows whose vector is NULL or of another length than the fitted ones are
    left out. `whitened` has one coordinate for each component, none if all vectors are equal.
    """
    size, n, sums = fitted.size, fitted.n, fitted.sums
    projection = (fitted.components / np.sqrt(fitted.variances)[:, None]).T

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(entries).flatten().to_numpy().reshape(-1, size)
            greatest = max(abs(int(values.max(initial=0))), abs(int(values.min(initial=0))))
            bound = n * greatest + max(map(abs, sums))
            exact = values if size * bound**2 < 1 << 63 else values.astype(object)
            centred = exact * n - sums.astype(exact.dtype)
            deviation = [int(d) if d < 1 << 63 else None for d in (centred * centred).sum(axis=1)]
            whitened = centred.astype(float) / n @ projection
            first = pa.array(np.arange(len(values) + 1) * projection.shape[1], pa.int32())
            names = [name for name in batch.schema.names if name != entries]
            columns = [pa.array(deviation, pa.int64()), pa.ListArray.from_arrays(first, pa.array(whitened.ravel()))]
            yield pa.record_batch([*(batch.column(name) for name in names), *columns], names=[*names, "deviation", "whitened"])

    usable = rows.where(F.size(entries) == size)
    return usable.mapInArrow(project, extended_schema(usable, [entries], "deviation long, whitened array<double>"))
