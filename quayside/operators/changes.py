"""Incremental-load operators: extract, classify, upsert, append and union.

All of them are declarative DataFrame plans. Joins are equi-joins on the table key, so
Catalyst picks the strategy: a staged increment small enough by its file statistics is
broadcast, anything larger is shuffled on the key, and AQE splits skewed partitions.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.operators.latest import order_struct

CHANGE_TYPE = "change_type"
WRITES = ("insert", "update")
REMOVES = ("update", "delete")


def ts_literal(value: _dt.datetime | str) -> Column:
    """A TIMESTAMP_NTZ literal (``lit(datetime)`` would give a zoned timestamp)."""
    if isinstance(value, _dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")


def extract_increment(
    df: DataFrame,
    column: str,
    watermark: _dt.datetime | str | None = None,
    lookback: _dt.timedelta = _dt.timedelta(0),
    upper: _dt.datetime | str | None = None,
) -> DataFrame:
    """Rows with ``watermark - lookback <= column <= upper``, plus rows whose column is NULL.

    An absent bound is open. The comparison is on the bare source column against literals,
    so the filter reaches the Parquet scan; NULL change times pass so that validation
    reports them.
    """
    cond = F.lit(True)
    if watermark is not None:
        lower = ts_literal(_as_datetime(watermark) - lookback)
        cond = cond & (F.col(column) >= lower)
    if upper is not None:
        cond = cond & (F.col(column) <= ts_literal(upper))
    return df.where(F.col(column).isNull() | cond)


def _as_datetime(value: _dt.datetime | str) -> _dt.datetime:
    return value if isinstance(value, _dt.datetime) else _dt.datetime.fromisoformat(str(value))


def classify_changes(
    batch: DataFrame,
    target: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Label each row of a one-row-per-key batch against the current rows of the same keys.

    ``insert``: no target row; ``update``: batch greater in ``order``; ``unchanged``: equal;
    ``stale``: lower. Target ``order`` columns come back as ``target_<col>`` and the
    ``carry`` columns (for example the target's partition) as ``target_<col>`` too.
    """
    key, order = list(key), list(order)
    wanted = list(dict.fromkeys([*order, *carry]))
    current = target.select(*key, *[F.col(c).alias(f"target_{c}") for c in wanted])
    joined = batch.join(current, key, "left")
    new_v = order_struct(order)
    old_v = F.struct(*[F.col(f"target_{c}").alias(c) for c in order])
    label = (
        F.when(F.col(f"target_{order[0]}").isNull(), F.lit("insert"))
        .when(new_v > old_v, F.lit("update"))
        .when(new_v == old_v, F.lit("unchanged"))
        .otherwise(F.lit("stale"))
    )
    return joined.withColumn(CHANGE_TYPE, label)


def classify_log(
    batch: DataFrame,
    target: DataFrame,
    deleted: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Label each row of a one-row-per-key change log that may delete keys.

    ``order`` starts with the version and holds the boolean column ``deleted``, so that a deletion
    wins over a write of the same version. ``target`` has the stored rows and ``deleted`` the
    deletions remembered from earlier runs, in the same columns. The greatest of all three decides:
    ``insert`` or ``update`` if it is the batch's write, ``delete`` if it is a deletion and a
    row is stored, ``absent`` if it is one and none is, ``unchanged`` if the batch repeats the stored
    row and ``stale`` if it is older. A deletion whose run stopped before its row was removed is thus
    carried out by the next run that sees the key.
    """
    key, order = list(key), list(order)
    wanted = list(dict.fromkeys([*order, *carry]))
    current = target.select(*key, *[F.col(c).alias(f"target_{c}") for c in wanted], F.struct(*order).alias("_stored"))
    gone = deleted.groupBy(*key).agg(F.max(F.struct(*order)).alias("_gone"))
    joined = batch.withColumn("_new", F.struct(*order)).join(current, key, "left").join(gone, key, "left")
    greatest = F.greatest("_new", "_stored", "_gone")
    label = (
        F.when(greatest["deleted"], F.when(F.col("_stored").isNull(), "absent").otherwise("delete"))
        .when(F.col("_stored").isNull(), "insert")
        .when(F.col("_new") > F.col("_stored"), "update")
        .when(F.col("_new") == F.col("_stored"), "unchanged")
        .otherwise("stale")
    )
    return joined.withColumn(CHANGE_TYPE, label).drop("_new", "_stored", "_gone")


def upsert(target: DataFrame, classified: DataFrame, key: Sequence[str]) -> DataFrame:
    """Target rows whose key is not inserted or updated, plus the inserted and updated rows."""
    changes = classified.where(F.col(CHANGE_TYPE).isin(*WRITES)).select(*target.columns)
    kept = target.join(changes.select(*key), list(key), "left_anti")
    return kept.unionByName(changes)


def append_new(target: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """For immutable rows: the target plus the batch rows whose key the target lacks."""
    unseen = batch.join(target.select(*key), list(key), "left_anti")
    return target.unionByName(unseen.select(*target.columns))


def union_sources(schema: StructType, *frames: DataFrame) -> DataFrame:
    """All rows of all frames matched by column name; absent columns become typed NULLs."""
    combined = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return combined.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
