"""Give each row the version of another table that was in force at the row's time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of(
    rows: DataFrame,
    versions: DataFrame,
    key: str,
    at: str,
    changed_at: str,
    order: Sequence[str],
    values: Sequence[str],
) -> DataFrame:
    """Adds to every row the ``values`` of the version in force at time ``at``, NULL without any.

    That is the version with the same ``key`` that is greatest in ``order`` among those changed at or
    before ``at``; rows without a key or time have none. Rows and versions are lined up by key and
    day, so however many rows a key has, no task holds more than one of its days. What was in force when a
    day began comes from one small row per key and day. There is no range join.
    """
    version = F.struct(*order, *[c for c in values if c not in order])
    left = rows.select(F.struct(*rows.columns).alias("_row"), F.col(key).alias("_key"), F.col(at).alias("_at"), F.lit(None).cast(versions.select(version.alias("v")).schema["v"].dataType).alias("_version"))
    right = versions.select(F.lit(None).cast(left.schema["_row"].dataType).alias("_row"), F.col(key).alias("_key"), F.col(changed_at).alias("_at"), version.alias("_version"))
    lined_up = left.unionByName(right.where("_key IS NOT NULL AND _at IS NOT NULL")).withColumn("_day", F.to_date("_at"))

    days = lined_up.groupBy("_key", "_day").agg(F.max("_version").alias("_last"))
    earlier = Window.partitionBy("_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.withColumn("_before", F.max("_last").over(earlier)).where("_before IS NOT NULL").select("_key", "_day", "_before")

    # The default frame of an ordered window includes all rows of the same time.
    today = Window.partitionBy("_key", "_day").orderBy("_at")
    matched = lined_up.withColumn("_today", F.max("_version").over(today)).where("_row IS NOT NULL").join(carried, ["_key", "_day"], "left")
    found = F.greatest("_today", "_before")
    return matched.select("_row.*", found.alias("_found")).select(*rows.columns, *[F.col(f"_found.{c}").alias(c) for c in values])
