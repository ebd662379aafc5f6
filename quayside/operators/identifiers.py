"""Give new keys ids of their own, without numbering all of them in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Keys are numbered within so many parts, each of which needs one row of counts.
PARTS = 4096


def assign_ids(keys: DataFrame, columns: Sequence[str], id_column: str, after: int) -> DataFrame:
    """Each distinct key of ``columns`` with its own id, counting on from ``after``.

    Keys are dealt into parts by hash and numbered in order within their part; a part starts where
    the ones before it end. The ids depend on the set of keys alone, so a repeated task or
    run gives the same ones.
    """
    columns = list(columns)
    dealt = keys.select(*columns).distinct().withColumn("_part", F.pmod(F.xxhash64(*columns), F.lit(PARTS)).cast("int"))
    counts = dealt.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # This window runs over one row per part, never over keys.
    before = F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = counts.select("_part", before.alias("_before"))
    place = F.row_number().over(Window.partitionBy("_part").orderBy(*columns))
    return dealt.withColumn("_place", place).join(F.broadcast(starts), "_part").select(*columns, (F.lit(after) + F.col("_before") + F.col("_place")).cast("bigint").alias(id_column))
