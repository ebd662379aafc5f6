"""Exact order statistics per group without gathering a group in one task.

``kth_smallest`` returns, per group, the k-th smallest value of an integral column for
ranks computed from the group size n (for example the lower median ``ceil(n/2)``).
A sort or a window over the raw rows would put a whole group in one task; here the
work is a histogram refinement:

1. count rows per (group, coarse bucket), where a bucket spans 2^16 consecutive values;
   a running sum over the buckets of a group (bounded by value range / 2^16) locates the
   bucket holding each wanted rank;
2. count rows per exact value only inside those buckets, and a running sum over the
   at most 2^16 distinct values of one bucket picks the value.

Both counts are partial aggregates combined map-side, so a hot group costs no more than
a cold one in any single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 16


def ceil_fraction(n: Column, num: int, den: int) -> Column:
    """ceil(num/den * n) in exact integer arithmetic."""
    top = n.cast("bigint") * num + (den - 1)
    return ((top - F.pmod(top, F.lit(den))) / den).cast("bigint")


def kth_smallest(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    ranks: dict[str, tuple[int, int]],
) -> DataFrame:
    """Per group: ``n`` and, for each name in ``ranks``, the ceil(num/den * n)-th smallest value.

    NULL values are ignored. ``ranks`` maps an output column name to a fraction (num, den).
    """
    groups = list(groups)
    rows = df.where(F.col(value).isNotNull()).select(*groups, F.col(value).cast("bigint").alias("_v"))
    rows = rows.withColumn("_b", F.shiftright(F.col("_v"), BUCKET_BITS))

    hist = rows.groupBy(*groups, "_b").agg(F.count(F.lit(1)).alias("_c"))
    by_bucket = Window.partitionBy(*groups).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.withColumn("_cum", F.sum("_c").over(by_bucket)).withColumn(
        "_n", F.sum("_c").over(Window.partitionBy(*groups))
    )
    wanted = F.array(
        *[F.struct(F.lit(name).alias("name"), ceil_fraction(F.col("_n"), num, den).alias("k")) for name, (num, den) in ranks.items()]
    )
    targets = (
        hist.select(*groups, "_b", "_c", "_cum", "_n", F.explode(wanted).alias("_r"))
        .where((F.col("_cum") - F.col("_c") < F.col("_r.k")) & (F.col("_r.k") <= F.col("_cum")))
        .select(*groups, "_b", "_n", F.col("_r.name").alias("_name"), (F.col("_r.k") - (F.col("_cum") - F.col("_c"))).alias("_k"))
    )

    buckets = targets.select(*groups, "_b").distinct()
    exact = rows.join(buckets, [*groups, "_b"], "left_semi").groupBy(*groups, "_b", "_v").agg(F.count(F.lit(1)).alias("_c"))
    by_value = Window.partitionBy(*groups, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    exact = exact.withColumn("_cum", F.sum("_c").over(by_value))
    picked = (
        exact.join(targets, [*groups, "_b"])
        .where((F.col("_cum") - F.col("_c") < F.col("_k")) & (F.col("_k") <= F.col("_cum")))
        .groupBy(*groups, "_n")
        .pivot("_name", list(ranks))
        .agg(F.first("_v"))
    )
    return picked.withColumnRenamed("_n", "n")
