"""Groups of nodes that are connected by links, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.session import work_dir


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The least node reachable from every linked node, as (node, component).

    Each round moves every node's links to its least neighbour, first those to greater nodes, then
    those to smaller ones, until every node is linked to the least node of its group alone.
    Chains halve in length with each round, so their number grows with the logarithm of the
    longest chain. Every round is written to the working folder, so that no plan grows and lost executors
    cost one round at most. No group of nodes is ever gathered in one task: the least neighbour is
    an aggregate that is combined before the shuffle, and it returns to the links by a join.
    """
    spark = links.sparkSession
    folder = work_dir(spark, "components")

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    ends = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    edges = written(ends.where("high > low").distinct(), "0")
    number, known = 0, _summary(edges)
    while True:
        number += 1
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least")).withColumn("least", F.least("least", "node"))
        # Greater neighbours of each node get its least neighbour (or itself) as theirs.
        moved = edges.join(least, F.col("low") == F.col("node")).select("high", F.col("least").alias("low")).distinct()
        smallest = moved.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
        # So do the smaller neighbours of each node, and the node itself.
        joined = moved.join(smallest, F.col("high") == F.col("node"))
        lower = joined.where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        following = written(lower.unionByName(smallest.select(F.col("node").alias("high"), F.col("least").alias("low"))).distinct(), str(number))
        edges, before, known = following, known, _summary(following)
        if known == before:
            break
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())


def _summary(edges: DataFrame) -> tuple:
    """The number of distinct links and two sums of their hashes; equal sets have equal ones."""
    hashes = [F.sum(F.xxhash64("high", "low", F.lit(seed)).cast("decimal(38,0)")) for seed in (1, 2)]
    return tuple(edges.agg(F.count(F.lit(1)), *hashes).first())
