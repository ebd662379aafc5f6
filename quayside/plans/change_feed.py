"""Tell downstream systems what changed in a warehouse table since they were last told."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.latest import latest_per_key
from quayside.plans import loads as L
from quayside.plans.jobs import PARTNER, RUN_1, RUN_2, feed, open_warehouse, table
from quayside.plans.source_changes import load_core_order_changes
from quayside.session import spread
from quayside.sources.warehouse import Warehouse
from quayside.specs import ORDERS_MAPPING, WAREHOUSE_TABLES


def publish_changes(wh: Warehouse, table_name: str) -> DataFrame:
    """Write and return one row per key that differs from what was published before.

    ``op`` is I, U or D; ``changed`` names the columns that an update alters, and a deletion has no
    values. The first publication holds every row as an insert. What receivers hold is the latest
    published row of each key, so no copy of the table is kept, and a key that changed several times in
    between is told once. A publication counts only once it is logged; one that stopped before is made anew.
    """
    spec = WAREHOUSE_TABLES[table_name]
    key = ["source_id", *[c for c in spec.key if c != "source_id"]]
    values = [c for c in spec.columns if c not in (*key, *spec.partition_by, "load_id")]
    types = {f.name: f.dataType.simpleString() for f in spec.schema.fields}
    schema = ", ".join(["op string", *[f"{c} {types[c]}" for c in key], "changed array<string>", *[f"{c} {types[c]}" for c in values]])
    last, since = wh.next_load_id() - 1, wh.published_until(table_name)
    if last == since:
        return wh.spark.createDataFrame([], schema)

    told = wh.published(table_name, schema).where(F.col("load_id") <= F.lit(since or 0)).select(*key, "load_id", "op", *values)
    old = latest_per_key(told, key, ["load_id"]).where("op <> 'D'").select(*key, F.struct(*values).alias("old"))
    both = old.join(wh.read_table(table_name).select(*key, F.struct(*values).alias("new")), key, "full")
    differing = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in values]))
    updated = F.col("old").isNotNull() & F.col("new").isNotNull()
    found = both.withColumn("changed", F.when(updated, differing).otherwise(F.array().cast("array<string>")))
    op = F.when(F.col("old").isNull(), "I").when(F.col("new").isNull(), "D").when(F.size("changed") > 0, "U")
    changes = found.withColumn("op", op).where("op IS NOT NULL").select("op", *key, "changed", *[F.col(f"new.{c}").alias(c) for c in values])
    wh.publish_until(table_name, changes, last)
    return wh.published(table_name, schema).where(F.col("load_id") == last).drop("load_id")


def publish_order_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the second partner load and the core change log altered in wh_orders after the first load."""
    wh = open_warehouse(spark, tables_dir, "order-change-feed")
    deliveries = feed(spark, tables_dir, ORDERS_MAPPING)
    L.incremental_load(wh, deliveries, ORDERS_MAPPING, PARTNER, run_time=RUN_1)
    publish_changes(wh, "orders")
    L.incremental_load(wh, deliveries, ORDERS_MAPPING, PARTNER, run_time=RUN_2)
    load_core_order_changes(wh, spread(table(spark, tables_dir, "core_order_changes")))
    return publish_changes(wh, "orders")
