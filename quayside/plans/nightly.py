"""The nightly job: bring every source into one warehouse and report what its tables hold and lack."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.plans import loads as L
from quayside.plans.bazaar import BAZAAR, load_bazaar
from quayside.plans.corrections import reprocess_quarantine
from quayside.plans.jobs import PARTNER, feed, open_warehouse, table
from quayside.plans.payments import ALL_SOURCES, append_months
from quayside.plans.source_changes import CORE, apply_customer_lists, load_core_order_changes
from quayside.session import spread
from quayside.sources.warehouse import Warehouse
from quayside.specs import CUSTOMERS_MAPPING, ORDERS_MAPPING, PRODUCTS_MAPPING

Load = Callable[[Warehouse], object]


def run_all(wh: Warehouse, loads: Mapping[tuple[str, str], Load]) -> list[tuple[str, str]]:
    """Run each load, named by source and table; one that fails is logged and does not stop the others.

    Returns the names of those that failed.
    """
    failed = []
    for (source_id, table_name), load in loads.items():
        try:
            load(wh)
        except Exception as error:
            wh.record_refusal(source_id, table_name, None, f"{type(error).__name__}: {error}"[:1000])
            failed.append((source_id, table_name))
    return failed


def warehouse_report(wh: Warehouse) -> DataFrame:
    """Rows, latest change and dangling references of every table and source."""
    orders, customers, products, payments = (wh.read_table(t, may_lack=True) for t in ("orders", "customers", "products", "payments"))

    def known(frame: DataFrame, key: str, flag: str) -> DataFrame:
        return frame.select("source_id", key, F.lit(True).alias(flag))

    def counted(frame: DataFrame, name: str, at: str, orphan=None) -> DataFrame:
        orphans = F.lit(0) if orphan is None else F.count(F.when(orphan, 1))
        return frame.groupBy("source_id").agg(F.count(F.lit(1)).alias("row_count"), F.max(at).alias("latest"), orphans.cast("bigint").alias("orphans")).select(
            F.lit(name).alias("table_name"), "source_id", "row_count", "latest", "orphans"
        )

    linked = orders.join(known(customers, "customer_id", "buyer"), ["source_id", "customer_id"], "left").join(known(products, "product_id", "item"), ["source_id", "product_id"], "left")
    paid = payments.join(known(orders, "order_id", "ordered"), ["source_id", "order_id"], "left")
    return (
        counted(linked, "orders", "changed_at", F.col("buyer").isNull() | F.col("item").isNull())
        .unionByName(counted(customers, "customers", "changed_at"))
        .unionByName(counted(products, "products", "changed_at"))
        .unionByName(counted(paid, "payments", "received_at", F.col("ordered").isNull()))
    )


def refresh_whole_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All sources, each with its own layout and load mode, in one warehouse; one row per table and source."""

    def read(name: str) -> DataFrame:
        return table(spark, tables_dir, name)

    loads: dict[tuple[str, str], Load] = {
        (PARTNER, m.table_name): lambda wh, m=m: L.add_source(wh, feed(spark, tables_dir, m), m, PARTNER) for m in (CUSTOMERS_MAPPING, PRODUCTS_MAPPING, ORDERS_MAPPING)
    } | {
        (PARTNER, "order corrections"): lambda wh: reprocess_quarantine(wh, read("order_fixes")),
        (CORE, "orders"): lambda wh: load_core_order_changes(wh, spread(read("core_order_changes"))),
        (CORE, "customers"): lambda wh: apply_customer_lists(wh, read("core_customer_snapshots")),
        (BAZAAR, "orders"): lambda wh: load_bazaar(wh, spread(read("bazaar_sales"))),
        (ALL_SOURCES, "payments"): lambda wh: append_months(wh, spread(read("payments"))),
    }
    wh = open_warehouse(spark, tables_dir, "nightly", ("customers", "products", "orders"))
    run_all(wh, loads)
    return warehouse_report(wh)
