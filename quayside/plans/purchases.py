"""Partner orders with what was known of client and item when the order was placed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.as_of import as_of
from quayside.operators.latest import latest_per_key
from quayside.operators.mapping import annotate, valid_rows
from quayside.plans.jobs import feed
from quayside.plans.reports import versions
from quayside.specs import CUSTOMERS_MAPPING, ORDERS_MAPPING, PRODUCTS_MAPPING


def purchase_attributes(order_feed: DataFrame, client_feed: DataFrame, item_feed: DataFrame) -> DataFrame:
    """The latest row of each order, with city, category and list price as they stood at its first change.

    Changes of clients and items after that moment never alter a row.
    """
    rows = valid_rows(annotate(order_feed, ORDERS_MAPPING))
    latest = latest_per_key(rows, ORDERS_MAPPING.key, (*ORDERS_MAPPING.version, *ORDERS_MAPPING.tie_break))
    placed = rows.groupBy("order_id").agg(F.min("changed_at").alias("placed_at"))
    orders = latest.select("order_id", "customer_id", "product_id", "total").join(placed, "order_id")
    for mapping, values in ((CUSTOMERS_MAPPING, ("full_name", "city")), (PRODUCTS_MAPPING, ("category", "price"))):
        states = versions(client_feed if mapping is CUSTOMERS_MAPPING else item_feed, mapping)
        orders = as_of(orders, states, mapping.key[0], "placed_at", "changed_at", (*mapping.version, *mapping.tie_break), values)
    return orders.select(
        "order_id", "placed_at", "customer_id", "full_name", "city", "product_id", "category", F.col("price").alias("list_price"), "total",
        (F.col("total") - F.col("price")).cast("decimal(19,2)").alias("price_gap"),
    )


def orders_with_attributes_at_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every partner order with its client's city and its item's category and list price at purchase."""
    return purchase_attributes(*(feed(spark, tables_dir, m) for m in (ORDERS_MAPPING, CUSTOMERS_MAPPING, PRODUCTS_MAPPING)))
