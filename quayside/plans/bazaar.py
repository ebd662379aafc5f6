"""Add a source that sends one wide row per change of a sale, without numbers for buyers or products.

Customers and products are derived from the sales. A buyer is an email, a product a title within a
category; both keep the id they were first given, which is looked up in the stored tables by
these very columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.parsing import strip
from quayside.operators.changes import classify_changes
from quayside.operators.identifiers import assign_ids
from quayside.operators.mapping import REASONS
from quayside.plans import loads as L
from quayside.plans.jobs import open_warehouse, table
from quayside.session import spread
from quayside.sources.warehouse import Warehouse
from quayside.specs import BAZAAR_SALES_SCHEMA, WAREHOUSE_TABLES

BAZAAR = "bazaar"
REQUIRED_TEXT = ("buyer_email", "buyer_name", "product", "category", "state")
REQUIRED = ("sale_no", "price", "quantity", "sold_on", "changed_at", "rev")
# The greatest of these decides between rows of the same sale, buyer or product.
ORDER = ("changed_at", "rev", *[c for c in BAZAAR_SALES_SCHEMA.fieldNames() if c not in ("changed_at", "rev")])


def _reasons() -> Column:
    blank = [F.when(F.coalesce(F.length(strip(F.col(c))) == 0, F.lit(True)), F.lit(f"{c}:missing")) for c in REQUIRED_TEXT]
    return F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(f"{c}:missing")) for c in REQUIRED], *blank))


def _latest(sales: DataFrame, *key: str) -> DataFrame:
    """The latest sale row of every key."""
    return sales.groupBy(*key).agg(F.max(F.struct(*ORDER)).alias("row")).select(*key, *[F.col(f"row.{c}").alias(c) for c in ORDER if c not in key])


def with_lasting_ids(wh: Warehouse, rows: DataFrame, table_name: str, key: Sequence[str], id_column: str) -> DataFrame:
    """Adds each row's stored id, found by its natural key, or a new one above all stored ids."""
    stored = wh.read_table(table_name).where(F.col("source_id") == BAZAAR)
    known = stored.groupBy(*key).agg(F.min(id_column).alias(id_column))
    last = stored.agg(F.max(id_column)).first()[0] or 0
    new = assign_ids(rows.join(known, list(key), "left_anti"), key, id_column, last)
    return rows.join(known.unionByName(new), list(key))


def _store(wh: Warehouse, table_name: str, rows: DataFrame, staged: DataFrame, counts: tuple) -> L.LoadResult:
    """Upsert one row per key; log the run and quarantine the feed's rejects under its id."""
    spec = WAREHOUSE_TABLES[table_name]
    load_id, watermark, _ = wh.log_state(BAZAAR, table_name)
    wh.quarantine(f"{BAZAAR}_{table_name}", load_id, staged.where(F.size(REASONS) > 0).select(*BAZAAR_SALES_SCHEMA.fieldNames(), REASONS))
    batch = rows.withColumns({"source_id": F.lit(BAZAAR), "load_id": F.lit(load_id).cast("bigint")})
    batch = batch.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])
    # Ids are settled before the rows are compared with the table.
    batch = wh.stage(batch, load_id, "rows")
    current = wh.read_table(table_name).where(F.col("source_id") == BAZAAR)
    parts = [c for c in spec.partition_by if c != "source_id"]
    classified = classify_changes(batch, current.drop("source_id"), [c for c in spec.key if c != "source_id"], ("changed_at", "rev"), carry=parts)
    return L.store_changes(
        wh, classified, table_name, BAZAAR, load_id, rows_read=counts[0], rows_valid=counts[1], watermark=L._greater(watermark, counts[2])
    )


def load_bazaar(wh: Warehouse, sales: DataFrame) -> list[L.LoadResult]:
    """Load customers, then products, then orders from sale rows; later loads only change newer versions."""
    names = {"email": "buyer_email", "title": "product", "group": "category"}
    cleaned = {name: F.lower(strip(F.col(source))).alias(name) for name, source in names.items()}
    staged = wh.stage(sales.select(*BAZAAR_SALES_SCHEMA.fieldNames(), *cleaned.values(), _reasons().alias(REASONS)), wh.next_load_id(), "sales")
    valid = staged.where(F.size(REASONS) == 0)
    counts = tuple(staged.agg(F.count(F.lit(1)), F.count(F.when(F.size(REASONS) == 0, 1)), F.max(F.when(F.size(REASONS) == 0, F.col("changed_at")))).first())

    buyers = _latest(valid, "email").select("email", strip(F.col("buyer_name")).alias("full_name"), F.col("buyer_city").alias("city"), F.col("buyer_birth").alias("birth_date"), "changed_at", "rev")
    done = [_store(wh, "customers", with_lasting_ids(wh, buyers, "customers", ["email"], "customer_id"), staged, counts)]

    products = _latest(valid, "title", "group").select("title", F.col("group").alias("category"), "price", "changed_at", "rev")
    done.append(_store(wh, "products", with_lasting_ids(wh, products, "products", ["title", "category"], "product_id"), staged, counts))

    latest = _latest(valid, "sale_no").select(
        F.col("sale_no").alias("order_id"), F.lower(strip(F.col("buyer_email"))).alias("email"), F.lower(strip(F.col("product"))).alias("title"),
        F.lower(strip(F.col("category"))).alias("category"), F.upper(strip(F.col("state"))).alias("status"), (F.col("price") * F.col("quantity")).alias("total"),
        F.col("sold_on").alias("order_date"), F.col("closed_on").alias("done_date"), F.year("sold_on").alias("order_year"), "changed_at", "rev",
    )
    customers, items = (wh.read_table(name).where(F.col("source_id") == BAZAAR) for name in ("customers", "products"))
    orders = latest.join(customers.select("email", "customer_id"), "email").join(items.select("title", "category", "product_id"), ["title", "category"])
    return [*done, _store(wh, "orders", orders, staged, counts)]


def add_bazaar_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bazaar's orders with their customers and products, read back from the warehouse."""
    wh = open_warehouse(spark, tables_dir, "bazaar", ("customers", "products", "orders"))
    load_bazaar(wh, spread(table(spark, tables_dir, "bazaar_sales")))
    orders, customers, products = (wh.read_table(name).where(F.col("source_id") == BAZAAR) for name in ("orders", "customers", "products"))
    buyers = customers.select("customer_id", "email", "full_name", "city")
    items = products.select("product_id", "title", "category", F.col("price").alias("list_price"))
    return orders.join(buyers, "customer_id").join(items, "product_id").select(
        "order_id", "customer_id", "email", "full_name", "city", "product_id", "title", "category", "list_price",
        "status", "total", "order_date", "done_date", "changed_at", "rev",
    )
