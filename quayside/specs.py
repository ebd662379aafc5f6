"""Declared schemas of the landing feeds and warehouse tables, and the feed mappings.

Every read in the library uses one of these schemas, so nothing is inferred from the
data. A ``FeedMapping`` says how a raw feed row becomes a warehouse row: which raw
column feeds each target column, how it is parsed, which columns are required, and in
which order versions and remaining ties are compared.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from quayside.functions import parsing as P

MONEY = DecimalType(18, 2)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


ORDER_FEED_SCHEMA = _schema(
    ("order_no", StringType()),
    ("client_no", StringType()),
    ("item_no", StringType()),
    ("state", StringType()),
    ("amount", StringType()),
    ("placed_on", StringType()),
    ("done_on", StringType()),
    ("changed_at", TimestampNTZType()),
    ("rev", IntegerType()),
    ("note", StringType()),
    ("received_at", TimestampNTZType()),
    ("file_name", StringType()),
)

CLIENT_FEED_SCHEMA = _schema(
    ("client_no", StringType()),
    ("full_name", StringType()),
    ("email", StringType()),
    ("phone", StringType()),
    ("city", StringType()),
    ("address", StringType()),
    ("birth_date", StringType()),
    ("changed_at", TimestampNTZType()),
    ("rev", IntegerType()),
    ("received_at", TimestampNTZType()),
)

ITEM_FEED_SCHEMA = _schema(
    ("item_no", StringType()),
    ("title", StringType()),
    ("category", StringType()),
    ("description", StringType()),
    ("price", StringType()),
    ("changed_at", TimestampNTZType()),
    ("rev", IntegerType()),
    ("received_at", TimestampNTZType()),
)

WH_ORDERS_SCHEMA = _schema(
    ("source_id", StringType()),
    ("order_id", LongType()),
    ("customer_id", LongType()),
    ("product_id", LongType()),
    ("status", StringType()),
    ("total", MONEY),
    ("order_date", DateType()),
    ("done_date", DateType()),
    ("order_year", IntegerType()),
    ("changed_at", TimestampNTZType()),
    ("rev", IntegerType()),
    ("load_id", LongType()),
)

WH_CUSTOMERS_SCHEMA = _schema(
    ("source_id", StringType()),
    ("customer_id", LongType()),
    ("full_name", StringType()),
    ("email", StringType()),
    ("city", StringType()),
    ("birth_date", DateType()),
    ("changed_at", TimestampNTZType()),
    ("rev", IntegerType()),
    ("load_id", LongType()),
)

WH_PRODUCTS_SCHEMA = _schema(
    ("source_id", StringType()),
    ("product_id", LongType()),
    ("title", StringType()),
    ("category", StringType()),
    ("price", MONEY),
    ("changed_at", TimestampNTZType()),
    ("rev", IntegerType()),
    ("load_id", LongType()),
)

WH_PAYMENTS_SCHEMA = _schema(
    ("payment_id", LongType()),
    ("source_id", StringType()),
    ("order_id", LongType()),
    ("kind", StringType()),
    ("amount", MONEY),
    ("paid_on", DateType()),
    ("received_at", TimestampNTZType()),
    ("load_id", LongType()),
)

PAYMENTS_SCHEMA = StructType([f for f in WH_PAYMENTS_SCHEMA.fields if f.name != "load_id"])

ORDER_CHANGES_SCHEMA = _schema(
    ("op", StringType()),
    ("order_id", LongType()),
    ("customer_id", LongType()),
    ("product_id", LongType()),
    ("status", StringType()),
    ("total", MONEY),
    ("order_date", DateType()),
    ("done_date", DateType()),
    ("changed_at", TimestampNTZType()),
    ("rev", IntegerType()),
    ("received_at", TimestampNTZType()),
)

BAZAAR_SALES_SCHEMA = _schema(
    ("sale_no", LongType()),
    ("buyer_email", StringType()),
    ("buyer_name", StringType()),
    ("buyer_city", StringType()),
    ("buyer_birth", DateType()),
    ("product", StringType()),
    ("category", StringType()),
    ("price", MONEY),
    ("quantity", IntegerType()),
    ("state", StringType()),
    ("sold_on", DateType()),
    ("closed_on", DateType()),
    ("changed_at", TimestampNTZType()),
    ("rev", IntegerType()),
    ("received_at", TimestampNTZType()),
)

LOAD_LOG_SCHEMA = _schema(
    ("load_id", LongType()),
    ("source_id", StringType()),
    ("table_name", StringType()),
    ("watermark", TimestampNTZType()),
    ("rows_read", LongType()),
    ("rows_valid", LongType()),
    ("rows_rejected", LongType()),
    ("started_at", TimestampNTZType()),
    ("finished_at", TimestampNTZType()),
)

SOURCE_SPECS_SCHEMA = _schema(
    ("spec_id", LongType()),
    ("source_id", StringType()),
    ("table_name", StringType()),
    ("source_format", StringType()),
    ("location", StringType()),
    ("key_columns", ArrayType(StringType())),
    ("version_columns", ArrayType(StringType())),
    ("partition_columns", ArrayType(StringType())),
    ("change_column", StringType()),
    ("lookback_days", IntegerType()),
    ("write_mode", StringType()),
    ("enabled", BooleanType()),
    ("registered_at", TimestampNTZType()),
)

EVENTS_SCHEMA = _schema(
    ("event_id", LongType()),
    ("ts", TimestampNTZType()),
    ("user_id", LongType()),
    ("event_type", StringType()),
    ("value", DoubleType()),
    ("props", StringType()),
)


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table: its schema, key (source_id first) and partition layout."""

    name: str
    schema: StructType
    key: tuple[str, ...]
    partition_by: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


WAREHOUSE_TABLES: dict[str, TableSpec] = {
    "orders": TableSpec("wh_orders", WH_ORDERS_SCHEMA, ("source_id", "order_id"), ("source_id", "order_year")),
    "customers": TableSpec("wh_customers", WH_CUSTOMERS_SCHEMA, ("source_id", "customer_id"), ("source_id",)),
    "products": TableSpec("wh_products", WH_PRODUCTS_SCHEMA, ("source_id", "product_id"), ("source_id",)),
    # Payments never change, so a run adds a partition of its own and leaves the others alone.
    "payments": TableSpec("wh_payments", WH_PAYMENTS_SCHEMA, ("payment_id",), ("load_id",)),
}


@dataclass(frozen=True)
class Target:
    """One target column of a mapping.

    ``value`` builds the typed value from raw columns. ``source`` names the raw column whose
    absence makes the value missing. ``convertible`` marks values that can fail to parse: a
    present source value that gives NULL is reported as failed/invalid.
    """

    name: str
    value: Callable[[], Column]
    source: str | None = None
    required: bool = False
    blank_is_missing: bool = False
    convertible: bool = False


@dataclass(frozen=True)
class FeedMapping:
    """How one landing feed maps onto one warehouse table.

    ``deletes`` marks the rows of a change log that delete their key; they need a key and a version
    alone. ``checks`` names further reasons to reject a row, each with its condition on raw columns.
    """

    table_name: str
    feed_schema: StructType
    targets: tuple[Target, ...]
    key: tuple[str, ...]
    version: tuple[str, ...]
    tie_break: tuple[str, ...]
    change_column: str = "changed_at"
    derived: tuple[tuple[str, Callable[[dict[str, Column]], Column]], ...] = field(default_factory=tuple)
    deletes: Callable[[], Column] | None = None
    checks: tuple[tuple[str, Callable[[], Column]], ...] = ()

    @property
    def table(self) -> TableSpec:
        return WAREHOUSE_TABLES[self.table_name]

    @property
    def feed_columns(self) -> list[str]:
        return self.feed_schema.fieldNames()

    @property
    def row_columns(self) -> list[str]:
        """Warehouse columns produced by the mapping (everything but load_id)."""
        return [c for c in self.table.columns if c != "load_id"]


def _raw(name: str) -> Callable[[], Column]:
    return lambda: F.col(name)


ORDERS_MAPPING = FeedMapping(
    table_name="orders",
    feed_schema=ORDER_FEED_SCHEMA,
    targets=(
        Target("order_id", lambda: P.to_bigint(F.col("order_no")), "order_no", True, convertible=True),
        Target("customer_id", lambda: P.to_bigint(F.col("client_no")), "client_no", True, convertible=True),
        Target("product_id", lambda: P.to_bigint(F.col("item_no")), "item_no", True, convertible=True),
        Target("status", lambda: F.upper(P.strip(F.col("state"))), "state", True, blank_is_missing=True),
        Target("total", lambda: P.to_money(F.col("amount")), "amount", True, convertible=True),
        Target("order_date", lambda: P.to_date_strict(F.col("placed_on"), P.DMY), "placed_on", True, convertible=True),
        Target("done_date", lambda: P.to_date_strict(F.col("done_on"), P.DMY), "done_on", False, convertible=True),
        Target("changed_at", _raw("changed_at"), "changed_at", True),
        Target("rev", _raw("rev"), "rev", True),
    ),
    derived=(("order_year", lambda typed: F.year(typed["order_date"])),),
    key=("order_id",),
    version=("changed_at", "rev"),
    tie_break=("total", "status", "customer_id", "product_id", "order_date", "done_date"),
)

CUSTOMERS_MAPPING = FeedMapping(
    table_name="customers",
    feed_schema=CLIENT_FEED_SCHEMA,
    targets=(
        Target("customer_id", lambda: P.to_bigint(F.col("client_no")), "client_no", True, convertible=True),
        Target("full_name", lambda: P.blank_to_null(P.strip(F.col("full_name"))), "full_name", True,
               blank_is_missing=True),
        Target("email", lambda: F.lower(P.strip(F.col("email")))),
        Target("city", _raw("city")),
        Target("birth_date", lambda: P.to_date_strict(F.col("birth_date"), P.ISO), "birth_date", False,
               convertible=True),
        Target("changed_at", _raw("changed_at"), "changed_at", True),
        Target("rev", _raw("rev"), "rev", True),
    ),
    key=("customer_id",),
    version=("changed_at", "rev"),
    tie_break=("full_name", "email", "city", "birth_date"),
)

PRODUCTS_MAPPING = FeedMapping(
    table_name="products",
    feed_schema=ITEM_FEED_SCHEMA,
    targets=(
        Target("product_id", lambda: P.to_bigint(F.col("item_no")), "item_no", True, convertible=True),
        Target("title", lambda: P.strip(F.col("title")), "title", True, blank_is_missing=True),
        Target("category", lambda: F.lower(P.strip(F.col("category"))), "category", True, blank_is_missing=True),
        Target("price", lambda: P.to_money(F.col("price")), "price", True, convertible=True),
        Target("changed_at", _raw("changed_at"), "changed_at", True),
        Target("rev", _raw("rev"), "rev", True),
    ),
    key=("product_id",),
    version=("changed_at", "rev"),
    tie_break=("price", "title", "category"),
)

ORDER_CHANGES_MAPPING = FeedMapping(
    table_name="orders",
    feed_schema=ORDER_CHANGES_SCHEMA,
    targets=(
        Target("order_id", _raw("order_id"), "order_id", True),
        Target("customer_id", _raw("customer_id"), "customer_id", True),
        Target("product_id", _raw("product_id"), "product_id", True),
        Target("status", lambda: F.upper(P.strip(F.col("status"))), "status", True, blank_is_missing=True),
        Target("total", _raw("total"), "total", True),
        Target("order_date", _raw("order_date"), "order_date", True),
        Target("done_date", _raw("done_date")),
        Target("changed_at", _raw("changed_at"), "changed_at", True),
        Target("rev", _raw("rev"), "rev", True),
    ),
    derived=(("order_year", lambda typed: F.year(typed["order_date"])),),
    key=("order_id",),
    version=("changed_at", "rev"),
    tie_break=("total", "status", "customer_id", "product_id", "order_date", "done_date"),
    deletes=lambda: F.col("op") == "D",
    checks=(
        ("op:missing", lambda: F.col("op").isNull()),
        ("op:invalid", lambda: ~F.col("op").isin("I", "U", "D")),
    ),
)

PAYMENTS_MAPPING = FeedMapping(
    table_name="payments",
    feed_schema=PAYMENTS_SCHEMA,
    targets=tuple(
        Target(c, _raw(c), c, c not in ("paid_on", "received_at")) for c in PAYMENTS_SCHEMA.fieldNames()
    ),
    key=("payment_id",),
    version=("received_at",),
    tie_break=("source_id", "order_id", "kind", "amount", "paid_on"),
    change_column="received_at",
    checks=(("kind:invalid", lambda: ~F.col("kind").isin("charge", "refund")),),
)

MAPPINGS: dict[str, FeedMapping] = {
    "orders": ORDERS_MAPPING,
    "customers": CUSTOMERS_MAPPING,
    "products": PRODUCTS_MAPPING,
}

# Landing table of each partner feed, by warehouse table.
FEED_TABLES: dict[str, str] = {"orders": "order_feed", "customers": "client_feed", "products": "item_feed"}
