"""Read-only reports over the partner feeds and the warehouse tables.

Each public ``*_report``-style function takes DataFrames and returns a DataFrame; the
``(spark, tables_dir)`` wrappers at the bottom of each section read the exported tables
and call them. Nothing here writes.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.distinct import estimated_distinct
from quayside.functions.order_stats import kth_smallest
from quayside.functions.parsing import strip
from quayside.operators.changes import extract_increment, ts_literal
from quayside.operators.latest import latest_per_key
from quayside.operators.mapping import REASONS, annotate, conform, split_rejects, valid_rows
from quayside.plans.jobs import feed, table
from quayside.specs import CUSTOMERS_MAPPING, ORDERS_MAPPING, PRODUCTS_MAPPING, FeedMapping

# Lookback of the partner source, used by the lateness report.
PARTNER_LOOKBACK = _dt.timedelta(days=7)
# Bounds of the sample increment.
SAMPLE_WATERMARK = _dt.datetime(2024, 6, 30, 12, 0, 0)
SAMPLE_UPPER = _dt.datetime(2024, 12, 31, 23, 59, 59)
# Moment of the point-in-time view of partner orders.
AS_OF = _dt.datetime(2024, 3, 31, 23, 59, 59)

PAYLOAD = ("customer_id", "product_id", "status", "total", "order_date", "done_date")


def _order_key(mapping: FeedMapping) -> tuple[str, ...]:
    return (*mapping.version, *mapping.tie_break)


def latest_orders(order_feed: DataFrame) -> DataFrame:
    """Valid partner orders at their greatest version (tie rule included), without load_id."""
    rows = valid_rows(annotate(order_feed, ORDERS_MAPPING))
    return latest_per_key(rows, ORDERS_MAPPING.key, _order_key(ORDERS_MAPPING))


def latest_valid(raw: DataFrame, mapping: FeedMapping) -> DataFrame:
    return latest_per_key(valid_rows(annotate(raw, mapping)), mapping.key, _order_key(mapping))


def versions(raw: DataFrame, mapping: FeedMapping) -> DataFrame:
    """Valid rows reduced to one per (key, version), the tie rule choosing among payloads."""
    rows = valid_rows(annotate(raw, mapping))
    return latest_per_key(rows, (*mapping.key, *mapping.version), mapping.tie_break)


# ---------------------------------------------------------------- reading and mapping


def read_order_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed(spark, tables_dir, ORDERS_MAPPING)


def conform_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform(feed(spark, tables_dir, ORDERS_MAPPING), ORDERS_MAPPING)


def conform_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform(feed(spark, tables_dir, CUSTOMERS_MAPPING), CUSTOMERS_MAPPING)


def conform_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform(feed(spark, tables_dir, PRODUCTS_MAPPING), PRODUCTS_MAPPING)


def split_order_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_rejects(feed(spark, tables_dir, ORDERS_MAPPING), ORDERS_MAPPING)


def split_customer_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_rejects(feed(spark, tables_dir, CUSTOMERS_MAPPING), CUSTOMERS_MAPPING)


def split_product_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_rejects(feed(spark, tables_dir, PRODUCTS_MAPPING), PRODUCTS_MAPPING)


def latest_per_key_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_orders(feed(spark, tables_dir, ORDERS_MAPPING))


def extract_sample_increment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows of the sample increment: W - 7 days <= changed_at <= U, or NULL changed_at."""
    return extract_increment(feed(spark, tables_dir, ORDERS_MAPPING), "changed_at", SAMPLE_WATERMARK, PARTNER_LOOKBACK, SAMPLE_UPPER)


def orders_as_of(order_feed: DataFrame, moment: _dt.datetime) -> DataFrame:
    """Each order's state as it stood at ``moment``: greatest version changed by then."""
    rows = valid_rows(annotate(order_feed, ORDERS_MAPPING)).where(F.col("changed_at") <= ts_literal(moment))
    return latest_per_key(rows, ORDERS_MAPPING.key, _order_key(ORDERS_MAPPING))


def partner_orders_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders_as_of(feed(spark, tables_dir, ORDERS_MAPPING), AS_OF)


# ------------------------------------------------------------------- feed quality


def reject_reasons(order_feed: DataFrame) -> DataFrame:
    """Rejected rows per reason, and distinct order numbers among them."""
    rejects = annotate(order_feed, ORDERS_MAPPING).where(F.size(REASONS) > 0)
    return (
        rejects.select(F.explode(REASONS).alias("reason"), strip(F.col("order_no")).alias("order_no"))
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("order_no").alias("distinct_orders"))
    )


def reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reject_reasons(feed(spark, tables_dir, ORDERS_MAPPING))


def reject_rate(order_feed: DataFrame) -> DataFrame:
    """Per delivery file: rows, rejected rows, their share and the commonest reason."""
    ann = annotate(order_feed, ORDERS_MAPPING).select("file_name", REASONS)
    per_file = ann.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.size(REASONS) > 0, 1)).alias("rejected")
    )
    reasons = (
        ann.select("file_name", F.explode(REASONS).alias("reason"))
        .groupBy("file_name", "reason")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("file_name")
        .agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("reason"))).alias("top"))
        .select("file_name", F.col("top.reason").alias("top_reason"))
    )
    return per_file.join(reasons, "file_name", "left").select(
        "file_name", "rows", "rejected", (F.col("rejected") / F.col("rows")).cast("double").alias("reject_rate"), "top_reason"
    )


def reject_rate_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reject_rate(feed(spark, tables_dir, ORDERS_MAPPING))


def redeliveries(order_feed: DataFrame) -> DataFrame:
    """Changes delivered more than once: rows equal in everything but arrival and file."""
    content = [c for c in order_feed.columns if c not in ("received_at", "file_name")]
    return (
        order_feed.groupBy(*content)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.countDistinct("file_name").alias("files"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .where(F.col("copies") >= 2)
        .select("order_no", "changed_at", "rev", "copies", "files", "first_received", "last_received")
    )


def redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return redeliveries(feed(spark, tables_dir, ORDERS_MAPPING))


def _at_greatest(df: DataFrame, key: str, version: list[str], fields: dict) -> DataFrame:
    """Aggregate ``fields`` over the rows of each key's greatest version."""
    per_version = df.groupBy(key, *version).agg(*[expr.alias(name) for name, expr in fields.items()])
    packed = F.struct(*[F.col(c) for c in [*version, *fields]])
    return per_version.groupBy(key).agg(F.max(packed).alias("_g")).select(key, "_g.*")


def version_conflict_list(order_feed: DataFrame) -> DataFrame:
    """Orders whose greatest version arrives with different payloads."""
    rows = valid_rows(annotate(order_feed, ORDERS_MAPPING))
    greatest = _at_greatest(
        rows,
        "order_id",
        ["changed_at", "rev"],
        {
            "payloads": F.count_distinct(F.struct(*PAYLOAD)),
            "kept": F.max(F.struct(*ORDERS_MAPPING.tie_break)),
        },
    )
    return greatest.where(F.col("payloads") > 1).select(
        "order_id", "changed_at", "rev", "payloads", F.col("kept.total").alias("kept_total")
    )


def version_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return version_conflict_list(feed(spark, tables_dir, ORDERS_MAPPING))


def change_time_tie_list(order_feed: DataFrame) -> DataFrame:
    """Orders whose latest change time carries several revisions."""
    rows = valid_rows(annotate(order_feed, ORDERS_MAPPING))
    greatest = _at_greatest(
        rows, "order_id", ["changed_at"], {"revs": F.count_distinct("rev"), "winning_rev": F.max("rev")}
    )
    return greatest.where(F.col("revs") >= 2).select("order_id", "changed_at", "revs", "winning_rev")


def change_time_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    return change_time_tie_list(feed(spark, tables_dir, ORDERS_MAPPING))


def _micros(time):
    """Microseconds since 1970 of a timestamp without zone, whatever the session's time zone is."""
    day = F.unix_date(time.cast("date")).cast("bigint") * 86_400
    seconds = F.date_part(F.lit("SECOND"), time) * 1_000_000
    return (day + F.hour(time) * 3_600 + F.minute(time) * 60) * 1_000_000 + seconds.cast("bigint")


def _seconds_between(start: str, end: str):
    return F.floor((_micros(F.col(end)) - _micros(F.col(start))) / 1_000_000).cast("bigint")


def late_rows(order_feed: DataFrame, lookback: _dt.timedelta = PARTNER_LOOKBACK) -> DataFrame:
    """Per file, rows that arrived more than ``lookback`` after their change time."""
    late = order_feed.where(
        F.col("changed_at").isNotNull()
        & (F.col("received_at") > F.col("changed_at") + F.expr(f"INTERVAL {int(lookback.total_seconds())} SECONDS"))
    )
    return late.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.countDistinct(strip(F.col("order_no"))).alias("late_orders"),
        F.max(_seconds_between("changed_at", "received_at")).alias("max_late_seconds"),
    )


def late_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_rows(feed(spark, tables_dir, ORDERS_MAPPING))


def arrival_lag(order_feed: DataFrame) -> DataFrame:
    """Per change month: rows, lower-median, 95th percentile and greatest arrival delay in seconds."""
    rows = order_feed.where(F.col("changed_at").isNotNull() & (F.col("changed_at") <= F.col("received_at"))).select(
        F.trunc(F.col("changed_at").cast("date"), "month").alias("change_month"),
        _seconds_between("changed_at", "received_at").alias("lag"),
    )
    stats = kth_smallest(rows, ["change_month"], "lag", {"median_lag_seconds": (1, 2), "p95_lag_seconds": (95, 100)})
    top = rows.groupBy("change_month").agg(F.max("lag").alias("max_lag_seconds"))
    return stats.join(top, "change_month").select(
        "change_month", F.col("n").alias("rows"), "median_lag_seconds", "p95_lag_seconds", "max_lag_seconds"
    )


def arrival_lag_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return arrival_lag(feed(spark, tables_dir, ORDERS_MAPPING))


def _melt_to_text(df: DataFrame) -> DataFrame:
    """One row per (column, value as text) for every cell; keeps string lengths of text columns."""
    strings = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(c).cast("string").alias("value"),
                (F.length(F.col(c)) if c in strings else F.lit(None).cast("int")).alias("len"),
            )
            for c in df.columns
        ]
    )
    return df.select(F.inline(cells))


def column_profile(df: DataFrame) -> DataFrame:
    """Exact per-column profile: rows, NULLs, distinct values, shortest and longest text."""
    per_value = _melt_to_text(df).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n"), F.min("len").alias("min_len"), F.max("len").alias("max_len")
    )
    order = {c: i for i, c in enumerate(df.columns)}
    positions = F.create_map(*[x for c, i in order.items() for x in (F.lit(c), F.lit(i))])
    return (
        per_value.groupBy("column_name")
        .agg(
            F.sum("n").alias("rows"),
            F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
            F.count("value").alias("distinct_values"),
            F.min("min_len").cast("int").alias("min_length"),
            F.max("max_len").cast("int").alias("max_length"),
        )
        .withColumn("_pos", positions[F.col("column_name")])
        .orderBy("_pos")
        .drop("_pos")
    )


def profile_order_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return column_profile(feed(spark, tables_dir, ORDERS_MAPPING))


def approx_distinct_profile(df: DataFrame) -> DataFrame:
    """Per column: exact NULL count and a distinct estimate within a few percent.

    One aggregation holds a sketch per column. Text compares exactly; other types compare by
    their text form, which is one-to-one for the feed's timestamp and integer columns.
    """
    profile = [
        F.struct(F.lit(c).alias("column_name"), F.count_if(F.col(c).isNull()).alias("nulls"), estimated_distinct(F.col(c)).alias("approx_distinct"))
        for c in df.columns
    ]
    return df.agg(F.array(*profile).alias("columns")).select(F.inline("columns"))


def approx_distinct_by_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_profile(feed(spark, tables_dir, ORDERS_MAPPING))


def daily_distinct_clients(order_feed: DataFrame) -> DataFrame:
    """Per arrival day: exact row count and distinct client numbers within a few percent."""
    return order_feed.groupBy(F.col("received_at").cast("date").alias("received_date")).agg(
        F.count(F.lit(1)).alias("rows"), estimated_distinct(F.col("client_no")).alias("approx_clients")
    )


def approx_daily_distinct_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_distinct_clients(feed(spark, tables_dir, ORDERS_MAPPING))


def amount_quantiles(order_feed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per status: exact order count and approximate p50/p90/p99 of totals (rank error <= n/accuracy)."""
    orders = latest_orders(order_feed)
    q = F.percentile_approx(F.col("total").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return orders.groupBy("status").agg(F.count(F.lit(1)).alias("orders"), q.alias("q")).select(
        "status", "orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return amount_quantiles(feed(spark, tables_dir, ORDERS_MAPPING))


# ------------------------------------------------------------------- partner orders


def status_transition_counts(order_feed: DataFrame) -> DataFrame:
    """How orders move between statuses from one version to the next."""
    v = versions(order_feed, ORDERS_MAPPING)
    w = Window.partitionBy("order_id").orderBy("changed_at", "rev")
    pairs = v.select("order_id", F.lag("status").over(w).alias("from_status"), F.col("status").alias("to_status"))
    return (
        pairs.where(F.col("from_status").isNotNull())
        .groupBy("from_status", "to_status")
        .agg(F.count(F.lit(1)).alias("transitions"), F.countDistinct("order_id").alias("orders"))
    )


def status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status_transition_counts(feed(spark, tables_dir, ORDERS_MAPPING))


def completion_days(order_feed: DataFrame) -> DataFrame:
    done = latest_orders(order_feed).where((F.col("status") == "DONE") & F.col("done_date").isNotNull())
    days = done.select(
        F.trunc("done_date", "month").alias("done_month"), F.datediff("done_date", "order_date").alias("days")
    )
    stats = kth_smallest(days, ["done_month"], "days", {"median_days": (1, 2)})
    top = days.groupBy("done_month").agg(F.max("days").alias("max_days"))
    return stats.join(top, "done_month").select(
        "done_month", F.col("n").alias("done_orders"), F.col("median_days").cast("int"), F.col("max_days").cast("int")
    )


def completion_days_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    return completion_days(feed(spark, tables_dir, ORDERS_MAPPING))


def top_clients(order_feed: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` partner clients with the greatest spend on non-cancelled latest orders."""
    spend = (
        latest_orders(order_feed)
        .where(F.col("status") != "CANCELLED")
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("total").cast("decimal(38,2)").alias("spent"))
    )
    top = spend.orderBy(F.col("spent").desc(), F.col("customer_id").asc()).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("spent").desc(), F.col("customer_id").asc())).cast("int").alias("rank"),
        "customer_id", "orders", "spent",
    )


def top_clients_by_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_clients(feed(spark, tables_dir, ORDERS_MAPPING))


def top_items(order_feed: DataFrame, item_feed: DataFrame, n: int = 3) -> DataFrame:
    """Per category, the ``n`` items with most non-cancelled latest orders."""
    per_item = (
        latest_orders(order_feed)
        .where(F.col("status") != "CANCELLED")
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    items = latest_valid(item_feed, PRODUCTS_MAPPING).select("product_id", "category")
    ranked = per_item.join(items, "product_id").withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("category").orderBy(F.col("orders").desc(), F.col("product_id"))).cast("int"),
    )
    return ranked.where(F.col("rank") <= n).select("category", "rank", "product_id", "orders")


def top_items_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_items(feed(spark, tables_dir, ORDERS_MAPPING), feed(spark, tables_dir, PRODUCTS_MAPPING))


def orphan_refs(order_feed: DataFrame, client_feed: DataFrame, item_feed: DataFrame) -> DataFrame:
    """Latest orders whose client or item has no valid record in the partner feeds."""
    clients = valid_rows(annotate(client_feed, CUSTOMERS_MAPPING)).select("customer_id").distinct()
    items = valid_rows(annotate(item_feed, PRODUCTS_MAPPING)).select("product_id").distinct()
    orders = latest_orders(order_feed).select("order_id", "customer_id", "product_id")
    flagged = (
        orders.join(clients.withColumn("_c", F.lit(True)), "customer_id", "left")
        .join(items.withColumn("_i", F.lit(True)), "product_id", "left")
        .select(
            "order_id", "customer_id", "product_id",
            F.col("_c").isNull().alias("missing_client"), F.col("_i").isNull().alias("missing_item"),
        )
    )
    return flagged.where(F.col("missing_client") | F.col("missing_item"))


def orphan_order_refs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphan_refs(
        feed(spark, tables_dir, ORDERS_MAPPING), feed(spark, tables_dir, CUSTOMERS_MAPPING), feed(spark, tables_dir, PRODUCTS_MAPPING)
    )


def key_collisions(order_feed: DataFrame, wh_orders: DataFrame, source_id: str = "partner") -> DataFrame:
    """Order ids used both by the new source and by an existing one."""
    partner = latest_orders(order_feed).select("order_id", F.col("customer_id").alias("partner_customer_id"))
    others = wh_orders.where(F.col("source_id") != source_id).select(
        "order_id", F.col("source_id").alias("other_source"), F.col("customer_id").alias("other_customer_id")
    )
    return others.join(partner, "order_id").select("order_id", "other_source", "other_customer_id", "partner_customer_id")


def key_collisions_across_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return key_collisions(feed(spark, tables_dir, ORDERS_MAPPING), table(spark, tables_dir, "wh_orders"))


def customer_versions(client_feed: DataFrame) -> DataFrame:
    """Validity intervals of partner clients' name, email and city."""
    v = versions(client_feed, CUSTOMERS_MAPPING)
    w = Window.partitionBy("customer_id").orderBy("changed_at", "rev")
    same = (
        F.lag("full_name").over(w).eqNullSafe(F.col("full_name"))
        & F.lag("email").over(w).eqNullSafe(F.col("email"))
        & F.lag("city").over(w).eqNullSafe(F.col("city"))
    )
    kept = v.withColumn("_first", F.row_number().over(w) == 1).withColumn("_same", same).where(
        F.col("_first") | ~F.col("_same")
    )
    return kept.select(
        "customer_id",
        F.col("changed_at").alias("valid_from"),
        "rev", "full_name", "email", "city",
        F.lead("changed_at").over(w).alias("valid_to"),
        F.lead(F.lit(1)).over(w).isNull().alias("is_current"),
    )


def customer_history_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_versions(feed(spark, tables_dir, CUSTOMERS_MAPPING))


# ------------------------------------------------------------------ warehouse reports


def _with_category(wh_orders: DataFrame, wh_products: DataFrame) -> DataFrame:
    products = wh_products.select("source_id", "product_id", "category")
    return wh_orders.join(products, ["source_id", "product_id"], "left")


def monthly_customer_report(wh_orders: DataFrame, wh_products: DataFrame) -> DataFrame:
    """Per (source, customer, month): orders, spend, status counts and favourite category."""
    orders = _with_category(wh_orders, wh_products).withColumn("report_month", F.trunc("order_date", "month"))
    group = ["source_id", "customer_id", "report_month"]
    live = F.col("status") != "CANCELLED"
    base = orders.groupBy(*group).agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum(F.when(live, F.col("total"))), F.lit(0)).cast("decimal(38,2)").alias("spent"),
        F.count(F.when(live, 1)).alias("_live"),
        F.count(F.when(F.col("status") == "DONE", 1)).alias("done"),
        F.count(F.when(F.col("status").isin("CREATED", "IN_PROGRESS", "DELIVERY"), 1)).alias("open"),
        F.count(F.when(F.col("status") == "CANCELLED", 1)).alias("cancelled"),
    )
    favourite = (
        orders.where(F.col("category").isNotNull())
        .groupBy(*group, "category")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(*group)
        .agg(F.min(F.struct((-F.col("n")).alias("neg"), "category")).alias("_top"))
        .select(*group, F.col("_top.category").alias("top_category"))
    )
    # Whole cents divided with a remainder: a decimal quotient would be rounded twice.
    cents = F.expr("(2 * cast(abs(spent) * 100 as decimal(30,0)) + _live) div (2 * _live) * cast(sign(spent) as bigint)")
    avg = F.when(F.col("_live") > 0, cents.cast("decimal(30,0)") * F.lit("0.01").cast("decimal(3,2)")).cast("decimal(38,2)")
    return base.join(favourite, group, "left").select(
        *group, "orders", "spent", avg.alias("avg_order"), "done", "open", "cancelled", "top_category"
    )


def customer_monthly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_customer_report(table(spark, tables_dir, "wh_orders"), table(spark, tables_dir, "wh_products"))


def category_sales(wh_orders: DataFrame, wh_products: DataFrame) -> DataFrame:
    orders = _with_category(wh_orders.where(F.col("status") != "CANCELLED"), wh_products)
    return orders.groupBy("category", F.trunc("order_date", "month").alias("sales_month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total").cast("decimal(38,2)").alias("revenue"),
        F.countDistinct("source_id", "customer_id").alias("customers"),
    )


def category_monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_sales(table(spark, tables_dir, "wh_orders"), table(spark, tables_dir, "wh_products"))


# ------------------------------------------------------------------------ load log


def watermarks(load_log: DataFrame) -> DataFrame:
    """Current watermark, latest run and run count per source and table."""
    return load_log.groupBy("source_id", "table_name").agg(
        F.max("watermark").alias("watermark"),
        F.max_by("load_id", F.struct("started_at", "load_id")).alias("last_load_id"),
        F.count(F.lit(1)).alias("runs"),
    )


def current_watermarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return watermarks(table(spark, tables_dir, "load_log"))


def log_audit(load_log: DataFrame) -> DataFrame:
    """Per source and table: regressions, repeated runs, longest gap and count mismatches."""
    w = Window.partitionBy("source_id", "table_name").orderBy("started_at", "load_id")
    prev = {c: F.lag(c).over(w) for c in ("watermark", "rows_read", "rows_valid", "rows_rejected", "started_at")}
    steps = load_log.select(
        "source_id", "table_name",
        (F.col("watermark") < prev["watermark"]).alias("regression"),
        (
            (F.col("watermark") == prev["watermark"]) & (F.col("rows_read") == prev["rows_read"])
            & (F.col("rows_valid") == prev["rows_valid"]) & (F.col("rows_rejected") == prev["rows_rejected"])
        ).alias("repeat"),
        _whole_hours(prev["started_at"], F.col("started_at")).alias("gap_hours"),
        (F.col("rows_read") != F.col("rows_valid") + F.col("rows_rejected")).alias("mismatch"),
    )
    return steps.groupBy("source_id", "table_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(F.col("regression"), 1)).alias("regressions"),
        F.count(F.when(F.col("repeat"), 1)).alias("repeats"),
        F.coalesce(F.max("gap_hours"), F.lit(0)).cast("bigint").alias("max_gap_hours"),
        F.count(F.when(F.col("mismatch"), 1)).alias("count_mismatch"),
    )


def _whole_hours(start, end):
    micros = _micros(end) - _micros(start)
    return ((micros - F.pmod(micros, F.lit(3_600_000_000))) / 3_600_000_000).cast("bigint")


def load_log_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_audit(table(spark, tables_dir, "load_log"))
