"""Loads after which rows may leave the warehouse: change logs with deletions, and full lists."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.parsing import strip
from quayside.operators.changes import CHANGE_TYPE, classify_log, ts_literal
from quayside.operators.latest import latest_per_key
from quayside.operators.mapping import REASONS, ROW, annotate, rejected_rows
from quayside.plans import loads as L
from quayside.plans.jobs import open_warehouse, table
from quayside.session import spread
from quayside.sources.warehouse import Warehouse
from quayside.specs import ORDER_CHANGES_MAPPING, FeedMapping

CORE = "core"
# The change log of core orders is loaded in two runs; the second takes what arrived from here on.
SECOND_RUN = _dt.datetime(2025, 2, 1)
# What a customer list says about a customer.
LISTED = ("full_name", "email", "city", "birth_date")


def apply_change_log(
    wh: Warehouse, changes: DataFrame, mapping: FeedMapping, source_id: str, *, stop_before_log: bool = False
) -> L.LoadResult:
    """Bring a source's inserts, updates and deletions into its table.

    Deletions are remembered with their version and keep competing with later arrivals, so an
    older write that comes late does not bring a deleted row back, while a newer one does.
    The result depends neither on the order of arrival nor on how the log is split into runs.
    """
    table_name, key = mapping.table_name, mapping.key
    order = (*mapping.version, "deleted", *mapping.tie_break)
    load_id, watermark, _ = wh.log_state(source_id, table_name)
    annotated = annotate(changes, mapping, source_id).withColumn("deleted", F.coalesce(mapping.deletes(), F.lit(False)))
    annotated = wh.stage(annotated, load_id, "extract")
    rows_read, rows_valid, newest = L._extract_stats(annotated, mapping)
    wh.quarantine(f"{source_id}_{table_name}", load_id, rejected_rows(annotated, mapping))

    kept = {"source_id", *key, *mapping.version}
    valid = annotated.where(F.size(REASONS) == 0).select(
        *[F.col(f"{ROW}.{c}") if c in kept else F.when(~F.col("deleted"), F.col(f"{ROW}.{c}")).alias(c) for c in mapping.row_columns],
        "deleted",
    )
    batch = latest_per_key(valid, key, order).withColumn("load_id", F.lit(load_id).cast("bigint"))

    versions = ["source_id", *key, *mapping.version]
    types = {f.name: f.dataType for f in mapping.table.schema.fields}
    earlier = wh.deletions(table_name, mapping.table.schema).where(F.col("source_id") == source_id)
    deleted = earlier.select(*key, *mapping.version, F.lit(True).alias("deleted"), *[F.lit(None).cast(types[c]).alias(c) for c in mapping.tie_break])
    wh.record_deletions(table_name, load_id, batch.where("deleted").select(*versions))

    current = wh.read_table(table_name).where(F.col("source_id") == source_id).withColumn("deleted", F.lit(False))
    parts = [c for c in mapping.table.partition_by if c != "source_id"]
    classified = classify_log(batch, L.prune_to_keys(current, batch, key, rows_valid), deleted, key, order, carry=parts)
    return L.store_changes(
        wh, classified, table_name, source_id, load_id, rows_read=rows_read, rows_valid=rows_valid,
        watermark=L._greater(watermark, newest), stop_before_log=stop_before_log,
    )


def apply_customer_list(wh: Warehouse, listed: DataFrame, taken_at: _dt.datetime, source_id: str = CORE) -> L.LoadResult | None:
    """Make a source's customers equal to a full list of them, which carries no change times.

    A list that names fewer than half as many customers as are stored was broken off; it is logged
    as refused, and None is returned. Customers named only in rejected rows stay as they are.
    """
    stored = wh.read_table("customers").where(F.col("source_id") == source_id)
    named, held = listed.agg(F.countDistinct("customer_id")).first()[0], stored.count()
    if 2 * named < held:
        wh.record_refusal(source_id, "customers", taken_at, f"names {named} customers of {held} stored")
        return None
    load_id, watermark, _ = wh.log_state(source_id, "customers")
    nameless = F.coalesce(F.length(strip(F.col("full_name"))) == 0, F.lit(True))
    reasons = F.array_compact(F.array(F.when(F.col("customer_id").isNull(), "customer_id:missing"), F.when(nameless, "full_name:missing")))
    checked = wh.stage(listed.withColumn(REASONS, reasons), load_id, "extract")
    wh.quarantine(f"{source_id}_customers", load_id, checked.where(F.size(REASONS) > 0))
    counts = checked.agg(F.count(F.lit(1)), F.count(F.when(F.size(REASONS) == 0, 1))).first()

    incoming = checked.where("customer_id IS NOT NULL").groupBy("customer_id").agg(F.max(F.when(F.size(REASONS) == 0, F.struct(*LISTED))).alias("new"))
    old = stored.select("customer_id", F.struct(*LISTED).alias("old"), F.col("changed_at").alias("old_changed_at"), F.col("rev").alias("old_rev"))
    both = old.join(incoming.withColumn("named", F.lit(True)), "customer_id", "full")
    label = (
        F.when(F.col("old").isNull(), F.when(F.col("new").isNull(), "rejected").otherwise("insert"))
        .when(F.col("named").isNull(), "delete")
        .when(F.col("new").isNull() | (F.col("new") == F.col("old")), "unchanged")
        .otherwise("update")
    )
    classified = both.select(
        F.lit(source_id).alias("source_id"), "customer_id", *[F.col(f"new.{c}").alias(c) for c in LISTED],
        ts_literal(taken_at).alias("changed_at"), (F.coalesce("old_rev", F.lit(0)) + 1).cast("int").alias("rev"),
        F.lit(load_id).cast("bigint").alias("load_id"), label.alias(CHANGE_TYPE),
    )
    return L.store_changes(
        wh, classified, "customers", source_id, load_id, rows_read=counts[0], rows_valid=counts[1],
        watermark=L._greater(watermark, taken_at),
    )


def apply_customer_lists(wh: Warehouse, lists: DataFrame, source_id: str = CORE) -> list[L.LoadResult | None]:
    """Apply several full lists, told apart by ``taken_at``, oldest first."""
    times = [r[0] for r in lists.select("taken_at").distinct().orderBy("taken_at").collect()]
    return [apply_customer_list(wh, lists.where(F.col("taken_at") == ts_literal(t)), t, source_id) for t in times]


def load_core_order_changes(wh: Warehouse, changes: DataFrame) -> None:
    """The change log of core orders in its two runs."""
    late = F.col("received_at") >= ts_literal(SECOND_RUN)
    for part in (changes.where(~late), changes.where(late)):
        apply_change_log(wh, part, ORDER_CHANGES_MAPPING, CORE)


def delete_propagation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """wh_orders after both runs of the core change log: deleted orders are gone and stay out."""
    wh = open_warehouse(spark, tables_dir, "order-changes")
    load_core_order_changes(wh, spread(table(spark, tables_dir, "core_order_changes")))
    return wh.read_table("orders")


def sync_customer_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """wh_customers after the weekly full lists of core customers."""
    wh = open_warehouse(spark, tables_dir, "customer-lists", ("customers",))
    apply_customer_lists(wh, table(spark, tables_dir, "core_customer_snapshots"))
    return wh.read_table("customers")
