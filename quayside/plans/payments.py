"""Payments: loaded once, never rewritten, and compared with what the orders cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.mapping import REASONS, ROW, annotate
from quayside.plans.jobs import open_warehouse, table
from quayside.session import spread
from quayside.sources.warehouse import LoadRecord, Warehouse, now
from quayside.specs import PAYMENTS_MAPPING, PAYMENTS_SCHEMA

# Payments name the source of their order; the feed itself belongs to no single source.
ALL_SOURCES = "all"


def append_months(wh: Warehouse, payments: DataFrame) -> list[LoadRecord]:
    """Append the payments that are not stored yet, in one run for each month of arrival.

    All months are loaded in one pass: a payment belongs to the run of the month in which its
    first valid row arrived, just as if the runs had followed one another. Each run writes files of its
    own and leaves stored ones alone. If a job stops midway, the next finds what was
    written by its id and adds the rest.
    """
    started = now()
    month = F.trunc(F.col("received_at"), "month").alias("month")
    first_id = wh.next_load_id()
    annotated = wh.stage(annotate(payments, PAYMENTS_MAPPING).select("*", month), first_id, "extract")
    valid = F.size(REASONS) == 0
    months = annotated.groupBy("month").agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(valid, 1)).alias("valid"), F.max(F.when(valid, F.col("received_at"))).alias("last")).orderBy("month").collect()
    if not months:
        return []
    ids = wh.spark.createDataFrame([(r["month"], first_id + i) for i, r in enumerate(months)], "month date, load_id bigint")
    runs = F.broadcast(ids)  # one row for each month

    rejects = annotated.where(~valid).join(runs, "month").select(*PAYMENTS_MAPPING.feed_columns, REASONS, "load_id")
    wh.quarantine_runs("payments", rejects)
    order = [*PAYMENTS_MAPPING.version, *PAYMENTS_MAPPING.tie_break]
    first = annotated.where(valid).select(f"{ROW}.*").groupBy("payment_id").agg(F.min(F.struct(*order)).alias("first")).select("payment_id", "first.*")
    stored = wh.read_table("payments", may_lack=True).select("payment_id")
    unseen = first.join(stored, "payment_id", "left_anti").withColumn("month", month).join(runs, "month")
    wh.append("payments", unseen)
    records = [LoadRecord(first_id + i, ALL_SOURCES, "payments", r["last"], r["rows"], r["valid"], r["rows"] - r["valid"], started, now()) for i, r in enumerate(months)]
    wh.append_logs(records)
    return records


def append_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loaded payments after a run for every month."""
    wh = open_warehouse(spark, tables_dir, "payments", ())
    append_months(wh, spread(table(spark, tables_dir, "payments")))
    return wh.read_table("payments").select(*PAYMENTS_SCHEMA.fieldNames())


def payment_balances(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per order that is stored or paid for: what it costs, what was paid, and what that makes it."""
    zero = F.lit(0).cast("decimal(28,2)")

    def paid(kind: str):
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("amount"))).cast("decimal(28,2)"), zero)

    sums = payments.groupBy("source_id", "order_id").agg(paid("charge").alias("charged"), paid("refund").alias("refunded"))
    due = F.when(F.col("status") == "CANCELLED", F.lit(0).cast("decimal(18,2)")).otherwise(F.col("total"))
    joined = orders.select("source_id", "order_id", due.alias("due")).join(sums, ["source_id", "order_id"], "full")
    balance = (F.col("due") - F.coalesce("charged", zero) + F.coalesce("refunded", zero)).cast("decimal(28,2)")
    verdict = F.when(F.col("balance").isNull(), "unknown").when(F.col("balance") == 0, "settled").when(F.col("balance") > 0, "open").otherwise("overpaid")
    return joined.select(
        "source_id", "order_id", "due", F.coalesce("charged", zero).alias("charged"), F.coalesce("refunded", zero).alias("refunded"), balance.alias("balance")
    ).withColumn("verdict", verdict)


def reconcile_order_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open, overpaid, settled and unknown orders, from the loaded payments."""
    return payment_balances(table(spark, tables_dir, "wh_orders"), append_payments(spark, tables_dir))
