"""Derived tables kept current from warehouse changes, and delivery monitoring.

``refresh_monthly_report`` maintains the per-customer monthly report incrementally:
only (source, customer, month) groups that received a warehouse change since the last
refresh are recomputed, and only the report_month partitions holding such groups are
rewritten. The time of each refresh is recorded next to the report so the next refresh
starts from it.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.operators.changes import append_new, ts_literal, union_sources
from quayside.operators.mapping import annotate, valid_rows
from quayside.plans.jobs import feed, table
from quayside.plans.reports import monthly_customer_report
from quayside.session import work_dir
from quayside.specs import EVENTS_SCHEMA, ORDERS_MAPPING, WH_ORDERS_SCHEMA

GROUP = ["source_id", "customer_id", "report_month"]
# Last refresh of the stored report in the incremental refresh job.
REPORT_STATE_AT = _dt.datetime(2024, 12, 1)
# Overlap of the event batches appended by the append job.
EVENT_TARGET_BEFORE = _dt.datetime(2024, 1, 16)
EVENT_BATCH_FROM = _dt.datetime(2024, 1, 15)


class MonthlyReportStore:
    """The monthly customer report stored by report_month, plus its refresh log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def report_path(self) -> str:
        return f"{self.root}/report"

    def read(self) -> DataFrame:
        return self.spark.read.option("basePath", self.report_path).parquet(self.report_path)

    def last_refresh(self) -> _dt.datetime | None:
        return self.spark.read.parquet(f"{self.root}/refreshes").agg(F.max("refreshed_to")).first()[0]

    def _record(self, refreshed_to: _dt.datetime | None) -> None:
        self.spark.createDataFrame([(refreshed_to,)], "refreshed_to timestamp_ntz").write.mode("append").parquet(
            f"{self.root}/refreshes"
        )

    def build(self, wh_orders: DataFrame, wh_products: DataFrame) -> None:
        """Compute the report from scratch and record the greatest change time it covers."""
        report = monthly_customer_report(wh_orders, wh_products)
        report.write.mode("overwrite").partitionBy("report_month").parquet(self.report_path)
        self._record(wh_orders.agg(F.max("changed_at")).first()[0])

    def refresh(self, wh_orders: DataFrame, wh_products: DataFrame) -> DataFrame:
        """Recompute the groups changed since the last refresh; rewrite only their months."""
        since = self.last_refresh()
        changed = wh_orders if since is None else wh_orders.where(F.col("changed_at") > ts_literal(since))
        touched = changed.select("source_id", "customer_id", F.trunc("order_date", "month").alias("report_month")).distinct()
        months = [r[0] for r in touched.select("report_month").distinct().collect()]
        if months:
            orders = wh_orders.withColumn("report_month", F.trunc("order_date", "month"))
            affected = orders.join(touched, GROUP, "left_semi").drop("report_month")
            fresh = monthly_customer_report(affected, wh_products)
            kept = self.read().where(F.col("report_month").isin(months)).join(touched, GROUP, "left_anti")
            staged_path = f"{self.root}/staging-{uuid.uuid4().hex[:12]}"
            kept.unionByName(fresh).write.mode("overwrite").parquet(staged_path)
            staged = self.spark.read.parquet(staged_path)
            (
                staged.hint("rebalance", "report_month").write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic").partitionBy("report_month").parquet(self.report_path)
            )
        self._record(changed.agg(F.max("changed_at")).first()[0] or since)
        return self.read().select(*REPORT_COLUMNS)


REPORT_COLUMNS = [
    "source_id", "customer_id", "report_month", "orders", "spent", "avg_order", "done", "open", "cancelled", "top_category",
]


def customer_monthly_report_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report as of REPORT_STATE_AT, refreshed from all later warehouse changes."""
    orders, products = table(spark, tables_dir, "wh_orders"), table(spark, tables_dir, "wh_products")
    store = MonthlyReportStore(spark, work_dir(spark, "monthly-report"))
    store.build(orders.where(F.col("changed_at") <= ts_literal(REPORT_STATE_AT)), products)
    return store.refresh(orders, products)


def append_new_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlapping event batches appended to an immutable table by key."""
    events = spark.read.schema(EVENTS_SCHEMA).parquet(f"{tables_dir.rstrip('/')}/events.parquet")
    target = events.where(F.col("ts") < ts_literal(EVENT_TARGET_BEFORE))
    batch = events.where((F.col("ts") >= ts_literal(EVENT_BATCH_FROM)) | F.col("ts").isNull())
    return append_new(target, batch, ["event_id"])


def union_sources_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Existing warehouse orders and conformed valid partner rows, combined by column name."""
    partner = valid_rows(annotate(feed(spark, tables_dir, ORDERS_MAPPING), ORDERS_MAPPING))
    return union_sources(WH_ORDERS_SCHEMA, table(spark, tables_dir, "wh_orders"), partner)


def delivery_anomalies(order_feed: DataFrame, load_log: DataFrame, weeks: int = 8, threshold: float = 3.0) -> DataFrame:
    """Delivery days whose volume or reject rate departs from the same weekday's recent past.

    The baseline of a day is the mean and standard deviation over the previous ``weeks``
    deliveries on the same weekday; a day is flagged when it lies more than ``threshold``
    deviations away. Days between the first and last delivery on which order loads ran, but
    nothing was delivered, count as deliveries of 0 rows without a reject rate; such a day is
    flagged if every delivery of its baseline had rows. The windows run over one row per day,
    never over feed rows.
    """
    ann = annotate(order_feed, ORDERS_MAPPING).select(F.col("received_at").cast("date").alias("received_date"), "reasons")
    delivered = ann.groupBy("received_date").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.size("reasons") > 0, 1)).alias("rejected")
    )
    span = order_feed.agg(F.min("received_at").cast("date").alias("first"), F.max("received_at").cast("date").alias("last")).first()
    runs = load_log.where(F.col("table_name") == "orders").select(F.col("started_at").cast("date").alias("received_date"))
    expected = runs.where(F.col("received_date").between(F.lit(span["first"]), F.lit(span["last"]))).distinct()
    daily = delivered.join(expected, "received_date", "full").select(
        "received_date", F.coalesce("rows", F.lit(0)).alias("rows"), F.coalesce("rejected", F.lit(0)).alias("rejected")
    ).withColumn("reject_rate", F.when(F.col("rows") > 0, F.col("rejected") / F.col("rows")))
    w = Window.partitionBy(F.dayofweek("received_date")).orderBy("received_date").rowsBetween(-weeks, -1)
    out = daily.select(
        "received_date", "rows", "rejected", "reject_rate",
        F.avg("rows").over(w).alias("baseline_rows"),
        F.stddev_samp("rows").over(w).alias("_sd_rows"),
        F.avg("reject_rate").over(w).alias("baseline_reject_rate"),
        F.stddev_samp("reject_rate").over(w).alias("_sd_rate"),
        F.count(F.lit(1)).over(w).alias("_history"),
        F.min("rows").over(w).alias("_least_rows"),
    )

    def off(value: str, mean: str, sd: str):
        far = F.abs(F.col(value) - F.col(mean)) > threshold * F.greatest(F.col(sd), F.lit(1e-9))
        return (F.col("_history") >= 3) & F.coalesce(far, F.lit(False))

    missing = (F.col("_history") >= 3) & (F.col("rows") == 0) & (F.col("_least_rows") > 0)

    return out.select(
        "received_date", "rows", "rejected", "reject_rate", "baseline_rows", "baseline_reject_rate",
        (off("rows", "baseline_rows", "_sd_rows") | missing).alias("volume_anomaly"),
        off("reject_rate", "baseline_reject_rate", "_sd_rate").alias("reject_anomaly"),
    ).where(F.col("volume_anomaly") | F.col("reject_anomaly"))


def load_volume_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged delivery days of the partner order feed, against the days on which order loads ran."""
    return delivery_anomalies(feed(spark, tables_dir, ORDERS_MAPPING), table(spark, tables_dir, "load_log"))
