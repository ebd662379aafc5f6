"""How late changes rewrite months that were already reported."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.operators.latest import latest_per_key, order_struct
from quayside.operators.mapping import REASONS, ROW, annotate
from quayside.plans.jobs import feed
from quayside.specs import ORDERS_MAPPING

FIRST_REPORT, LAST_REPORT = _dt.date(2023, 2, 1), _dt.date(2025, 6, 1)


def sales_restatements(order_feed: DataFrame, first: _dt.date = FIRST_REPORT, last: _dt.date = LAST_REPORT) -> DataFrame:
    """Sales per month as known at the start of every month from ``first`` to ``last``.

    Nothing is computed once per report date: each order adds its row to a month at the report date that
    first knows it, and takes it away again when a later arrival replaces it. Only these
    few differences per month are summed up over time.
    """
    order = [*ORDERS_MAPPING.version, *ORDERS_MAPPING.tie_break]
    known_at = F.greatest(F.add_months(F.trunc("received_at", "month"), 1), F.lit(first))
    valid = annotate(order_feed, ORDERS_MAPPING).where(F.size(REASONS) == 0)
    rows = valid.select(known_at.alias("report_date"), F.col(f"{ROW}.order_id"), *[F.col(f"{ROW}.{c}") for c in order]).where(F.col("report_date") <= F.lit(last))
    arrived = latest_per_key(rows, ["order_id", "report_date"], order)

    # One row per order and month of arrival, so an order's window is never longer than the report is.
    so_far = Window.partitionBy("order_id").orderBy("report_date")
    states = arrived.select("order_id", "report_date", F.max(order_struct(order)).over(so_far.rowsBetween(Window.unboundedPreceding, 0)).alias("now"))
    states = states.withColumn("before", F.lag("now").over(so_far)).where("before IS NULL OR now <> before")

    def counted(state: str, sign: int):
        sold = F.col(f"{state}.status") != "CANCELLED"
        return F.struct(
            F.trunc(f"{state}.order_date", "month").alias("sales_month"),
            F.when(sold, F.lit(sign)).otherwise(0).alias("orders"),
            F.when(sold, F.col(f"{state}.total") * sign).otherwise(0).cast("decimal(18,2)").alias("total"),
        )

    moves = F.when(F.col("before").isNull(), F.array(counted("now", 1))).otherwise(F.array(counted("now", 1), counted("before", -1)))
    changes = states.select("report_date", F.explode(moves).alias("move")).groupBy("move.sales_month", "report_date").agg(
        F.sum("move.orders").alias("orders"), F.sum("move.total").cast("decimal(38,2)").alias("revision")
    )
    # From here on there is one row per sales month and report date.
    grid = changes.groupBy("sales_month").agg(F.min("report_date").alias("start")).select(
        "sales_month", F.explode(F.sequence("start", F.lit(last), F.expr("INTERVAL 1 MONTH"))).alias("report_date")
    )
    to_date = Window.partitionBy("sales_month").orderBy("report_date").rowsBetween(Window.unboundedPreceding, 0)
    revision = F.coalesce("revision", F.lit(0).cast("decimal(38,2)"))
    return grid.join(changes, ["sales_month", "report_date"], "left").select(
        "sales_month", "report_date", F.coalesce(F.sum("orders").over(to_date), F.lit(0)).cast("bigint").alias("orders"),
        F.sum(revision).over(to_date).cast("decimal(38,2)").alias("revenue"), revision.alias("revision"),
    )


def monthly_sales_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partner sales per month as known at every later month end."""
    return sales_restatements(feed(spark, tables_dir, ORDERS_MAPPING))
