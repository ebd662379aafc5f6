"""What the persons behind the customers of all sources order, spend and owe."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.plans.jobs import PARTNER, feed, table
from quayside.plans.payments import reconcile_order_payments
from quayside.plans.persons import cross_source_customer_match
from quayside.plans.reports import latest_orders
from quayside.specs import ORDERS_MAPPING

CANCELLED = "CANCELLED"


def _all_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The orders of every source, the partner's as its feed last had them."""
    columns = ["source_id", "order_id", "customer_id", "status", "total", "order_date"]
    stored = table(spark, tables_dir, "wh_orders").where(F.col("source_id") != PARTNER)
    return stored.select(*columns).unionByName(latest_orders(feed(spark, tables_dir, ORDERS_MAPPING)).select(*columns))


def _with_person(by_customer: DataFrame, persons: DataFrame) -> DataFrame:
    """Rows of known customers with their person; rows of unknown customers are left out."""
    members = persons.select("person", F.explode("members").alias("member"))
    return by_customer.withColumn("member", F.concat_ws(":", "source_id", F.col("customer_id").cast("string"))).join(members, "member")


def person_overview(persons: DataFrame, orders: DataFrame, balances: DataFrame) -> DataFrame:
    """One row per person: orders, sums, first and last order, the source that brought them and what they owe.

    Orders are summed up per customer before they meet the persons, so a customer with very many
    orders is a few partial sums and no large group.
    """
    zero = F.lit(0).cast("decimal(38,2)")
    owed = balances.where(F.col("source_id") != PARTNER).select("source_id", "order_id", "balance")
    by_customer = orders.join(owed, ["source_id", "order_id"], "left").groupBy("source_id", "customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(F.when(F.col("status") != CANCELLED, F.col("total"))).alias("spent"),
        F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order"), F.sum("balance").alias("balance"),
    )
    sums = _with_person(by_customer, persons).groupBy("person").agg(
        F.sum("orders").alias("orders"), F.sum("spent").alias("spent"), F.min(F.struct("first_order", "source_id")).alias("first"),
        F.max("last_order").alias("last_order"), F.sum("balance").alias("balance"),
    )
    sources = F.array_sort(F.array_distinct(F.transform("members", lambda m: F.regexp_replace(m, ":[^:]*$", ""))))
    return persons.select("person", "full_name", sources.alias("sources")).join(sums, "person", "left").select(
        "person", "full_name", "sources", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.col("spent").cast("decimal(38,2)"), zero).alias("spent"), F.col("first.first_order").alias("first_order"), "last_order",
        F.col("first.source_id").alias("first_source"), F.coalesce(F.col("balance").cast("decimal(38,2)"), zero).alias("balance"),
    )


def retention(persons: DataFrame, orders: DataFrame) -> DataFrame:
    """Per month and source of the first order: who orders again in later months, and who from another source."""
    by_customer = orders.where(F.col("status") != CANCELLED).groupBy("source_id", "customer_id", F.trunc("order_date", "month").alias("month")).agg(
        F.min("order_date").alias("first_order"), F.sum("total").alias("spent")
    )
    monthly = _with_person(by_customer, persons).groupBy("person", "month", "source_id").agg(F.min("first_order").alias("first_order"), F.sum("spent").alias("spent"))
    # A person has at most one row per month and source here.
    first = F.min(F.struct("first_order", "source_id")).over(Window.partitionBy("person"))
    placed = monthly.withColumn("first", first).groupBy("person", "month", "first").agg(
        F.max((F.col("source_id") != F.col("first.source_id")).cast("int")).alias("moved"), F.sum("spent").alias("spent")
    )
    cohort_month = F.trunc("first.first_order", "month")
    later = (F.year("month") - F.year(cohort_month)) * 12 + F.month("month") - F.month(cohort_month)
    cohorts = placed.groupBy(cohort_month.alias("cohort_month"), F.col("first.source_id").alias("first_source"), later.cast("int").alias("months_later")).agg(
        F.count(F.lit(1)).alias("active"), F.sum("moved").alias("moved"), F.sum("spent").cast("decimal(38,2)").alias("spent")
    )
    # Everybody orders in the month they are counted from.
    size = F.max(F.when(F.col("months_later") == 0, F.col("active"))).over(Window.partitionBy("cohort_month", "first_source"))
    return cohorts.select("cohort_month", "first_source", "months_later", size.alias("persons"), "active", "moved", "spent")


def customer_360(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per person across all sources."""
    return person_overview(cross_source_customer_match(spark, tables_dir), _all_orders(spark, tables_dir), reconcile_order_payments(spark, tables_dir))


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons followed from the month and source of their first order."""
    return retention(cross_source_customer_match(spark, tables_dir), _all_orders(spark, tables_dir))
