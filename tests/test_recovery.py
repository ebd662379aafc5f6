"""Recovery and edge cases of load runs, on made-up partner orders."""

import datetime as dt
import logging
import uuid
from contextlib import contextmanager

from pyspark.sql import functions as F

from quayside.plans import loads as L
from quayside.plans import reports
from quayside.plans.registry import run_registered_sources
from quayside.specs import ORDER_FEED_SCHEMA, ORDERS_MAPPING, SOURCE_SPECS_SCHEMA
from tests.test_loads import D, feed_row, make_warehouse


@contextmanager
def stages_run(spark):
    """Counts the stages of the jobs started within; a shuffle adds one."""
    group, tracker = uuid.uuid4().hex, spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup(group, group)
    yield lambda: sum(len(tracker.getJobInfo(job).stageIds) for job in tracker.getJobIdsForGroup(group))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def feed(spark, *rows):
    return spark.createDataFrame(list(rows), ORDER_FEED_SCHEMA)


def revisions(wh, source="partner"):
    return {r["order_id"]: r["rev"] for r in wh.read_table("orders").where(F.col("source_id") == source).collect()}


def test_a_stopped_run_never_overwrites_a_later_one(spark):
    wh = make_warehouse(spark)
    first = feed_row("1", D(2024, 3, 1))
    L.incremental_load(wh, feed(spark, first), ORDERS_MAPPING, "partner", run_time=D(2024, 3, 2), stop_before_log=True)
    later = feed(spark, first, feed_row("1", D(2024, 3, 2), rev=2), feed_row("2", D(2024, 3, 2)))
    L.incremental_load(wh, later, ORDERS_MAPPING, "partner", run_time=D(2024, 3, 3))
    assert L.resume_pending(wh) == []
    assert revisions(wh) == {1: 2, 2: 1}


def test_an_interrupted_full_reload_drops_rows_absent_from_it(spark):
    wh = make_warehouse(spark)
    L.add_source(wh, feed(spark, feed_row("1", D(2023, 3, 1), placed="01.03.2023"), feed_row("2", D(2024, 3, 1))), ORDERS_MAPPING, "partner")
    stopped = L.full_reload(wh, feed(spark, feed_row("2", D(2024, 3, 1))), ORDERS_MAPPING, "partner", stop_before_log=True)
    assert L.resume_pending(wh) == [stopped.load_id]
    assert revisions(wh) == {2: 1}


def test_a_load_of_another_source_does_not_hide_a_stopped_one(spark):
    wh = make_warehouse(spark)
    L.add_source(wh, feed(spark, feed_row("1", D(2024, 3, 1))), ORDERS_MAPPING, "partner")
    stopped = L.full_reload(wh, feed(spark, feed_row("2", D(2024, 3, 1))), ORDERS_MAPPING, "partner", stop_before_log=True)
    L.add_source(wh, feed(spark, feed_row("5", D(2024, 3, 1))), ORDERS_MAPPING, "outlet")
    assert L.resume_pending(wh) == [stopped.load_id]
    assert revisions(wh) == {2: 1} and revisions(wh, "outlet") == {5: 1}


def test_staged_partitions_are_published_without_a_shuffle(spark):
    wh = make_warehouse(spark)
    rows = spark.range(200).selectExpr("'partner' source_id", "id order_id", "id customer_id", "id product_id", "'DONE' status", "cast(1 as decimal(18,2)) total", "date'2024-01-01' order_date", "date'2024-01-01' done_date", "cast(2020 + id % 3 as int) order_year", "timestamp_ntz'2024-01-01 00:00:00' changed_at", "1 rev", "cast(5 as bigint) load_id")
    staged = wh.stage(rows.repartition(4), 5, "table", ("source_id", "order_year"))
    assert len(staged.inputFiles()) == 3  # one well-sized file per partition, not one per task
    with stages_run(spark) as stages:
        wh.publish("orders", staged)
    assert stages() == 1
    assert len(revisions(wh)) == 200


def test_a_backfill_clears_a_partition_that_the_feed_no_longer_fills(spark):
    wh = make_warehouse(spark)
    L.add_source(wh, feed(spark, feed_row("1", D(2024, 3, 1))), ORDERS_MAPPING, "partner")
    L.backfill_partition(wh, feed(spark), ORDERS_MAPPING, "partner", {"order_year": 2024})
    assert revisions(wh) == {}


def test_sources_with_equal_file_names_both_load(spark):
    wh = make_warehouse(spark)
    for source in ("partner", "outlet"):
        L.load_new_files(wh, feed(spark, feed_row("1", D(2024, 3, 1))), ORDERS_MAPPING, source)
        assert revisions(wh, source) == {1: 1}


def test_a_change_time_in_the_future_does_not_stop_later_increments(spark):
    wh = make_warehouse(spark)
    old = (feed_row("1", D(2024, 3, 1)), feed_row("2", D(2099, 1, 1)))
    L.add_source(wh, feed(spark, *old), ORDERS_MAPPING, "partner", started_at=D(2024, 3, 2))
    L.incremental_load(wh, feed(spark, *old, feed_row("3", D(2024, 3, 3))), ORDERS_MAPPING, "partner", run_time=D(2024, 3, 4))
    assert revisions(wh) == {1: 1, 2: 1, 3: 1}
    assert wh.watermark("partner", "orders") == D(2099, 1, 1)


def test_registered_sources_append_and_fail_apart(spark, caplog):
    wh = make_warehouse(spark)
    columns = ["source_id", "order_year"]
    rows = [
        (1, "partner", "orders", "parquet", "partner", ["order_no"], ["changed_at", "rev"], columns, "changed_at", 7, "append", True, D(2024, 1, 1)),
        (2, "partner", "returns", "parquet", "returns", ["order_no"], ["changed_at", "rev"], columns, "changed_at", 7, "upsert", True, D(2024, 1, 1)),
    ]
    spark.createDataFrame(rows, SOURCE_SPECS_SCHEMA).write.mode("overwrite").parquet(wh._path("source_specs"))
    landing = f"{wh.root}/landing"
    feed(spark, feed_row("1", D(2024, 3, 1))).write.parquet(f"{landing}/partner")
    with caplog.at_level(logging.ERROR):
        kinds = {r["table_name"]: r["run_kind"] for r in run_registered_sources(wh, landing, {("partner", "orders"): ORDERS_MAPPING}).collect()}
    assert kinds == {"orders": "add", "returns": "failed"}
    assert "returns of source partner failed" in caplog.text
    feed(spark, feed_row("1", D(2024, 3, 2), rev=2), feed_row("2", D(2024, 3, 2))).write.mode("append").parquet(f"{landing}/partner")
    run_registered_sources(wh, landing, {("partner", "orders"): ORDERS_MAPPING}).collect()
    assert revisions(wh) == {1: 1, 2: 1}


def test_gaps_and_averages_are_exact(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        late = reports.late_rows(feed(spark, feed_row("1", D(2024, 3, 1), received=D(2024, 3, 11)))).first()
        assert late["max_late_seconds"] == 10 * 86_400
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    orders = spark.range(10_001).select(
        F.lit("core").alias("source_id"), F.lit(1).alias("customer_id"), F.lit(1).alias("product_id"), F.lit("DONE").alias("status"),
        F.when(F.col("id") == 0, 50).otherwise(0).cast("decimal(18,2)").alias("total"), F.lit(dt.date(2024, 1, 1)).alias("order_date"),
    )
    products = spark.createDataFrame([("core", 1, "toys")], "source_id string, product_id int, category string")
    assert str(reports.monthly_customer_report(orders, products).first()["avg_order"]) == "0.00"
