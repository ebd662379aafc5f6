"""Runnable jobs over a folder of exported tables: each takes ``(spark, tables_dir)``.

``tables_dir`` holds one Parquet table per name: the partner landing feeds
(``order_feed``, ``client_feed``, ``item_feed``), the warehouse tables as they stand
(``wh_orders``, ``wh_customers``, ``wh_products``) and the load state (``load_log``,
``source_specs``). Jobs that write lay the warehouse out in a fresh store under the
session's checkpoint folder, run the loads there and return what they read back, so the
exported tables are never modified.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.changes import ts_literal, upsert
from quayside.operators.mapping import annotate
from quayside.plans import loads as L
from quayside.session import spread, work_dir
from quayside.sources.feeds import read_feed
from quayside.sources.warehouse import Warehouse
from quayside.specs import (
    CUSTOMERS_MAPPING,
    FEED_TABLES,
    ORDERS_MAPPING,
    PRODUCTS_MAPPING,
    WAREHOUSE_TABLES,
    FeedMapping,
)

PARTNER = "partner"

# Schedule of the two-run partner load: run 1 and run 2 start at these times.
RUN_1 = _dt.datetime(2024, 7, 1)
RUN_2 = _dt.datetime(2025, 6, 1)
# Upper bound that holds back far-future change times.
FAR_FUTURE_BOUND = _dt.datetime(2025, 6, 1)
# Year reloaded by the backfill job.
BACKFILL_YEAR = 2023
# Last file of the first file-based run; names compare as text.
FIRST_FILE_BATCH_END = "orders_20240630.csv"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def feed(spark: SparkSession, tables_dir: str, mapping: FeedMapping) -> DataFrame:
    """The landing feed of a mapping, read under its declared schema."""
    path = f"{tables_dir.rstrip('/')}/{FEED_TABLES[mapping.table_name]}.parquet"
    return spread(read_feed(spark, path, mapping.feed_schema))


def open_warehouse(spark: SparkSession, tables_dir: str, purpose: str, tables=("orders",)) -> Warehouse:
    """A fresh warehouse store holding the exported tables, under the checkpoint folder."""
    root = work_dir(spark, purpose)
    exported = {t: table(spark, tables_dir, WAREHOUSE_TABLES[t].name) for t in tables}
    return Warehouse.create(
        spark, root, exported, table(spark, tables_dir, "load_log"), table(spark, tables_dir, "source_specs")
    )


def _partner_rows(wh: Warehouse, table_name: str) -> DataFrame:
    return wh.read_table(table_name).where(F.col("source_id") == PARTNER)


# ----------------------------------------------------------------------- adding a source


def _add(spark: SparkSession, tables_dir: str, mapping: FeedMapping, purpose: str) -> DataFrame:
    wh = open_warehouse(spark, tables_dir, purpose, (mapping.table_name,))
    L.add_source(wh, feed(spark, tables_dir, mapping), mapping, PARTNER)
    return wh.read_table(mapping.table_name)


def add_source_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """wh_orders after adding the partner order feed as a new source."""
    return _add(spark, tables_dir, ORDERS_MAPPING, "add-orders")


def add_source_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """wh_customers after adding partner clients as a new source."""
    return _add(spark, tables_dir, CUSTOMERS_MAPPING, "add-customers")


def add_source_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """wh_products after adding partner items as a new source."""
    return _add(spark, tables_dir, PRODUCTS_MAPPING, "add-products")


# ------------------------------------------------------------------ incremental loads


def two_runs(wh: Warehouse, spark: SparkSession, tables_dir: str, mapping: FeedMapping, **run2) -> tuple:
    """The scheduled partner load: run 1 at RUN_1 (no watermark yet), run 2 at RUN_2."""
    src = feed(spark, tables_dir, mapping)
    first = L.incremental_load(wh, src, mapping, PARTNER, run_time=RUN_1)
    second = L.incremental_load(wh, src, mapping, PARTNER, run_time=RUN_2, **run2)
    return first, second


def _incremental(spark: SparkSession, tables_dir: str, mapping: FeedMapping, purpose: str) -> DataFrame:
    wh = open_warehouse(spark, tables_dir, purpose, (mapping.table_name,))
    two_runs(wh, spark, tables_dir, mapping)
    return wh.read_table(mapping.table_name)


def incremental_load_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """wh_orders after the two scheduled partner order runs."""
    return _incremental(spark, tables_dir, ORDERS_MAPPING, "incr-orders")


def incremental_load_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """wh_customers after the two scheduled partner client runs."""
    return _incremental(spark, tables_dir, CUSTOMERS_MAPPING, "incr-customers")


def incremental_load_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """wh_products after the two scheduled partner item runs."""
    return _incremental(spark, tables_dir, PRODUCTS_MAPPING, "incr-products")


def full_reload_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """wh_orders after the two scheduled runs and a full reload of the partner partitions."""
    wh = open_warehouse(spark, tables_dir, "reload-orders")
    two_runs(wh, spark, tables_dir, ORDERS_MAPPING)
    L.full_reload(wh, feed(spark, tables_dir, ORDERS_MAPPING), ORDERS_MAPPING, PARTNER)
    return wh.read_table("orders")


# ------------------------------------------------------------- inspecting single runs


def _run_changes(wh: Warehouse, result: L.LoadResult, run: int | None = None) -> DataFrame:
    """Keys per change type of one run, read from its staged batch."""
    counts = wh.staged(result.load_id, "batch").groupBy("change_type").agg(F.count(F.lit(1)).alias("keys"))
    if run is not None:
        counts = counts.select(F.lit(run).cast("int").alias("run"), "change_type", "keys")
    return counts


def _extract_counts(wh: Warehouse, result: L.LoadResult) -> DataFrame:
    """Rows a run extracted and rejected, read from its staged extract."""
    return wh.staged(result.load_id, "extract").agg(
        F.count(F.lit(1)).alias("rows_extracted"),
        F.count(F.when(F.size("reasons") > 0, 1)).alias("rows_rejected"),
    )


def classify_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run 2's keys labelled against the table as run 1 left it."""
    wh = open_warehouse(spark, tables_dir, "classify")
    src = feed(spark, tables_dir, ORDERS_MAPPING)
    L.incremental_load(wh, src, ORDERS_MAPPING, PARTNER, run_time=RUN_1)
    second = L.incremental_load(wh, src, ORDERS_MAPPING, PARTNER, run_time=RUN_2)
    return wh.staged(second.load_id, "batch").select(
        "order_id", "change_type",
        F.col("changed_at").alias("batch_changed_at"), F.col("rev").alias("batch_rev"),
        "target_changed_at", "target_rev",
    )


def upsert_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run 2's batch applied with the upsert operator to the table after run 1 (nothing written)."""
    wh = open_warehouse(spark, tables_dir, "upsert")
    src = feed(spark, tables_dir, ORDERS_MAPPING)
    L.incremental_load(wh, src, ORDERS_MAPPING, PARTNER, run_time=RUN_1)
    classified = L.plan_increment(wh, src, ORDERS_MAPPING, PARTNER, run_time=RUN_2)
    return upsert(wh.read_table("orders"), classified, WAREHOUSE_TABLES["orders"].key)


def touched_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partitions that run 2 writes, with inserted and updated keys per partition."""
    wh = open_warehouse(spark, tables_dir, "touched")
    _, second = two_runs(wh, spark, tables_dir, ORDERS_MAPPING)
    batch = wh.staged(second.load_id, "batch").where(F.col("change_type").isin("insert", "update"))
    return batch.groupBy("source_id", "order_year").agg(
        F.count(F.when(F.col("change_type") == "insert", 1)).alias("inserts"),
        F.count(F.when(F.col("change_type") == "update", 1)).alias("updates"),
    )


def change_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys per change type, with rows extracted and rejected, for both scheduled runs."""
    wh = open_warehouse(spark, tables_dir, "change-counts")
    runs = two_runs(wh, spark, tables_dir, ORDERS_MAPPING)
    frames = [
        _run_changes(wh, r, i).crossJoin(_extract_counts(wh, r))
        for i, r in enumerate(runs, start=1)
    ]
    return frames[0].unionByName(frames[1])


def record_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The load-log row that run 2 appended."""
    wh = open_warehouse(spark, tables_dir, "record-load")
    _, second = two_runs(wh, spark, tables_dir, ORDERS_MAPPING)
    return wh.load_log().where(F.col("load_id") == second.load_id).select(
        "load_id", "source_id", "table_name", "watermark", "rows_read", "rows_valid", "rows_rejected"
    )


def rerun_without_new_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A third run at the time of run 2: every key it sees is unchanged."""
    wh = open_warehouse(spark, tables_dir, "rerun")
    two_runs(wh, spark, tables_dir, ORDERS_MAPPING)
    third = L.incremental_load(wh, feed(spark, tables_dir, ORDERS_MAPPING), ORDERS_MAPPING, PARTNER, run_time=RUN_2)
    return _run_changes(wh, third)


def replay_older_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run 1's rows applied again after run 2: keys are only unchanged or stale."""
    wh = open_warehouse(spark, tables_dir, "replay")
    first, _ = two_runs(wh, spark, tables_dir, ORDERS_MAPPING)
    replay = L.replay_run(wh, first.load_id, ORDERS_MAPPING, PARTNER)
    return _run_changes(wh, replay)


def resume_after_interrupted_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run 1 stops after staging and a partial publish; the retry republishes, then run 2 runs."""
    wh = open_warehouse(spark, tables_dir, "resume")
    src = feed(spark, tables_dir, ORDERS_MAPPING)
    stopped = L.incremental_load(wh, src, ORDERS_MAPPING, PARTNER, run_time=RUN_1, stop_before_log=True)
    staged = wh.read_staged(stopped.load_id, "table", WAREHOUSE_TABLES["orders"].schema)
    if stopped.touched:
        first_partition = L.partition_filter(WAREHOUSE_TABLES["orders"].partition_by, stopped.touched[:1])
        wh.publish("orders", staged.where(first_partition))
    L.resume_pending(wh)
    L.incremental_load(wh, src, ORDERS_MAPPING, PARTNER, run_time=RUN_2)
    return wh.read_table("orders")


def write_table_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partner rows published twice onto the stored table; only their partitions change."""
    wh = open_warehouse(spark, tables_dir, "write-partitions")
    load_id = wh.next_load_id()
    rows = L.batch_of(annotate(feed(spark, tables_dir, ORDERS_MAPPING), ORDERS_MAPPING, PARTNER), ORDERS_MAPPING, load_id)
    staged = wh.stage(rows, load_id, "table", WAREHOUSE_TABLES["orders"].partition_by)
    wh.publish("orders", staged)
    wh.publish("orders", staged)
    return wh.read_table("orders")


def backfill_order_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After adding the source, reload partition (partner, BACKFILL_YEAR) from the whole feed."""
    wh = open_warehouse(spark, tables_dir, "backfill")
    src = feed(spark, tables_dir, ORDERS_MAPPING)
    L.add_source(wh, src, ORDERS_MAPPING, PARTNER)
    L.backfill_partition(wh, src, ORDERS_MAPPING, PARTNER, {"source_id": PARTNER, "order_year": BACKFILL_YEAR})
    return _partner_rows(wh, "orders").where(F.col("order_year") == BACKFILL_YEAR)


def far_future_guard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the source with an upper bound; rows changed after it are held back for later runs."""
    wh = open_warehouse(spark, tables_dir, "far-future")
    src = feed(spark, tables_dir, ORDERS_MAPPING)
    L.add_source(wh, src, ORDERS_MAPPING, PARTNER, upper=FAR_FUTURE_BOUND)
    return src.where(F.col("changed_at") > ts_literal(FAR_FUTURE_BOUND)).select(
        "order_no", "changed_at", "rev", "received_at", "file_name"
    )


def source_contribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, total and customers per source once the partner source is added."""
    orders = add_source_orders(spark, tables_dir)
    return orders.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total").cast("decimal(38,2)").alias("total"),
        F.countDistinct("customer_id").alias("customers"),
    )


def source_vs_warehouse_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order month, the feed's latest orders against the partner rows the add wrote."""
    from quayside.plans.reports import latest_orders

    expected = latest_orders(feed(spark, tables_dir, ORDERS_MAPPING))
    actual = add_source_orders(spark, tables_dir).where(F.col("source_id") == PARTNER)

    def monthly(df: DataFrame, prefix: str) -> DataFrame:
        return df.groupBy(F.trunc("order_date", "month").alias("order_month")).agg(
            F.count(F.lit(1)).alias(f"{prefix}_orders"), F.sum("total").cast("decimal(38,2)").alias(f"{prefix}_total")
        )

    joined = monthly(expected, "feed").join(monthly(actual, "table"), "order_month", "full")
    zero = F.lit(0).cast("decimal(38,2)")
    out = joined.select(
        "order_month",
        F.coalesce("feed_orders", F.lit(0)).alias("feed_orders"),
        F.coalesce("feed_total", zero).alias("feed_total"),
        F.coalesce("table_orders", F.lit(0)).alias("table_orders"),
        F.coalesce("table_total", zero).alias("table_total"),
    )
    return out.withColumn(
        "matches", (F.col("feed_orders") == F.col("table_orders")) & (F.col("feed_total") == F.col("table_total"))
    )


def _partner_versions(df: DataFrame, prefix: str) -> DataFrame:
    return df.where(F.col("source_id") == PARTNER).select(
        "order_id", *[F.col(c).alias(f"{prefix}_{c}") for c in ("changed_at", "rev", "status", "total")]
    )


def incremental_vs_full_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose partner row differs between the scheduled runs and a full reload."""
    incr = incremental_load_orders(spark, tables_dir)
    wh = open_warehouse(spark, tables_dir, "full-reload")
    L.full_reload(wh, feed(spark, tables_dir, ORDERS_MAPPING), ORDERS_MAPPING, PARTNER)
    joined = _partner_versions(incr, "incr").join(_partner_versions(wh.read_table("orders"), "full"), "order_id", "full")
    differs = F.lit(False)
    for c in ("changed_at", "rev", "status", "total"):
        differs = differs | ~F.col(f"incr_{c}").eqNullSafe(F.col(f"full_{c}"))
    return joined.where(differs).select("order_id", "incr_changed_at", "incr_rev", "full_changed_at", "full_rev")


def strict_watermark_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys that end up wrong or missing when run 2 extracts strictly after the watermark.

    Both variants of run 2 start from what run 1 left, so run 1 is done once. The strict one
    runs on a copy of the partner's rows, which are all that a load of this source reads or changes.
    """
    wh = open_warehouse(spark, tables_dir, "lookback")
    src = feed(spark, tables_dir, ORDERS_MAPPING)
    L.incremental_load(wh, src, ORDERS_MAPPING, PARTNER, run_time=RUN_1)
    after_run_1 = {"orders": _partner_rows(wh, "orders")}
    strict = Warehouse.create(spark, work_dir(spark, "strict"), after_run_1, wh.load_log(), wh.source_specs())
    L.incremental_load(wh, src, ORDERS_MAPPING, PARTNER, run_time=RUN_2)
    L.incremental_load(strict, src, ORDERS_MAPPING, PARTNER, run_time=RUN_2, strict_after_watermark=True)
    a = _partner_rows(strict, "orders").select(
        "order_id", F.col("changed_at").alias("strict_changed_at"), F.col("rev").alias("strict_rev")
    )
    b = _partner_rows(wh, "orders").select(
        "order_id", F.col("changed_at").alias("lookback_changed_at"), F.col("rev").alias("lookback_rev")
    )
    joined = a.join(b, "order_id", "full")
    differs = ~F.col("strict_changed_at").eqNullSafe(F.col("lookback_changed_at")) | ~F.col("strict_rev").eqNullSafe(
        F.col("lookback_rev")
    )
    return joined.where(differs).select("order_id", "strict_changed_at", "strict_rev", "lookback_changed_at", "lookback_rev")


def add_partner_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add clients, then items, then orders; one summary row per table with orphan references."""
    wh = open_warehouse(spark, tables_dir, "add-partner", ("customers", "products", "orders"))
    ids = []
    for mapping in (CUSTOMERS_MAPPING, PRODUCTS_MAPPING, ORDERS_MAPPING):
        ids.append(L.add_source(wh, feed(spark, tables_dir, mapping), mapping, PARTNER).load_id)
    orders = _partner_rows(wh, "orders")
    known_c = _partner_rows(wh, "customers").select("customer_id", F.lit(True).alias("_c"))
    known_p = _partner_rows(wh, "products").select("product_id", F.lit(True).alias("_p"))
    orphans = (
        orders.join(known_c, "customer_id", "left").join(known_p, "product_id", "left")
        .where(F.col("_c").isNull() | F.col("_p").isNull())
        .agg(F.count(F.lit(1)).alias("orphan_refs"))
        .select(F.lit("orders").alias("table_name"), "orphan_refs")
    )
    added = [
        _partner_rows(wh, t).agg(F.count(F.lit(1)).alias("keys_added")).select(F.lit(t).alias("table_name"), "keys_added")
        for t in ("customers", "products", "orders")
    ]
    keys = added[0].unionByName(added[1]).unionByName(added[2])
    log = wh.load_log().where(F.col("load_id").isin(ids)).select("table_name", "rows_read", "rows_rejected", "watermark")
    return (
        log.join(keys, "table_name")
        .join(orphans, "table_name", "left")
        .select(
            "table_name", "rows_read", "rows_rejected", "keys_added", "watermark",
            F.coalesce("orphan_refs", F.lit(0)).cast("bigint").alias("orphan_refs"),
        )
    )


def file_based_increments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load by delivery file: files up to FIRST_FILE_BATCH_END, then the rest, then a no-op rerun."""
    wh = open_warehouse(spark, tables_dir, "files")
    src = feed(spark, tables_dir, ORDERS_MAPPING)
    L.load_new_files(wh, src, ORDERS_MAPPING, PARTNER, last_file=FIRST_FILE_BATCH_END)
    L.load_new_files(wh, src, ORDERS_MAPPING, PARTNER)
    L.load_new_files(wh, src, ORDERS_MAPPING, PARTNER)
    return _partner_rows(wh, "orders")


# Daily schedule caught up by the catch-up job: every midnight between these dates.
CATCHUP_FIRST_RUN = _dt.datetime(2023, 1, 2)
CATCHUP_LAST_RUN = _dt.datetime(2025, 6, 1)


def daily_catchup_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partner order rows after the daily runs from CATCHUP_FIRST_RUN to CATCHUP_LAST_RUN."""
    from quayside.plans.catchup import catch_up

    wh = open_warehouse(spark, tables_dir, "catch-up")
    catch_up(wh, feed(spark, tables_dir, ORDERS_MAPPING), ORDERS_MAPPING, PARTNER, CATCHUP_FIRST_RUN, CATCHUP_LAST_RUN)
    return _partner_rows(wh, "orders")


def catchup_run_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The load-log rows of the daily catch-up: one per scheduled run."""
    from quayside.plans.catchup import catch_up

    wh = open_warehouse(spark, tables_dir, "catch-up-log")
    result = catch_up(
        wh, feed(spark, tables_dir, ORDERS_MAPPING), ORDERS_MAPPING, PARTNER, CATCHUP_FIRST_RUN, CATCHUP_LAST_RUN
    )
    return wh.load_log().where(F.col("load_id") >= result.first_load_id).select(
        "load_id",
        F.col("started_at").cast("date").alias("run_date"),
        "watermark", "rows_read", "rows_valid", "rows_rejected",
    )
