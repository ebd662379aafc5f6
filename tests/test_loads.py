"""Load runs against a small made-up warehouse: laws of adding, incremental loads and recovery."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from quayside.plans import jobs
from quayside.plans import loads as L
from quayside.session import work_dir
from quayside.sources.warehouse import Warehouse
from quayside.specs import LOAD_LOG_SCHEMA, ORDER_FEED_SCHEMA, ORDERS_MAPPING, SOURCE_SPECS_SCHEMA

D = dt.datetime


def feed_row(no, changed, rev=1, amount="10.00", placed="01.03.2024", received=None, state="created", client="7"):
    # Made-up partner order rows.
    return (no, client, "5", state, amount, placed, None, changed, rev, None, received or changed, "orders_x.csv")


def make_warehouse(spark, lookback=7):
    core = spark.createDataFrame(
        [("core", 1, 7, 5, "DONE", 3, dt.date(2023, 1, 2), None, 2023, D(2023, 1, 2), 1, 10),
         ("core", 2, 8, 5, "CREATED", 4, dt.date(2024, 1, 2), None, 2024, D(2024, 1, 2), 1, 10)],
        "source_id string, order_id long, customer_id long, product_id long, status string, total int, "
        "order_date date, done_date date, order_year int, changed_at timestamp_ntz, rev int, load_id long",
    )
    log = spark.createDataFrame(
        [(10, "core", "orders", D(2024, 1, 2), 2, 2, 0, D(2024, 1, 3), D(2024, 1, 3))], LOAD_LOG_SCHEMA
    )
    specs = spark.createDataFrame(
        [(1, "partner", "orders", "csv", "landing/partner/orders/", ["order_no"], ["changed_at", "rev"],
          ["source_id", "order_year"], "changed_at", lookback, "upsert", True, D(2024, 1, 1))],
        SOURCE_SPECS_SCHEMA,
    )
    return Warehouse.create(spark, work_dir(spark, "test-" + uuid.uuid4().hex[:6]), {"orders": core}, log, specs)


def partner(wh):
    return sorted(tuple(r) for r in wh.read_table("orders").where("source_id = 'partner'").drop("load_id").collect())


def test_adding_a_source_keeps_other_rows_and_is_refused_twice(spark):
    wh = make_warehouse(spark)
    before = sorted(wh.read_table("orders").collect())
    rows = [feed_row("1", D(2024, 3, 1)), feed_row("1", D(2024, 3, 1)), feed_row(None, D(2024, 3, 2))]
    result = L.add_source(wh, spark.createDataFrame(rows, ORDER_FEED_SCHEMA), ORDERS_MAPPING, "partner")
    assert (result.rows_read, result.rows_valid, result.rows_rejected) == (3, 2, 1)
    table = wh.read_table("orders")
    assert sorted(table.where("source_id = 'core'").collect()) == before
    assert table.where("source_id = 'partner'").count() == 1  # partner id 1 collides with core id 1
    assert wh.read_quarantine("orders").count() == 1
    with pytest.raises(L.SourceAlreadyLoaded):
        L.add_source(wh, spark.createDataFrame(rows, ORDER_FEED_SCHEMA), ORDERS_MAPPING, "partner")


def test_incremental_runs_equal_a_full_load_when_late_rows_fit_the_lookback(spark):
    rows = [
        feed_row("1", D(2024, 3, 1), received=D(2024, 3, 1, 1)),
        feed_row("2", D(2024, 3, 5), received=D(2024, 3, 5, 1)),
        feed_row("1", D(2024, 3, 8), rev=2, state="done", received=D(2024, 3, 12)),  # late, inside the lookback
        feed_row("3", D(2024, 3, 9), received=D(2024, 3, 9, 1)),
        feed_row("4", None),  # NULL change time: rejected every run
    ]
    src = spark.createDataFrame(rows, ORDER_FEED_SCHEMA)
    inc = make_warehouse(spark)
    L.incremental_load(inc, src, ORDERS_MAPPING, "partner", run_time=D(2024, 3, 10))
    w1 = inc.watermark("partner", "orders")
    L.incremental_load(inc, src, ORDERS_MAPPING, "partner", run_time=D(2024, 4, 1))
    full = make_warehouse(spark)
    L.add_source(full, src, ORDERS_MAPPING, "partner")
    assert partner(inc) == partner(full)
    assert inc.watermark("partner", "orders") >= w1


def test_batches_over_the_broadcast_limit_load_the_same_through_the_shuffle_join(spark, monkeypatch):
    rows = [feed_row("1", D(2024, 3, 1)), feed_row("2", D(2024, 3, 2)), feed_row("1", D(2024, 3, 3), rev=2),
            feed_row("3", D(2024, 3, 4), rev=1), feed_row("2", D(2024, 3, 2))]
    src = spark.createDataFrame(rows, ORDER_FEED_SCHEMA)

    def two_runs():
        wh = make_warehouse(spark)
        L.incremental_load(wh, src.where("rev = 1"), ORDERS_MAPPING, "partner", run_time=D(2024, 4, 1))
        second = L.incremental_load(wh, src, ORDERS_MAPPING, "partner", run_time=D(2024, 4, 2))
        return partner(wh), dict(second.changes)

    broadcast = two_runs()
    monkeypatch.setattr(L, "BROADCAST_KEYS_LIMIT", 0)
    stored = spark.createDataFrame([(1,)], "order_id long")
    assert L.prune_to_keys(stored, stored, ("order_id",), 1) is stored
    assert two_runs() == broadcast


def test_rerun_and_replay_change_nothing(spark):
    rows = [feed_row("1", D(2024, 3, 1)), feed_row("1", D(2024, 3, 2), rev=2), feed_row("2", D(2024, 3, 3))]
    src = spark.createDataFrame(rows, ORDER_FEED_SCHEMA)
    wh = make_warehouse(spark)
    first = L.incremental_load(wh, src.where("rev = 1"), ORDERS_MAPPING, "partner", run_time=D(2024, 4, 1))
    L.incremental_load(wh, src, ORDERS_MAPPING, "partner", run_time=D(2024, 4, 1))
    table, mark = partner(wh), wh.watermark("partner", "orders")
    again = L.incremental_load(wh, src, ORDERS_MAPPING, "partner", run_time=D(2024, 4, 1))
    assert set(again.changes) == {"unchanged"}
    replay = L.replay_run(wh, first.load_id, ORDERS_MAPPING, "partner")
    assert set(replay.changes) <= {"unchanged", "stale"}
    assert partner(wh) == table and wh.watermark("partner", "orders") == mark


def test_empty_increment_keeps_the_watermark(spark):
    wh = make_warehouse(spark)
    src = spark.createDataFrame([feed_row("1", D(2024, 3, 1))], ORDER_FEED_SCHEMA)
    L.incremental_load(wh, src, ORDERS_MAPPING, "partner", run_time=D(2024, 4, 1))
    mark = wh.watermark("partner", "orders")
    empty = spark.createDataFrame([], ORDER_FEED_SCHEMA)
    result = L.incremental_load(wh, empty, ORDERS_MAPPING, "partner", run_time=D(2024, 5, 1))
    assert result.rows_read == 0 and result.watermark == mark
    only_rejects = spark.createDataFrame([feed_row(None, D(2024, 4, 2))], ORDER_FEED_SCHEMA)
    result = L.incremental_load(wh, only_rejects, ORDERS_MAPPING, "partner", run_time=D(2024, 5, 1))
    assert (result.rows_read, result.rows_rejected, result.watermark) == (1, 1, mark)


def test_interrupted_run_is_republished_not_recomputed(spark):
    rows = [feed_row(str(i), D(2024, 3, 1 + i)) for i in range(1, 6)]
    src = spark.createDataFrame(rows, ORDER_FEED_SCHEMA)
    ref = make_warehouse(spark)
    L.incremental_load(ref, src, ORDERS_MAPPING, "partner", run_time=D(2024, 4, 1))
    wh = make_warehouse(spark)
    stopped = L.incremental_load(wh, src, ORDERS_MAPPING, "partner", run_time=D(2024, 4, 1), stop_before_log=True)
    assert wh.watermark("partner", "orders") is None  # nothing logged yet
    assert [r.load_id for r in wh.pending_runs()] == [stopped.load_id]
    assert L.resume_pending(wh) == [stopped.load_id]
    assert L.resume_pending(wh) == []
    assert partner(wh) == partner(ref)
    assert wh.load_log().where("source_id = 'partner'").count() == 1
    assert wh.read_quarantine("orders").count() == 0


def _files(root):
    out = {}
    for d, _, names in os.walk(root):
        for n in names:
            if n.endswith(".parquet"):
                p = os.path.join(d, n)
                out[p] = os.stat(p).st_mtime_ns
    return out


def test_untouched_partitions_keep_their_files_and_moved_keys_leave_old_partitions(spark):
    wh = make_warehouse(spark)
    core_dir = os.path.join(wh.table_path("orders"), "source_id=core")
    before = _files(core_dir)
    src = spark.createDataFrame(
        [feed_row("1", D(2024, 3, 1), placed="01.03.2024"), feed_row("2", D(2024, 3, 1), placed="01.03.2023")],
        ORDER_FEED_SCHEMA,
    )
    L.incremental_load(wh, src, ORDERS_MAPPING, "partner", run_time=D(2024, 4, 1))
    assert _files(core_dir) == before
    # Key 2 moves from 2023 to 2024 with a later revision.
    moved = spark.createDataFrame([feed_row("2", D(2024, 3, 5), rev=2, placed="02.03.2024")], ORDER_FEED_SCHEMA)
    L.incremental_load(wh, moved, ORDERS_MAPPING, "partner", run_time=D(2024, 4, 2))
    rows = wh.read_table("orders").where("source_id = 'partner'").collect()
    assert sorted((r.order_id, r.order_year) for r in rows) == [(1, 2024), (2, 2024)]
    assert _files(core_dir) == before


def test_two_payloads_with_one_version_resolve_by_the_tie_rule(spark):
    wh = make_warehouse(spark)
    rows = [feed_row("1", D(2024, 3, 1), amount="5.00"), feed_row("1", D(2024, 3, 1), amount="9.00")]
    L.add_source(wh, spark.createDataFrame(rows, ORDER_FEED_SCHEMA), ORDERS_MAPPING, "partner")
    assert [str(r.total) for r in wh.read_table("orders").where("source_id = 'partner'").collect()] == ["9.00"]


def test_file_based_loads_skip_processed_files(spark):
    wh = make_warehouse(spark)
    rows = [feed_row("1", D(2024, 3, 1)), feed_row("1", D(2024, 3, 2), rev=2)]
    src = spark.createDataFrame(rows, ORDER_FEED_SCHEMA).withColumn(
        "file_name", F.when(F.col("rev") == 1, "orders_20240301.csv").otherwise("orders_20240302.csv")
    )
    L.load_new_files(wh, src, ORDERS_MAPPING, "partner", last_file="orders_20240301.csv")
    L.load_new_files(wh, src, ORDERS_MAPPING, "partner")
    third = L.load_new_files(wh, src, ORDERS_MAPPING, "partner")
    assert third.rows_read == 0
    assert [r.rev for r in wh.read_table("orders").where("source_id = 'partner'").collect()] == [2]


def test_a_run_repeated_with_its_load_id_is_logged_once(spark):
    wh = make_warehouse(spark)
    src = spark.createDataFrame([feed_row("1", D(2024, 3, 1)), feed_row(None, D(2024, 3, 1))], ORDER_FEED_SCHEMA)
    first = L.run_load(wh, src, ORDERS_MAPPING, "partner", replace_on="order", load_id=500)
    table = partner(wh)
    again = L.run_load(wh, src, ORDERS_MAPPING, "partner", replace_on="order", load_id=500)
    assert first.load_id == again.load_id == 500
    assert wh.load_log().where("load_id = 500").count() == 1
    assert wh.read_quarantine("orders").count() == 1
    assert partner(wh) == table


def test_watermark_loss_shares_the_first_run(spark, tmp_path, monkeypatch):
    wh = make_warehouse(spark)
    feed = [
        feed_row("1", D(2024, 6, 20)),
        feed_row("2", D(2024, 6, 18), received=D(2024, 7, 5)),  # arrives after run 1, changed before its watermark
        feed_row("3", D(2024, 8, 1)),
    ]
    tables = {"order_feed": spark.createDataFrame(feed, ORDER_FEED_SCHEMA), "wh_orders": wh.read_table("orders"), "load_log": wh.load_log(), "source_specs": wh.source_specs()}
    for name, rows in tables.items():
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    runs, load = [], L.incremental_load

    def counted(*args, **options):
        runs.append((options["run_time"], options.get("strict_after_watermark", False)))
        return load(*args, **options)

    monkeypatch.setattr(L, "incremental_load", counted)
    lost = jobs.strict_watermark_loss(spark, str(tmp_path)).collect()
    assert [tuple(row) for row in lost] == [(2, None, None, D(2024, 6, 18), 1)]
    assert sorted(runs) == [(jobs.RUN_1, False), (jobs.RUN_2, False), (jobs.RUN_2, True)]
