"""Declared-schema readers fail on bad deliveries; approximate reports stay within their bounds."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from quayside.plans import reports
from quayside.plans.jobs import feed
from quayside.plans.marts import delivery_anomalies
from quayside.session import work_dir
from quayside.sources.feeds import SchemaMismatch, read_feed
from quayside.sources.warehouse import Warehouse
from quayside.specs import CLIENT_FEED_SCHEMA, ORDER_FEED_SCHEMA, ORDERS_MAPPING
from tests.conftest import duck


def test_parquet_with_a_wrong_type_is_refused(spark):
    path = work_dir(spark, "bad-parquet")
    spark.createDataFrame([("1", "x")], "order_no string, rev string").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_feed(spark, path, ORDER_FEED_SCHEMA)


@pytest.mark.parametrize("column", ["note", "received_at", "rev"])
def test_one_file_without_a_declared_column_is_refused(spark, data_root, column):
    rows = spark.read.parquet(str(data_root / "sf0.001" / "order_feed.parquet"))
    path = work_dir(spark, "deliveries")
    rows.limit(40).coalesce(1).write.parquet(path)
    rows.limit(40).coalesce(1).write.mode("append").parquet(path)
    assert read_feed(spark, path, ORDER_FEED_SCHEMA).count() == 80
    rows.limit(5).drop(column).coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch, match=column):
        read_feed(spark, path, ORDER_FEED_SCHEMA)


def test_malformed_csv_line_fails_the_run(spark, tmp_path):
    # A made-up delivery whose second data line has an unparsable rev.
    header = ",".join(ORDER_FEED_SCHEMA.fieldNames())
    good = '1,2,3,created,1.00,01.01.2024,,2024-01-01 00:00:00,1,,2024-01-01 00:00:00,f.csv'
    bad = '1,2,3,created,1.00,01.01.2024,,2024-01-01 00:00:00,one,,2024-01-01 00:00:00,f.csv'
    (tmp_path / "d.csv").write_text("\n".join([header, good, bad]) + "\n")
    with pytest.raises(Exception):
        read_feed(spark, str(tmp_path), ORDER_FEED_SCHEMA, "csv").collect()
    (tmp_path / "d.csv").write_text("\n".join([header, good, '""', good]) + "\n")
    with pytest.raises(Exception):
        read_feed(spark, str(tmp_path), ORDER_FEED_SCHEMA, "csv").collect()


def test_json_with_a_wrong_type_fails(spark, tmp_path):
    # Made-up client lines; the second has text where a number belongs.
    (tmp_path / "c.json").write_text('{"client_no": "1", "rev": 1}\n{"client_no": "2", "rev": "two"}\n')
    with pytest.raises(Exception):
        read_feed(spark, str(tmp_path), CLIENT_FEED_SCHEMA, "json").collect()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_approx_distinct_within_five_percent(spark, data_root, scale):
    tables = data_root / scale
    got = {r.column_name: r for r in reports.approx_distinct_by_column(spark, str(tables)).collect()}
    con = duck(tables)
    for c in ORDER_FEED_SCHEMA.fieldNames():
        nulls, exact = con.execute(f"SELECT count(*) - count({c}), count(DISTINCT {c}) FROM order_feed").fetchone()
        assert got[c].nulls == nulls
        assert abs(got[c].approx_distinct - exact) <= 0.05 * exact


def test_daily_distinct_clients_within_five_percent(spark, data_root):
    tables = data_root / "sf0.01"
    got = {r.received_date: r for r in reports.approx_daily_distinct_clients(spark, str(tables)).collect()}
    exact = duck(tables).execute(
        "SELECT CAST(received_at AS DATE), count(*), count(DISTINCT client_no) FROM order_feed GROUP BY 1"
    ).fetchall()
    for day, rows, clients in exact:
        assert got[day].rows == rows
        assert abs(got[day].approx_clients - clients) <= 0.05 * clients


def test_amount_quantiles_rank_within_one_percent(spark, data_root):
    tables = str(data_root / "sf0.01")
    orders = reports.latest_orders(feed(spark, tables, ORDERS_MAPPING)).select("status", "total").collect()
    by_status = {}
    for r in orders:
        by_status.setdefault(r.status, []).append(float(r.total))
    for r in reports.approx_amount_quantiles(spark, tables).collect():
        values = sorted(by_status[r.status])
        n = len(values)
        assert r.orders == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


@pytest.mark.parametrize("value", ["5", '{"a": 1}', "true"])
def test_json_without_text_in_a_text_column_fails(spark, tmp_path, value):
    # Made-up client lines; the second holds another type where text belongs.
    (tmp_path / "c.json").write_text('{"client_no": "1", "rev": 1}\n\n{"client_no": null, "rev": 2}\n')
    assert [r.client_no for r in read_feed(spark, str(tmp_path), CLIENT_FEED_SCHEMA, "json").collect()] == ["1", None]
    (tmp_path / "d.json").write_text('{"client_no": %s, "rev": 1}\n' % value)
    with pytest.raises(Exception, match="expected text"):
        read_feed(spark, str(tmp_path), CLIENT_FEED_SCHEMA, "json").collect()


def test_a_later_parquet_file_with_another_column_is_refused(spark):
    path = work_dir(spark, "mixed-parquet")
    spark.createDataFrame([], ORDER_FEED_SCHEMA).coalesce(1).write.parquet(path)
    spark.createDataFrame([("x",)], "surprise string").coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch):
        read_feed(spark, path, ORDER_FEED_SCHEMA)


def test_a_day_without_delivery_is_flagged(spark):
    # Made-up deliveries of 10 rows a day for six weeks, but for one day.
    start, gap = dt.datetime(2024, 1, 1), 35
    rows = [(start + dt.timedelta(days=d),) for d in range(42) if d != gap for _ in range(10)]
    order_feed = spark.createDataFrame(rows, "received_at timestamp_ntz")
    others = [F.lit(None).cast(f.dataType).alias(f.name) for f in ORDER_FEED_SCHEMA.fields if f.name != "received_at"]
    runs = spark.createDataFrame([("orders", start + dt.timedelta(days=d)) for d in range(60)], "table_name string, started_at timestamp_ntz")
    found = delivery_anomalies(order_feed.select("received_at", *others), runs).collect()
    assert [(r.received_date, r.rows, r.volume_anomaly) for r in found] == [((start + dt.timedelta(days=gap)).date(), 0, True)]


def test_quarantine_lists_rejects_of_a_catch_up_under_every_run(spark):
    wh = Warehouse(spark, work_dir(spark, "quarantine"))
    wh.quarantine("orders", 3, spark.createDataFrame([("a",)], "order_no string"))
    spark.createDataFrame([("b", 5, 7)], "order_no string, first_load_id long, last_load_id long").write.parquet(f"{wh.root}/quarantine_ranges/orders/first_load_id_base=5")
    assert sorted((r.order_no, r.load_id) for r in wh.read_quarantine("orders").collect()) == [("a", 3), ("b", 5), ("b", 6), ("b", 7)]
