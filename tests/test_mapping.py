"""Mapping and rejection rules on small hand-made feed rows (all values made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quayside.operators.mapping import annotate, conform, split_rejects
from quayside.specs import CUSTOMERS_MAPPING, ORDER_FEED_SCHEMA, ORDERS_MAPPING, PRODUCTS_MAPPING

TS = dt.datetime(2024, 5, 1, 10, 0, 0)


def order(**overrides):
    row = dict(
        order_no=" 00123 ", client_no="77", item_no="5", state=" Done ", amount="10.005",
        placed_on="01.05.2024", done_on="03.05.2024", changed_at=TS, rev=1, note=None,
        received_at=TS, file_name="orders_20240501.csv",
    )
    row.update(overrides)
    return tuple(row[f.name] for f in ORDER_FEED_SCHEMA.fields)


def test_a_clean_row_converts_every_column(spark):
    df = spark.createDataFrame([order()], ORDER_FEED_SCHEMA)
    row = conform(df, ORDERS_MAPPING).first()
    assert (row.order_id, row.customer_id, row.product_id) == (123, 77, 5)
    assert row.status == "DONE"
    assert str(row.total) == "10.01"  # half up
    assert row.order_date == dt.date(2024, 5, 1) and row.order_year == 2024
    assert row.done_date == dt.date(2024, 5, 3)
    assert row.failed == []


@pytest.mark.parametrize(
    "overrides, reasons",
    [
        ({"order_no": None}, ["order_id:missing"]),
        ({"order_no": "PO-1"}, ["order_id:invalid"]),
        ({"order_no": "99999999999999999999"}, ["order_id:invalid"]),
        ({"state": "   "}, ["status:missing"]),
        ({"amount": "1,50"}, ["total:invalid"]),
        ({"amount": ""}, ["total:invalid"]),
        ({"amount": "12345678901234567.00"}, ["total:invalid"]),
        ({"placed_on": "31.02.2024"}, ["order_date:invalid"]),
        ({"placed_on": "2024-05-01"}, ["order_date:invalid"]),
        ({"done_on": "2024-05-03"}, ["done_date:invalid"]),
        ({"done_on": None}, []),
        ({"changed_at": None, "rev": None}, ["changed_at:missing", "rev:missing"]),
        ({"order_no": None, "client_no": "x", "amount": None}, ["order_id:missing", "customer_id:invalid", "total:missing"]),
    ],
)
def test_every_reason_is_listed_in_column_order(spark, overrides, reasons):
    df = spark.createDataFrame([order(**overrides)], ORDER_FEED_SCHEMA)
    row = split_rejects(df, ORDERS_MAPPING).first()
    assert row.reasons == reasons
    assert row.valid == (not reasons)


def test_each_row_lands_on_one_side_and_copies_are_kept(spark):
    rows = [order(), order(), order(order_no=None), order(amount="n/a")]
    out = split_rejects(spark.createDataFrame(rows, ORDER_FEED_SCHEMA), ORDERS_MAPPING)
    assert out.count() == 4
    assert out.where("valid").count() == 2


def test_reordered_columns_and_extra_column_conform_by_name(spark):
    df = spark.createDataFrame([order()], ORDER_FEED_SCHEMA)
    drifted = df.select(*reversed(df.columns), F.lit("x").alias("channel"))
    assert conform(drifted, ORDERS_MAPPING).collect() == conform(df, ORDERS_MAPPING).collect()


def test_missing_optional_column_gives_typed_null_and_missing_required_fails(spark):
    df = spark.createDataFrame([order()], ORDER_FEED_SCHEMA)
    row = conform(df.drop("done_on"), ORDERS_MAPPING).first()
    assert row.done_date is None and row.failed == []
    with pytest.raises(ValueError, match="amount"):
        conform(df.drop("amount"), ORDERS_MAPPING)


def test_customer_rules(spark):
    schema = CUSTOMERS_MAPPING.feed_schema
    rows = [
        (" 007 ", "  Ann  Lee ", " ANN@X.TEST ", "p", "Oslo", "a", "1990-02-28", TS, 1, TS),
        ("8", "   ", "b at x", None, None, None, "0000-00-00", TS, 1, TS),
        ("9", "Öla", None, None, None, None, "28.02.1990", None, None, TS),
    ]
    out = split_rejects(spark.createDataFrame(rows, schema), CUSTOMERS_MAPPING).collect()
    assert out[0].reasons == []
    assert out[1].reasons == ["full_name:missing", "birth_date:invalid"]
    assert out[2].reasons == ["birth_date:invalid", "changed_at:missing", "rev:missing"]
    typed = conform(spark.createDataFrame(rows, schema), CUSTOMERS_MAPPING).collect()
    assert (typed[0].customer_id, typed[0].full_name, typed[0].email) == (7, "Ann  Lee", "ann@x.test")
    assert typed[1].full_name is None and typed[1].failed == ["birth_date"]


def test_product_rules(spark):
    schema = PRODUCTS_MAPPING.feed_schema
    rows = [
        ("11", " Lamp ", " Home ", "long text", "19.99", TS, 1, TS),
        (None, "", None, None, "n/a", TS, 1, TS),
    ]
    out = annotate(spark.createDataFrame(rows, schema), PRODUCTS_MAPPING).collect()
    assert out[0].reasons == [] and out[0]["_row"]["category"] == "home" and out[0]["_row"]["title"] == "Lamp"
    assert out[1].reasons == ["product_id:missing", "title:missing", "category:missing", "price:invalid"]
