"""Withdrawn deliveries stay out until their rows come again under other file names."""

from pyspark.sql import functions as F

from quayside.plans import loads as L
from quayside.plans.jobs import PARTNER, feed, open_warehouse
from quayside.plans.withdrawals import FIRST_FAULTY, LAST_FAULTY, withdraw_files
from quayside.specs import ORDERS_MAPPING


def test_withdrawn_files_stay_out_until_delivered_again(spark, data_root):
    tables = str(data_root / "sf0.001")
    wh = open_warehouse(spark, tables, "withdrawal-test")
    deliveries = feed(spark, tables, ORDERS_MAPPING)
    faulty = F.col("file_name").between(FIRST_FAULTY, LAST_FAULTY)

    def stored():
        return {tuple(r) for r in wh.read_table("orders").drop("load_id").collect()}

    def withdraw():
        return withdraw_files(wh, deliveries, ORDERS_MAPPING, PARTNER, FIRST_FAULTY, LAST_FAULTY)

    L.add_source(wh, deliveries, ORDERS_MAPPING, PARTNER)
    added = stored()
    changes = withdraw().changes
    withdrawn = stored()
    assert changes.get("delete", 0) == len(added) - len(withdrawn)
    assert changes.get("delete", 0) + changes.get("update", 0) > 0
    assert wh.open_rejects("orders").where(faulty).isEmpty()

    repeated = withdraw()
    assert repeated.touched == [] and stored() == withdrawn
    logged = wh.withdrawn_files(PARTNER, "orders").select("file_name")
    assert logged.count() == deliveries.where(faulty).select("file_name").distinct().count()

    L.load_new_files(wh, deliveries, ORDERS_MAPPING, PARTNER)
    assert stored() == withdrawn

    L.load_new_files(wh, deliveries.where(faulty).withColumn("file_name", F.concat(F.lit("again_"), "file_name")), ORDERS_MAPPING, PARTNER)
    assert stored() == added
