"""Published changes turn what receivers hold into the current table."""

from quayside.plans import loads as L
from quayside.plans.change_feed import publish_changes
from quayside.plans.jobs import PARTNER, RUN_1, RUN_2, feed, open_warehouse, table
from quayside.plans.source_changes import load_core_order_changes
from quayside.specs import ORDERS_MAPPING

VALUES = ["customer_id", "product_id", "status", "total", "order_date", "done_date", "changed_at", "rev"]


def test_applying_published_changes_gives_the_current_table(spark, data_root):
    tables = str(data_root / "sf0.001")
    wh = open_warehouse(spark, tables, "change-feed-test")
    deliveries = feed(spark, tables, ORDERS_MAPPING)
    held = {}

    def stored():
        return {(r["source_id"], r["order_id"]): tuple(r[c] for c in VALUES) for r in wh.read_table("orders").collect()}

    def receive():
        rows = publish_changes(wh, "orders").collect()
        assert len({(r["source_id"], r["order_id"]) for r in rows}) == len(rows)
        for r in rows:
            key, new = (r["source_id"], r["order_id"]), tuple(r[c] for c in VALUES)
            assert (key in held) == (r["op"] != "I")
            assert r["changed"] == ([c for c, a, b in zip(VALUES, held[key], new, strict=True) if a != b] if r["op"] == "U" else [])
            assert r["op"] != "U" or r["changed"]
            if r["op"] == "D":
                assert set(new) == {None}
                del held[key]
            else:
                held[key] = new
        return {r["op"] for r in rows}

    L.incremental_load(wh, deliveries, ORDERS_MAPPING, PARTNER, run_time=RUN_1)
    assert receive() == {"I"} and held == stored()
    L.incremental_load(wh, deliveries, ORDERS_MAPPING, PARTNER, run_time=RUN_2)
    load_core_order_changes(wh, table(spark, tables, "core_order_changes"))
    assert receive() == {"I", "U", "D"} and held == stored()
    assert receive() == set()
