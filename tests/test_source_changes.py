"""Change logs with deletions, full lists, corrections, derived ids, payments and the nightly job.

All rows below are made up for the tests.
"""

import datetime as dt
import random
from decimal import Decimal
from pathlib import Path

import pytest

from quayside.plans import bazaar, corrections, jobs, nightly, payments, source_changes
from quayside.plans import loads as L
from quayside.plans.expected import LATEST_ORDERS_SQL
from quayside.specs import (
    BAZAAR_SALES_SCHEMA,
    ORDER_CHANGES_MAPPING,
    ORDER_CHANGES_SCHEMA,
    ORDERS_MAPPING,
    PAYMENTS_SCHEMA,
)
from tests.conftest import duck

DAY = dt.datetime(2025, 1, 1)


def at(days):
    return DAY + dt.timedelta(days=days)


def change(op, order_id, days, rev=1, total="5.00", year=2025):
    if op == "D":
        return (op, order_id, None, None, None, None, None, None, at(days), rev, at(days))
    return (op, order_id, 7, 8, "done ", Decimal(total), dt.date(year, 1, 1), None, at(days), rev, at(days))


@pytest.fixture
def warehouse(spark, data_root):
    def opened(*tables):
        return jobs.open_warehouse(spark, str(data_root / "sf0.001"), "test", tables)

    return opened


def apply(spark, wh, *changes, **options):
    frame = spark.createDataFrame(list(changes), ORDER_CHANGES_SCHEMA)
    return source_changes.apply_change_log(wh, frame, ORDER_CHANGES_MAPPING, "core", **options)


def stored(wh, *ids):
    rows = wh.read_table("orders").where("source_id = 'core'").collect()
    return {r.order_id: (r.changed_at, r.rev, r.total) for r in rows if r.order_id in ids}


def test_late_older_changes_never_revive_a_deleted_order(spark, warehouse):
    wh = warehouse("orders")
    apply(spark, wh, change("I", 1, 1), change("I", 2, 1), change("D", 1, 5), change("I", 3, 5), change("D", 3, 5))
    assert set(stored(wh, 1, 2, 3)) == {2}
    late = apply(spark, wh, change("U", 1, 4, rev=9), change("D", 2, 0), change("X", 2, 9), change("U", None, 9))
    assert set(stored(wh, 1, 2, 3)) == {2} and late.rows_rejected == 2 and late.changes == {"absent": 1, "stale": 1}
    reasons = wh.read_quarantine("core_orders").where(f"load_id = {late.load_id}").select("reasons").collect()
    assert sorted(r.reasons for r in reasons) == [["op:invalid"], ["order_id:missing"]]
    apply(spark, wh, change("I", 1, 6, total="9.00", year=2024))
    assert stored(wh, 1) == {1: (at(6), 1, Decimal("9.00"))}
    assert wh.read_table("orders").where("order_id = 1 and source_id = 'core'").first().order_year == 2024


def test_a_deletion_whose_run_stopped_is_carried_out_later(spark, warehouse):
    wh = warehouse("orders")
    apply(spark, wh, change("I", 1, 1))
    apply(spark, wh, change("D", 1, 2), stop_before_log=True)
    assert set(stored(wh, 1)) == {1}
    apply(spark, wh, change("D", 1, 2))
    assert stored(wh, 1) == {}


def plain_lists(customers, lists):
    """The customers after full lists, applied one row at a time."""
    held = {r.customer_id: (r.full_name, r.email, r.city, r.birth_date, r.changed_at, r.rev) for r in customers}
    for taken_at in sorted({r.taken_at for r in lists}):
        rows = [r for r in lists if r.taken_at == taken_at and r.customer_id is not None]
        named = {r.customer_id for r in rows}
        if len(named) * 2 < len(held):
            continue
        best = {}
        for r in rows:
            if (r.full_name or "").strip():
                order = [(v is not None, v) if v is not None else (False, "") for v in (r.full_name, r.email, r.city)] + [(r.birth_date is not None, r.birth_date or dt.date.min)]
                if r.customer_id not in best or order > best[r.customer_id][0]:
                    best[r.customer_id] = (order, (r.full_name, r.email, r.city, r.birth_date))
        held = {k: v for k, v in held.items() if k in named}
        for k, (_, values) in best.items():
            if k not in held or held[k][:4] != values:
                held[k] = (*values, taken_at, held[k][5] + 1 if k in held else 1)
    return held


def test_full_lists_equal_a_plain_version_and_repeat_without_effect(spark, warehouse, data_root):
    wh = warehouse("customers")
    before = wh.read_table("customers").collect()
    lists = jobs.table(spark, str(data_root / "sf0.001"), "core_customer_snapshots")
    results = source_changes.apply_customer_lists(wh, lists)
    found = wh.read_table("customers").collect()
    want = plain_lists([r for r in before if r.source_id == "core"], lists.collect())
    assert {r.customer_id: tuple(r)[2:8] for r in found if r.source_id == "core"} == want
    assert {r for r in found if r.source_id != "core"} == {r for r in before if r.source_id != "core"}
    refused = wh.refusals().collect()
    assert [r is None for r in results].count(True) == len(refused) == 1 and refused[0].source_id == "core"
    last = max(r.taken_at for r in lists.collect())
    again = source_changes.apply_customer_list(wh, lists.where(f"taken_at = timestamp_ntz '{last}'"), last)
    assert set(again.changes) <= {"unchanged", "rejected"} and set(wh.read_table("customers").collect()) == set(found)


def test_corrected_rows_load_once_and_others_stay_open(spark, warehouse, data_root):
    wh = warehouse("orders")
    tables = str(data_root / "sf0.001")
    L.add_source(wh, jobs.feed(spark, tables, ORDERS_MAPPING), ORDERS_MAPPING, "partner")
    refused = wh.open_rejects("orders").count()
    fixes = jobs.table(spark, tables, "order_fixes")
    first = corrections.reprocess_quarantine(wh, fixes)
    after, still_open = set(wh.read_table("orders").collect()), wh.open_rejects("orders").collect()
    assert 0 < first.rows_valid and refused - len(still_open) >= first.rows_valid
    second = corrections.reprocess_quarantine(wh, fixes)
    assert second.rows_valid == 0 and second.rows_read == first.rows_rejected
    assert set(wh.read_table("orders").collect()) == after and len(wh.open_rejects("orders").collect()) == len(still_open)
    untouched = duck(data_root / "sf0.001").execute(LATEST_ORDERS_SQL).df()
    assert len([r for r in after if r.source_id == "partner"]) >= len(untouched)


def sale(number, email, product="Lamp", days=1, **other):
    values = dict.fromkeys(BAZAAR_SALES_SCHEMA.fieldNames()) | {
        "sale_no": number, "buyer_email": email, "buyer_name": " Ann ", "product": product, "category": "Home", "price": Decimal("2.50"), "quantity": 3,
        "state": "created", "sold_on": DAY.date(), "changed_at": at(days), "rev": 1, "received_at": at(days),
    }
    return tuple((values | other).values())


def test_ids_last_over_loads_and_are_never_shared(spark, warehouse):
    wh = warehouse("customers", "products", "orders")

    def load(*sales):
        bazaar.load_bazaar(wh, spark.createDataFrame(list(sales), BAZAAR_SALES_SCHEMA))
        customers = wh.read_table("customers").where("source_id = 'bazaar'").collect()
        products = wh.read_table("products").where("source_id = 'bazaar'").collect()
        return {r.email: r.customer_id for r in customers}, {(r.title, r.category): r.product_id for r in products}

    buyers, items = load(*[sale(i, f"b{i % 40}@shop.example") for i in range(100)], sale(100, "B1@shop.example ", "lamp ", category="Office"), sale(101, None))
    assert len(buyers) == len(set(buyers.values())) == 40 and len(items) == len(set(items.values())) == 2
    more_buyers, more_items = load(sale(100, "b1@shop.example", "Lamp", 3, category="office"), sale(200, "a0@shop.example", "Chair", 3))
    assert more_buyers.items() >= buyers.items() and more_items.items() >= items.items()
    assert len(set(more_buyers.values())) == 41 and len(set(more_items.values())) == 3
    orders = {r.order_id: r for r in wh.read_table("orders").where("source_id = 'bazaar'").collect()}
    assert len(orders) == 102 and orders[100].product_id == items["lamp", "office"] and orders[200].total == Decimal("7.50")
    assert wh.read_quarantine("bazaar_orders").count() == 1


def test_stored_payments_keep_their_files(spark, warehouse):
    wh = warehouse()

    def pay(number, days, amount="1.00", kind="charge"):
        return (number, "core", number, kind, Decimal(amount), None, at(days))

    def files():
        return {p: p.stat().st_mtime_ns for p in Path(wh.table_path("payments").removeprefix("file:")).rglob("*.parquet")}

    payments.append_months(wh, spark.createDataFrame([pay(1, 0), pay(1, 40, "9.00"), pay(2, 40), pay(3, 1, kind="Charge")], PAYMENTS_SCHEMA))
    before = files()
    logged = payments.append_months(wh, spark.createDataFrame([pay(1, 70, "3.00"), pay(3, 70)], PAYMENTS_SCHEMA))
    assert files().items() > before.items() and [r.rows_valid for r in logged] == [2]
    rows = {r.payment_id: (r.amount, r.received_at) for r in wh.read_table("payments").collect()}
    assert rows == {1: (Decimal("1.00"), at(0)), 2: (Decimal("1.00"), at(40)), 3: (Decimal("1.00"), at(70))}
    count = wh.read_table("payments").count()
    payments.append_months(wh, spark.createDataFrame([pay(1, 70, "3.00"), pay(3, 70)], PAYMENTS_SCHEMA))
    assert wh.read_table("payments").count() == count


def test_a_failing_source_is_logged_and_stops_no_other(spark, warehouse):
    wh = warehouse("customers", "products", "orders")
    before = {tuple(r)[:3] for r in nightly.warehouse_report(wh).collect()}

    def broken(_):
        raise ValueError("unreadable delivery")

    changes = spark.createDataFrame([change("I", 1, 1)], ORDER_CHANGES_SCHEMA)
    loads = {("outlet", "orders"): broken, ("core", "orders"): lambda w: source_changes.apply_change_log(w, changes, ORDER_CHANGES_MAPPING, "core")}
    assert nightly.run_all(wh, loads) == [("outlet", "orders")]
    assert [(r.source_id, r.reason) for r in wh.refusals().collect()] == [("outlet", "ValueError: unreadable delivery")]
    report = {(r.table_name, r.source_id): r for r in nightly.warehouse_report(wh).collect()}
    assert ("orders", "core", report["orders", "core"].row_count - 1) in before and report["orders", "core"].orphans >= 1


def test_the_split_into_runs_does_not_matter(spark, warehouse):
    rng = random.Random(4)
    log = [change(rng.choice("IUD"), rng.randrange(6), rng.randrange(5), rng.randrange(3), str(rng.randrange(3))) for _ in range(60)]
    whole, parts = warehouse("orders"), warehouse("orders")
    apply(spark, whole, *log)
    for start in (40, 0, 20):
        apply(spark, parts, *log[start : start + 20])
    assert stored(whole, *range(6)) == stored(parts, *range(6))
