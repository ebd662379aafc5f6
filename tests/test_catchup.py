"""The one-pass catch-up against a brute-force replay of every daily run."""

import datetime as dt

import pandas as pd
import pytest

from quayside.plans import catchup as C
from quayside.plans import expected as X
from quayside.plans import jobs
from tests.conftest import duck

LOOKBACK = pd.Timedelta(days=7)
TIE = ["total", "status", "customer_id", "product_id", "order_date", "done_date"]


def replay_daily_runs(rows: pd.DataFrame, first: dt.datetime, last: dt.datetime) -> dict:
    """Run the schedule literally, one run per midnight, on valid typed rows."""
    table, mark = {}, None
    t = pd.Timestamp(first)
    while t <= pd.Timestamp(last):
        seen = rows[rows.received_at < t]
        lower = seen.changed_at >= (mark - LOOKBACK) if mark is not None else True
        ext = seen[(seen.changed_at <= t) & lower]
        if len(ext):
            ordered = ext.sort_values(["changed_at", "rev", *TIE], ascending=True, na_position="first")
            for key, row in ordered.groupby("order_id").tail(1).set_index("order_id").iterrows():
                old = table.get(key)
                if old is None or (row.changed_at, row.rev) > (old.changed_at, old.rev):
                    table[key] = row
            mark = ext.changed_at.max() if mark is None else max(mark, ext.changed_at.max())
        t += pd.Timedelta(days=1)
    return {k: (v.changed_at, v.rev, v.status, float(v.total)) for k, v in table.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_catch_up_equals_daily_runs(spark, data_root, scale):
    tables = data_root / scale
    rows = duck(tables).execute(X.ORDERS + "SELECT * FROM valid_orders").df()
    want = replay_daily_runs(rows, jobs.CATCHUP_FIRST_RUN, jobs.CATCHUP_LAST_RUN)
    got_rows = jobs.daily_catchup_loads(spark, str(tables)).collect()
    got = {r.order_id: (pd.Timestamp(r.changed_at), r.rev, r.status, float(r.total)) for r in got_rows}
    assert got == want


def test_catch_up_without_schedule_broadcast(spark, data_root, monkeypatch):
    """A schedule above the broadcast limit joins its watermarks by a shuffle, same result."""
    monkeypatch.setattr(C, "SCHEDULE_BROADCAST_LIMIT", 0)
    tables = data_root / "odd"
    rows = duck(tables).execute(X.ORDERS + "SELECT * FROM valid_orders").df()
    want = replay_daily_runs(rows, jobs.CATCHUP_FIRST_RUN, jobs.CATCHUP_LAST_RUN)
    got_rows = jobs.daily_catchup_loads(spark, str(tables)).collect()
    got = {r.order_id: (pd.Timestamp(r.changed_at), r.rev, r.status, float(r.total)) for r in got_rows}
    assert got == want


def replay_run_counts(checked: pd.DataFrame, first: dt.datetime, last: dt.datetime) -> list:
    """Rows read, valid and rejected, and the watermark, of every daily run, run by run."""
    out, mark = [], None
    t = pd.Timestamp(first)
    valid = checked.reasons.map(len) == 0
    while t <= pd.Timestamp(last):
        seen = checked[checked.received_at < t]
        c = seen.changed_at
        lower = (c >= mark - LOOKBACK) if mark is not None else True
        ext = seen[c.isna() | ((c <= t) & lower)]
        ok = ext[valid.loc[ext.index]]
        if len(ok):
            mark = ok.changed_at.max() if mark is None else max(mark, ok.changed_at.max())
        out.append((t.date(), mark, len(ext), len(ok), len(ext) - len(ok)))
        t += pd.Timedelta(days=1)
    return out


def test_catch_up_log_rows_equal_daily_runs(spark, data_root):
    tables = data_root / "sf0.001"
    checked = duck(tables).execute(X.ORDERS + "SELECT changed_at_t AS changed_at, received_at, reasons FROM checked_orders").df()
    want = replay_run_counts(checked, jobs.CATCHUP_FIRST_RUN, jobs.CATCHUP_LAST_RUN)
    got = [
        (r.run_date, pd.Timestamp(r.watermark) if r.watermark else None, r.rows_read, r.rows_valid, r.rows_rejected)
        for r in jobs.catchup_run_log(spark, str(tables)).orderBy("load_id").collect()
    ]
    assert got == want
