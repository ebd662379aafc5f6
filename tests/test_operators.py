"""Latest-per-key, extraction bounds, classification, upsert and append on made-up rows."""

import datetime as dt
import itertools

from pyspark.sql import functions as F

from quayside.functions.order_stats import kth_smallest
from quayside.operators import append_new, classify_changes, extract_increment, latest_per_key, upsert

T0 = dt.datetime(2024, 1, 1)


def ts(days=0, seconds=0):
    return T0 + dt.timedelta(days=days, seconds=seconds)


ROWS = [
    (1, ts(1), 1, 10.0, "A"),
    (1, ts(2), 1, 5.0, "B"),
    (1, ts(2), 2, 7.0, "C"),  # same change time, higher rev wins
    (2, ts(3), 1, 1.0, "D"),
    (2, ts(3), 1, 9.0, "E"),  # same version, greater tie column wins
    (2, ts(3), 1, 9.0, "E"),  # exact copy
    (3, ts(1), 1, None, "F"),
    (3, ts(1), 1, 0.0, "G"),  # NULL is lowest
]
SCHEMA = "k int, changed_at timestamp_ntz, rev int, total double, payload string"


def test_latest_per_key_tie_rule_and_order_independence(spark):
    expected = {1: "C", 2: "E", 3: "G"}
    for perm in itertools.islice(itertools.permutations(ROWS), 0, 40, 7):
        df = spark.createDataFrame(list(perm), SCHEMA)
        out = latest_per_key(df, ["k"], ["changed_at", "rev", "total"])
        assert {r.k: r.payload for r in out.collect()} == expected
        assert sorted(latest_per_key(out, ["k"], ["changed_at", "rev", "total"]).collect()) == sorted(out.collect())


def test_extract_bounds_are_inclusive_and_nulls_pass(spark):
    rows = [(1, ts(-8)), (2, ts(-7)), (3, ts(0)), (4, ts(10)), (5, ts(10, 1)), (6, None)]
    df = spark.createDataFrame(rows, "id int, changed_at timestamp_ntz")
    out = extract_increment(df, "changed_at", ts(0), dt.timedelta(days=7), ts(10))
    assert sorted(r.id for r in out.collect()) == [2, 3, 4, 6]
    assert extract_increment(df, "changed_at").count() == 6


def test_classify_and_upsert(spark):
    target = spark.createDataFrame(
        [("p", 1, ts(1), 1, "old1"), ("p", 2, ts(5), 1, "old2"), ("p", 3, ts(5), 2, "old3"), ("c", 4, ts(1), 1, "core")],
        "source_id string, k int, changed_at timestamp_ntz, rev int, payload string",
    )
    batch = spark.createDataFrame(
        [("p", 1, ts(2), 1, "new1"), ("p", 2, ts(5), 1, "new2"), ("p", 3, ts(5), 1, "new3"), ("p", 4, ts(1), 1, "p4")],
        target.schema,
    )
    partner = target.where(F.col("source_id") == "p")
    labelled = classify_changes(batch, partner, ["k"], ["changed_at", "rev"])
    assert {r.k: r.change_type for r in labelled.collect()} == {1: "update", 2: "unchanged", 3: "stale", 4: "insert"}
    out = {(r.source_id, r.k): r.payload for r in upsert(target, labelled, ["source_id", "k"]).collect()}
    assert out == {("p", 1): "new1", ("p", 2): "old2", ("p", 3): "old3", ("c", 4): "core", ("p", 4): "p4"}
    again = classify_changes(batch, upsert(target, labelled, ["source_id", "k"]).where("source_id = 'p'"), ["k"], ["changed_at", "rev"])
    assert {r.change_type for r in again.collect()} <= {"unchanged", "stale"}


def test_append_new_keeps_existing_rows(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "event_id long, v string")
    batch = spark.createDataFrame([(2, "changed"), (3, "c")], target.schema)
    assert sorted(append_new(target, batch, ["event_id"]).collect()) == [(1, "a"), (2, "b"), (3, "c")]


def test_kth_smallest_matches_sorting(spark):
    import random

    rng = random.Random(7)
    rows = [(g, rng.choice([rng.randint(-50, 50), rng.randint(0, 10**8)])) for g in range(3) for _ in range(rng.randint(1, 500))]
    df = spark.createDataFrame(rows, "g int, v long")
    got = {r.g: (r.n, r.med, r.p95) for r in kth_smallest(df, ["g"], "v", {"med": (1, 2), "p95": (95, 100)}).collect()}
    for g in range(3):
        vals = sorted(v for gg, v in rows if gg == g)
        n = len(vals)
        assert got[g] == (n, vals[(n + 1) // 2 - 1], vals[(95 * n + 99) // 100 - 1])
