"""Catch up a daily schedule of incremental runs in one pass.

When a daily load has not run for months, replaying it one run at a time costs one set
of Spark jobs per day. ``catch_up`` computes what the whole schedule would have done —
the final table, one log row per scheduled run, and every run's rejects — with a fixed
number of jobs, whatever the number of runs.

The schedule runs at every midnight t_k from ``first_run`` to ``last_run``. Run k sees
rows received before t_k, extracts those with ``W - lookback <= changed_at <= t_k`` (or
NULL changed_at; no lower bound while no watermark exists), keeps one row per key
(greatest version, then the tie rule), replaces a stored row only with a strictly greater
version, and sets W to the greatest valid change time seen so far. Three facts make this
computable without iterating:

* a row is first visible and below the upper bound at a computable run ``k_min``
  (the first midnight after arrival and not before its change time);
* W after run k is the greatest valid change time over rows with ``k_min <= k`` (a row
  that fails the lower bound lies below W and cannot raise it), i.e. a running maximum
  over the runs table, whose size is the schedule length, not the data;
* a row extracted at ``k_min`` stays extracted while ``W - lookback <= changed_at``,
  which, W never decreasing, is an interval of runs ending at ``k_last``.

A key's final row is then its greatest version among extracted rows, the earliest run
winning among equal versions (a later equal version is "unchanged"), the tie rule
deciding within one run. Per-run counts come from a difference array over run intervals.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.operators.changes import classify_changes
from quayside.operators.latest import latest_per_key
from quayside.operators.mapping import REASONS, ROW, annotate
from quayside.plans import loads as L
from quayside.sources.warehouse import LOAD_LOG_SCHEMA, Warehouse, now
from quayside.specs import FeedMapping


@dataclass
class CatchUpResult:
    first_load_id: int
    runs: int
    watermark: _dt.datetime | None


# Largest schedule (runs, and calendar days between the first and last watermark) whose
# per-run watermarks are broadcast to the rows. Both tables grow with the schedule, not the
# data: at the limit they hold about 100k timestamps (a few MB). A longer schedule joins
# them by a shuffle on the run or day instead.
SCHEDULE_BROADCAST_LIMIT = 100_000


def _small(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= SCHEDULE_BROADCAST_LIMIT else df


def _ts(value: _dt.datetime):
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def catch_up(
    wh: Warehouse,
    feed: DataFrame,
    mapping: FeedMapping,
    source_id: str,
    first_run: _dt.datetime,
    last_run: _dt.datetime,
    lookback: _dt.timedelta | None = None,
) -> CatchUpResult:
    spark = wh.spark
    if lookback is None:
        lookback = _dt.timedelta(days=int(wh.spec(source_id, mapping.table_name)["lookback_days"]))
    n_runs = (last_run.date() - first_run.date()).days + 1
    base = wh.next_load_id()
    previous = wh.watermark(source_id, mapping.table_name)
    change, arrival = mapping.change_column, "received_at"

    # 1. Annotate once and stage: typed row for valid rows, raw row for rejects.
    ann = annotate(feed, mapping, source_id)
    arrival_run = F.date_add(F.col(arrival).cast("date"), 1)
    change_day = F.col(change).cast("date")
    change_run = F.when(F.col(change).cast("date").cast("timestamp_ntz") == F.col(change), change_day).otherwise(
        F.date_add(change_day, 1)
    )
    first_day = F.greatest(F.lit(first_run.date()), arrival_run, F.coalesce(change_run, F.lit(first_run.date())))
    k_min = F.when(first_day <= F.lit(last_run.date()), F.datediff(first_day, F.lit(first_run.date())))
    staged = wh.stage(
        ann.select(
            *[F.when(F.size(REASONS) > 0, F.col(c)).alias(c) for c in mapping.feed_columns],
            F.col(change).alias("_change"),
            F.when(F.size(REASONS) == 0, F.col(ROW)).alias(ROW),
            REASONS,
            k_min.alias("k_min"),
        ).where(F.col("k_min").isNotNull()),
        base,
        "extract",
    )
    valid = F.size(REASONS) == 0

    # 2. Watermark after every run: running max of the greatest valid change time per first run.
    runs = spark.range(n_runs).select(F.col("id").cast("int").alias("k"))
    first_max = staged.where(valid).groupBy("k_min").agg(F.max("_change").alias("m"))
    w_all = Window.orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    marks = runs.join(first_max, runs.k == first_max.k_min, "left").select("k", F.max("m").over(w_all).alias("w"))
    if previous is not None:
        marks = marks.withColumn("w", F.greatest(F.col("w"), _ts(previous)))
    marks = marks.withColumn("w_prev", F.lag("w").over(Window.orderBy("k")))
    if previous is not None:
        marks = marks.withColumn("w_prev", F.coalesce("w_prev", _ts(previous)))
    marks = wh.stage(marks, base, "marks")
    lookback_iv = F.expr(f"INTERVAL {int(lookback.total_seconds())} SECONDS")

    # 3. Extracted at the first run? Then until which run? W is monotone, so the runs that
    #    still extract a row form a prefix; its length is found per row with a dense
    #    calendar of watermark days (size: the schedule's time span) holding the sorted
    #    watermarks of each day and the number of runs on earlier days.
    at_first = staged.join(_small(marks.select(F.col("k").alias("k_min"), "w_prev"), n_runs), "k_min")
    extracted = at_first.where(
        F.col("_change").isNull() | F.col("w_prev").isNull() | (F.col("_change") >= F.col("w_prev") - lookback_iv)
    ).drop("w_prev")
    with_mark = marks.where(F.col("w_prev").isNotNull())
    null_runs = n_runs - with_mark.count()
    lo, hi = with_mark.agg(F.min(F.col("w_prev").cast("date")), F.max(F.col("w_prev").cast("date"))).first()
    threshold = F.col("_change") + lookback_iv
    if lo is None:
        lookup = extracted
        runs_ok = F.lit(n_runs)
    else:
        calendar = spark.range((hi - lo).days + 1).select(F.date_add(F.lit(lo), F.col("id").cast("int")).alias("d"))
        per_day = with_mark.groupBy(F.col("w_prev").cast("date").alias("d")).agg(
            F.sort_array(F.collect_list("w_prev")).alias("ws")
        )
        days = calendar.join(per_day, "d", "left").select(
            "d", F.coalesce("ws", F.array().cast("array<timestamp_ntz>")).alias("ws")
        )
        days = days.withColumn(
            "n_before",
            F.coalesce(F.sum(F.size("ws")).over(Window.orderBy("d").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        )
        days = _small(days, max(n_runs, (hi - lo).days + 1))
        lookup = extracted.join(days, threshold.cast("date") == F.col("d"), "left")
        runs_ok = (
            F.when(F.col("_change").isNull(), F.lit(n_runs))
            .when(threshold.cast("date") > F.lit(hi), F.lit(n_runs))
            .when(threshold.cast("date") < F.lit(lo), F.lit(null_runs))
            .otherwise(F.lit(null_runs) + F.col("n_before") + F.size(F.filter("ws", lambda w: w <= threshold)))
        )
    spans = lookup.select(
        "*", (runs_ok - 1).cast("int").alias("k_last")
    )
    spans = wh.stage(spans.drop("d", "ws", "n_before"), base, "spans")

    # 4. Per-run counts from a difference array over [k_min, k_last].
    deltas = spans.select(
        F.explode(F.array(
            F.struct(F.col("k_min").alias("k"), F.lit(1).alias("d"), valid.cast("int").alias("dv")),
            F.struct((F.col("k_last") + 1).alias("k"), F.lit(-1).alias("d"), (-valid.cast("int")).alias("dv")),
        )).alias("e")
    ).groupBy(F.col("e.k").alias("k")).agg(F.sum("e.d").alias("d"), F.sum("e.dv").alias("dv"))
    per_run = (
        runs.join(deltas, "k", "left")
        .select("k", F.coalesce("d", F.lit(0)).alias("d"), F.coalesce("dv", F.lit(0)).alias("dv"))
        .select(
            "k",
            F.sum("d").over(w_all).alias("rows_read"),
            F.sum("dv").over(w_all).alias("rows_valid"),
        )
        .join(marks.select("k", "w"), "k")
    )

    # 5. Rejects, each with the runs that extracted it.
    rejects = spans.where(~valid).select(
        *mapping.feed_columns, REASONS,
        (F.lit(base) + F.col("k_min")).cast("bigint").alias("first_load_id"),
        (F.lit(base) + F.col("k_last")).cast("bigint").alias("last_load_id"),
    )
    rejects.write.mode("overwrite").parquet(f"{wh.root}/quarantine_ranges/{mapping.table_name}/first_load_id_base={base}")

    # 6. Final rows: greatest version; the earliest run among equal versions; tie rule within a run.
    candidates = spans.where(valid).select(f"{ROW}.*", (-F.col("k_min")).alias("_neg_run"))
    order = (*mapping.version, "_neg_run", *mapping.tie_break)
    winners = latest_per_key(candidates, mapping.key, order)
    batch = winners.withColumn("load_id", (F.lit(base) - F.col("_neg_run")).cast("bigint")).select(*mapping.table.columns)
    table = mapping.table
    current = wh.read_table(mapping.table_name).where(F.col("source_id") == source_id)
    parts = [c for c in table.partition_by if c != "source_id"]
    classified = wh.stage(classify_changes(batch, current, mapping.key, mapping.version, carry=[*parts, "load_id"]), base, "batch")
    _, touched = L._change_summary(classified, table.partition_by)
    staged_table = wh.stage(L._new_contents(current, classified, table, touched), base, "table", table.partition_by)
    emptied = sorted(set(touched) - set(L.staged_partitions(staged_table, table)))

    # 7. Log rows of every run, staged; publish; then append the log rows.
    log = per_run.select(
        (F.lit(base) + F.col("k")).cast("bigint").alias("load_id"),
        F.lit(source_id).alias("source_id"),
        F.lit(mapping.table_name).alias("table_name"),
        F.col("w").alias("watermark"),
        F.col("rows_read").cast("bigint").alias("rows_read"),
        F.col("rows_valid").cast("bigint").alias("rows_valid"),
        (F.col("rows_read") - F.col("rows_valid")).cast("bigint").alias("rows_rejected"),
        (_ts(first_run) + F.make_dt_interval(F.col("k"))).alias("started_at"),
        _ts(now()).alias("finished_at"),
    )
    staged_log = wh.stage(log.select(*LOAD_LOG_SCHEMA.fieldNames()), base, "log")
    wh.publish(mapping.table_name, staged_table, emptied)
    staged_log.write.mode("append").parquet(f"{wh.root}/load_log")
    last = marks.agg(F.max("w")).first()[0]
    return CatchUpResult(base, n_runs, last)
