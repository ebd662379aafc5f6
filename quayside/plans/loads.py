"""Load runs: add a new source, load an increment, reload fully or one partition.

Every run follows the same steps, each a Spark job over staged data:

1. stage the extracted feed rows, annotated with the typed row and rejection reasons;
2. quarantine the rejects under the run's load_id;
3. reduce the valid rows to the greatest version per key and classify each key against
   the table (insert / update / unchanged / stale), staging that batch;
4. stage the new contents of the partitions the run changes;
5. stage the log row, publish the staged partitions, and append the log row last.

Only small values return to the driver: counts, the watermark and the list of touched
partition values (bounded by the number of partitions, not rows).
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.changes import CHANGE_TYPE, REMOVES, WRITES, classify_changes, extract_increment
from quayside.operators.latest import latest_per_key
from quayside.operators.mapping import REASONS, ROW, annotate, rejected_rows, valid_rows
from quayside.sources.warehouse import LoadRecord, Warehouse, now
from quayside.specs import WAREHOUSE_TABLES, FeedMapping


# Largest number of batch keys broadcast to prune the stored rows before joining. Keys are
# single bigints, so at the limit the broadcast hash relation is about 2M x 16 bytes = 32 MB,
# built once on the Spark driver and held by every executor. Below it, the stored rows of
# the source are filtered map-side by a broadcast semi-join (no shuffle of the table); above
# it, the join falls back to a shuffle on the key.
BROADCAST_KEYS_LIMIT = 2_000_000


def prune_to_keys(stored: DataFrame, batch: DataFrame, key, batch_rows: int) -> DataFrame:
    """Stored rows whose key occurs in the batch, when the batch is small enough to broadcast."""
    if batch_rows > BROADCAST_KEYS_LIMIT:
        return stored
    return stored.join(F.broadcast(batch.select(*key).distinct()), list(key), "left_semi")


class SourceAlreadyLoaded(RuntimeError):
    """Adding a source that the load log already holds for the table."""


@dataclass
class LoadResult:
    load_id: int
    source_id: str
    table_name: str
    rows_read: int
    rows_valid: int
    rows_rejected: int
    watermark: _dt.datetime | None
    changes: dict[str, int] = field(default_factory=dict)
    touched: list[tuple] = field(default_factory=list)


# Raw columns kept for every staged row; the rest of the raw row is kept for rejects only.
ALWAYS_KEPT = ("received_at", "file_name")


def _stage_extract(wh: Warehouse, extracted: DataFrame, mapping: FeedMapping, source_id: str, load_id: int) -> DataFrame:
    """Stage the extract once: typed rows of valid rows, raw rows and reasons of rejects.

    Valid rows do not carry their raw text (which may hold long free-text columns) into
    staging; rejected rows keep it for the quarantine.
    """
    ann = annotate(extracted, mapping, source_id)
    valid = F.size(REASONS) == 0
    slim = ann.select(
        *[F.col(c) if c in ALWAYS_KEPT else F.when(~valid, F.col(c)).alias(c) for c in mapping.feed_columns],
        F.when(valid, F.col(ROW)).alias(ROW),
        F.col(REASONS),
    )
    return wh.stage(slim, load_id, "extract")


def _extract_stats(annotated: DataFrame, mapping: FeedMapping) -> tuple[int, int, _dt.datetime | None]:
    valid = F.size(REASONS) == 0
    row = annotated.agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(valid, 1)).alias("v"),
        F.max(F.when(valid, F.col(f"{ROW}.{mapping.change_column}"))).alias("w"),
    ).first()
    return int(row["n"]), int(row["v"]), row["w"]


def batch_of(annotated: DataFrame, mapping: FeedMapping, load_id: int | None) -> DataFrame:
    """Valid rows reduced to the greatest version per key (tie rule included), with load_id."""
    latest = latest_per_key(valid_rows(annotated), mapping.key, (*mapping.version, *mapping.tie_break))
    return latest.withColumn("load_id", F.lit(load_id).cast("bigint")).select(*mapping.table.columns)


def _greater(a: _dt.datetime | None, b: _dt.datetime | None) -> _dt.datetime | None:
    return b if a is None else a if b is None else max(a, b)


def run_load(
    wh: Warehouse,
    extracted: DataFrame | None,
    mapping: FeedMapping,
    source_id: str,
    *,
    previous_watermark: _dt.datetime | None = None,
    replace_on: str = "version",
    replace_source: bool = False,
    only_partition: dict | None = None,
    keep_watermark: bool = False,
    started_at: _dt.datetime | None = None,
    stop_before_log: bool = False,
    record_files: bool = False,
    append_only: bool = False,
    staged_extract: DataFrame | None = None,
    load_id: int | None = None,
) -> LoadResult:
    """Load already-extracted raw feed rows into the table of ``mapping``.

    ``replace_on='version'`` replaces a row only with a strictly greater version;
    ``'order'`` also lets the tie rule decide between equal versions (used where arrival
    order must not matter). ``replace_source`` rebuilds all partitions of the source from
    the batch; ``only_partition`` restricts the batch to one partition (a backfill).
    ``append_only`` adds rows with new keys and never changes a stored one.
    """
    table = mapping.table
    table_name = mapping.table_name
    started_at = started_at or now()
    if load_id is None:
        load_id = wh.log_state(source_id, table_name)[0]

    if staged_extract is None:
        annotated = _stage_extract(wh, wh.without_withdrawn(extracted, source_id, table_name), mapping, source_id, load_id)
    else:
        annotated = wh.without_withdrawn(staged_extract, source_id, table_name)
    rows_read, rows_valid, max_valid = _extract_stats(annotated, mapping)
    wh.quarantine(
        table_name, load_id, rejected_rows(annotated, mapping).withColumn("load_id", F.lit(load_id).cast("bigint"))
    )

    batch = batch_of(annotated, mapping, load_id)
    if only_partition:
        for col, value in only_partition.items():
            batch = batch.where(F.col(col) == F.lit(value))
    current = wh.read_table(table_name).where(F.col("source_id") == source_id)
    order = mapping.version if replace_on == "version" else (*mapping.version, *mapping.tie_break)
    parts = [c for c in table.partition_by if c != "source_id"]
    matching = prune_to_keys(current, batch, mapping.key, rows_valid)
    classified = classify_changes(batch, matching, mapping.key, order, carry=[*parts, "load_id"])
    if append_only:
        known = F.when(F.col(CHANGE_TYPE) == "update", "unchanged").otherwise(F.col(CHANGE_TYPE))
        classified = classified.withColumn(CHANGE_TYPE, known)
    classified = wh.stage(classified, load_id, "batch")
    changes, touched = _change_summary(classified, table.partition_by)

    if replace_source or only_partition:
        # Rows identical to the stored ones keep the load_id of the run that wrote them.
        new_rows = classified.withColumn(
            "load_id", F.when(F.col(CHANGE_TYPE) == "unchanged", F.col("target_load_id")).otherwise(F.col("load_id"))
        ).select(*table.columns)
        staged = wh.stage(new_rows, load_id, "table", table.partition_by)
        touched = staged_partitions(staged, table)
        if only_partition:  # rewritten even if the feed has no row left for it
            requested = {"source_id": source_id, **only_partition}
            touched = sorted({*touched, tuple(requested[c] for c in table.partition_by)}, key=str)
    else:
        staged = wh.stage(
            _new_contents(current, classified, table, touched, rows_valid), load_id, "table", table.partition_by
        )
    watermark = previous_watermark if keep_watermark else _greater(previous_watermark, max_valid)
    record = LoadRecord(
        load_id, source_id, table_name, watermark, rows_read, rows_valid, rows_read - rows_valid, started_at, now()
    )
    files = annotated.select("file_name") if record_files else None
    return _publish_and_log(wh, record, staged, changes, touched, replace_source, files, stop_before_log)


def _publish_and_log(
    wh: Warehouse,
    record: LoadRecord,
    staged: DataFrame,
    changes: dict[str, int],
    touched: list[tuple],
    replace_source: bool = False,
    files: DataFrame | None = None,
    stop_before_log: bool = False,
) -> LoadResult:
    """The last steps of a run, whose whole output is staged: publish it, then append its log row."""
    table, load_id = WAREHOUSE_TABLES[record.table_name], record.load_id
    emptied = sorted(set(touched) - set(staged_partitions(staged, table)), key=str)
    _stage_emptied(wh, load_id, table.partition_by, emptied)
    wh.spark.createDataFrame([(replace_source, files is not None)], "replace_source boolean, record_files boolean").coalesce(
        1
    ).write.mode("overwrite").parquet(wh.stage_path(load_id, "run"))
    wh.stage_log(record)
    result = LoadResult(
        load_id, record.source_id, record.table_name, record.rows_read, record.rows_valid, record.rows_rejected,
        record.watermark, changes, touched,
    )
    if stop_before_log:
        return result
    publish_run(wh, record.table_name, record.source_id, load_id, staged, replace_source, emptied)
    if files is not None:
        wh.record_files(record.source_id, record.table_name, files, load_id)
    if not wh.is_logged(load_id):
        wh.append_log(record)
    return result


def store_changes(
    wh: Warehouse,
    classified: DataFrame,
    table_name: str,
    source_id: str,
    load_id: int,
    *,
    rows_read: int,
    rows_valid: int,
    watermark: _dt.datetime | None,
    started_at: _dt.datetime | None = None,
    stop_before_log: bool = False,
) -> LoadResult:
    """Apply a classified batch to a table: inserts, updates and deletions of one source's keys.

    ``classified`` has the table's columns, ``change_type``, and each partition column of the
    stored row as ``target_<column>``. Only partitions that gain, change or lose a row are rewritten.
    """
    table = WAREHOUSE_TABLES[table_name]
    current = wh.read_table(table_name).where(F.col("source_id") == source_id)
    classified = wh.stage(classified, load_id, "batch")
    changes, touched = _change_summary(classified, table.partition_by)
    staged = wh.stage(_new_contents(current, classified, table, touched, sum(changes.values())), load_id, "table", table.partition_by)
    record = LoadRecord(
        load_id, source_id, table_name, watermark, rows_read, rows_valid, rows_read - rows_valid, started_at or now(), now()
    )
    return _publish_and_log(wh, record, staged, changes, touched, stop_before_log=stop_before_log)


def publish_run(
    wh: Warehouse, table_name: str, source_id: str, load_id: int, staged: DataFrame, replace_source: bool,
    emptied: list[tuple] = (),
) -> None:
    if replace_source:
        wh.replace_source(table_name, source_id, staged)
    else:
        wh.publish(table_name, staged, emptied)


def _stage_emptied(wh: Warehouse, load_id: int, partition_by: tuple[str, ...], emptied: list[tuple]) -> None:
    """Record the partitions a run leaves empty, so a republish clears them as well."""
    schema = ", ".join(f"{c} string" for c in partition_by)
    rows = [tuple(str(v) for v in values) for values in emptied]
    wh.spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(wh.stage_path(load_id, "emptied"))


def _staged_emptied(wh: Warehouse, load_id: int) -> list[tuple]:
    return [tuple(r) for r in wh.staged(load_id, "emptied").collect()]


def resume_pending(wh: Warehouse) -> list[int]:
    """Finish runs that were fully staged but never logged: republish, then log them.

    The staged output is published again rather than recomputed from a target that the
    stopped run may have half rewritten; dynamic partition overwrite makes this idempotent.
    A full reload again replaces all partitions of its source, a file-based run again records
    its files, and a run followed by a logged later one is left alone (see ``pending_runs``).
    """
    done = []
    for record in wh.pending_runs():
        staged = wh.read_staged(record.load_id, "table", WAREHOUSE_TABLES[record.table_name].schema)
        run = wh.staged(record.load_id, "run").first()
        publish_run(
            wh, record.table_name, record.source_id, record.load_id, staged, run["replace_source"],
            _staged_emptied(wh, record.load_id),
        )
        if run["record_files"]:
            files = wh.staged(record.load_id, "extract").select("file_name")
            wh.record_files(record.source_id, record.table_name, files, record.load_id)
        wh.append_log(record)
        done.append(record.load_id)
    return done


def _change_summary(classified: DataFrame, partition_by: tuple[str, ...]) -> tuple[dict[str, int], list[tuple]]:
    """Keys per change type and the partitions the run rewrites, from one small aggregation.

    A partition is rewritten if it receives an inserted or updated row, or loses a deleted key
    or an updated one that moved out of it (an order date moved to another year). The result
    has one row per change type and partition pair, so it stays small.
    """
    old = {c: f"target_{c}" for c in partition_by if c != "source_id"}
    rows = classified.groupBy(CHANGE_TYPE, *partition_by, *old.values()).agg(F.count(F.lit(1)).alias("n")).collect()
    changes: dict[str, int] = {}
    touched: set[tuple] = set()
    for r in rows:
        kind = r[CHANGE_TYPE]
        changes[kind] = changes.get(kind, 0) + int(r["n"])
        if kind in WRITES:
            touched.add(tuple(r[c] for c in partition_by))
        if kind in REMOVES:
            touched.add(tuple(r[old.get(c, c)] for c in partition_by))
    return changes, sorted(touched, key=lambda t: tuple(str(v) for v in t))


def staged_partitions(staged: DataFrame, table) -> list[tuple]:
    """Partition values present in staged partitioned files, from the file listing alone."""
    types = {f.name: f.dataType.simpleString() for f in table.schema.fields}
    found = set()
    for path in staged.inputFiles():
        parts = dict(seg.split("=", 1) for seg in path.split("/") if "=" in seg)
        if all(c in parts for c in table.partition_by):
            found.add(tuple(_typed_value(unquote(parts[c]), types[c]) for c in table.partition_by))
    return sorted(found, key=lambda t: tuple(str(v) for v in t))


def _typed_value(text: str, dtype: str):
    if text == "__HIVE_DEFAULT_PARTITION__":
        return None
    return int(text) if dtype in ("int", "bigint") else text


def partition_filter(partition_by: tuple[str, ...], touched: list[tuple]):
    if not touched:
        return F.lit(False)
    conds = [
        reduce(lambda a, b: a & b, [F.col(c) == F.lit(v) for c, v in zip(partition_by, values, strict=True)])
        for values in touched
    ]
    return reduce(lambda a, b: a | b, conds)


def _new_contents(
    current: DataFrame, classified: DataFrame, table, touched: list[tuple], batch_rows: int | None = None
) -> DataFrame:
    """Full new contents of the touched partitions: kept rows plus inserted/updated rows."""
    changes = classified.where(F.col(CHANGE_TYPE).isin(*WRITES)).select(*table.columns)
    in_touched = current.where(partition_filter(table.partition_by, touched))
    replaced = classified.where(F.col(CHANGE_TYPE).isin(*WRITES, *REMOVES)).select(*table.key)
    if batch_rows is not None and batch_rows <= BROADCAST_KEYS_LIMIT:
        replaced = F.broadcast(replaced)
    kept = in_touched.join(replaced, list(table.key), "left_anti")
    return kept.unionByName(changes)


# --------------------------------------------------------------------------- entry points


def add_source(
    wh: Warehouse,
    feed: DataFrame,
    mapping: FeedMapping,
    source_id: str,
    *,
    upper: _dt.datetime | str | None = None,
    started_at: _dt.datetime | None = None,
    append_only: bool = False,
) -> LoadResult:
    """Bring a new source's rows into an existing table; other sources' rows stay as they are."""
    if wh.has_loaded(source_id, mapping.table_name):
        raise SourceAlreadyLoaded(f"{source_id} is already loaded into {mapping.table_name}")
    extracted = extract_increment(feed, mapping.change_column, None, upper=upper)
    return run_load(wh, extracted, mapping, source_id, started_at=started_at, append_only=append_only)


def plan_increment(
    wh: Warehouse,
    feed: DataFrame,
    mapping: FeedMapping,
    source_id: str,
    *,
    run_time: _dt.datetime,
    lookback: _dt.timedelta | None = None,
    load_id: int | None = None,
) -> DataFrame:
    """What the next incremental run would do, without writing: its classified batch.

    One row per key of the increment with ``change_type`` and the target's version.
    """
    if lookback is None:
        lookback = _dt.timedelta(days=int(wh.spec(source_id, mapping.table_name)["lookback_days"]))
    watermark = wh.watermark(source_id, mapping.table_name)
    seen = feed.where(F.col("received_at") < F.lit(str(run_time)).cast("timestamp_ntz"))
    extracted = extract_increment(seen, mapping.change_column, watermark, lookback, run_time)
    batch = batch_of(annotate(extracted, mapping, source_id), mapping, load_id if load_id is not None else wh.next_load_id())
    current = wh.read_table(mapping.table_name).where(F.col("source_id") == source_id)
    parts = [c for c in mapping.table.partition_by if c != "source_id"]
    return classify_changes(batch, current, mapping.key, mapping.version, carry=[*parts, "load_id"])


def replay_run(wh: Warehouse, load_id: int, mapping: FeedMapping, source_id: str) -> LoadResult:
    """Apply the rows a past run extracted once more; only strictly newer versions change rows."""
    return run_load(
        wh, None, mapping, source_id, previous_watermark=wh.watermark(source_id, mapping.table_name),
        staged_extract=wh.staged(load_id, "extract"),
    )


def load_new_files(
    wh: Warehouse,
    feed: DataFrame,
    mapping: FeedMapping,
    source_id: str,
    *,
    last_file: str | None = None,
) -> LoadResult:
    """Load the rows of delivery files not processed yet (names up to ``last_file``).

    No change-time filter applies, so late rows are never skipped; a row replaces the
    stored one when it wins under the full order (version, then the tie rule), which makes
    the result independent of the order in which files are processed. The processed file
    names are recorded with the run's load_id, so a rerun skips them.
    """
    pending = feed.join(wh.processed_files(source_id, mapping.table_name).select("file_name"), "file_name", "left_anti")
    if last_file is not None:
        pending = pending.where(F.col("file_name") <= F.lit(last_file))
    pending = pending.select(*mapping.feed_columns)
    return run_load(
        wh, pending, mapping, source_id, previous_watermark=wh.watermark(source_id, mapping.table_name),
        replace_on="order", record_files=True,
    )


def incremental_load(
    wh: Warehouse,
    feed: DataFrame,
    mapping: FeedMapping,
    source_id: str,
    *,
    run_time: _dt.datetime | None = None,
    lookback: _dt.timedelta | None = None,
    arrival_column: str | None = "received_at",
    strict_after_watermark: bool = False,
    stop_before_log: bool = False,
    append_only: bool = False,
) -> LoadResult:
    """Load what is new since the last run: ``W - lookback <= change <= run_time`` or NULL.

    ``W`` is the logged watermark of the source and table (none: load everything up to
    ``run_time``). With ``arrival_column`` only rows that had arrived before ``run_time``
    are visible, as they would be for a run at that time. The lookback defaults to the
    source spec's. A watermark later than the start of the run that logged it came from a
    change time in the future; the extract then starts from that run's start.
    """
    if lookback is None:
        lookback = _dt.timedelta(days=int(wh.spec(source_id, mapping.table_name)["lookback_days"]))
    watermark = wh.watermark(source_id, mapping.table_name)
    seen = feed
    if run_time is not None and arrival_column:
        seen = seen.where(F.col(arrival_column) < F.lit(str(run_time)).cast("timestamp_ntz"))
    col = mapping.change_column
    if strict_after_watermark and watermark is not None:
        extracted = seen.where(
            F.col(col).isNull()
            | ((F.col(col) > F.lit(str(watermark)).cast("timestamp_ntz"))
               & (F.col(col) <= F.lit(str(run_time)).cast("timestamp_ntz")))
        )
    else:
        started = wh.last_started(source_id, mapping.table_name) if watermark is not None else None
        since = watermark if started is None else min(watermark, started)
        extracted = extract_increment(seen, col, since, lookback, run_time)
    return run_load(
        wh, extracted, mapping, source_id, previous_watermark=watermark, started_at=run_time,
        stop_before_log=stop_before_log, append_only=append_only,
    )


def full_reload(
    wh: Warehouse, feed: DataFrame, mapping: FeedMapping, source_id: str, *, stop_before_log: bool = False
) -> LoadResult:
    """Rebuild every partition of the source from the whole feed."""
    return run_load(
        wh, feed, mapping, source_id, previous_watermark=wh.watermark(source_id, mapping.table_name),
        replace_on="order", replace_source=True, stop_before_log=stop_before_log,
    )


def backfill_partition(
    wh: Warehouse, feed: DataFrame, mapping: FeedMapping, source_id: str, partition: dict
) -> LoadResult:
    """Reload one partition of the source from the whole feed; the watermark stays put."""
    return run_load(
        wh, feed, mapping, source_id, previous_watermark=wh.watermark(source_id, mapping.table_name),
        replace_on="order", only_partition=partition, keep_watermark=True,
    )
