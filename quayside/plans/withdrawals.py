"""Take faulty deliveries back out of the warehouse, as if they had never come."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.changes import CHANGE_TYPE
from quayside.operators.latest import latest_per_key
from quayside.operators.mapping import REASONS, ROW, annotate, valid_rows
from quayside.plans import loads as L
from quayside.plans.jobs import PARTNER, feed, open_warehouse
from quayside.sources.warehouse import Warehouse
from quayside.specs import ORDERS_MAPPING, FeedMapping

# The partner declared its deliveries of March 2024 faulty.
FIRST_FAULTY, LAST_FAULTY = "orders_20240301.csv", "orders_20240331.csv"


def withdraw_files(wh: Warehouse, deliveries: DataFrame, mapping: FeedMapping, source_id: str, first_file: str, last_file: str) -> L.LoadResult:
    """Undo what the files from ``first_file`` to ``last_file`` (names compared as text) brought.

    Every key they name gets the row that wins among the other deliveries, even if its version is
    lower than the stored one; a key that no other delivery has leaves the table. The files are logged
    before anything else happens, so from then on no load takes them, and a withdrawal that stopped
    midway is finished by repeating it. The rows can come back under other file names, through
    ``load_new_files``: the watermark stays, so a load by change time may pass over them.
    """
    table, table_name, key = mapping.table, mapping.table_name, list(mapping.key)
    load_id, watermark, _ = wh.log_state(source_id, table_name)
    faulty = F.col("file_name").between(first_file, last_file)
    wh.record_withdrawn(source_id, table_name, deliveries.where(faulty), load_id)

    annotated = annotate(deliveries.where(faulty), mapping, source_id)
    named = wh.stage(annotated.select(*[F.col(f"{ROW}.{k}") for k in key], (F.size(REASONS) == 0).alias("valid")), load_id, "extract")
    rows_read, rows_valid = named.agg(F.count(F.lit(1)), F.count(F.when(F.col("valid"), 1))).first()
    affected = named.where("valid").select(*key).distinct()

    others = valid_rows(annotate(wh.without_withdrawn(deliveries, source_id, table_name), mapping, source_id))
    best = latest_per_key(L.prune_to_keys(others, affected, key, rows_valid), key, (*mapping.version, *mapping.tie_break))
    values = [c for c in table.columns if c not in (*key, "source_id", "load_id")]
    stored = wh.read_table(table_name).where(F.col("source_id") == source_id).join(affected, key, "left_semi")
    both = stored.select(*key, F.struct(*values).alias("old")).join(best.select(*key, F.struct(*values).alias("new")), key, "left")
    label = F.when(F.col("new").isNull(), "delete").when(F.col("new") == F.col("old"), "unchanged").otherwise("update")
    classified = both.select(
        F.lit(source_id).alias("source_id"), *key, F.coalesce("new", "old").alias("row"), F.lit(load_id).cast("bigint").alias("load_id"),
        label.alias(CHANGE_TYPE), *[F.col(f"old.{c}").alias(f"target_{c}") for c in table.partition_by if c != "source_id"],
    ).select("*", "row.*").drop("row")
    result = L.store_changes(wh, classified, table_name, source_id, load_id, rows_read=rows_read, rows_valid=rows_valid, watermark=watermark)
    if rows_valid < rows_read:
        closed = wh.open_rejects(table_name).where(faulty).select("reject_key", F.array().cast("array<string>").alias("reasons"))
        wh.record_reviews(table_name, load_id, closed.distinct())
    return result


def withdraw_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """wh_orders once the partner's faulty deliveries are withdrawn and the versions they had replaced are back."""
    wh = open_warehouse(spark, tables_dir, "withdrawals")
    deliveries = feed(spark, tables_dir, ORDERS_MAPPING)
    L.add_source(wh, deliveries, ORDERS_MAPPING, PARTNER)
    withdraw_files(wh, deliveries, ORDERS_MAPPING, PARTNER, FIRST_FAULTY, LAST_FAULTY)
    return wh.read_table("orders")
