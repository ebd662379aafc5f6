"""Reload quarantined rows once their source has corrected them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.changes import classify_changes
from quayside.operators.mapping import REASONS, annotate
from quayside.plans import loads as L
from quayside.plans.jobs import PARTNER, feed, open_warehouse, table
from quayside.sources.warehouse import Warehouse
from quayside.specs import ORDERS_MAPPING, FeedMapping

# What identifies a refused row in its correction, as it was sent.
SENT = ("file_name", "order_no", "changed_at", "rev")


def corrected(rejects: DataFrame, fixes: DataFrame, feed_columns: list[str]) -> DataFrame:
    """The rejects that a correction applies to, with its values in place of those that were sent.

    Of several corrections of a row, the one sent last counts. NULL identifies a NULL.
    """
    sets = [c for c in fixes.columns if c.startswith("set_")]
    last = fixes.groupBy(*[F.col(c).alias(f"fix_{c}") for c in SENT]).agg(F.max(F.struct("sent_at", "fix_id", *sets)).alias("fix"))
    same = [F.col(c).eqNullSafe(F.col(f"fix_{c}")) for c in SENT]
    values = [F.coalesce(F.col(f"fix.set_{c}"), F.col(c)).alias(c) if f"set_{c}" in sets else F.col(c) for c in feed_columns]
    return rejects.join(last, same).select("reject_key", *values)


def reprocess_quarantine(wh: Warehouse, fixes: DataFrame, mapping: FeedMapping = ORDERS_MAPPING, source_id: str = PARTNER) -> L.LoadResult:
    """Load the quarantined rows of a feed that are valid once corrected.

    They compete with the stored rows in the full order of the mapping, tie rule included, so the table
    ends up as if the feed had been sent right. Rows that load leave the open
    quarantine; those still invalid stay, with their new reasons. Only the quarantine is read, not
    the feed. If a run stops before it has closed its rows, the next one finds them loaded already.
    """
    table_name = mapping.table_name
    load_id, watermark, _ = wh.log_state(source_id, table_name)
    # Equal copies of a row, also those refused by several runs, have one outcome.
    rejects = wh.open_rejects(table_name).dropDuplicates(["reject_key"])
    fixed = corrected(rejects, fixes, mapping.feed_columns)
    keyed = annotate(fixed, mapping, source_id, carry=("reject_key",))
    annotated = wh.stage(keyed, load_id, "extract")
    rows_read, rows_valid, newest = L._extract_stats(annotated, mapping)

    batch = L.batch_of(annotated, mapping, load_id)
    current = wh.read_table(table_name).where(F.col("source_id") == source_id)
    parts = [c for c in mapping.table.partition_by if c != "source_id"]
    matching = L.prune_to_keys(current, batch, mapping.key, rows_valid)
    classified = classify_changes(batch, matching, mapping.key, (*mapping.version, *mapping.tie_break), carry=parts)
    result = L.store_changes(
        wh, classified, table_name, source_id, load_id, rows_read=rows_read, rows_valid=rows_valid,
        watermark=L._greater(watermark, newest),
    )
    wh.record_reviews(table_name, load_id, annotated.select("reject_key", REASONS))
    return result


def quarantine_reprocessing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partner orders once the corrections of refused rows are loaded from quarantine."""
    wh = open_warehouse(spark, tables_dir, "corrections")
    L.add_source(wh, feed(spark, tables_dir, ORDERS_MAPPING), ORDERS_MAPPING, PARTNER)
    reprocess_quarantine(wh, table(spark, tables_dir, "order_fixes"))
    return wh.read_table("orders").where(F.col("source_id") == PARTNER)
