"""Structured Streaming over landing folders: upserts, quarantine and per-file metrics.

The landing folder receives delivery files over time. Each stream reads it with the
feed's declared schema (file source, checkpointed), so a restart resumes after the last
committed micro-batch and never reprocesses or skips a file.

* ``start_upsert_stream`` applies every micro-batch as one load run. Rows replace a
  stored row only when they win under the full order (version, then the tie rule), so
  the result does not depend on arrival order and re-applying a batch changes nothing:
  a batch replayed after a failure has no double effect.
* ``start_quarantine_stream`` appends rejected rows with their reasons to a Parquet
  sink; the file sink's own commit log makes the output exactly-once.
* ``start_file_metrics_stream`` writes per-batch partial metrics of each delivery file
  under the batch id (overwritten if the batch is replayed); ``file_metrics`` combines
  the partials, so counts are never doubled by a restart.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.operators.mapping import REASONS, ROW, annotate, rejected_rows
from quayside.plans import loads as L
from quayside.sources.warehouse import Warehouse
from quayside.specs import FeedMapping

MAX_FILES_PER_BATCH = 500


def feed_stream(spark: SparkSession, landing: str, mapping: FeedMapping, max_files: int = MAX_FILES_PER_BATCH) -> DataFrame:
    """The landing folder as a stream of feed rows, oldest files first."""
    return (
        spark.readStream.schema(mapping.feed_schema)
        .option("maxFilesPerTrigger", max_files)
        .option("latestFirst", "false")
        .parquet(landing)
        .select(*mapping.feed_columns)
    )


def _run(query_writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = query_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_upsert_stream(
    wh: Warehouse,
    landing: str,
    mapping: FeedMapping,
    source_id: str,
    checkpoint: str,
    *,
    available_now: bool = True,
    max_files: int = MAX_FILES_PER_BATCH,
) -> StreamingQuery:
    """Continuously upsert the landing feed into the warehouse table of ``mapping``."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        L.run_load(
            wh, batch, mapping, source_id,
            previous_watermark=wh.watermark(source_id, mapping.table_name),
            replace_on="order",
            load_id=_batch_load_id(wh, f"{checkpoint.rstrip('/')}-loads", batch_id),
        )

    stream = feed_stream(wh.spark, landing, mapping, max_files)
    return _run(stream.writeStream.foreachBatch(apply), checkpoint, available_now)


def _batch_load_id(wh: Warehouse, registry: str, batch_id: int) -> int:
    """The load_id of a micro-batch: allocated once, then reused if the batch is replayed.

    A replayed batch (its effects written but the checkpoint not yet committed) therefore
    rewrites the same staging and quarantine folders and finds its log row present.
    """
    path = f"{registry}/batch_id={batch_id}"
    try:
        return int(wh.spark.read.parquet(path).first()["load_id"])
    except AnalysisException as exc:
        if not (exc.getCondition() or "").startswith("PATH_NOT_FOUND"):
            raise
    load_id = wh.next_load_id()
    wh.spark.createDataFrame([(load_id,)], "load_id bigint").coalesce(1).write.mode("overwrite").parquet(path)
    return load_id


def start_quarantine_stream(
    spark: SparkSession,
    landing: str,
    mapping: FeedMapping,
    sink: str,
    checkpoint: str,
    *,
    available_now: bool = True,
    max_files: int = MAX_FILES_PER_BATCH,
) -> StreamingQuery:
    """Append each rejected feed row, raw and with its reasons, to a Parquet sink."""
    rejects = rejected_rows(annotate(feed_stream(spark, landing, mapping, max_files), mapping), mapping)
    return _run(rejects.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint, available_now)


def _file_partials(batch: DataFrame, mapping: FeedMapping) -> tuple[DataFrame, DataFrame]:
    ann = annotate(batch, mapping)
    valid = F.size(REASONS) == 0
    partials = ann.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(valid, 1)).alias("valid_rows"),
        F.count(F.when(~valid, 1)).alias("rejected_rows"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    orders = ann.where(valid).select("file_name", F.col(f"{ROW}.{mapping.key[0]}").alias("key")).distinct()
    return partials, orders


def start_file_metrics_stream(
    spark: SparkSession,
    landing: str,
    mapping: FeedMapping,
    store: str,
    checkpoint: str,
    *,
    available_now: bool = True,
    max_files: int = MAX_FILES_PER_BATCH,
) -> StreamingQuery:
    """Record per-batch metrics of each delivery file under ``store``."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        partials, keys = _file_partials(batch, mapping)
        partials.write.mode("overwrite").parquet(f"{store}/partials/batch_id={batch_id}")
        keys.write.mode("overwrite").parquet(f"{store}/keys/batch_id={batch_id}")

    return _run(feed_stream(spark, landing, mapping, max_files).writeStream.foreachBatch(apply), checkpoint, available_now)


def file_metrics(spark: SparkSession, store: str) -> DataFrame:
    """Per delivery file: rows, valid and rejected rows, distinct valid keys, first and last arrival."""
    partials = spark.read.parquet(f"{store}/partials").groupBy("file_name").agg(
        F.sum("rows").alias("rows"),
        F.sum("valid_rows").alias("valid_rows"),
        F.sum("rejected_rows").alias("rejected_rows"),
        F.min("first_received").alias("first_received"),
        F.max("last_received").alias("last_received"),
    )
    keys = (
        spark.read.parquet(f"{store}/keys").select("file_name", "key").distinct()
        .groupBy("file_name").agg(F.count(F.lit(1)).alias("distinct_orders"))
    )
    return partials.join(keys, "file_name", "left").select(
        "file_name",
        F.col("rows").cast("bigint"),
        F.col("valid_rows").cast("bigint"),
        F.col("rejected_rows").cast("bigint"),
        F.coalesce("distinct_orders", F.lit(0)).cast("bigint").alias("distinct_orders"),
        "first_received",
        "last_received",
    )
