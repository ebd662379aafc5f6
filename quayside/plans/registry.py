"""Run every registered source: add first-time sources, load the others incrementally.

The source specs table says, per (source_id, table_name), where the landing data lies,
in which format, and with which lookback. A spec with no load-log row is added (its
first load); the others load the increment since their watermark. Each spec runs in
isolation: a failure is reported in the summary and does not stop the other specs.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.plans import loads as L
from quayside.sources.feeds import read_feed
from quayside.sources.warehouse import Warehouse
from quayside.specs import MAPPINGS, FeedMapping

logger = logging.getLogger(__name__)

SUMMARY_SCHEMA = "load_id bigint, source_id string, table_name string, run_kind string"
# Dimensions load before facts, so a fact row can find the rows it references.
TABLE_ORDER = {"customers": 0, "products": 1, "orders": 2}


def read_landing(spark: SparkSession, path: str, fmt: str, mapping: FeedMapping) -> DataFrame:
    """The landing data of a spec; a missing folder means nothing has landed yet."""
    try:
        return read_feed(spark, path, mapping.feed_schema, fmt)
    except AnalysisException as exc:
        if (exc.getCondition() or "").startswith("PATH_NOT_FOUND"):
            return spark.createDataFrame([], mapping.feed_schema)
        raise


def run_registered_sources(
    wh: Warehouse, landing_root: str, mappings: dict[str | tuple[str, str], FeedMapping] | None = None
) -> DataFrame:
    """Run each enabled spec once; returns one summary row per spec run.

    ``mappings`` holds the feed layout of a (source_id, table_name), or of a table name for
    sources without a layout of their own. Specs in append mode only add rows with new keys.
    The error of a failed spec is logged.
    """
    spark = wh.spark
    mappings = mappings or MAPPINGS
    specs = sorted(
        (r.asDict() for r in wh.source_specs().where(F.col("enabled")).collect()),
        key=lambda s: (TABLE_ORDER.get(s["table_name"], 9), s["spec_id"]),
    )
    runs = []
    for spec in specs:
        source_id, table_name = spec["source_id"], spec["table_name"]
        append = spec["write_mode"] == "append"
        try:
            mapping = mappings.get((source_id, table_name)) or mappings[table_name]
            landing = read_landing(
                spark, f"{landing_root.rstrip('/')}/{spec['location'].strip('/')}", spec["source_format"], mapping
            )
            if wh.has_loaded(source_id, table_name):
                result = L.incremental_load(wh, landing, mapping, source_id, arrival_column=None, append_only=append)
                runs.append((result.load_id, source_id, table_name, "incremental"))
            else:
                result = L.add_source(wh, landing, mapping, source_id, append_only=append)
                runs.append((result.load_id, source_id, table_name, "add"))
        except Exception:  # one failing spec must not stop the others
            logger.exception("loading %s of source %s failed", table_name, source_id)
            runs.append((None, source_id, table_name, "failed"))
    summary = spark.createDataFrame(runs, SUMMARY_SCHEMA)
    log = wh.load_log().select("load_id", "rows_read", "rows_valid", "rows_rejected", "watermark")
    return summary.join(log, "load_id", "left").select(
        "source_id", "table_name", "run_kind", "rows_read", "rows_valid", "rows_rejected", "watermark"
    )
