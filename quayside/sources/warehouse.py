"""The warehouse store: partitioned Parquet tables, a load log, quarantine and staging.

Layout under one root folder::

    tables/<wh table>/source_id=.../order_year=.../part-*.parquet
    load_log/                      one row per completed run (append only)
    source_specs/                  registered sources
    quarantine/<feed>/load_id=N/   rejected raw rows with reasons, one folder per run
    reviews/<feed>/load_id=N/      outcome of a later look at quarantined rows
    deleted/<wh table>/load_id=N/  keys and versions of rows that a source deleted
    refusals/                      deliveries refused as a whole, and loads that failed
    staging/<load_id>/<name>/      everything a run computes, written before publishing
    staged_log/                    log rows of fully staged runs (committed or not)
    processed_files/               delivery files already loaded, with their load_id

A run computes its whole output into ``staging/<load_id>`` first, so the published table
is never read and overwritten by the same plan, the source is read once, and a run that
stops after staging can be republished instead of recomputed. Publishing replaces only
the partitions present in the staged data (dynamic partition overwrite); files of other
partitions are not touched. The load-log row is appended last, so a failed run never
moves the watermark.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import asdict, dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.specs import (
    LOAD_LOG_SCHEMA,
    SOURCE_SPECS_SCHEMA,
    WAREHOUSE_TABLES,
    TableSpec,
)


REVIEWS_SCHEMA = "reject_key string, reasons array<string>, load_id bigint"
REFUSALS_SCHEMA = "source_id string, table_name string, taken_at timestamp_ntz, reason string, refused_at timestamp_ntz"
PUBLICATIONS_SCHEMA = "table_name string, load_id bigint"
PROCESSED_SCHEMA = "source_id string, table_name string, file_name string, load_id bigint"


@dataclass(frozen=True)
class LoadRecord:
    """One row of the load log."""

    load_id: int
    source_id: str
    table_name: str
    watermark: _dt.datetime | None
    rows_read: int
    rows_valid: int
    rows_rejected: int
    started_at: _dt.datetime
    finished_at: _dt.datetime


def _now() -> _dt.datetime:
    return _dt.datetime.now(_dt.UTC).replace(tzinfo=None, microsecond=0)


class Warehouse:
    """Handle on a warehouse root folder (local path, HDFS or object store URI)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # ----------------------------------------------------------------- paths
    def _path(self, *parts: object) -> str:
        return "/".join([self.root, *[str(p) for p in parts]])

    def table_path(self, table_name: str) -> str:
        return self._path("tables", WAREHOUSE_TABLES[table_name].name)

    def stage_path(self, load_id: int, name: str) -> str:
        return self._path("staging", load_id, name)

    # ------------------------------------------------------------- creation
    @classmethod
    def create(
        cls,
        spark: SparkSession,
        root: str,
        tables: dict[str, DataFrame],
        load_log: DataFrame,
        source_specs: DataFrame,
    ) -> Warehouse:
        """Lay existing table exports out in the partitioned store (one-off migration)."""
        wh = cls(spark, root)
        for table_name, df in tables.items():
            spec = WAREHOUSE_TABLES[table_name]
            wh._write_partitioned(_conform_to(df, spec.schema), spec, wh.table_path(table_name), "errorifexists")
        _conform_to(load_log, LOAD_LOG_SCHEMA).write.mode("errorifexists").parquet(wh._path("load_log"))
        _conform_to(source_specs, SOURCE_SPECS_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(
            wh._path("source_specs")
        )
        return wh

    # ---------------------------------------------------------------- tables
    def append(self, table_name: str, rows: DataFrame) -> None:
        """Add rows to a table as new files; no stored file is read, replaced or removed."""
        spec = WAREHOUSE_TABLES[table_name]
        self._write_partitioned(rows.select(*spec.columns), spec, self.table_path(table_name), "append")

    def read_table(self, table_name: str, may_lack: bool = False) -> DataFrame:
        """The rows of a table; with ``may_lack``, none if nothing was ever written to it."""
        spec = WAREHOUSE_TABLES[table_name]
        path = self.table_path(table_name)
        if may_lack:
            return self._read_or_empty(path, spec.schema).select(*spec.columns)
        return (
            self.spark.read.schema(spec.schema)
            .option("basePath", path)
            .parquet(path)
            .select(*spec.columns)
        )

    def _write_partitioned(self, df: DataFrame, spec: TableSpec, path: str, mode: str) -> None:
        (
            _by_partition(df, spec.partition_by)
            .write.mode(mode)
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*spec.partition_by)
            .parquet(path)
        )

    def publish(self, table_name: str, staged: DataFrame, emptied: list[tuple] = ()) -> None:
        """Replace the table partitions present in ``staged`` (which holds their full contents).

        Staged files are already divided by partition and well sized, so they are copied as they are,
        without a shuffle.

        ``emptied`` lists partitions the run rewrote to nothing (every key left them); they
        are overwritten with an empty file, since dynamic overwrite only replaces
        partitions that appear in the data.
        """
        spec = WAREHOUSE_TABLES[table_name]
        (
            staged.select(*spec.columns).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").partitionBy(*spec.partition_by).parquet(self.table_path(table_name))
        )
        data_schema = StructType([f for f in spec.schema.fields if f.name not in spec.partition_by])
        for values in emptied:
            sub = "/".join(f"{c}={v}" for c, v in zip(spec.partition_by, values, strict=True))
            self.spark.createDataFrame([], data_schema).coalesce(1).write.mode("overwrite").parquet(
                f"{self.table_path(table_name)}/{sub}"
            )

    def replace_source(self, table_name: str, source_id: str, staged: DataFrame) -> None:
        """Replace every partition of one source, including ones absent from ``staged``."""
        spec = WAREHOUSE_TABLES[table_name]
        rest = [c for c in spec.partition_by if c != "source_id"]
        target = f"{self.table_path(table_name)}/source_id={source_id}"
        data = staged.where(F.col("source_id") == source_id).drop("source_id")
        writer = data.write.mode("overwrite").option("partitionOverwriteMode", "static")
        if rest:
            writer = writer.partitionBy(*rest)
        writer.parquet(target)

    # --------------------------------------------------------------- staging
    def stage(self, df: DataFrame, load_id: int, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Write ``df`` under the run's staging folder and return it read back.

        This cuts the lineage: later steps read a fixed snapshot instead of re-running the
        plan against sources or tables that the run itself is about to change.
        """
        path = self.stage_path(load_id, name)
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = _by_partition(df, partition_by).write.mode("overwrite").partitionBy(*partition_by)
        writer.parquet(path)
        return self.read_staged(load_id, name, df.schema)

    def staged(self, load_id: int, name: str) -> DataFrame:
        """A staged output of a run, with the schema the run wrote."""
        path = self.stage_path(load_id, name)
        return self.spark.read.option("basePath", path).parquet(path)

    def read_staged(self, load_id: int, name: str, schema: StructType) -> DataFrame:
        path = self.stage_path(load_id, name)
        return self.spark.read.schema(schema).option("basePath", path).parquet(path).select(*schema.fieldNames())

    # ------------------------------------------------------------ quarantine
    def quarantine(self, table_name: str, load_id: int, rejects: DataFrame) -> None:
        """Store a run's rejected rows; rewriting the same run's folder keeps a retry idempotent."""
        rejects.drop("load_id").write.mode("overwrite").parquet(self._path("quarantine", table_name, f"load_id={load_id}"))

    def quarantine_runs(self, name: str, rejects: DataFrame) -> None:
        """Store the rejected rows of several runs, told apart by their ``load_id``, in one write."""
        rejects.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load_id").parquet(self._path("quarantine", name))

    def read_quarantine(self, table_name: str) -> DataFrame:
        """Rejected rows with their reasons, one row for each run (``load_id``) that extracted them.

        A catch-up stores each reject once with its first and last run; it is expanded here.
        """
        found = []
        for kind in ("quarantine", "quarantine_ranges"):
            path = self._path(kind, table_name)
            try:
                found.append(self.spark.read.option("basePath", path).parquet(path))
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
                continue
            if kind == "quarantine_ranges":
                runs = F.explode(F.sequence("first_load_id", "last_load_id"))
                found[-1] = found[-1].withColumn("load_id", runs).drop("first_load_id", "last_load_id", "first_load_id_base")
        if not found:
            raise FileNotFoundError(f"nothing was quarantined for {table_name}")
        return found[0] if len(found) == 1 else found[0].unionByName(found[1])

    def open_rejects(self, name: str) -> DataFrame:
        """Quarantined rows that no review has closed, with the reasons of the latest review, if any.

        Adds ``reject_key``, which rows sent with equal content share. A row that is sent and
        rejected again after its review is open again.
        """
        rejects = self.read_quarantine(name)
        raw = sorted(c for c in rejects.columns if c not in ("reasons", "load_id"))
        keyed = rejects.withColumn("reject_key", F.sha2(F.to_json(F.struct(*raw)), 256))
        reviews = self._read_or_empty(self._path("reviews", name), REVIEWS_SCHEMA)
        latest = reviews.groupBy("reject_key").agg(F.max(F.struct("load_id", "reasons")).alias("review"))
        reviewed = F.coalesce(F.col("review.load_id") > F.col("load_id"), F.lit(False))
        return (
            keyed.join(latest, "reject_key", "left")
            .withColumn("reasons", F.when(reviewed, F.col("review.reasons")).otherwise(F.col("reasons")))
            .where(F.size("reasons") > 0)
            .drop("review")
        )

    def record_reviews(self, name: str, load_id: int, reviews: DataFrame) -> None:
        """Store what a run found for quarantined rows: (reject_key, reasons), no reasons if now valid."""
        reviews.select("reject_key", "reasons").write.mode("overwrite").parquet(self._path("reviews", name, f"load_id={load_id}"))

    # -------------------------------------------------------------- deletions
    def deletions(self, table_name: str, schema) -> DataFrame:
        """Keys that sources have deleted, with the version of the deletion."""
        return self._read_or_empty(self._path("deleted", WAREHOUSE_TABLES[table_name].name), schema)

    def record_deletions(self, table_name: str, load_id: int, deletions: DataFrame) -> None:
        deletions.write.mode("overwrite").parquet(self._path("deleted", WAREHOUSE_TABLES[table_name].name, f"load_id={load_id}"))

    # --------------------------------------------------------------- load log
    def load_log(self) -> DataFrame:
        return self.spark.read.schema(LOAD_LOG_SCHEMA).parquet(self._path("load_log"))

    def source_specs(self) -> DataFrame:
        return self.spark.read.schema(SOURCE_SPECS_SCHEMA).parquet(self._path("source_specs"))

    def spec(self, source_id: str, table_name: str) -> dict:
        rows = (
            self.source_specs()
            .where((F.col("source_id") == source_id) & (F.col("table_name") == table_name))
            .limit(2)
            .collect()
        )
        if len(rows) != 1:
            raise KeyError(f"no unique source spec for {source_id}/{table_name}")
        return rows[0].asDict()

    def log_state(self, source_id: str, table_name: str) -> tuple[int, _dt.datetime | None, int]:
        """(next load_id, current watermark, logged runs) of a source and table, in one scan."""
        mine = (F.col("source_id") == source_id) & (F.col("table_name") == table_name)
        logged = self.load_log().select("load_id", "source_id", "table_name", "watermark").unionByName(
            self._staged_log().select("load_id", F.lit(None).cast("string").alias("source_id"),
                                      F.lit(None).cast("string").alias("table_name"),
                                      F.lit(None).cast("timestamp_ntz").alias("watermark"))
        )
        row = logged.agg(
            F.max("load_id").alias("last"),
            F.max(F.when(mine, F.col("watermark"))).alias("watermark"),
            F.count(F.when(mine, 1)).alias("runs"),
        ).first()
        return (row["last"] or 0) + 1, row["watermark"], int(row["runs"])

    def next_load_id(self) -> int:
        """One more than the greatest load_id logged or staged, so retries never reuse an id."""
        logged = self.load_log().agg(F.max("load_id")).first()[0] or 0
        pending = self._staged_log().agg(F.max("load_id")).first()[0] or 0
        return max(logged, pending) + 1

    def watermark(self, source_id: str, table_name: str) -> _dt.datetime | None:
        """Greatest logged watermark of a source and table; None means load everything."""
        return (
            self.load_log()
            .where((F.col("source_id") == source_id) & (F.col("table_name") == table_name))
            .agg(F.max("watermark"))
            .first()[0]
        )

    def last_started(self, source_id: str, table_name: str) -> _dt.datetime | None:
        """When the latest logged run of a source and table started."""
        mine = (F.col("source_id") == source_id) & (F.col("table_name") == table_name)
        return self.load_log().where(mine).agg(F.max("started_at")).first()[0]

    def is_logged(self, load_id: int) -> bool:
        return len(self.load_log().where(F.col("load_id") == load_id).limit(1).collect()) > 0

    def has_loaded(self, source_id: str, table_name: str) -> bool:
        log = self.load_log().where((F.col("source_id") == source_id) & (F.col("table_name") == table_name))
        return len(log.limit(1).collect()) > 0

    def stage_log(self, record: LoadRecord) -> None:
        """Record that a run's output is completely staged (its log row, not yet committed)."""
        self._log_frame(record).write.mode("append").parquet(self._path("staged_log"))

    def append_log(self, record: LoadRecord) -> None:
        self._log_frame(record).write.mode("append").parquet(self._path("load_log"))

    def append_logs(self, records: list[LoadRecord]) -> None:
        """Log several finished runs in one write."""
        self._log_frame(*records).write.mode("append").parquet(self._path("load_log"))

    def _log_frame(self, *records: LoadRecord) -> DataFrame:
        return self.spark.createDataFrame([tuple(asdict(r).values()) for r in records], LOAD_LOG_SCHEMA).coalesce(1)

    def record_refusal(self, source_id: str, table_name: str, taken_at: _dt.datetime | None, reason: str) -> None:
        """Log a delivery that was refused as a whole, or a source whose load failed."""
        self.spark.createDataFrame([(source_id, table_name, taken_at, reason, _now())], REFUSALS_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(self._path("refusals"))

    def refusals(self) -> DataFrame:
        return self._read_or_empty(self._path("refusals"), REFUSALS_SCHEMA)

    def _staged_log(self) -> DataFrame:
        return self._read_or_empty(self._path("staged_log"), LOAD_LOG_SCHEMA)

    def _read_or_empty(self, path: str, schema) -> DataFrame:
        """A bookkeeping table, or an empty one before its first write."""
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException as exc:
            if (exc.getCondition() or "").startswith("PATH_NOT_FOUND"):
                return self.spark.createDataFrame([], schema)
            raise

    def pending_runs(self) -> list[LoadRecord]:
        """Runs whose output is fully staged but was never logged, and that no later run replaced.

        A later run of the same source and table started from the same watermark, so it has loaded
        what the stopped run would have; publishing the older staged partitions would undo it.
        Runs of other sources write other partitions and replace nothing.
        """
        latest = self.load_log().groupBy("source_id", "table_name").agg(F.max("load_id").alias("latest"))
        pending = (
            self._staged_log()
            .join(latest, ["source_id", "table_name"], "left")
            .where(F.col("latest").isNull() | (F.col("load_id") > F.col("latest")))
            .drop("latest")
            .select(*LOAD_LOG_SCHEMA.fieldNames())
        )
        return [LoadRecord(**r.asDict()) for r in pending.orderBy("load_id").collect()]

    # ------------------------------------------------------- processed files
    def processed_files(self, source_id: str, table_name: str) -> DataFrame:
        """Delivery files of a source already loaded into a table, with the load_id that loaded them."""
        files = self._read_or_empty(self._path("processed_files"), PROCESSED_SCHEMA)
        return files.where((F.col("source_id") == source_id) & (F.col("table_name") == table_name)).select("file_name", "load_id")

    def record_files(self, source_id: str, table_name: str, files: DataFrame, load_id: int) -> None:
        self._record_files("processed_files", source_id, table_name, files, load_id)

    def _record_files(self, kind: str, source_id: str, table_name: str, files: DataFrame, load_id: int) -> None:
        (
            files.select("file_name").distinct()
            .select(F.lit(source_id).alias("source_id"), F.lit(table_name).alias("table_name"), "file_name", F.lit(load_id).cast("bigint").alias("load_id"))
            .write.mode("append").parquet(self._path(kind))
        )

    # ------------------------------------------------------- withdrawn files
    def withdrawn_files(self, source_id: str, table_name: str) -> DataFrame:
        """Delivery files that a source took back, with the load_id of the run that withdrew them."""
        files = self._read_or_empty(self._path("withdrawn_files"), PROCESSED_SCHEMA)
        return files.where((F.col("source_id") == source_id) & (F.col("table_name") == table_name)).select("file_name", "load_id")

    def record_withdrawn(self, source_id: str, table_name: str, files: DataFrame, load_id: int) -> None:
        """Log files as withdrawn; those logged before keep their row."""
        known = self.withdrawn_files(source_id, table_name).select("file_name")
        self._record_files("withdrawn_files", source_id, table_name, files.join(known, "file_name", "left_anti"), load_id)

    def without_withdrawn(self, deliveries: DataFrame, source_id: str, table_name: str) -> DataFrame:
        """The rows that did not come with a withdrawn file."""
        if "file_name" not in deliveries.columns:
            return deliveries
        withdrawn = self.withdrawn_files(source_id, table_name).select("file_name")
        if withdrawn.isEmpty():
            return deliveries
        return deliveries.join(withdrawn, "file_name", "left_anti").select(*deliveries.columns)

    # ------------------------------------------------------ published changes
    def published_until(self, table_name: str) -> int | None:
        """The last load whose changes of a table were published."""
        return self._read_or_empty(self._path("publications"), PUBLICATIONS_SCHEMA).where(F.col("table_name") == table_name).agg(F.max("load_id")).first()[0]

    def published(self, table_name: str, schema: str) -> DataFrame:
        """All published changes of a table, with the last load that each publication covers as ``load_id``."""
        return self._read_or_empty(self._path("published", WAREHOUSE_TABLES[table_name].name), f"{schema}, load_id bigint")

    def publish_until(self, table_name: str, changes: DataFrame, load_id: int) -> None:
        """Write the changes up to a load, then log the publication."""
        changes.write.mode("overwrite").parquet(self._path("published", WAREHOUSE_TABLES[table_name].name, f"load_id={load_id}"))
        self.spark.createDataFrame([(table_name, load_id)], PUBLICATIONS_SCHEMA).coalesce(1).write.mode("append").parquet(self._path("publications"))


def _by_partition(df: DataFrame, partition_by: tuple[str, ...]) -> DataFrame:
    """Rows dealt by partition for a write.

    REBALANCE lets AQE size the write tasks: small partitions are coalesced and a hot partition is
    split over several tasks instead of landing on one.
    """
    return df.hint("rebalance", *partition_by)


def _conform_to(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def now() -> _dt.datetime:
    """Wall-clock time without zone, used only for audit columns of the load log."""
    return _now()
