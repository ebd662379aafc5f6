"""Session helpers: the shared working folder and recommended settings.

Jobs that write (staging, published tables, quarantine, stream checkpoints) put their
files under the folder the cluster names in ``spark.checkpoint.dir``, which must be on
storage every executor can reach. Only when the session has none (a local run or a test)
is a private temporary folder set, as the checkpoint directory of that session.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.session.timeZone": "UTC",
}


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a fresh local one is set only in local mode without any."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="quayside-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder under the checkpoint folder, unique to one job run."""
    return f"{checkpoint_dir(spark).rstrip('/')}/quayside/{purpose}-{uuid.uuid4().hex[:12]}"


def spread(df: DataFrame) -> DataFrame:
    """Spread an input read as fewer partitions than the cluster has cores.

    A table stored as one large row group is scanned by one task; the parsing that follows
    is CPU-bound, so such an input is redistributed round-robin first. Inputs already
    split into at least as many partitions (any large table) are returned unchanged, so
    this adds no shuffle at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def local_session(cores: int = 8, app: str = "quayside") -> SparkSession:
    """A local session with the settings the library is tuned for (tests, examples)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
