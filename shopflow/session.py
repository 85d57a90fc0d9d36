"""Session settings and the shared work folder used by sinks and checkpoints."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for: adaptive execution re-plans joins from measured
# sizes (broadcast only below the threshold, sort-merge above it), splits skewed
# shuffle partitions and coalesces small ones.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.legacy.createHiveTableByDefault": "false",
    # Staged checkpoint files are removed once nothing references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

WORK_DIR_CONF = "spark.shopflow.workDir"


def build_session(app_name: str = "shopflow", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings and the UI off."""
    builder = (SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> None:
    """Jobs define days, windows and formatted times in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for sink outputs, tables and streaming checkpoints.

    Taken from ``spark.shopflow.workDir`` or else the cluster's
    ``spark.checkpoint.dir``.  Only a local session without either gets a fresh
    private folder of its own; a cluster session must name a shared folder.
    """
    conf = spark.sparkContext.getConf()
    for key in (WORK_DIR_CONF, "spark.checkpoint.dir"):
        value = spark.conf.get(key, None) or conf.get(key, None)
        if value:
            return value.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir (or spark.shopflow.workDir) to a shared folder")
    path = tempfile.mkdtemp(prefix="shopflow-")
    spark.conf.set(WORK_DIR_CONF, path)
    spark.sparkContext.setCheckpointDir(os.path.join(path, "checkpoints"))
    return path


def run_dir(spark: SparkSession, job: str) -> str:
    """A folder that belongs to one run of one job, so runs never overwrite each other."""
    return f"{work_dir(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def table_dir(spark: SparkSession, table: str) -> str:
    """The folder of a standing table, the same for every run."""
    return f"{work_dir(spark)}/tables/{table}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point DataFrame.checkpoint() at the shared folder when the session has none."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{work_dir(spark)}/checkpoints")
