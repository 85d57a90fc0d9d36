"""Named Parquet tables in a data folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazy scan of one table; Catalyst prunes columns and pushes filters into it."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores before CPU-heavy per-row work (such as JSON parsing).

    Only when the scan has fewer splits than the session has cores - a small table
    stored as one file.  A large table already has many splits and is left alone,
    so this never adds a shuffle of big input.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
