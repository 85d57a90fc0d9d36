"""Tables that statements replace as a whole, found by name in their current version.

A statement writes new versions of its tables and then one small file that names them all.  Readers take each table from
the newest such file, so several tables change together, and a statement that fails changes none.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSIONS = "version STRING, tables MAP<STRING,STRING>"


def replace_tables(path: str, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Make ``tables`` the current versions under ``path``, all at once; return them, read back."""
    spark = next(iter(tables.values())).sparkSession
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    folders = {name: f"{name}/{version}" for name in tables}
    for name, df in tables.items():
        df.write.parquet(f"{path}/{folders[name]}")
    spark.createDataFrame([(version, folders)], VERSIONS).coalesce(1).write.mode("append").parquet(f"{path}/_current")
    return {name: spark.read.parquet(f"{path}/{folder}") for name, folder in folders.items()}


def read_current(spark: SparkSession, path: str, table: str) -> DataFrame:
    """The current version of ``table``."""
    found = spark.read.schema(VERSIONS).parquet(f"{path}/_current").filter(F.col("tables")[table].isNotNull())
    newest = found.agg(F.max_by(F.col("tables")[table], "version")).first()[0]
    if newest is None:
        raise LookupError(f"{path} holds no table {table}")
    return spark.read.parquet(f"{path}/{newest}")
