"""Standing tables: one folder per table that many runs write to, and from which no run removes anything.

A run adds its rows as a new version of the partitions that it holds.  Readers take each partition from the newest
version that was finished, so a rerun replaces its own partitions only, and what a failed run left behind stays unseen.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

VERSION = "table_version"


# Ends a text record: JSON may hold line breaks between its fields, but never this control character.
RECORD_END = "\x1e\n"


def _options(fmt: str) -> dict[str, str]:
    return {"lineSep": RECORD_END} if fmt == "text" else {}


def write_partitions(df: DataFrame, path: str, partition_by: Sequence[str], fmt: str = "parquet") -> DataFrame:
    """Replace the partitions present in ``df`` in the table at ``path``; return the written rows, read back.

    Rows are gathered by partition first, so a partition gets few files, and a large one is split over several tasks.
    """
    spark, version = df.sparkSession, f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    folder = f"{path}/data/{VERSION}={version}"
    (df.hint("rebalance", *partition_by).write.options(**_options(fmt)).partitionBy(*partition_by)
       .format(fmt).save(folder))
    written = spark.read.options(**_options(fmt)).schema(df.schema).format(fmt).load(folder).select(*df.columns)
    finished = written.select(*partition_by).distinct().withColumn(VERSION, F.lit(version))
    finished.write.mode("append").parquet(f"{path}/versions")
    return written


def read_partitions(spark: SparkSession, path: str, schema: StructType, partition_by: Sequence[str],
                    fmt: str = "parquet") -> DataFrame:
    """The table as it stands: every partition as its newest finished version holds it."""
    version = StructField(VERSION, StringType())
    rows = spark.read.options(**_options(fmt)).schema(StructType([*schema.fields, version])).format(fmt).load(f"{path}/data")
    versions = spark.read.schema(StructType([*[schema[c] for c in partition_by], version])).parquet(f"{path}/versions")
    newest = versions.groupBy(*partition_by).agg(F.max(VERSION).alias(VERSION)).alias("newest")
    same = F.col(f"rows.{VERSION}") == F.col(f"newest.{VERSION}")
    for c in partition_by:
        same &= F.col(f"rows.{c}").eqNullSafe(F.col(f"newest.{c}"))
    return rows.alias("rows").join(newest, same, "left_semi").select(*schema.names)
