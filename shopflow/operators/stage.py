"""Staging: pin an intermediate result once per job in the shared checkpoint folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from shopflow.session import ensure_checkpoint_dir


def stage(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and continue from the written copy.

    A job that reads the same parsed records in several branches would otherwise
    scan and parse the source once per branch.  The reliable checkpoint also cuts
    the lineage, so a lost executor re-reads the staged files instead of
    re-parsing the raw records.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def table_of(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` as a table of its own in the warehouse, dropped at the end of the block.

    For large rows that several outputs read, each some of the columns: unlike cached or checkpointed partitions, which
    a task takes whole, the table's files are split anew on reading, however much the rows have grown.
    """
    spark, name = df.sparkSession, f"stage_{uuid.uuid4().hex}"
    df.write.format("parquet").saveAsTable(name)
    try:
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")
