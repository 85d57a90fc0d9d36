"""Writers: text exports, routed and partitioned folders, catalog tables, message folders.

Every writer needs a new folder and fails where one exists, so no run removes the output
of another.  Tables that several runs write to are in :mod:`shopflow.sources.standing`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_sink(df: DataFrame, path: str, cols: Sequence[str], sep: str = "\t",
              codec: str | None = None, partition_by: Sequence[str] = ()) -> None:
    """Delimited text lines, optionally compressed (gzip, bzip2, snappy...)."""
    line = F.concat_ws(sep, *[F.col(c).cast("string") for c in cols]).alias("value")
    out = df.select(line, *partition_by).write.option("lineSep", "\n")
    if codec:
        out = out.option("compression", codec)
    if partition_by:
        out = out.partitionBy(*partition_by)
    out.text(path)


def route_by_substring(line: Column, rules: Sequence[tuple[str, str]], default: str) -> Column:
    """Name of the first rule whose substring the line contains (case-sensitive)."""
    expr = None
    for needle, route in rules:
        cond = line.contains(needle)
        expr = F.when(cond, F.lit(route)) if expr is None else expr.when(cond, F.lit(route))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def routed_sink(df: DataFrame, line_col: str, rules: Sequence[tuple[str, str]], default: str,
                path: str) -> None:
    """Every line into the folder of its route (``route=<name>``), duplicates kept."""
    routed = df.select(F.col(line_col).alias("value"),
                       route_by_substring(F.col(line_col), rules, default).alias("route"))
    routed.write.option("lineSep", "\n").partitionBy("route").text(path)


def partitioned_table_sink(df: DataFrame, name: str, path: str, partition_by: Sequence[str],
                           bucket_by: str | None = None, buckets: int = 0) -> None:
    """Overwrite a Parquet catalog table at ``path``, partitioned and optionally bucketed.

    Bucketed tables are sorted by the bucket column inside each bucket, so a later
    join on it reads co-located, pre-sorted files without a shuffle.
    """
    writer = df.write.mode("overwrite").format("parquet").option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if bucket_by:
        writer = writer.bucketBy(buckets, bucket_by).sortBy(bucket_by)
    writer.saveAsTable(name)


def message_sink(df: DataFrame, path: str, key: Column, value: Column,
                 sequence: Column | None = None) -> None:
    """Keyed messages (``key``, ``value`` JSON, optional ``sequence``) in a message folder.

    The same records can go to Kafka with ``df.write.format("kafka")`` and a topic
    option; a folder keeps the encoding testable without a broker.
    """
    cols = [key.cast("string").alias("key"), value.alias("value")]
    if sequence is not None:
        cols.append(sequence.alias("sequence"))
    df.select(*cols).write.parquet(path)


def jdbc_sink(df: DataFrame, url: str, table: str, exclude: Sequence[str] = (),
              batch_size: int = 1000, properties: dict | None = None) -> None:
    """Append rows to a database table by column name, in batches, skipping transient fields."""
    (df.drop(*exclude).write.mode("append")
       .option("batchsize", batch_size).jdbc(url, table, properties=properties or {}))


def read_back(written: DataFrame, path: str) -> DataFrame:
    """The Parquet folder that ``written`` went to; its known schema also serves a folder without rows."""
    return written.sparkSession.read.schema(written.schema).parquet(path)


def publish(df: DataFrame, path: str, partitions: dict[str, Column] | None = None) -> DataFrame:
    """Write rows to a table folder by column name and return them read back from it.

    ``partitions`` maps folder-level partition names to expressions; they shape the
    folder layout only.  The read-back keeps the original column order and types.
    """
    cols = df.columns
    parts = partitions or {}
    out = df.select(*cols, *[expr.alias(name) for name, expr in parts.items()])
    writer = out.hint("rebalance", *parts).write.partitionBy(*parts) if parts else out.write
    writer.parquet(path)
    back = read_back(out, path)
    return back.select(*[F.col(c).cast(df.schema[c].dataType).alias(c) for c in cols])
