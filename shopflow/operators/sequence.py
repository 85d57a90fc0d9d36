"""Per-key "next row" and "last marked row" without putting a whole key into one task.

A device may send a third of all records, so a ``lead()`` window over the device
alone would sort that device in a single task.  Rows are instead cut into
(key, time bucket) groups: ``lead()`` runs inside each bucket, and the first row of
the next non-empty bucket (found on the per-bucket aggregate, one row per bucket)
fills in the last row of each bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_next_row(df: DataFrame, key: str, order: Sequence[str], time_col: str,
                  carry: Sequence[str], bucket_seconds: int = 60,
                  next_col: str = "next") -> DataFrame:
    """Add ``next_col``: a struct of ``carry`` columns of the key's next row in ``order``.

    ``order`` must start with ``time_col`` and break ties, so "next" is well defined.
    NULL when the row is the key's last.
    """
    bucket = F.floor(F.unix_micros(F.col(time_col)) / (bucket_seconds * 1_000_000))
    rows = df.withColumn("_bucket", bucket)
    payload = F.struct(*[F.col(c) for c in carry])
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(*order)
    rows = rows.withColumn("_next_in", F.lead(payload).over(in_bucket))

    heads = (rows.groupBy(key, "_bucket")
             .agg(F.min_by(payload, F.struct(*[F.col(c) for c in order])).alias("_head")))
    by_bucket = Window.partitionBy(key).orderBy("_bucket")
    heads = heads.select(key, "_bucket", F.lead("_head").over(by_bucket).alias("_next_head"))

    out = rows.join(heads, [key, "_bucket"], "left")
    return (out.withColumn(next_col, F.coalesce("_next_in", "_next_head"))
               .drop("_bucket", "_next_in", "_next_head"))


def with_last_row(df: DataFrame, key: str, order: Sequence[str], time_col: str, carry: Sequence[str],
                  marked: Column, bucket_seconds: int = 60, last_col: str = "last") -> DataFrame:
    """Add ``last_col``: a struct of ``carry`` columns of the key's latest ``marked`` row up to and including this one.

    NULL before the key's first marked row.  ``order`` is as in :func:`with_next_row`.  Rows without a key share one.
    """
    bucket = F.floor(F.unix_micros(F.col(time_col)) / (bucket_seconds * 1_000_000))
    rows = df.withColumn("_bucket", bucket).withColumn("_mark", F.when(marked, F.struct(*carry)))
    so_far = Window.partitionBy(key, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    position = F.when(F.col("_mark").isNotNull(), F.struct(*order))
    tails = rows.groupBy(key, "_bucket").agg(F.max_by("_mark", position).alias("_tail"))
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    tails = tails.select(F.col(key).alias("_key"), F.col("_bucket").alias("_tail_bucket"),
                         F.last("_tail", ignorenulls=True).over(earlier).alias("_before"))
    same = F.col(key).eqNullSafe(F.col("_key")) & F.col("_bucket").eqNullSafe(F.col("_tail_bucket"))
    out = rows.withColumn("_last_in", F.last("_mark", ignorenulls=True).over(so_far)).join(tails, same, "left")
    return (out.withColumn(last_col, F.coalesce("_last_in", "_before"))
               .drop("_bucket", "_mark", "_last_in", "_before", "_key", "_tail_bucket"))
