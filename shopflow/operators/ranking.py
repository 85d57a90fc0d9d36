"""Top-n per group, global positions and single-winner picks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.session import ensure_checkpoint_dir


def top_n_with_ties(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rnk") -> DataFrame:
    """Rows ranked at most ``n`` within each group, gaps on ties (``rank()``).

    Spark plans the ``rank() <= n`` filter as a group limit before the shuffle,
    so only candidates travel.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.rank().over(w)).filter(F.col(rank_col) <= n)


def positions(df: DataFrame, order: Sequence[Column], partitions: int | None = None,
              group: str | None = None, pos_col: str = "pos") -> DataFrame:
    """Dense 1-based positions in a total order, optionally restarting per ``group``.

    The rows are range-partitioned and sorted once and pinned with ``checkpoint()``;
    a row's position is its index inside its partition plus the rows of earlier
    partitions (of its group).  Only the per-partition counts - one row per
    partition and group - are combined, so no task ever holds the whole order.
    The returned frame keeps the sorted partitioning, so writing it yields files
    whose concatenation is in order.
    """
    ensure_checkpoint_dir(df.sparkSession)
    sort_cols = ([F.col(group)] if group else []) + list(order)
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    sorted_df = df.repartitionByRange(n, *sort_cols).sortWithinPartitions(*sort_cols)
    pinned = sorted_df.checkpoint(eager=True)
    mono = F.monotonically_increasing_id()
    tagged = pinned.withColumn("_pid", F.shiftright(mono, 33)).withColumn(
        "_idx", mono.bitwiseAND(F.lit((1 << 33) - 1)))
    gcols = [group] if group else []
    # Rows of one group are contiguous inside a sorted partition, so a row's index
    # in its group there is its partition index minus the group's first index.
    counts = tagged.groupBy("_pid", *gcols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_idx").alias("_start"))
    earlier = Window.partitionBy(*gcols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", *gcols, "_start",
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    # One row per (partition, group): its size is bounded by the partition count,
    # and a broadcast join keeps the sorted partitions in place.
    out = tagged.join(F.broadcast(offsets), ["_pid", *gcols], "inner")
    out = out.withColumn(pos_col, (F.col("_off") + F.col("_idx") - F.col("_start") + 1).cast("bigint"))
    return out.drop("_pid", "_idx", "_off", "_start")


def pick_one(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """The single first row in ``order`` (a bounded top-1, no full sort)."""
    return df.orderBy(*order).limit(1)
