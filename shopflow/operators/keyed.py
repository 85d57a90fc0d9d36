"""Latest / first row per key as aggregates.

``max_by``/``min_by`` run as partial + final hash aggregates, so a hot key is
combined map-side before the shuffle instead of landing whole in one task (as a
``row_number()`` window over the key would).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
          values: Sequence[str] | None, largest: bool) -> DataFrame:
    values = [c for c in (values or df.columns) if c not in keys]
    picker = F.max_by if largest else F.min_by
    row = F.struct(*[F.col(c) for c in values])
    out = df.groupBy(*keys).agg(picker(row, F.struct(*_cols(order))).alias("_row"))
    return out.select(*keys, *[F.col("_row")[c].alias(c) for c in values])


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                   values: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple."""
    return _pick(df, keys, order, values, largest=True)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                  values: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the least ``order`` tuple."""
    return _pick(df, keys, order, values, largest=False)
