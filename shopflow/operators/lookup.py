"""Lookup joins against small dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 64 << 20


def bounded_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that its rows take at most ``max_bytes``.

    Lookup keys are often hot (a dictionary code, a popular course or product); a broadcast join makes
    the hot key harmless.  A larger side is joined by shuffle instead, where adaptive execution splits
    skewed partitions.  ``df`` is read for the check and again for the join: stage it first if it is more than a scan.
    """
    # Fixed-width values take 8 bytes, which their text may not.
    row = F.octet_length(F.to_json(F.struct("*"))) + 8 * len(df.columns)
    size = df.agg(F.sum(row)).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df
