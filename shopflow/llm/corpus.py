"""Reading corpora and handing their rows to Python in small pieces."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from shopflow.sources.tables import read_table

SLICE_ROWS = 500
PART_BYTES = 8_000_000


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ids and whole texts of the ``documents`` table."""
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[tuple]:
    """The columns of at most ``rows`` rows at a time; the last one, the text, as a Python list.

    Results made slice by slice keep a worker's memory bounded when an Arrow batch is large.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            yield *part.columns[:-1], part.columns[-1].to_pylist()


def parts(batches: Iterator[pa.RecordBatch], size: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows in parts of about ``size`` bytes of text, the last column; it holds no nulls."""
    for batch in batches:
        part = np.cumsum(pc.binary_length(batch.columns[-1]).to_numpy(), dtype=np.int64) // size
        starts = np.flatnonzero(np.diff(part, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)
