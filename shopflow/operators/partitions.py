"""Run a user's pandas function once per data partition."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from itertools import chain

import pandas as pd
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame


def map_partitions(df: DataFrame, fn: Callable[[Iterator[pd.DataFrame], int | None], pd.DataFrame],
                   schema: str, with_index: bool = False) -> DataFrame:
    """Call ``fn(batches, partition_index)`` once for each partition that has rows.

    ``batches`` hands over the partition's rows a few thousand at a time, so a partition may be larger than memory.
    The index is None unless ``with_index``.
    """
    module = sys.modules.get(getattr(fn, "__module__", ""))
    if module is not None and module.__name__ != "__main__":
        # Ship the function itself, so Python workers need not import its package.
        cloudpickle.register_pickle_by_value(module)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = next(batches, None)
        if first is not None:
            yield fn(chain([first], batches), TaskContext.get().partitionId() if with_index else None)

    return df.mapInPandas(run, schema)
