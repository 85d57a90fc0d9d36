"""Functions registered for SQL text.

``label``/``label2`` are SQL-bodied functions, so Catalyst inlines them into
generated code.  ``avg_amount`` is an Arrow-batched pandas aggregate: a weighted
mean, so callers can feed it per-slice partial means with their counts and it
never needs a whole large group in one Python worker.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


def register_labels(spark: SparkSession) -> None:
    """label(name) = 'Name:' || name; label2(name, level) = name || '-' || level (NULL in, NULL out)."""
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION label(name STRING) RETURNS STRING "
              "RETURN concat('Name:', name)")
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION label2(name STRING, level STRING) RETURNS STRING "
              "RETURN concat(name, '-', level)")


@F.pandas_udf(DoubleType())
def weighted_mean(value: pd.Series, weight: pd.Series = None) -> float:
    """Mean of non-null values, each counted ``weight`` times (once by default); NULL when there are none."""
    if weight is None:
        weight = pd.Series(1, index=value.index)
    ok = value.notna() & weight.notna() & (weight > 0)
    total = float(weight[ok].sum())
    if total == 0:
        return None
    return float((value[ok].astype("float64") * weight[ok]).sum() / total)


def register_avg_amount(spark: SparkSession) -> None:
    """Register ``avg_amount(value, weight)``; ``avg_amount(x)`` is the plain mean of x."""
    # Ship the aggregate by value, so Python workers need not import this package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.udf.register("avg_amount", weighted_mean)
