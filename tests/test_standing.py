"""Standing tables replace the written partitions only; dimension values keep the text that was sent."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from shopflow.functions import jsonv as J
from shopflow.plans import changes
from shopflow.session import run_dir
from shopflow.sources.standing import read_partitions, write_partitions


def test_rerun_replaces_its_partitions_only(spark):
    path, schema = run_dir(spark, "standing"), "n INT, day STRING"
    first = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, None), (4, None)], schema)
    table = lambda: sorted(read_partitions(spark, path, first.schema, ["day"]).collect(), key=str)
    assert write_partitions(first, path, ["day"]).count() == 5
    write_partitions(first, path, ["day"])
    assert table() == sorted(first.collect(), key=str)
    write_partitions(spark.createDataFrame([(9, "a"), (8, None)], schema), path, ["day"])
    assert table() == sorted(spark.createDataFrame([(9, "a"), (3, "b"), (8, None)], schema).collect(), key=str)


def test_runs_without_rows_change_nothing(spark):
    path, schema = run_dir(spark, "standing"), "n INT, day STRING"
    nothing = spark.createDataFrame([], schema)
    assert write_partitions(nothing, path, ["day"]).collect() == []
    assert read_partitions(spark, path, nothing.schema, ["day"]).collect() == []
    write_partitions(spark.createDataFrame([(1, "a")], schema), path, ["day"])
    write_partitions(nothing, path, ["day"])
    assert read_partitions(spark, path, nothing.schema, ["day"]).count() == 1


def test_unfinished_version_is_not_read(spark):
    path = run_dir(spark, "standing")
    rows = spark.createDataFrame([(1, "a")], "n INT, day STRING")
    write_partitions(rows, path, ["day"])
    rows.write.partitionBy("day").parquet(f"{path}/data/table_version=99999999999999999999-failed")
    assert read_partitions(spark, path, rows.schema, ["day"]).count() == 1


def test_sent_texts_of_numbers_and_strings(spark):
    # Made-up record with digits and escaped quotes inside strings.
    line = r'{"ts":5,"data":{"a":88.50,"b":-0.10,"c":"x \" 1.50, -2","d":null,"e":true,"f":1e5,"g":"7.0","h 1.0":12}}'
    row = spark.createDataFrame([(line,)], "line STRING").select(J.sent_texts(F.col("line"), "data").alias("m")).first()
    assert row.m == {"a": "88.50", "b": "-0.10", "c": 'x " 1.50, -2', "d": None, "e": "true", "f": "1e5", "g": "7.0",
                     "h 1.0": "12"}
