"""Jobs over large inputs hand their tasks bounded parts of them."""

from __future__ import annotations

import json
import os

import pandas as pd
import pytest

from shopflow.operators.partitions import map_partitions
from shopflow.plans import applog, traffic
from shopflow.sources.tables import read_table
from shopflow.streaming import log_split, order_facts, settled, windows
from tests.conftest import data_root


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def parts_seen(monkeypatch, module, name: str) -> list[int]:
    """Into how many parts the rows are split that function ``name`` of ``module`` gets."""
    found, original = [], getattr(module, name)

    def noted(rows, *args):
        found.append(rows.rdd.getNumPartitions())
        return original(rows, *args)

    monkeypatch.setattr(module, name, noted)
    return found


def test_a_user_function_gets_a_partition_piece_by_piece(spark):
    def sizes(batches, index):
        found = [len(rows) for rows in batches]
        return pd.DataFrame({"index": [index], "largest": [max(found)], "n": [sum(found)]})

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    try:
        rows = map_partitions(spark.range(0, 190, 1, 2), sizes, "index INT, largest INT, n INT", with_index=True).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(map(tuple, rows)) == [(0, 10, 95), (1, 10, 95)]


def test_outputs_of_the_log_split_read_a_batch_in_parts_of_the_split_size(spark, sf0001, tmp_path, monkeypatch, small_splits):
    found = parts_seen(monkeypatch, applog, "error_rows_from")
    log_split.split_batch(read_table(spark, sf0001, "app_log").repartition(8), 0, str(tmp_path))
    assert found[0] > 8


def test_window_summaries_read_the_pages_in_parts_of_the_split_size(spark, sf001, tmp_path, monkeypatch, small_splits):
    found = parts_seen(monkeypatch, traffic, "bounces")
    log_split.split_batch(read_table(spark, sf001, "app_log"), 0, f"{tmp_path}/split")
    windows.refresh(spark, 0, f"{tmp_path}/split", f"{tmp_path}/out")
    assert found[0] > 8


def test_amounts_of_details_are_kept_without_a_call_for_each_detail(spark, tmp_path, capsys):
    message = ("id BIGINT, oi_ts_s BIGINT, order_offset BIGINT, detail_offset BIGINT, od_ts_s BIGINT, sku_id BIGINT, source_type STRING, sku_num BIGINT, "
               "order_price DECIMAL(16,2), split_activity_amount DECIMAL(16,2), split_coupon_amount DECIMAL(16,2), split_total_amount DECIMAL(16,2)")
    spark.createDataFrame([], message).write.parquet(f"{tmp_path}/messages")
    spark.sql("SELECT 1L id, 2L oi_ts_s, 3L order_offset, 4L detail_offset, 5L od_ts_s, 6L sku_id, 'a' source_type, 7L sku_num").createOrReplaceTempView("one")
    rows = spark.table("one").selectExpr("*", *[f"CAST(1 AS DECIMAL(16,2)) {c}" for c in (
        "order_price", "split_activity_amount", "split_coupon_amount", "split_total_amount")])
    rows.write.mode("append").parquet(f"{tmp_path}/messages")
    query = order_facts.start_sku_amounts(spark, str(tmp_path), f"{tmp_path}/checkpoint")
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and "Pandas" not in plan


def test_a_detail_hands_over_its_messages_in_one_column():
    class State:
        exists, get, timeout = False, None, None

        def getCurrentProcessingTimeMs(self):
            return 100_000

        def update(self, value):
            self.exists, self.get = True, value

    sent = [dict(zip(settled.MESSAGE, m)) for m in ([1_000_000, 1, 9, 5, "a", "1.50"], [2_000_000, 2, 9, 7, None, None])]
    found = list(settled.settle(5)((3,), iter([pd.DataFrame({"message": [json.dumps(m) for m in sent]})]), State()))
    assert [[list(json.loads(h).values()) for h in rows["hold"]] for rows in found] == [[[3, 1_000_000, 0, 2, 2, 9, 7, None, None]]]
