"""Records whose times or amounts are out of range: they stay harmless, and other records count as before."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from shopflow.plans import applog, catalog, changes, landing, orders, sessions, traffic
from shopflow.sources.tables import read_table
from shopflow.streaming import log_split
from tests.conftest import data_root

HUGE = 2 ** 63 - 1


def log_lines() -> list[str]:
    """Made-up log records: times in microseconds and nanoseconds, at both ends of a whole number, and a huge duration."""
    common = {"mid": "m_odd", "uid": "1", "is_new": "1", "vc": "v1", "ch": "c", "ar": "1"}
    page = {"page_id": "good_detail", "item": "13", "item_type": "sku_id", "during_time": HUGE}
    times = [1772352000000000, 1772352000000000000, HUGE, -HUGE - 1, 1772352000000, 1772352001000]
    return [json.dumps({"common": common, "page": page, "ts": t, "actions": [{"action_id": "cart_add", "item": "13", "ts": t}]}) for t in times]


def change_lines() -> list[str]:
    """Made-up change records: an order whose times and amounts are out of range, and the same order in range."""
    found = []
    for n, ts in enumerate([1772352000000000, HUGE, -HUGE - 1, 1772352000]):
        order = {"id": 900_000_000 + n, "user_id": 5, "province_id": 1, "order_status": "1001", "total_amount": 10 ** 15,
                 "create_time": "99999-01-01 00:00:00"}
        detail = {"id": 900_000_000 + n, "order_id": 900_000_000 + n, "sku_id": 13, "sku_num": 900_000_000_000_000, "order_price": 99.5,
                  "source_type": "2401", "split_total_amount": 10 ** 15}
        cart = {"id": 900_000_000 + n, "user_id": "5", "sku_id": 13, "sku_num": HUGE, "source_type": "2401"}
        for table, data in (("order_info", order), ("order_detail", detail), ("cart_info", cart), ("user_info", {"id": 900_000_000 + n, "name": "x"})):
            found.append(json.dumps({"database": "shop", "table": table, "type": "insert", "ts": ts, "data": data, "old": None}))
    return found


@pytest.fixture(scope="module")
def folder(spark) -> str:
    source, path = os.path.join(data_root(), "odd"), tempfile.mkdtemp(prefix="odd-values-")
    for name in ("app_log", "biz_changes", "catalog_changes", "table_config"):
        table = read_table(spark, source, name)
        lines = {"app_log": log_lines(), "biz_changes": change_lines()}.get(name, [])
        extra = spark.createDataFrame([(10 ** 9 + n, line) for n, line in enumerate(lines)], "at BIGINT, line STRING")
        key = "log_offset" if name == "app_log" else "change_offset"
        partition = ["0 AS log_partition"] if name == "app_log" else []
        if lines:
            rows = extra.selectExpr(f"at AS {key}", *partition, "TIMESTAMP'2026-03-14 00:00:00' AS arrival_ts", "line")
            table = table.unionByName(rows)
        table.coalesce(1).write.parquet(f"{path}/{name}.parquet")
    return path


@pytest.mark.parametrize("job", [
    applog.new_visitor_repair_job, applog.page_log_job, applog.action_log_job, log_split.app_log_split_job, landing.log_landing_job,
    traffic.traffic_window_job, traffic.item_action_window_job, traffic.bounce_job, traffic.sequence_match_job,
    sessions.session_detail_job, landing.change_landing_job, landing.dim_table_upsert_job, changes.cart_add_fact_job,
    changes.order_wide_detail_job, catalog.sku_order_window_job, orders.monthly_order_summary_job,
    orders.amount_stats_job, sessions.daily_operations_report_job])
def test_jobs_survive_values_out_of_range(spark, folder, job):
    assert len(job(spark, folder).collect()) > 0


def test_times_out_of_range_are_null_and_their_records_stay(spark, folder):
    found = {r.log_offset: r.event_ts for r in applog.page_log_job(spark, folder).filter("mid = 'm_odd'").collect()}
    assert [found[10 ** 9 + n] is None for n in range(6)] == [True, True, True, True, False, False]
    wide = {r.id: (r.od_ts, r.split_original_amount) for r in changes.order_wide_detail_job(spark, folder).filter("id BETWEEN 900000000 AND 900000003").collect()}
    assert [wide[900_000_000 + n][0] is None for n in range(4)] == [True, True, True, False]
    assert {amount for _, amount in wide.values()} == {None}
