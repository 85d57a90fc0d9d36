"""Physical-plan properties: bucketed joins without shuffles, pruned and pushed-down scans."""

from __future__ import annotations

import os

from shopflow.plans import courses, orders, visits
from tests.conftest import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_bucketed_tables_join_without_exchange(spark):
    data = os.path.join(data_root(), "sf0.01")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        course, cart, pay = courses._tables(spark, data)
        base = os.path.join(spark.conf.get("spark.shopflow.workDir"), "plan-bucketed")
        cart_t, pay_t = courses.write_bucketed(spark, cart, pay, base, ("plan_cart", "plan_pay"))
        joined = spark.table(cart_t).join(spark.table(pay_t).select("orderid", "paymoney", "dt", "dn"),
                                          ["orderid", "dt", "dn"], "left")
        spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        plan = _plan(joined)
        assert "SortMergeJoin" in plan
        assert "Exchange" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_scan_reads_only_needed_columns(spark):
    data = os.path.join(data_root(), "sf0.01")
    df = courses.course_revenue_job(spark, data)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<courseid:bigint,sellmoney:string,dt:string,dn:string>" in plan
    assert "PushedFilters: [IsNotNull(courseid), IsNotNull(dt), IsNotNull(dn)]" in plan


def test_small_dimension_join_is_broadcast_after_measuring(spark):
    data = os.path.join(data_root(), "sf0.01")
    df = visits.click_area_lookup_job(spark, data)
    df.write.format("noop").mode("overwrite").save()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in final


def test_change_tables_shuffle_typed_fields_only(spark):
    plan = orders.monthly_order_summary_job(spark, os.path.join(data_root(), "sf0.01"))._jdf.queryExecution().toString()
    plan = plan[plan.index("== Physical Plan =="):]
    shuffled = plan[:plan.rindex("Exchange hashpartitioning")]
    assert "Scan ExistingRDD" not in plan and "variant" not in shuffled.lower() and "line#" not in shuffled
