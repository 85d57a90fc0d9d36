"""Pairs of products against all pairs in plain Python; table versions that switch together."""

from __future__ import annotations

import itertools
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shopflow.plans import baskets, changes, maintenance
from shopflow.sources.versions import read_current, replace_tables
from tests.conftest import data_root


def test_pairs_of_skus_with_a_very_large_order(spark):
    orders = {1: [5, 5, 7], 2: [7, 5, 9], 3: [9], 4: list(range(100)), 5: [None, 5], None: [5, 7]}
    details = spark.createDataFrame([(o, s) for o, skus in orders.items() for s in skus], "order_id BIGINT, sku_id BIGINT")
    held = {o: sorted({s for s in skus if s is not None}) for o, skus in orders.items() if o is not None}
    single = Counter(s for skus in held.values() for s in skus)
    pairs = Counter(p for skus in held.values() for p in itertools.combinations(skus, 2))
    want = {(a, b): (n, n / single[a], n / single[b], n * len(held) / (single[a] * single[b])) for (a, b), n in pairs.items()}
    for share in (1000, 7):  # the large order in one part, and in fifteen
        got = {(r.sku_a, r.sku_b): tuple(r)[2:] for r in baskets.sku_pairs(details, share).collect()}
        assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)


def test_tables_switch_together_or_not_at_all(spark, tmp_path):
    path = str(tmp_path / "tables")
    one, two = spark.range(1), spark.range(2)
    replace_tables(path, {"a": one, "b": one})
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        replace_tables(path, {"a": two, "b": two.select(F.expr("1 / (id * 0)").alias("id"))})
    assert [read_current(spark, path, t).count() for t in "ab"] == [1, 1]
    replace_tables(path, {"b": two})
    assert [read_current(spark, path, t).count() for t in "ab"] == [1, 2]
    with pytest.raises(LookupError):
        read_current(spark, path, "c")


def test_order_upkeep_builds_on_each_statement(spark):
    data = os.path.join(data_root(), "odd")
    recs = changes.records(spark, data, ("biz",))
    orders = {r.order_id: r for r in maintenance.order_status_rewrite(changes.current_orders(recs)).collect()}
    details = Counter(r.order_id for r in changes.current_details(recs).collect())
    want = {o: (r.user_id, r.order_status, r.total_amount, r.create_time, None, details[o]) for o, r in orders.items() if r.order_status != "1003"}
    for _ in range(2):
        rows = maintenance.order_table_upkeep_job(spark, data).collect()
        got = {r.order_id: (r.buyer_id, r.order_status, r.total_amount, r.create_time and str(r.create_time), r.channel, r.detail_ct) for r in rows}
        assert got == want and len(rows) == len(want)
    assert len(want) < len(orders)
