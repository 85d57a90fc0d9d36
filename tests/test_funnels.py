"""The purchase funnel and cart conversions against plain Python, on small rows and on whole small tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from shopflow.plans import changes, funnels
from tests import pyref
from tests.test_pipelines_vs_python import folder


def plain_funnel(pages) -> dict:
    want = Counter()
    for views in pyref.by_device(pages).values():
        cut = []
        for p in views:
            if p["last_page_id"] is None or not cut:
                cut.append([])
            cut[-1].append(p)
        for s in cut:
            left, key = list(funnels.STEPS.items()), (s[0]["event_ts"].date(), s[0]["ch"])
            want[key, "session_ct"] += 1
            for p in s:
                if left and p["page_id"] == left[0][1]:
                    want[key, left.pop(0)[0]] += 1
    return want


def counts(df) -> tuple[dict, int]:
    rows = df.collect()
    return {((r.dt, r.ch), c): r[c] for r in rows for c in ["session_ct", *funnels.STEPS] if r[c]}, len(rows)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_funnel_of_the_log(spark, scale):
    d = folder(scale)
    want = plain_funnel(pyref.pages(d))
    assert counts(funnels.purchase_funnel_job(spark, d)) == (want, len({k for k, _ in want}))


def test_funnel_counts_steps_in_their_order_only(spark):
    visits = {"a": "cart good_detail x cart cart good_detail trade payment_done", "b": "good_detail trade cart", "c": "home",
              "d": "payment_done trade cart good_detail", None: "good_detail cart"}
    pages, midnight = [], dt.datetime(2026, 3, 2)
    for mid, seen in visits.items():
        for n, page in enumerate(seen.split()):
            last = None if n == 0 and mid != "b" else "before"
            pages.append((mid, midnight + dt.timedelta(seconds=n - 1), 0, len(pages), page, last, "c1" if mid != "c" else None))
    df = spark.createDataFrame(pages, "mid STRING, event_ts TIMESTAMP, log_partition INT, log_offset BIGINT, page_id STRING, "
                                      "last_page_id STRING, ch STRING")
    got = {r.ch: tuple(r)[2:] for r in funnels.purchase_funnel(df).collect()}
    assert got == {"c1": (4, 4, 3, 1, 1), None: (1, 0, 0, 0, 0)}
    assert funnels.purchase_funnel(df.limit(0)).count() == 0


def plain_conversions(adds, orders, details) -> list:
    held, out = {(d.order_id, d.sku_id) for d in details}, []
    for a in adds:
        fits = []
        for o in orders:
            try:
                at = dt.datetime.strptime(o.create_time, "%Y-%m-%d %H:%M:%S")
            except (TypeError, ValueError):
                continue
            if None not in (a.user_id, a.sku_id, a.ts, o.user_id) and str(o.user_id) == a.user_id and at >= a.ts and (o.order_id, a.sku_id) in held:
                fits.append((at, o.order_id))
        at, order = min(fits, default=(None, None))
        wait = int((at - a.ts).total_seconds()) if at else None
        out.append((a.change_offset, a.user_id, a.sku_id, a.sku_num, a.ts, order, at, wait))
    return sorted(out, key=repr)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_conversions_of_the_shop(spark, scale):
    d = folder(scale)
    recs = changes.records(spark, d)
    parts = (changes.cart_additions(recs), changes.current_orders(recs), changes.current_details(recs))
    got = sorted((tuple(r) for r in funnels.cart_conversion_job(spark, d).collect()), key=repr)
    assert got == plain_conversions(*[p.collect() for p in parts]) and got


def test_conversions_with_ties_and_missing_values(spark):
    t = dt.datetime(2026, 3, 1, 12)
    hours = lambda n: t + dt.timedelta(hours=n)
    adds = spark.createDataFrame([(1, "7", 5, 1, t), (2, "7", 5, 2, hours(50)), (3, "7", 5, 1, hours(51)), (4, "07", 5, 1, t), (5, None, 5, 1, t),
                                  (6, "7", None, 1, t), (7, "7", 5, 1, None), (8, "7", 6, 1, t)],
                                 "change_offset BIGINT, user_id STRING, sku_id BIGINT, sku_num BIGINT, ts TIMESTAMP")
    orders = spark.createDataFrame([(o, u, at) for o, u, at in [
        (10, 7, str(hours(50))), (9, 7, str(hours(50))), (11, 7, str(hours(-1))), (12, 7, "soon"), (13, None, str(t)), (14, 7, str(hours(49)))]],
        "order_id BIGINT, user_id BIGINT, create_time STRING")
    details = spark.createDataFrame([(o, 5) for o in (9, 9, 10, 11, 12, 13)] + [(14, None), (99, 5), (None, 5)], "order_id BIGINT, sku_id BIGINT")
    got = sorted((tuple(r) for r in funnels.cart_conversions(adds, orders, details).collect()), key=repr)
    assert got == plain_conversions(adds.collect(), orders.collect(), details.collect())
    assert [(r[0], r[5], r[7]) for r in got if r[5]] == [(1, 9, 180_000), (2, 9, 0)]
