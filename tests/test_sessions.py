"""Sessions, order attribution, daily figures and user history against plain Python on whole small tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from shopflow.plans import sessions
from tests import pyref
from tests.test_pipelines_vs_python import collect, expect, folder

SCALES = ["sf0.001", "odd"]


def created(order):
    try:
        return dt.datetime.strptime(order["create_time"], "%Y-%m-%d %H:%M:%S")
    except (TypeError, ValueError):
        return None


def current_orders(d):
    keys = ["order_id", "user_id", "total_amount", "create_time"]
    return [{"order_id": pyref.whole(o["id"]), "user_id": pyref.whole(o.get("user_id")),
             "total_amount": pyref.money(o.get("total_amount")), "create_time": pyref.text(o.get("create_time"))}
            for o in order_payloads(d)], keys


def order_payloads(d):
    """The data object of each order's latest record, deleted orders left out."""
    best = {}
    for r in records_of(d, "order_info"):
        if pyref.whole(r["data"].get("id")) is not None:
            k = r["data"]["id"]
            if k not in best or (r["ts"], r["change_offset"]) > (best[k]["ts"], best[k]["change_offset"]):
                best[k] = r
    return [r["data"] for r in best.values() if r["type"] != "delete"]


def records_of(d, table):
    """Usable shop records of one table, each offset once."""
    out = {}
    for r in pyref.rows(d, "biz_changes"):
        v = pyref.obj(r["line"])
        if v and v.get("table") == table and isinstance(v.get("type"), str) and v["type"] not in pyref.MARKERS \
                and pyref.is_int(v.get("ts")) and isinstance(v.get("data"), dict):
            out[r["change_offset"]] = {**v, "change_offset": r["change_offset"]}
    return list(out.values())


@pytest.mark.parametrize("scale", SCALES)
def test_sessions(spark, scale):
    d, want = folder(scale), []
    for mid, views in pyref.by_device(pyref.pages(d)).items():
        cut = []
        for p in views:
            if p["last_page_id"] is None or not cut:
                cut.append([])
            cut[-1].append(p)
        for s in cut:
            a, z = s[0], s[-1]
            uid = [p["uid"] for p in s if p["uid"] is not None]
            want.append((a["log_partition"], a["log_offset"], mid, a["event_ts"], a["page_id"], a["vc"], a["ch"], a["ar"],
                         a["is_new"], z["event_ts"], z["page_id"], uid[-1] if uid else None, len(s),
                         sum(p["during_time"] or 0 for p in s), any(p["page_id"] == "payment_done" for p in s)))
    got = sessions.session_detail_job(spark, d)
    assert collect(got, got.columns) == expect(want)


@pytest.mark.parametrize("scale", SCALES)
def test_order_attribution(spark, scale):
    d = folder(scale)
    orders, keys = current_orders(d)
    visits = defaultdict(list)
    for p in pyref.pages(d):
        visits[p["uid"]].append(p)
    want = []
    for o in orders:
        at = created(o)
        seen = [p for p in visits[str(o["user_id"])] if at and o["user_id"] is not None and p["event_ts"] <= at]
        v = max(seen, key=lambda p: (p["event_ts"], p["log_partition"], p["log_offset"])) if seen else {}
        want.append((*[o[k] for k in keys], *[v.get(k) for k in (
            "log_partition", "log_offset", "event_ts", "mid", "ch", "is_new")]))
    got = sessions.order_channel_attribution_job(spark, d)
    assert collect(got, got.columns) == expect(want)


@pytest.mark.parametrize("scale", SCALES)
def test_daily_report(spark, scale):
    d = folder(scale)
    pages, day = pyref.pages(d), defaultdict(Counter)
    for p in pages:
        day[p["event_ts"].date()]["pv_ct"] += 1
    for (_, on), p in pyref.unique_visitors(pages).items():
        day[on]["uv_ct"] += 1
        day[on]["new_uv_ct"] += p["is_new"] == "1"
    for p in pyref.bounces(pages):
        day[p["event_ts"].date()]["bounce_ct"] += 1
    first, buyers = {}, defaultdict(set)
    for o in current_orders(d)[0]:
        if created(o):
            on = created(o).date()
            day[on]["order_ct"] += 1
            day[on]["order_amount"] += o["total_amount"] or 0
            if o["user_id"] is not None:
                buyers[on].add(o["user_id"])
                first[o["user_id"]] = min(on, first.get(o["user_id"], on))
    for on in first.values():
        day[on]["new_buyer_ct"] += 1
    names = ["pv_ct", "uv_ct", "new_uv_ct", "bounce_ct", "order_ct", "order_amount", "new_buyer_ct"]
    got = {r.dt: r for r in sessions.daily_operations_report_job(spark, d).collect()}
    assert set(day) <= set(got)
    for on, r in got.items():
        assert [r[n] for n in names] == [day[on][n] for n in names]
        assert r.order_user_ct == len(buyers[on])
