"""Log and change jobs agree with plain-Python restatements on whole small tables."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shopflow.plans import applog, changes, orders, traffic
from shopflow.sources.tables import read_table
from tests import pyref
from tests.compare import norm
from tests.conftest import data_root

SCALES = ["sf0.001", "sf0.01", "odd"]


def folder(scale):
    return os.path.join(data_root(), scale)


def collect(df, cols):
    return Counter(tuple(norm(r[c]) for c in cols) for r in df.collect())


def expect(items):
    return Counter(tuple(norm(v) for v in it) for it in items)


@pytest.mark.parametrize("scale", SCALES)
def test_log_quarantine_and_validity(spark, scale):
    d = folder(scale)
    valid, dirty = pyref.log_records(d)
    got = collect(applog.log_quarantine_job(spark, d), ["log_partition", "log_offset"])
    assert got == expect((r["log_partition"], r["log_offset"]) for r, _ in dirty)


@pytest.mark.parametrize("scale", SCALES)
def test_new_visitor_repair(spark, scale):
    d = folder(scale)
    valid, _ = pyref.log_records(d)
    want = expect((r["log_partition"], r["log_offset"], v["common"]["mid"], is_new, fvd)
                  for r, v, is_new, fvd in pyref.repaired(valid))
    got = collect(applog.new_visitor_repair_job(spark, d),
                  ["log_partition", "log_offset", "mid", "is_new", "first_visit_day"])
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_page_rows(spark, scale):
    d = folder(scale)
    want = expect(tuple(p[c] for c in applog.PAGE_COLUMNS) for p in pyref.pages(d))
    got = collect(applog.page_log_job(spark, d), applog.PAGE_COLUMNS)
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_visitors_bounces_sequences(spark, scale):
    d = folder(scale)
    pg = pyref.pages(d)
    uv = pyref.unique_visitors(pg)
    got = collect(traffic.unique_visitor_job(spark, d), ["mid", "dt", "log_partition", "log_offset"])
    assert got == expect((m, day, p["log_partition"], p["log_offset"]) for (m, day), p in uv.items())
    got = collect(traffic.bounce_job(spark, d), ["log_partition", "log_offset"])
    assert got == expect((p["log_partition"], p["log_offset"]) for p in pyref.bounces(pg))
    got = collect(traffic.sequence_match_job(spark, d),
                  ["log_offset", "log_partition", "outcome", "second_offset", "second_partition"])
    assert got == expect(pyref.sequence_matches(pg))


@pytest.mark.parametrize("scale", SCALES)
def test_window_summaries(spark, scale):
    d = folder(scale)
    pg = pyref.pages(d)
    got = collect(traffic.keyword_window_job(spark, d), ["stt", "edt", "keyword", "keyword_count"])
    assert got == expect((*k, n) for k, n in pyref.keyword_windows(pg).items())
    got = collect(traffic.traffic_window_job(spark, d),
                  ["stt", "edt", "vc", "ch", "ar", "is_new", "uv_ct", "sv_ct", "pv_ct", "dur_sum", "uj_ct"])
    assert got == expect((*k, *v) for k, v in pyref.traffic_windows(pg).items())
    got = collect(traffic.login_window_job(spark, d), ["stt", "edt", "back_ct", "uu_ct"])
    assert got == expect((*k, *v) for k, v in pyref.login_windows(pg).items())


@pytest.mark.parametrize("scale", SCALES)
def test_change_quarantine_and_cart_facts(spark, scale):
    d = folder(scale)
    recs = pyref.change_records(d)
    bad = [(r["source"], r["change_offset"], "malformed" if not r["ok"] else "bootstrap_marker")
           for r in recs if not r["ok"] or r["v"]["type"] in pyref.MARKERS]
    got = collect(changes.change_quarantine_job(spark, d), ["source", "change_offset", "reason"])
    assert got == expect(bad)
    cols = ["change_offset", "id", "user_id", "sku_id", "sku_num", "source_type", "source_type_name",
            "source_id", "ts", "date_id"]
    got = collect(changes.cart_add_fact_job(spark, d), cols)
    assert got == expect((k, *v) for k, v in pyref.cart_additions(recs).items())


@pytest.mark.parametrize("scale", SCALES)
def test_order_wide_detail(spark, scale):
    d = folder(scale)
    want = pyref.order_wide(pyref.change_records(d))
    got = collect(changes.order_wide_detail_job(spark, d), changes.WIDE_COLUMNS)
    assert got == expect(tuple(w[c] for c in changes.WIDE_COLUMNS) for w in want.values())


@pytest.mark.parametrize("scale", SCALES)
def test_current_orders_summary(spark, scale):
    d = folder(scale)
    cur = pyref.current_orders(pyref.change_records(d, ("biz",)))
    months = {}
    for o in cur.values():
        ct = o["create_time"] or ""
        if ct[:4] == "2026" and len(ct) >= 7:
            m = months.setdefault(ct[:7], [0, set(), None])
            m[0] += 1
            if o["user_id"] is not None:
                m[1].add(o["user_id"])
            if o["total_amount"] is not None:
                m[2] = (m[2] or 0) + o["total_amount"]
    got = collect(orders.monthly_order_summary_job(spark, d),
                  ["month", "order_count", "user_count", "order_amount"])
    assert got == expect((k, v[0], len(v[1]), v[2]) for k, v in months.items())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_visitor_retention(spark, scale):
    import datetime as dt
    d = folder(scale)
    valid, _ = pyref.log_records(d)
    first, active = {}, set()
    for r, v, is_new, fvd in pyref.repaired(valid):
        first[v["common"]["mid"]] = fvd
        active.add((v["common"]["mid"], pyref.ms_ts(v["ts"]).date()))
    # The first visit of a device that was known before lies before its records.
    first = {mid: day for mid, day in first.items() if (mid, day) in active}
    active = {(mid, day) for mid, day in active if mid in first}
    cohorts = Counter(first.values())
    back = Counter()
    for mid, day in active:
        off = (day - first[mid]).days
        if 1 <= off <= 7:
            back[(first[mid], off)] += 1
    want = expect((c, k, n, back[(c, k)]) for c, n in cohorts.items() for k in range(1, 8))
    got = collect(traffic.visitor_retention_job(spark, d),
                  ["first_visit_day", "day_offset", "new_devices", "retained_devices"])
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_page_transitions(spark, scale):
    d = folder(scale)
    moves = Counter((p["event_ts"].date(), p["last_page_id"], p["page_id"])
                    for p in pyref.pages(d) if p["last_page_id"] is not None)
    want = []
    for day in {k[0] for k in moves}:
        counts = sorted((n for k, n in moves.items() if k[0] == day), reverse=True)
        for k, n in moves.items():
            if k[0] == day:
                rank = 1 + sum(1 for m in counts if m > n)
                if rank <= 10:
                    want.append((*k, n, rank))
    got = collect(traffic.page_transitions_job(spark, d), ["dt", "from_page", "to_page", "move_count", "rnk"])
    assert got == expect(want)


def _orders(scale):
    return pyref.current_orders(pyref.change_records(folder(scale), ("biz",)))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_order_analytics(spark, scale):
    from decimal import Decimal
    d = folder(scale)
    cur = list(_orders(scale).values())
    amounts = [o["total_amount"] for o in cur if o["total_amount"] is not None]
    mean = sum(amounts) / len(amounts)
    got = collect(orders.orders_above_average_job(spark, d), ["order_id"])
    assert got == expect((o["order_id"],) for o in cur if o["total_amount"] is not None and o["total_amount"] > mean)

    per_user = {}
    for o in cur:
        if o["user_id"] is not None and o["total_amount"] is not None:
            per_user[o["user_id"]] = max(per_user.get(o["user_id"], o["total_amount"]), o["total_amount"])
    got = collect(orders.largest_order_job(spark, d), ["user_id", "order_id", "total_amount"])
    assert got == expect((o["user_id"], o["order_id"], o["total_amount"]) for o in cur
                         if o["user_id"] is not None and o["total_amount"] is not None
                         and o["total_amount"] == per_user[o["user_id"]])

    ids = {}
    for o in cur:
        if o["user_id"] is not None:
            ids.setdefault(o["user_id"], []).append(o["order_id"])
    got = collect(orders.user_order_ids_job(spark, d), ["user_id", "order_count", "order_ids"])
    assert got == expect((u, len(v), ",".join(str(x) for x in sorted(v))) for u, v in ids.items())

    prov = Counter(o["province_id"] for o in cur if o["province_id"] is not None)
    avg = sum(prov.values()) / len(prov)
    got = collect(orders.busy_provinces_job(spark, d), ["province_id", "order_count"])
    assert got == expect((p, n) for p, n in prov.items() if n > avg)

    groups = {}
    for o in cur:
        groups.setdefault(o["province_id"], []).append(o["total_amount"])
    got = {r.province_id: (r.order_count, r.amount_sum) for r in orders.amount_stats_job(spark, d).collect()}
    want = {p: (len(v), sum((x for x in v if x is not None), Decimal(0)) if any(x is not None for x in v) else None)
            for p, v in groups.items()}
    assert got == want
    got = {r.province_id: r.avg_amount for r in orders.avg_order_amount_job(spark, d).collect()}
    for p, v in groups.items():
        vals = [float(x) for x in v if x is not None]
        assert (got[p] is None) if not vals else abs(got[p] - sum(vals) / len(vals)) < 1e-6

    firsts = {}
    for o in cur:
        if o["user_id"] is not None and o["create_time"]:
            day = o["create_time"][:10]
            firsts[o["user_id"]] = min(firsts.get(o["user_id"], day), day)
    got = collect(orders.new_customers_job(spark, d), ["month", "new_user_count"])
    assert got == expect([("2026-03", sum(1 for v in firsts.values() if v[:7] == "2026-03"))])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_order_maintenance(spark, scale):
    from shopflow.plans import maintenance
    d = folder(scale)
    cur = list(_orders(scale).values())
    recs = pyref.change_records(d, ("biz",))
    details = {k: r["v"]["data"] for k, r in pyref.current(recs, "order_detail").items()}
    cancelled = {o["order_id"] for o in cur if o["order_status"] == "1003"}
    got = collect(maintenance.cancelled_order_purge_job(spark, d), ["id"])
    assert got == expect((pyref.whole(k),) for k, v in details.items()
                         if pyref.whole(v.get("order_id")) not in cancelled)
    latest = max(o["create_time"] for o in cur if o["create_time"])
    import datetime as dt
    cut = dt.datetime.fromisoformat(latest) - dt.timedelta(days=1)
    got = {r.order_id: r.order_status for r in maintenance.order_status_update_job(spark, d).collect()}
    for o in cur:
        stale = o["order_status"] == "1001" and o["create_time"] and dt.datetime.fromisoformat(o["create_time"]) < cut
        assert got[o["order_id"]] == ("1003" if stale else o["order_status"])
    ids = {o["order_id"] for o in cur}
    breaks = []
    for o in cur:
        if o["user_id"] is None:
            breaks.append(("order_info", o["order_id"], "not_null", "user_id"))
        if o["order_status"] is not None and o["order_status"] not in ("1001", "1002", "1003", "1004"):
            breaks.append(("order_info", o["order_id"], "enum", "order_status"))
        if o["province_id"] is None:
            breaks.append(("order_info", o["order_id"], "not_null", "province_id"))
    for k, v in details.items():
        oid = pyref.whole(v.get("order_id"))
        if oid is not None and oid not in ids:
            breaks.append(("order_detail", pyref.whole(k), "foreign_key", "order_id"))
        n = pyref.whole_or_text(v.get("sku_num"))
        if n is None or n <= 0:
            breaks.append(("order_detail", pyref.whole(k), "check", "sku_num"))
    got = collect(maintenance.order_constraint_report_job(spark, d), ["table_name", "row_id", "rule", "column_name"])
    assert got == expect(breaks)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_page_history_queries(spark, scale):
    d = folder(scale)
    pg = pyref.pages(d)
    months = Counter((p["uid"], p["event_ts"].strftime("%Y-%m")) for p in pg if p["uid"] is not None)
    run = Counter()
    want = []
    for uid in {k[0] for k in months}:
        total = 0
        for m in sorted(k[1] for k in months if k[0] == uid):
            total += months[(uid, m)]
            want.append((uid, m, months[(uid, m)], total))
    got = collect(traffic.cumulative_monthly_visits_job(spark, d), ["uid", "month", "visit_count", "cumulative_count"])
    assert got == expect(want)

    firsts = {}
    for p in pg:
        if p["page_id"] in ("home", "good_detail"):
            k = (p["mid"], p["event_ts"].date(), p["page_id"])
            if k not in firsts or pyref._order(p) < pyref._order(firsts[k]):
                firsts[k] = p
    acc = {}
    for p in pg:
        if p["page_id"] in ("home", "good_detail"):
            acc.setdefault(pyref.window_label(p["event_ts"], 10), [0, 0])
    for (_, _, page), p in firsts.items():
        acc[pyref.window_label(p["event_ts"], 10)][0 if page == "home" else 1] += 1
    got = collect(traffic.home_detail_window_job(spark, d), ["stt", "edt", "home_uv_ct", "good_detail_uv_ct"])
    assert got == expect((*k, *v) for k, v in acc.items())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_start_error_action_display(spark, scale):
    d = folder(scale)
    valid, _ = pyref.log_records(d)
    starts, errors, acts, shows = [], [], [], []
    for r, v, is_new, _ in pyref.repaired(valid):
        key = (r["log_offset"], r["log_partition"])
        has_start = isinstance(v.get("start"), dict)
        if has_start:
            st = v["start"]
            starts.append((*key, is_new, pyref.text(st.get("entry")), pyref.whole(st.get("loading_time")),
                           pyref.whole(st.get("open_ad_id"))))
        if isinstance(v.get("err"), dict):
            kind = "start" if has_start else ("page" if isinstance(v.get("page"), dict) else "other")
            errors.append((*key, kind, pyref.whole(v["err"].get("error_code")), pyref.text(v["err"].get("msg"))))
        if has_start:
            continue
        for i, e in enumerate(v.get("actions") if isinstance(v.get("actions"), list) else []):
            if isinstance(e, dict):
                ts = pyref.ms_ts(e["ts"]) if pyref.is_int(e.get("ts")) else None
                acts.append((*key, i, pyref.text(e.get("action_id")), pyref.text(e.get("item")), ts))
        for i, e in enumerate(v.get("displays") if isinstance(v.get("displays"), list) else []):
            if isinstance(e, dict):
                shows.append((*key, i, pyref.text(e.get("item")), pyref.whole(e.get("order")),
                              pyref.whole(e.get("pos_id"))))
    assert collect(applog.start_log_job(spark, d), ["log_offset", "log_partition", "is_new", "entry",
                                                    "loading_time", "open_ad_id"]) == expect(starts)
    assert collect(applog.error_log_job(spark, d), ["log_offset", "log_partition", "kind", "error_code",
                                                    "msg"]) == expect(errors)
    assert collect(applog.action_log_job(spark, d), ["log_offset", "log_partition", "action_index", "action_id",
                                                     "item", "action_ts"]) == expect(acts)
    assert collect(applog.display_log_job(spark, d), ["log_offset", "log_partition", "display_index", "item",
                                                      "display_order", "pos_id"]) == expect(shows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_active_user_summary(spark, scale):
    import datetime as dt
    from decimal import ROUND_HALF_UP, Decimal
    d = folder(scale)
    users = pyref.current(pyref.change_records(d, ("biz",)), "user_info")
    born = {}
    for k, r in users.items():
        b = r["v"]["data"].get("birthday")
        if isinstance(b, str):
            born[str(k)] = dt.date.fromisoformat(b)
    visits = {(p["uid"], p["event_ts"].date()) for p in pyref.pages(d) if p["uid"] is not None}
    ages = {}
    for uid, day in visits:
        if uid in born:
            b = born[uid]
            age = day.year - b.year - ((day.month, day.day) < (b.month, b.day))
            ages[uid] = min(ages.get(uid, age), age)
    days = {}
    for uid, day in visits:
        if uid in born:
            days.setdefault(uid, set()).add(day)
    active = [u for u, ds in days.items() if any(x + dt.timedelta(days=1) in ds for x in ds)]

    def mean(vals, places):
        if not vals:
            return None
        return (Decimal(sum(vals)) / Decimal(len(vals))).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP)

    want = (len(ages), mean(list(ages.values()), 1), len(active), mean([ages[u] for u in active], 2))
    row = orders.active_user_summary_job(spark, d).collect()[0]
    assert tuple(norm(x) for x in row) == tuple(norm(x) for x in want)


def test_landings_read_back(spark):
    from shopflow.plans import landing
    from shopflow.session import run_dir
    from shopflow.sources.standing import read_partitions
    d = folder("odd")
    log_rows = applog.landing_rows(read_table(spark, d, "app_log"))
    change_rows = landing.landed_change_rows(changes.all_changes(spark, d))
    # Made-up records that are spread over several lines, and one that ends in a line break.
    spread = spark.range(4).select(F.lit("biz").alias("source"), F.col("id").alias("change_offset"), F.lit("t").alias("table_name"),
                                   F.lit(None).cast("date").alias("dt"), F.concat(F.lit('{"a":\n\r\n'), "id", F.lit("}\n")).alias("line"))
    change_rows = change_rows.unionByName(spread)
    assert landing.landed(spread, run_dir(spark, "landing-test"), ["table_name", "dt"]).count() == 4
    for rows, parts in ((log_rows, ["dt"]), (change_rows, ["table_name", "dt"])):
        path, want = run_dir(spark, "landing-test"), collect(rows, [*parts, "line"])
        for _ in range(2):  # a second run leaves every line once
            landed = landing.land_lines(rows, path, parts)
            assert collect(landed, [*parts, "line"]) == want
            back = read_partitions(spark, path, landed.schema, parts, "text")
            assert collect(back, [*parts, "line"]) == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_daily_visitors_bounds(spark, scale):
    d = folder(scale)
    devices, views = {}, Counter()
    for p in pyref.pages(d):
        k = (p["event_ts"].date(), p["ch"])
        devices.setdefault(k, set()).add(p["mid"])
        views[k] += 1
    got = {(r.dt, r.ch): (r.uv_estimate, r.pv_ct) for r in traffic.approx_daily_visitors_job(spark, d).collect()}
    assert set(got) == set(devices)
    for k, mids in devices.items():
        est, pv = got[k]
        assert pv == views[k]
        exact = len(mids)
        assert est == exact if exact < 100 else abs(est - exact) <= 0.05 * exact


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_above_average_all_categories(spark, scale):
    from shopflow.plans import catalog
    d = folder(scale)
    recs = pyref.change_records(d)
    wide = pyref.order_wide(recs)
    cats = {pyref.whole(k): pyref.whole(r["v"]["data"].get("category3_id"))
            for k, r in pyref.current(recs, "sku_info", keep_deleted=True).items()}
    scores = {}
    for w in wide.values():
        if w["user_id"] is None:
            continue
        key = (w["user_id"], cats.get(w["sku_id"]))
        prev = scores.get(key, 0)
        scores[key] = None if prev is None or w["split_total_amount"] is None else prev + w["split_total_amount"]
    means = {}
    for (u, c), s in scores.items():
        means.setdefault(c, []).append(s)
    mean = {c: (sum(x for x in v if x is not None) / len([x for x in v if x is not None]))
            if any(x is not None for x in v) else None for c, v in means.items()}
    users = {}
    for (u, c), s in scores.items():
        ok = s is not None and mean[c] is not None and s > mean[c]
        users[u] = users.get(u, True) and ok
    got = collect(catalog.above_average_all_categories_job(spark, d), ["user_id"])
    assert got == expect((u,) for u, ok in users.items() if ok)
