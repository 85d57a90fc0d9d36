"""Plain-Python restatements of the log and change jobs, for small tables only.

Written straight from the job rules with the standard ``json`` module, sharing no
code with the library, so a test that agrees with them checks the Spark plans.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import duckdb

EPOCH = dt.datetime(1970, 1, 1)
MARKERS = {"bootstrap-start", "bootstrap-complete"}


def rows(data_dir: str, table: str) -> list[dict]:
    rel = duckdb.sql(f"SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    cols = rel.columns
    return [dict(zip(cols, r)) for r in rel.fetchall()]


def is_int(x) -> bool:
    return isinstance(x, int) and not isinstance(x, bool)


def obj(line):
    if line is None:
        return None
    try:
        v = json.loads(line, parse_float=Decimal)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def text(x):
    if x is None:
        return None
    if isinstance(x, str):
        return x
    if isinstance(x, bool):
        return "true" if x else "false"
    if isinstance(x, (dict, list)):
        return json.dumps(x, separators=(",", ":"), default=str)
    return str(x)


def whole(x):
    return x if is_int(x) else None


def whole_or_text(x):
    if is_int(x):
        return x
    if isinstance(x, str) and re.fullmatch(r"\s*[+-]?\d+\s*", x):
        return int(x)
    return None


def money(x):
    if x is None or isinstance(x, bool) or not isinstance(x, (int, Decimal)):
        return None
    return Decimal(x).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def ms_ts(ms: int) -> dt.datetime:
    return EPOCH + dt.timedelta(milliseconds=ms)


def window_label(ts: dt.datetime, seconds: int) -> tuple[str, str]:
    micros = (ts - EPOCH) // dt.timedelta(microseconds=1)
    start = EPOCH + dt.timedelta(seconds=(micros // 1_000_000) // seconds * seconds)
    end = start + dt.timedelta(seconds=seconds)
    return start.strftime("%Y-%m-%d %H:%M:%S"), end.strftime("%Y-%m-%d %H:%M:%S")


# ---- behaviour log -----------------------------------------------------------------------

def log_records(data_dir: str):
    seen = {}
    for r in rows(data_dir, "app_log"):
        seen.setdefault((r["log_partition"], r["log_offset"]), r)
    valid, dirty = [], []
    for r in seen.values():
        v = obj(r["line"])
        ok = (v is not None and isinstance(v.get("common"), dict) and isinstance(v["common"].get("mid"), str)
              and v["common"]["mid"] != "" and is_int(v.get("ts")))
        (valid if ok else dirty).append((r, v))
    return valid, dirty


def repaired(valid):
    """(record, v, is_new, first_visit_day) for every valid record."""
    first = {}
    for r, v in valid:
        key = (v["ts"], r["log_partition"], r["log_offset"])
        mid = v["common"]["mid"]
        if mid not in first or key < first[mid][0]:
            first[mid] = (key, ms_ts(v["ts"]).date(), text(v["common"].get("is_new")))
    out = []
    for r, v in valid:
        _, day, sent_first = first[v["common"]["mid"]]
        fvd = day if sent_first != "0" else day - dt.timedelta(days=1)
        sent = text(v["common"].get("is_new"))
        rday = ms_ts(v["ts"]).date()
        is_new = "0" if sent == "0" else ("0" if rday != fvd else sent)
        out.append((r, v, is_new, fvd))
    return out


def pages(data_dir: str) -> list[dict]:
    valid, _ = log_records(data_dir)
    out = []
    for r, v, is_new, _ in repaired(valid):
        if isinstance(v.get("start"), dict) or not isinstance(v.get("page"), dict):
            continue
        c, p = v["common"], v["page"]
        out.append({"log_offset": r["log_offset"], "log_partition": r["log_partition"],
                    "mid": c["mid"], "uid": text(c.get("uid")), "is_new": is_new,
                    "vc": text(c.get("vc")), "ch": text(c.get("ch")), "ar": text(c.get("ar")),
                    "page_id": text(p.get("page_id")), "last_page_id": text(p.get("last_page_id")),
                    "item": text(p.get("item")), "item_type": text(p.get("item_type")),
                    "during_time": whole(p.get("during_time")), "event_ts": ms_ts(v["ts"])})
    return out


def _order(p):
    return (p["event_ts"], p["log_partition"], p["log_offset"])


def unique_visitors(pg):
    best = {}
    for p in pg:
        if p["last_page_id"] is None:
            k = (p["mid"], p["event_ts"].date())
            if k not in best or _order(p) < _order(best[k]):
                best[k] = p
    return best


def by_device(pg):
    dev = defaultdict(list)
    for p in pg:
        dev[p["mid"]].append(p)
    for lst in dev.values():
        lst.sort(key=_order)
    return dev


def bounces(pg, within=dt.timedelta(seconds=10)):
    out = []
    for lst in by_device(pg).values():
        for i, p in enumerate(lst):
            if p["last_page_id"] is not None:
                continue
            nxt = lst[i + 1] if i + 1 < len(lst) else None
            if nxt is None or nxt["event_ts"] - p["event_ts"] >= within or nxt["last_page_id"] is None:
                out.append(p)
    return out


def sequence_matches(pg, first="good_detail", second="cart", within=dt.timedelta(seconds=10)):
    out = []
    for lst in by_device(pg).values():
        for i, p in enumerate(lst):
            if p["page_id"] != first:
                continue
            nxt = lst[i + 1] if i + 1 < len(lst) else None
            if nxt is None or nxt["event_ts"] - p["event_ts"] >= within:
                out.append((p["log_offset"], p["log_partition"], "timeout", None, None))
            elif nxt["page_id"] == second:
                out.append((p["log_offset"], p["log_partition"], "match", nxt["log_offset"],
                            nxt["log_partition"]))
    return out


def keyword_windows(pg):
    counts = defaultdict(int)
    for p in pg:
        if p["last_page_id"] == "search" and p["item_type"] == "keyword" and p["item"] is not None:
            for w in re.findall(r"[^\W_]+", p["item"]):
                counts[(*window_label(p["event_ts"], 10), w.lower())] += 1
    return counts


def traffic_windows(pg):
    acc = defaultdict(lambda: [0, 0, 0, 0, 0])
    key = lambda p: (*window_label(p["event_ts"], 10), p["vc"], p["ch"], p["ar"], p["is_new"])
    for p in unique_visitors(pg).values():
        acc[key(p)][0] += 1
    for p in pg:
        a = acc[key(p)]
        a[1] += p["last_page_id"] is None
        a[2] += 1
        a[3] += p["during_time"] or 0
    for p in bounces(pg):
        acc[key(p)][4] += 1
    return {k: tuple(v) for k, v in acc.items() if any(v)}


def login_windows(pg, gap=7):
    logins = [p for p in pg if p["uid"] is not None and p["last_page_id"] in (None, "login")]
    firsts = {}
    for p in logins:
        k = (p["uid"], p["event_ts"].date())
        if k not in firsts or _order(p) < _order(firsts[k]):
            firsts[k] = p
    days = defaultdict(list)
    for (uid, day) in firsts:
        days[uid].append(day)
    acc = defaultdict(lambda: [0, 0])
    for p in logins:
        acc[window_label(p["event_ts"], 10)]
    for (uid, day), p in firsts.items():
        earlier = [d for d in days[uid] if d < day]
        back = 1 if earlier and (day - max(earlier)).days >= gap else 0
        a = acc[window_label(p["event_ts"], 10)]
        a[0] += back
        a[1] += 1
    return {k: tuple(v) for k, v in acc.items()}


# ---- change records ----------------------------------------------------------------------

def change_records(data_dir: str, sources=("biz", "catalog")):
    out = {}
    for src in sources:
        for r in rows(data_dir, f"{src}_changes"):
            out.setdefault((src, r["change_offset"]), r)
    recs = []
    for (src, off), r in out.items():
        v = obj(r["line"])
        ok = (v is not None and isinstance(v.get("table"), str) and isinstance(v.get("type"), str)
              and is_int(v.get("ts")) and isinstance(v.get("data"), dict))
        recs.append({"source": src, "change_offset": off, "line": r["line"], "v": v, "ok": ok})
    return recs


def usable(recs, table, types=None):
    for r in recs:
        v = r["v"]
        if r["ok"] and v["type"] not in MARKERS and v["table"] == table and (types is None or v["type"] in types):
            yield r


def current(recs, table, key="id", keep_deleted=False):
    best = {}
    for r in usable(recs, table):
        v = r["v"]
        k = v["data"].get(key)
        if k is None:
            continue
        if k not in best or (v["ts"], r["change_offset"]) > (best[k]["v"]["ts"], best[k]["change_offset"]):
            best[k] = r
    return {k: r for k, r in best.items() if keep_deleted or r["v"]["type"] != "delete"}


def dictionary(recs):
    return {k: r["v"]["data"] for k, r in current(recs, "base_dic", key="dic_code").items()}


def cart_additions(recs):
    dic = dictionary(recs)
    out = {}
    for r in usable(recs, "cart_info", {"insert", "update"}):
        v, d = r["v"], r["v"]["data"]
        new = whole_or_text(d.get("sku_num"))
        if v["type"] == "update":
            old = whole_or_text((v.get("old") or {}).get("sku_num")) if isinstance(v.get("old"), dict) else None
            if old is None or new is None or not new > old:
                continue
        st = text(d.get("source_type"))
        if st not in dic:
            continue
        ts = EPOCH + dt.timedelta(seconds=v["ts"])
        out[r["change_offset"]] = (whole(d.get("id")), text(d.get("user_id")), whole(d.get("sku_id")), new,
                                   st, text(dic[st].get("dic_name")), whole(d.get("source_id")), ts,
                                   ts.date())
    return out


def order_wide(recs, r=905):
    dic = dictionary(recs)
    orders = defaultdict(list)
    for o in usable(recs, "order_info", {"insert", "update"}):
        orders[whole(o["v"]["data"].get("id"))].append(o)
    acts, cpns = defaultdict(list), defaultdict(list)
    for a in usable(recs, "order_detail_activity", {"insert"}):
        acts[whole(a["v"]["data"].get("order_detail_id"))].append(a)
    for c in usable(recs, "order_detail_coupon", {"insert"}):
        cpns[whole(c["v"]["data"].get("order_detail_id"))].append(c)
    out = {}
    for det in usable(recs, "order_detail", {"insert"}):
        d, ts = det["v"]["data"], det["v"]["ts"]
        st = text(d.get("source_type"))
        if st not in dic:
            continue
        did = whole(d.get("id"))
        cands = [o for o in orders.get(whole(d.get("order_id")), []) if abs(o["v"]["ts"] - ts) <= r]
        a_list = [a for a in acts.get(did, []) if abs(a["v"]["ts"] - ts) <= r] or [None]
        c_list = [c for c in cpns.get(did, []) if abs(c["v"]["ts"] - ts) <= r] or [None]
        best = None
        for o in cands:
            for a in a_list:
                for c in c_list:
                    k = (o["v"]["ts"], o["change_offset"], a["change_offset"] if a else -1,
                         c["change_offset"] if c else -1)
                    if best is None or k > best[0]:
                        best = (k, o, a, c)
        if best is None:
            continue
        _, o, a, c = best
        od = o["v"]["data"]
        num = whole_or_text(d.get("sku_num"))
        price = money(d.get("order_price"))
        orig = (Decimal(num) * price).quantize(Decimal("0.01"), ROUND_HALF_UP) if num is not None and price is not None else None
        od_ts = EPOCH + dt.timedelta(seconds=ts)
        out[did] = {
            "id": did, "order_id": whole(d.get("order_id")), "user_id": whole(od.get("user_id")),
            "province_id": whole(od.get("province_id")), "order_status": text(od.get("order_status")),
            "sku_id": whole(d.get("sku_id")), "sku_name": text(d.get("sku_name")), "sku_num": num,
            "source_id": whole(d.get("source_id")), "source_type": st,
            "source_type_name": text(dic[st].get("dic_name")), "create_time": text(d.get("create_time")),
            "activity_id": whole(a["v"]["data"].get("activity_id")) if a else None,
            "activity_rule_id": whole(a["v"]["data"].get("activity_rule_id")) if a else None,
            "coupon_id": whole(c["v"]["data"].get("coupon_id")) if c else None,
            "split_original_amount": orig,
            "split_activity_amount": money(d.get("split_activity_amount")),
            "split_coupon_amount": money(d.get("split_coupon_amount")),
            "split_total_amount": money(d.get("split_total_amount")),
            "od_ts": od_ts, "oi_ts": EPOCH + dt.timedelta(seconds=o["v"]["ts"]), "date_id": od_ts.date()}
    return out


def current_orders(recs):
    out = {}
    for k, r in current(recs, "order_info").items():
        d = r["v"]["data"]
        out[whole(k)] = {"order_id": whole(k), "user_id": whole(d.get("user_id")),
                         "province_id": whole(d.get("province_id")),
                         "order_status": text(d.get("order_status")),
                         "total_amount": money(d.get("total_amount")), "create_time": text(d.get("create_time"))}
    return out
