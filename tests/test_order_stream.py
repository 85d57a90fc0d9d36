"""The streamed order facts equal the batch ones, whatever the order, repetition and interruption of their input."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shopflow.operators.keyed import latest_per_key
from shopflow.plans import catalog, changes
from shopflow.sources.tables import read_table
from shopflow.streaming import order_facts, settled
from tests.compare import norm
from tests.conftest import data_root


def rows(df) -> list:
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def plain_holds(messages, seconds=5) -> list:
    """(id, hold_start, message_ct, order_offset) of messages (id, arrival, order_offset, detail_offset, oi_ts)."""
    by_id, out = defaultdict(list), []
    for m in messages:
        by_id[m[0]].append(m[1:])
    for key, rest in by_id.items():
        rest.sort()
        while rest:
            held = [m for m in rest if m[0] - rest[0][0] < dt.timedelta(seconds=seconds)]
            newest = max(m[3] for m in held)
            out.append((key, held[0][0], len(held), next(m[1] for m in held if m[3] == newest)))
            rest = rest[len(held):]
    return sorted(out)


def published(spark, out) -> list:
    return sorted(tuple(r) for r in settled.read_settled(spark, out).select("id", "hold_start", "message_ct", "order_offset").collect())


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_streams_equal_batch_jobs(spark, scale):
    data = os.path.join(data_root(), scale)
    raw = read_table(spark, data, "biz_changes")
    base = tempfile.mkdtemp(prefix="orders-")
    # Slices by a hash: details, orders and activities arrive in any order and up to days late; one slice arrives twice.
    for i, part in enumerate([0, 1, 2, 1]):
        raw.filter(F.pmod(F.xxhash64("change_offset"), F.lit(3)) == part).coalesce(1).write.parquet(f"{base}/topic/part-{i}")
    out = f"{base}/out"
    catalog_changes = changes.records(spark, data, ("catalog",))
    dictionary = changes.dictionary(catalog_changes)
    for parts in ("part-[0-1]", "part-*"):  # stopped after two slices and started again
        stream = spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", 1).parquet(f"{base}/topic/{parts}/*.parquet")
        order_facts.start_order_messages(spark, stream, out, f"{base}/ck/messages").awaitTermination()
        order_facts.start_sku_amounts(spark, out, f"{base}/ck/amounts").awaitTermination()
        settled.start_settled(spark, out, f"{base}/ck/settled", dictionary).awaitTermination()
    messages = order_facts.read_order_messages(spark, out, dictionary)
    assert messages.count() == messages.select(*order_facts.PAIR).distinct().count() > 0
    last = latest_per_key(messages, ["id"], ["oi_ts", "order_offset", "detail_offset"])
    assert rows(last.select(*changes.WIDE_COLUMNS)) == rows(changes.order_wide_detail_job(spark, data))
    assert rows(order_facts.read_sku_summary(spark, out, catalog_changes)) == rows(catalog.sku_order_window_job(spark, data))

    arrival = {r.change_offset: r.arrival_ts for r in raw.select("change_offset", "arrival_ts").collect()}
    found = [(m.id, max(arrival[m.detail_offset], arrival[m.order_offset]), m.order_offset, m.detail_offset, m.oi_ts)
             for m in messages.filter("id IS NOT NULL").collect()]
    assert published(spark, out) == plain_holds(found)


MESSAGE = "id BIGINT, arrival_ts TIMESTAMP, order_offset BIGINT, detail_offset BIGINT, oi_ts_s BIGINT, order_status STRING, " \
          "split_total_amount DECIMAL(16,2), source_type STRING"


def test_bursts_settle_alike_in_any_order_of_arrival(spark, tmp_path):
    start = dt.datetime(2026, 3, 1)
    # Seconds after the start and order times: one hold ends just before 5 s, equal order times keep the first message.
    sent = {1: [(0, 7), (1, 9), (4.999, 9), (5, 1), (9, 3), (10, 2), (30, 1)], 2: [(3, 1)], None: [(0, 1), (1, 2)]}
    rows = [(i, start + dt.timedelta(seconds=at), n, 100, oi, None, None, "x") for i, m in sent.items() for n, (at, oi) in enumerate(m)]
    rows.append((1, start, 50, 100, 99, None, None, "unknown type"))
    want = plain_holds([r[:5] for r in rows[:-1] if r[0] is not None])
    assert [w[2:] for w in want] == [(3, 1), (2, 4), (1, 5), (1, 6), (1, 0)]
    dictionary = spark.createDataFrame([("x", "name")], "dic_code STRING, dic_name STRING")
    for name, order in {"forth": rows, "back": rows[::-1], "repeated": rows[::2] + rows[::3] + rows}.items():
        out = str(tmp_path / name)
        for at in range(0, len(order), 4):  # each part is a run of its own
            spark.createDataFrame(order[at:at + 4], MESSAGE).coalesce(1).write.mode("append").parquet(f"{out}/messages")
            settled.start_settled(spark, out, f"{out}/checkpoint", dictionary).awaitTermination()
        assert published(spark, out) == want, name


def test_a_timer_publishes_an_open_hold(spark, tmp_path):
    out, seconds = str(tmp_path), 25
    dictionary = spark.createDataFrame([("x", "name")], "dic_code STRING, dic_name STRING")
    now = dt.datetime.now()
    spark.createDataFrame([(1, now - dt.timedelta(hours=1), 1, 2, 3, "a", None, "x"), (1, now, 4, 2, 3, "b", None, "x")], MESSAGE) \
         .write.parquet(f"{out}/messages")
    query = settled.start_settled(spark, out, f"{out}/checkpoint", dictionary, available_now=False, seconds=seconds)
    try:
        seen = []
        while len(seen) < 2 and time.time() < now.timestamp() + 90:
            time.sleep(1)
            assert query.exception() is None
            if os.path.exists(f"{out}/settled/_spark_metadata/0"):
                seen = published(spark, out)
                assert len(seen) == 1 or time.time() >= now.timestamp() + seconds
        assert [r[3] for r in seen] == [1, 4]
    finally:
        query.stop()
