"""Streaming forms equal their batch forms, also after a restart from the checkpoint."""

from __future__ import annotations

import os
import tempfile

from collections import Counter

from pyspark.sql import functions as F

from shopflow.plans import applog, traffic
from shopflow.sources.tables import read_table
from shopflow.streaming import log_split, windows
from tests.compare import norm
from tests.conftest import data_root


def _rows(df):
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def _same(a, b):
    assert a.columns == b.columns
    assert _rows(a) == _rows(b)


def test_log_split_restart_without_loss_or_repeats(spark):
    data = os.path.join(data_root(), "odd")
    raw = read_table(spark, data, "app_log")
    base = tempfile.mkdtemp(prefix="split-")
    src = f"{base}/topic"
    # Three arrival slices; the first two land before a stop, the third after the restart.
    slices = raw.withColumn("_slice", F.pmod(F.col("log_offset"), F.lit(3)))
    for i in range(3):
        slices.filter(F.col("_slice") == i).drop("_slice").coalesce(1).write.parquet(f"{src}/part-{i}")
    glob = f"{src}/part-[0-1]/*.parquet"
    out, ck = f"{base}/out", f"{base}/ck"
    log_split.start_log_split(spark, glob, raw.schema, out, ck, files_per_batch=1).awaitTermination()
    # Restart on the same checkpoint over all slices: old files are not replayed.
    glob_all = f"{src}/part-*/*.parquet"
    log_split.start_log_split(spark, glob_all, raw.schema, out, ck, files_per_batch=1).awaitTermination()
    _same(log_split.read_page_output(spark, out), applog.page_log_job(spark, data))
    _same(log_split.read_quarantine(spark, out), applog.log_quarantine_job(spark, data))
    _same(log_split.read_start_output(spark, out), applog.start_log_job(spark, data))
    _same(log_split.read_output(spark, out, "action", [*applog.KEY, "action_index"]),
          applog.action_log_job(spark, data))
    _same(log_split.read_output(spark, out, "display", [*applog.KEY, "display_index"]),
          applog.display_log_job(spark, data))
    _same(log_split.read_output(spark, out, "error", applog.KEY), applog.error_log_job(spark, data))
    landed = spark.read.parquet(f"{out}/page")
    assert landed.filter("cause = 'moved'").count() > 0, "no late record moved a first-visit day"
    assert landed.groupBy("log_partition", "log_offset", "batch_id").count().filter("count > 1") \
                 .join(raw.groupBy("log_partition", "log_offset").count().filter("count > 1"),
                       ["log_partition", "log_offset"], "left_anti").count() == 0


def test_summaries_of_late_records_equal_batch(spark):
    data = os.path.join(data_root(), "odd")
    raw = read_table(spark, data, "app_log")
    base = tempfile.mkdtemp(prefix="windows-")
    # Every slice spans all days, so the later ones bring records that are days late.
    for i in range(2):
        raw.filter(F.pmod("log_offset", F.lit(2)) == i).coalesce(1).write.parquet(f"{base}/topic/part-{i}")
    # Stopped after the first slice and started again on the same checkpoint.
    for parts in ("part-0", "part-*"):
        windows.start_summaries(spark, f"{base}/topic/{parts}/*.parquet", raw.schema, f"{base}/out", f"{base}/ck",
                                files_per_batch=1).awaitTermination()
    for name, job in {"keyword": traffic.keyword_window_job, "home_detail": traffic.home_detail_window_job,
                      "traffic": traffic.traffic_window_job, "sequence_match": traffic.sequence_match_job,
                      "item_action": traffic.item_action_window_job}.items():
        _same(windows.read_summary(spark, f"{base}/out", name), job(spark, data))
    _same(windows.read_logins(spark, f"{base}/out"), traffic.login_window_job(spark, data))


def test_cart_fact_stream_equals_batch(spark):
    from shopflow.plans import changes, orders
    from shopflow.streaming import cart_facts
    data = os.path.join(data_root(), "odd")
    raw = read_table(spark, data, "biz_changes")
    base = tempfile.mkdtemp(prefix="cart-")
    # Two arrival slices of the change log, streamed one file per micro-batch.
    for i in range(2):
        raw.filter(F.pmod("change_offset", F.lit(2)) == i).coalesce(1).write.parquet(f"{base}/topic/part-{i}")
    stream = spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", 1).parquet(
        f"{base}/topic/part-*/*.parquet").select("change_offset", "arrival_ts", "line")
    dictionary = lambda: changes.dictionary(changes.records(spark, data, ("catalog",)))
    cart_facts.start_cart_facts(spark, stream, dictionary, f"{base}/out", f"{base}/ck").awaitTermination()
    got = cart_facts.read_cart_facts(spark, f"{base}/out")
    _same(got, changes.cart_additions(changes.records(spark, data)))
    _same(cart_facts.read_cart_users(spark, f"{base}/out"), orders.cart_user_window_job(spark, data))
