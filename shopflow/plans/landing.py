"""Landings, keyed changelogs and message encodings, each written and read back.

Landings, snapshots and summaries go to standing tables, where a rerun replaces exactly the
partitions that it writes; jobs return the rows of their own run.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.timefmt import from_seconds
from shopflow.operators.keyed import latest_per_key
from shopflow.operators.partitions import map_partitions
from shopflow.operators.stage import stage
from shopflow.plans import applog, catalog as K, changes as C, dims as D, traffic as T
from shopflow.session import run_dir, table_dir, use_utc
from shopflow.sources.sinks import message_sink
from shopflow.sources.standing import write_partitions
from shopflow.sources.tables import read_table

PAGE_SCHEMA = ("log_offset BIGINT, log_partition INT, mid STRING, uid STRING, is_new STRING, "
               "vc STRING, ch STRING, ar STRING, page_id STRING, last_page_id STRING, item STRING, "
               "item_type STRING, during_time BIGINT, event_ts BIGINT")


def land_lines(df: DataFrame, path: str, partition_by: list[str]) -> DataFrame:
    """Land the unchanged ``line`` column as text in the standing table at ``path``; return the landed lines."""
    return write_partitions(df.select("line", *partition_by), path, partition_by, "text")


def landed(rows: DataFrame, path: str, partition_by: list[str]) -> DataFrame:
    """Land the lines of ``rows``; return those of its rows whose line is found in its partition when read back."""
    line = F.sha2(F.concat_ws(" ", *[F.coalesce(F.col(c).cast("string"), F.lit("-")) for c in partition_by], "line"), 256).alias("landed")
    back = land_lines(rows, path, partition_by).select(line).distinct()
    return rows.withColumn("landed", line).join(back, "landed", "left_semi").drop("landed")


def landed_change_rows(changes: DataFrame) -> DataFrame:
    rows = changes.filter("landable").select(
        "source", "change_offset", F.col("table").alias("table_name"),
        F.to_date(from_seconds(F.col("ts"))).alias("dt"), "line")
    return rows.dropDuplicates(C.KEY)


def encode_pages(pages: DataFrame) -> DataFrame:
    """Topic messages: key = mid, value = JSON of the row (nulls omitted, event_ts as epoch ms)."""
    cols = [F.col(c) for c in applog.PAGE_COLUMNS if c != "event_ts"]
    value = F.to_json(F.struct(*cols, F.unix_millis("event_ts").alias("event_ts")))
    return pages.select(F.col("mid").alias("key"), value.alias("value"))


def decode_pages(messages: DataFrame) -> DataFrame:
    row = F.from_json("value", PAGE_SCHEMA).alias("r")
    decoded = messages.select(row).select("r.*")
    return decoded.withColumn("event_ts", F.timestamp_millis("event_ts")).select(*applog.PAGE_COLUMNS)


def compact_changelog(messages: DataFrame) -> DataFrame:
    """Keep the last message per key (greatest sequence): what a compacted topic retains."""
    return latest_per_key(messages, ["key"], ["sequence"], ["value"])


# ---- jobs ------------------------------------------------------------------------------

def change_landing_job(spark, data_dir):
    rows = stage(landed_change_rows(C.all_changes(spark, data_dir)))
    return landed(rows, table_dir(spark, "change_lines"), ["table_name", "dt"])


def log_landing_job(spark, data_dir):
    use_utc(spark)
    rows = stage(applog.landing_rows(read_table(spark, data_dir, "app_log")))
    return landed(rows, table_dir(spark, "log_lines"), ["dt"])


def page_topic_job(spark, data_dir):
    use_utc(spark)
    pages = applog.page_rows(read_table(spark, data_dir, "app_log"))
    path = run_dir(spark, "page_topic")
    message_sink(encode_pages(pages), path, F.col("key"), F.col("value"))
    return decode_pages(spark.read.parquet(path))


WIDE_CHANGELOG_SCHEMA = ("id BIGINT, order_id BIGINT, order_status STRING, oi_ts BIGINT, "
                         "split_total_amount DECIMAL(16,2)")


def order_wide_changelog_job(spark, data_dir):
    changes = C.order_tables(spark, data_dir)
    joined = C.named_messages(C.order_messages(changes), C.dictionary(changes))
    value = F.to_json(F.struct("id", "order_id", "order_status", F.unix_millis("oi_ts").alias("oi_ts"),
                               "split_total_amount"))
    seq = F.struct(*C.LAST_MESSAGE)
    path = run_dir(spark, "order_wide_changelog")
    message_sink(joined, path, F.col("id"), value, seq)
    compacted = compact_changelog(spark.read.parquet(path))
    row = compacted.select(F.from_json("value", WIDE_CHANGELOG_SCHEMA).alias("r")).select("r.*")
    return row.withColumn("oi_ts", F.timestamp_millis("oi_ts"))


def cart_first_load_job(spark, data_dir):
    rows = K.cart_first_rows(C.records(spark, data_dir))
    back = write_partitions(rows, table_dir(spark, "cart_info_full"), ["dt"])
    return back.select("id", "user_id", "sku_id", "sku_num", "source_type", "source_type_name",
                       "source_id", "create_time", F.col("dt").cast("date"))


def dim_sku_snapshot_job(spark, data_dir, day: str = "2026-03-14"):
    snap = K.sku_snapshot(C.split_tables(C.records(spark, data_dir, ("catalog",)), [*K.NAME_TABLES, *K.ATTRIBUTE_TABLES]), day)
    back = write_partitions(snap, table_dir(spark, "dim_sku"), ["dt"])
    return back.select(*K.SNAPSHOT_COLUMNS[:-1], F.col("dt").cast("date"))


def dim_table_upsert_job(spark, data_dir):
    rows = D.upserted(C.all_changes(spark, data_dir), D._config(spark, data_dir))
    return write_partitions(rows, table_dir(spark, "dimensions"), ["sink_table"])


def traffic_backfill(pages: DataFrame, day_from: str, day_to: str) -> DataFrame:
    """Traffic summary rows of windows starting in [day_from, day_to], facts built from all history."""
    out = T.traffic_summary(T.traffic_measures(pages))
    day = F.to_date(F.substring("stt", 1, 10))
    return out.filter((day >= F.lit(day_from).cast("date")) & (day <= F.lit(day_to).cast("date")))


def traffic_backfill_job(spark, data_dir, day_from: str = "2026-03-03", day_to: str = "2026-03-05"):
    rows = traffic_backfill(T.read_pages(spark, data_dir, staged=True), day_from, day_to).withColumn(
        "dt", F.substring("stt", 1, 10))
    return write_partitions(rows, table_dir(spark, "traffic_window"), ["dt"]).drop("dt")


def partition_profile(batches: Iterator[pd.DataFrame], index: int | None) -> pd.DataFrame:
    """Per partition: its index, record count, line bytes and offset range."""
    parts = pd.DataFrame([(len(rows), int(rows["line"].fillna("").str.len().sum()), rows["log_offset"].min(), rows["log_offset"].max())
                          for rows in batches], columns=["row_count", "line_bytes", "min_offset", "max_offset"])
    return pd.DataFrame({
        "partition_index": [index], "row_count": [parts["row_count"].sum()], "line_bytes": [parts["line_bytes"].sum()],
        "min_offset": [parts["min_offset"].min()], "max_offset": [parts["max_offset"].max()]})


def per_partition_job(spark, data_dir):
    raw = read_table(spark, data_dir, "app_log").select("log_offset", "line")
    return map_partitions(raw, partition_profile,
                          "partition_index INT, row_count BIGINT, line_bytes BIGINT, "
                          "min_offset BIGINT, max_offset BIGINT", with_index=True)
