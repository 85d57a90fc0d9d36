"""Visit sessions, the channel that led to each order, and the shop's daily figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators.sequence import with_last_row
from shopflow.operators.stage import stage
from shopflow.plans import changes as C, orders as O, traffic as T
from shopflow.session import table_dir
from shopflow.sources.standing import write_partitions

RECORD = ["log_partition", "log_offset"]


def with_entry(pages: DataFrame) -> DataFrame:
    """Page views with the ``entry`` that opened their session: the device's last view without a last page.

    Views before a device's first entry have none and form a session of their own.
    """
    return with_last_row(pages, "mid", T.ORDER, "event_ts", RECORD, F.col("last_page_id").isNull(), last_col="entry")


def sessions(pages: DataFrame) -> DataFrame:
    """One row per session: a device's page views from an entry up to its next entry."""
    rows = with_entry(pages)
    order = F.struct(*T.ORDER)
    first = F.struct(*RECORD, F.col("event_ts").alias("start_ts"), F.col("page_id").alias("entry_page_id"),
                     "vc", "ch", "ar", "is_new")
    last = F.struct(F.col("event_ts").alias("end_ts"), F.col("page_id").alias("exit_page_id"))
    found = rows.groupBy("mid", "entry").agg(
        F.min_by(first, order).alias("first"), F.max_by(last, order).alias("last"),
        F.max_by("uid", F.when(F.col("uid").isNotNull(), order)).alias("uid"),
        F.count(F.lit(1)).alias("page_ct"),
        F.try_sum(F.coalesce("during_time", F.lit(0))).alias("dur_sum"),
        F.max(F.coalesce(F.col("page_id") == "payment_done", F.lit(False))).alias("paid"))
    return found.select("first.log_partition", "first.log_offset", "mid", "first.start_ts", "first.entry_page_id",
                        "first.vc", "first.ch", "first.ar", "first.is_new", "last.*", "uid", "page_ct", "dur_sum", "paid")


VISIT = [*RECORD, "visit_ts", "mid", "ch", "is_new"]


def attributed_orders(orders: DataFrame, pages: DataFrame) -> DataFrame:
    """Every order with its buyer's last page view at or before the order, or nulls where there is none.

    Orders and visits are put in one sequence per buyer, so no order meets all visits of its buyer in a join.
    """
    visits = pages.filter(F.col("uid").isNotNull()).select(
        F.col("uid").alias("buyer"), F.col("event_ts").alias("at"), F.lit(False).alias("is_order"), *RECORD,
        F.struct(*RECORD, F.col("event_ts").alias("visit_ts"), "mid", "ch", "is_new").alias("visit"))
    columns = ["order_id", "user_id", "total_amount", "create_time"]
    timed = orders.select(F.col("user_id").cast("string").alias("buyer"), O.created_at().alias("at"),
                          F.lit(True).alias("is_order"), F.struct(*columns).alias("order"))
    placed = F.col("buyer").isNotNull() & F.col("at").isNotNull()
    events = stage(visits.unionByName(timed.filter(placed), allowMissingColumns=True))
    found = with_last_row(events, "buyer", ["at", "is_order", *RECORD], "at", ["visit"], ~F.col("is_order"), 3600)
    found = found.filter("is_order").select("order", F.col("last.visit").alias("visit"))
    unplaced = timed.filter(~placed).select("order")
    return found.unionByName(unplaced, allowMissingColumns=True).select("order.*", *[f"visit.{c}" for c in VISIT])


def daily_report(pages: DataFrame, cart_adds: DataFrame, orders: DataFrame) -> DataFrame:
    """Per UTC day: page views, visitors, bounces, cart users, orders, revenue and first-time buyers."""
    one = F.count(F.lit(1))
    orders = orders.withColumn("dt", F.to_date(O.created_at())).filter(F.col("dt").isNotNull())
    first_orders = orders.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.min("dt").alias("dt"))
    parts = [
        pages.groupBy(F.col("day").alias("dt")).agg(one.alias("pv_ct")),
        T.unique_visitors(pages).groupBy("dt").agg(one.alias("uv_ct"), F.count_if(F.col("is_new") == "1").alias("new_uv_ct")),
        T.bounces(pages).groupBy(F.to_date("event_ts").alias("dt")).agg(one.alias("bounce_ct")),
        cart_adds.groupBy(F.col("date_id").alias("dt")).agg(F.count_distinct("user_id").alias("cart_user_ct")),
        orders.groupBy("dt").agg(one.alias("order_ct"), F.count_distinct("user_id").alias("order_user_ct"),
                                 F.sum("total_amount").alias("order_amount")),
        first_orders.groupBy("dt").agg(one.alias("new_buyer_ct")),
    ]
    days = parts[0]
    for part in parts[1:]:
        days = days.unionByName(part, allowMissingColumns=True)
    figures = [c for c in days.columns if c != "dt"]
    total = days.groupBy("dt").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in figures])
    return total.withColumn("order_amount", F.col("order_amount").cast("decimal(18,2)"))


# ---- jobs ------------------------------------------------------------------------------

def session_detail_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions(T.read_pages(spark, data_dir, staged=True))


def order_channel_attribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return attributed_orders(C.current_orders(C.records(spark, data_dir, ("biz",))), T.read_pages(spark, data_dir))


def daily_operations_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily figures, written to the standing report table; a rerun replaces the days that it reports."""
    changes = C.records(spark, data_dir)
    report = daily_report(T.read_pages(spark, data_dir, staged=True), C.cart_additions(changes),
                          stage(C.current_orders(changes)))
    columns = ["dt", "pv_ct", "uv_ct", "new_uv_ct", "bounce_ct", "cart_user_ct", "order_ct", "order_user_ct",
               "order_amount", "new_buyer_ct"]
    return write_partitions(report.select(*columns), table_dir(spark, "daily_report"), ["dt"])
