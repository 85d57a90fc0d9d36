"""Where shoppers are lost: steps that sessions reach, and cart additions that become orders."""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators.sequence import with_last_row
from shopflow.operators.stage import stage
from shopflow.plans import changes as C, orders as O, sessions as S, traffic as T

STEPS = {"detail_ct": "good_detail", "cart_ct": "cart", "trade_ct": "trade", "paid_ct": "payment_done"}


def purchase_funnel(pages: DataFrame, steps: dict[str, str] = STEPS) -> DataFrame:
    """Per day and channel, all sessions and those that reach each of ``steps`` (page ids by result column).

    A step counts if the pages of all steps up to it were seen in their order, whatever lay between.  A session belongs to
    the day and channel of its first view.  Each step is a minimum per session, so no session is gathered in one place.
    """
    at = F.struct(*T.ORDER).alias("at")
    rows = stage(S.with_entry(pages).select("mid", "entry", "ch", "page_id", at))
    start = F.min_by(F.struct(F.to_date("at.event_ts").alias("dt"), "ch"), "at")
    reached = stage(rows.groupBy("mid", "entry").agg(start.alias("start"), F.min("at").alias("since")))
    counted = [reached.select("start.*", F.lit("session_ct").alias("step"))]
    for i, (name, page) in enumerate(steps.items()):
        seen = rows.filter(F.col("page_id") == page).select(F.col("mid").alias("device"), F.col("entry").alias("opened"), "at")
        later = F.col("at") > F.col("since") if i else F.lit(True)
        same = F.col("mid").eqNullSafe(F.col("device")) & F.col("entry").eqNullSafe(F.col("opened"))
        reached = stage(seen.join(reached, same).filter(later).groupBy("mid", "entry", "start").agg(F.min("at").alias("since")))
        counted.append(reached.select("start.*", F.lit(name).alias("step")))
    names = ["session_ct", *steps]
    return functools.reduce(DataFrame.unionByName, counted).groupBy("dt", "ch").agg(
        *[F.count_if(F.col("step") == name).alias(name) for name in names])


ORDERED = ["order_id", "order_ts"]


def cart_conversions(adds: DataFrame, orders: DataFrame, details: DataFrame) -> DataFrame:
    """Every cart addition with the first order at or after it in which its user ordered the product, or nulls.

    Additions and orders are put in one sequence per user and product that runs back in time, so that the next order is the
    last one seen; no addition meets all orders of its user in a join.
    """
    def back(time: str):
        return F.timestamp_micros(-F.unix_micros(time)).alias("back")

    columns = ["change_offset", "user_id", "sku_id", "sku_num", F.col("ts").alias("cart_ts")]
    pair = lambda user: F.struct(F.col(user).cast("string").alias("user"), F.col("sku_id").alias("sku")).alias("pair")
    added = adds.select(pair("user_id"), back("ts"), F.lit(True).alias("is_add"), F.lit(0).cast("bigint").alias("rank"),
                        F.struct(*columns).alias("add"))
    placed = F.col("pair.user").isNotNull() & F.col("pair.sku").isNotNull() & F.col("back").isNotNull()
    held = details.select("order_id", "sku_id").distinct().join(orders.select("order_id", "user_id", O.created_at().alias("order_ts")), "order_id")
    # Of orders at the same time, the lowest id comes last.
    ordered = held.select(pair("user_id"), back("order_ts"), F.lit(False).alias("is_add"), F.bitwise_not("order_id").alias("rank"), *ORDERED)
    events = stage(added.unionByName(ordered, allowMissingColumns=True))
    found = with_last_row(events.filter(placed), "pair", ["back", "is_add", "rank"], "back", ORDERED, ~F.col("is_add"), 86_400)
    found = found.filter("is_add").select("add.*", "last.*")
    rest = events.filter(F.col("is_add") & ~placed).select("add.*", *ORDERED)
    return found.unionByName(rest).withColumn("wait_s", F.unix_seconds("order_ts") - F.unix_seconds("cart_ts"))


# ---- jobs ------------------------------------------------------------------------------

def purchase_funnel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchase_funnel(T.read_views(spark, data_dir))


def cart_conversion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    changes = C.split_tables(C.records(spark, data_dir), ["cart_info", "order_info", "order_detail", "base_dic"])
    return cart_conversions(C.cart_additions(changes), C.current_orders(changes), C.current_details(changes))
