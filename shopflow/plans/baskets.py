"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators.stage import stage
from shopflow.plans import changes as C

SHARE = 1000  # SKUs of an order that one task pairs with the others


def sku_pairs(details: DataFrame, share: int = SHARE) -> DataFrame:
    """Every pair of SKUs that an order holds, with its orders, both confidences and its lift.

    An order of more than ``share`` SKUs is dealt out: each part of it meets all of its SKUs in a task of its own.
    """
    skus = stage(details.filter("order_id IS NOT NULL AND sku_id IS NOT NULL").select("order_id", "sku_id").distinct())
    parts = skus.groupBy("order_id").agg(F.ceil(F.count("*") / share).cast("int").alias("parts")).filter("parts > 1")
    sized = skus.join(parts, "order_id", "left").fillna(1, "parts")
    one = sized.select("order_id", F.col("sku_id").alias("sku_a"), F.pmod(F.xxhash64("sku_id"), "parts").alias("part"))
    other = sized.select("order_id", F.col("sku_id").alias("sku_b"),
                         F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts").cast("bigint") - 1)).alias("part"))
    pairs = one.join(other, ["order_id", "part"]).filter("sku_a < sku_b").groupBy("sku_a", "sku_b").agg(F.count("*").alias("order_ct"))
    counts = skus.groupBy("sku_id").count()
    side = lambda name: counts.select(F.col("sku_id").alias(f"sku_{name}"), F.col("count").alias(name))
    orders = skus.agg(F.count_distinct("order_id")).first()[0]
    return pairs.join(side("a"), "sku_a").join(side("b"), "sku_b").select(
        "sku_a", "sku_b", "order_ct", (F.col("order_ct") / F.col("a")).alias("confidence_ab"),
        (F.col("order_ct") / F.col("b")).alias("confidence_ba"),
        (F.col("order_ct") * F.lit(float(orders)) / (F.col("a").cast("double") * F.col("b"))).alias("lift"))


def sku_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of SKUs in the shop's current orders."""
    return sku_pairs(C.current_details(C.records(spark, data_dir, ("biz",))))
