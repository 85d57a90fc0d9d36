"""Order, cart and user analytics over the current tables folded from change records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.udfs import register_avg_amount, register_labels
from shopflow.plans import changes as C
from shopflow.plans.traffic import longest_streaks, user_days
from shopflow.plans import applog
from shopflow.session import use_utc
from shopflow.sources.tables import read_table


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.current_orders(C.records(spark, data_dir, ("biz",)))


def created_at(col: str = "create_time"):
    return F.try_to_timestamp(F.col(col), F.lit("yyyy-MM-dd HH:mm:ss"))


def monthly_summary(orders: DataFrame, year: int = 2026) -> DataFrame:
    """Per month of ``year``: orders, distinct buyers and total amount."""
    created = created_at()
    rows = orders.filter(F.year(created) == year).withColumn("month", F.date_format(created, "yyyy-MM"))
    return rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.count_distinct("user_id").alias("user_count"),
        F.sum("total_amount").cast("decimal(18,2)").alias("order_amount"))


def new_customers(orders: DataFrame, month: str = "2026-03") -> DataFrame:
    """Users whose first order day falls in ``month`` (first seen counts)."""
    first = (orders.filter(F.col("user_id").isNotNull())
             .groupBy("user_id").agg(F.min(F.to_date(created_at())).alias("first_day")))
    hit = F.date_format("first_day", "yyyy-MM") == month
    return first.agg(F.count_if(hit).alias("new_user_count")).select(
        F.lit(month).alias("month"), "new_user_count")


def amount_stats(orders: DataFrame) -> DataFrame:
    """Per province (NULL its own group): count, sum, mean and population deviation of amounts."""
    return orders.groupBy("province_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("total_amount").cast("decimal(20,2)").alias("amount_sum"),
        F.avg(F.col("total_amount").cast("double")).alias("amount_avg"),
        F.stddev_pop(F.col("total_amount").cast("double")).alias("amount_stddev_pop"))


def busy(orders: DataFrame) -> DataFrame:
    """Provinces with more orders than the mean over provinces (a scalar subquery)."""
    counts = orders.filter(F.col("province_id").isNotNull()).groupBy("province_id").agg(
        F.count(F.lit(1)).alias("order_count"))
    threshold = counts.agg(F.avg("order_count")).scalar()
    return counts.filter(F.col("order_count") > threshold)


def order_id_lists(orders: DataFrame) -> DataFrame:
    """Per buyer: order count and ids ascending, comma-joined."""
    return orders.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.array_join(F.sort_array(F.collect_list("order_id")), ",").alias("order_ids"))


def largest_orders(orders: DataFrame) -> DataFrame:
    """Orders equal to their buyer's largest amount, ties kept (aggregate, then join back)."""
    rows = orders.filter(F.col("user_id").isNotNull() & F.col("total_amount").isNotNull())
    tops = rows.groupBy("user_id").agg(F.max("total_amount").alias("total_amount"))
    return rows.join(tops, ["user_id", "total_amount"], "left_semi").select(
        "user_id", "order_id", "total_amount")


def above_average(orders: DataFrame) -> DataFrame:
    """Orders above the mean amount, compared as amount * count > sum, which needs no rounding."""
    known = orders.agg(F.struct(F.sum("total_amount").alias("total"), F.count("total_amount").alias("n"))).scalar()
    return orders.filter(F.col("total_amount") * known["n"] > known["total"]).select("order_id", "user_id", "total_amount")


AVG_AMOUNT_SQL = """
WITH slices AS (
  SELECT province_id, avg(total_amount) AS part_avg, count(total_amount) AS part_n
  FROM current_orders
  GROUP BY province_id, pmod(hash(order_id), {slices})
)
SELECT province_id, avg_amount(part_avg, part_n) AS avg_amount
FROM slices
GROUP BY province_id
"""


def avg_amount_by_province(spark: SparkSession, orders: DataFrame, slices: int = 64) -> DataFrame:
    """Mean order amount per province through the registered ``avg_amount`` aggregate.

    A JVM partial aggregate first cuts every province into ``slices`` hash slices,
    so the Python aggregate sees at most ``slices`` (mean, count) rows per province.
    """
    register_avg_amount(spark)
    orders.createOrReplaceTempView("current_orders")
    return spark.sql(AVG_AMOUNT_SQL.format(slices=slices))


def user_labels(spark: SparkSession, users: DataFrame) -> DataFrame:
    register_labels(spark)
    users.createOrReplaceTempView("current_users")
    return spark.sql("SELECT id, label(name) AS label, label2(name, user_level) AS label2 "
                     "FROM current_users")


def user_ages(pages: DataFrame, users: DataFrame) -> DataFrame:
    """Visits (dt, user_id, age): logged-in page days with the user's age in whole years."""
    visits = user_days(pages)
    born = users.select(F.col("id").cast("string").alias("uid"),
                        F.try_to_date("birthday").alias("birthday")).filter(F.col("birthday").isNotNull())
    rows = visits.join(born, "uid", "inner")
    before = (F.month("dt") < F.month("birthday")) | (
        (F.month("dt") == F.month("birthday")) & (F.dayofmonth("dt") < F.dayofmonth("birthday")))
    age = F.year("dt") - F.year("birthday") - F.when(before, 1).otherwise(0)
    return rows.select("dt", "uid", age.alias("age"))


def active_summary(visits: DataFrame) -> DataFrame:
    """One row: count and mean age of all users and of users active on consecutive days."""
    ages = visits.groupBy("uid").agg(F.min("age").alias("age"))
    active = longest_streaks(visits.select("uid", "dt").distinct()).select("uid")
    flagged = ages.join(active.withColumn("active", F.lit(True)), "uid", "left")
    is_active = F.coalesce("active", F.lit(False))

    def mean(col, scale):
        total = F.sum(col).cast("decimal(30,0)")
        return F.round(total / F.count(col), scale).cast(f"decimal(10,{scale})")

    act_age = F.when(is_active, F.col("age"))
    return flagged.agg(
        F.count(F.lit(1)).alias("user_count"), mean(F.col("age"), 1).alias("avg_age"),
        F.count(act_age).alias("active_user_count"), mean(act_age, 2).alias("active_avg_age"))


def carts_by_user(adds: DataFrame) -> DataFrame:
    return adds.groupBy("user_id").agg(F.sort_array(F.collect_list("sku_id")).alias("sku_ids"))


# ---- jobs ------------------------------------------------------------------------------

def monthly_order_summary_job(spark, data_dir):
    return monthly_summary(_orders(spark, data_dir))


def new_customers_job(spark, data_dir):
    return new_customers(_orders(spark, data_dir))


def amount_stats_job(spark, data_dir):
    return amount_stats(_orders(spark, data_dir))


def busy_provinces_job(spark, data_dir):
    return busy(_orders(spark, data_dir))


def user_order_ids_job(spark, data_dir):
    return order_id_lists(_orders(spark, data_dir))


def largest_order_job(spark, data_dir):
    return largest_orders(_orders(spark, data_dir))


def orders_above_average_job(spark, data_dir):
    return above_average(_orders(spark, data_dir))


def avg_order_amount_job(spark, data_dir):
    return avg_amount_by_province(spark, _orders(spark, data_dir))


def user_label_job(spark, data_dir):
    return user_labels(spark, C.current_users(C.records(spark, data_dir, ("biz",))))


def active_user_summary_job(spark, data_dir):
    use_utc(spark)
    pages = applog.page_rows(read_table(spark, data_dir, "app_log"))
    users = C.current_users(C.records(spark, data_dir, ("biz",)))
    return active_summary(user_ages(pages, users))


def user_cart_skus_job(spark, data_dir):
    return carts_by_user(C.cart_additions(C.records(spark, data_dir)))


def cart_user_summary(adds: DataFrame, seconds: int = 10) -> DataFrame:
    """Per window: users making their first cart addition of the UTC day (never zero)."""
    from shopflow.operators.keyed import first_per_key
    from shopflow.plans.traffic import windowed
    days = adds.withColumn("day", F.to_date("ts"))
    firsts = first_per_key(days, ["user_id", "day"], ["ts", "change_offset"], ["ts"])
    return windowed(firsts, "ts", seconds, [], [F.count(F.lit(1)).alias("cart_add_uu_ct")])


def cart_user_window_job(spark, data_dir):
    from shopflow.plans.traffic import write_summary
    return write_summary(spark, cart_user_summary(C.cart_additions(C.records(spark, data_dir))),
                         "cart_user_window")
