"""Product catalog: current and as-of-day dimension tables and the jobs that use them."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators.lookup import bounded_broadcast
from shopflow.operators.stage import stage
from shopflow.plans import changes as C
from shopflow.plans.traffic import read_views, windowed

ATTR_FIELDS = ["attr_id", "value_id", "attr_name", "value_name"]
SALE_ATTR_FIELDS = ["sale_attr_id", "sale_attr_value_id", "sale_attr_name", "sale_attr_value_name"]
ATTR_SET_TYPE = "array<struct<attr_id:bigint,value_id:bigint,attr_name:string,value_name:string>>"
SALE_ATTR_SET_TYPE = ("array<struct<sale_attr_id:bigint,sale_attr_value_id:bigint,"
                      "sale_attr_name:string,sale_attr_value_name:string>>")


def _state(changes: DataFrame, table: str, keep_deleted: bool, as_of_ts: int | None = None) -> DataFrame:
    return C.current_state(C.table_changes(changes, table, once=False), keep_deleted=keep_deleted, as_of_ts=as_of_ts)


def skus(changes: DataFrame, keep_deleted: bool = True) -> DataFrame:
    return _state(changes, "sku_info", keep_deleted)


def sku_names(changes: DataFrame, keep_deleted: bool = True, as_of_ts: int | None = None) -> DataFrame:
    """SKU with SPU, brand and the three category levels, by chained left joins.

    A missing record or NULL link leaves only the columns reached through it NULL.
    The catalog tables are small; adaptive execution broadcasts them by measured size.
    """
    sku = _state(changes, "sku_info", keep_deleted, as_of_ts).select(
        F.col("id").alias("sku_id"), "price", "sku_name", "sku_desc", "weight", "is_sale", "spu_id",
        "category3_id", "tm_id", "create_time")
    spu = _state(changes, "spu_info", keep_deleted, as_of_ts).select(F.col("id").alias("spu_id"), "spu_name")
    tm = _state(changes, "base_trademark", keep_deleted, as_of_ts).select(F.col("id").alias("tm_id"), "tm_name")
    c3 = _state(changes, "base_category3", keep_deleted, as_of_ts).select(
        F.col("id").alias("category3_id"), F.col("name").alias("category3_name"), "category2_id")
    c2 = _state(changes, "base_category2", keep_deleted, as_of_ts).select(
        F.col("id").alias("category2_id"), F.col("name").alias("category2_name"), "category1_id")
    c1 = _state(changes, "base_category1", keep_deleted, as_of_ts).select(
        F.col("id").alias("category1_id"), F.col("name").alias("category1_name"))
    return (sku.join(spu, "spu_id", "left").join(tm, "tm_id", "left").join(c3, "category3_id", "left")
               .join(c2, "category2_id", "left").join(c1, "category1_id", "left"))


def attribute_sets(changes: DataFrame, as_of_ts: int | None = None) -> DataFrame:
    """Per SKU: sorted distinct platform and sale attribute structs; empty arrays when none."""
    attrs = _state(changes, "sku_attr_value", False, as_of_ts)
    sale = _state(changes, "sku_sale_attr_value", False, as_of_ts)
    a = attrs.filter(F.col("sku_id").isNotNull()).groupBy("sku_id").agg(
        F.sort_array(F.collect_set(F.struct(*ATTR_FIELDS))).alias("sku_attr_values"))
    s = sale.filter(F.col("sku_id").isNotNull()).groupBy("sku_id").agg(
        F.sort_array(F.collect_set(F.struct(*SALE_ATTR_FIELDS))).alias("sku_sale_attr_values"))
    out = a.join(s, "sku_id", "full")
    return out.select("sku_id", _or_empty("sku_attr_values", ATTR_SET_TYPE),
                      _or_empty("sku_sale_attr_values", SALE_ATTR_SET_TYPE))


def _or_empty(col: str, array_type: str):
    return F.coalesce(F.col(col), F.array().cast(array_type)).alias(col)


def day_end_ts(day: str) -> int:
    d = date.fromisoformat(day) + timedelta(days=1)
    return int(datetime(d.year, d.month, d.day, tzinfo=timezone.utc).timestamp())


NAME_TABLES = ["sku_info", "spu_info", "base_trademark", "base_category3", "base_category2", "base_category1"]
ATTRIBUTE_TABLES = ["sku_attr_value", "sku_sale_attr_value"]
SNAPSHOT_COLUMNS = ["id", "price", "sku_name", "sku_desc", "weight", "is_sale", "spu_id", "spu_name",
                    "category3_id", "category3_name", "category2_id", "category2_name",
                    "category1_id", "category1_name", "tm_id", "tm_name", "create_time",
                    "sku_attr_values", "sku_sale_attr_values", "dt"]


def sku_snapshot(changes: DataFrame, day: str = "2026-03-14") -> DataFrame:
    """The product dimension as of the end of ``day`` (UTC); deleted rows absent."""
    cut = day_end_ts(day)
    base = sku_names(changes, keep_deleted=False, as_of_ts=cut)
    sets = attribute_sets(changes, as_of_ts=cut)
    out = base.join(sets, "sku_id", "left")
    return out.select(
        F.col("sku_id").alias("id"), *SNAPSHOT_COLUMNS[1:17],
        _or_empty("sku_attr_values", ATTR_SET_TYPE), _or_empty("sku_sale_attr_values", SALE_ATTR_SET_TYPE),
        F.lit(day).cast("date").alias("dt"))


def sku_order_summary(wide: DataFrame, names: DataFrame, seconds: int = 10) -> DataFrame:
    """Per window and SKU: the four order amounts (NULL as 0), then the catalog names.

    Aggregating first means the dimension join sees one row per window and SKU.
    """
    rows = wide.filter(F.col("user_id").isNotNull() | F.col("source_type").isNotNull())
    zero = F.lit(0).cast("decimal(16,2)")

    def total(col):
        return F.sum(F.coalesce(col, zero)).try_cast("decimal(18,2)")

    sums = windowed(rows, "od_ts", seconds, ["sku_id"], [
        total(F.col("split_original_amount")).alias("original_amount"),
        total(F.col("split_activity_amount")).alias("activity_amount"),
        total(F.col("split_coupon_amount")).alias("coupon_amount"),
        total(F.col("split_total_amount")).alias("order_amount")])
    return with_names(sums, names)


def with_names(sums: DataFrame, names: DataFrame) -> DataFrame:
    """Sums per window and SKU with the SKU's catalog names; a missing link leaves them NULL."""
    dims = names.select("sku_id", "sku_name", "spu_id", "spu_name", F.col("tm_id").alias("trademark_id"),
                        F.col("tm_name").alias("trademark_name"), "category3_id", "category3_name",
                        "category2_id", "category2_name", "category1_id", "category1_name")
    out = sums.join(dims, "sku_id", "left")
    return out.select("stt", "edt", "sku_id", "sku_name", "spu_id", "spu_name", "trademark_id",
                      "trademark_name", "category3_id", "category3_name", "category2_id",
                      "category2_name", "category1_id", "category1_name", "original_amount",
                      "activity_amount", "coupon_amount", "order_amount")


PRODUCT_VIEWS = "page_id = 'good_detail' AND item_type = 'sku_id' AND uid IS NOT NULL"


def brand_top_visitors(pages: DataFrame, sku: DataFrame, n: int = 3) -> DataFrame:
    """Per brand, the ``n`` users viewing its products most often, ties kept."""
    from shopflow.operators.ranking import top_n_with_ties
    # Counted per product first, so a hot product is one row per user in the join.
    views = pages.filter(PRODUCT_VIEWS).groupBy("uid", F.col("item").try_cast("bigint").alias("sku_id")).count()
    mapped = views.join(sku.select(F.col("id").alias("sku_id"), "tm_id"), "sku_id").filter("tm_id IS NOT NULL")
    counts = mapped.groupBy("tm_id", "uid").agg(F.sum("count").alias("visit_count"))
    ranked = top_n_with_ties(counts, ["tm_id"], [F.desc("visit_count")], n)
    return ranked.select("tm_id", "uid", "visit_count", F.col("rnk").cast("int"))


def above_category_average(wide: DataFrame, sku: DataFrame) -> DataFrame:
    """Buyers scoring strictly above the category mean in every category they bought from."""
    bought = wide.filter("user_id IS NOT NULL").groupBy("user_id", "sku_id").agg(F.sum("split_total_amount").alias("spent"))
    rows = bought.join(sku.select(F.col("id").alias("sku_id"), "category3_id"), "sku_id", "left")
    scores = stage(rows.groupBy("user_id", "category3_id").agg(F.sum("spent").cast("decimal(26,2)").alias("score")))
    means = scores.groupBy("category3_id").agg(F.sum("score").alias("total"), F.count("score").alias("n"))
    means = bounded_broadcast(stage(means))
    joined = scores.join(means, scores["category3_id"].eqNullSafe(means["category3_id"]), "left")
    passed = F.coalesce(F.col("score") * F.col("n") > F.col("total"), F.lit(False))  # no rounded mean
    return joined.groupBy("user_id").agg(F.bool_and(passed).alias("ok")).filter("ok").select("user_id")


def province_source_counts(changes: DataFrame, wide: DataFrame) -> DataFrame:
    """Every (province, order source type) pair with its detail count, zero when none.

    The source types of dictionary group '24' are a bounded list, read as one scalar
    array and exploded per province, so no join pairs rows.
    """
    provinces = _state(changes, "base_province", True).select(F.col("id").alias("province_id"))
    types = C.dictionary(changes, parent_code="24")
    type_list = types.agg(F.sort_array(F.collect_set("dic_code"))).scalar()
    grid = provinces.filter(F.col("province_id").isNotNull()).select(
        "province_id", F.explode(type_list).alias("source_type"))
    counts = wide.groupBy("province_id", "source_type").agg(F.count(F.lit(1)).alias("detail_count"))
    out = grid.join(counts, ["province_id", "source_type"], "left")
    return out.select("province_id", "source_type",
                      F.coalesce("detail_count", F.lit(0).cast("bigint")).alias("detail_count"))


def cart_first_rows(changes: DataFrame) -> DataFrame:
    """Bootstrap cart rows, each once, named by dictionary group '24' (left join)."""
    carts = C.table_changes(changes, "cart_info", ["bootstrap-insert"])
    dic = C.dictionary(changes, parent_code="24").select(
        F.col("dic_code").alias("source_type"), F.col("dic_name").alias("source_type_name"))
    out = carts.join(dic, "source_type", "left")
    return out.select("id", "user_id", "sku_id", "sku_num", "source_type", "source_type_name",
                      "source_id", "create_time",
                      F.try_to_date(F.substring("create_time", 1, 10)).alias("dt"))


# ---- jobs ------------------------------------------------------------------------------

def sku_attribute_sets_job(spark, data_dir):
    return attribute_sets(C.split_tables(C.records(spark, data_dir, ("catalog",)), ATTRIBUTE_TABLES))


def sku_order_window_job(spark, data_dir):
    from shopflow.plans.traffic import write_summary
    changes = C.order_tables(spark, data_dir, *NAME_TABLES)
    return write_summary(spark, sku_order_summary(C.order_wide(changes), sku_names(changes)),
                         "sku_order_window")


def top_visitors_per_brand_job(spark, data_dir):
    pages = read_views(spark, data_dir, PRODUCT_VIEWS)
    return brand_top_visitors(pages, skus(C.records(spark, data_dir, ("catalog",))))


def above_average_all_categories_job(spark, data_dir):
    changes = C.order_tables(spark, data_dir, "sku_info")
    return above_category_average(C.order_wide(changes), skus(changes))


def province_source_grid_job(spark, data_dir):
    changes = C.order_tables(spark, data_dir, "base_province")
    return province_source_counts(changes, C.order_wide(changes))


def distinct_user_skus_job(spark, data_dir):
    return C.order_wide(C.order_tables(spark, data_dir)).select("user_id", "sku_id").distinct()


def cart_or_order_skus_job(spark, data_dir):
    changes = C.order_tables(spark, data_dir, "cart_info")
    carts = C.cart_additions(changes).select("sku_id")
    orders = C.order_wide(changes).select("sku_id")
    return carts.union(orders).filter(F.col("sku_id").isNotNull()).distinct()
