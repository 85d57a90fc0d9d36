"""Bulk table maintenance on file tables: append, update, delete, schema change, checks.

Parquet tables are not edited in place.  Each change writes a new version, which becomes the current one when it is
complete; later statements and jobs find it by the table's name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators.ranking import positions
from shopflow.plans import changes as C
from shopflow.session import table_dir, use_utc
from shopflow.sources.versions import read_current, replace_tables

ORDER_STATUSES = ["1001", "1002", "1003", "1004"]  # allowed order_status codes
USER_DEFAULTS = {"user_level": "1", "status": "active"}  # filled when absent


def write_version(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    """Make ``df`` the current version of ``table`` and return it, read back."""
    return replace_tables(table_dir(spark, "maintained"), {table: df})[table]


def append_rows(table: DataFrame, rows: DataFrame, id_col: str = "id",
                defaults: dict | None = None) -> DataFrame:
    """Append ``rows`` with missing columns defaulted and ids generated after the table's largest.

    New ids are max(id) + position among the new rows (dense, 1-based), numbered by the
    distributed ordered-positions operator, so no single task numbers every row.
    """
    defaults = defaults or {}
    fill = []
    for name in table.columns:
        if name == id_col:
            continue
        if name in rows.columns:
            value = F.col(name)
            if name in defaults:
                value = F.coalesce(value, F.lit(defaults[name]))
        else:
            value = F.lit(defaults.get(name))
        fill.append(value.cast(table.schema[name].dataType).alias(name))
    start = table.agg(F.coalesce(F.max(id_col), F.lit(0))).scalar()
    staged = rows.select(*fill, *[F.col(c) for c in rows.columns if c not in table.columns
                                  and c.startswith("_order")])
    order_cols = [F.col(c) for c in staged.columns if c.startswith("_order")] or [F.col(table.columns[1])]
    numbered = positions(staged, order_cols)
    new = numbered.select((start + F.col("pos")).cast(table.schema[id_col].dataType).alias(id_col),
                          *[c for c in table.columns if c != id_col])
    return table.unionByName(new)


def update_where(table: DataFrame, predicate, values: dict) -> DataFrame:
    """Rows where ``predicate`` is true get ``values``; a NULL predicate leaves the row."""
    hit = F.coalesce(predicate, F.lit(False))
    return table.select(*[F.when(hit, values[c]).otherwise(F.col(c)).alias(c) if c in values else F.col(c)
                          for c in table.columns])


def delete_where(table: DataFrame, predicate) -> DataFrame:
    """Keep rows where ``predicate`` is not true (NULL keeps the row)."""
    return table.filter(~F.coalesce(predicate, F.lit(False)))


def order_status_rewrite(orders: DataFrame, days: int = 1) -> DataFrame:
    """Status '1001' orders created more than ``days`` before the latest order become '1003'."""
    created = F.try_to_timestamp(F.col("create_time"), F.lit("yyyy-MM-dd HH:mm:ss"))
    latest = orders.agg(F.max(F.try_to_timestamp(F.col("create_time"), F.lit("yyyy-MM-dd HH:mm:ss")))).scalar()
    stale = (F.col("order_status") == "1001") & (created < latest - F.expr(f"INTERVAL {days} DAYS"))
    out = update_where(orders, stale, {"order_status": F.lit("1003")})
    return out.select("order_id", "user_id", "order_status", "total_amount", "create_time")


def purge_cancelled(orders: DataFrame, details: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Delete cancelled orders ('1003') and, in cascade, their details."""
    cancelled = F.col("order_status") == "1003"
    kept = delete_where(orders, cancelled)
    gone = orders.filter(cancelled).select(F.col("order_id").alias("gone_id"))
    rest = details.join(gone, details["order_id"] == gone["gone_id"], "left_anti")
    return kept, rest


def evolve_orders(orders: DataFrame) -> DataFrame:
    """New order layout: the buyer renamed, the creation time as a timestamp (UTC), a new channel."""
    created = F.try_to_timestamp("create_time", F.lit("yyyy-MM-dd HH:mm:ss"))
    return orders.select("order_id", F.col("user_id").alias("buyer_id"), "order_status", "total_amount", created.alias("create_time"),
                         F.lit(None).cast("string").alias("channel"))


def maintain_orders(orders: DataFrame, details: DataFrame, path: str) -> DataFrame:
    """Load both tables at ``path``, then update, purge and change them, each statement on what the last one left.

    Returns the orders that are left with their number of details.  A statement that fails leaves both tables as they were.
    """
    spark = orders.sparkSession
    current = lambda name: read_current(spark, path, name)
    replace_tables(path, {"orders": orders, "order_details": details})
    replace_tables(path, {"orders": order_status_rewrite(current("orders"))})
    replace_tables(path, dict(zip(("orders", "order_details"), purge_cancelled(current("orders"), current("order_details")))))
    replace_tables(path, {"orders": evolve_orders(current("orders"))})
    counts = current("order_details").groupBy("order_id").agg(F.count("*").alias("detail_ct"))
    return current("orders").join(counts, "order_id", "left").fillna(0, "detail_ct")


def evolve_cart(carts: DataFrame) -> DataFrame:
    """New cart layout: rename id, retype user_id and sku_num, decimal price, new channel, drop the rest."""
    return carts.select(
        F.col("id").alias("cart_id"), "sku_id",
        F.col("user_id").try_cast("bigint").alias("user_id"),
        F.col("sku_num").cast("bigint").alias("sku_num"),
        F.col("cart_price").cast("decimal(10,2)").alias("cart_price"),
        F.lit(None).cast("string").alias("channel"), "create_time")


def constraint_report(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Rows breaking not-null, allowed-value, foreign-key and check rules, one row per break."""
    def rule(df, table, id_col, cond, name, column):
        return df.filter(cond).select(F.lit(table).alias("table_name"), F.col(id_col).alias("row_id"),
                                      F.lit(name).alias("rule"), F.lit(column).alias("column_name"))

    enum_bad = ~F.coalesce(F.col("order_status").isin(ORDER_STATUSES), F.lit(True))
    parts = [
        rule(orders, "order_info", "order_id", F.col("user_id").isNull(), "not_null", "user_id"),
        rule(orders, "order_info", "order_id", enum_bad, "enum", "order_status"),
        rule(orders, "order_info", "order_id", F.col("province_id").isNull(), "not_null", "province_id"),
        rule(details, "order_detail", "id", ~F.coalesce(F.col("sku_num") > 0, F.lit(False)), "check",
             "sku_num"),
    ]
    orphans = details.filter(F.col("order_id").isNotNull()).join(
        orders.select(F.col("order_id").alias("oid")), F.col("order_id") == F.col("oid"), "left_anti")
    parts.append(rule(orphans, "order_detail", "id", F.lit(True), "foreign_key", "order_id"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---- jobs ------------------------------------------------------------------------------

def order_status_update_job(spark, data_dir):
    orders = C.current_orders(C.records(spark, data_dir, ("biz",)))
    return write_version(spark, order_status_rewrite(orders), "order_info")


def cancelled_order_purge_job(spark, data_dir):
    changes = C.split_tables(C.records(spark, data_dir, ("biz",)), ["order_info", "order_detail"])
    orders = C.current_orders(changes)
    details = C.current_details(changes).select("id", "order_id", "sku_id", "sku_num")
    kept, rest = purge_cancelled(orders, details)
    write_version(spark, kept, "order_info")
    return write_version(spark, rest, "order_detail")


def order_table_upkeep_job(spark, data_dir):
    use_utc(spark)
    changes = C.split_tables(C.records(spark, data_dir, ("biz",)), ["order_info", "order_detail"])
    details = C.current_details(changes).select("id", "order_id", "sku_id", "sku_num")
    return maintain_orders(C.current_orders(changes), details, table_dir(spark, "order_upkeep"))


def cart_schema_evolve_job(spark, data_dir):
    carts = C.current_state(C.table_changes(C.records(spark, data_dir, ("biz",)), "cart_info"))
    return write_version(spark, evolve_cart(carts), "cart_info")


def order_constraint_report_job(spark, data_dir):
    changes = C.split_tables(C.records(spark, data_dir, ("biz",)), ["order_info", "order_detail"])
    return constraint_report(C.current_orders(changes), C.current_details(changes))


def user_dim_append_job(spark, data_dir, cutoff: str = "2026-03-08"):
    """Users registered after ``cutoff`` appended to the user table as it stood then.

    The table as of the cutoff is the current state of user_info records before it;
    the new rows are the later registrations, appended in registration order with
    defaults filled and fresh ids generated after the table's largest id.
    """
    from shopflow.plans.catalog import day_end_ts
    users = C.table_changes(C.records(spark, data_dir, ("biz",)), "user_info", once=False)
    cut = day_end_ts(cutoff)
    table = C.current_state(users, as_of_ts=cut).select("id", "name", "login_name", "user_level",
                                                        "gender", "birthday", "create_time")
    new = (users.filter((F.col("type") == "insert") & (F.col("ts") >= cut))
           .dropDuplicates(C.KEY)
           .select("name", "login_name", "user_level", "gender", "birthday", "create_time",
                   F.col("ts").alias("_order_ts"), F.col("change_offset").alias("_order_off")))
    return write_version(spark, append_rows(table, new, defaults=USER_DEFAULTS), "user_info")
