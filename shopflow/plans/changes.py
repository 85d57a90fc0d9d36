"""Row-change records of the shop and catalog databases.

A record is one (source, change_offset); ``source`` is 'biz' or 'catalog'.  The
line is parsed once into a VARIANT; payload columns are read from ``data`` with
their JSON types, so amounts stay exact decimals.  "Current" tables keep the
latest usable record per id by (ts, change_offset) as a partial aggregate.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions import jsonv as J
from shopflow.functions.timefmt import from_seconds
from shopflow.operators.keyed import latest_per_key
from shopflow.operators.lookup import bounded_broadcast
from shopflow.operators.stage import stage
from shopflow.session import run_dir, use_utc
from shopflow.sources.sinks import publish
from shopflow.sources.tables import read_table, spread

KEY = ["source", "change_offset"]
MARKERS = ["bootstrap-start", "bootstrap-complete"]
# Tables of the shop database; all others belong to the catalog.
SHOP_TABLES = ["cart_info", "order_info", "order_detail", "order_detail_activity", "order_detail_coupon", "user_info"]


def parse_changes(changes: DataFrame, source: str | None) -> DataFrame:
    """Raw change rows with ``v``, table, type, ts (s), data, old and flags.

    ``source`` tags the rows ('biz' or 'catalog'); None keeps an existing ``source`` column.
    """
    tag = F.col("source") if source is None else F.lit(source).alias("source")
    df = J.with_parsed(spread(changes.select(tag, "change_offset", "arrival_ts", "line")))
    v = F.col("v")
    table_ok = J.is_string(J.field(v, "$.table"))
    type_ok = J.is_string(J.field(v, "$.type"))
    ts_ok = J.is_integer(J.field(v, "$.ts"))
    data_ok = J.is_object_at(v, "$.data")
    well_formed = v.isNotNull() & table_ok & type_ok & ts_ok & data_ok
    return df.select(
        "source", "change_offset", "arrival_ts", "line", "v",
        J.text(v, "$.table").alias("table"), J.text(v, "$.type").alias("type"),
        J.whole_number(v, "$.ts").alias("ts"),
        J.field(v, "$.data").alias("data"), J.field(v, "$.old").alias("old"),
        well_formed.alias("well_formed"),
        (v.isNotNull() & table_ok & ts_ok).alias("landable"))


def biz_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed shop-database changes ('biz')."""
    use_utc(spark)
    return parse_changes(read_table(spark, data_dir, "biz_changes"), "biz")


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed catalog-database changes ('catalog')."""
    use_utc(spark)
    return parse_changes(read_table(spark, data_dir, "catalog_changes"), "catalog")


def all_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both sources; jobs that need one table read only its source."""
    return biz_changes(spark, data_dir).unionByName(catalog_changes(spark, data_dir))


def quarantined(changes: DataFrame) -> DataFrame:
    """Records that are malformed or bootstrap markers, each once, with the reason."""
    reason = (F.when(~F.col("well_formed"), F.lit("malformed"))
               .when(F.col("type").isin(MARKERS), F.lit("bootstrap_marker")))
    out = changes.select("source", "change_offset", reason.alias("reason"), "line")
    return out.filter(F.col("reason").isNotNull()).dropDuplicates(KEY)


def usable(changes: DataFrame) -> DataFrame:
    """Well-formed, non-marker records (bootstrap-insert included); copies not yet removed."""
    return changes.filter(F.col("well_formed") & ~F.col("type").isin(MARKERS))


def records(spark: SparkSession, data_dir: str, sources: tuple[str, ...] = ("biz", "catalog")) -> DataFrame:
    """Raw change lines of the named sources ('biz', 'catalog'), for :func:`table_changes`."""
    use_utc(spark)
    lines = [read_table(spark, data_dir, f"{source}_changes").select(
        F.lit(source).alias("source"), "change_offset", "arrival_ts", "line") for source in sources]
    return functools.reduce(DataFrame.unionByName, lines)


def whole(field: str) -> Column:
    return J.whole_number(F.col("data"), f"$.{field}")


def whole_or_text(field: str) -> Column:
    return J.whole_number_or_text(F.col("data"), f"$.{field}")


def previous(field: str) -> Column:
    """A number before an update: ``old_sku_num`` is the old value of ``sku_num``."""
    return J.whole_number_or_text(F.col("old"), f"$.{field.removeprefix('old_')}")


def txt(field: str) -> Column:
    return J.text(F.col("data"), f"$.{field}")


def money(field: str, precision: int = 16) -> Column:
    return J.decimal(F.col("data"), f"$.{field}", precision, 2)


def small_money(field: str) -> Column:
    return money(field, 10)


# The payload columns that jobs read of each table, by how they are read.
LAYOUTS: dict[str, dict[Callable[[str], Column], list[str]]] = {
    "order_info": {whole: ["id", "user_id", "province_id"], txt: ["order_status", "create_time", "operate_time"], money: ["total_amount"]},
    "order_detail": {whole: ["id", "order_id", "sku_id", "source_id"], whole_or_text: ["sku_num"],
                     txt: ["sku_name", "create_time", "source_type"],
                     money: ["order_price", "split_total_amount", "split_activity_amount", "split_coupon_amount"]},
    "order_detail_activity": {whole: ["order_detail_id", "activity_id", "activity_rule_id"]},
    "order_detail_coupon": {whole: ["order_detail_id", "coupon_id"]},
    "cart_info": {whole: ["id", "sku_id", "source_id"], whole_or_text: ["sku_num"], previous: ["old_sku_num"],
                  txt: ["user_id", "sku_name", "create_time", "source_type"], small_money: ["cart_price"]},
    "user_info": {whole: ["id"], txt: ["name", "user_level", "birthday", "gender", "create_time", "login_name", "nick_name", "email"]},
    "base_dic": {txt: ["dic_code", "dic_name", "parent_code"]},
    "base_province": {whole: ["id"]},
    "sku_info": {whole: ["id", "is_sale", "spu_id", "category3_id", "tm_id"], money: ["price", "weight"],
                 txt: ["sku_name", "sku_desc", "create_time"]},
    "spu_info": {whole: ["id"], txt: ["spu_name"]},
    "base_trademark": {whole: ["id"], txt: ["tm_name"]},
    "base_category1": {whole: ["id"], txt: ["name"]},
    "base_category2": {whole: ["id", "category1_id"], txt: ["name"]},
    "base_category3": {whole: ["id", "category2_id"], txt: ["name"]},
    "sku_attr_value": {whole: ["id", "sku_id", "attr_id", "value_id"], txt: ["attr_name", "value_name"]},
    "sku_sale_attr_value": {whole: ["id", "sku_id", "sale_attr_id", "sale_attr_value_id"],
                            txt: ["sale_attr_name", "sale_attr_value_name"]},
}
HEAD = ["source", "change_offset", "type", "ts"]


def layout(table: str) -> dict[str, Column]:
    return {name: read(name) for read, names in LAYOUTS[table].items() for name in names}


def _lines_of(recs: DataFrame, tables: Sequence[str]) -> DataFrame:
    """Usable parsed records of ``tables``; lines that can't name one of them are not parsed."""
    source = F.when(F.col("table").isin(SHOP_TABLES), "biz").otherwise("catalog")
    # A name may also be written with escapes.
    named = functools.reduce(Column.__or__, (F.col("line").contains(t) for t in tables), F.col("line").contains("\\u"))
    sources = sorted({"biz" if t in SHOP_TABLES else "catalog" for t in tables})
    found = usable(parse_changes(recs.filter(F.col("source").isin(sources) & named), None))
    return found.filter(F.col("table").isin(list(tables)) & (F.col("source") == source))


def typed_rows(recs: DataFrame, tables: Sequence[str], also: Sequence[str] = ()) -> DataFrame:
    """Records of ``tables`` out of raw lines, each parsed once: the typed fields are in a struct named like the table.

    ``also`` names columns of the raw lines to keep.
    """
    fields = (F.when(F.col("table") == t, F.struct(*[c.alias(k) for k, c in layout(t).items()])).alias(t) for t in tables)
    return _lines_of(recs, tables).select(*HEAD, *also, "table", *fields)


def split_tables(recs: DataFrame, tables: Sequence[str]) -> DataFrame:
    """:func:`typed_rows`, written with a folder for each table: a job that joins many tables reads the lines once."""
    rows, path = typed_rows(recs, tables), run_dir(recs.sparkSession, "change_tables")
    rows.write.partitionBy("table").parquet(path)
    return recs.sparkSession.read.schema(rows.schema).parquet(path)


def table_changes(recs: DataFrame, table: str, types: Sequence[str] = (), once: bool = True,
                  columns: dict[str, Column] | None = None) -> DataFrame:
    """One table's usable records with its payload columns: those of its layout, or ``columns`` read from ``data``.

    ``recs`` holds raw lines (:func:`records`), parsed records or typed ones (:func:`typed_rows`); only typed fields
    leave the scan.  ``once`` removes copies of a record; a latest-per-key step does not need that.
    """
    if table in recs.columns:
        rows, found = recs.filter(F.col("table") == table), {name: F.col(table)[name] for name in layout(table)}
    else:
        rows = _lines_of(recs, [table]) if "line" in recs.columns else recs.filter(F.col("table") == table)
        found = columns or layout(table)
    if types:
        rows = rows.filter(F.col("type").isin(list(types)))
    rows = rows.select(*HEAD, *[c.alias(k) for k, c in found.items()])
    return rows.dropDuplicates(KEY) if once else rows


def current_state(rows: DataFrame, key: str = "id", keep_deleted: bool = False,
                  as_of_ts: int | None = None) -> DataFrame:
    """Latest record per key by (ts, change_offset); deleted keys dropped unless asked.

    ``as_of_ts`` (epoch seconds, exclusive) gives the state at an earlier instant.
    """
    if as_of_ts is not None:
        rows = rows.filter(F.col("ts") < as_of_ts)
    rows = rows.filter(F.col(key).isNotNull())
    latest = latest_per_key(rows, [key], ["ts", "change_offset"])
    if not keep_deleted:
        latest = latest.filter(F.col("type") != "delete")
    return latest


def current_orders(changes: DataFrame) -> DataFrame:
    """Current order table: order_id, user_id, province_id, order_status, total_amount, create_time."""
    cur = current_state(table_changes(changes, "order_info", once=False))
    return cur.select(F.col("id").alias("order_id"), "user_id", "province_id", "order_status",
                      "total_amount", "create_time")


def current_details(changes: DataFrame) -> DataFrame:
    return current_state(table_changes(changes, "order_detail", once=False))


def current_users(changes: DataFrame) -> DataFrame:
    return current_state(table_changes(changes, "user_info", once=False))


def dictionary(changes: DataFrame, parent_code: str | None = None) -> DataFrame:
    """Current base_dic entries (latest per dic_code, deletes excluded): dic_code, dic_name, parent_code."""
    cur = current_state(table_changes(changes, "base_dic", once=False), key="dic_code")
    if parent_code is not None:
        cur = cur.filter(F.col("parent_code") == parent_code)
    return cur.select("dic_code", "dic_name", "parent_code")


# ---- facts -----------------------------------------------------------------------------

def cart_additions(changes: DataFrame, dic: DataFrame | None = None) -> DataFrame:
    """Cart inserts, and updates that raise sku_num, named by the dictionary (unknown codes drop).

    sku_num is the new quantity, not the increase.  ``dic`` is the dictionary to
    look codes up in (dic_code, dic_name); by default the current one in ``changes``.
    """
    carts = table_changes(changes, "cart_info", ["insert", "update"])
    raised = (F.col("type") == "update") & F.col("old_sku_num").isNotNull() & \
             (F.col("sku_num") > F.col("old_sku_num"))
    adds = carts.filter((F.col("type") == "insert") | raised)
    dic = (dic if dic is not None else dictionary(changes)).select(
        F.col("dic_code").alias("source_type"), F.col("dic_name").alias("source_type_name"))
    out = adds.join(bounded_broadcast(stage(dic)), "source_type", "inner")
    ts = from_seconds(F.col("ts"))
    return out.select("change_offset", "id", "user_id", "sku_id", "sku_num", "source_type",
                      "source_type_name", "source_id", ts.alias("ts"), F.to_date(ts).alias("date_id"))


ORDER_TABLES = ["order_info", "order_detail", "order_detail_activity", "order_detail_coupon"]
RETENTION_SECONDS = 905


def _near(one: str, other: str, seconds: int) -> Column:
    """Whether two epoch seconds lie at most ``seconds`` apart; values too far apart to subtract do not."""
    return F.try_subtract(one, other).between(-seconds, seconds)


def order_messages(changes: DataFrame, details: DataFrame | None = None,
                   retention_seconds: int = RETENTION_SECONDS) -> DataFrame:
    """Every order detail insert (of ``details``, if given) with every order insert or update of its order, and its
    activity and coupon.

    The changes of a message lie within ``retention_seconds`` of the detail.  Of several activities or coupons, the one
    with the greatest offset counts.  Details are not yet checked against the dictionary.
    """
    details = table_changes(changes, "order_detail", ["insert"]) if details is None else details
    details = details.drop("type", "source")
    details = details.withColumnRenamed("ts", "od_ts_s").withColumnRenamed("change_offset", "detail_offset")
    orders = table_changes(changes, "order_info", ["insert", "update"]).select(
        F.col("id").alias("oi_id"), "user_id", "province_id", "order_status",
        F.col("ts").alias("oi_ts_s"), F.col("change_offset").alias("order_offset"))
    found = details.join(orders, (F.col("order_id") == F.col("oi_id")) & _near("oi_ts_s", "od_ts_s", retention_seconds))
    for table, columns in (("order_detail_activity", ["activity_id", "activity_rule_id"]), ("order_detail_coupon", ["coupon_id"])):
        extra = table_changes(changes, table, ["insert"], once=False)
        extra = details.select(F.col("id").alias("order_detail_id"), "detail_offset", "od_ts_s").join(extra, "order_detail_id")
        extra = latest_per_key(extra.filter(_near("ts", "od_ts_s", retention_seconds)), ["detail_offset"], ["change_offset"], columns)
        found = found.join(extra, "detail_offset", "left")
    return found


def named_messages(messages: DataFrame, dic: DataFrame) -> DataFrame:
    """Messages with their source type's name and final columns; those with an unknown type are dropped."""
    dic = dic.select(F.col("dic_code").alias("source_type"), F.col("dic_name").alias("source_type_name"))
    od_ts = from_seconds(F.col("od_ts_s"))
    return messages.join(bounded_broadcast(stage(dic)), "source_type").select(
        "detail_offset", "order_offset",
        "id", "order_id", "user_id", "province_id", "order_status", "sku_id", "sku_name",
        "sku_num", "source_id", "source_type", "source_type_name", "create_time", "activity_id",
        "activity_rule_id", "coupon_id",
        (F.col("sku_num") * F.col("order_price")).try_cast("decimal(16,2)").alias("split_original_amount"),
        "split_activity_amount", "split_coupon_amount", "split_total_amount",
        od_ts.alias("od_ts"), from_seconds(F.col("oi_ts_s")).alias("oi_ts"), F.to_date(od_ts).alias("date_id"), "oi_ts_s")


LAST_MESSAGE = ["oi_ts_s", "order_offset", "detail_offset"]


def order_wide(changes: DataFrame) -> DataFrame:
    """Order details with their newest order state, activity, coupon and source-type name: the last message of each."""
    messages = named_messages(order_messages(changes), dictionary(changes))
    return latest_per_key(messages, ["id"], LAST_MESSAGE).select(*WIDE_COLUMNS)


def order_tables(spark: SparkSession, data_dir: str, *others: str) -> DataFrame:
    """The changes that :func:`order_wide` and tables ``others`` need, parsed once."""
    return split_tables(records(spark, data_dir), [*ORDER_TABLES, "base_dic", *others])


WIDE_COLUMNS = ["id", "order_id", "user_id", "province_id", "order_status", "sku_id", "sku_name",
                "sku_num", "source_id", "source_type", "source_type_name", "create_time",
                "activity_id", "activity_rule_id", "coupon_id", "split_original_amount",
                "split_activity_amount", "split_coupon_amount", "split_total_amount", "od_ts",
                "oi_ts", "date_id"]


# ---- jobs ------------------------------------------------------------------------------

def change_quarantine_job(spark, data_dir):
    """Quarantined change records, written to their own output and read back."""
    return publish(quarantined(all_changes(spark, data_dir)), run_dir(spark, "change_quarantine"),
                   {"source_part": F.col("source")})


def cart_add_fact_job(spark, data_dir):
    """Cart-add facts written to the fact table (one folder per day) and read back."""
    return publish(cart_additions(records(spark, data_dir)), run_dir(spark, "dwd_cart_add"),
                   {"dt": F.col("date_id").cast("string")})


def order_wide_detail_job(spark, data_dir):
    """The order wide table, also written as a keyed changelog (last value per detail id wins)."""
    from shopflow.sources.sinks import message_sink
    wide = stage(order_wide(order_tables(spark, data_dir)))
    message_sink(wide, run_dir(spark, "dwd_order_wide"), F.col("id"),
                 F.to_json(F.struct(*WIDE_COLUMNS)), F.struct(F.unix_millis("oi_ts")))
    return wide
