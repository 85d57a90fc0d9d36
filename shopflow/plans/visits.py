"""User action lines: parsing, the category funnel, rankings and area/product clicks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.operators.lookup import bounded_broadcast
from shopflow.operators.ranking import top_n_with_ties
from shopflow.session import use_utc
from shopflow.sources.tables import read_table

FIELDS = ["date", "user_id", "session_id", "page_id", "action_time", "search_keyword",
          "click_category_id", "click_product_id", "order_category_ids", "order_product_ids",
          "pay_category_ids", "pay_product_ids", "city_id"]
OTHERS = "其他"  # label of the remaining cities in a share summary ("others")


def _id_list(text: Column) -> Column:
    """Comma list of whole numbers; 'null' is no list, and a list with a bad item is NULL."""
    items = F.split(text, ",", -1)
    ok = F.forall(items, lambda x: x.rlike(r"^\s*[+-]?\d+\s*$"))
    return F.when((text != "null") & ok, F.transform(items, lambda x: F.trim(x).try_cast("bigint")))


def parse_actions(lines: DataFrame) -> DataFrame:
    """Typed 13-column actions from '_'-separated lines; other field counts are dropped."""
    parts = lines.select(F.split("line", "_", -1).alias("f")).filter(F.size("f") == 13)
    f = [F.get(F.col("f"), i) for i in range(13)]
    click = [F.when(f[i] != "-1", f[i].try_cast("bigint")) for i in (6, 7)]
    return parts.select(
        F.try_to_date(f[0], "yyyy-MM-dd").alias("date"),
        f[1].try_cast("bigint").alias("user_id"), f[2].alias("session_id"),
        f[3].try_cast("bigint").alias("page_id"),
        F.try_to_timestamp(f[4], F.lit("yyyy-MM-dd HH:mm:ss")).alias("action_time"),
        F.when(f[5] != "null", f[5]).alias("search_keyword"),
        click[0].alias("click_category_id"), click[1].alias("click_product_id"),
        _id_list(f[8]).alias("order_category_ids"), _id_list(f[9]).alias("order_product_ids"),
        _id_list(f[10]).alias("pay_category_ids"), _id_list(f[11]).alias("pay_product_ids"),
        f[12].try_cast("bigint").alias("city_id"))


def funnel(actions: DataFrame) -> DataFrame:
    """Click, order and pay counts per category in one pass (one explode, conditional sums)."""
    def tag(ids, kind):
        return F.transform(F.coalesce(ids, F.array().cast("array<bigint>")),
                           lambda c: F.struct(c.alias("c"), F.lit(kind).alias("k")))

    click = F.when(F.col("click_category_id").isNotNull(),
                   F.array(F.struct(F.col("click_category_id").alias("c"), F.lit(0).alias("k")))) \
             .otherwise(F.array().cast("array<struct<c:bigint,k:int>>"))
    events = F.concat(click, tag(F.col("order_category_ids"), 1), tag(F.col("pay_category_ids"), 2))
    rows = actions.select(F.explode(events).alias("e")).filter(F.col("e.c").isNotNull())
    return rows.groupBy(F.col("e.c").alias("category_id")).agg(
        F.count_if(F.col("e.k") == 0).alias("click_count"),
        F.count_if(F.col("e.k") == 1).alias("order_count"),
        F.count_if(F.col("e.k") == 2).alias("pay_count"))


def top_by_score(counts: DataFrame, n: int = 10) -> DataFrame:
    """Categories by 0.2*click + 0.3*order + 0.5*pay (exact), then id; the first ``n``."""
    tenths = F.col("click_count") * 2 + F.col("order_count") * 3 + F.col("pay_count") * 5
    scored = counts.withColumn("score", (tenths.cast("decimal(21,0)") / 10).cast("decimal(22,1)"))
    top = scored.orderBy(F.desc("score"), "category_id").limit(n)
    w = Window.orderBy(F.desc("score"), "category_id")
    return top.select(F.row_number().over(w).cast("int").alias("rnk"), "category_id", "click_count",
                      "order_count", "pay_count", "score")


def clicks_with_area(actions: DataFrame, cities: DataFrame, products: DataFrame) -> DataFrame:
    clicks = actions.filter(F.col("click_product_id").isNotNull())
    return (clicks.join(bounded_broadcast(cities), "city_id", "inner")
                  .join(bounded_broadcast(products.withColumnRenamed("product_id", "click_product_id")),
                        "click_product_id", "inner"))


def area_product_counts(actions, cities, products) -> DataFrame:
    return clicks_with_area(actions, cities, products).groupBy("area", "product_name").agg(
        F.count(F.lit(1)).alias("click_count"))


def share_summary(counts: DataFrame, keys: list[str], name_col: str, count_col: str,
                  top: int = 2) -> DataFrame:
    """Per group: 'name12.34%,...' for the ``top`` names (ties kept), then others if any remain.

    Shares are count*100/total rounded half up to hundredths, computed in exact decimals.
    """
    total = F.sum(count_col).over(Window.partitionBy(*keys))
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(F.desc(count_col)))
    ranked = counts.withColumn("_total", total).withColumn("_rank", rank)

    def share(c):
        return F.round(c.cast("decimal(30,4)") * 100 / F.col("_total"), 2).cast("decimal(12,2)")

    shown = F.col("_rank") <= top
    item = F.struct(F.col(count_col).alias("n"), F.col(name_col).alias("name"),
                    F.concat(F.col(name_col), share(F.col(count_col)).cast("string"), F.lit("%")).alias("t"))
    grouped = ranked.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.when(shown, item)),
                     asc=True).alias("_items"),
        F.sum(F.when(~shown, F.col(count_col))).alias("_rest"), F.first("_total").alias("_total"))
    ordered = F.array_sort("_items", lambda a, b: F.when(a["n"] > b["n"], -1).when(a["n"] < b["n"], 1)
                           .when(a["name"] < b["name"], -1).when(a["name"] > b["name"], 1).otherwise(0))
    texts = F.transform(ordered, lambda x: x["t"])
    rest = F.when(F.col("_rest").isNotNull(),
                  F.array(F.concat(F.lit(OTHERS), share(F.col("_rest")).cast("string"), F.lit("%"))))
    joined = F.array_join(F.concat(texts, F.coalesce(rest, F.array().cast("array<string>"))), ",")
    return grouped.select(*keys, joined.alias("remark"))


def top_products_by_area(actions, cities, products, n: int = 3) -> DataFrame:
    clicks = clicks_with_area(actions, cities, products)
    per_city = clicks.groupBy("area", "product_name", "city_name").agg(F.count(F.lit(1)).alias("n"))
    remarks = share_summary(per_city, ["area", "product_name"], "city_name", "n")
    counts = per_city.groupBy("area", "product_name").agg(F.sum("n").alias("click_count"))
    ranked = top_n_with_ties(counts, ["area"], [F.desc("click_count")], n)
    out = ranked.join(remarks, ["area", "product_name"], "inner")
    return out.select("area", "product_name", F.col("click_count").cast("bigint"),
                      F.col("rnk").cast("int"), F.col("remark").alias("city_remark"))


def click_lookup(actions: DataFrame, cities: DataFrame) -> DataFrame:
    clicks = actions.filter(F.col("click_product_id").isNotNull())
    out = clicks.join(bounded_broadcast(cities), "city_id", "left")
    return out.select("user_id", "session_id", "action_time", "click_category_id", "click_product_id",
                      "city_id", "city_name", "area")


def ordered_products(actions: DataFrame, products: DataFrame) -> DataFrame:
    rows = actions.filter(F.col("order_product_ids").isNotNull()).select(
        "session_id", "action_time", F.posexplode("order_product_ids").alias("position", "product_id"))
    out = rows.join(bounded_broadcast(products.select("product_id", "product_name")), "product_id", "left")
    return out.select("session_id", "action_time", F.col("position").cast("int"), "product_id",
                      "product_name")


# ---- jobs ------------------------------------------------------------------------------

def _actions(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return parse_actions(read_table(spark, data_dir, "visit_action_lines"))


def _dims(spark, data_dir):
    cities = read_table(spark, data_dir, "city_info").select("city_id", "city_name", "area")
    products = read_table(spark, data_dir, "product_info").select("product_id", "product_name")
    return cities, products


def parse_visit_actions_job(spark, data_dir):
    return _actions(spark, data_dir)


def category_funnel_job(spark, data_dir):
    return funnel(_actions(spark, data_dir))


def top_categories_job(spark, data_dir):
    return top_by_score(funnel(_actions(spark, data_dir)))


def area_product_clicks_job(spark, data_dir):
    return area_product_counts(_actions(spark, data_dir), *_dims(spark, data_dir))


def top_products_per_area_job(spark, data_dir):
    return top_products_by_area(_actions(spark, data_dir), *_dims(spark, data_dir))


def click_area_lookup_job(spark, data_dir):
    return click_lookup(_actions(spark, data_dir), _dims(spark, data_dir)[0])


def order_product_names_job(spark, data_dir):
    return ordered_products(_actions(spark, data_dir), _dims(spark, data_dir)[1])


# ---- equivalent SQL (DuckDB dialect) ----------------------------------------------------

_ID_LIST = r"""CASE WHEN {f} <> 'null'
      AND list_bool_and(list_transform(string_split({f}, ','), lambda x: regexp_matches(x, '^\s*[+-]?\d+\s*$')))
    THEN list_transform(string_split({f}, ','), lambda x: TRY_CAST(trim(x) AS BIGINT)) END"""

PARSE_VISIT_ACTIONS_SQL = f"""
WITH s AS (SELECT string_split(line, '_') AS f FROM visit_action_lines)
SELECT TRY_CAST(f[1] AS DATE) AS date, TRY_CAST(f[2] AS BIGINT) AS user_id, f[3] AS session_id,
       TRY_CAST(f[4] AS BIGINT) AS page_id,
       TRY_STRPTIME(f[5], '%Y-%m-%d %H:%M:%S') AS action_time,
       NULLIF(f[6], 'null') AS search_keyword,
       CASE WHEN f[7] <> '-1' THEN TRY_CAST(f[7] AS BIGINT) END AS click_category_id,
       CASE WHEN f[8] <> '-1' THEN TRY_CAST(f[8] AS BIGINT) END AS click_product_id,
       {_ID_LIST.format(f="f[9]")} AS order_category_ids,
       {_ID_LIST.format(f="f[10]")} AS order_product_ids,
       {_ID_LIST.format(f="f[11]")} AS pay_category_ids,
       {_ID_LIST.format(f="f[12]")} AS pay_product_ids,
       TRY_CAST(f[13] AS BIGINT) AS city_id
FROM s WHERE len(f) = 13
"""

CATEGORY_FUNNEL_SQL = f"""
WITH p AS ({PARSE_VISIT_ACTIONS_SQL}),
e AS (SELECT click_category_id AS c, 0 AS k FROM p
      UNION ALL SELECT unnest(order_category_ids) AS c, 1 AS k FROM p
      UNION ALL SELECT unnest(pay_category_ids) AS c, 2 AS k FROM p)
SELECT c AS category_id, COUNT(*) FILTER (WHERE k = 0) AS click_count,
       COUNT(*) FILTER (WHERE k = 1) AS order_count, COUNT(*) FILTER (WHERE k = 2) AS pay_count
FROM e WHERE c IS NOT NULL GROUP BY c
"""

TOP_CATEGORIES_SQL = f"""
WITH f AS ({CATEGORY_FUNNEL_SQL}),
s AS (SELECT *, CAST(CAST(click_count * 2 + order_count * 3 + pay_count * 5 AS DECIMAL(21,0)) / 10
                     AS DECIMAL(22,1)) AS score FROM f)
SELECT CAST(row_number() OVER (ORDER BY score DESC, category_id) AS INTEGER) AS rnk, category_id,
       click_count, order_count, pay_count, score
FROM s ORDER BY score DESC, category_id LIMIT 10
"""

_CLICKS = f"""
SELECT ci.area, ci.city_name, pi.product_name, p.*
FROM ({PARSE_VISIT_ACTIONS_SQL}) p
JOIN city_info ci ON p.city_id = ci.city_id
JOIN product_info pi ON p.click_product_id = pi.product_id
WHERE p.click_product_id IS NOT NULL
"""

AREA_PRODUCT_CLICKS_SQL = f"""
SELECT area, product_name, COUNT(*) AS click_count FROM ({_CLICKS}) GROUP BY area, product_name
"""

_HUNDREDTHS = "CAST(({n} * 20000 + {t}) // (2 * {t}) AS BIGINT)"
_PCT = ("CAST({h} // 100 AS VARCHAR) || '.' || lpad(CAST({h} % 100 AS VARCHAR), 2, '0') || '%'")

TOP_PRODUCTS_PER_AREA_SQL = f"""
WITH c AS ({_CLICKS}),
pc AS (SELECT area, product_name, city_name, COUNT(*) AS n FROM c GROUP BY area, product_name, city_name),
tot AS (SELECT area, product_name, SUM(n) AS total FROM pc GROUP BY area, product_name),
rk AS (SELECT pc.*, tot.total,
              rank() OVER (PARTITION BY pc.area, pc.product_name ORDER BY n DESC) AS r
       FROM pc JOIN tot USING (area, product_name)),
txt AS (SELECT area, product_name,
               string_agg(city_name || {_PCT.format(h=_HUNDREDTHS.format(n="n", t="total"))}, ','
                          ORDER BY n DESC, city_name) FILTER (WHERE r <= 2) AS shown,
               SUM(n) FILTER (WHERE r > 2) AS rest, MAX(total) AS total
        FROM rk GROUP BY area, product_name),
ranked AS (SELECT area, product_name, CAST(total AS BIGINT) AS click_count,
                  CAST(rank() OVER (PARTITION BY area ORDER BY total DESC) AS INTEGER) AS rnk FROM tot)
SELECT r.area, r.product_name, r.click_count, r.rnk,
       CASE WHEN t.rest IS NULL THEN t.shown
            ELSE t.shown || ',{OTHERS}' || {_PCT.format(h=_HUNDREDTHS.format(n="t.rest", t="t.total"))} END
         AS city_remark
FROM ranked r JOIN txt t USING (area, product_name) WHERE r.rnk <= 3
"""

CLICK_AREA_LOOKUP_SQL = f"""
SELECT p.user_id, p.session_id, p.action_time, p.click_category_id, p.click_product_id, p.city_id,
       ci.city_name, ci.area
FROM ({PARSE_VISIT_ACTIONS_SQL}) p LEFT JOIN city_info ci ON p.city_id = ci.city_id
WHERE p.click_product_id IS NOT NULL
"""

ORDER_PRODUCT_NAMES_SQL = f"""
WITH e AS (SELECT session_id, action_time,
                  CAST(generate_subscripts(order_product_ids, 1) - 1 AS INTEGER) AS position,
                  unnest(order_product_ids) AS product_id
           FROM ({PARSE_VISIT_ACTIONS_SQL}) WHERE order_product_ids IS NOT NULL)
SELECT e.session_id, e.action_time, e.position, e.product_id, pi.product_name
FROM e LEFT JOIN product_info pi ON e.product_id = pi.product_id
"""
