"""Course sales: wide tables over course, cart and pay, set queries, loads and bucketed joins.

The cart table is skewed (one course holds a large share of carts).  Joins to the
small course table are planned by adaptive execution from measured sizes
(broadcast when small, otherwise sort-merge with skewed partitions split).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators.lookup import bounded_broadcast
from shopflow.operators.stage import stage
from shopflow.operators.ranking import pick_one
from shopflow.session import run_dir
from shopflow.sources.files import json_scan
from shopflow.sources.sinks import partitioned_table_sink
from shopflow.sources.tables import read_table

COURSE_COLUMNS = ["status", "pointlistid", "majorid", "chapterid", "chaptername", "edusubjectid",
                  "edusubjectname", "teacherid", "teachername", "coursemanager", "money"]
WIDE_COLUMNS = ["courseid", "coursename", *COURSE_COLUMNS, "orderid", "discount", "sellmoney",
                "createtime", "paymoney", "pay_createtime", "dt", "dn"]
BUCKETS = 5


def _pay(pay: DataFrame) -> DataFrame:
    return pay.select("orderid", "paymoney", F.col("createtime").alias("pay_createtime"), "dt", "dn")


def cart_wide(course: DataFrame, cart: DataFrame, pay: DataFrame) -> DataFrame:
    """Every cart row with its course on (courseid, dt, dn) and payments on (orderid, dt, dn)."""
    c = bounded_broadcast(course.select("courseid", *COURSE_COLUMNS, "dt", "dn"))
    out = cart.join(c, ["courseid", "dt", "dn"], "left").join(_pay(pay), ["orderid", "dt", "dn"], "left")
    return out.select(*WIDE_COLUMNS)


def course_wide(course: DataFrame, cart: DataFrame, pay: DataFrame) -> DataFrame:
    """Every course with its carts on courseid and their payments on orderid.

    Written as carts inner-joined to the broadcast course table, plus the courses
    no cart names: a course-first left join would put a hot course's carts on the
    non-preserved side, where skewed partitions cannot be split.
    """
    k = cart.select("courseid", "orderid", "discount", "sellmoney", "createtime")
    p = pay.select("orderid", "paymoney", F.col("createtime").alias("pay_createtime"))
    matched = k.join(bounded_broadcast(course), "courseid", "inner")
    named = stage(k.select("courseid").distinct())
    lonely = course.join(bounded_broadcast(named), "courseid", "left_anti")
    for name, kind in (("orderid", "string"), ("discount", "string"), ("sellmoney", "string"),
                       ("createtime", "string")):
        lonely = lonely.withColumn(name, F.lit(None).cast(kind))
    out = matched.unionByName(lonely.select(*matched.columns)).join(p, "orderid", "left")
    return out.select(*WIDE_COLUMNS)


def revenue(course: DataFrame, cart: DataFrame) -> DataFrame:
    joined = cart.select("courseid", "dt", "dn", "sellmoney").join(
        bounded_broadcast(course.select("courseid", "dt", "dn", "coursename")), ["courseid", "dt", "dn"], "inner")
    return joined.groupBy("courseid", "coursename").agg(
        F.sum(F.col("sellmoney").try_cast("decimal(20,2)")).cast("decimal(20,2)").alias("revenue"))


def discounted(course: DataFrame, cart: DataFrame, below: float = 1.0) -> DataFrame:
    """Carts left-joined to courses with the discount test inside the join condition."""
    k = cart.alias("k")
    c = bounded_broadcast(course.select("courseid", "coursename", "chaptername", "dt", "dn")).alias("c")
    cond = ((F.col("k.courseid") == F.col("c.courseid")) & (F.col("k.dt") == F.col("c.dt"))
            & (F.col("k.dn") == F.col("c.dn"))
            & (F.col("k.discount").try_cast("decimal(20,6)") < F.lit(below)))
    out = k.join(c, cond, "left")
    return out.select("k.orderid", "k.courseid", "k.discount", "c.coursename", "c.chaptername",
                      "k.dt", "k.dn")


CART_ROW = ["orderid", "courseid", "sellmoney", "dt", "dn"]


def unpaid(cart: DataFrame, pay: DataFrame) -> DataFrame:
    return cart.join(pay.select("orderid"), "orderid", "left_anti").select(*CART_ROW)


def paid(cart: DataFrame, pay: DataFrame) -> DataFrame:
    return cart.join(pay.select("orderid"), "orderid", "left_semi").select(*CART_ROW)


def unmatched(cart: DataFrame, pay: DataFrame) -> DataFrame:
    """Order ids present on one side only, with the side."""
    a = cart.select("orderid").distinct().withColumn("in_cart", F.lit(True))
    b = pay.select("orderid").distinct().withColumn("in_pay", F.lit(True))
    out = a.join(b, "orderid", "full")
    side = F.when(F.col("in_pay").isNull(), F.lit("cart")).when(F.col("in_cart").isNull(), F.lit("pay"))
    return out.select("orderid", side.alias("side")).filter(F.col("side").isNotNull())


def top_course(cart: DataFrame) -> DataFrame:
    counts = cart.groupBy("courseid").agg(F.count_distinct("orderid").alias("order_count"))
    return pick_one(counts, [F.desc("order_count"), F.asc("courseid")])


def page_of(cart: DataFrame, offset: int = 20, n: int = 10) -> DataFrame:
    """Rows offset+1..offset+n of (createtime desc, orderid asc) with their positions.

    A bounded top-(offset+n) per partition, not a full sort; positions are numbered
    on that small result.
    """
    from pyspark.sql import Window
    order = [F.desc("createtime"), F.asc("orderid")]
    head = cart.select("orderid", "courseid", "createtime", "sellmoney").orderBy(*order).limit(offset + n)
    ranked = head.withColumn("pos", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return ranked.filter(F.col("pos") > offset).select("pos", "orderid", "courseid", "createtime",
                                                      "sellmoney")


def load_json_tables(spark: SparkSession, paths: dict[str, str], base: str,
                     bucketed: tuple[str, ...] = ("course_cart", "course_pay")) -> DataFrame:
    """Load JSON-lines files into catalog tables partitioned by (dt, dn); report row counts.

    ``paths`` maps a table name to its JSON folder.  Tables in ``bucketed`` are also
    bucketed into 5 buckets by orderid, sorted by orderid, so joins on orderid read
    co-located files.  Returns table_name, dt, dn, row_count read back from the tables.
    """
    counts = None
    for name, path in paths.items():
        df = json_scan(spark, path)
        if "courseid" in df.columns:
            df = df.withColumn("courseid", F.col("courseid").cast("bigint"))
        key = "orderid" if name in bucketed else None
        partitioned_table_sink(df, name, f"{base}/{name}", ["dt", "dn"],
                               bucket_by=key, buckets=BUCKETS if key else 0)
        c = spark.table(name).groupBy("dt", "dn").agg(F.count(F.lit(1)).alias("row_count")) \
                 .select(F.lit(name).alias("table_name"), F.col("dt").cast("string"),
                         F.col("dn").cast("string"), "row_count")
        counts = c if counts is None else counts.unionByName(c)
    return counts


def bucketed_join(spark: SparkSession, cart_table: str, pay_table: str, course: DataFrame) -> DataFrame:
    """Cart and pay catalog tables bucketed by orderid, joined without shuffling either side.

    Both sides are hash-bucketed on orderid, which is one of the join keys, so the
    planner may keep the bucketing as the join's partitioning.
    """
    spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")
    cart = spark.table(cart_table)
    pay = spark.table(pay_table).select("orderid", "paymoney", "dt", "dn")
    c = bounded_broadcast(course.select("courseid", "chaptername", "money", "dt", "dn"))
    out = cart.join(pay, ["orderid", "dt", "dn"], "left").join(c, ["courseid", "dt", "dn"], "left")
    return out.select(F.col("courseid").cast("bigint"), "coursename", "orderid", "sellmoney",
                      "paymoney", "chaptername", "money", "dt", "dn")


# ---- jobs ------------------------------------------------------------------------------

def _tables(spark, data_dir):
    return (read_table(spark, data_dir, "sale_course"), read_table(spark, data_dir, "course_cart"),
            read_table(spark, data_dir, "course_pay"))


def cart_sales_detail_job(spark, data_dir):
    return cart_wide(*_tables(spark, data_dir))


def course_sales_detail_job(spark, data_dir):
    return course_wide(*_tables(spark, data_dir))


def course_revenue_job(spark, data_dir):
    course, cart, _ = _tables(spark, data_dir)
    return revenue(course, cart)


def discounted_cart_courses_job(spark, data_dir):
    course, cart, _ = _tables(spark, data_dir)
    return discounted(course, cart)


def unpaid_cart_orders_job(spark, data_dir):
    _, cart, pay = _tables(spark, data_dir)
    return unpaid(cart, pay)


def paid_cart_orders_job(spark, data_dir):
    _, cart, pay = _tables(spark, data_dir)
    return paid(cart, pay)


def unmatched_orders_job(spark, data_dir):
    _, cart, pay = _tables(spark, data_dir)
    return unmatched(cart, pay)


def top_course_by_buyers_job(spark, data_dir):
    return top_course(read_table(spark, data_dir, "course_cart"))


def course_page_job(spark, data_dir):
    return page_of(read_table(spark, data_dir, "course_cart"))


def write_bucketed(spark: SparkSession, cart: DataFrame, pay: DataFrame, base: str,
                   names: tuple[str, str] = ("course_cart_bucketed", "course_pay_bucketed")) -> tuple[str, str]:
    """Write cart and pay as catalog tables partitioned by (dt, dn), bucketed by orderid."""
    for name, df in zip(names, (cart, pay)):
        partitioned_table_sink(df, name, f"{base}/{name}", ["dt", "dn"], bucket_by="orderid",
                               buckets=BUCKETS)
    return names


def bucketed_cart_pay_course_job(spark, data_dir):
    course, cart, pay = _tables(spark, data_dir)
    cart_t, pay_t = write_bucketed(spark, cart, pay, run_dir(spark, "bucketed_tables"))
    return bucketed_join(spark, cart_t, pay_t, course)


# ---- equivalent SQL (DuckDB dialect, tables as views under their names) -----------------

CART_SALES_DETAIL_SQL = """
SELECT k.courseid, k.coursename, c.status, c.pointlistid, c.majorid, c.chapterid, c.chaptername,
       c.edusubjectid, c.edusubjectname, c.teacherid, c.teachername, c.coursemanager, c.money,
       k.orderid, k.discount, k.sellmoney, k.createtime, p.paymoney, p.createtime AS pay_createtime,
       k.dt, k.dn
FROM course_cart k
LEFT JOIN sale_course c ON k.courseid = c.courseid AND k.dt = c.dt AND k.dn = c.dn
LEFT JOIN course_pay p ON k.orderid = p.orderid AND k.dt = p.dt AND k.dn = p.dn
"""

BUCKETED_CART_PAY_COURSE_SQL = f"""
SELECT courseid, coursename, orderid, sellmoney, paymoney, chaptername, money, dt, dn
FROM ({CART_SALES_DETAIL_SQL})
"""

COURSE_SALES_DETAIL_SQL = """
SELECT c.courseid, c.coursename, c.status, c.pointlistid, c.majorid, c.chapterid, c.chaptername,
       c.edusubjectid, c.edusubjectname, c.teacherid, c.teachername, c.coursemanager, c.money,
       k.orderid, k.discount, k.sellmoney, k.createtime, p.paymoney, p.createtime AS pay_createtime,
       c.dt, c.dn
FROM sale_course c
LEFT JOIN course_cart k ON c.courseid = k.courseid
LEFT JOIN course_pay p ON k.orderid = p.orderid
"""

COURSE_REVENUE_SQL = """
SELECT c.courseid, c.coursename,
       CAST(SUM(TRY_CAST(k.sellmoney AS DECIMAL(20,2))) AS DECIMAL(20,2)) AS revenue
FROM course_cart k JOIN sale_course c ON k.courseid = c.courseid AND k.dt = c.dt AND k.dn = c.dn
GROUP BY c.courseid, c.coursename
"""

DISCOUNTED_CART_COURSES_SQL = """
SELECT k.orderid, k.courseid, k.discount, c.coursename, c.chaptername, k.dt, k.dn
FROM course_cart k
LEFT JOIN sale_course c ON k.courseid = c.courseid AND k.dt = c.dt AND k.dn = c.dn
  AND TRY_CAST(k.discount AS DECIMAL(20,6)) < 1.0
"""

UNPAID_CART_ORDERS_SQL = """
SELECT orderid, courseid, sellmoney, dt, dn FROM course_cart k
WHERE NOT EXISTS (SELECT 1 FROM course_pay p WHERE p.orderid = k.orderid)
"""

PAID_CART_ORDERS_SQL = """
SELECT orderid, courseid, sellmoney, dt, dn FROM course_cart
WHERE orderid IN (SELECT orderid FROM course_pay)
"""

UNMATCHED_ORDERS_SQL = """
SELECT orderid, 'cart' AS side FROM (SELECT DISTINCT orderid FROM course_cart) a
WHERE NOT EXISTS (SELECT 1 FROM course_pay p WHERE p.orderid = a.orderid)
UNION ALL
SELECT orderid, 'pay' AS side FROM (SELECT DISTINCT orderid FROM course_pay) b
WHERE NOT EXISTS (SELECT 1 FROM course_cart k WHERE k.orderid = b.orderid)
"""

TOP_COURSE_BY_BUYERS_SQL = """
SELECT courseid, COUNT(DISTINCT orderid) AS order_count FROM course_cart
GROUP BY courseid ORDER BY order_count DESC, courseid LIMIT 1
"""

COURSE_PAGE_SQL = """
SELECT pos, orderid, courseid, createtime, sellmoney FROM (
  SELECT row_number() OVER (ORDER BY createtime DESC NULLS LAST, orderid) AS pos,
         orderid, courseid, createtime, sellmoney
  FROM course_cart) t
WHERE pos BETWEEN 21 AND 30
"""
