"""Phone traffic log: parsing, per-phone totals, total orders and prefix-routed exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators.ranking import positions
from shopflow.session import run_dir
from shopflow.sources.sinks import read_back, routed_sink
from shopflow.sources.tables import read_table

# Phone-number prefixes that get their own output, in bucket order; others go last.
PREFIXES = ["136", "137", "138", "139"]
# Route rules for raw traffic lines: (substring, route); the first match wins.
LINE_ROUTES = [("shop.example", "shop")]
TOTAL_COLUMNS = ["phone", "up_total", "down_total", "sum_total"]


def _whole(text: Column) -> Column:
    return F.when(text.rlike(r"^\s*[+-]?\d+\s*$"), F.trim(text).try_cast("bigint"))


def parse_flows(lines: DataFrame) -> DataFrame:
    """Ragged tab-separated lines: id, phone (2nd), up (3rd from last), down (2nd from last), status."""
    f = F.split(F.col("line"), "\t", -1)
    parts = lines.select(f.alias("f")).filter(F.size("f") >= 6)
    rows = parts.select(
        _whole(F.get(F.col("f"), 0)).alias("id"), F.get(F.col("f"), 1).alias("phone"),
        _whole(F.try_element_at("f", F.lit(-3))).alias("up"), _whole(F.try_element_at("f", F.lit(-2))).alias("down"),
        F.try_element_at("f", F.lit(-1)).alias("status"))
    return rows.filter(F.col("up").isNotNull() & F.col("down").isNotNull())


def totals(flows: DataFrame) -> DataFrame:
    out = flows.groupBy("phone").agg(F.sum("up").alias("up_total"), F.sum("down").alias("down_total"))
    return out.withColumn("sum_total", F.col("up_total") + F.col("down_total"))


def prefix_bucket(phone: Column) -> Column:
    expr = None
    for i, prefix in enumerate(PREFIXES):
        cond = phone.startswith(prefix)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(len(PREFIXES)))


def total_order(sum_desc: bool = True, up_desc: bool = False) -> list[Column]:
    """Order of the totals: sum_total, then up_total, then phone (directions are parameters)."""
    return [F.desc("sum_total") if sum_desc else F.asc("sum_total"),
            F.desc("up_total") if up_desc else F.asc("up_total"), F.asc("phone")]


def sorted_totals(spark: SparkSession, tot: DataFrame, out_path: str,
                  sum_desc: bool = True, up_desc: bool = False) -> DataFrame:
    """Totals with 1-based global positions, written as files whose concatenation is ordered."""
    ranked = positions(tot, total_order(sum_desc, up_desc))
    ranked.select("pos", *TOTAL_COLUMNS).write.parquet(out_path)
    return spark.read.parquet(out_path).select("pos", *TOTAL_COLUMNS)


def bucketed_totals(spark: SparkSession, tot: DataFrame, out_path: str) -> DataFrame:
    """Totals written into one folder per phone-prefix bucket, read back with the bucket."""
    rows = tot.withColumn("bucket", prefix_bucket(F.col("phone")))
    rows.write.partitionBy("bucket").parquet(out_path)
    back = read_back(rows, out_path)
    return back.select(F.col("bucket").cast("int"), *TOTAL_COLUMNS)


def sorted_within_buckets(spark: SparkSession, bucketed: DataFrame, out_path: str) -> DataFrame:
    """Per bucket, totals in order with positions; each bucket folder's files are in that order."""
    ranked = positions(bucketed, total_order(), group="bucket")
    rows = ranked.select("bucket", "pos", *TOTAL_COLUMNS)
    rows.write.partitionBy("bucket").parquet(out_path)
    back = read_back(rows, out_path)
    return back.select(F.col("bucket").cast("int"), "pos", *TOTAL_COLUMNS)


def routed_lines(spark: SparkSession, lines: DataFrame, out_path: str) -> DataFrame:
    routed_sink(lines, "line", LINE_ROUTES, "other", out_path)
    back = spark.read.option("lineSep", "\n").text(out_path)
    return back.select("route", F.col("value").alias("line"))


# ---- jobs ------------------------------------------------------------------------------

def _flows(spark, data_dir):
    return parse_flows(read_table(spark, data_dir, "flow_lines"))


def parse_flow_log_job(spark, data_dir):
    return _flows(spark, data_dir)


def flow_totals_job(spark, data_dir):
    return totals(_flows(spark, data_dir))


def flow_sorted_job(spark, data_dir):
    return sorted_totals(spark, totals(_flows(spark, data_dir)), run_dir(spark, "flow_sorted"))


def flow_by_prefix_job(spark, data_dir):
    return bucketed_totals(spark, totals(_flows(spark, data_dir)), run_dir(spark, "flow_by_prefix"))


def flow_sorted_within_prefix_job(spark, data_dir):
    bucketed = bucketed_totals(spark, totals(_flows(spark, data_dir)), run_dir(spark, "flow_by_prefix"))
    return sorted_within_buckets(spark, bucketed, run_dir(spark, "flow_sorted_within_prefix"))


def routed_line_export_job(spark, data_dir):
    lines = read_table(spark, data_dir, "flow_lines").select("line")
    return routed_lines(spark, lines, run_dir(spark, "routed_lines"))


# ---- equivalent SQL (DuckDB dialect) ----------------------------------------------------

PARSE_FLOW_LOG_SQL = r"""
WITH s AS (SELECT string_split(line, chr(9)) AS f FROM flow_lines),
t AS (
  SELECT CASE WHEN regexp_matches(f[1], '^\s*[+-]?\d+\s*$') THEN TRY_CAST(trim(f[1]) AS BIGINT) END AS id,
         f[2] AS phone,
         CASE WHEN regexp_matches(f[len(f) - 2], '^\s*[+-]?\d+\s*$') THEN TRY_CAST(trim(f[len(f) - 2]) AS BIGINT) END AS up,
         CASE WHEN regexp_matches(f[len(f) - 1], '^\s*[+-]?\d+\s*$') THEN TRY_CAST(trim(f[len(f) - 1]) AS BIGINT) END AS down,
         f[len(f)] AS status
  FROM s WHERE len(f) >= 6)
SELECT * FROM t WHERE up IS NOT NULL AND down IS NOT NULL
"""

FLOW_TOTALS_SQL = f"""
SELECT phone, CAST(SUM(up) AS BIGINT) AS up_total, CAST(SUM(down) AS BIGINT) AS down_total,
       CAST(SUM(up) + SUM(down) AS BIGINT) AS sum_total
FROM ({PARSE_FLOW_LOG_SQL}) GROUP BY phone
"""

FLOW_SORTED_SQL = f"""
SELECT row_number() OVER (ORDER BY sum_total DESC, up_total, phone) AS pos, phone, up_total,
       down_total, sum_total
FROM ({FLOW_TOTALS_SQL})
"""

FLOW_BY_PHONE_PREFIX_SQL = f"""
SELECT CASE WHEN starts_with(phone, '136') THEN 0 WHEN starts_with(phone, '137') THEN 1
            WHEN starts_with(phone, '138') THEN 2 WHEN starts_with(phone, '139') THEN 3 ELSE 4 END AS bucket,
       phone, up_total, down_total, sum_total
FROM ({FLOW_TOTALS_SQL})
"""

FLOW_SORTED_WITHIN_PREFIX_SQL = f"""
SELECT bucket, row_number() OVER (PARTITION BY bucket ORDER BY sum_total DESC, up_total, phone) AS pos,
       phone, up_total, down_total, sum_total
FROM ({FLOW_BY_PHONE_PREFIX_SQL})
"""

ROUTED_LINE_EXPORT_SQL = """
SELECT CASE WHEN contains(line, 'shop.example') THEN 'shop' ELSE 'other' END AS route, line
FROM flow_lines
"""
