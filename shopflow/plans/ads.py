"""Ad click lines: the most clicked ads per province."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.operators.ranking import top_n_with_ties
from shopflow.sources.tables import read_table


def top_ads(lines: DataFrame, n: int = 3) -> DataFrame:
    """Lines 'ts province city user ad' (runs of spaces); per province the ``n`` top ads, ties kept.

    Counting is a partial aggregate, so a hot province or ad is combined map-side; the
    rank filter then runs over one row per (province, ad).
    """
    f = F.split(F.trim(F.col("line")), " +", -1)
    parts = lines.select(f.alias("f")).filter(F.size("f") == 5)
    counts = parts.groupBy(F.get(F.col("f"), 1).alias("province"), F.get(F.col("f"), 4).alias("ad")).agg(
        F.count(F.lit(1)).alias("click_count"))
    ranked = top_n_with_ties(counts, ["province"], [F.desc("click_count")], n)
    return ranked.select("province", "ad", "click_count", F.col("rnk").cast("int"))


def top_ads_per_province_job(spark, data_dir):
    return top_ads(read_table(spark, data_dir, "ad_click_lines"))


# Equivalent SQL (DuckDB dialect): states the same result; tests compare the query with it.
TOP_ADS_PER_PROVINCE_SQL = """
WITH s AS (SELECT regexp_split_to_array(trim(line, ' '), ' +') AS f FROM ad_click_lines),
c AS (SELECT f[2] AS province, f[5] AS ad, COUNT(*) AS click_count FROM s WHERE len(f) = 5
      GROUP BY province, ad),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY province ORDER BY click_count DESC) AS INTEGER) AS rnk FROM c)
SELECT province, ad, click_count, rnk FROM r WHERE rnk <= 3
"""
