"""Word count over document text and its compressed text export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.text import space_words
from shopflow.session import run_dir
from shopflow.sources.sinks import text_sink
from shopflow.sources.tables import read_table, spread


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Occurrences of each space-separated word, case-sensitive, over every line of every text.

    Whole texts are split into lines and words JVM-side; the count is a partial
    aggregate, so very frequent words (or the empty word) combine map-side.
    """
    lines = docs.select(F.explode(F.split(F.col(text_col), "\n", -1)).alias("line"))
    words = lines.select(F.explode(space_words(F.col("line"))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("word_count"))


def export_counts(spark: SparkSession, counts: DataFrame, out_path: str) -> DataFrame:
    """Write 'word<TAB>count' lines gzip-compressed; read them back split on newlines only."""
    text_sink(counts, out_path, ["word", "word_count"], sep="\t", codec="gzip")
    return spark.read.option("lineSep", "\n").text(out_path).select(F.col("value").alias("line"))


def _documents(spark, data_dir):
    return spread(read_table(spark, data_dir, "documents").select("text"))


def word_count_job(spark, data_dir):
    return word_counts(_documents(spark, data_dir))


def word_count_export_job(spark, data_dir):
    counts = word_counts(_documents(spark, data_dir))
    return export_counts(spark, counts, run_dir(spark, "word_count_export"))


# Equivalent SQL (DuckDB dialect): states the same result; tests compare the query with it.
WORD_COUNT_SQL = """
WITH l AS (SELECT unnest(string_split(text, chr(10))) AS line FROM documents WHERE text IS NOT NULL),
w AS (SELECT unnest(string_split(regexp_replace(line, ' +$', ''), ' ')) AS word FROM l)
SELECT word, COUNT(*) AS word_count FROM w GROUP BY word
"""

WORD_COUNT_TEXT_EXPORT_SQL = f"""
SELECT word || chr(9) || CAST(word_count AS VARCHAR) AS line FROM ({WORD_COUNT_SQL})
"""
