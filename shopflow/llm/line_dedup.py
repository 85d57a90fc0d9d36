"""Line de-duplication against an index of sorted runs.

Documents come in batches of ascending ``doc_id``.  The index holds the hash of every line seen so
far with the document that holds it, as sorted, bucketed runs.  A batch merge-anti-joins the runs,
and what is left of it becomes a new run.  Runs are levelled: whenever a level is full, its runs are
merged into one run of the next level, so a batch reads few runs however many came before.
"""

from __future__ import annotations

import functools
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.corpus import documents
from shopflow.session import run_dir

SPACE = " \t\n\x0b\f\r"
MIN_CHARS = 10
BATCHES = 4
RUNS_PER_LEVEL = 3
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """The line without outer white space, with A-Z in lower case."""
    bare = F.trim(line, F.lit(SPACE))
    return F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


class LineIndex:
    """Levelled runs of (``hash``, ``doc_id``): each hash once, with the first document that held it."""

    def __init__(self, spark: SparkSession, path: str, runs_per_level: int = RUNS_PER_LEVEL):
        self.spark, self.path, self.runs_per_level = spark, path, runs_per_level
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[DataFrame]] = []

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def _write(self, rows: DataFrame) -> DataFrame:
        """Rows as a run: hash-bucketed and sorted, so that merge joins read it in place."""
        name = f"line_run_{uuid.uuid4().hex}"
        (rows.repartition(self.buckets, "hash").write.format("parquet").bucketBy(self.buckets, "hash").sortBy("hash")
         .option("path", f"{self.path}/{name}").saveAsTable(name))
        return self.spark.table(name)

    def add(self, lines: DataFrame) -> None:
        """Add the lines (``hash``, ``doc_id``) that no run holds yet."""
        fresh = lines.groupBy("hash").agg(F.min("doc_id").alias("doc_id"))
        for run in self.runs():
            fresh = fresh.join(run.select("hash").hint("merge"), "hash", "left_anti")
        new, level = self._write(fresh), 0
        while True:
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(new)
            if len(self.levels[level]) < self.runs_per_level:
                return
            new = self._write(functools.reduce(DataFrame.unionByName, self.levels[level]))
            self.levels[level] = []
            level += 1


def dedup_lines(docs: DataFrame, path: str, min_chars: int = MIN_CHARS, batches: int = BATCHES,
                runs_per_level: int = RUNS_PER_LEVEL) -> DataFrame:
    """``docs`` with repeated lines removed from ``text``, and ``n_lines`` and ``n_dropped`` added.

    A line of at least ``min_chars`` characters that several documents hold stays only in the one with
    the smallest ``doc_id``, as often as it has it; other lines stay.  ``path`` takes the index.

    All columns are kept; input columns named ``n_lines`` or ``n_dropped`` are replaced.  A null or
    empty text is one empty line.  Rows that share a ``doc_id`` count as one document; so do rows
    without one, which come after all others.
    """
    spark = docs.sparkSession
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"),
                       F.coalesce("text", F.lit("")).alias("body"))
    rows = rows.withColumn("digest", F.xxhash64("body"))
    edges = docs.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.01) if batches > 1 else []
    batch = F.when(F.col("id").isNull(), batches - 1).otherwise(
        functools.reduce(lambda n, edge: n + (F.col("id") > int(edge)).cast("int"), edges, F.lit(0)))

    lines = rows.select("id", "digest", batch.alias("batch"), F.posexplode(F.split("body", "\n", -1)).alias("pos", "line"))
    key = line_key(F.col("line"))
    lines = lines.withColumn("key", key).select(
        "id", "digest", "batch", "pos", F.when(F.char_length("key") >= min_chars, F.unhex(F.md5("key"))).alias("hash"))
    lines.write.parquet(f"{path}/lines")
    lines = spark.read.schema(lines.schema).parquet(f"{path}/lines")

    index = LineIndex(spark, path, runs_per_level)
    for n in range(batches):
        index.add(lines.filter((F.col("batch") == n) & F.col("hash").isNotNull()).select("hash", F.col("id").alias("doc_id")))
    first = functools.reduce(DataFrame.unionByName, index.runs()).select(
        F.col("hash").alias("known"), F.col("doc_id").alias("holder"))
    # A (document, line) pair occurs once in the index, so a line that many documents share is no hot key.
    marked = lines.join(first, (F.col("hash") == F.col("known")) & F.col("id").eqNullSafe(F.col("holder")), "left")
    marked = marked.withColumn("drop", F.col("hash").isNotNull() & F.col("known").isNull())
    drops = (marked.groupBy("id", "digest").agg(F.sort_array(F.collect_set(F.struct("pos", "drop"))).alias("marks"))
             .filter("exists(marks, m -> m.drop)")
             .select(F.col("id").alias("in_id"), F.col("digest").alias("in_digest"), F.col("marks.drop").alias("drops")))

    found = rows.join(drops, F.col("id").eqNullSafe(F.col("in_id")) & (F.col("digest") == F.col("in_digest")), "left")
    split = F.split("body", "\n", -1)
    text = F.when(F.col("drops").isNull(), F.col("body")).otherwise(
        F.array_join(F.filter(split, lambda _, i: ~F.get("drops", i)), "\n"))
    n_dropped = F.coalesce(F.size(F.filter("drops", lambda d: d)), F.lit(0)).cast("bigint")
    names = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return found.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in names],
                        F.size(split).cast("bigint").alias("n_lines"),
                        F.when(F.col("drops").isNull(), 0).otherwise(n_dropped).cast("bigint").alias("n_dropped"))


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, those dropped as repeats, and a digest of what is left."""
    kept = dedup_lines(documents(spark, data_dir), run_dir(spark, "line_dedup"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
