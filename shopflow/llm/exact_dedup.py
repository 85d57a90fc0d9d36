"""Exact de-duplication as a stream with state that never expires.

For each digest of a normalised text, the stream's disk-backed state (RocksDB) retains the
document that stays, its length, where its content lies (file and row) and the number of copies.
New files only update the digests they hold.  A digest found again is a hit, not yet a copy: the
full bytes of both texts are compared, and texts that only share a digest are told apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators.stage import stage
from shopflow.session import run_dir

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
BYTES_PER_BATCH = 1 << 40


def normalised(text: Column) -> Column:
    """The text without white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \x09-\x0D]+", "")


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _rank(source: Column) -> Column:
    """Orders equal texts: most characters first, then the smallest id (nulls last), then the place."""
    return F.struct((-F.char_length(F.coalesce("text", F.lit("")))).alias("shorter"), F.col("doc_id").isNull().alias("no_id"),
                    F.col("doc_id"), source.alias("place"))


def _place() -> Column:
    return F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))


def update_state(spark: SparkSession, source: str, path: str, digest=sha256, bytes_per_batch: int = BYTES_PER_BATCH) -> None:
    """Bring the state up to date with the files in ``source``; files read before are not read again.

    Each micro-batch adds the digests it changed to ``path/state/batch=N``.  A batch that is repeated
    after a failure adds the same rows again, which changes no digest's newest row.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    # Else every partition's store reserves megabytes of disk before it holds a row.
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    schema = spark.read.parquet(source).select("doc_id", "text").schema
    # As a pattern, the path may name one file as well as a folder of files.
    pattern = f"{source[:-1]}[{source[-1]}]"
    rows = session.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_batch).parquet(pattern)
    keyed = rows.select(digest(normalised(F.col("text"))).alias("digest"), _rank(_place()).alias("rank"))
    # Copies are combined before the shuffle, so a text with very many copies is no hot key.
    state = keyed.groupBy("digest").agg(F.min("rank").alias("best"), F.count(F.lit(1)).alias("copies"))

    def save(changed: DataFrame, batch: int) -> None:
        changed.write.mode("append").parquet(f"{path}/state/batch={batch}")

    (state.writeStream.outputMode("update").foreachBatch(save).option("checkpointLocation", f"{path}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())


def current_state(spark: SparkSession, path: str) -> DataFrame:
    """The newest row of each digest: ``digest``, ``best`` and ``copies``."""
    rows = spark.read.parquet(f"{path}/state")
    return rows.groupBy("digest").agg(F.max_by(F.struct("best", "copies"), "batch").alias("s")).select("digest", "s.*")


def dedup(spark: SparkSession, source: str, path: str, digest=sha256, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
    """One row for each row of ``source``: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text``.

    Texts are equal if they are identical without white space.  The longest original stays, then
    the smallest ``doc_id``.  ``source`` is a Parquet table with ``doc_id`` and ``text``; other columns
    are ignored.  Null texts are empty texts and equal each other; of repeated rows the first stored
    one stays; a row without ``doc_id`` stays only if no equal text of its length has one.  ``text`` is
    the normalised text.  ``path`` takes the state; running again with it reads new files only.
    """
    update_state(spark, source, path, digest, bytes_per_batch)
    # Stored, so that both sides of the join are plain shuffles and a digest with many copies is split.
    state = stage(current_state(spark, path))
    rows = spark.read.parquet(source).select("doc_id", "text", _place().alias("place")).select(
        "doc_id", normalised(F.col("text")).alias("text"), _rank(F.col("place")).alias("rank"))
    found = rows.withColumn("digest", digest(F.col("text"))).join(state.hint("merge"), "digest")
    found.write.parquet(found_path := run_dir(spark, "exact_dedup"))
    found = spark.read.parquet(found_path)

    hits = found.filter("copies > 1")
    stays = hits.filter("rank = best").select("digest", F.col("text").alias("content"))
    differ = hits.join(stays, "digest").filter("text <> content").select("digest").distinct()
    names = ["doc_id", F.col("best.doc_id").alias("keep_id"), F.col("copies").alias("group_size"),
             (F.col("rank") == F.col("best")).alias("kept"), "text"]
    if differ.isEmpty():
        return found.select(*names)
    # Different texts share a digest: these are grouped by the texts themselves.
    exact = hits.join(differ, "digest", "left_semi").groupBy("text").agg(
        F.min("rank").alias("best"), F.count(F.lit(1)).alias("copies"))
    apart = found.join(differ, "digest", "left_semi").drop("best", "copies").join(exact, "text")
    return found.join(differ, "digest", "left_anti").select(*names).unionByName(apart.select(*names))


def distinct_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the equal text that stays, the number of equal texts, and its digest."""
    rows = dedup(spark, f"{data_dir.rstrip('/')}/documents.parquet", run_dir(spark, "exact_dedup"))
    return rows.withColumn("text_sha256", F.sha2("text", 256)).drop("text")
