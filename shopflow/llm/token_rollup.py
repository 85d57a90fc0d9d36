"""Token totals kept up to date by signed changes.

A batch of changes inserts documents, revises their counts or deletes them.  A ledger holds the
last count of each document, so a change becomes a signed difference: the old count is taken from
its group and the new one is added.  Totals are the sum of all batches' differences.  Committing a batch
again adds the same rows to its folders once more, and readers take each once.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.corpus import slices
from shopflow.llm.encoding import text_encoder, tokenizer_file
from shopflow.session import run_dir
from shopflow.sources.tables import read_table

GROUP = ["source", "lang", "tokenizer"]
ENTRY = "doc_id BIGINT, tokenizer STRING, source STRING, lang STRING, n_tokens BIGINT"
DIFFERENCE = "source STRING, lang STRING, tokenizer STRING, n_docs BIGINT, n_tokens BIGINT"


def count_tokens(docs: DataFrame, tokenizer: str, version: str) -> DataFrame:
    """Ledger entries with the token count of every whole text; a null text has no tokens."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for ids, source, lang, texts in slices(batches):
            yield pa.record_batch([ids, pa.array([version] * len(texts)), source, lang,
                                   pa.array([len(encoder.encode(t)) // 4 for t in texts], pa.int64())],
                                  ["doc_id", "tokenizer", "source", "lang", "n_tokens"])

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("source").cast("string"), F.col("lang").cast("string"),
                       F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(run, ENTRY)


def commit(spark: SparkSession, path: str, batch: int, changes: DataFrame) -> None:
    """Apply a batch of changes to the ledger and the totals in ``path``.

    ``changes`` has the columns of a ledger entry: a document's new state, or its deletion if
    ``n_tokens`` is null.  Of several changes to a document in one batch, the last by ``change`` (an
    ordered column that may be left out) counts, then the largest.  Changes without a ``doc_id`` are one
    document's.  Batches are numbered from 0 and committed in order; any batch may be committed again.
    """
    entry = F.struct("source", "lang", "n_tokens")
    order = F.struct(*[c for c in ("change",) if c in changes.columns], F.coalesce("n_tokens", F.lit(-1)), "source", "lang")
    new = changes.groupBy("doc_id", "tokenizer").agg(F.max_by(entry, order).alias("new"))
    attempt = f"{path}/ledger/batch={batch}/attempt={uuid.uuid4()}"
    new.select("doc_id", "tokenizer", "new.*").write.parquet(attempt)
    new = spark.read.schema(ENTRY).parquet(attempt).withColumn("sign", F.lit(1))
    if batch:
        earlier = spark.read.schema(ENTRY + ", batch INT").parquet(f"{path}/ledger").filter(F.col("batch") < batch)
        old = earlier.groupBy("doc_id", "tokenizer").agg(F.max_by(entry, "batch").alias("old")).select(
            F.col("doc_id").alias("id"), F.col("tokenizer").alias("version"), "old.*")
        touched = new.select("doc_id", "tokenizer")
        old = old.join(touched, F.col("id").eqNullSafe(F.col("doc_id")) & F.col("version").eqNullSafe(F.col("tokenizer")))
        new = new.unionByName(old.select("doc_id", "tokenizer", "source", "lang", "n_tokens", F.lit(-1).alias("sign")))
    signed = new.filter("n_tokens IS NOT NULL").groupBy(*GROUP).agg(
        F.sum("sign").cast("bigint").alias("n_docs"), F.sum(F.col("sign") * F.col("n_tokens")).alias("n_tokens"))
    signed.write.mode("append").parquet(f"{path}/differences/batch={batch}")


def totals(spark: SparkSession, path: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer; groups without documents are left out."""
    rows = spark.read.schema(DIFFERENCE + ", batch INT").parquet(f"{path}/differences")
    return rows.distinct().groupBy(*GROUP).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")).filter("n_docs <> 0")


def document_token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token totals of the whole corpus by source, language and tokenizer."""
    path, name = run_dir(spark, "token_rollup"), "byte_bpe_50k"
    commit(spark, path, 0, count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file(f"{name}.json"), name))
    return totals(spark, path)
