"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept and the folder of the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm import line_dedup, packing, personal_data, quality_model, simhash
from shopflow.llm.encoding import tokenizer_file
from shopflow.session import run_dir
from shopflow.sources.tables import read_table


def _with_length(docs: DataFrame) -> DataFrame:
    """``n_chars`` brought in line with a changed text, where documents have that column."""
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else docs


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier predicts to be good.

    Null and empty texts get the classifier's score of no words at all; repeated rows stay or go together.
    """
    scored = quality_model.score(docs.select(F.struct("*").alias("doc"), "text"), quality_model.quality_weights(spark, sf_dir))
    return scored.filter("score >= 0.5").select("doc.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document holds.

    Every document stays, also one that loses all its lines.  Null texts become empty; rows that share a ``doc_id`` are
    one document and keep their lines alike.
    """
    kept = line_dedup.dedup_lines(docs.select(F.struct("*").alias("doc"), "doc_id", "text"), run_dir(spark, "pipeline_lines"))
    columns = [F.col("text") if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns]
    return _with_length(kept.select(*columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: that with the smallest ``doc_id``.

    Null and empty texts are near copies of each other.  Rows without a ``doc_id`` stay.  Rows that share one stay or go
    together, but a row with the same text as another of them goes.
    """
    groups = simhash.near_duplicates(docs)
    kept = docs.join(groups.filter("doc_id <> component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
    repeated = docs.groupBy("doc_id").count().filter("doc_id IS NOT NULL AND count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    return kept.join(repeated, "doc_id", "left_anti").unionByName(
        kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])).select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind; null texts stay null, and repeated rows are changed alike."""
    return _with_length(personal_data.redact(docs, personal_data.classifier(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of token ids with the documents' boundaries in them.

    A null or empty text adds its end mark alone; repeated rows are packed as often as they occur.
    """
    pieces = packing.pack(docs, tokenizer_file("word_bpe_49k.json"), run_dir(spark, "pipeline_packing"), with_ids=True)
    return packing.sequences(pieces)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each written to the shared folder before the next one."""
    docs, path = read_table(spark, sf_dir, "documents"), run_dir(spark, "corpus_pipeline")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{n}")
        docs = spark.read.parquet(f"{path}/{n}")
    return docs
