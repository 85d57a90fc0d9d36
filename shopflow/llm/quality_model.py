"""A quality classifier: logistic regression on hashed word n-grams.

A text's features are its words and word pairs, hashed to a fixed number of weights.  A word that
repeats the one before it has a pair feature of its own.  Weights follow the regularised leader (FTRL-proximal), which
leaves rare features at zero; a score is one sparse dot product.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from shopflow.llm.corpus import documents, slices
from shopflow.sources.tables import read_table

# Words, and runs of punctuation, in UTF-8.
WORDS = re.compile(rb"[A-Za-z0-9\x80-\xff]+|[^A-Za-z0-9\x80-\xff\s]+")
BITS = 18
REPEATED = 1  # the hash of a pair of equal words


@dataclass(frozen=True)
class Training:
    """Learning from about ``max_rows`` labelled documents at most, in models of about ``shard_rows`` that are averaged."""

    max_rows: int = 20_000
    shard_rows: int = 5_000
    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.01


def features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Weight positions and values of a text; the values have length 1.  The first is the intercept."""
    words = np.fromiter(map(crc32, WORDS.findall(text)), np.uint64)
    pairs = (words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:]) >> np.uint64(20)
    pairs[words[:-1] == words[1:]] = REPEATED
    at, n = np.unique(np.concatenate([words, pairs]) & np.uint64((1 << BITS) - 1), return_counts=True)
    return np.concatenate([[1 << BITS], at.astype(np.int64)]), np.concatenate([[1.0], n / max(1.0, np.linalg.norm(n))])


class Ftrl:
    """Follow the regularised leader, one example at a time."""

    def __init__(self, settings: Training):
        self.s, self.z, self.n = settings, np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(self, at) -> np.ndarray:
        z, s = self.z[at], self.s
        w = -(z - np.sign(z) * s.l1) / ((s.beta + np.sqrt(self.n[at])) / s.alpha + s.l2)
        return np.where(np.abs(z) <= s.l1, 0.0, w)

    def learn(self, at: np.ndarray, x: np.ndarray, label: float) -> None:
        w = self.weights(at)
        g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
        step = (np.sqrt(self.n[at] + g * g) - np.sqrt(self.n[at])) / self.s.alpha
        self.z[at] += g - step * w
        self.n[at] += g * g


def _body() -> Column:
    return F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")


def train(docs: DataFrame, labels: DataFrame, settings: Training = Training()) -> np.ndarray:
    """Weights learned from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label`` 0 or 1).

    Of more than ``max_rows`` labels, about that many are taken by a hash of their ids.  Rows with a
    null label or id are left out.  Without labels all weights are zero, and every score is 0.5.
    """
    labels = labels.filter("label IS NOT NULL AND doc_id IS NOT NULL")
    n = labels.count()
    share, shards = min(1, settings.max_rows / max(1, n)), 1 + min(n, settings.max_rows) // settings.shard_rows
    order = F.xxhash64("doc_id", F.lit("order"))
    labels = labels.filter(order / F.lit(2.0 ** 64) + 0.5 <= share)
    rows = (docs.join(labels, "doc_id").select(F.pmod(order, F.lit(shards)).alias("shard"), order.alias("order"),
                                               F.col("label").cast("double"), _body())
            .repartition(shards, "shard").sortWithinPartitions("order"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, n = Ftrl(settings), 0
        for _, _, wanted, texts in slices(batches):
            for label, text in zip(wanted.to_pylist(), texts):
                model.learn(*features(text), label)
            n += len(texts)
        if n:
            yield pa.record_batch([pa.array([n]), pa.array([model.weights(slice(None)).astype("<f4").tobytes()])], ["n", "w"])

    models = rows.mapInArrow(run, "n BIGINT, w BINARY").collect()  # one row of 1 MB for each shard
    if not models:
        return np.zeros((1 << BITS) + 1, np.float32)
    return np.average([np.frombuffer(m.w, "<f4") for m in models], axis=0, weights=[m.n for m in models]).astype("f4")


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` with ``score`` added: the likelihood of label 1 for every whole text.

    All columns are kept; an input column named ``score`` is replaced.  A null or empty text has the
    intercept's score; repeated rows have equal scores.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)  # of fixed size
    docs = docs.drop("score")
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = shared.value
        for batch in batches:
            texts = batch.column(at).cast(pa.large_binary())
            found = []
            for text in texts:
                where, x = features(text.as_py() or b"")
                found.append(1 / (1 + np.exp(-np.clip(w[where] @ x, -30, 30))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.float64())], [*batch.schema.names, "score"])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField("score", DoubleType())]))


def held_out(doc_id: Column) -> Column:
    """Documents that are never learned from: a third of all, by the checksum of their id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def quality_weights(spark: SparkSession, data_dir: str) -> np.ndarray:
    """Weights learned from ``labels.quality`` of the documents that are not held out."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return train(documents(spark, data_dir), labels.filter(~held_out(F.col("doc_id"))))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score and the class it predicts."""
    scored = score(documents(spark, data_dir), quality_weights(spark, data_dir))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
