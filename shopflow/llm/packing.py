"""Packing by concatenate and cut.

All token ids form one long stream that is cut into windows of a fixed length, so only the
last window has padding.  A first pass encodes the texts and stores their ids with running
totals for each partition; a prefix sum over one total per partition gives global offsets;
a second pass cuts every document at the window edges and records the boundaries.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.llm.corpus import documents, slices
from shopflow.llm.encoding import text_encoder, tokenizer_file
from shopflow.session import run_dir

WINDOW = 2048
STORED = "doc_id BIGINT, part INT, first BIGINT, ids BINARY"
PIECES = ("doc_id BIGINT, start BIGINT, length BIGINT, ids_crc32 BIGINT, doc_tokens BIGINT, "
          "sequence_id BIGINT, offset BIGINT")


def store_ids(docs: DataFrame, tokenizer: str, end_id: int, path: str) -> None:
    """First pass: each document's ids and the number of ids before it in its partition."""
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, total = text_encoder(tokenizer), TaskContext.get().partitionId(), 0
        for doc_ids, texts in slices(batches):
            ids = [encoder.encode(t) + end for t in texts]
            first = []
            for x in ids:
                first.append(total)
                total += len(x) // 4
            yield pa.record_batch([doc_ids, pa.array([part] * len(ids), pa.int32()), pa.array(first, pa.int64()),
                                   pa.array(ids, pa.binary())], ["doc_id", "part", "first", "ids"])

    rows = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    rows.mapInArrow(run, STORED).write.option("compression", "zstd").parquet(path)


def pack(docs: DataFrame, tokenizer: str, path: str, end_id: int = 1, window: int = WINDOW,
         with_ids: bool = False) -> DataFrame:
    """One row for each piece of a document in a window of ``window`` ids; ``path`` takes the stored ids.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null text counts as
    empty and gives the end id alone; repeated rows are packed each time; null ids are kept.
    ``offset`` is the piece's place in its sequence; ``with_ids`` adds the piece's ids.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in PIECES.split(", ")] + ["ids"] * with_ids
        for doc_ids, at, all_ids in slices(batches):
            out = []
            for doc_id, place, ids in zip(doc_ids.to_pylist(), at.to_pylist(), all_ids):
                total, start = len(ids) // 4, 0
                while start < total:
                    sequence, offset = divmod(place + start, window)
                    length = min(total - start, window - offset)
                    part = ids[4 * start:4 * (start + length)]
                    out.append((doc_id, start, length, zlib.crc32(part), total, sequence, offset, part)[:len(names)])
                    start += length
            kinds = [pa.int64()] * 7 + [pa.binary()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)

    store_ids(docs, tokenizer, end_id, path)
    stored = docs.sparkSession.read.schema(STORED).parquet(path)
    totals = stored.groupBy("part").agg(F.max(F.col("first") + F.octet_length("ids") / 4).cast("bigint").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    placed = stored.join(F.broadcast(offsets), "part")  # one row per partition
    return placed.select("doc_id", (F.col("before") + F.col("first")).alias("at"), "ids").mapInArrow(
        cut, PIECES + ", ids BINARY" * with_ids)


def sequences(pieces: DataFrame) -> DataFrame:
    """The windows themselves: ids in order and the documents' boundaries in them.

    A window has at most as many pieces as ids, so each group is small.
    """
    boundary = F.struct("offset", "doc_id", "start", "length")
    return pieces.groupBy("sequence_id").agg(
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
        F.sum("length").alias("n_tokens"), F.sort_array(F.collect_list(boundary)).alias("boundaries"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document packed into sequences of 2048 tokens, one row per piece."""
    return pack(documents(spark, data_dir), tokenizer_file("word_bpe_49k.json"), run_dir(spark, "packing"))
