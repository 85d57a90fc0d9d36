"""A token file format of byte planes, written and read by Spark.

Documents are put in ``doc_id`` order over range partitions (shards).  The ids of a shard are
cut into fixed-size blocks; a block is transposed into byte planes, so that the rarely
changing high bytes lie together, and each plane is compressed with zstandard.  Every block
row carries its chunk index: which documents' ids it holds and where they begin.

The files are ordinary Parquet files committed by Spark, so they can lie in any store and a
retried task leaves no second copy.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.llm.corpus import documents, parts
from shopflow.llm.encoding import text_encoder, tokenizer_file
from shopflow.session import run_dir

BLOCK_IDS = 65_536
PLANES = 4  # bytes of an id
BLOCK = ("shard INT, block INT, n_ids BIGINT, planes ARRAY<BINARY>, "
         "index ARRAY<STRUCT<doc_no: BIGINT, doc_id: BIGINT, start: BIGINT, length: BIGINT, doc_tokens: BIGINT, first: BIGINT>>")
PIECE = ("shard INT, doc_no BIGINT, doc_id BIGINT, first BIGINT, doc_tokens BIGINT, start BIGINT, "
         "length BIGINT, ids BINARY, crc BIGINT")


def to_planes(ids: bytes, level: int = 3) -> list[bytes]:
    """One compressed plane for each byte of the ids, lowest byte first."""
    pack = zstandard.ZstdCompressor(level=level).compress
    return [pack(plane.tobytes()) for plane in np.frombuffer(ids, np.uint8).reshape(-1, PLANES).T]


def from_planes(planes: list[bytes]) -> bytes:
    """The ids that ``to_planes`` was given."""
    unpack = zstandard.ZstdDecompressor().decompress
    return np.stack([np.frombuffer(unpack(p), np.uint8) for p in planes], axis=1).tobytes()


def write_tokens(docs: DataFrame, tokenizer: str, path: str, end_id: int = 0, block_ids: int = BLOCK_IDS) -> None:
    """Encode every whole text, append ``end_id`` to each document, and write the blocks to ``path``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null text counts as
    empty and leaves the end id alone.  Rows are in ascending ``doc_id`` order, null ids last;
    rows that share an id follow each other in the order of their texts.
    """
    end = end_id.to_bytes(4, "little")
    size = 4 * block_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = text_encoder(tokenizer), TaskContext.get().partitionId()
        buffer, index, block, doc_no, first = bytearray(), [], 0, 0, 0

        def cut(n: int) -> pa.RecordBatch:
            row = {"shard": shard, "block": block, "n_ids": n // 4, "planes": to_planes(bytes(buffer[:n])),
                   "index": index}
            return pa.RecordBatch.from_pylist([row], schema=BLOCK_ARROW)

        for part in parts(batches):
            doc_ids, texts = part.columns
            for doc_id, ids in zip(doc_ids.to_pylist(), encoder.encode_all(texts)):
                ids += end
                at, total = 0, len(ids) // 4
                while at < len(ids):
                    take = min(len(ids) - at, size - len(buffer))
                    index.append({"doc_no": doc_no, "doc_id": doc_id, "start": at // 4, "length": take // 4,
                                  "doc_tokens": total, "first": first})
                    buffer += ids[at:at + take]
                    at += take
                    if len(buffer) == size:
                        yield cut(size)
                        buffer, index, block = bytearray(), [], block + 1
                doc_no, first = doc_no + 1, first + total
        if buffer:
            yield cut(len(buffer))

    rows = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = rows.repartitionByRange(F.asc_nulls_last("doc_id")).sortWithinPartitions(F.asc_nulls_last("doc_id"), "text")
    # The planes are compressed already.
    ordered.mapInArrow(run, BLOCK).write.option("compression", "none").parquet(path)


BLOCK_ARROW = pa.schema([
    ("shard", pa.int32()), ("block", pa.int32()), ("n_ids", pa.int64()), ("planes", pa.list_(pa.binary())),
    ("index", pa.list_(pa.struct([(n, pa.int64()) for n in
                                  ("doc_no", "doc_id", "start", "length", "doc_tokens", "first")])))])


def read_pieces(spark: SparkSession, path: str, keep_whole: bool = False) -> DataFrame:
    """The documents' pieces, block by block, restored from the planes.

    A document that lies in one block comes with the crc32 of its ids; ids themselves are
    returned for the pieces of the others, or for all if ``keep_whole``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = batch.slice(row, 1).to_pylist()[0]
                ids, at, out = from_planes(block["planes"]), 0, []
                for piece in block["index"]:
                    part = ids[at:at + 4 * piece["length"]]
                    at += len(part)
                    whole = piece["length"] == piece["doc_tokens"]
                    out.append(piece | {"shard": block["shard"], "crc": zlib.crc32(part) if whole else None,
                                        "ids": part if keep_whole or not whole else None})
                yield pa.RecordBatch.from_pylist(out, schema=PIECE_ARROW)

    return spark.read.schema(BLOCK).parquet(path).select("shard", "planes", "index").mapInArrow(run, PIECE)


PIECE_ARROW = pa.schema([("shard", pa.int32())] + [(n, pa.int64()) for n in
                        ("doc_no", "doc_id", "first", "doc_tokens", "start", "length")]
                        + [("ids", pa.binary()), ("crc", pa.int64())])


def shard_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Ids in all shards before each one: a running sum over one row per shard."""
    totals = spark.read.schema(BLOCK).parquet(path).groupBy("shard").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Per document, from the files alone: its global start, its token count and its ids' crc32."""
    pieces = read_pieces(spark, path)
    whole = pieces.filter("crc IS NOT NULL").select("shard", "doc_id", "first", "doc_tokens", "crc")
    # Pieces of one document are put together in order; only documents on a block's edge travel.
    joined = (pieces.filter("crc IS NULL").groupBy("shard", "doc_no", "doc_id", "first", "doc_tokens")
              .agg(F.expr("crc32(listagg(ids) WITHIN GROUP (ORDER BY start))").alias("crc"))
              .select("shard", "doc_id", "first", "doc_tokens", "crc"))
    offsets = F.broadcast(shard_offsets(spark, path))  # one row per shard
    return (whole.unionByName(joined).join(offsets, "shard")
            .select("doc_id", (F.col("offset") + F.col("first")).alias("start"),
                    F.col("doc_tokens").alias("n_tokens"), F.col("crc").alias("ids_crc32")))


def written_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as byte planes, read it back, and list each document's place and checksum."""
    path = run_dir(spark, "token_planes")
    write_tokens(documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"), path)
    return token_index(spark, path)
