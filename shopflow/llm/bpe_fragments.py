"""BPE encoding and decoding by forced boundaries.

A merge can only join two bytes that stand side by side inside some vocabulary token.
Where a text has a byte pair that no token holds, every encoding has a token boundary, so
the fragments between such pairs are encoded independently and their ids concatenated.
Few distinct fragments make up a corpus, and each is merged once per Python worker.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.corpus import documents, slices
from shopflow.llm.encoding import TextEncoder, byte_chars, tokenizer_file

CODED = "doc_id BIGINT, n_tokens BIGINT, ids BINARY, decoded STRING"
DIGESTS = "doc_id BIGINT, n_tokens BIGINT, ids_sha256 STRING, decoded_sha256 STRING"


class FragmentCoder(TextEncoder):
    """Encodes fragments between forced boundaries, and decodes ids back to text."""

    def __init__(self, path: str):
        super().__init__(path)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        # Pairs of neighbouring vocabulary characters, each of which stands for a byte.
        self.inside = {pair for token in vocabulary for pair in zip(token, token[1:])}
        to_byte = {c: b for b, c in byte_chars().items()}
        special = {i: t.encode() for t, i in self.special.items()}
        self.token_bytes = {i: bytes(to_byte[c] for c in t) for t, i in vocabulary.items()
                            if i not in special} | special

    def fragments(self, piece: str) -> list[str]:
        """``piece`` cut at every byte pair that no vocabulary token holds."""
        cuts = [i for i, pair in enumerate(zip(piece, piece[1:]), 1) if pair not in self.inside]
        return [piece[a:b] for a, b in zip([0, *cuts], [*cuts, len(piece)])]

    def _merge(self, piece: str) -> bytes:
        found = self.fragments(piece)
        return b"".join([super(FragmentCoder, self)._merge(f) for f in found])

    def decode(self, ids: bytes) -> str:
        """Text of the ids, special tokens included; broken UTF-8 becomes U+FFFD."""
        return b"".join(map(self.token_bytes.__getitem__, memoryview(ids).cast("I"))).decode("utf-8", "replace")


@functools.cache
def fragment_coder(path: str) -> FragmentCoder:
    return FragmentCoder(path)


def encode_decode(docs: DataFrame, tokenizer: str, digests: bool = False) -> DataFrame:
    """Token ids of every whole text and the text decoded from them.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null text counts as
    empty and has no ids; a null ``doc_id`` is kept, and repeated rows give repeated results.
    ``digests`` returns SHA-256 digests in place of the ids and the decoded text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = fragment_coder(tokenizer)
        for ids, texts in slices(batches):
            coded = [coder.encode(t) for t in texts]
            decoded = map(coder.decode, coded)
            if digests:
                columns = [[hashlib.sha256(c).hexdigest() for c in coded],
                           [hashlib.sha256(t.encode()).hexdigest() for t in decoded]]
            else:
                columns = [pa.array(coded, pa.binary()), pa.array(decoded, pa.string())]
            yield pa.record_batch([ids, pa.array([len(c) // 4 for c in coded], pa.int64()), *columns],
                                  ["doc_id", "n_tokens", *(DIGEST_NAMES if digests else ["ids", "decoded"])])

    rows = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(run, DIGESTS if digests else CODED)


DIGEST_NAMES = ["ids_sha256", "decoded_sha256"]


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: token count, and digests of its ids and of the text decoded from them."""
    return encode_decode(documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"), digests=True)
