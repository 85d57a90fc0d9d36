"""Near-duplicate groups by SimHash and a binary trie self-join.

Fingerprints are leaves of a binary trie.  Two nodes of equal depth are visited together
with the number of bits in which their paths differ, and a pair is given up as soon as that
number exceeds the permitted distance.

The 64 bits are cut into one group more than bits may differ, so two fingerprints near enough agree
in a whole group.  The trie is built once for each group, with that group on top, and walked below
equal tops only: every fingerprint is shuffled a fixed number of times, however many there are.
Subtrees are walked in parallel over sorted arrays, and pairs of nodes that are connected already
are skipped, so a large group of near copies does not cost all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.corpus import documents, slices
from shopflow.operators.components import connected_components
from shopflow.operators.stage import stage

SHINGLE_WORDS = 4
MAX_BITS = 4
BLOCK = 1 << 23  # fingerprints walked in one task, about; larger subtrees are dealt to several
LEAF_PAIRS = 64  # node pairs with no more fingerprint pairs than this are compared directly
FRONTIER = 1 << 17  # node pairs walked at a time


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles of UTF-8 ``text``; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends.tolist()[min(shingle_words, len(words)) - 1:]
    ones, n, digest = np.zeros(64, np.int64), len(ends), xxhash.xxh64_intdigest
    for at in range(0, n, 65_536):
        hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts[at:at + 65_536], ends[at:at + 65_536])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and the signed 64-bit ``fingerprint`` of every whole text (null counts as empty)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in slices(batches):
            found = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64)
            yield pa.record_batch([ids, pa.array(found)], ["doc_id", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("bigint"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    return rows.mapInArrow(run, "doc_id BIGINT, fingerprint BIGINT")


class Labels:
    """Components of array positions: the smallest position in each, merged many links at a time."""

    def __init__(self, n: int):
        self.of = np.arange(n)
        self.changes = self.of

    def merge(self, i: np.ndarray, j: np.ndarray) -> None:
        changed = False
        while True:
            a, b = self.of[i], self.of[j]
            apart = a != b
            if not apart.any():
                break
            changed, i, j, a, b = True, i[apart], j[apart], a[apart], b[apart]
            parent = np.arange(len(self.of))
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            while (parent[parent] != parent).any():
                parent = parent[parent]
            self.of = parent[self.of]
        if changed:
            self.changes = np.concatenate([[0], np.cumsum(self.of[1:] != self.of[:-1])])

    def connected(self, xl, xh, yl, yh) -> np.ndarray:
        """Whether all positions of both ranges are in one component."""
        c = self.changes
        return (c[xl] == c[xh - 1]) & (c[yl] == c[yh - 1]) & (self.of[xl] == self.of[yl])


def trie_links(x: np.ndarray, y: np.ndarray | None, depth: int, max_bits: int) -> tuple:
    """Members and roots of the components that links between ``x`` and ``y`` (or inside ``x``) make.

    Each array holds distinct unsigned fingerprints; only those that agree in their first ``depth`` bits are linked.
    """
    x = np.sort(x)
    y = y if y is None else np.sort(y)
    values = x if y is None else np.concatenate([x, y])
    n, labels = len(x), Labels(len(values))

    def top(v):
        return v >> np.uint64(1) >> np.uint64(63 - depth)

    tops = np.unique(top(x))
    xl, xh = (np.searchsorted(top(x), tops, side) for side in ("left", "right"))
    yl, yh = (xl, xh) if y is None else (n + np.searchsorted(top(y), tops, side) for side in ("left", "right"))
    todo = [(depth, *(v[yl < yh] for v in (xl, xh, yl, yh, np.zeros_like(xl))))]
    while todo:
        depth, xl, xh, yl, yh, apart = todo.pop()
        if len(xl) > FRONTIER:
            half = len(xl) // 2
            todo += [(depth, *(a[part] for a in (xl, xh, yl, yh, apart))) for part in (slice(half), slice(half, None))]
            continue
        on = ~labels.connected(xl, xh, yl, yh)
        xl, xh, yl, yh, apart = (a[on] for a in (xl, xh, yl, yh, apart))
        pairs = (xh - xl) * (yh - yl)
        small = (pairs <= LEAF_PAIRS) | (depth >= 64)
        if small.any():
            size, width = pairs[small], (yh - yl)[small]
            at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            width = np.repeat(width, size)
            i, j = np.repeat(xl[small], size) + at // width, np.repeat(yl[small], size) + at % width
            near = np.bitwise_count(values[i] ^ values[j]) <= max_bits
            labels.merge(i[near], j[near])
        xl, xh, yl, yh, apart = (a[~small] for a in (xl, xh, yl, yh, apart))
        if not len(xl):
            continue
        bit = np.uint64(1 << (63 - depth))

        def middle(low, high):
            """The first position in each range whose next bit is set."""
            edge = (values[low] & ~(bit | (bit - np.uint64(1)))) | bit
            if y is None:
                return np.searchsorted(values, edge).clip(low, high)
            inner = np.where(low < n, np.searchsorted(values[:n], edge), n + np.searchsorted(values[n:], edge))
            return inner.clip(low, high)

        xm, ym = middle(xl, xh), middle(yl, yh)
        sides = [(xl, xm, yl, ym, apart), (xm, xh, ym, yh, apart), (xl, xm, ym, yh, apart + 1), (xm, xh, yl, ym, apart + 1)]
        xl, xh, yl, yh, apart = (np.concatenate(a) for a in zip(*sides))
        # Inside one array, each pair of different nodes is met from one side only.
        on = (xl < xh) & (yl < yh) & (apart <= max_bits) & (xl <= yl)
        if on.any():
            todo.append((depth + 1, *(a[on] for a in (xl, xh, yl, yh, apart))))
    member = np.flatnonzero(labels.of != np.arange(len(values)))
    return values[member], values[labels.of[member]]


def links(found: DataFrame, max_bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``fingerprint`` values within ``max_bits`` of each other.

    Connected values stay connected, but a group's links number no more than its members for each trie.
    """
    distinct = stage(found.select("fingerprint").distinct())
    edges = [64 * g // (max_bits + 1) for g in range(max_bits + 2)]
    width = {turn: end - turn for turn, end in zip(edges, edges[1:])}
    depth = min(width[0], max(6, (64 * distinct.count() // block).bit_length()))
    turned = distinct.select("fingerprint", F.explode(F.lit(edges[:-1])).alias("turn")).select(
        "turn", F.expr("shiftleft(fingerprint, turn) | shiftrightunsigned(fingerprint, 64 - turn)").alias("value"))
    turned = turned.withColumn("node", F.shiftrightunsigned("value", 64 - depth))
    parts = turned.groupBy("turn", "node").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("parts")).filter("parts > 1")
    # There are at most 2^depth nodes for each group of bits.  The parts of a large one meet in pairs.
    sized = turned.join(F.broadcast(parts), ["turn", "node"], "left").fillna(1, "parts")
    met = sized.withColumn("part", F.pmod(F.xxhash64("value"), "parts").cast("int")).select(
        "*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    met = met.withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
    unit = ["turn", "node", "low", "high"]
    units = met.groupBy(*unit).agg(F.collect_list(F.when(F.col("part") == F.col("low"), F.col("value"))).alias("xs"),
                                   F.collect_list(F.when(F.col("part") != F.col("low"), F.col("value"))).alias("ys"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                turn, xs, ys = (c[row] for c in batch.columns)
                turn, x, y = turn.as_py(), *(v.values.to_numpy().view(np.uint64) for v in (xs, ys))
                found = trie_links(x, y if len(y) else None, width[turn], max_bits)
                back = [(v >> np.uint64(turn) | v << np.uint64(-turn % 64)).view(np.int64) for v in found]
                yield pa.record_batch([pa.array(v) for v in back], ["a", "b"])

    # A fixed number of partitions, since small arrays may take long to walk.
    count = int(found.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return units.repartition(count, *unit).select("turn", "xs", "ys").mapInArrow(run, "a BIGINT, b BIGINT")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    Rows are linked if their fingerprints differ in at most ``max_bits`` bits; ``component_id`` is
    the smallest ``doc_id`` that links reach.  ``docs`` needs ``doc_id`` and ``text``; other columns
    are ignored.  Null and empty texts have fingerprint zero and are linked like any other;
    repeated rows are linked to each other; a null ``doc_id`` is never the smallest.
    """
    found = stage(fingerprints(docs, shingle_words))
    roots = connected_components(links(found, max_bits))
    ids = found.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    rooted = stage(ids.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                   .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    least = stage(rooted.groupBy("root").agg(F.min("first").alias("component_id")))
    component = stage(rooted.join(least, "root").select("fingerprint", "component_id"))
    # Many copies may share a fingerprint; both sides are shuffled here, so large partitions are split.
    return (found.join(component, "fingerprint", "left")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    return near_duplicates(documents(spark, data_dir))
