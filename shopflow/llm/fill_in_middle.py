"""Fill-in-the-middle examples: texts cut at two unit boundaries, with the middle part moved to the end.

A unit is a run of letters A to Z or any other single character.  A text's boundaries are kept as a compressed set of
character offsets, 65,536 to a container: as a list where they are few, as runs where they follow each other, as bits
otherwise.  A cut after the k-th unit finds its container by the containers' cumulative counts, then the k-th member in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.corpus import documents
from shopflow.sources.tables import spread

SPAN = 1 << 16            # offsets of a container
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
RESULTS = ["n_units", "form", "prefix_chars", "middle_chars", "output"]
CUTS = "struct<n:bigint,first:bigint,second:bigint>"


class ListContainer:
    """Few members: a sorted list."""

    def __init__(self, members: np.ndarray):
        self.members = members.astype(np.uint16)

    def select(self, k: int) -> int:
        return int(self.members[k])


class RunContainer:
    """Members that follow each other: the starts of their runs and how many members come before each."""

    def __init__(self, members: np.ndarray, starts: np.ndarray):
        self.starts, self.before = members[starts].astype(np.uint16), starts.astype(np.uint16)

    def select(self, k: int) -> int:
        run = int(np.searchsorted(self.before, k, "right")) - 1
        return int(self.starts[run]) + k - int(self.before[run])


class BitContainer:
    """Many scattered members: one bit for each offset, counted in words of 64."""

    def __init__(self, members: np.ndarray):
        bits = np.zeros(SPAN, np.uint8)
        bits[members] = 1
        self.words = np.packbits(bits).reshape(-1, 8)
        self.before = np.cumsum(np.bitwise_count(self.words).sum(1)) - np.bitwise_count(self.words).sum(1)

    def select(self, k: int) -> int:
        word = int(np.searchsorted(self.before, k, "right")) - 1
        return word * 64 + int(np.flatnonzero(np.unpackbits(self.words[word]))[k - int(self.before[word])])


def container(members: np.ndarray) -> ListContainer | RunContainer | BitContainer:
    """The smallest form for sorted ``members``: 2 bytes each, 4 bytes a run, or 8 KB."""
    starts = np.flatnonzero(np.concatenate([[True], np.diff(members) != 1]))
    if 4 * len(starts) < min(2 * len(members), SPAN // 8):
        return RunContainer(members, starts)
    return ListContainer(members) if 2 * len(members) <= SPAN // 8 else BitContainer(members)


@dataclass
class Boundaries:
    """The offsets at which a text's units end, in containers; ``total[i]`` members come before container ``i``."""

    containers: list
    bases: list[int]
    total: list[int]

    @classmethod
    def of(cls, text: str) -> Boundaries:
        found = cls([], [], [0])
        for base in range(0, len(text), SPAN):
            codes = np.frombuffer(text[base:base + SPAN + 1].encode("utf-32-le", "surrogatepass"), np.uint32)
            letters = ((codes | 32) - 97 < 26).astype(bool)
            ends = np.ones(min(SPAN, len(text) - base), bool)  # offset base + i + 1 ends a unit
            inside = letters[:-1] & letters[1:]
            ends[:len(inside)] = ~inside
            members = np.flatnonzero(ends)
            if len(members):
                found.containers.append(container(members))
                found.bases.append(base + 1)
                found.total.append(found.total[-1] + len(members))
        return found

    def __len__(self) -> int:
        return self.total[-1]

    def select(self, k: int) -> int:
        """The offset after ``k`` units."""
        if not k:
            return 0
        at = int(np.searchsorted(self.total, k, "left")) - 1
        return self.bases[at] + self.containers[at].select(k - 1 - self.total[at])


def cuts(text: Column, one: Column, other: Column) -> Column:
    """A text's number of units ``n`` and the offsets of two cuts, after ``one`` and ``other`` modulo ``n + 1`` units."""

    @F.arrow_udf(CUTS)
    def find(texts: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
        rows = []
        for text, *draws in zip(texts, one.to_pylist(), other.to_pylist()):
            found = Boundaries.of(text.as_py())
            first, second = sorted(draw % (len(found) + 1) for draw in draws)
            rows.append((len(found), found.select(first), found.select(second)))
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 3, ["n", "first", "second"])

    return find(text, one, other)


def fill_in_middle(docs: DataFrame, seed: int = 1, share: int = 90, suffix_first: int = 20) -> DataFrame:
    """``docs`` with ``output``: ``share`` percent of the texts with their middle at the end, ``suffix_first`` percent of those
    with the suffix before the prefix.

    ``form`` is psm, spm (suffix first) or plain; :func:`restore` gives back the exact text.  Texts that are empty or hold
    one of the marks stay plain.  Draws depend on ``seed`` and ``doc_id`` alone, so repeated rows are cut alike; a null id
    counts as an id of its own, a null text as empty.  All columns are kept; those named like a result are replaced.
    """
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = lambda n: F.conv(F.substring(drawn, 8 * n + 1, 8), 16, 10).cast("bigint")
    text = F.coalesce("text", F.lit(""))
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = F.when((text == "") | marked | (draw(2) % 100 >= share), "plain").when(draw(3) % 100 < suffix_first, "spm").otherwise("psm")
    kept = [c for c in docs.columns if c not in RESULTS]
    found = docs.select(*kept, form.alias("form"), text.alias("_text"), cuts(text, draw(0), draw(1)).alias("_cut"))
    first, second = F.col("_cut.first"), F.col("_cut.second")
    part = lambda start, end=None: F.substring("_text", start + 1, end - start if end is not None else F.length("_text"))
    prefix, middle, suffix = part(F.lit(0), first), part(first, second), part(second)
    output = (F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
               .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
               .otherwise(F.col("_text")))
    cut = F.col("form") != "plain"
    return found.select(*kept, F.col("_cut.n").alias("n_units"), "form", F.when(cut, first).alias("prefix_chars"),
                        F.when(cut, second - first).alias("middle_chars"), output.alias("output"))


def restore(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` made ``output`` from; marks occur in it only where they were put."""
    start = F.substring(output, len(PREFIX) + 1, F.length(output))
    between = lambda mark: F.split_part(start, F.lit(mark), F.lit(1))
    rest = lambda mark: F.split_part(start, F.lit(mark), F.lit(2))
    middle = rest(MIDDLE)
    after = lambda mark: F.split_part(rest(mark), F.lit(MIDDLE), F.lit(1))
    return (F.when(form == "psm", F.concat(between(SUFFIX), middle, after(SUFFIX)))
             .when(form == "spm", F.concat(after(PREFIX), middle, between(PREFIX))).otherwise(output))


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document was cut, with digests of the example and of the text restored from it."""
    found = fill_in_middle(spread(documents(spark, data_dir)))
    return found.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                        F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
