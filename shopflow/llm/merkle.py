"""A manifest that proves which rows a dataset holds: one Merkle tree for each source, and one over their roots.

Every three neighbours of a tree are hashed into their parent.  Only every third level is stored: a stored node and the
up to 27 stored nodes beneath it form a block, from which the levels between are hashed anew when proofs are read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators.ranking import positions
from shopflow.session import run_dir
from shopflow.sources.tables import read_table, spread

FANOUT = 3
STRIDE = 3                 # levels from one stored level to the next
BLOCK = FANOUT ** STRIDE   # stored nodes beneath a stored node
PROOF = "array<struct<left:string,right:string>>"


def digest(*values: Column) -> Column:
    """A row's leaf: the digest of its values as text, each with its length in bytes, ``-`` for null."""
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
             for text in (v.cast("string") for v in values)]
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its ``proof`` lead to: the manifest's only if the row is the one that it holds."""
    return F.aggregate(proof, leaf, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


def _parents(nodes: Column) -> Column:
    """The digests of every ``FANOUT`` neighbours."""
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FANOUT).cast("int"))
    return F.transform(runs, lambda run: F.sha2(F.array_join(F.slice(nodes, run * FANOUT + 1, FANOUT), ""), 256))


def _blocks(nodes: DataFrame) -> DataFrame:
    """Stored nodes (``below``) by the stored node above them, with the levels from these to that: ``level0`` to ``level3``.

    A tree ends at its root, which the levels after it repeat.
    """
    below = F.sort_array(F.collect_list(F.struct("at", *[c for c in nodes.columns if c not in ("tree", "n", "at")])))
    found = nodes.filter("n > 1").groupBy("tree", "n", F.floor(F.col("at") / BLOCK).alias("above")).agg(below.alias("below"))
    found = found.withColumn("level0", F.col("below")["digest"])
    for level in range(STRIDE):
        lower = F.col(f"level{level}")
        found = found.withColumn(f"level{level + 1}", F.when(_goes_on(level), _parents(lower)).otherwise(lower))
    return found


def _goes_on(level: int) -> Column:
    return (F.col("n") > BLOCK) | (F.size(f"level{level}") > 1)


def _beside(level: int) -> Column:
    """The neighbours of the node above the block's stored node ``i`` at this level; null above the root."""
    nodes, place = F.col(f"level{level}"), F.floor(F.col("i") / FANOUT ** level).cast("int")
    first = place - place % FANOUT
    left = F.array_join(F.slice(nodes, first + 1, place - first), "")
    right = F.array_join(F.slice(nodes, place + 2, first + FANOUT - 1 - place), "")
    return F.when(_goes_on(level), F.struct(left.alias("left"), right.alias("right")))


def _store(rows: DataFrame, order: Sequence[Column], path: str) -> None:
    """Number the leaves ``rows`` (``tree``, ``digest``, ``row``) of every tree and write each stored level."""
    spark, level = rows.sparkSession, 0
    rows = positions(rows, [F.col("tree"), *order])
    trees = rows.groupBy("tree").agg(F.min("pos").alias("first"), F.count("*").alias("n"))
    nodes = rows.join(trees, "tree").withColumn("at", F.col("pos") - F.col("first")).drop("pos", "first")
    while True:
        nodes.write.parquet(f"{path}/level={level}")
        nodes = spark.read.parquet(f"{path}/level={level}")
        if nodes.filter("n > 1").isEmpty():
            return
        nodes = _blocks(nodes).select("tree", F.ceil(F.col("n") / BLOCK).alias("n"), F.col("above").alias("at"),
                                      F.col(f"level{STRIDE}")[0].alias("digest"))
        level += 1


def _roots(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).filter("n = 1").select("tree", "digest")


def _proofs(spark: SparkSession, path: str, tops: DataFrame) -> DataFrame:
    """``digest``, ``row``, ``subroot`` (their tree's), ``root`` and ``proof`` of all leaves, from those of the trees (``tops``).

    Reads the stored levels from the highest to the leaves; the levels between live only while a block is read.
    """
    found, highest = None, spark.read.parquet(path).agg(F.max("level")).first()[0] or 0
    for level in range(highest, -1, -1):
        nodes = spark.read.parquet(f"{path}/level={level}")
        ends = nodes.filter("n = 1").join(tops, "tree").withColumn("subroot", F.col("digest")).drop("n")
        if found is not None:
            above = found.select("tree", F.col("at").alias("above"), "subroot", "root", F.col("proof").alias("onward"))
            inner = _blocks(nodes).join(above, ["tree", "above"]).select("*", F.posexplode("below").alias("i", "node"))
            proof = F.concat(F.array_compact(F.array(*map(_beside, range(STRIDE)))), "onward")
            ends = ends.unionByName(inner.select("tree", "node.*", "subroot", "root", proof.alias("proof")))
        found = ends
    return found


def build(leaves: DataFrame, path: str) -> None:
    """Store the manifest of ``leaves`` (``source``, ``doc_id``, ``leaf`` and any other columns) in the new folder ``path``.

    Leaves ascend by ``doc_id``, null first, and rows that share one by their digest.  A null source is one of its own.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))  # sorts null first
    rows = leaves.select(tree.alias("tree"), F.col("leaf").alias("digest"), F.struct("*").alias("row"))
    _store(rows, [F.col("row.doc_id"), F.col("digest")], f"{path}/sources")
    subroots = _roots(leaves.sparkSession, f"{path}/sources")
    _store(subroots.select(F.lit("").alias("tree"), "digest", F.struct("tree").alias("row")), [F.col("row.tree")], f"{path}/top")


def proofs(spark: SparkSession, path: str) -> DataFrame:
    """The stored leaves with all their columns, ``subroot``, ``root`` and ``proof``: what :func:`fold` needs.

    Columns of the leaves that are named like one of these give way to it.  An empty manifest has no rows.
    """
    top = _roots(spark, f"{path}/top").select("tree", F.col("digest").alias("root"), F.array().cast(PROOF).alias("proof"))
    sources = _proofs(spark, f"{path}/top", top).select("row.tree", "root", "proof")
    found = _proofs(spark, f"{path}/sources", sources)
    results = ["subroot", "root", "proof"]
    return found.select(*[F.col("row")[c].alias(c) for c in found.schema["row"].dataType.names if c not in results], *results)


def proven_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's proof, tried on a table in which half of the texts have lost their line breaks."""
    docs = spread(read_table(spark, data_dir, "documents"))
    rest = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    leaf, tampered = digest(*rest, F.col("text")), digest(*rest, F.replace("text", F.lit("\n"), F.lit("")))
    path = run_dir(spark, "merkle")
    build(docs.select("doc_id", "source", leaf.alias("leaf"), F.when(changed, tampered).alias("tampered")), path)
    siblings = F.array_join(F.transform("proof", lambda x: F.concat(x["left"], x["right"])), "")
    found = proofs(spark, path).withColumn("folded_root", fold(F.coalesce("tampered", "leaf"), F.col("proof")))
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
                        (F.col("folded_root") == F.col("root")).alias("verified"))
