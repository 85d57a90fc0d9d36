"""Quality rules kept as a bitmask ledger.

Every rule is evaluated once per document.  The ledger stores the measurements and one failure bit
per rule; a policy is a versioned set of rules, applied to the stored bits alone.  So a new policy,
or the question how many documents a single rule costs, needs no second look at the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.corpus import documents

SPACE = r"[ \x09-\x0D]+"
WINDOW = 5

# Rules by bit, lowest first; each condition is true for a document that fails.
RULES: dict[str, str] = {
    "few_words": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 20 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "n_lines >= 4 AND 10 * n_dup_lines > 3 * n_lines",
    "mostly_capitals": "n_letters > 0 AND 2 * n_capitals > n_letters",
}
BASE = ("few_words", "repeated_passages")
# Policies by version; published versions are never changed.
POLICIES: dict[int, tuple[str, ...]] = {1: BASE, 2: tuple(RULES)}
CURRENT_POLICY = 2

MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_letters", "n_capitals"]


def bits(rules: tuple[str, ...]) -> int:
    """The mask with the bits of ``rules``."""
    return sum(1 << n for n, rule in enumerate(RULES) if rule in rules)


def _once(rows: DataFrame, keep: list[str], **made: Column) -> DataFrame:
    """``rows`` with new columns computed once per row.

    They come out of a generator, so the optimiser does not copy them into the functions that look
    up their elements, which would compute a whole array for each element.
    """
    row = F.struct(*[c.alias(n) for n, c in made.items()])
    return rows.select(*keep, F.inline(F.array(row)))


def _size(array: Column) -> Column:
    return F.size(array).cast("bigint")


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the measurements of every whole text."""
    body = F.coalesce("text", F.lit(""))
    rows = _once(docs.select("doc_id", body.alias("body")), ["doc_id", "body"],
                 hashes=F.transform(F.array_remove(F.split("body", SPACE), ""), lambda w: F.xxhash64(w)),
                 lines=F.filter(F.split("body", "\n", -1), lambda x: F.length(F.trim(x, F.lit(" \t\n\x0b\f\r"))) > 0))
    at = F.when(F.size("hashes") >= WINDOW, F.sequence(F.lit(0), F.size("hashes") - WINDOW)).otherwise(
        F.array().cast("array<int>"))
    rows = _once(rows, ["doc_id", "body", "hashes", "lines"], windows=F.transform(
        at, lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(WINDOW)])))
    # Only texts in which a window comes twice have their windows sorted.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    none = F.array().cast("array<struct<hash: bigint, at: int>>")
    rows = _once(rows, ["doc_id", "body", "hashes", "lines"], ordered=F.when(repeats, F.sort_array(
        F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))).otherwise(none))
    again = F.filter("ordered", lambda w, i: (w.hash == F.get("ordered", i - 1).hash).eqNullSafe(True)
                     | (w.hash == F.get("ordered", i + 1).hash).eqNullSafe(True))
    starts = F.sort_array(F.transform(again, lambda w: w["at"]))
    # Each window adds the words that the window before it did not reach.
    state = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("bigint").alias("words"))
    covered = F.aggregate(starts, state, lambda s, i: F.struct(
        i.alias("last"), (s.words + F.least(F.lit(WINDOW), i - s.last)).alias("words")), lambda s: s.words)

    def characters(kind: str) -> Column:
        return F.char_length(F.regexp_replace("body", f"[^{kind}]+", "")).cast("bigint")

    return rows.select(
        "doc_id", _size(F.col("hashes")).alias("n_words"),
        F.char_length(F.regexp_replace("body", SPACE, "")).cast("bigint").alias("word_chars"),
        characters("#*$%&|<>").alias("n_symbols"), _size(F.split("body", "\n", -1)).alias("n_lines"),
        (_size(F.col("lines")) - _size(F.array_distinct("lines"))).alias("n_dup_lines"),
        covered.alias("n_repeat_words"), characters(r"\p{L}").alias("n_letters"), characters(r"\p{Lu}").alias("n_capitals"))


def ledger(docs: DataFrame) -> DataFrame:
    """``doc_id``, the measurements and ``failures``: a bit for every rule that the document fails.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null text has no words and
    fails ``few_words``; a null ``doc_id`` is kept; repeated rows give repeated results.
    """
    mask = sum((F.when(F.expr(rule), 1 << n).otherwise(0) for n, rule in enumerate(RULES.values())), F.lit(0))
    return _once(measured(docs), ["doc_id", *MEASURES], failures=mask.cast("bigint"))


def passes(policy: int = CURRENT_POLICY) -> Column:
    """Whether a ledger row passes the policy of this version."""
    return F.col("failures").bitwiseAND(F.lit(bits(POLICIES[policy]))) == 0


def ablation(rows: DataFrame, policy: int = CURRENT_POLICY) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that would pass without it."""
    failed = F.col("failures").bitwiseAND(F.lit(bits(POLICIES[policy])))
    masks = rows.groupBy(failed.alias("failed")).agg(F.count(F.lit(1)).alias("n"))  # at most 2^rules rows
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(bits((r,))).cast("bigint").alias("bit"))
                                for r in POLICIES[policy]])).alias("r")
    return masks.select("failed", "n", rules).groupBy(F.col("r.rule").alias("rule")).agg(
        F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_failed_alone"))


def rated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measurements, failure bits and verdict under the current policy."""
    rows = ledger(documents(spark, data_dir))
    base = F.col("failures").bitwiseAND(F.lit(bits(BASE))) != 0
    return rows.select("doc_id", *[m for m in MEASURES if m != "n_lines"], "n_lines", "failures",
                       base.alias("base_failed"), passes().alias("kept"))
