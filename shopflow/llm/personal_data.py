"""Personal data found by patterns and by a classifier that needs no labelled data.

E-mail addresses, IP addresses, card and phone numbers are found by pattern and always count.
Credentials have no fixed form: any word with letters and digits may be one.  Several weak labelers
(known forms, a gazetteer of key words, the context, the look of the word) vote on each such word.
Expectation-maximisation estimates how reliable each labeler is and how likely each word is a
credential, and those likelihoods train the span classifier that decides.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.corpus import documents, slices

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# No quantifier gives back what it took, so long runs of digits cost linear time.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
NOT_DIGITS = re.compile(r"[^0-9]+")

WORD = re.compile(r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{8,}+")
# Access key ids, repository tokens, signed web tokens, and long hexadecimal values.
KNOWN_FORM = re.compile(r"AKIA[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36}|eyJ[A-Za-z0-9_-]{16,}|[0-9a-f]{16,}")
KEY_WORD = re.compile(r"(?i)password|passwd|pwd|secret|token|api.?key|access.?key|private.?key|credential|auth")
ASSIGNED = re.compile(r"[=:]\s?[\"']?\Z")
LABELERS = 4
TRAITS = 8  # labelers first, then traits that do not vote


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    total = sum(map(int, digits[::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < m.start():
            end = m.end()
            yield start, end


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """The spans found by pattern, by kind, then start."""
    found = [("email", *span) for span in emails(text)] if "@" in text else []
    if DIGIT.search(text):
        found += [("ip", *m.span()) for m in IP.finditer(text)
                  if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
        for m in CARD.finditer(text):
            digits = NOT_DIGITS.sub("", m[0])
            if 16 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *m.span()))
        if "+" in text:
            found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(NOT_DIGITS.sub("", m[0])) <= 15]
    return found


def candidates(text: str, found: list[tuple[str, int, int]]) -> Iterator[tuple[int, int, int]]:
    """Words that may be credentials: start, end, and a bit for every vote and trait."""
    if not DIGIT.search(text):
        return
    taken = sorted((start, end) for _, start, end in found)
    at = 0
    for m in WORD.finditer(text):
        word, (start, end) = m[0], m.span()
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        n_digits = len(word) - len(DIGIT.sub("", word))
        if not n_digits or n_digits == len(NOT_DIGITS.sub("", word)) == len(word) or word.upper() == word.lower() \
                or at < len(taken) and taken[at][0] < end:
            continue
        before = text[max(0, start - 24):start]
        traits = (KNOWN_FORM.fullmatch(word), KEY_WORD.search(before), ASSIGNED.search(before),
                  4 * n_digits >= len(word) and len(re.findall(r"[0-9]+", word)) >= 3,
                  len(word) >= 16, len(word) >= 32, word.islower(), not word.isalnum())
        yield start, end, sum(1 << n for n, t in enumerate(traits) if t)


def _traits(masks: np.ndarray, n: int) -> np.ndarray:
    return (masks[:, None] >> np.arange(n) & 1).astype(float)


def estimate(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """How likely each pattern of votes marks a credential, by expectation-maximisation.

    A labeler is held to vote on at least 30 % of the credentials and on at most 10 % of other
    words; otherwise two kinds of credential could pass for the two classes.
    """
    likely = np.clip(votes.mean(axis=1), 0.05, 0.95)
    for _ in range(rounds):
        weight = np.stack([likely * counts, (1 - likely) * counts])
        share = (weight.sum(axis=1) + 1) / (counts.sum() + 2)
        rates = (weight @ votes + 0.5) / (weight.sum(axis=1, keepdims=True) + 1)
        rates = np.stack([np.clip(rates[0], 0.3, 0.99), np.clip(rates[1], 0.001, 0.1)])
        log = np.log(rates) @ votes.T + np.log(1 - rates) @ (1 - votes).T + np.log(share)[:, None]
        likely = 1 / (1 + np.exp(log[1] - log[0]))
    return likely


def train(masks: dict[int, int]) -> np.ndarray:
    """Weights of the span classifier (the last is the intercept), from the count of each trait pattern."""
    if not masks:
        return np.array([0.0] * TRAITS + [-1.0])
    patterns, counts = np.array(list(masks)), np.array(list(masks.values()), float)
    likely = estimate(_traits(patterns, LABELERS), counts)
    x, w = np.column_stack([_traits(patterns, TRAITS), np.ones(len(patterns))]), np.zeros(TRAITS + 1)
    share = counts / counts.sum()
    for _ in range(50):  # Newton steps of a ridge-penalised logistic regression
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (share * (p - likely)) + 1e-3 * w
        w -= np.linalg.solve((x.T * (share * p * (1 - p))) @ x + 1e-3 * np.eye(len(w)), slope)
    return w


def classifier(docs: DataFrame) -> np.ndarray:
    """Learn the span classifier from all candidate words of ``docs``; only counts per pattern are gathered."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()
        for (texts,) in slices(batches):
            for text in texts:
                seen.update(mask for *_, mask in candidates(text, pattern_spans(text)))
        yield pa.record_batch([pa.array(list(seen), pa.int64()), pa.array(list(seen.values()), pa.int64())], ["mask", "n"])

    counted = docs.select(F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, "mask BIGINT, n BIGINT")
    rows = counted.groupBy("mask").agg(F.sum("n").alias("n")).orderBy("mask").collect()  # at most 2^TRAITS rows
    return train({r.mask: r.n for r in rows})


def spans(text: str, weights: np.ndarray) -> tuple[list, list]:
    """The spans found by pattern, and those that the classifier adds, as (kind, start, end)."""
    found = pattern_spans(text)
    added = [("credential", start, end) for start, end, mask in candidates(text, found)
             if sum(w for n, w in enumerate(weights[:-1]) if mask >> n & 1) + weights[-1] > 0]
    return found, added


def redacted(text: str, weights: np.ndarray) -> str:
    """The text with each span replaced by its kind in angle brackets; spans that overlap become one."""
    out, end = [], 0
    for start, stop, kind in sorted((start, stop, kind) for found in spans(text, weights) for kind, start, stop in found):
        if start >= end:
            out += [text[end:start], f"<{kind}>"]
        end = max(end, stop)
    return "".join(out) + text[end:] if out else text


def redact(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` with all personal data in ``text`` replaced; other columns, null texts and repeated rows stay."""
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if t is None else redacted(t, weights) for t in batch.column(at).to_pylist()]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(run, docs.schema)


def find(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Spans of every whole text: counts by kind, a digest of those found by pattern, and all of them.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null or empty text has no
    spans; a null ``doc_id`` is kept, and repeated rows give repeated results.  A span is written
    ``kind:start:end`` in code points, its end exclusive.
    """
    def written(found: list[tuple[str, int, int]]) -> str:
        return ",".join(f"{kind}:{start}:{end}" for kind, start, end in found)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in slices(batches):
            found = [spans(t, weights) for t in texts]
            kinds = [Counter(kind for kind, *_ in base) for base, _ in found]
            yield pa.record_batch(
                [ids, *(pa.array([k[kind] for k in kinds], pa.int64()) for kind in KINDS),
                 pa.array([hashlib.sha256(written(base).encode()).hexdigest() for base, _ in found]),
                 pa.array([written(base + added) for base, added in found])],
                ["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"])

    rows = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    counts = ", ".join(f"n_{kind} BIGINT" for kind in KINDS)
    return rows.mapInArrow(run, f"doc_id BIGINT, {counts}, base_sha256 STRING, spans STRING")


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    docs = documents(spark, data_dir)
    return find(docs, classifier(docs))
