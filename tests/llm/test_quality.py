"""Quality rules, the quality classifier and personal data against plain restatements."""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from shopflow.llm import personal_data, quality_model


def measures(text: str | None) -> tuple:
    text = text or ""
    words = [w for w in re.split(r"[ \t-\r]+", text) if w]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = {w: windows.count(w) for w in set(windows)} if len(windows) < 5000 else {}
    for w in windows if not seen else ():
        seen[w] = seen.get(w, 0) + 1
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\f\r")]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_classifier_on_documents_held_out(spark):
    found = quality_model.scored_documents(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    labels = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "labels.parquet"))
    rows = found.filter("held_out").join(labels, "doc_id").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert len(good) > 50 and len(bad) > 5
    assert np.mean([g > b for g in good for b in bad]) > 0.97
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95


def plain_spans(text: str) -> list[tuple]:
    """The pattern spans as their expressions define them."""
    n_digits = lambda s: len(re.sub("[^0-9]", "", s))
    digits = lambda s: re.sub("[^0-9]", "", s)
    luhn = lambda s: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits(s)))) % 10 == 0
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= n_digits(s) <= 19 and luhn(s)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= n_digits(s) <= 15),
    }
    return [(kind, *m.span()) for kind, (pattern, right) in kinds.items() for m in re.finditer(pattern, text) if right(m[0])]


@given(st.lists(st.sampled_from(["4111111111111111", "1", "0", "255", "256", ".", "@", "-", " ", "+", "(", ")", "a", "a.b", "é", "٣", "\n"]))
       .map("".join))
def test_pattern_spans(text):
    assert personal_data.pattern_spans(text) == plain_spans(text)


def test_long_runs_take_linear_time():
    for run in ("1" * 300_000, "a" * 300_000 + "@", "1." * 100_000, "+1" + "-" * 300_000, "a@" * 100_000, "a1" * 100_000):
        personal_data.spans(run, np.ones(personal_data.TRAITS + 1))


def test_classifier_tells_credentials_from_other_words():
    """Counts are made up: known forms near key words, and words that only mix letters and digits."""
    weights = personal_data.train({0b0111_1111: 90, 0b0001_1001: 30, 0b0100_0000: 200, 0b1000_0000: 80, 0b0000_1000: 20})
    verdict = lambda mask: sum(w for n, w in enumerate(weights[:-1]) if mask >> n & 1) + weights[-1] > 0
    assert verdict(0b0111_1111) and verdict(0b0001_1001) and not verdict(0b0100_0000) and not verdict(0b0000_1000)
