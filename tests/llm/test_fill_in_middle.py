"""Fill-in-the-middle examples against a plain restatement."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shopflow.llm import fill_in_middle as fim


def plain(doc_id, text: str | None) -> tuple:
    """n, form, prefix and middle lengths, and the output."""
    text = text or ""
    units, drawn = re.findall(r"[A-Za-z]+|[^A-Za-z]", text), hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(drawn[8 * k:8 * k + 8], 16) for k in range(4)]
    a, b = sorted(draw % (len(units) + 1) for draw in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@given(st.text(st.sampled_from("ab Z1\n[`{@é漢🙂")))
def test_boundaries_of_short_texts(text):
    check_boundaries(text)


@pytest.mark.parametrize("text", [
    "a" * 200_000, "1" * 200_000, "a1" * 70_000, "word " * 40_000, "é" * 65_535 + "ab", "a" * 65_535 + "bc1", "1" * 65_536 + "a",
    "".join(random.Random(5).choices("ab1", k=150_000)), "a" * 70_000 + "." * 70_000 + "b. " * 30_000])
def test_boundaries_of_long_texts(text):
    check_boundaries(text)


def check_boundaries(text: str) -> None:
    want = [0, *(m.end() for m in re.finditer(r"[A-Za-z]+|[^A-Za-z]", text))]
    found = fim.Boundaries.of(text)
    assert len(found) == len(want) - 1
    step = max(1, len(want) // 500)
    for k in {*range(0, len(want), step), *range(max(0, len(want) - 3), len(want))}:
        assert found.select(k) == want[k]


def test_containers_take_the_smallest_form():
    kinds = {name: type(fim.Boundaries.of(text).containers[0]).__name__ for name, text in {
        "few": "a" * 100 + " " + "b" * 100, "runs": "." * 5000, "scattered": "".join(random.Random(1).choices("ab.", k=60_000))}.items()}
    assert kinds == {"few": "ListContainer", "runs": "RunContainer", "scattered": "BitContainer"}
