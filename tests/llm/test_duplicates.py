"""Line, near and exact de-duplication against plain restatements of their rules."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
import xxhash

from shopflow.llm import  simhash
from shopflow.operators.components import connected_components

SPACE = " \t\n\x0b\f\r"


def plain_fingerprint(text: str, k: int) -> int:
    words = [w for w in re.split(r"[ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)) if w]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + k]).encode(), 42) for i in range(max(1, len(words) - k + 1))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(ids, prints, max_bits):
    group = list(range(len(ids)))
    for i in range(len(ids)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= max_bits and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return [min((ids[j] for j in range(len(ids)) if group[j] == group[i] and ids[j] is not None), default=None) for i in range(len(ids))]


def clustered(n: int, seed: int) -> np.ndarray:
    """Distinct random fingerprints, most of them few bits from another."""
    rng, out = np.random.default_rng(seed), []
    for _ in range(n):
        near = bool(out) and rng.random() < 0.8
        value = out[rng.integers(len(out))] if near else int(rng.integers(0, 1 << 64, dtype=np.uint64))
        for bit in rng.choice(64, rng.integers(0, 7), replace=False) if near else ():
            value ^= 1 << int(bit)
        out.append(value)
    return np.array(sorted(set(out)), np.uint64)


@pytest.mark.parametrize("block, leaf, frontier", [(1 << 17, 64, 1 << 17), (16, 1, 8), (2, 1, 8)])
def test_trie_join_finds_all_links(spark, monkeypatch, block, leaf, frontier):
    monkeypatch.setattr(simhash, "LEAF_PAIRS", leaf)
    monkeypatch.setattr(simhash, "FRONTIER", frontier)
    x = clustered(400, 3)
    want = plain_components(x.tolist(), x.tolist(), 4)
    a, b = simhash.trie_links(x, None, 0, 4)
    root = dict(zip(a.tolist(), b.tolist()))
    assert [root.get(v, v) for v in x.tolist()] == want
    found = spark.createDataFrame([(int(v),) for v in x.view(np.int64)], "fingerprint BIGINT")
    roots = {r.node: r.root for r in connected_components(simhash.links(found, 4, block=block)).collect()}
    same = [roots.get(int(v), int(v)) for v in x.view(np.int64)]
    assert len(set(zip(same, want))) == len(set(same)) == len(set(want))
