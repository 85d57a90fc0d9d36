"""Encoding, byte planes, packing and token totals against the tokenizers library itself."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shopflow.llm import bpe_fragments, corpus, packing, token_planes
from shopflow.llm.encoding import Recent, TextEncoder, tokenizer_file

BYTES, WORD_ENDS = (tokenizer_file(f) for f in ("byte_bpe_50k.json", "word_bpe_49k.json"))
ENCODERS = {p: (Tokenizer.from_file(p), TextEncoder(p)) for p in (BYTES, WORD_ENDS)}
CODER = bpe_fragments.FragmentCoder(BYTES)
TEXTS = st.text() | st.lists(st.sampled_from([" ", "  ", "\n", "\t", "\x1c", "\x85", "the", "İ", "ß", "²", "é", "'s", "'", "1",
                                              ".", "漢", "<|endoftext|>", "<|startoftext|>"])).map("".join)


def ids_of(path: str, text: str | None) -> bytes:
    return np.array(ENCODERS[path][0].encode(text or "", add_special_tokens=False).ids, "<u4").tobytes()


@settings(max_examples=400, deadline=None)
@given(TEXTS)
def test_ids_equal_the_library(text):
    for path, (_, encoder) in ENCODERS.items():
        assert encoder.encode(text) == ids_of(path, text)
    assert CODER.encode(text) == ids_of(BYTES, text)
    ids = np.frombuffer(CODER.encode(text), "<u4").tolist()
    assert CODER.decode(CODER.encode(text)) == ENCODERS[BYTES][0].decode(ids, skip_special_tokens=False)


@settings(max_examples=200, deadline=None)
@given(st.lists(TEXTS | st.sampled_from(["end. End", " the.\n", "the   the", "the's the'", ""]), max_size=8))
def test_texts_encoded_together_have_the_ids_of_each(texts):
    for path, (_, encoder) in ENCODERS.items():
        assert encoder.encode_all(pa.array(texts, pa.string())) == [ids_of(path, text) for text in texts]


def test_a_word_that_texts_share_is_looked_up_once(monkeypatch):
    encoder, seen = TextEncoder(BYTES), []
    monkeypatch.setattr(encoder, "_word", lambda word, original=encoder._word: seen.append(word) or original(word))
    encoder.encode_all(pa.array(["a shared word"] * 50))
    assert sorted(w for w in seen if w != "a") == ["shared", "word"]


def test_parts_hold_every_row_and_about_the_size_asked_for():
    batch = pa.RecordBatch.from_pydict({"n": list(range(9)), "text": ["", "ab", "c" * 25, "", "d", "e" * 9, "", "f" * 4, ""]})
    found = [part["n"].to_pylist() for part in corpus.parts(iter([batch, batch.slice(0, 0)]), size=10)]
    assert found == [[0, 1], [2, 3, 4], [5, 6], [7, 8]]


def test_fragments_are_cut_at_pairs_that_no_token_holds():
    vocabulary = CODER.tokenizer.get_vocab()
    for word in ("Ġthough", "xqĠ1Ġzvv;Q"):
        parts = CODER.fragments(word)
        assert "".join(parts) == word
        assert not any(a[-1] + b[0] in token for a, b in zip(parts, parts[1:]) for token in vocabulary)
        assert all(any(a + b in token for token in vocabulary) for part in parts for a, b in zip(part, part[1:]))


def test_recent_entries_survive_and_old_ones_go():
    recent = Recent(2)
    for n in range(10):
        recent.put(n, n)
        assert recent.get(0) == 0
    assert recent.get(3) is None and len(recent.new) + len(recent.old) <= 4


def test_planes_are_inverse():
    ids = np.random.default_rng(1).integers(0, 1 << 32, 999, np.uint32).tobytes()
    assert token_planes.from_planes(token_planes.to_planes(ids)) == ids
