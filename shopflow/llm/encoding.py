"""Tokenising whole texts with a public BPE file at a bounded cost per distinct word.

Most words of a corpus repeat.  A text is cut where no token can cross (a single space
between two words), each distinct piece is encoded once per Python worker, and the ids
are joined.  The ids equal those of ``Tokenizer.encode(text, add_special_tokens=False)``.
"""

from __future__ import annotations

import functools
import json
import os
import string
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

# The split pattern that byte-level BPE applies when its file names none.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Below this code point, letters, digits and lower case mean the same in every library version.
END_OF_LATIN = "ɐ"
SINGLE_SPACE = regex.compile(r"(?<=\S) (?=\S)")


def byte_chars() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Recent:
    """A dictionary of at most ``2 * size`` entries that forgets those not used lately."""

    def __init__(self, size: int):
        self.size, self.new, self.old = size, {}, {}

    def get(self, key):
        value = self.new.get(key)
        if value is None and (value := self.old.get(key)) is not None:
            self.put(key, value)
        return value

    def put(self, key, value) -> None:
        if len(self.new) >= self.size:
            self.old, self.new = self.new, {}
        self.new[key] = value


class TextEncoder:
    """Whole texts to token ids, as little-endian unsigned 32-bit integers in ``bytes``."""

    def __init__(self, path: str, remember: int = 600_000):
        self.tokenizer = Tokenizer.from_file(path)
        spec = json.loads(self.tokenizer.to_str())
        steps = spec["pre_tokenizer"].get("pretokenizers", [spec["pre_tokenizer"]])
        split = next((s["pattern"]["Regex"] for s in steps if s["type"] == "Split"), BYTE_LEVEL_PATTERN)
        normal = spec["normalizer"] or {}
        self.lower = "Lowercase" in [s["type"] for s in normal.get("normalizers", [normal]) if s]
        self.pattern = regex.compile(split)
        # Byte-level pieces take the space before them along.
        self.space = " " if split == BYTE_LEVEL_PATTERN else ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.at_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        # What may follow a word's letters as one piece of its own; a special token holds none of it.
        self.marks = "".join(set(string.punctuation).difference(*self.special)) if self.space else ""
        self.chars = byte_chars()
        self.before = self._in_vocabulary(self.space)
        self.model = self.tokenizer.model
        self.words, self.others = Recent(remember), Recent(remember // 8)

    def encode(self, text: str) -> bytes:
        """Ids of the whole text; an empty text has none."""
        if not text:
            return b""
        first, *rest = text.split(" ")
        if first[-1:].isspace() or not first and rest and not rest[0]:
            return self._spaced(text)
        ids, i = list(map(self.words.new.get, rest)), -1
        for _ in range(ids.count(None)):
            i = ids.index(None, i + 1)
            word = rest[i]
            # A space next to other white space is no safe cut.
            if not word and i < len(rest) - 1 or word[:1].isspace() or word[-1:].isspace():
                return self._spaced(text)
            ids[i] = self._word(word)
        return self._chunk(first) + b"".join(ids)

    def encode_all(self, texts: pa.Array) -> list[bytes]:
        """Ids of each whole text, as :meth:`encode` gives them; a word that the texts share is looked up once."""
        parts = pc.split_pattern(texts, " ")
        starts, coded = parts.offsets.to_numpy(), parts.values.dictionary_encode()
        words, places = coded.dictionary.to_numpy(zero_copy_only=False), coded.indices.to_numpy().copy()
        ids, odd = list(map(self.words.new.get, words)), []
        for i in [i for i, known in enumerate(ids) if known is None]:
            word = words[i]
            # A space next to other white space is no safe cut.
            if not word or word[0].isspace() or word[-1].isspace():
                odd.append(i)
            else:
                ids[i] = self._word(word)
        alone = set(np.searchsorted(starts, np.flatnonzero(np.isin(places, odd)), side="right") - 1) if odd else set()
        # No space comes before a text's first word.
        firsts = [self._chunk(word) for word in words[places[starts[:-1]]]]
        places[starts[:-1]] = len(words) + np.arange(len(texts))
        _, ends, joined = pa.array(ids + firsts, pa.large_binary()).take(pa.array(places)).buffers()
        at, joined = np.frombuffer(ends, np.int64)[starts].tolist(), memoryview(joined or b"")
        return [self.encode(texts[i].as_py()) if i in alone else bytes(joined[at[i]:at[i + 1]]) for i in range(len(texts))]

    def _spaced(self, text: str) -> bytes:
        """The same for texts with runs of white space, cut at the single spaces only."""
        first, *rest = SINGLE_SPACE.split(text)
        return self._chunk(first) + b"".join([self._word(w) for w in rest])

    def _word(self, word: str) -> bytes:
        """Ids of ``word`` after a space."""
        ids = self.words.get(word)
        if ids is None:
            plain = word.lower() if self.lower else word
            if plain.isascii() and plain.isalpha():
                ids = self._merge(self.before + plain)
            elif plain.isalpha() and max(word) < END_OF_LATIN:
                ids = self._merge(self._in_vocabulary(self.space + plain))
            elif (letters := word.rstrip(self.marks)) != word and letters.isalpha() and max(letters) < END_OF_LATIN:
                ids = self._word(letters) + self._piece(word[len(letters):])
            else:
                ids = self._chunk(" " + word)
            self.words.put(word, ids)
        return ids

    def _chunk(self, chunk: str) -> bytes:
        if not chunk:
            return b""
        if not any(s in chunk for s in self.special):
            return self._ordinary(chunk)
        parts = self.at_special.split(chunk)
        return b"".join([self.special[p].to_bytes(4, "little") if i % 2 else self._ordinary(p)
                         for i, p in enumerate(parts)])

    def _ordinary(self, chunk: str) -> bytes:
        if chunk and max(chunk) < END_OF_LATIN:
            found = self.pattern.findall(chunk.lower() if self.lower else chunk)
            return b"".join([self._piece(p) for p in found])
        if self.tokenizer.normalizer is not None:
            chunk = self.tokenizer.normalizer.normalize_str(chunk)
        return b"".join([self._merge(p) for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(chunk)])

    def _piece(self, piece: str) -> bytes:
        word = piece.removeprefix(self.space)
        if word.isalpha() and len(word) + len(self.space) == len(piece):
            return self._word(word)
        ids = self.others.get(piece)
        if ids is None:
            ids = self._merge(self._in_vocabulary(piece))
            self.others.put(piece, ids)
        return ids

    def _in_vocabulary(self, piece: str) -> str:
        """The characters that stand for the piece's bytes."""
        return piece.encode().decode("latin-1").translate(self.chars)

    def _merge(self, piece: str) -> bytes:
        return array("I", [t.id for t in self.model.tokenize(piece)]).tobytes()


@functools.cache
def text_encoder(path: str) -> TextEncoder:
    """One encoder for each file and Python worker, so what it remembers serves all its tasks."""
    return TextEncoder(path)
