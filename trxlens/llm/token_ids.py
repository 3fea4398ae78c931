"""Token ids of texts by a byte-level BPE tokenizer, with each distinct word encoded once per worker.

A byte-level tokenizer never merges across a single space between two
non-blank characters, so a text's ids are the ids of its space-separated words
put together. Most words of a corpus repeat, which makes a word table several
times faster than encoding whole texts; texts with other white space next to a
space are cut only where that rule holds. Added tokens such as an end mark are
found in the text before anything else, as the tokenizer does.
"""

from __future__ import annotations

import functools
import os
import re
from array import array

import numpy as np
import regex
from tokenizers import Tokenizer

END_ID = 2
ID_TYPE = np.dtype("<u4")
_CUT = re.compile(r"(?<=\S) (?=\S)")
# How byte-level BPE splits text into units before merging.
_UNITS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_letters() -> dict[int, str]:
    """The printable character by which byte-level BPE writes each byte."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class _Blank(Exception):
    """A word with white space at its ends: the text needs the careful cut."""


class WordTable(dict):
    """Ids of ``space + word`` by word, as little-endian 32-bit integers, filled on demand.

    ``limit`` bounds the number of entries; a full table starts afresh.
    """

    def __init__(self, tokenizer: Tokenizer, limit: int = 1_500_000):
        super().__init__()
        self.tokenizer, self.limit = tokenizer, limit
        self.merge, self.letters = tokenizer.model.tokenize, _byte_letters()
        self.marks: dict[str, bytes] = {}  # ids of short units without a space, such as a full stop

    def encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def unit(self, unit: str) -> bytes:
        """The ids of what the tokenizer's splitting rule keeps together."""
        if len(unit) > 2:
            return self._merged(unit)
        found = self.marks.get(unit)
        if found is None:
            if len(self.marks) >= 10_000:
                self.marks.clear()
            found = self.marks[unit] = self._merged(unit)
        return found

    def _merged(self, unit: str) -> bytes:
        shown = unit.encode().decode("latin-1").translate(self.letters)
        return array("I", [t.id for t in self.merge(shown)]).tobytes()

    def __missing__(self, word: str) -> bytes:
        if word.isalpha():
            ids = array("I", [t.id for t in self.merge("Ġ" + word)]).tobytes() if word.isascii() else self.unit(" " + word)
        elif not word or word[0].isspace() or word[-1].isspace():
            raise _Blank
        else:
            ids = b"".join([self[u[1:]] if u[0] == " " and len(u) > 1 and u[1:] != word else self.unit(u) for u in _UNITS.findall(" " + word)])
        if len(self) >= self.limit:
            self.clear()
        self[word] = ids
        return ids


class TextEncoder:
    """Encodes whole texts; the result equals the tokenizer's own on the whole text."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.words = WordTable(self.tokenizer)
        added = self.tokenizer.get_added_tokens_decoder()
        self.added = {t.content: array("I", [i]).tobytes() for i, t in added.items()}
        self.cut_added = re.compile(f"({'|'.join(map(re.escape, sorted(self.added, key=len, reverse=True)))})")
        # Tokens that look at what is around them or match normalised text are left to the tokenizer.
        self.exact = not any(t.lstrip or t.rstrip or t.single_word or t.normalized for t in added.values())

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        if not self.exact:
            return self.words.encode(text)
        for token in self.added:
            if token in text:
                return b"".join([self.added.get(part) or self._ordinary(part) for part in self.cut_added.split(text)])
        return self._ordinary(text)

    def _ordinary(self, text: str) -> bytes:
        """The ids of a text without added tokens."""
        if not text:
            return b""
        first, _, rest = text.partition(" ")
        if not rest:
            return self.words.encode(text)
        try:
            if not first or first[-1].isspace():
                raise _Blank
            return self.words.encode(first) + b"".join(map(self.words.__getitem__, rest.split(" ")))
        except _Blank:
            first, *rest = _CUT.split(text)
            return self.words.encode(first) + b"".join([self._part(p) for p in rest])

    def _part(self, part: str) -> bytes:
        return self.words[part] if part.isalpha() else self.words.encode(" " + part)


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The encoder of this worker process, kept between tasks."""
    return TextEncoder(path)
