"""Token ids of whole texts with a byte-level BPE vocabulary of the
``tokenizers`` library.

The library spends most of its time finding words it has met before. Here the
ids of each space-separated stretch are kept for reuse, and its model is asked
only for new words.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import regex
from tokenizers import Tokenizer

#: How byte-level vocabularies cut a text into words before merging.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Stretches kept at most, and as many words.
KEPT_STRETCHES = 250_000


def byte_letters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary:
    visible Latin-1 characters for themselves, the others from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class _Stretches(dict):
    """Ids, as bytes, of stretches of text that follow a space.

    They are kept from their second time on, so that the many that a corpus
    holds once take no place, and then stay. Others are encoded again each
    time once there are ``kept``.
    """

    def __init__(self, merged, stretch, kept: int):
        super().__init__()
        self.kept, self.met = kept, bytearray(1 << 22)  # a mark for the hash of each one met
        self.merged, self.stretch = merged, stretch
        self.marks = {c: stretch(c) for c in ".,"}

    def __missing__(self, text: str) -> bytes:
        if text.isascii() and text.isalpha():
            ids = self.merged("\u0120" + text)  # U+0120 is the letter for a space
        elif text[-1:] in self.marks and text[:-1].isalpha():
            ids = self[text[:-1]] + self.marks[text[-1]]
        else:
            ids = self.stretch(" " + text)
        if len(self) < self.kept and len(text) < 64:
            mark = hash(text) & 0x3FFFFF
            if self.met[mark]:
                self[text] = ids
            self.met[mark] = 1
        return ids


class TextEncoder:
    """Encodes texts as ``Tokenizer.encode(text, add_special_tokens=False)``
    does, into little-endian unsigned 32-bit ids.

    Strings of added tokens inside a text become their ids, as in the library.
    The file must hold a byte-level BPE model without a normalizer. Fewer
    ``kept`` stretches and words take less memory and more time.
    """

    def __init__(self, path: str, kept: int = KEPT_STRETCHES):
        with open(path, encoding="utf-8") as file:
            text = file.read()
        spec = json.loads(text)
        before = spec["pre_tokenizer"] or {}
        if (spec["model"]["type"], before.get("type"), spec["normalizer"]) != ("BPE", "ByteLevel", None) or (
                before.get("add_prefix_space") or not before.get("use_regex", True)):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self.model = Tokenizer.from_str(text).model
        self.added = {t["content"]: np.uint32(t["id"]).tobytes() for t in spec["added_tokens"]}
        self.added_pattern = re.compile("|".join(map(re.escape, sorted(self.added, key=len, reverse=True)))) if self.added else None
        self.letters = dict(enumerate(byte_letters()))
        self.as_bytes = [np.uint32(i).tobytes() for i in range(1 + max(spec["model"]["vocab"].values()))]
        self.words = regex.compile(WORD_PATTERN)
        self.crowded = re.compile(r"\s \s|\s \Z")
        self.known: dict[str, bytes] = {}
        self.kept = kept
        self.stretches = _Stretches(self._merged, self._stretch, kept)

    def _merged(self, letters: str) -> bytes:
        """Ids of one word that is written in the letters of its bytes."""
        as_bytes = self.as_bytes
        return b"".join([as_bytes[t.id] for t in self.model.tokenize(letters)])

    def _stretch(self, text: str) -> bytes:
        known, out = self.known, []
        for word in self.words.findall(text):
            ids = known.get(word)
            if ids is None:
                ids = self._merged(word.encode().decode("latin-1").translate(self.letters))
                if len(known) < self.kept and len(word) < 64:
                    known[word] = ids
            out.append(ids)
        return b"".join(out)

    def _plain(self, text: str) -> bytes:
        if self.crowded.search(text):  # here a space may belong to the white space before it
            return self._stretch(text)
        first, *rest = text.split(" ")
        return self._stretch(first) + b"".join(map(self.stretches.__getitem__, rest))

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text`` as bytes, four for each; none for a null text."""
        if not text:
            return b""
        if self.added_pattern and self.added_pattern.search(text):
            out, at = [], 0
            for match in self.added_pattern.finditer(text):
                out += [self._plain(text[at:match.start()]), self.added[match[0]]]
                at = match.end()
            return b"".join([*out, self._plain(text[at:])])
        return self._plain(text)


@lru_cache(maxsize=2)
def text_encoder(path: str, kept: int = KEPT_STRETCHES) -> TextEncoder:
    """The encoder of a tokenizer file, loaded once in each Python worker."""
    return TextEncoder(path, kept)
