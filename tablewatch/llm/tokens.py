"""Token ids of texts by a tokenizer file of the ``tokenizers`` library.

Calling the library on whole texts spends most of its time on words that it
has seen before. :class:`WordEncoder` asks it once for each distinct word and
joins the stored ids; words outside plain Latin letters go through the
library's full pipeline, so the ids are the same.
"""

from __future__ import annotations

import struct

import regex
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: Parts of a word: elisions, letter runs, single digits, runs of other signs.
PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Words whose lower-casing is one to one and whose composition is final.
PLAIN = regex.compile(r"[!-~\u00a1-\u012f]*")

#: Signs that often end a word and are a part of their own.
MARKS = frozenset(".,;:!?")


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte of a UTF-8 text in the vocabulary."""
    level, found = ByteLevel(add_prefix_space=False, use_regex=False), {}
    starts = [*range(0x180, 0x800, 64), 0x800, *range(0x1000, 0x10000, 0x1000), *range(0x10000, 0x110000, 0x30000)]
    for c in map(chr, [*range(0x180), *starts, 0x10FFFF]):
        found |= dict(zip(c.encode(), level.pre_tokenize_str(c)[0][0], strict=True))
    return found


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _Kept(dict):
    """A cache of two generations: when it is full, only what is asked for
    again is carried over."""

    def __init__(self, make, limit: int):
        self.make, self.limit, self.old = make, limit, {}

    def __missing__(self, key: str) -> bytes:
        if len(self) >= self.limit:
            self.old = dict(self)
            self.clear()
        value = self.old.get(key)
        if value is None:
            value = self.make(key)
        self[key] = value
        return value


class WordEncoder:
    """Encodes texts with the lower-casing word tokenizer stored at ``path``."""

    def __init__(self, path: str, limit: int = 800_000):
        self.full = Tokenizer.from_file(path)
        self.full.encode_special_tokens = True  # their strings in a text are ordinary text
        self.model, self.letters = self.full.model, byte_letters()
        self.words, self.parts = _Kept(self._word, limit), _Kept(self._part, limit)

    def _part(self, part: str) -> bytes:
        letters = part.encode().decode("latin-1").translate(self.letters)
        return _packed([t.id for t in self.model.tokenize(letters)])

    def _word(self, word: str) -> bytes:
        if not word.isascii() and not PLAIN.fullmatch(word):
            return _packed(self.full.encode(word, add_special_tokens=False).ids)
        word = word.lower()
        if word.isalpha():
            return self.parts[word]
        if word[-1:] in MARKS and word[:-1].isalpha():
            return self.parts[word[:-1]] + self.parts[word[-1]]
        return b"".join(map(self.parts.__getitem__, PARTS.findall(word)))

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))
