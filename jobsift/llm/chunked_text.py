"""Tokenizing long texts through a table of their chunks between spaces.

Byte-level BPE with the usual split pattern never joins a space or line end to
the characters before it, so a text's ids are those of its chunks in order, each
taken with the white space in front of it.  Chunks repeat a lot; each distinct
one is tokenized once and looked up from then on.  The one exception, a run of
white space that a chunk border would cut, is recognized and cut elsewhere.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable

#: White space other than the two characters that texts are cut at.
OTHER_SPACE = [c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n"]
#: A border that is right for any text: a space alone between two words.
SAFE_BORDER = re.compile(r"(?<=\S) (?=\S)")
#: Marks that often follow a word directly; the split pattern makes each a word of its own there.
MARKS = ".,;:!?"


def pack(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


class Chunks(dict):
    """Packed ids of chunks: those that followed a space without it, those that followed a line end with it."""

    def __init__(self, tokenize: Callable[[str], list[int]]):
        super().__init__()
        self.tokenize = tokenize
        self.marks = {mark: pack(tokenize(mark)) for mark in MARKS}

    def __missing__(self, chunk: str) -> bytes:
        if chunk[-1:] in self.marks and chunk[:-1].isalpha():
            ids = self[chunk[:-1]] + self.marks[chunk[-1]]
        else:
            ids = pack(self.tokenize(chunk if chunk[:1] == "\n" else " " + chunk))
        self[chunk] = ids
        return ids


class ChunkedTokenizer:
    """Ids of whole texts, as little-endian unsigned 32-bit integers.

    ``tokenize`` gives the ids of a string.  ``special`` is a string that the
    vocabulary holds as one token, ``special_id``; it is cut out first.  Known
    chunks are forgotten between texts once there are more than ``limit``.
    """

    def __init__(self, tokenize: Callable[[str], list[int]], special: str, special_id: int, limit: int = 1_000_000):
        self.tokenize = tokenize
        self.special = special
        self.special_id = pack([special_id])
        self.limit = limit
        self.chunks = Chunks(tokenize)

    def encode(self, text: str | None) -> bytes:
        """The text's ids; a null text has none."""
        if not text:
            return b""
        if len(self.chunks) > self.limit:
            self.chunks.clear()
        if self.special in text:
            return self.special_id.join(map(self._encode_plain, text.split(self.special)))
        return self._encode_plain(text)

    def _encode_plain(self, text: str) -> bytes:
        chunks = text.replace("\n", " \n").split(" ")
        # As many words as chunks, and no other white space: every border stands alone between two words.
        if len(chunks) != len(text.split()) or any(space in text for space in OTHER_SPACE):
            chunks = SAFE_BORDER.split(text)
        return pack(self.tokenize(chunks[0])) + b"".join(map(self.chunks.__getitem__, chunks[1:]))
