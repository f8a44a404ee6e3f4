"""Terms of texts, taken from their UTF-8 bytes.

Letters are lower-cased only from A to Z and every byte of other scripts belongs
to a term, so terms can be cut from bytes without decoding them.
"""

from __future__ import annotations


def _table(digits: bool) -> bytes:
    """Maps each byte to itself, to its lower case, or to a space where it separates terms."""

    def mapped(byte: int) -> int:
        letter = chr(byte).isascii() and chr(byte).isalpha()
        if letter or byte >= 0x80 or digits and chr(byte).isdigit():
            return ord(chr(byte).lower()) if letter else byte
        return 0x20

    return bytes(map(mapped, range(256)))


LETTERS = _table(digits=False)
LETTERS_AND_DIGITS = _table(digits=True)


def terms(text: bytes | None, table: bytes) -> list[bytes]:
    """The terms of a text in order, with repeats; null has none."""
    return text.translate(table).split() if text else []
