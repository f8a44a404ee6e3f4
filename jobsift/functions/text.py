"""Text cleaning as Column expressions.

Cleaning order matters: lower-case, delete every character that is not an
ASCII letter or whitespace (so ``end-to-end`` becomes ``endtoend`` and
``don't`` becomes ``dont``), split into words, drop stop words, then replace
each remaining word by its lemma.  Lemmas are not filtered for stop words a
second time.

All of it is built from JVM-side functions (regular expressions and
higher-order array functions), so no row leaves the JVM.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's str.isspace() characters, as a regex character-class body that Java
# (Spark) and RE2 (DuckDB) both read: tab to CR, U+001C-U+001F, space, U+0085,
# U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITESPACE_CLASS = (
    r"\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

NOT_WHITESPACE = f"[^{WHITESPACE_CLASS}]"
# Most characters are letters or spaces, which the first class tells quickly;
# only the others are looked up among all whitespace characters.
NOT_LETTER_OR_WHITESPACE = f"[^a-z ](?<![{WHITESPACE_CLASS}])"
LEADING_OR_TRAILING_WHITESPACE = f"^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$"
WORD = "[a-z]+"


def has_text(c: Column) -> Column:
    """True when ``c`` is non-null and holds a non-whitespace character."""
    return F.coalesce(c.rlike(NOT_WHITESPACE), F.lit(False))


def is_blank(c: Column) -> Column:
    """True when ``c`` is null or made only of whitespace (never null)."""
    return ~has_text(c)


def strip_whitespace(c: Column) -> Column:
    """Remove leading and trailing whitespace (all Unicode whitespace)."""
    return F.regexp_replace(c, LEADING_OR_TRAILING_WHITESPACE, "")


def normalize_text(c: Column) -> Column:
    """Lower-case, then delete every character but ``a-z`` and whitespace.

    Whitespace is kept as it is, not collapsed.  Null stays null.
    """
    return F.regexp_replace(F.lower(c), NOT_LETTER_OR_WHITESPACE, "")


def tokenize(normalized: Column) -> Column:
    """The maximal runs of ``a-z`` in normalized text, in order."""
    return F.regexp_extract_all(normalized, F.lit(WORD), 0)


def lookup(table: Mapping[str, str]) -> Callable[[Column], Column]:
    """A function from a word column to its value in ``table``, null if it has none.

    Spark searches a map entry by entry, so the words are spread by their CRC32
    over as many small maps as there are words.  The maps travel as one JSON
    text that the optimizer parses once into a constant.
    """
    size = max(1, len(table))
    maps: list[dict[str, str]] = [{} for _ in range(size)]
    for word in sorted(table):
        maps[zlib.crc32(word.encode("utf-8")) % size][word] = table[word]
    constant = F.from_json(F.lit(json.dumps(maps)), "array<map<string,string>>")
    return lambda word: F.try_element_at(F.get(constant, F.crc32(word) % size), word)


def remove_stop_words(tokens: Column, words: Iterable[str]) -> Column:
    """Drop tokens listed in ``words``; order and repeats are kept.

    The list is held in the plan; see :func:`lookup`.
    """
    found = lookup({w: "" for w in words})
    return F.filter(tokens, lambda t: found(t).isNull())


def lemmatize(tokens: Column, lexicon: Mapping[str, str]) -> Column:
    """Replace each token found in ``lexicon`` by its lemma."""
    lemma = lookup(lexicon)
    return F.transform(tokens, lambda t: F.coalesce(lemma(t), t))


def join_tokens(tokens: Column) -> Column:
    """Words joined by single spaces; an empty list gives ''."""
    return F.array_join(tokens, " ")


def clean_tokens(c: Column, stop_words: Iterable[str], lexicon: Mapping[str, str]) -> Column:
    """Normalize, tokenize, drop stop words and lemmatize ``c``."""
    return lemmatize(remove_stop_words(tokenize(normalize_text(c)), stop_words), lexicon)


def clean_text(c: Column, stop_words: Iterable[str], lexicon: Mapping[str, str]) -> Column:
    """The cleaned text of ``c``: cleaned tokens joined by single spaces."""
    return join_tokens(clean_tokens(c, stop_words, lexicon))


def words_of(clean: Column) -> Column:
    """Split cleaned text back into its words ('' gives an empty list)."""
    return F.regexp_extract_all(clean, F.lit(WORD), 0)
