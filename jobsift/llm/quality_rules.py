"""Line-first cleaning: judge each line, drop those that fail, then judge the document by what is left.

A line fails when it reads like

* marks rather than prose: symbols or repeated exclamation marks on many of its
  words, or thirty words and more without a single sentence mark (prose that is
  wrapped to a page's width has shorter lines);
* navigation: short entries strung together with separators;
* boilerplate: a short line holding a licence, cookie or copyright phrase.

Blank lines never fail.  A document is kept when it passes the base rules
(length and repetition) and no more than ``MAX_LOST`` of its words stood on
failed lines.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.llm.frames import map_values, read, with_text

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
SENTENCE_MARKS = ".!?:;…。？！؟۔।"
SEPARATORS = "|»›•·"
BOILERPLATE = (
    "licensed under", "all rights reserved", "copyright ©", "©", "terms of use", "terms of service",
    "privacy policy", "uses cookies", "accept cookies", "enable javascript", "click here", "sign up for",
)
#: Longest line, in words, that a boilerplate phrase can condemn.
BOILERPLATE_WORDS = 30
#: Lines of this many words need a sentence mark.
UNMARKED_WORDS = 30
MIN_WORDS = 50
MAX_REPEATED = 0.5
MAX_LOST = 0.4


def repeated_words(words: list) -> int:
    """Words inside any three-word window that occurs at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered = bytearray(len(words))
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered[i : i + 3] = b"\1\1\1"
    return sum(covered)


def failed_rule(line: str, n_words: int) -> str | None:
    """The rule that a line of ``n_words`` words breaks, if any."""
    if not n_words:
        return None
    entries = sum(map(line.count, SEPARATORS))
    if entries >= 3 and n_words <= 6 * entries:
        return "navigation"
    if 3 * (sum(map(line.count, SYMBOLS)) + line.count("!!")) > n_words > 3:
        return "punctuation"
    if n_words >= UNMARKED_WORDS and not any(mark in line for mark in SENTENCE_MARKS):
        return "punctuation"
    if n_words <= BOILERPLATE_WORDS:
        lowered = line.lower()
        if any(phrase in lowered for phrase in BOILERPLATE):
            return "boilerplate"
    return None


def judge(text: str | None) -> tuple:
    """The values of ``FIELDS`` for one text; a null text has no words and no lines."""
    text = text or ""
    words = text.encode("utf-8", "replace").split()  # of bytes, split() takes ASCII white space only
    lines = text.split("\n")
    sizes = [len(line.encode("utf-8", "replace").split()) for line in lines]
    worded = [line for line, size in zip(lines, sizes) if size]
    failed = [failed_rule(line, size) is not None for line, size in zip(lines, sizes)]
    lost = sum(size for size, bad in zip(sizes, failed) if bad)
    repeats = repeated_words(words)
    base_failed = len(words) < MIN_WORDS or repeats > MAX_REPEATED * len(words)
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(worded) - len(set(worded)),
        repeats,
        base_failed,
        not base_failed and lost <= MAX_LOST * len(words),
        sum(failed),
        lost,
        "\n".join(line for line, bad in zip(lines, failed) if not bad) if lost else text,
    )


FIELDS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, n_failed_lines long, n_lost_words long, clean_text string"
)


def apply_rules(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Every document with its counts, its verdict ``kept`` and ``clean_text``, the lines that passed.

    Null and empty texts fail the base rules.  Repeated rows get equal results;
    columns named like the added ones are replaced.
    """
    return map_values(docs, text, lambda: lambda texts: map(judge, texts), FIELDS, keep)


def clean_documents(docs: DataFrame) -> DataFrame:
    """Kept documents with the columns of ``docs``; their text is the lines that passed."""
    rest = F.struct(F.lit(0).alias("__"), *[c for c in docs.columns if c != "text"])
    judged = apply_rules(docs.select(rest.alias("doc"), "text"), keep=["doc"])
    return with_text(judged.where("kept"), "clean_text", like=docs)


def quality_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every row of ``documents``."""
    return apply_rules(read(spark, tables_dir, "documents"), keep=["doc_id"]).drop("clean_text")
