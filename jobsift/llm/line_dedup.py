"""Removing repeated passages by overlapping windows of sentences.

Windows are the shortest runs of whole sentences with 50 words, one from every
sentence on and one up to every sentence, and every three consecutive lines
however short.  Of windows that hash alike anywhere in the corpus, the first
stays and the sentences under all later ones are removed.  So a passage goes
whole wherever in a line it starts, if its whole sentences have 50 words.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Sequence

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.llm.frames import map_values, read, stored, with_text, written

MIN_WORDS = 50
MIN_LINES = 3
SENTENCE_END = re.compile(r"""[.!?\u2026\u3002\uff01\uff1f](?:(?<=[\u3002\uff01\uff1f])|["'\u201d\u2019\xbb)\]]*\s)\s*""")


def split_sentences(line: str) -> list[str]:
    """The sentences of a line with the white space behind them; together they are the line."""
    ends = [match.end() for match in SENTENCE_END.finditer(line)]
    if not ends or ends[-1] < len(line):
        ends.append(len(line))
    return [line[start:end] for start, end in zip([0, *ends], ends)]


def passage_windows(text: str | None) -> tuple[Sequence[int], ...]:
    """Both halves of the digests, first and last sentences of all windows; blank lines go with those around them."""
    places, totals, line_starts, digests = [], [0], [], []
    place = n_before = 0
    digest_of = xxhash.xxh3_128_digest
    for line in (text or "").split("\n"):
        filled = len(places)
        for sentence in split_sentences(line):
            if n_words := len(sentence.split()):
                places.append(place)
                n_before += n_words
                totals.append(n_before)
                digests.append(digest_of(sentence.strip()))
            place += 1
        if len(places) > filled:
            line_starts.append(filled)
    line_starts.append(len(places))
    windows = {
        (start, end) for start, end in zip(line_starts, line_starts[MIN_LINES:]) if totals[end] - totals[start] < MIN_WORDS
    }
    start = before = 0
    for end, total in enumerate(totals):
        # The shortest window from each start that this sentence completes, and the shortest that ends here.
        while total - totals[start] >= MIN_WORDS:
            if before - totals[start] < MIN_WORDS:
                windows.add((start, end))
            start += 1
        if start:
            start -= 1
            windows.add((start, end))
        before = total
    joined = b"".join(digests)
    halves = struct.unpack(
        f">{2 * len(windows)}q", b"".join([digest_of(joined[16 * start : 16 * end]) for start, end in windows])
    )
    firsts, lasts = [places[start] for start, _ in windows], [places[end - 1] for _, end in windows]
    return halves[::2], halves[1::2], firsts, lasts


def without_passages(text: str, spans: list[dict]) -> tuple[str, int]:
    """The text without the sentences under ``spans`` (first and last), and how many lines went whole."""
    lines = [split_sentences(line) for line in text.split("\n")]
    covered = bytearray(sum(map(len, lines)))
    for span in spans:
        covered[span["first"] : span["last"] + 1] = b"\1" * (span["last"] + 1 - span["first"])
    kept, at = [], 0
    for sentences in lines:
        gone = covered[at : at + len(sentences)]
        at += len(sentences)
        if not all(gone):
            line = "".join(sentence for sentence, away in zip(sentences, gone) if not away)
            kept.append(line.rstrip() if gone[-1] else line)
    return "\n".join(kept), len(lines) - len(kept)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with ``clean_text``, the text without repeated passages, and ``n_removed_lines``.

    Documents come in order of doc_id (null last), then of a hash of the text.
    Rows equal in both are one document to this operation and get equal
    results.  ``n_removed_lines`` counts lines that went whole.  Null stays null.
    """
    row = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", F.xxhash64("text").alias("text_key"))
    by_text = stored(map_values(docs.select("text", row.alias("row")), "text", _windows, WINDOWS, ["row"]))
    windows = by_text.select("row", F.explode(F.arrays_zip("high", "low", "first", "last")).alias("w")).select("row", "w.*")
    # Most windows occur once; half a digest tells them, so that only the others are stored with their places.
    halves = by_text.select(F.explode("high").alias("high"))
    frequent = stored(halves.groupBy("high").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("high"))
    windows = written(windows.join(frequent, "high", "left_semi"), "frequent-windows")
    place = F.struct("row", "first")
    firsts = stored(
        windows.groupBy("high", "low")
        .agg(F.min(place).alias("earliest"), F.max(place).alias("latest"))
        .where("earliest <> latest")
        .select("high", "low", "earliest")
    )
    later = (
        windows.join(firsts, ["high", "low"])
        .where(place > F.col("earliest"))
        .groupBy("row")
        .agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    )
    whole = docs.select(row.alias("row"), F.struct(*docs.columns).alias("doc"))
    held = whole.join(later, "row", "left").select(
        "doc", F.when(F.col("spans").isNotNull(), F.struct("doc.text", "spans")).alias("repeats")
    )
    cleaned = map_values(held, "repeats", _removal, "cut_text string, n_removed_lines long", ["doc"])
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c not in ("clean_text", "n_removed_lines")]
    return cleaned.select(*kept, F.coalesce("cut_text", "doc.text").alias("clean_text"), "n_removed_lines")


WINDOWS = "high array<long>, low array<long>, first array<int>, last array<int>"


def _windows():
    return lambda texts: map(passage_windows, texts)


def _removal():
    return lambda rows: (without_passages(row["text"], row["spans"]) if row else (None, 0) for row in rows)


def clean_documents(docs: DataFrame) -> DataFrame:
    """Every document, with the columns of ``docs``, without its repeated passages."""
    rest = F.struct(F.lit(0).alias("__"), *[c for c in docs.columns if c != "text"])
    cleaned = remove_repeats(docs.select("doc_id", "text", rest.alias("doc")))
    return with_text(cleaned, "clean_text", like=docs)


def line_dedup_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of ``documents`` without its repeated passages."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", F.col("clean_text").alias("text"), "n_removed_lines")
