"""Text cleaning: normalization, tokens, stop words, lemmas, both vocabulary paths."""

import time

import pytest
from pyspark.sql import functions as F

from jobsift.functions import text as tx
from jobsift.operators.text import Vocabulary
from rows import vocabulary_tables

CASES = [
    ("The Models and the models", "model model"),
    ("End-to-end pipelines, 5+ years!", "endtoend pipeline year"),
    ("C++ and S3", "c"),
    ("Don't send a r\u00e9sum\u00e9", "dont send rsum"),
    ("data\u00a0science", "data science"),
    ("data\u3000science\u2028now", "data science"),
    ("cans", "can"),
    ("123 !!!", ""),
    ("", ""),
    (None, None),
]


@pytest.fixture(scope="module")
def vocab_inline(spark):
    return Vocabulary.from_tables(*vocabulary_tables(spark))


@pytest.fixture(scope="module")
def vocab_joined(spark):
    return Vocabulary.from_tables(*vocabulary_tables(spark), inline_stop_words=0, inline_lexicon=0)


def _clean(spark, vocab, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    out = vocab.with_clean_text(df, "t", "c").orderBy("i").collect()
    return [r.c for r in out]


def test_clean_text_cases_inline(spark, vocab_inline):
    assert vocab_inline.inline
    assert _clean(spark, vocab_inline, [c[0] for c in CASES]) == [c[1] for c in CASES]


def test_large_lexicon_stays_in_the_plan(spark):
    stop_words, lexicon = vocabulary_tables(spark)
    made_up = spark.range(100_000).selectExpr("concat('zz', translate(id, '0123456789', 'abcdefghij')) AS form", "'zz' AS lemma")
    vocab = Vocabulary.from_tables(stop_words, lexicon.union(made_up))
    assert vocab.inline
    texts = [c[0] for c in CASES] + ["zzbcd of zzj zzk"]
    assert _clean(spark, vocab, texts) == [c[1] for c in CASES] + ["zz zz zzk"]


def test_join_path_equals_inline_path(spark, vocab_joined):
    assert not vocab_joined.inline
    assert _clean(spark, vocab_joined, [c[0] for c in CASES]) == [c[1] for c in CASES]


def test_normalize_keeps_whitespace_and_is_idempotent(spark):
    # made-up text mixing scripts, digits, punctuation and odd whitespace
    texts = ["Caf\u00e9\tBar\r\n", "x\u00a0y", "\u0130stanbul", "A-B_C", "\u212a"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    once = df.select(tx.normalize_text(F.col("t")).alias("n"))
    twice = once.select(tx.normalize_text(F.col("n")).alias("n"))
    got = [r.n for r in once.collect()]
    assert got == [r.n for r in twice.collect()]
    assert got[0] == "caf\tbar\r\n"
    assert got[1] == "x\u00a0y"
    assert got[3] == "abc"
    assert got[4] == "k"


def test_tokens_split_on_any_whitespace(spark):
    df = spark.createDataFrame([("a\u2003b\u3000c\u0085d",)], "t string")
    assert df.select(tx.tokenize(tx.normalize_text(F.col("t")))).first()[0] == ["a", "b", "c", "d"]


def test_stop_words_keep_order_and_repeats(spark, vocab_inline):
    df = spark.createDataFrame([(["the", "data", "and", "data", "s", "ml"],)], "t array<string>")
    assert vocab_inline.with_tokens(df, "t", "k", lemma=False).first().k == ["data", "data", "ml"]


def test_blank_detection(spark):
    values = ["", "  ", "\t\n", "\u00a0", "\u3000", None, " x ", "\u200b"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(tx.is_blank(F.col("v"))).collect()]
    # U+200B (zero width space) is not whitespace in Python, so it counts as text
    assert got == [True, True, True, True, True, True, False, False]


def test_normalizing_deletes_all_but_letters_and_whitespace(spark):
    every = [chr(i) for i in range(1, 0x10000) if not 0xD800 <= i < 0xE000] + ["\U0001f600", "\U0001d41a"]
    df = spark.createDataFrame([(f"a{c}b",) for c in every], "t string").select("t", F.lower("t").alias("low"))
    kept = f"[^a-z{tx.WHITESPACE_CLASS}]"
    same = tx.normalize_text(F.col("t")).eqNullSafe(F.regexp_replace("low", kept, ""))
    assert df.where(~same).count() == 0


def test_normalizing_costs_little_more_than_telling_letters(spark):
    text = F.concat(F.lit("experience with large tables and models "), F.col("id").cast("string"))
    df = spark.range(4000).select(F.repeat(text, 20).alias("t")).cache()
    df.count()

    def seconds(column):
        times = []
        for _ in range(3):
            start = time.perf_counter()
            df.select(column.alias("n")).write.format("noop").mode("overwrite").save()
            times.append(time.perf_counter() - start)
        return min(times)

    assert seconds(tx.normalize_text(F.col("t"))) < 3 * seconds(F.regexp_replace(F.lower("t"), "[^a-z ]", ""))
