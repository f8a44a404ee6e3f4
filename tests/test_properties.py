"""Properties: Python's own string rules as oracles, and invariants of the jobs."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from jobsift.functions import text as tx
from jobsift.operators import cleaning, search, statistics
from jobsift.operators.text import Vocabulary
from rows import raw, vocabulary_tables

# Characters that exercise the cleaning rules: letters of both cases, digits,
# punctuation, every Unicode whitespace character, look-alikes that are not
# whitespace, accented letters and a sign that lower-cases to ASCII.
WHITESPACE = [chr(c) for c in range(0x110000) if chr(c).isspace()]
ALPHABET = list("aBcXyZ09-_'.,!") + WHITESPACE + ["\u200b", "\u180e", "\ufeff", "\u00e9", "\u00c9", "\u212a", "\u0130"]
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=40)


def python_normalize(s: str) -> str:
    return "".join(c for c in s.lower() if ("a" <= c <= "z") or c.isspace())


def test_whitespace_class_is_pythons(spark):
    assert len(WHITESPACE) == 29
    df = spark.createDataFrame([(c,) for c in WHITESPACE + ["\u200b", "\u180e", "\ufeff", "x"]], "c string")
    got = [r[0] for r in df.select(tx.is_blank(F.col("c"))).collect()]
    assert got == [True] * 29 + [False] * 4


@settings(max_examples=8, deadline=None)
@given(TEXTS)
def test_blank_normalize_and_tokens_match_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    n = tx.normalize_text(F.col("t"))
    out = df.select("i", tx.is_blank(F.col("t")).alias("b"), n.alias("n"), tx.tokenize(n).alias("k")).orderBy("i")
    for text, row in zip(texts, out.collect()):
        assert row.b == (text.strip() == "" or all(c.isspace() for c in text))
        assert row.n == python_normalize(text)
        assert row.k == re.findall("[a-z]+", python_normalize(text))


def test_statistics_do_not_depend_on_partitioning(spark, sf001):
    from jobsift.sources import tables

    rawdf = tables.read_table(spark, sf001, tables.RAW_POSTINGS)
    base = cleaning.with_salary(cleaning.with_location(statistics.clean_rows(rawdf)))
    one = sorted(tuple(r) for r in statistics.summary_statistics(base.coalesce(1)).collect())
    many = sorted(tuple(r) for r in statistics.summary_statistics(base.repartition(13, "job_id")).collect())
    assert one == many
    total = statistics.sum_total_jobs(statistics.jobs_per_title(statistics.clean_rows(rawdf))).first()[0]
    assert total == cleaning.drop_incomplete(rawdf).count()


def test_batch_top_k_equals_single_query_per_resume(spark, sf001):
    from jobsift.plans.search import search_inputs

    inputs = search_inputs(spark, sf001)
    batch = search.top_k_per_resume(inputs.queries, inputs.candidates, inputs.posting_vectors, 3)
    batch_rows = {}
    for r in batch.collect():
        batch_rows.setdefault(r.resume_id, []).append((r.rank, r.id, r.similarity_score))
    queries = inputs.queries.where(F.col("city").isNull()).orderBy("resume_id").limit(4).collect()
    assert queries
    for q in queries:
        single = search.top_k_for_query(list(q["__qvec"]), q.searchTitle, inputs.candidates, inputs.posting_vectors, 3)
        assert [(r.rank, r.id, r.similarity_score) for r in single.collect()] == batch_rows.get(q.resume_id, [])


def test_cleaning_does_not_depend_on_partitioning(spark):
    vocab = Vocabulary.from_tables(*vocabulary_tables(spark))
    df = raw(spark, [{"job_id": f"j{i}", "job_description": f"Models {i} and pipelines"} for i in range(30)])
    a = sorted(tuple(r) for r in cleaning.clean_postings(df, vocab).collect())
    b = sorted(tuple(r) for r in cleaning.clean_postings(df.repartition(7), vocab).collect())
    assert a == b


def python_amount_text(x: float) -> str:
    from decimal import ROUND_HALF_UP, Decimal

    d = Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    text = format(d, "f")
    if "." in text:
        text = text.rstrip("0").rstrip(".")
    return "0" if text in ("-0", "") else text


AMOUNTS = st.one_of(
    st.integers(min_value=0, max_value=10**7).map(lambda c: c / 1000),
    st.integers(min_value=0, max_value=10**9).map(lambda c: c / 100),
    st.floats(min_value=0, max_value=1e12, allow_nan=False, allow_infinity=False),
)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), AMOUNTS), st.one_of(st.none(), AMOUNTS)), min_size=1, max_size=60))
def test_salary_text_matches_python_decimal(spark, pairs):
    from jobsift.functions import postings as pf

    df = spark.createDataFrame([(i, lo, hi) for i, (lo, hi) in enumerate(pairs)], "i int, lo double, hi double")
    got = [r[0] for r in df.orderBy("i").select(pf.compose_salary(F.col("lo"), F.col("hi"))).collect()]
    want = [
        f"{'None' if lo is None else python_amount_text(lo)} - {'None' if hi is None else python_amount_text(hi)}"
        for lo, hi in pairs
    ]
    assert got == want
