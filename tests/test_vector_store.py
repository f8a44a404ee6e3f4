"""The store of text vectors: what reaches the encoder, on made-up postings."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from jobsift.operators import cleaning
from jobsift.operators.text import Vocabulary
from jobsift.operators.vector_store import VectorStore
from jobsift.plans import vectors
from compare import diff, duck, rows_of_duck, rows_of_spark
from rows import data_dir, raw

DAYS = [dt.date(2026, 9, d) for d in (1, 2, 3)]


@pytest.fixture
def counting(spark):
    """An encoder giving the text's length, and the counter of texts it was sent."""
    sent = spark.sparkContext.accumulator(0)

    def lengths(texts: pd.Series) -> pd.Series:
        sent.add(len(texts))
        return texts.map(lambda t: [float(len(t))])

    return F.pandas_udf(lengths, "array<float>"), sent


def postings(spark, *rows):
    made = [{"job_id": i, "run_date": day, "job_description": text} for i, day, text in rows]
    return cleaning.clean_postings(raw(spark, made), Vocabulary(stop_words=[], lexicon={}))


def in_use(store):
    return {(r.clean_description, r.first_used, r.last_used, r.embedding[0]) for r in store.texts_in_use().collect()}


def test_each_text_is_encoded_once(spark, tmp_path, counting):
    encode, sent = counting
    days = postings(
        spark, ("a", DAYS[0], "spark"), ("b", DAYS[0], "spark"), ("c", DAYS[0], "2026"),
        ("a", DAYS[1], "Spark!"), ("d", DAYS[1], "java"), ("e", DAYS[2], "java"),
    )
    store = VectorStore(spark, str(tmp_path), "length", encode)
    for day in DAYS:
        store.add_date(days, day)
    expected = {("spark", DAYS[0], DAYS[1], 5.0), ("", DAYS[0], DAYS[0], 0.0), ("java", DAYS[1], DAYS[2], 4.0)}
    assert in_use(store) == expected
    assert sent.value == 3
    with_vectors = store.postings().collect()
    assert sorted((r.id, r.run_date.day, r.embedding[0]) for r in with_vectors) == [
        ("a", 1, 5.0), ("a", 2, 5.0), ("b", 1, 5.0), ("c", 1, 0.0), ("d", 2, 4.0), ("e", 3, 4.0)
    ]
    for day in DAYS:  # running the dates again sends nothing
        store.add_date(days, day)
    assert sent.value == 3
    assert in_use(store) == expected


def test_texts_are_encoded_in_many_tasks(spark, tmp_path):
    words = [chr(97 + i) * 3 for i in range(26)]
    store = VectorStore(spark, str(tmp_path), "task", lambda text: F.array(F.spark_partition_id().cast("float")))
    store.add_date(postings(spark, *[(w, DAYS[0], w) for w in words]), DAYS[0])
    assert store.vectors().count() == len(words)
    assert store.vectors().select("embedding").distinct().count() > 1


def test_late_rows_lost_texts_and_other_encoders(spark, tmp_path, counting):
    encode, sent = counting
    store = VectorStore(spark, str(tmp_path), "length", encode)
    store.add_date(postings(spark, ("a", DAYS[0], "spark")), DAYS[0])
    store.add_date(postings(spark, ("b", DAYS[0], "late one")), DAYS[0])  # the date's rows are replaced
    assert in_use(store) == {("spark", None, None, 5.0), ("late one", DAYS[0], DAYS[0], 8.0)}
    assert sent.value == 2
    store.add_date(postings(spark), DAYS[1])  # a date without postings
    assert store.vectors().count() == 2
    other = VectorStore(spark, str(tmp_path), "length/2", encode)
    assert other.vectors().count() == 0
    other.add_date(postings(spark, ("a", DAYS[0], "spark")), DAYS[0])
    assert sent.value == 3


def test_all_dates_match_reference_sql(spark):
    tables = data_dir("odd")
    got = rows_of_spark(vectors.embed_new_postings(spark, tables))
    want = rows_of_duck(duck(tables), vectors.STORED_TEXTS_SQL)
    assert got == want, diff(got, want)
