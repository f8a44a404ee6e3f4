"""Streaming jobs: restart from checkpoints, exactly-once output, dedupe across batches."""

import datetime as dt
import glob
import json
import os
import tempfile
import time

import pytest

from jobsift.operators import cleaning
from jobsift.operators.text import Vocabulary
from jobsift.streaming import postings as streams
from rows import raw, vocabulary_tables

_clock = [time.time() - 10_000]


def arrive(df, folder):
    """Add ``df`` to ``folder`` as one new Parquet file, newer than earlier arrivals."""
    staging = tempfile.mkdtemp(prefix="arrival-")
    df.coalesce(1).write.mode("overwrite").parquet(f"{staging}/out")
    (part,) = glob.glob(f"{staging}/out/part-*.parquet")
    os.makedirs(folder, exist_ok=True)
    target = f"{folder}/{os.path.basename(staging)}.parquet"
    os.rename(part, target)
    _clock[0] += 100
    os.utime(target, (_clock[0], _clock[0]))


def folders():
    base = tempfile.mkdtemp(prefix="stream-")
    return f"{base}/in", f"{base}/out", f"{base}/checkpoint"


@pytest.mark.parametrize("inline", [1_000_000, 0])
def test_clean_stream_restarts_without_duplicates(spark, inline):
    vocab = Vocabulary.from_tables(*vocabulary_tables(spark), inline_stop_words=inline)
    assert vocab.inline == bool(inline)
    first = raw(spark, [{"job_id": "a"}, {"job_id": "b", "job_title": " "}, {"job_id": "a"}])
    second = raw(spark, [{"job_id": "c", "job_description": "The models"}])
    source, sink, checkpoint = folders()
    arrive(first, source)
    streams.start_clean_postings(spark, source, sink, checkpoint, vocab).awaitTermination()
    streams.start_clean_postings(spark, source, sink, checkpoint, vocab).awaitTermination()
    arrive(second, source)
    streams.start_clean_postings(spark, source, sink, checkpoint, vocab).awaitTermination()
    got = sorted((r.id, r.clean_description) for r in streams.read_clean_postings(spark, sink).collect())
    want = sorted((r.id, r.clean_description) for r in cleaning.clean_postings(first.union(second), vocab).collect())
    assert got == want == [("a", "build model"), ("a", "build model"), ("c", "model")]


def test_title_counts_update_windows_with_late_rows(spark):
    hour = dt.datetime(2026, 9, 3, 5, 0)
    first = raw(spark, [{"fetched_at": hour + dt.timedelta(minutes=1), "run_date": dt.date(2026, 9, 3)}])
    late = raw(
        spark,
        [
            {"fetched_at": hour + dt.timedelta(minutes=50), "run_date": dt.date(2026, 9, 1), "job_title": None},
            {"fetched_at": hour + dt.timedelta(hours=1), "run_date": dt.date(2026, 9, 3)},
        ],
    )
    source, sink, checkpoint = folders()
    arrive(first, source)
    streams.start_title_counts(spark, source, sink, checkpoint).awaitTermination()
    arrive(late, source)
    streams.start_title_counts(spark, source, sink, checkpoint).awaitTermination()
    got = {r.window_start: (r.rows, r.clean_rows, r.run_dates) for r in streams.read_title_counts(spark, sink).collect()}
    assert got == {hour: (2, 1, 2), hour + dt.timedelta(hours=1): (1, 1, 1)}


def test_alerts_fire_once_per_pair(spark):
    resumes = spark.createDataFrame([(1, "Data Scientist", None)], "resume_id long, search_title string, city string")
    rvec = spark.createDataFrame([(1, "enc-v2", [1.0, 0.0])], "resume_id long, model string, embedding array<float>")
    pvec = spark.createDataFrame(
        [("a", "enc-v2", [1.0, 0.1]), ("b", "enc-v2", [0.0, 1.0]), ("c", "enc-v2", [1.0, 0.0])],
        "job_id string, model string, embedding array<float>",
    )
    queries, vectors = streams.search_sides(resumes, rvec, pvec)
    t0 = dt.datetime(2026, 9, 1, 3, 0)
    source, sink, checkpoint = folders()
    arrive(raw(spark, [{"job_id": "a", "fetched_at": t0}, {"job_id": "b", "fetched_at": t0}]), source)
    streams.start_job_alerts(spark, source, sink, checkpoint, queries, vectors).awaitTermination()
    arrive(raw(spark, [{"job_id": "a", "fetched_at": t0 + dt.timedelta(days=1)}, {"job_id": "c", "fetched_at": t0}]), source)
    streams.start_job_alerts(spark, source, sink, checkpoint, queries, vectors).awaitTermination()
    got = sorted((r.resume_id, r.job_id, r.alerted_at) for r in streams.read_alerts(spark, sink).collect())
    assert got == [(1, "a", t0), (1, "c", t0)]


def test_fetch_ingest_lands_each_page_once(spark):
    day = dt.date(2026, 9, 1)

    def body(ids):
        return json.dumps({"status": "OK", "data": [{"job_id": i} for i in ids]})

    rows1 = [(1, day, "Data Scientist", 1, dt.datetime(2026, 9, 1, 2, 0), 200, body(["a", "b"])),
             (2, day, "Data Scientist", 2, dt.datetime(2026, 9, 1, 2, 1), 503, None)]
    rows2 = [(3, day, "Data Scientist", 1, dt.datetime(2026, 9, 1, 2, 9), 200, body(["a", "b", "c"])),
             (4, day, "Data Scientist", 2, dt.datetime(2026, 9, 1, 2, 9), 200, body(["d"]))]
    source, sink, checkpoint = folders()
    arrive(spark.createDataFrame(rows1, streams.API_RESPONSES), source)
    streams.start_fetch_ingest(spark, source, sink, checkpoint).awaitTermination()
    arrive(spark.createDataFrame(rows2, streams.API_RESPONSES), source)
    streams.start_fetch_ingest(spark, source, sink, checkpoint).awaitTermination()
    got = sorted((r.job_id, r.page) for r in streams.read_ingested(spark, sink).collect())
    assert got == [("a", 1), ("b", 1), ("d", 2)]
    bad = spark.read.parquet(f"{sink}/quarantine").select("request_id", "problem").collect()
    assert [(r.request_id, r.problem) for r in bad] == [(2, "http_503")]
