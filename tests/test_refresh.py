"""Rerunnable jobs: the daily refresh and the posting catalog."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from jobsift.operators import catalog as cat
from jobsift.operators import cleaning
from jobsift.operators.text import Vocabulary
from jobsift.plans import refresh
from rows import raw, vocabulary_tables

D1, D2, D3 = dt.date(2026, 9, 1), dt.date(2026, 9, 2), dt.date(2026, 9, 3)


def _raw(spark):
    return raw(
        spark,
        [
            {"job_id": "a", "run_date": D1, "fetched_at": dt.datetime(2026, 9, 1, 2)},
            {"job_id": "a", "run_date": D2, "job_description": "New text", "fetched_at": dt.datetime(2026, 9, 2, 2)},
            {"job_id": "a", "run_date": D2, "job_description": "Another", "fetched_at": dt.datetime(2026, 9, 2, 2)},
            {"job_id": "b", "run_date": D1, "search_title": "Data Analyst"},
            {"job_id": "b", "run_date": D2, "employer_name": " "},
            {"job_id": "c", "run_date": D3, "job_title": None},
        ],
    )


def test_refresh_is_rerunnable(spark):
    root = tempfile.mkdtemp(prefix="refresh-")
    vectors = spark.createDataFrame(
        [("a", "enc-v2", [1.0] * 64), ("b", "enc-v1", [1.0] * 48)], "job_id string, model string, embedding array<float>"
    )
    vocab = Vocabulary.from_tables(*vocabulary_tables(spark))
    first = refresh.refresh(spark, _raw(spark), vectors, vocab, root)
    second = refresh.refresh(spark, _raw(spark), vectors, vocab, root)
    rows = sorted(tuple(r) for r in first.collect())
    assert rows == sorted(tuple(r) for r in second.collect())
    got = {(r.run_date, r.dataset): r.rows for r in first.collect()}
    assert got[(D1, "clean_postings")] == 2 and got[(D2, "clean_postings")] == 2 and got[(D3, "clean_postings")] == 0
    assert got[(D1, "embedded_postings")] == 1 and got[(D2, "summary_statistics")] == 1
    assert refresh.finished_dates(spark, root) == {D1: 2, D2: 3, D3: 1}


def test_refresh_takes_late_rows(spark):
    root = tempfile.mkdtemp(prefix="refresh-")
    vectors = spark.createDataFrame([("a", "enc-v2", [1.0] * 64)], "job_id string, model string, embedding array<float>")
    vocab = Vocabulary.from_tables(*vocabulary_tables(spark))

    def rows(late, **options):
        landed = raw(spark, [{"job_id": i, "run_date": D1} for i in ["a", "b"][: 2 if late else 1]])
        return {r.dataset: r.rows for r in refresh.refresh(spark, landed, vectors, vocab, root, **options).collect()}

    assert rows(late=False)["clean_postings"] == 1
    assert rows(late=True)["clean_postings"] == 2
    assert rows(late=False, run_dates=[D1])["clean_postings"] == 1


def test_catalog_merge_is_idempotent_and_order_free(spark):
    df = _raw(spark)
    one = cat.PostingCatalog(spark, tempfile.mkdtemp(prefix="cat-"))
    cat.refresh_catalog(one, df)
    daily = cat.PostingCatalog(spark, tempfile.mkdtemp(prefix="cat-"))
    cat.refresh_catalog(daily, df, batch_dates=1)
    cat.refresh_catalog(daily, df)
    a = sorted(tuple(r) for r in one.read().collect())
    b = sorted(tuple(r) for r in daily.read().collect())
    assert a == b
    rows = {r.job_id: r for r in one.read().collect()}
    assert rows["a"].job_description == "Another"
    assert (rows["a"].first_seen, rows["a"].last_seen, rows["a"].days_seen, rows["a"].versions) == (D1, D2, 2, 3)
    assert rows["b"].search_titles == ["Data Analyst"] and "c" not in rows


def test_catalog_combines_its_folders_now_and_then(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(cat, "MAX_FOLDERS", 2)
    days = [D1 + dt.timedelta(days=i) for i in range(4)]
    df = raw(spark, [{"job_id": i, "run_date": day} for day in days for i in ("a", str(day))])
    catalog = cat.PostingCatalog(spark, str(tmp_path))
    held = []
    for day in days:
        cat.refresh_catalog(catalog, df.where(F.col("run_date") <= day))
        held.append(len(catalog._commits()[-1].folders))
        seen = {r.job_id: r.days_seen for r in catalog.read().collect()}
        assert seen == {"a": len(held)} | {str(d): 1 for d in days[: len(held)]}
    assert held == [1, 2, 1, 2]


def test_catalog_merges_late_rows(spark):
    df = _raw(spark)
    catalog = cat.PostingCatalog(spark, tempfile.mkdtemp(prefix="cat-"))
    cat.refresh_catalog(catalog, df.where(F.col("job_id") != "b"))
    assert "b" not in {r.job_id for r in catalog.read().collect()}
    merged = cat.refresh_catalog(catalog, df)
    assert merged == [D1, D2]
    assert "b" in {r.job_id for r in catalog.read().collect()}


def test_refresh_can_clear_clean_staging(spark):
    from jobsift.sources.snapshots import read_snapshot

    root = tempfile.mkdtemp(prefix="refresh-")
    vectors = spark.createDataFrame([], "job_id string, model string, embedding array<float>")
    vocab = Vocabulary.from_tables(*vocabulary_tables(spark))
    manifest = refresh.refresh(spark, _raw(spark), vectors, vocab, root, clear_clean_after=True)
    stats = {(r.run_date, r.dataset): r.rows for r in manifest.collect()}
    assert stats[(D1, "summary_statistics")] == 2
    clean_schema = cleaning.clean_postings(_raw(spark).limit(0), vocab).drop("run_date").schema
    assert read_snapshot(spark, f"{root}/clean_postings", clean_schema).count() == 0
