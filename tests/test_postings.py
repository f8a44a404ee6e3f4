"""Posting fields, validity, quarantine and statistics on hand-made rows."""

import datetime as dt

from pyspark.sql import functions as F

from jobsift.functions import postings as pf
from jobsift.operators import cleaning, statistics
from jobsift.operators.text import Vocabulary
from rows import raw, vocabulary_tables


def test_location_text(spark):
    df = spark.createDataFrame(
        [("Austin", "TX", "US"), (None, "CA", "US"), ("", None, "US"), (None, None, None), (" ", "", "US")],
        "c string, s string, k string",
    )
    got = [r[0] for r in df.select(pf.compose_location(F.col("c"), F.col("s"), F.col("k"))).collect()]
    assert got == ["Austin - TX - US", "CA - US", "US", "", "  - US"]


def test_salary_text(spark):
    df = spark.createDataFrame(
        [(90000.0, 120000.0), (40.5, 60.0), (26.756, None), (1e7, 1.005), (None, None), (0.0, 100.0)],
        "lo double, hi double",
    )
    got = [r[0] for r in df.select(pf.compose_salary(F.col("lo"), F.col("hi"))).collect()]
    assert got == ["90000 - 120000", "40.5 - 60", "26.76 - None", "10000000 - 1.01", "None - None", "0 - 100"]


def test_salary_parse_and_midpoint(spark):
    df = spark.createDataFrame([("40.5 - 60",), ("80000 - None",), ("None - None",), ("",), ("39.2 - 41.15",)], "s string")
    lo, hi = pf.parse_salary(F.col("s"))
    got = [tuple(r) for r in df.select(lo, hi, pf.salary_midpoint(lo, hi)).collect()]
    assert got == [(40.5, 60.0, 50.25), (80000.0, None, None), (None, None, None), (None, None, None), (39.2, 41.15, 40.18)]


def test_location_parts_shift_left(spark):
    df = spark.createDataFrame([("CA - US",), ("",), ("Austin - TX - US",)], "l string")
    city, state = pf.parse_location(F.col("l"))
    assert [tuple(r) for r in df.select(city, state).collect()] == [("CA", "US"), ("", None), ("Austin", "TX")]


def test_required_fields(spark):
    blanks = ["", "  ", "\t\n", "\u00a0", None]
    rows = [{"job_id": f"e{i}", "employer_name": b} for i, b in enumerate(blanks)]
    rows += [{"job_id": f"t{i}", "job_title": b} for i, b in enumerate(blanks)]
    rows += [{"job_id": f"l{i}", "job_apply_link": b} for i, b in enumerate(blanks)]
    rows += [{"job_id": f"d{i}", "job_description": b} for i, b in enumerate(blanks)]
    rows += [{"job_id": "keep", "employer_name": " x "}, {"job_id": "keep"}]
    df = raw(spark, rows)
    kept = cleaning.drop_incomplete(df).collect()
    assert sorted(r.job_id for r in kept) == ["keep", "keep"]
    assert " x " in [r.employer_name for r in kept]
    flagged = cleaning.quarantine_reasons(df)
    assert flagged.count() + len(kept) == df.count()
    e4 = flagged.where(F.col("job_id") == "e4").first()
    assert e4.reasons == ["employer_name"] and e4.null_fields == 1
    assert flagged.where(F.col("job_id") == "d2").first().null_fields == 0


def test_summary_statistics_fixture(spark):
    ds, da = "Data Scientist", "Data Analyst"
    rows = [
        {"job_id": "a", "job_city": "Austin", "job_state": "TX", "job_min_salary": 90000.0, "job_max_salary": 120000.0},
        {"job_id": "a", "job_city": "Austin", "job_state": "TX", "job_min_salary": 90000.0, "job_max_salary": 120000.0},
        {"job_id": "b", "job_city": None, "job_state": "CA", "job_min_salary": 40.5, "job_max_salary": 60.0},
        {"job_id": "c", "job_city": "", "job_state": None, "job_min_salary": 80000.0},
        {"job_id": "d", "search_title": da, "job_city": None, "job_state": None, "job_country": None},
    ]
    vocab = Vocabulary.from_tables(*vocabulary_tables(spark))
    clean = cleaning.clean_postings(raw(spark, rows), vocab)
    got = {r.searchTitle: tuple(r)[2:] for r in statistics.summary_statistics(clean).collect()}
    assert got == {ds: (4, 70016.75, 4, 2), da: (1, None, 4, 2)}
    locations = sorted(r.location for r in clean.collect())
    assert locations == ["", "Austin - TX - US", "Austin - TX - US", "CA - US", "US"]


def test_late_arrivals_and_age(spark):
    rows = [
        {"fetched_at": dt.datetime(2026, 9, 1, 23, 59)},
        {"fetched_at": dt.datetime(2026, 9, 4, 0, 1)},
        {"job_posted_at_datetime_utc": "2026-09-02 10:00:00"},
        {"job_posted_at_datetime_utc": "2026-02-30T00:00:00"},
        {"job_posted_at_datetime_utc": None},
    ]
    df = raw(spark, rows)
    late = statistics.late_arrivals_report(df).first()
    assert (late.rows, late.late_rows, late.max_delay_days) == (5, 1, 3)
    buckets = {r.bucket: r.rows for r in statistics.posting_age_at_fetch(df).collect()}
    assert buckets == {"2-7": 2, "future": 1, "unknown": 2}


def test_repeated_rows_and_new_jobs(spark):
    d1, d2 = dt.date(2026, 9, 1), dt.date(2026, 9, 2)
    rows = [
        {"job_id": "a", "run_date": d1},
        {"job_id": "a", "run_date": d1},
        {"job_id": "a", "run_date": d2, "job_description": "changed text"},
        {"job_id": "b", "run_date": d2, "search_title": "Data Analyst"},
        {"job_id": "b", "run_date": d1, "search_title": "Data Analyst"},
    ]
    df = raw(spark, rows)
    rep = {r.run_date: tuple(r)[1:] for r in statistics.repeated_rows_report(df).collect()}
    assert rep == {d1: (3, 1, 0, 0), d2: (2, 0, 2, 1)}
    vol = {(r.run_date, r.search_title): r.new_jobs for r in statistics.daily_posting_volume(df).collect()}
    assert vol[(d2, "Data Scientist")] == 0 and vol[(d1, "Data Analyst")] == 1
    overlap = statistics.search_title_overlap(df).collect()
    assert overlap == [] or all(r.shared_jobs >= 1 for r in overlap)


def test_union_feeds_by_name(spark):
    full = raw(spark, [{"job_id": "a", "job_is_remote": True, "job_required_skills": ["sql"]}])
    reduced = raw(spark, [{"job_id": "b", "search_title": "Data Analyst"}, {"job_id": "b", "search_title": "Data Analyst"}])
    reduced = reduced.drop("job_is_remote", "job_required_skills").select(*reversed(reduced.drop("job_is_remote", "job_required_skills").columns))
    out = cleaning.union_feeds(full, reduced).select(full.columns)
    rows = sorted((r.job_id, r.job_is_remote, r.job_required_skills) for r in out.collect())
    assert rows == [("a", True, ["sql"]), ("b", None, None), ("b", None, None)]
    assert out.schema == full.schema


def test_amounts_round_once(spark):
    df = spark.createDataFrame([(0.0149999999, 26.7549999999)], "lo double, hi double")
    assert df.select(pf.compose_salary(F.col("lo"), F.col("hi"))).first()[0] == "0.01 - 26.75"


def test_posting_history_follows_changes_and_returns(spark):
    from jobsift.operators.statistics import posting_history

    def seen(day: int, pay: float | None, hour: int = 2, **more):
        date = dt.date(2026, 9, day)
        return {"run_date": date, "job_min_salary": pay, "fetched_at": dt.datetime(2026, 9, day, hour), **more}

    rows = [seen(1, None), seen(2, None), seen(4, 10.0), seen(4, 99.0, hour=1), seen(5, None), seen(5, None)]
    got = posting_history(raw(spark, rows)).orderBy("version").collect()
    assert [(r.version, r.valid_from.day, r.valid_to and r.valid_to.day, r.days_seen, r.job_min_salary) for r in got] == [
        (1, 1, 4, 2, None),
        (2, 4, 5, 1, 10.0),
        (3, 5, None, 1, None),
    ]


def test_dashboard_shows_statistics_under_display_names(spark, tmp_path):
    from jobsift.plans import statistics
    from rows import DAY, raw

    rows = [{"job_min_salary": 10.0, "job_max_salary": 20.0}, {"job_id": "job-2", "job_city": "Dallas"}]
    raw(spark, rows).write.parquet(str(tmp_path / "job_postings_raw.parquet"))
    (row,) = statistics.statistics_dashboard(spark, str(tmp_path)).collect()
    assert row.asDict() == {
        "run_date": DAY, "Job Title": "Data Scientist", "Total Number of Jobs": 2, "Average Salary": 15.0,
        "Total Number of Cities": 2, "Total Number of States": 1,
    }
