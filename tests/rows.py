"""Builders for small made-up input tables."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from jobsift.schemas import RAW_POSTINGS

DAY = dt.date(2026, 9, 1)


def data_dir(sf: str) -> str:
    """The folder of the given tables of one size."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


RAW_DEFAULTS = {
    "job_id": "job-1",
    "employer_name": "Acme Analytics",
    "job_title": "Data Scientist",
    "job_apply_link": "https://jobs.example/1",
    "job_description": "Build models",
    "job_city": "Austin",
    "job_state": "TX",
    "job_country": "US",
    "job_min_salary": None,
    "job_max_salary": None,
    "job_salary_currency": None,
    "job_salary_period": None,
    "job_posted_at_datetime_utc": "2026-08-30T10:00:00.000Z",
    "job_employment_type": "FULLTIME",
    "job_is_remote": None,
    "job_publisher": "Board",
    "job_required_skills": None,
    "search_title": "Data Scientist",
    "run_date": DAY,
    "page_no": 1,
    "fetched_at": dt.datetime(2026, 9, 1, 2, 0, 0),
}


def raw(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """A raw posting table; unspecified fields take the defaults above."""
    data = [tuple({**RAW_DEFAULTS, **r}[f.name] for f in RAW_POSTINGS.fields) for r in rows]
    return spark.createDataFrame(data, RAW_POSTINGS)


# English stop words as listed in the project's stop-word table.
STOP_WORDS = (
    "a about above after again against all am an and any are aren as at be because been before being below "
    "between both but by can couldn cannot d did didn do does doesn doing don down during each few for from "
    "further had hadn has hasn have haven having he her here hers herself him himself his how i if in into is "
    "isn it its itself just ll m ma me more most mustn my myself no nor not now o of off on once only or other "
    "our ours ourselves out over own re s same shan she should shouldn so some such t than that the their "
    "theirs them themselves then there these they this those through to too under until up ve very was wasn "
    "we were weren what when where which while who whom why will with won wouldn y you your yours yourself "
    "yourselves"
).split()

LEXICON = {"models": "model", "pipelines": "pipeline", "years": "year", "cans": "can"}


def vocabulary_tables(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    return (
        spark.createDataFrame([(w,) for w in STOP_WORDS], "word string"),
        spark.createDataFrame(list(LEXICON.items()), "form string, lemma string"),
    )
