"""Posting jobs: validation, field standardization and cleaning.

Each job takes ``(spark, tables_dir)``, reads the tables it needs from that
folder and returns a DataFrame.  Jobs whose output is a dataset write it to
the shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.functions import postings as pf
from jobsift.plans import sql_fragments as sq
from jobsift.operators import cleaning, salaries
from jobsift.schemas import CLEAN_COLUMNS
from jobsift.session import ensure_checkpoint_dir, work_dir
from jobsift.sources import tables
from jobsift.sources.snapshots import read_snapshot, write_snapshot


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, tables.RAW_POSTINGS)


def drop_incomplete_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw postings whose description, title, apply link and employer all hold text."""
    return cleaning.drop_incomplete(_raw(spark, tables_dir))


def standardize_posting_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row under the standard posting field names."""
    return cleaning.standardize_fields(_raw(spark, tables_dir))


def compose_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City, state and country joined into one location text."""
    raw = _raw(spark, tables_dir)
    return raw.select(
        "job_id",
        "job_city",
        "job_state",
        "job_country",
        pf.compose_location(F.col("job_city"), F.col("job_state"), F.col("job_country")).alias("location"),
    )


def compose_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pay bounds written as '<min> - <max>' salary text."""
    raw = _raw(spark, tables_dir)
    return raw.select(
        "job_id",
        "job_min_salary",
        "job_max_salary",
        pf.compose_salary(F.col("job_min_salary"), F.col("job_max_salary")).alias("salary"),
    )


def parse_salary_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salary text read back into numeric bounds and a two-decimal midpoint."""
    raw = _raw(spark, tables_dir)
    salaried = raw.select(
        "job_id", pf.compose_salary(F.col("job_min_salary"), F.col("job_max_salary")).alias("salary")
    )
    low, high = pf.parse_salary(F.col("salary"))
    return salaried.select(
        "job_id",
        "salary",
        low.alias("min_salary"),
        high.alias("max_salary"),
        pf.salary_midpoint(low, high).alias("midpoint"),
    )


def parse_location_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location text split into city and state by position."""
    raw = _raw(spark, tables_dir)
    located = raw.select(
        "job_id", pf.compose_location(F.col("job_city"), F.col("job_state"), F.col("job_country")).alias("location")
    )
    city, state = pf.parse_location(F.col("location"))
    return located.select("job_id", "location", city.alias("city"), state.alias("state"))


def quarantine_invalid_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that cleaning drops, with the blank fields named.

    The quarantined rows are written whole, partitioned by run_date, to the
    shared checkpoint folder; the report is read back from that table, so
    its counts per date reconcile with what was written.
    """
    flagged = cleaning.quarantine_reasons(_raw(spark, tables_dir))
    path = work_dir(spark, "quarantine")
    flagged.write.mode("overwrite").partitionBy("run_date").parquet(path)
    written = spark.read.schema(flagged.schema).parquet(path)
    return written.select("job_id", "search_title", "run_date", "reasons", "null_fields")


def clean_postings_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean postings of every raw row, as a lazy DataFrame (no write)."""
    return cleaning.clean_postings(_raw(spark, tables_dir), tables.vocabulary(spark, tables_dir))


def clean_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean postings of the whole landed history, written as dated snapshots.

    Each run date's snapshot is partitioned by searchTitle and replaced whole;
    the result is read back from the finished snapshots.
    """
    clean = clean_postings_frame(spark, tables_dir)
    raw = _raw(spark, tables_dir)
    dates = [r.run_date for r in raw.select("run_date").distinct().collect() if r.run_date is not None]
    root = work_dir(spark, "clean_postings")
    write_snapshot(clean, root, dates, partition_by=("searchTitle",))
    schema = clean.drop("run_date").schema
    return read_snapshot(spark, root, schema).select(*CLEAN_COLUMNS)


def estimate_missing_salaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated yearly pay of postings that state none, and of some that do, to judge the estimates by."""
    ensure_checkpoint_dir(spark)
    return salaries.estimate_salaries(salaries.salary_postings(_raw(spark, tables_dir)).checkpoint())


# Reference SQL (DuckDB) of the jobs above, over tables registered under their names.

INCOMPLETE_POSTINGS_DROPPED_SQL = f"SELECT * FROM job_postings_raw WHERE {sq.COMPLETE}"

STANDARD_FIELDS_SQL = """
SELECT job_id AS id, employer_name AS companyName, job_title AS title, job_apply_link AS jobUrl,
       job_posted_at_datetime_utc AS postedTime, job_description AS description,
       search_title AS searchTitle, run_date
FROM job_postings_raw"""

LOCATION_TEXT_SQL = f"""
SELECT job_id, job_city, job_state, job_country, {sq.LOCATION} AS location FROM job_postings_raw"""

SALARY_TEXT_SQL = f"""
SELECT job_id, job_min_salary, job_max_salary, {sq.SALARY} AS salary FROM job_postings_raw"""

SALARY_BOUNDS_SQL = f"""
WITH s AS (SELECT job_id, {sq.SALARY} AS salary FROM job_postings_raw),
b AS (SELECT job_id, salary, TRY_CAST({sq.part('salary', 0)} AS DOUBLE) AS min_salary,
             TRY_CAST({sq.part('salary', 1)} AS DOUBLE) AS max_salary FROM s)
SELECT job_id, salary, min_salary, max_salary,
       CAST({sq.midpoint_decimal('min_salary', 'max_salary')} AS DOUBLE) AS midpoint
FROM b"""

LOCATION_PARTS_SQL = f"""
WITH l AS (SELECT job_id, {sq.LOCATION} AS location FROM job_postings_raw)
SELECT job_id, location, {sq.part('location', 0)} AS city, {sq.part('location', 1)} AS state FROM l"""

QUARANTINE_REASONS_SQL = f"""
SELECT job_id, search_title, run_date,
       list_filter([CASE WHEN NOT {sq.has_text('employer_name')} THEN 'employer_name' END,
                    CASE WHEN NOT {sq.has_text('job_title')} THEN 'job_title' END,
                    CASE WHEN NOT {sq.has_text('job_apply_link')} THEN 'job_apply_link' END,
                    CASE WHEN NOT {sq.has_text('job_description')} THEN 'job_description' END],
                   lambda x: x IS NOT NULL) AS reasons,
       CAST((employer_name IS NULL)::INT + (job_title IS NULL)::INT + (job_apply_link IS NULL)::INT
            + (job_description IS NULL)::INT AS INT) AS null_fields
FROM job_postings_raw WHERE NOT ({sq.COMPLETE})"""

CLEAN_POSTINGS_SQL = f"WITH {sq.VOCABULARY_CTE} {sq.CLEAN_POSTINGS_SELECT}"
