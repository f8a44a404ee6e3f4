"""Statistics jobs over the landed raw postings.

Statistics that only count rows or read salary and location fields use the
validity filter without the text cleaning: Catalyst prunes the unused
``clean_description`` anyway, but skipping it keeps these plans free of the
vocabulary tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.operators import cleaning, statistics as st
from jobsift.plans import sql_fragments as sq
from jobsift.session import work_dir
from jobsift.sources import tables
from jobsift.sources.snapshots import read_snapshot, write_snapshot


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, tables.RAW_POSTINGS)


def _clean_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.clean_rows(_raw(spark, tables_dir))


def _clean_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean postings without the description cleaning (salary, location, title, date)."""
    return cleaning.with_salary(cleaning.with_location(_clean_raw(spark, tables_dir)))


def jobs_per_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean posting rows per search title over the whole history."""
    return st.jobs_per_title(_clean_raw(spark, tables_dir))


def mean_salary_per_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean salary midpoint per search title."""
    return st.mean_salary_per_title(_clean_raw(spark, tables_dir))


def distinct_cities_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct cities and states by position in the location text."""
    return st.distinct_cities_states(_clean_fields(spark, tables_dir))


def raw_distinct_cities_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True distinct cities, states and pairs from the raw fields."""
    return st.raw_distinct_cities_states(_clean_raw(spark, tables_dir))


def total_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows and titles per run date."""
    return st.total_jobs(_clean_raw(spark, tables_dir))


def salary_by_title_and_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salary midpoint statistics per title and pay period."""
    return st.salary_by_title_and_period(_clean_raw(spark, tables_dir))


def salary_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly salary midpoint statistics per title and raw state."""
    return st.salary_by_state(_clean_raw(spark, tables_dir))


def salary_quantiles_by_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate yearly salary quartiles per title."""
    return st.salary_quantiles_by_title(_clean_raw(spark, tables_dir))


def approx_distinct_cities_by_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch estimate of distinct cities per search title."""
    return st.approx_distinct_cities_by_title(_clean_raw(spark, tables_dir))


def top_employers_by_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten employers by distinct postings per title."""
    return st.top_employers_by_title(_clean_raw(spark, tables_dir))


def late_arrivals_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late-arriving rows per landing date."""
    return st.late_arrivals_report(_raw(spark, tables_dir))


def posting_age_at_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posting age at fetch per title, in day buckets."""
    return st.posting_age_at_fetch(_raw(spark, tables_dir))


def daily_posting_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetched, clean, distinct and new postings per date and title."""
    return st.daily_posting_volume(_raw(spark, tables_dir))


def repeated_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies and re-seen postings per landing date."""
    return st.repeated_rows_report(_raw(spark, tables_dir))


def search_title_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings shared by each pair of search titles."""
    return st.search_title_overlap(_raw(spark, tables_dir))


def skill_demand_by_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct postings per required skill and title."""
    return st.skill_demand_by_title(_raw(spark, tables_dir))


def title_supply_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings on the latest date against resumes, per planned title."""
    raw = _raw(spark, tables_dir)
    latest = tables.latest_run_date(raw)
    plan = tables.read_table(spark, tables_dir, tables.SEARCH_PLAN)
    resumes = tables.read_table(spark, tables_dir, tables.RESUMES)
    return st.title_supply_demand(plan, raw.where(F.col("run_date") == F.lit(latest)), resumes)


def summary_statistics_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-date, per-title statistics as a lazy DataFrame (no write)."""
    return st.summary_statistics(_clean_fields(spark, tables_dir))


def summary_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (run_date, searchTitle) statistics, written as one snapshot per date.

    Each date's statistics replace that date's earlier snapshot; the result
    is read back from the finished snapshots.
    """
    stats = summary_statistics_frame(spark, tables_dir)
    dates = [r.run_date for r in _raw(spark, tables_dir).select("run_date").distinct().collect()]
    root = work_dir(spark, "summary_statistics")
    write_snapshot(stats, root, dates)
    return read_snapshot(spark, root, stats.drop("run_date").schema).select(
        "run_date", "searchTitle", "total_jobs", "average_salary", "city", "state"
    )


def statistics_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary statistics under the column names that the dashboard shows."""
    return st.statistics_report(summary_statistics_frame(spark, tables_dir))


# Reference SQL (DuckDB) of the jobs above, over tables registered under their names.

_CLEAN_RAW = f"(SELECT *, search_title AS searchTitle FROM job_postings_raw WHERE {sq.COMPLETE})"
_MID = sq.midpoint_decimal("job_min_salary", "job_max_salary")

JOBS_PER_TITLE_SQL = f"SELECT searchTitle, count(*) AS total_jobs FROM {_CLEAN_RAW} GROUP BY searchTitle"

MEAN_SALARY_PER_TITLE_SQL = f"""
SELECT searchTitle, {sq.mean_money(_MID)} AS average_salary, count({_MID}) AS salaried_rows
FROM {_CLEAN_RAW} GROUP BY searchTitle"""

POSITIONAL_CITIES_STATES_SQL = f"""
WITH l AS (SELECT {sq.LOCATION} AS location FROM {_CLEAN_RAW})
SELECT count(DISTINCT {sq.part('location', 0)}) AS city, count(DISTINCT {sq.part('location', 1)}) AS state FROM l"""

RAW_CITIES_STATES_SQL = f"""
SELECT count(DISTINCT nullif(job_city, '')) AS cities, count(DISTINCT nullif(job_state, '')) AS states,
       count(DISTINCT CASE WHEN nullif(job_city, '') IS NOT NULL AND nullif(job_state, '') IS NOT NULL
                           THEN [job_city, job_state] END) AS city_state_pairs
FROM {_CLEAN_RAW}"""

TOTAL_JOBS_PER_DATE_SQL = f"""
SELECT run_date, count(*) AS total_jobs, count(DISTINCT searchTitle) AS titles FROM {_CLEAN_RAW} GROUP BY run_date"""

SALARY_BY_TITLE_AND_PERIOD_SQL = f"""
SELECT searchTitle, job_salary_period AS pay_period, count(*) AS rows, count({_MID}) AS salaried_rows,
       {sq.mean_money(_MID)} AS average_midpoint, CAST(min({_MID}) AS DOUBLE) AS min_midpoint,
       CAST(max({_MID}) AS DOUBLE) AS max_midpoint
FROM {_CLEAN_RAW} GROUP BY searchTitle, job_salary_period"""

YEARLY_SALARY_BY_STATE_SQL = f"""
SELECT search_title, job_state AS state, count(*) AS rows, {sq.mean_money(_MID)} AS average_midpoint,
       CAST(min({_MID}) AS DOUBLE) AS min_midpoint, CAST(max({_MID}) AS DOUBLE) AS max_midpoint
FROM {_CLEAN_RAW}
WHERE job_salary_period = 'YEAR' AND job_min_salary IS NOT NULL AND job_max_salary IS NOT NULL
GROUP BY search_title, job_state"""

TOP_EMPLOYERS_SQL = f"""
WITH e AS (SELECT searchTitle, regexp_replace(employer_name, '^[{sq.WHITESPACE_CLASS}]+|[{sq.WHITESPACE_CLASS}]+$', '', 'g')
                  AS employer, job_id FROM {_CLEAN_RAW}),
p AS (SELECT searchTitle, employer, count(DISTINCT job_id) AS postings FROM e GROUP BY ALL),
t AS (SELECT searchTitle, count(DISTINCT job_id) AS ids FROM e GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY searchTitle ORDER BY postings DESC, employer) AS rank FROM p)
SELECT r.searchTitle, CAST(rank AS INT) AS rank, employer, postings, postings / ids AS share
FROM r JOIN t USING (searchTitle) WHERE rank <= 10"""

LATE_ARRIVALS_SQL = """
WITH d AS (SELECT run_date, date_diff('day', run_date, CAST(timezone('UTC', fetched_at) AS DATE)) AS delay
           FROM job_postings_raw)
SELECT run_date, count(*) AS rows, count(*) FILTER (WHERE delay > 0) AS late_rows,
       CAST(coalesce(max(delay) FILTER (WHERE delay > 0), 0) AS INT) AS max_delay_days,
       count(*) FILTER (WHERE delay > 0) / count(*) AS late_share
FROM d GROUP BY run_date"""

POSTING_AGE_BUCKETS_SQL = """
WITH p AS (SELECT search_title, run_date,
                  CASE WHEN regexp_matches(substr(job_posted_at_datetime_utc, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                       THEN TRY_CAST(substr(job_posted_at_datetime_utc, 1, 10) AS DATE) END AS posted
           FROM job_postings_raw),
a AS (SELECT search_title, posted, date_diff('day', posted, run_date) AS age FROM p)
SELECT search_title,
       CASE WHEN posted IS NULL THEN 'unknown' WHEN age < 0 THEN 'future' WHEN age <= 1 THEN '0-1'
            WHEN age <= 7 THEN '2-7' WHEN age <= 30 THEN '8-30' ELSE '31+' END AS bucket,
       count(*) AS rows
FROM a GROUP BY ALL"""

DAILY_VOLUME_SQL = f"""
WITH first AS (SELECT job_id, min(run_date) AS first_date FROM job_postings_raw WHERE job_id IS NOT NULL GROUP BY job_id),
g AS (SELECT run_date, search_title, count(*) AS raw_rows, count(*) FILTER (WHERE {sq.COMPLETE}) AS clean_rows,
             count(DISTINCT job_id) AS distinct_jobs FROM job_postings_raw GROUP BY ALL),
n AS (SELECT r.run_date, r.search_title, count(DISTINCT r.job_id) AS new_jobs
      FROM job_postings_raw r JOIN first f ON f.job_id = r.job_id AND f.first_date = r.run_date GROUP BY ALL)
SELECT g.run_date, g.search_title, raw_rows, clean_rows, distinct_jobs, coalesce(new_jobs, 0) AS new_jobs
FROM g LEFT JOIN n ON n.run_date = g.run_date AND n.search_title IS NOT DISTINCT FROM g.search_title"""

REPEATED_ROWS_SQL = """
WITH rows AS (SELECT run_date, count(*) AS rows FROM job_postings_raw GROUP BY run_date),
dist AS (SELECT run_date, count(*) AS n FROM (SELECT DISTINCT * FROM job_postings_raw) GROUP BY run_date),
seen AS (SELECT DISTINCT job_id, run_date, job_description FROM job_postings_raw WHERE job_id IS NOT NULL),
per_job AS (
  SELECT s.run_date, s.job_id,
         EXISTS (SELECT 1 FROM seen e WHERE e.job_id = s.job_id AND e.run_date < s.run_date) AS reseen,
         bool_or(NOT EXISTS (SELECT 1 FROM seen e WHERE e.job_id = s.job_id AND e.run_date < s.run_date
                               AND e.job_description IS NOT DISTINCT FROM s.job_description)) AS new_text
  FROM seen s GROUP BY s.run_date, s.job_id),
agg AS (SELECT run_date, count(*) FILTER (WHERE reseen) AS reseen_jobs,
               count(*) FILTER (WHERE reseen AND new_text) AS changed_jobs FROM per_job GROUP BY run_date)
SELECT rows.run_date, rows.rows, rows.rows - dist.n AS extra_copies,
       coalesce(reseen_jobs, 0) AS reseen_jobs, coalesce(changed_jobs, 0) AS changed_jobs
FROM rows JOIN dist USING (run_date) LEFT JOIN agg USING (run_date)"""

TITLE_OVERLAP_SQL = """
WITH jt AS (SELECT DISTINCT job_id, search_title FROM job_postings_raw
            WHERE job_id IS NOT NULL AND search_title IS NOT NULL)
SELECT a.search_title AS title_a, b.search_title AS title_b, count(*) AS shared_jobs
FROM jt a JOIN jt b ON a.job_id = b.job_id AND a.search_title < b.search_title
GROUP BY ALL"""

SKILL_DEMAND_SQL = """
WITH s AS (SELECT search_title, job_id, lower(trim(unnest(job_required_skills))) AS skill FROM job_postings_raw)
SELECT search_title, skill, count(DISTINCT job_id) AS postings FROM s
WHERE skill IS NOT NULL AND skill <> '' GROUP BY ALL"""

SUPPLY_DEMAND_SQL = f"""
WITH latest AS (SELECT max(run_date) AS day FROM job_postings_raw),
sup AS (SELECT search_title, count(DISTINCT job_id) AS postings FROM job_postings_raw, latest
        WHERE run_date = latest.day AND {sq.COMPLETE} GROUP BY ALL),
dem AS (SELECT search_title, count(*) AS resumes FROM resumes GROUP BY ALL)
SELECT p.search_title, p.active, coalesce(postings, 0) AS postings, coalesce(resumes, 0) AS resumes,
       CASE WHEN coalesce(resumes, 0) > 0 THEN coalesce(postings, 0) / resumes END AS per_resume
FROM search_plan p LEFT JOIN sup USING (search_title) LEFT JOIN dem USING (search_title)"""

SUMMARY_STATISTICS_SQL = f"""
WITH c AS (SELECT run_date, searchTitle, {sq.SALARY} AS salary, {sq.LOCATION} AS location FROM {_CLEAN_RAW}),
p AS (SELECT *, TRY_CAST({sq.part('salary', 0)} AS DOUBLE) AS lo, TRY_CAST({sq.part('salary', 1)} AS DOUBLE) AS hi,
             {sq.part('location', 0)} AS city, {sq.part('location', 1)} AS state FROM c),
t AS (SELECT run_date, searchTitle, count(*) AS total_jobs,
             {sq.mean_money(sq.midpoint_decimal('lo', 'hi'))} AS average_salary FROM p GROUP BY ALL),
d AS (SELECT run_date, count(DISTINCT city) AS city, count(DISTINCT state) AS state FROM p GROUP BY ALL)
SELECT t.run_date, searchTitle, total_jobs, average_salary, city, state FROM t JOIN d USING (run_date)"""


def remote_share_by_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remote, on-site and unstated clean postings per date and title."""
    return st.remote_share_by_title(_clean_raw(spark, tables_dir))


def salary_by_employment_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly salary midpoint statistics per title and employment type."""
    return st.salary_by_employment_type(_clean_raw(spark, tables_dir))


def publisher_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings listed by more than one job board, per date and title."""
    return st.publisher_overlap(_raw(spark, tables_dir))


REMOTE_SHARE_SQL = f"""
SELECT run_date, search_title, count(*) AS rows, count(*) FILTER (WHERE job_is_remote) AS remote,
       count(*) FILTER (WHERE NOT job_is_remote) AS onsite, count(*) FILTER (WHERE job_is_remote IS NULL) AS unknown,
       CASE WHEN count(job_is_remote) > 0
            THEN count(*) FILTER (WHERE job_is_remote) / count(job_is_remote) END AS remote_share
FROM {_CLEAN_RAW} GROUP BY run_date, search_title"""

SALARY_BY_EMPLOYMENT_TYPE_SQL = f"""
SELECT search_title, job_employment_type AS employment_type, count(*) AS rows,
       {sq.mean_money(_MID)} AS average_midpoint,
       CAST(min({_MID}) AS DOUBLE) AS min_midpoint, CAST(max({_MID}) AS DOUBLE) AS max_midpoint
FROM {_CLEAN_RAW}
WHERE job_salary_period = 'YEAR' AND job_min_salary IS NOT NULL AND job_max_salary IS NOT NULL
GROUP BY search_title, job_employment_type"""

PUBLISHER_OVERLAP_SQL = """
WITH b AS (SELECT run_date, search_title, job_id, count(DISTINCT job_publisher) AS boards
           FROM job_postings_raw WHERE job_id IS NOT NULL GROUP BY ALL)
SELECT run_date, search_title, count(*) AS jobs, count(*) FILTER (WHERE boards > 1) AS multi_board_jobs,
       max(boards) AS max_boards
FROM b GROUP BY run_date, search_title"""


def skill_salary_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly salary of postings listing each skill against the title's mean."""
    return st.skill_salary_premium(_clean_raw(spark, tables_dir))


SKILL_SALARY_PREMIUM_SQL = f"""
WITH r AS (SELECT *, {_MID} AS mid FROM {_CLEAN_RAW}
           WHERE job_salary_period = 'YEAR' AND {_MID} IS NOT NULL),
t AS (SELECT search_title, {sq.mean_money('mid')} AS title_average FROM r GROUP BY search_title),
s AS (SELECT search_title, job_id, mid,
             unnest(list_distinct(list_filter(list_transform(job_required_skills, lambda x: lower(trim(x))),
                                              lambda x: x IS NOT NULL AND x <> ''))) AS skill FROM r),
k AS (SELECT search_title, skill, count(DISTINCT job_id) AS postings, count(*) AS rows,
             {sq.mean_money('mid')} AS skill_average FROM s GROUP BY ALL)
SELECT k.search_title, skill, postings, rows, skill_average, title_average,
       round(skill_average - title_average, 2) AS premium
FROM k JOIN t USING (search_title)"""


def posting_lifetime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days between first and last sighting of postings, per search title."""
    return st.posting_lifetime(_clean_raw(spark, tables_dir))


POSTING_LIFETIME_SQL = f"""
WITH seen AS (SELECT job_id, search_title, run_date FROM {_CLEAN_RAW} WHERE job_id IS NOT NULL),
j AS (SELECT job_id, date_diff('day', min(run_date), max(run_date)) AS life, count(DISTINCT run_date) AS days
      FROM seen GROUP BY job_id),
t AS (SELECT DISTINCT search_title, job_id FROM seen)
SELECT search_title, count(*) AS jobs, round(avg(life), 2) AS mean_lifetime_days,
       max(life) AS max_lifetime_days, round(avg(CASE WHEN days = 1 THEN 1.0 ELSE 0.0 END), 4) AS single_day_share
FROM t JOIN j USING (job_id) GROUP BY search_title"""


def posting_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each posting's title, text and pay with the dates it was valid."""
    return st.posting_history(_clean_raw(spark, tables_dir))


POSTING_HISTORY_SQL = f"""
WITH s AS (
  SELECT job_id, run_date, job_title, job_description, job_min_salary, job_max_salary FROM {_CLEAN_RAW}
  QUALIFY row_number() OVER (PARTITION BY job_id, run_date ORDER BY fetched_at DESC, job_description, job_title,
                             job_min_salary NULLS FIRST, job_max_salary NULLS FIRST) = 1),
c AS (SELECT *, {{'title': job_title, 'text': job_description, 'low': job_min_salary, 'high': job_max_salary}} AS content FROM s),
m AS (SELECT *, row_number() OVER d = 1 OR content IS DISTINCT FROM lag(content) OVER d AS changed FROM c
      WINDOW d AS (PARTITION BY job_id ORDER BY run_date)),
v AS (SELECT *, CAST(count(*) FILTER (changed) OVER (PARTITION BY job_id ORDER BY run_date) AS INT) AS version FROM m)
SELECT job_id, version, valid_from, lead(valid_from) OVER (PARTITION BY job_id ORDER BY version) AS valid_to, days_seen,
       content.* FROM (
  SELECT job_id, version, min(run_date) AS valid_from, CAST(count(*) AS INT) AS days_seen, any_value(content) AS content
  FROM v GROUP BY job_id, version)"""
