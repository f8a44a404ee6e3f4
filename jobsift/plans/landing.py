"""Landing jobs: replay API responses into landed raw postings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.operators.api_fields import field_changes
from jobsift.schemas import RAW_FIELD_NAMES
from jobsift.session import work_dir
from jobsift.sources import api, landing, tables
from jobsift.sources.snapshots import read_snapshot, write_snapshot


def landing_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy landing file key of every fetched (run_date, search_title)."""
    return landing.landing_paths(tables.read_table(spark, tables_dir, tables.API_RESPONSES))


def fetch_and_land(spark: SparkSession, responses: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Parse ``responses``, quarantine the bad ones under ``root/_quarantine`` and
    land the postings under ``root``.  Returns (landed postings of the dates
    landed, quarantine), both read back from storage.
    """
    postings, quarantine = landing.parse_api_responses(responses)
    quarantine_path = f"{root.rstrip('/')}/_quarantine"
    dates = [r.run_date for r in responses.select("run_date").distinct().collect()]
    landing.land_postings(postings, root, dates)
    write_snapshot(quarantine, quarantine_path, dates)  # a date without bad responses loses its old ones
    landed = landing.scan_landed(spark, root).where(F.col("run_date").isin(dates))
    kept = read_snapshot(spark, quarantine_path, quarantine.drop("run_date").schema).select(quarantine.columns)
    return landed, kept


def fetch_and_land_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the API responses and land their postings as JSON per date and title."""
    responses = tables.read_table(spark, tables_dir, tables.API_RESPONSES)
    landed, _ = fetch_and_land(spark, responses, work_dir(spark, "landing"))
    return landed.select(*RAW_FIELD_NAMES, "run_date", "search_title", "page")


def fetch_search_plan(
    spark: SparkSession, plan: DataFrame, run_dates: list[dt.date], root: str, transport: str = "http", **options: str
) -> DataFrame:
    """Run every active search of ``plan`` for each date, land what it brings and log every request.

    Each request carries its search's own query, country and date range.
    Answers are stored under ``root/responses`` before they are read, postings
    land under ``root/postings``.  Returns one row per request, with the number of
    answers, the outcome and the number of postings.
    """
    root = root.rstrip("/")
    responses = api.fetch_to_table(api.fetch_postings(spark, plan, run_dates, transport, **options), f"{root}/responses")
    fetch_and_land(spark, responses, f"{root}/postings")
    days = F.explode(F.array(*[F.lit(day) for day in run_dates]))
    active = plan.where("active AND num_pages >= 1")
    requests = active.select(days.alias("run_date"), "*").select(
        "run_date", "search_title", F.explode(F.sequence(F.lit(1), "num_pages")).alias("page"), "query", "country", "date_posted"
    )
    return landing.fetch_log(requests, responses)


def api_field_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posting fields that the API added, dropped or retyped from one fetch date to the next."""
    return field_changes(tables.read_table(spark, tables_dir, tables.API_RESPONSES))


# Reference SQL (DuckDB) of the jobs above, over tables registered under their names.

LANDING_KEYS_SQL = """
SELECT run_date, search_title, strftime(run_date, '%Y-%m-%d') || '/' || replace(search_title, ' ', '') || '.json'
       AS landing_key, count(*) AS requests
FROM api_responses GROUP BY run_date, search_title"""

_STRING = "CASE WHEN json_type(e, '$.{f}') = 'VARCHAR' THEN json_extract_string(e, '$.{f}') END AS {f}"
_NUMBER = (
    "CASE WHEN json_type(e, '$.{f}') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') "
    "THEN CAST(json_extract(e, '$.{f}') AS DOUBLE) END AS {f}"
)

_GOOD_RESPONSES_CTE = """ok AS (
  SELECT *, row_number() OVER (PARTITION BY run_date, search_title, page ORDER BY fetched_at, request_id) AS n
  FROM api_responses
  WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.status') = 'VARCHAR' AND json_extract_string(body, '$.status') = 'OK'
    AND json_type(body, '$.data') = 'ARRAY')"""

LANDED_POSTINGS_SQL = f"""
WITH {_GOOD_RESPONSES_CTE},
e AS (SELECT run_date, search_title, page, unnest(json_extract(body, '$.data[*]')) AS e FROM ok WHERE n = 1)
SELECT """ + ", ".join(
    (_NUMBER if f in ("job_min_salary", "job_max_salary") else _STRING).format(f=f) for f in RAW_FIELD_NAMES
) + ", run_date, search_title, page FROM e"

FETCH_LOG_SQL = """
WITH r AS (
  SELECT run_date, search_title, unnest(range(1, num_pages + 1))::INT AS page, query, country, date_posted
  FROM (SELECT DISTINCT run_date FROM api_responses), search_plan WHERE active),
a AS (
  SELECT *, http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.status') = 'VARCHAR'
            AND json_extract_string(body, '$.status') = 'OK' AND json_type(body, '$.data') = 'ARRAY' AS good FROM api_responses),
n AS (
  SELECT run_date, search_title, page, count(*) AS attempts, count(*) FILTER (good) AS n_good,
         arg_min(CASE WHEN good THEN json_array_length(body, '$.data') END, (fetched_at, request_id)) FILTER (good) AS postings
  FROM a GROUP BY ALL)
SELECT r.*, coalesce(attempts, 0) AS attempts,
       CASE WHEN n_good > 0 THEN 'landed' WHEN attempts > 0 THEN 'failed' ELSE 'unanswered' END AS outcome,
       coalesce(postings, 0)::BIGINT AS postings
FROM r LEFT JOIN n USING (run_date, search_title, page)"""

FIELD_CHANGES_SQL = f"""
WITH {_GOOD_RESPONSES_CTE},
p AS (SELECT run_date, e FROM (SELECT run_date, unnest(json_extract(body, '$.data[*]')) AS e FROM ok WHERE n = 1) WHERE json_type(e) = 'OBJECT'),
f AS (SELECT run_date, e, unnest(json_keys(e)) AS field FROM p),
t AS (SELECT run_date, field, CASE json_type(e, '$."' || field || '"')
             WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object'
             WHEN 'DOUBLE' THEN 'decimal' WHEN 'NULL' THEN NULL ELSE 'integer' END AS type FROM f),
s AS (SELECT run_date, field, count(*) AS postings, count(*) FILTER (type IS NULL) AS nulls,
             coalesce(list_sort(list(DISTINCT type) FILTER (type IS NOT NULL)), []) AS types FROM t GROUP BY ALL),
d AS (SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS previous FROM (SELECT DISTINCT run_date FROM p)),
b AS (SELECT d.run_date, s.field, s.types AS old_types FROM d JOIN s ON s.run_date = d.previous)
SELECT run_date, field, coalesce(postings, 0) AS postings, coalesce(nulls, 0) AS nulls, coalesce(types, []) AS types,
       CASE WHEN types IS NULL THEN 'removed' WHEN old_types IS NULL THEN 'added'
            WHEN len(types) > 0 AND len(old_types) > 0 AND types <> old_types THEN 'retyped' ELSE 'same' END AS change
FROM s FULL JOIN b USING (run_date, field)"""
