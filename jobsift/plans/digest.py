"""The whole daily run: from API responses to each resume's digest of job links.

Per run date, five datasets follow from each other: landed postings, clean
postings, clean postings with vectors, summary statistics and digests.  Each is
committed per date with its time, and a stage runs for the dates whose dataset
is missing or older than the one it is made from.  So a run that was stopped goes
on where it stopped, and landing a date again renews all that follows from it
and nothing of other dates.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.operators import cleaning, search, statistics
from jobsift.operators.text import Vocabulary
from jobsift.plans import sql_fragments as sq
from jobsift.plans.landing import LANDED_POSTINGS_SQL, fetch_and_land
from jobsift.plans.resumes import MATCHING_RESUMES_SQL, load_resumes_frame
from jobsift.plans.search import WORD_COUNTS_SQL, word_counts
from jobsift.session import work_dir
from jobsift.sources import landing, tables
from jobsift.sources.snapshots import committed_dates, read_snapshot, write_snapshot

DIGEST = "resume_id bigint, ids array<string>, links array<string>, best_score double"


def _committed(spark: SparkSession, root: str) -> dict[dt.date, dt.datetime]:
    return {r.run_date: r.committed_at for r in committed_dates(spark, root).collect()}


def run_day(
    spark: SparkSession,
    responses: DataFrame,
    resumes: DataFrame,
    vocabulary: Vocabulary,
    root: str,
    run_dates: list[dt.date] | None = None,
    encode: Callable[[Column], Column] = word_counts,
    k: int = 3,
) -> DataFrame:
    """Bring the datasets under ``root`` up to date and return the digests ``run_date, <DIGEST>``.

    Dates named in ``run_dates`` are landed again; without it, every date of
    ``responses`` that has not landed yet.  ``resumes`` are as ``load_resumes``
    gives them; each date matches them with its own postings only.  A resume
    without a match has no digest.
    """
    root = root.rstrip("/")
    folders = {name: f"{root}/{name}" for name in ("clean_postings", "embedded_postings", "summary_statistics", "digests")}
    folders["landing"] = f"{root}/landing/_quarantine"  # committed last when a date lands
    dates = run_dates or sorted(r.run_date for r in responses.select("run_date").distinct().collect())
    landed = {} if run_dates else _committed(spark, folders["landing"])
    if new := [day for day in dates if day not in landed]:
        fetch_and_land(spark, responses.where(F.col("run_date").isin(new)), f"{root}/landing")

    def stage(name: str, source: str, make: Callable[[list[dt.date]], DataFrame], partition_by: tuple[str, ...] = ()) -> None:
        made, given = _committed(spark, folders[name]), _committed(spark, folders[source])
        if due := [day for day in dates if day in given and (day not in made or made[day] < given[day])]:
            write_snapshot(make(due), folders[name], due, partition_by)

    def clean(due: list[dt.date]) -> DataFrame:
        return cleaning.clean_postings(landing.scan_landed(spark, f"{root}/landing").where(F.col("run_date").isin(due)), vocabulary)

    schema = cleaning.clean_postings(spark.createDataFrame([], landing.LANDED), vocabulary).schema

    def stored(due: list[dt.date]) -> DataFrame:
        return read_snapshot(spark, folders["clean_postings"], schema).where(F.col("run_date").isin(due))

    def embed(postings: DataFrame) -> DataFrame:
        texts = postings.select("clean_description").distinct()  # postings repeat their texts
        return postings.join(texts.withColumn("embedding", encode(F.col("clean_description"))), "clean_description")

    def digests(due: list[dt.date]) -> DataFrame:
        postings = read_snapshot(spark, folders["embedded_postings"], embed(stored([])).schema).where(F.col("run_date").isin(due))
        people = vocabulary.with_clean_text(resumes, "resume_text", "clean_text")
        return digest(people.withColumn("embedding", encode(F.col("clean_text"))), postings, due, k)

    stage("clean_postings", "landing", clean, partition_by=("searchTitle",))
    stage("embedded_postings", "clean_postings", lambda due: embed(stored(due)))
    stage("summary_statistics", "clean_postings", lambda due: statistics.summary_statistics(stored(due)))
    stage("digests", "embedded_postings", digests)
    found = read_snapshot(spark, folders["digests"], spark.createDataFrame([], DIGEST).schema)
    return found.where(F.col("run_date").isin(dates)).select("run_date", *[c for c in found.columns if c != "run_date"])


def digest(resumes: DataFrame, postings: DataFrame, run_dates: list[dt.date], k: int = 3) -> DataFrame:
    """``run_date, <DIGEST>``: each resume's ``k`` best postings of each date, best first.

    Both sides carry an ``embedding``.  Dates become part of ids and titles, so one
    search serves all dates without mixing them.
    """

    def dated(name: str) -> Column:
        return F.struct("run_date", name)

    distinct = postings.distinct().withColumns({"id": dated("id"), "searchTitle": dated("searchTitle")})
    asked = (
        resumes.where(F.col("searchTitle").isNotNull())
        .select("resume_id", "searchTitle", "city", "embedding", F.explode(F.array(*[F.lit(day) for day in run_dates])).alias("run_date"))
        .withColumns({"resume_id": dated("resume_id"), "searchTitle": dated("searchTitle")})
    )
    hits = search.top_k_embedded(asked, distinct, k)
    matches = F.array_sort(F.collect_list(F.struct("rank", F.col("id.id").alias("id"), "jobUrl", "similarity_score")))
    return (
        hits.groupBy("resume_id").agg(matches.alias("m"))
        .select("resume_id.*", F.col("m.id").alias("ids"), F.col("m.jobUrl").alias("links"), F.col("m")[0]["similarity_score"].alias("best_score"))
    )


def daily_job_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every date's digests of the best job links for each stored resume."""
    responses = tables.read_table(spark, tables_dir, tables.API_RESPONSES)
    resumes = load_resumes_frame(spark, tables_dir)
    return run_day(spark, responses, resumes, tables.vocabulary(spark, tables_dir), work_dir(spark, "daily_digest"))


# Reference SQL (DuckDB), over tables registered under their names.
DIGESTS_SQL = f"""
WITH {sq.VOCABULARY_CTE}, job_postings_raw AS ({LANDED_POSTINGS_SQL}), {sq.candidates_cte('run_date')},
c AS (SELECT cand.*, {sq.clean_text('description')} AS text FROM cand, vocab),
r AS (SELECT l.*, {sq.clean_text('resume_text')} AS text FROM ({MATCHING_RESUMES_SQL}) l, vocab WHERE resume_text IS NOT NULL),
cv AS (SELECT text, {WORD_COUNTS_SQL} AS v FROM (SELECT DISTINCT text FROM c WHERE text <> '')),
rv AS (SELECT resume_id, searchTitle, city, {WORD_COUNTS_SQL} AS v FROM r WHERE text <> ''),
pairs AS (
  SELECT c.run_date, rv.resume_id, c.id, c.description, c.jobUrl, {sq.cosine_score('rv.v', 'cv.v')} AS score
  FROM rv JOIN c ON c.searchTitle = rv.searchTitle AND (rv.city IS NULL OR {sq.part('c.location', 0)} = rv.city)
          JOIN cv ON cv.text = c.text),
hits AS (
  SELECT *, row_number() OVER (PARTITION BY run_date, resume_id ORDER BY score DESC, id, description, jobUrl) AS rank FROM pairs)
SELECT run_date, resume_id, list(id ORDER BY rank) AS ids, list(jobUrl ORDER BY rank) AS links, max(score) AS best_score
FROM hits WHERE rank <= 3 GROUP BY run_date, resume_id"""
