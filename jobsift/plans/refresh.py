"""The daily batch: clean, attach vectors, summarize, and keep the catalog.

:func:`refresh` is rerunnable: every dataset is written as dated snapshots
(replaced whole, committed by a marker), and a date counts as finished only
when all of its datasets are committed.  A rerun redoes only unfinished
dates; a second run with nothing new writes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobsift.operators import catalog as cat
from jobsift.operators import cleaning, statistics
from jobsift.operators.text import Vocabulary
from jobsift.plans import sql_fragments as sq
from jobsift.schemas import CLEAN_COLUMNS
from jobsift.session import work_dir
from jobsift.sources import tables
from jobsift.sources.snapshots import clear_staging, committed_dates, read_snapshot, write_snapshot

DATASETS = ("clean_postings", "embedded_postings", "summary_statistics")
# Beside them: how many raw rows each finished date was made from.
SOURCE_ROWS = "source_rows"
_SOURCE_ROWS_SCHEMA = T.StructType([T.StructField("source_rows", T.LongType())])
VECTOR_MODEL = "enc-v2"
VECTOR_DIMS = 64


def _dataset_root(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def finished_dates(spark: SparkSession, root: str) -> dict[dt.date, int]:
    """Dates whose datasets are all committed, with the raw rows that they were made from."""
    done = read_snapshot(spark, _dataset_root(root, SOURCE_ROWS), _SOURCE_ROWS_SCHEMA)
    return {r.run_date: r.source_rows for r in done.collect()}


def refresh(
    spark: SparkSession,
    raw: DataFrame,
    posting_vectors: DataFrame,
    vocabulary: Vocabulary,
    root: str,
    run_dates: list[dt.date] | None = None,
    clear_clean_after: bool = False,
) -> DataFrame:
    """Write the clean, embedded and statistics snapshots of each date that needs them.

    Dates named in ``run_dates`` are always written; without it, those whose raw
    rows have changed in number since, so late rows are taken in.  Returns the manifest ``(run_date, dataset, rows)`` of the requested dates
    (default: every date in ``raw``), read from the commit markers.  With
    ``clear_clean_after`` the clean snapshot of each processed date is
    replaced by an empty one once its statistics are committed (the clean
    postings then act as staging).
    """
    arrived = raw.where(F.col("run_date").isin(run_dates)) if run_dates else raw
    arrived = {r["run_date"]: r["count"] for r in arrived.groupBy("run_date").count().collect()}
    dates = run_dates or sorted(arrived)
    finished = {} if run_dates else finished_dates(spark, root)
    todo = sorted(day for day in set(dates) if finished.get(day) != arrived.get(day, 0))
    if todo:
        day_raw = raw.where(F.col("run_date").isin(todo))
        clean_root = _dataset_root(root, "clean_postings")
        write_snapshot(cleaning.clean_postings(day_raw, vocabulary), clean_root, todo, partition_by=("searchTitle",))
        clean_schema = cleaning.clean_postings(raw.limit(0), vocabulary).drop("run_date").schema
        clean = read_snapshot(spark, clean_root, clean_schema).where(F.col("run_date").isin(todo))
        vectors = posting_vectors.where(
            (F.col("model") == VECTOR_MODEL)
            & F.col("embedding").isNotNull()
            & (F.size("embedding") == VECTOR_DIMS)
        ).select(F.col("job_id").alias("id"), "model", "embedding")
        embedded = clean.join(vectors, "id").select(*CLEAN_COLUMNS, "model", "embedding")
        write_snapshot(embedded, _dataset_root(root, "embedded_postings"), todo)
        write_snapshot(statistics.summary_statistics(clean), _dataset_root(root, "summary_statistics"), todo)
        # Last, so that a run stopped before this point is done again.
        counted = spark.createDataFrame([(day, arrived.get(day, 0)) for day in todo], "run_date date, source_rows long")
        write_snapshot(counted, _dataset_root(root, SOURCE_ROWS), todo)
        if clear_clean_after:
            for day in todo:
                clear_staging(spark, clean_root, clean_schema, day, partition_by=("searchTitle",))
    manifests = [
        committed_dates(spark, _dataset_root(root, name))
        .where(F.col("run_date").isin(dates))
        .select("run_date", F.lit(name).alias("dataset"), "rows")
        for name in DATASETS
    ]
    out = manifests[0]
    for m in manifests[1:]:
        out = out.unionByName(m)
    return out


def daily_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the daily batch for every run date, twice: the second run finds
    every date finished and changes nothing.  Returns the manifest."""
    raw = tables.read_table(spark, tables_dir, tables.RAW_POSTINGS)
    vectors = tables.read_table(spark, tables_dir, tables.POSTING_VECTORS)
    vocab = tables.vocabulary(spark, tables_dir)
    root = work_dir(spark, "daily_refresh")
    refresh(spark, raw, vectors, vocab, root)
    manifest = refresh(spark, raw, vectors, vocab, root)
    return manifest.withColumn("rows", F.col("rows").cast("long"))


def snapshot_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the two latest dates' clean postings, overwrite the latest again,
    and read both back without clean_description."""
    raw = tables.read_table(spark, tables_dir, tables.RAW_POSTINGS)
    vocab = tables.vocabulary(spark, tables_dir)
    dates = [r.run_date for r in raw.select("run_date").distinct().orderBy(F.desc("run_date")).limit(2).collect()]
    clean = cleaning.clean_postings(raw.where(F.col("run_date").isin(dates)), vocab)
    root = work_dir(spark, "snapshots")
    write_snapshot(clean, root, dates)
    write_snapshot(clean, root, dates[:1])
    back = read_snapshot(spark, root, clean.drop("run_date").schema, exclude=("clean_description",))
    return back.select(*[c for c in CLEAN_COLUMNS if c != "clean_description"])


def merge_posting_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert each date's postings into the catalog in date order, then merge once
    more (a no-op) and read the catalog."""
    raw = tables.read_table(spark, tables_dir, tables.RAW_POSTINGS)
    catalog = cat.PostingCatalog(spark, work_dir(spark, "catalog"))
    cat.refresh_catalog(catalog, raw, batch_dates=1)
    cat.refresh_catalog(catalog, raw)
    return catalog.read()


# Reference SQL (DuckDB) of the jobs above, over tables registered under their names.

LATEST_TWO_DATES_CLEAN_SQL = f"""
WITH {sq.VOCABULARY_CTE},
d AS (SELECT DISTINCT run_date FROM job_postings_raw ORDER BY run_date DESC LIMIT 2),
c AS ({sq.CLEAN_POSTINGS_SELECT})
SELECT id, companyName, title, salary, jobUrl, location, postedTime, description, searchTitle, run_date
FROM c WHERE run_date IN (SELECT run_date FROM d)"""

POSTING_CATALOG_SQL = f"""
WITH c AS (SELECT * FROM job_postings_raw WHERE job_id IS NOT NULL AND {sq.COMPLETE}),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY job_id
                                ORDER BY run_date DESC, fetched_at DESC, job_description) AS n FROM c) WHERE n = 1),
a AS (SELECT job_id, min(run_date) AS first_seen, max(run_date) AS last_seen,
             CAST(count(DISTINCT run_date) AS INT) AS days_seen, CAST(count(DISTINCT job_description) AS INT) AS versions,
             list_sort(list(DISTINCT search_title)) AS search_titles FROM c GROUP BY job_id)
SELECT job_id, employer_name, job_title, job_apply_link, job_description, job_min_salary, job_max_salary,
       first_seen, last_seen, days_seen, versions, search_titles
FROM l JOIN a USING (job_id)"""

REFRESH_MANIFEST_SQL = f"""
WITH d AS (SELECT DISTINCT run_date FROM job_postings_raw),
c AS (SELECT run_date, job_id, search_title FROM job_postings_raw WHERE {sq.COMPLETE}),
v AS (SELECT job_id FROM posting_vectors WHERE model = 'enc-v2' AND embedding IS NOT NULL AND len(embedding) = 64)
SELECT d.run_date, 'clean_postings' AS dataset, (SELECT count(*) FROM c WHERE c.run_date = d.run_date) AS rows FROM d
UNION ALL
SELECT d.run_date, 'embedded_postings',
       (SELECT count(*) FROM c JOIN v USING (job_id) WHERE c.run_date = d.run_date) FROM d
UNION ALL
SELECT d.run_date, 'summary_statistics',
       (SELECT count(DISTINCT search_title) FROM c WHERE c.run_date = d.run_date) FROM d"""
