"""The posting catalog: one row per posting id, upserted from each day's postings.

The catalog keeps, per job_id, its latest version (greatest run_date, then
fetched_at; ties to the smallest description), the first and last dates it
was seen, the dates and description digests seen so far, and its search
titles.  Merging is an aggregate of mergeable parts (minimum, set union),
so merging a date twice changes nothing, dates can be merged in any batch
sizes, and the result equals one merge over all dates.

Storage: a merge writes only the parts of its own dates, to a new folder, and then
appends a commit record that names the folders making up the catalog and the
source row count merged per date.  Readers combine the folders of the latest
commit, so a merge stopped part-way is invisible and is simply run again.  Once
there are ``MAX_FOLDERS``, the next merge writes all parts combined to one folder.  A date whose source row count grew since
it was merged (late rows) is merged again on the next run.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobsift.operators.cleaning import is_complete
from jobsift.session import path_exists

VERSIONS = "_commits"
# Folders that a reader combines at most.
MAX_FOLDERS = 16
LATEST_FIELDS = [
    "employer_name",
    "job_title",
    "job_apply_link",
    "job_description",
    "job_min_salary",
    "job_max_salary",
]
# Stored catalog rows: the latest version, its recency key and the sets seen.
PARTS_SCHEMA = T.StructType(
    [
        T.StructField("job_id", T.StringType()),
        T.StructField(
            "latest",
            T.StructType(
                [T.StructField(f, T.DoubleType() if f.endswith("salary") else T.StringType()) for f in LATEST_FIELDS]
            ),
        ),
        T.StructField(
            "latest_key",
            T.StructType(
                [
                    T.StructField("d", T.IntegerType()),
                    T.StructField("t", T.LongType()),
                    T.StructField("s", T.StringType()),
                ]
            ),
        ),
        T.StructField("dates", T.ArrayType(T.DateType())),
        T.StructField("digests", T.ArrayType(T.StringType())),
        T.StructField("search_titles", T.ArrayType(T.StringType())),
    ]
)
_COMMIT = T.StructType(
    [
        T.StructField("folders", T.ArrayType(T.StringType())),
        T.StructField("merged", T.MapType(T.StringType(), T.LongType())),
        T.StructField("committed_at", T.TimestampType()),
    ]
)


def _recency_key() -> Column:
    """Smaller is more recent: (-run_date, -fetched_at, description)."""
    return F.struct(
        (-F.unix_date(F.col("run_date"))).alias("d"),
        (-F.unix_micros(F.col("fetched_at"))).alias("t"),
        F.col("job_description").alias("s"),
    )


def _digest(c: Column) -> Column:
    return F.when(c.isNull(), F.lit("null")).otherwise(F.md5(c))


def day_parts(raw: DataFrame) -> DataFrame:
    """Catalog parts of raw rows: complete rows with a job_id, one part per id."""
    rows = raw.where(F.col("job_id").isNotNull() & is_complete())
    return rows.groupBy("job_id").agg(
        F.min_by(F.struct(*LATEST_FIELDS), _recency_key()).alias("latest"),
        F.min(_recency_key()).alias("latest_key"),
        F.array_sort(F.collect_set("run_date")).alias("dates"),
        F.array_sort(F.collect_set(_digest(F.col("job_description")))).alias("digests"),
        F.array_sort(F.collect_set("search_title")).alias("search_titles"),
    )


def combine(parts: DataFrame) -> DataFrame:
    """Merge catalog parts of the same job_id (associative and idempotent)."""
    return parts.groupBy("job_id").agg(
        F.min_by(F.col("latest"), F.col("latest_key")).alias("latest"),
        F.min("latest_key").alias("latest_key"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("dates")))).alias("dates"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("digests")))).alias("digests"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("search_titles")))).alias("search_titles"),
    )


def catalog_view(parts: DataFrame) -> DataFrame:
    """The published catalog columns."""
    return parts.select(
        "job_id",
        *[F.col(f"latest.{f}").alias(f) for f in LATEST_FIELDS],
        F.array_min("dates").alias("first_seen"),
        F.array_max("dates").alias("last_seen"),
        F.size("dates").alias("days_seen"),
        F.size("digests").alias("versions"),
        "search_titles",
    )


class PostingCatalog:
    """A versioned catalog table under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits(self) -> list[T.Row]:
        if path_exists(self.spark, f"{self.root}/{VERSIONS}") is False:
            return []
        try:
            rows = self.spark.read.schema(_COMMIT).json(f"{self.root}/{VERSIONS}").collect()
        except Exception as exc:  # nothing committed yet
            if "PATH_NOT_FOUND" in str(exc):
                return []
            raise
        return sorted(rows, key=lambda r: r.committed_at)

    def merged_counts(self) -> dict[dt.date, int]:
        """Source rows merged so far, per run date."""
        commits = self._commits()
        merged = dict(commits[-1].merged) if commits else {}
        return {dt.date.fromisoformat(k): v for k, v in merged.items()}

    def _read(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(PARTS_SCHEMA).parquet(*[f"{self.root}/{folder}" for folder in folders])

    def parts(self) -> DataFrame | None:
        """The catalog's parts, one per job_id."""
        commits = self._commits()
        return combine(self._read(commits[-1].folders)) if commits else None

    def pending(self, source_counts: dict[dt.date, int]) -> list[dt.date]:
        """Dates not merged yet, or with more source rows than when merged (late rows)."""
        done = self.merged_counts()
        return sorted(d for d, n in source_counts.items() if done.get(d, -1) < n)

    def merge(self, raw: DataFrame, dates: list[dt.date], source_counts: dict[dt.date, int]) -> None:
        """Upsert the rows of ``dates`` and commit."""
        if not dates:
            return
        commits = self._commits()
        folders = commits[-1].folders if commits else []
        parts = day_parts(raw.where(F.col("run_date").isin(dates)))
        if len(folders) >= MAX_FOLDERS:
            parts, folders = combine(self._read(folders).unionByName(parts)), []
        written = f"parts={uuid.uuid4().hex}"
        parts.write.parquet(f"{self.root}/{written}")
        merged = dict(commits[-1].merged) if commits else {}
        merged |= {d.isoformat(): source_counts[d] for d in dates}
        commit = self.spark.createDataFrame(
            [([*folders, written], merged, dt.datetime.now(dt.timezone.utc))], _COMMIT
        ).coalesce(1)
        commit.write.mode("append").json(f"{self.root}/{VERSIONS}")

    def read(self) -> DataFrame:
        parts = self.parts()
        if parts is None:
            parts = self.spark.createDataFrame([], PARTS_SCHEMA)
        return catalog_view(parts)


def source_counts(raw: DataFrame) -> dict[dt.date, int]:
    """Raw rows per run date (one small aggregate; a date count is bounded by days)."""
    return {r.run_date: r["count"] for r in raw.groupBy("run_date").count().collect() if r.run_date is not None}


def refresh_catalog(catalog: PostingCatalog, raw: DataFrame, batch_dates: int | None = None) -> list[dt.date]:
    """Merge every pending date in date order, ``batch_dates`` at a time (all at once by default).

    Each batch commits separately, so a stopped run resumes after the last
    committed batch.  Returns the dates merged.
    """
    counts = source_counts(raw)
    pending = catalog.pending(counts)
    step = batch_dates or max(1, len(pending))
    for i in range(0, len(pending), step):
        catalog.merge(raw, pending[i : i + step], counts)
    return pending
