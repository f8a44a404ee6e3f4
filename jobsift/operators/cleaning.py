"""Turning raw postings into clean postings.

Cleaning is one narrow projection: a validity filter, field renames, the
composed location and salary text and the cleaned description.  It needs no
shuffle and no state, so it works unchanged on a streaming DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.functions import postings as pf
from jobsift.functions import text as tx
from jobsift.operators.text import Vocabulary
from jobsift.schemas import CLEAN_COLUMNS, REQUIRED_RAW_FIELDS

# Raw field -> standard posting field.
STANDARD_NAMES = {
    "job_id": "id",
    "employer_name": "companyName",
    "job_title": "title",
    "job_apply_link": "jobUrl",
    "job_posted_at_datetime_utc": "postedTime",
    "job_description": "description",
    "search_title": "searchTitle",
    "run_date": "run_date",
}


def is_complete(required: list[str] = REQUIRED_RAW_FIELDS) -> Column:
    """True when every required field is non-null and not only whitespace."""
    return reduce(lambda a, b: a & b, [tx.has_text(F.col(c)) for c in required])


def drop_incomplete(df: DataFrame, required: list[str] = REQUIRED_RAW_FIELDS) -> DataFrame:
    """Keep rows whose required fields all hold text; rows are returned unchanged.

    A null counts as blank and drops only its own row.
    """
    return df.where(is_complete(required))


def quarantine_reasons(df: DataFrame, required: list[str] = REQUIRED_RAW_FIELDS) -> DataFrame:
    """Rows that :func:`drop_incomplete` drops, with the blank fields named.

    ``reasons`` lists the blank required fields in order; ``null_fields``
    counts those that are null rather than whitespace.
    """
    reasons = F.filter(
        F.array(*[F.when(tx.is_blank(F.col(c)), F.lit(c)) for c in required]), lambda x: x.isNotNull()
    )
    null_fields = reduce(lambda a, b: a + b, [F.col(c).isNull().cast("int") for c in required])
    return df.where(~is_complete(required)).withColumn("reasons", reasons).withColumn("null_fields", null_fields)


def standardize_fields(df: DataFrame, mapping: dict[str, str] = STANDARD_NAMES) -> DataFrame:
    """Rename raw fields to standard names and drop all others; values are copied exactly."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def tag_search_title(df: DataFrame, title: str) -> DataFrame:
    """Tag rows of a single-search feed with the search that found them."""
    return df.withColumn("searchTitle", F.lit(title))


def with_location(df: DataFrame, out: str = "location") -> DataFrame:
    return df.withColumn(out, pf.compose_location(F.col("job_city"), F.col("job_state"), F.col("job_country")))


def with_salary(df: DataFrame, out: str = "salary") -> DataFrame:
    return df.withColumn(out, pf.compose_salary(F.col("job_min_salary"), F.col("job_max_salary")))


def clean_postings(raw: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """The ten clean posting fields plus ``run_date`` for every complete raw row.

    Repeated rows stay repeated; nothing is trimmed.  With an inline
    vocabulary the whole step is one projection over the scan.
    """
    kept = drop_incomplete(raw)
    shaped = kept.select(
        F.col("job_id").alias("id"),
        F.col("employer_name").alias("companyName"),
        F.col("job_title").alias("title"),
        pf.compose_salary(F.col("job_min_salary"), F.col("job_max_salary")).alias("salary"),
        F.col("job_apply_link").alias("jobUrl"),
        pf.compose_location(F.col("job_city"), F.col("job_state"), F.col("job_country")).alias("location"),
        F.col("job_posted_at_datetime_utc").alias("postedTime"),
        F.col("job_description").alias("description"),
        F.col("search_title").alias("searchTitle"),
        F.col("run_date"),
    )
    return vocabulary.with_clean_text(shaped, "description", "clean_description").select(*CLEAN_COLUMNS)


def union_feeds(*feeds: DataFrame) -> DataFrame:
    """UNION ALL of feeds by column name; a column missing from a feed is null there."""
    if not feeds:
        raise ValueError("union_feeds needs at least one feed")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), feeds)
