"""The landing zone: job-search API responses in, raw posting files out.

* :func:`parse_api_responses` replays API responses (as fetched) into raw
  postings, one row per element of each good response's ``data`` array, and
  a quarantine of the responses that give none.
* :func:`land_postings` writes raw postings as JSON lines partitioned by
  ``run_date`` and ``search_title``, replacing each landed date whole.
* :func:`scan_landed` / :func:`scan_legacy` read landed files back with the
  declared schema: the partitioned layout, and the older layout of one file
  ``<YYYY-MM-DD>/<title without spaces>.json`` per search holding one JSON
  array on one line.

Response bodies are parsed with ``try_parse_json`` into VARIANT values, so
the type of every field can be checked: a value of the wrong JSON type
becomes null instead of being coerced to text.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobsift.functions import postings as pf
from jobsift.schemas import RAW_POSTING_FIELDS
from jobsift.session import path_exists, work_dir
from jobsift.sources.files import decoded

_NUMBER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"

# Landed file schema: the posting fields plus the requested page.
LANDED_FILE = T.StructType(list(RAW_POSTING_FIELDS.fields) + [T.StructField("page", T.IntegerType())])
# Landed table schema including the folder columns.
LANDED = T.StructType(
    list(LANDED_FILE.fields)
    + [T.StructField("run_date", T.DateType()), T.StructField("search_title", T.StringType())]
)
# Cap on search-plan rows joined by broadcast when mapping legacy file names.
BROADCAST_PLAN_ROWS = 100_000
# Landing dates written at the same time.
CONCURRENT_DATES = 8


def _typed(value: Column, field: T.StructField) -> Column:
    """A VARIANT value as the field's type, or null when its JSON type differs."""
    kind = F.schema_of_variant(value)
    if isinstance(field.dataType, T.DoubleType):
        return F.when(kind.rlike(_NUMBER_TYPE), F.variant_get(value, "$", "double"))
    return F.when(kind == "STRING", F.variant_get(value, "$", "string"))


def response_status(responses: DataFrame) -> DataFrame:
    """Each response with its parsed body (``__body``) and a ``problem`` (null when good).

    Good: HTTP 200, a JSON object body with status 'OK' and an array ``data``.
    """
    body = F.try_parse_json(F.col("body"))
    data_kind = F.schema_of_variant(F.try_variant_get(F.col("__body"), "$.data", "variant"))
    problem = (
        F.when(F.col("http_status") != 200, F.concat(F.lit("http_"), F.col("http_status").cast("string")))
        .when(F.col("body").isNull(), "no_body")
        .when(F.col("__body").isNull(), "invalid_json")
        .when(~F.schema_of_variant(F.col("__body")).startswith("OBJECT"), "not_an_object")
        .when(F.coalesce(F.try_variant_get(F.col("__body"), "$.status", "string"), F.lit("")) != "OK", "status_not_ok")
        .when(~F.coalesce(data_kind.startswith("ARRAY"), F.lit(False)), "no_data_array")
    )
    return responses.withColumn("__body", body).withColumn("problem", problem)


def first_good_responses(checked: DataFrame) -> DataFrame:
    """Among good responses of one (run_date, search_title, page), the earliest
    by fetched_at (ties: smallest request_id).  Retries add nothing.

    A key holds only the retries of one request, so the window stays small.
    """
    w = Window.partitionBy("run_date", "search_title", "page").orderBy("fetched_at", "request_id")
    good = checked.where(F.col("problem").isNull())
    return good.withColumn("__n", F.row_number().over(w)).where(F.col("__n") == 1).drop("__n")


def unpack_postings(responses: DataFrame) -> DataFrame:
    """One raw posting per element of ``data``, typed as :data:`LANDED`."""
    elements = responses.select(
        F.explode(F.try_variant_get(F.col("__body"), "$.data", "array<variant>")).alias("__e"),
        "run_date",
        "search_title",
        "page",
    )
    fields = [
        _typed(F.try_variant_get(F.col("__e"), f"$.{f.name}", "variant"), f).alias(f.name)
        for f in RAW_POSTING_FIELDS.fields
    ]
    return elements.select(*fields, "run_date", "search_title", "page")


def fetch_log(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Each of ``requests`` with its ``attempts``, ``outcome`` and the ``postings`` it brought.

    ``requests`` are rows of ``run_date, search_title, page`` and the settings sent.
    Attempts are the answers received.  A request has ``landed`` if one of them is
    good (the earliest counts), ``failed`` if none is, and is ``unanswered`` without any.
    """
    key = ["run_date", "search_title", "page"]
    checked = response_status(responses)
    answers = checked.groupBy(*key).agg(F.count(F.lit(1)).alias("attempts"))
    size = F.size(F.try_variant_get(F.col("__body"), "$.data", "array<variant>")).cast("long")
    brought = first_good_responses(checked).select(*key, size.alias("postings"))
    outcome = F.when(F.col("postings").isNotNull(), "landed").when(F.col("attempts").isNotNull(), "failed").otherwise("unanswered")
    return requests.join(answers, key, "left").join(brought, key, "left").select(
        *requests.columns,
        F.coalesce("attempts", F.lit(0)).alias("attempts"), outcome.alias("outcome"), F.coalesce("postings", F.lit(0)).alias("postings"),
    )


def parse_api_responses(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(postings, quarantine) of a table of API responses.

    The quarantine lists every response that gives no postings, with its
    request_id and the problem found.
    """
    checked = response_status(responses)
    quarantine = checked.where(F.col("problem").isNotNull()).select(
        "request_id", "run_date", "search_title", "page", "fetched_at", "http_status", "problem"
    )
    return unpack_postings(first_good_responses(checked)), quarantine


def land_postings(postings: DataFrame, root: str, run_dates: Iterable[dt.date] | None = None) -> None:
    """Write raw postings as JSON lines under ``run_date=<d>/search_title=<t>/``.

    Each landed date's folder is replaced whole (a title missing from the new
    data leaves no stale folder), other dates are untouched, and landing the
    same responses again changes nothing.  ``run_dates`` (default: the dates
    present) lists the dates to replace; a date without postings becomes
    empty.  Dates are written as separate jobs, a few at a time, from rows
    that were parsed once and staged by date.
    """
    spark = postings.sparkSession
    staging = work_dir(spark, "landing_staging")
    postings.hint("rebalance", "run_date").write.partitionBy("run_date").parquet(staging)
    schema = T.StructType([f for f in postings.schema if f.name != "run_date"] + [T.StructField("run_date", T.DateType())])
    staged = spark.read.schema(schema).parquet(staging)
    dates = sorted(set(run_dates)) if run_dates is not None else sorted(
        r.run_date for r in staged.select("run_date").distinct().collect() if r.run_date is not None
    )

    def write(day: dt.date) -> None:
        (
            staged.where(F.col("run_date") == F.lit(day))
            .drop("run_date")
            .hint("rebalance", "search_title")
            .write.mode("overwrite")
            .partitionBy("search_title")
            .json(f"{root.rstrip('/')}/run_date={day.isoformat()}")
        )

    if dates:
        with ThreadPoolExecutor(max_workers=min(CONCURRENT_DATES, len(dates))) as pool:
            list(pool.map(write, dates))


def scan_landed(spark: SparkSession, root: str, run_date: dt.date | None = None) -> DataFrame:
    """Read the partitioned landing layout with the declared schema.

    Partition columns come from the folder names; ``run_date`` prunes folders.
    """
    if path_exists(spark, root) is False:
        return spark.createDataFrame([], LANDED)
    try:
        df = spark.read.schema(LANDED).json(root)
    except Exception as exc:  # nothing landed yet
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], LANDED)
        raise
    if run_date is not None:
        df = df.where(F.col("run_date") == F.lit(run_date))
    return df


def scan_legacy(
    spark: SparkSession, root: str, search_plan: DataFrame, run_date: dt.date | None = None
) -> DataFrame:
    """Read the legacy layout ``<YYYY-MM-DD>/<title without spaces>.json``.

    Each file holds one JSON array on one line; Spark reads each array
    element as a row, and ``[]`` as none.  The run date comes from the folder
    and the search title from ``search_plan``: the title whose spaces-removed
    form equals the file name.  Only the requested date's folder is listed.
    """
    pattern = f"{root.rstrip('/')}/{run_date.isoformat() if run_date else '*'}/*.json"
    extra = [T.StructField("run_date", T.DateType()), T.StructField("search_title", T.StringType())]
    folder = f"{root.rstrip('/')}/{run_date.isoformat()}" if run_date else root
    if path_exists(spark, folder) is False:
        return spark.createDataFrame([], T.StructType(list(RAW_POSTING_FIELDS.fields) + extra))
    try:
        files = spark.read.schema(RAW_POSTING_FIELDS).json(pattern)
    except Exception as exc:  # no file for the date (or at all)
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], T.StructType(list(RAW_POSTING_FIELDS.fields) + extra))
    files = files.withColumn("__path", decoded(F.col("_metadata.file_path")))
    titles = search_plan.select(
        F.col("search_title"), F.replace(F.col("search_title"), F.lit(" "), F.lit("")).alias("__stem")
    )
    if titles.limit(BROADCAST_PLAN_ROWS + 1).count() <= BROADCAST_PLAN_ROWS:
        titles = F.broadcast(titles)
    located = files.withColumn(
        "run_date", F.to_date(F.regexp_extract("__path", r"/([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]+$", 1))
    ).withColumn("__stem", F.regexp_extract("__path", r"/([^/]+)\.json$", 1))
    return located.join(titles, "__stem", "left").drop("__stem", "__path")


def landing_paths(responses: DataFrame) -> DataFrame:
    """Legacy landing key and request count of each fetched (run_date, search_title)."""
    return (
        responses.groupBy("run_date", "search_title")
        .agg(F.count(F.lit(1)).alias("requests"))
        .select(
            "run_date",
            "search_title",
            pf.landing_key(F.col("run_date"), F.col("search_title")).alias("landing_key"),
            "requests",
        )
    )
