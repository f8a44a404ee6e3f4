"""Fetching postings from a job-search API as a Spark data source.

``spark.read.format("jobsearch")`` returns one row per answer of the service, in
the same shape as stored API responses, so :mod:`jobsift.sources.landing` parses
and lands them.  Requests are spread over tasks: one input partition per run
date and search, which carries that search's own settings and asks for its
pages in turn.  Each task waits ``pause_seconds`` before a request, which bounds
the call rate by the number of concurrent tasks.

The transport is named by the ``transport`` option: a built-in name or
``module:function``, imported on the executors.  It takes a :class:`Request` and
the options and returns the answers it got, an :class:`Answer` each; none if the
service did not answer.  Two are built in:

* ``http`` - an HTTPS GET against ``endpoint`` with the ``api_key_env``
  header taken from the executor's environment, tried up to ``attempts`` times;
* ``replay`` - recorded answers (Parquet files of stored API responses in
  folders ``run_date=<date>`` under ``replay_dir``), for offline runs and tests.

Because fetching has side effects that repeat on retry, write the fetched
responses (for example with :func:`fetch_to_table`) before using them twice.
"""

from __future__ import annotations

import datetime as dt
import functools
import hashlib
import importlib
import json
import os
import time
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from jobsift.session import ship_package_code
from jobsift.sources.files import open_folder

RESPONSE_SCHEMA = (
    "request_id bigint, run_date date, search_title string, page int, fetched_at timestamp, "
    "http_status int, body string"
)
# What a search sends with each of its requests, beside the page.
SETTINGS = ("search_title", "query", "country", "date_posted")


@dataclass(frozen=True)
class Request:
    """One page of one search on one date, with the settings that are sent along."""

    run_date: dt.date
    search_title: str
    query: str
    country: str | None
    date_posted: str | None
    page: int


@dataclass(frozen=True)
class Answer:
    """What came back; without an id or time, the reader numbers and dates the answer."""

    http_status: int
    body: str | None
    request_id: int | None = None
    fetched_at: dt.datetime | None = None


def http_transport(request: Request, options: dict) -> list[Answer]:
    """HTTPS GET of one result page, repeated after a failure."""
    import urllib.error
    import urllib.parse
    import urllib.request

    settings = {"query": request.query, "country": request.country, "date_posted": request.date_posted, "page": request.page, "num_pages": 1}
    params = urllib.parse.urlencode({name: value for name, value in settings.items() if value is not None})
    call = urllib.request.Request(f"{options['endpoint']}?{params}")
    key_env = options.get("api_key_env")
    if key_env and os.environ.get(key_env):
        call.add_header(options.get("api_key_header", "X-API-Key"), os.environ[key_env])
    answers: list[Answer] = []
    for attempt in range(int(options.get("attempts", "3"))):
        if attempt:
            time.sleep(float(options.get("retry_seconds", "5")) * attempt)
        try:
            with urllib.request.urlopen(call, timeout=float(options.get("timeout_seconds", "30"))) as response:
                return [*answers, Answer(response.status, response.read().decode("utf-8"))]
        except urllib.error.HTTPError as error:
            answers.append(Answer(error.code, None))
        except OSError:  # no connection, or none in time
            continue
    return answers


def replay_transport(request: Request, options: dict) -> list[Answer]:
    """The recorded answers to a request."""
    found = _recorded(options["replay_dir"], request.run_date.isoformat()).get((request.search_title, request.page), [])
    return [Answer(r["http_status"], r["body"], r["request_id"], r["fetched_at"]) for r in found]


@functools.lru_cache(maxsize=1)
def _recorded(replay_dir: str, day: str) -> dict[tuple[str, int], list[dict]]:
    """One date's recorded answers by search title and page; a worker reads them once for all its searches."""
    system, root = open_folder(replay_dir)
    answers: dict[tuple[str, int], list[dict]] = {}
    for info in system.get_file_info(fs.FileSelector(f"{root}/run_date={day}", allow_not_found=True, recursive=True)):
        if info.extension == "parquet":
            for row in pq.read_table(info.path, filesystem=system, partitioning=None).to_pylist():
                answers.setdefault((row["search_title"], row["page"]), []).append(row)
    return answers


def _in_utc(time: dt.datetime) -> dt.datetime:
    """Times without a zone are in UTC, as Parquet files keep them."""
    return time if time.tzinfo else time.replace(tzinfo=dt.timezone.utc)


def _resolve(name: str):
    """A transport by name: 'http', 'replay', or 'module:function'."""
    builtin = {"http": http_transport, "replay": replay_transport}
    if name in builtin:
        return builtin[name]
    module, _, attr = name.partition(":")
    return getattr(importlib.import_module(module), attr)


class JobSearchReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = dict(options)

    def partitions(self) -> list[InputPartition]:
        days = json.loads(self.options["run_dates"])
        return [InputPartition((day, search)) for day in days for search in json.loads(self.options["searches"])]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        day, search = partition.value
        send = _resolve(self.options.get("transport", "http"))
        pages = search.pop("num_pages")
        for page in range(1, pages + 1):
            request = Request(dt.date.fromisoformat(day), page=page, **search)
            time.sleep(float(self.options.get("pause_seconds", "0")))
            for attempt, answer in enumerate(send(request, self.options)):
                key = f"{day}|{request.search_title}|{page}|{attempt}".encode()
                yield (
                    int(hashlib.sha256(key).hexdigest()[:15], 16) if answer.request_id is None else answer.request_id,
                    request.run_date, request.search_title, page,
                    _in_utc(answer.fetched_at or dt.datetime.now(dt.timezone.utc)), answer.http_status, answer.body,
                )


class JobSearchSource(DataSource):
    """Job-search API pages as rows; see the module documentation for options."""

    @classmethod
    def name(cls) -> str:
        return "jobsearch"

    def schema(self) -> str:
        return RESPONSE_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return JobSearchReader(self.options)


def fetch_postings(
    spark: SparkSession, plan: DataFrame, run_dates: dt.date | list[dt.date], transport: str = "http", **options: str
) -> DataFrame:
    """The answers to every page of every active search in ``plan`` (the search-plan table), for one date or several.

    The plan is small (one row per search) and is read on the driver to
    define the input partitions.
    """
    ship_package_code()
    days = run_dates if isinstance(run_dates, list) else [run_dates]
    searches = [r.asDict() for r in plan.where("active").select(*SETTINGS, "num_pages").collect()]
    spark.dataSource.register(JobSearchSource)
    reader = spark.read.format("jobsearch").options(
        searches=json.dumps(searches), run_dates=json.dumps([day.isoformat() for day in days]), transport=transport, **options
    )
    return reader.load()


def fetch_to_table(responses: DataFrame, path: str) -> DataFrame:
    """Write fetched responses once and read them back, so retries never refetch."""
    responses.write.mode("overwrite").partitionBy("run_date").parquet(path)
    return responses.sparkSession.read.schema(RESPONSE_SCHEMA).parquet(path)
