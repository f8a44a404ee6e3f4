"""Structured Streaming jobs over arriving posting files and API responses.

Every job reads a folder of arriving files (``readStream`` with a declared
schema), keeps its progress in a checkpoint folder and can be stopped and
restarted at any time:

* :func:`start_clean_postings` - stateless cleaning with a vocabulary of any
  size; each input row's output is written exactly once.
* :func:`start_title_counts` - hourly counts per search title, a stateful
  aggregation in update mode; no watermark, so late rows are never dropped
  (its state is one row per hour and title).
* :func:`start_job_alerts` and :func:`start_fetch_ingest` - per micro-batch
  logic (``foreachBatch``) that writes each batch to its own folder named by
  batch id, so a replayed batch overwrites its own output.  Their state (alerts
  sent, request pages landed) is the output table itself, read back for
  batches before the current one.

Folders passed in are the caller's; nothing here deletes anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from jobsift.operators import cleaning, search, statistics
from jobsift.operators.blocks import compare_in_blocks
from jobsift.operators.text import Vocabulary
from jobsift.schemas import CLEAN_POSTINGS, RAW_POSTINGS
from jobsift.session import path_exists
from jobsift.sources import landing

API_RESPONSES = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("search_title", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)


def read_arrivals(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """A stream of the Parquet files arriving in ``folder``, oldest first."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


def _batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def _earlier_batches(spark: SparkSession, root: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """Rows written by batches before ``batch_id`` (none yet: empty)."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    if path_exists(spark, root) is False:
        return spark.createDataFrame([], full)
    try:
        df = spark.read.schema(full).parquet(root)
    except Exception as exc:  # no batch written yet
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], full)
        raise
    return df.where(F.col("batch_id") < batch_id)


# ---------------------------------------------------------------- cleaning


def start_clean_postings(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    vocabulary: Vocabulary,
    available_now: bool = True,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Clean arriving raw posting files into Parquet folders; read them with :func:`read_clean_postings`.

    With the vocabulary held in the plan the step is a pure projection into a
    file sink.  A larger vocabulary is joined to each batch's words instead, and
    each batch has a folder of its own.
    """
    arrivals = read_arrivals(spark, source, RAW_POSTINGS, files_per_batch)
    if vocabulary.inline:
        clean = cleaning.clean_postings(arrivals, vocabulary)
        writer = clean.writeStream.format("parquet").option("checkpointLocation", checkpoint).partitionBy("run_date")
        return _trigger(writer, available_now).start(sink)

    def write(batch: DataFrame, batch_id: int) -> None:
        clean = cleaning.clean_postings(batch, vocabulary)
        clean.write.mode("overwrite").partitionBy("run_date").parquet(_batch_folder(sink, batch_id))

    return _trigger(arrivals.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write), available_now).start()


def read_clean_postings(spark: SparkSession, sink: str) -> DataFrame:
    """The clean postings that :func:`start_clean_postings` has written so far."""
    return spark.read.schema(CLEAN_POSTINGS).parquet(sink).select(*CLEAN_POSTINGS.names)


# ---------------------------------------------------------------- counts


def title_counts(raw_stream: DataFrame, state_horizon: str | None = None) -> DataFrame:
    """Hourly rows, clean rows and distinct run dates per search title.

    Without ``state_horizon`` every hour's state is kept, so no row is ever
    dropped (state is one small row per hour and title).  With a horizon such
    as ``"7 days"`` a watermark on fetched_at lets Spark evict older hours;
    rows arriving later than that behind the newest row are then dropped.
    """
    if state_horizon:
        raw_stream = raw_stream.withWatermark("fetched_at", state_horizon)
    return (
        raw_stream.withColumn("window_start", statistics.utc_hour(F.col("fetched_at")))
        .withColumn("__clean", cleaning.is_complete())
        .groupBy("window_start", "search_title")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("__clean")).alias("clean_rows"),
            F.size(F.collect_set("run_date")).cast("long").alias("run_dates"),
        )
    )


TITLE_COUNTS = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("search_title", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("clean_rows", T.LongType()),
        T.StructField("run_dates", T.LongType()),
    ]
)


def start_title_counts(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    state_horizon: str | None = None,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Maintain hourly title counts; each batch writes the windows it changed."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_folder(sink, batch_id))

    counts = title_counts(read_arrivals(spark, source, RAW_POSTINGS, files_per_batch), state_horizon)
    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, available_now).start()


def read_title_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Current counts: each window's row from the latest batch that changed it."""
    updates = _earlier_batches(spark, sink, TITLE_COUNTS, 1 << 62)
    latest = updates.groupBy("window_start", "search_title").agg(F.max("batch_id").alias("batch_id"))
    return updates.join(latest, ["window_start", "search_title", "batch_id"]).drop("batch_id")


# ---------------------------------------------------------------- alerts


ALERTS = T.StructType(
    [
        T.StructField("resume_id", T.LongType()),
        T.StructField("job_id", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("alerted_at", T.TimestampType()),
    ]
)


def start_job_alerts(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    queries: DataFrame,
    posting_vectors: DataFrame,
    threshold: float = 0.9,
    available_now: bool = True,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Alert each resume once per arriving posting of its title scoring >= ``threshold``.

    ``queries`` are resumes with usable vectors (``resume_id, searchTitle,
    __qvec, __qnorm``); ``posting_vectors`` are ``(id, __pvec, __pnorm)``.
    Each batch's postings are compared with all resumes of their title.  The
    earliest row of each posting counts, and pairs alerted by earlier batches are
    dropped.
    """
    arrivals = read_arrivals(spark, source, RAW_POSTINGS, files_per_batch).where(cleaning.is_complete())
    arrived = arrivals.select(F.col("job_id").alias("id"), F.col("search_title").alias("searchTitle"), "fetched_at")

    def write(batch: DataFrame, batch_id: int) -> None:
        postings = batch.groupBy("id", "searchTitle").agg(F.min("fetched_at").alias("fetched_at")).join(posting_vectors, "id")
        pairs = compare_in_blocks(queries, postings, ["searchTitle"], ["resume_id"], ["id", "fetched_at"], at_least=threshold)
        first = pairs.where(F.col("similarity_score").isNotNull()).groupBy("resume_id", F.col("id").alias("job_id")).agg(
            F.max("similarity_score").alias("score"), F.min("fetched_at").alias("alerted_at")
        )
        sent = _earlier_batches(batch.sparkSession, sink, ALERTS, batch_id).select("resume_id", "job_id")
        new = first.join(sent, ["resume_id", "job_id"], "left_anti")
        new.write.mode("overwrite").parquet(_batch_folder(sink, batch_id))

    writer = arrived.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, available_now).start()


def read_alerts(spark: SparkSession, sink: str) -> DataFrame:
    return _earlier_batches(spark, sink, ALERTS, 1 << 62).drop("batch_id")


# ---------------------------------------------------------------- API ingest


def start_fetch_ingest(
    spark: SparkSession, source: str, sink: str, checkpoint: str, available_now: bool = True, files_per_batch: int = 1
) -> StreamingQuery:
    """Parse arriving API responses; land each (run_date, search_title, page) once.

    Writes ``sink/postings``, ``sink/pages`` (the pages landed: the state)
    and ``sink/quarantine`` (bad responses), one folder per batch.
    """
    pages_root = f"{sink.rstrip('/')}/pages"
    page_schema = T.StructType(API_RESPONSES.fields[1:4])

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        checked = landing.response_status(batch).persist()
        bad = checked.where(F.col("problem").isNotNull()).select(
            "request_id", "run_date", "search_title", "page", "fetched_at", "http_status", "problem"
        )
        bad.write.mode("overwrite").parquet(_batch_folder(f"{sink}/quarantine", batch_id))
        landed = _earlier_batches(session, pages_root, page_schema, batch_id).drop("batch_id")
        fresh = landing.first_good_responses(checked).join(landed, ["run_date", "search_title", "page"], "left_anti")
        fresh = fresh.persist()
        fresh.select("run_date", "search_title", "page").write.mode("overwrite").parquet(
            _batch_folder(pages_root, batch_id)
        )
        landing.unpack_postings(fresh).write.mode("overwrite").parquet(_batch_folder(f"{sink}/postings", batch_id))
        fresh.unpersist()
        checked.unpersist()

    stream = read_arrivals(spark, source, API_RESPONSES, files_per_batch)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, available_now).start()


def read_ingested(spark: SparkSession, sink: str) -> DataFrame:
    return _earlier_batches(spark, f"{sink.rstrip('/')}/postings", landing.LANDED, 1 << 62).drop("batch_id")


def search_sides(
    resumes: DataFrame, resume_vectors: DataFrame, posting_vectors: DataFrame, model: str = "enc-v2"
) -> tuple[DataFrame, DataFrame]:
    """(queries, posting vectors) for :func:`start_job_alerts` from the stored tables."""
    rv = search.usable_vectors(resume_vectors, "resume_id", model, None, "__q")
    pv = search.usable_vectors(posting_vectors, "job_id", model, None, "__p").withColumnRenamed("job_id", "id")
    return search.search_queries(resumes, rv), pv
