"""Dated snapshots: each run date's output is replaced whole by every write.

Layout::

    <root>/run_date=YYYY-MM-DD/attempt=<id>/[<partition>=<value>/]part-*.parquet
    <root>/_committed/part-*.json      (one marker row per date and write)

One write is one Spark job for any number of dates: it appends a new
``attempt`` folder under each date, then appends one marker row per date.
Readers take, per date, the latest committed attempt only.  So

* a date's snapshot is replaced whole, and a title or row that vanished
  leaves nothing stale behind;
* dates not written are untouched;
* a write stopped part-way has no marker and is never read: the previous
  snapshot stays visible, and rerunning the write is safe;
* a date with no rows commits an empty snapshot with the full schema.

The marker folder name starts with ``_``, so scans of the data root skip it.
Old attempts stay on storage until a retention job removes them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobsift.session import path_exists

MARKERS = "_committed"
ATTEMPT = "attempt"

_MARKER_SCHEMA = T.StructType(
    [
        T.StructField("run_date", T.DateType()),
        T.StructField(ATTEMPT, T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)


def _full_schema(schema: T.StructType) -> T.StructType:
    names = set(schema.fieldNames())
    extra = [
        f
        for f in (T.StructField("run_date", T.DateType()), T.StructField(ATTEMPT, T.StringType()))
        if f.name not in names
    ]
    return T.StructType(list(schema.fields) + extra)


def _read_root(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame | None:
    if path_exists(spark, root) is False:
        return None
    try:
        return spark.read.schema(_full_schema(schema)).parquet(root)
    except Exception as exc:  # nothing written yet
        if "PATH_NOT_FOUND" in str(exc):
            return None
        raise


def write_snapshot(
    df: DataFrame,
    root: str,
    run_dates: Iterable[dt.date],
    partition_by: tuple[str, ...] = (),
) -> dict[dt.date, int]:
    """Replace the snapshots of ``run_dates`` with the rows of ``df`` for them.

    ``df`` must have a ``run_date`` column; rows of other dates are ignored.
    ``partition_by`` names columns to partition each date's folder by.
    Returns the rows committed per date.
    """
    dates = sorted(set(run_dates))
    if not dates:
        return {}
    spark = df.sparkSession
    attempt = uuid.uuid4().hex
    staged = df.where(F.col("run_date").isin(dates)).withColumn(ATTEMPT, F.lit(attempt))
    # Rebalance on the folder columns: adaptive execution then writes few,
    # evenly sized files per folder and splits a skewed folder over tasks.
    staged = staged.hint("rebalance", "run_date", *partition_by)
    # Count each date's rows while writing them: no second pass.
    observation = Observation()
    metrics = [F.count_if(F.col("run_date") == F.lit(d)).alias(f"d{i}") for i, d in enumerate(dates)]
    staged = staged.observe(observation, *metrics)
    staged.write.mode("append").partitionBy("run_date", ATTEMPT, *partition_by).parquet(root)
    observed = observation.get
    counts = {d: int(observed[f"d{i}"]) for i, d in enumerate(dates)}
    now = dt.datetime.now(dt.timezone.utc)
    markers = spark.createDataFrame([(d, attempt, counts[d], now) for d in dates], _MARKER_SCHEMA)
    markers.coalesce(1).write.mode("append").json(f"{root.rstrip('/')}/{MARKERS}")
    return counts


def committed_dates(spark: SparkSession, root: str) -> DataFrame:
    """The visible attempt of each finished date: ``(run_date, attempt, rows, committed_at)``."""
    if path_exists(spark, f"{root.rstrip('/')}/{MARKERS}") is False:
        return spark.createDataFrame([], _MARKER_SCHEMA)
    try:
        markers = spark.read.schema(_MARKER_SCHEMA).json(f"{root.rstrip('/')}/{MARKERS}")
    except Exception as exc:  # no marker yet: nothing is finished
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], _MARKER_SCHEMA)
        raise
    w = Window.partitionBy("run_date").orderBy(F.desc("committed_at"), F.desc(ATTEMPT))
    return markers.withColumn("__n", F.row_number().over(w)).where(F.col("__n") == 1).drop("__n")


def read_snapshot(
    spark: SparkSession,
    root: str,
    schema: T.StructType,
    run_date: dt.date | None = None,
    exclude: Iterable[str] = (),
) -> DataFrame:
    """Read the finished dates of a snapshot (or one date), dropping ``exclude``.

    ``schema`` lists the data columns, including any partition columns inside
    a date; ``run_date`` is added.  The date filter prunes partitions.
    """
    visible = committed_dates(spark, root)
    if run_date is not None:
        visible = visible.where(F.col("run_date") == F.lit(run_date))
    keys = [f"{r.run_date.isoformat()}/{r[ATTEMPT]}" for r in visible.select("run_date", ATTEMPT).collect()]
    full = _full_schema(schema)
    df = _read_root(spark, root, schema) if keys else None
    if df is None:
        df = spark.createDataFrame([], full)
    else:
        key = F.concat(F.date_format("run_date", "yyyy-MM-dd"), F.lit("/"), F.col(ATTEMPT))
        df = df.where(key.isin(keys))
    ordered = [f.name for f in schema.fields if f.name != "run_date"] + ["run_date"]
    return df.select(*[c for c in ordered if c not in set(exclude)])


def clear_staging(
    spark: SparkSession, root: str, schema: T.StructType, run_date: dt.date, partition_by: tuple[str, ...] = ()
) -> None:
    """Replace a date's snapshot by an empty one with the same schema."""
    empty = spark.createDataFrame([], _full_schema(schema)).drop(ATTEMPT)
    write_snapshot(empty, root, [run_date], partition_by)
