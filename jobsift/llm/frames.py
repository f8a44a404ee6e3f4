"""Helpers shared by the corpus operations: table reads, text columns, running totals."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobsift.session import ensure_checkpoint_dir, work_dir

#: Words of a text: runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Rows that a Python worker holds as Python objects at a time.
ROWS_AT_ONCE = 500


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{table}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the cluster's shared checkpoint folder and read from there."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame, name: str) -> DataFrame:
    """As :func:`stored`, but in columns: less than half the space for many short rows."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, rows: int = 100_000) -> DataFrame:
    """Hint a stored table of short rows for broadcasting if it has few; else Spark shuffles and splits skew."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def with_text(rows: DataFrame, text: str, like: DataFrame) -> DataFrame:
    """Rows ``doc, <text>`` as documents with the columns of ``like``, and ``n_chars`` fitted to the new text."""

    def column(name: str) -> Column:
        if name == "text":
            return F.col(text).alias(name)
        if name == "n_chars":
            return F.length(text).cast(like.schema[name].dataType).alias(name)
        return F.col("doc")[name].alias(name)

    return rows.select(*map(column, like.columns))


def map_values(
    df: DataFrame,
    column: str,
    make: Callable[[], Callable[[list], Iterable[tuple]]],
    fields: str,
    keep: list[str] | None = None,
) -> DataFrame:
    """Columns of ``df`` plus ``fields``, computed in Python from one column.

    ``make`` runs once per task and returns the function that turns a list of
    values into one tuple per value.  A kept column whose name is also among
    ``fields`` gives way to the new one.
    """
    added = T.StructType.fromDDL(fields)
    kept = [c for c in (df.columns if keep is None else keep) if c not in added.names]
    schema = T.StructType([df.schema[c] for c in kept] + added.fields)
    types = [_arrow_type(f.dataType) for f in added.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                columns = zip(*compute(part.column(0).to_pylist()))
                arrays = [pa.array(values, kind) for values, kind in zip(columns, types)]
                yield pa.RecordBatch.from_arrays([*part.columns[1:], *arrays], schema.names)

    # The input column comes first under a name of its own, so that it may also be kept or replaced.
    source = df.select(F.col(column).alias("__value"), *kept)
    return source.mapInArrow(run, schema)


def _arrow_type(kind: T.DataType) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(kind)


def running_total(df: DataFrame, group: str, order: str, value: str, into: str) -> DataFrame:
    """Add the sum of ``value`` over the group's rows up to and with this one, by ``order``.

    ``order`` is a column of evenly spread 64-bit hashes; rows equal in it share
    a total.  A group is cut into 4096 ranges of ``order``: totals of ranges
    are summed first, then rows within a range, so no task holds a whole group.
    """
    ranged = df.withColumn("__range", F.shiftright(F.col(order), 52)).withColumn("__group", F.struct(group))
    before = Window.partitionBy("__group").orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy("__group", "__range")
        .agg(F.sum(value).alias("__sum"))
        .select("__group", "__range", F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__before"))
    )
    within = Window.partitionBy("__group", "__range").orderBy(order).rangeBetween(Window.unboundedPreceding, 0)
    return (
        ranged.join(offsets, ["__group", "__range"])
        .withColumn(into, F.col("__before") + F.sum(value).over(within))
        .drop("__group", "__range", "__before")
    )
