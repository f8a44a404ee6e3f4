"""A store of text vectors: a daily run encodes only the texts it has not seen before.

Layout, with one folder per encoder, so vectors of different encoders never mix::

    <root>/<model>/vectors    each distinct text once, under the date that first brought it
    <root>/<model>/postings   each date's clean postings with the vectors of their texts

Both are dated snapshots, so a date can be run again at any time: its texts are
already stored and none reaches the encoder.  Texts are compared by their SHA-256
digest; looking for known ones reads only that column of the store.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobsift.schemas import CLEAN_POSTINGS
from jobsift.sources.snapshots import read_snapshot, write_snapshot

VECTORS = T.StructType(
    [
        T.StructField("text_key", T.StringType()),
        T.StructField("clean_description", T.StringType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
    ]
)


@dataclass
class VectorStore:
    """Vectors that ``encode`` gives cleaned texts, kept under ``root`` by the encoder's name ``model``.

    ``encode`` is any function from a text column to a vector column; a pandas
    UDF around a model will do.
    """

    spark: SparkSession
    root: str
    model: str
    encode: Callable[[Column], Column]

    def _folder(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{quote(self.model, safe='')}/{name}"

    def vectors(self) -> DataFrame:
        """Every stored text: ``text_key, clean_description, embedding`` and the ``run_date`` that brought it."""
        return read_snapshot(self.spark, self._folder("vectors"), VECTORS)

    def add_date(self, postings: DataFrame, run_date: dt.date) -> None:
        """Encode the texts of the date's clean postings that are not stored yet; write its postings with vectors.

        The vectors are committed first: a run stopped after that finds them stored.
        """
        day = postings.where(F.col("run_date") == F.lit(run_date)).withColumn("text_key", F.sha2("clean_description", 256))
        stored = self.vectors()
        texts = day.where(F.col("text_key").isNotNull()).select("text_key", "clean_description").dropDuplicates(["text_key"])
        unseen = texts.join(stored.select("text_key"), "text_key", "left_anti")
        # Encoding is long work on few bytes, and Spark would put a day's texts into few tasks by their size.
        unseen = unseen.repartition(int(self.spark.conf.get("spark.sql.shuffle.partitions")))
        encoded = unseen.withColumn("embedding", self.encode(F.col("clean_description")).cast("array<float>"))
        earlier = stored.where(F.col("run_date") == F.lit(run_date)).drop("run_date")
        write_snapshot(earlier.unionByName(encoded).withColumn("run_date", F.lit(run_date)), self._folder("vectors"), [run_date])
        with_vectors = day.join(self.vectors().select("text_key", "embedding"), "text_key", "left")
        write_snapshot(with_vectors, self._folder("postings"), [run_date])

    def postings(self) -> DataFrame:
        """The clean postings of all dates added so far, with ``text_key`` and ``embedding``."""
        schema = T.StructType([VECTORS["text_key"], *CLEAN_POSTINGS, VECTORS["embedding"]])
        return read_snapshot(self.spark, self._folder("postings"), schema)

    def texts_in_use(self) -> DataFrame:
        """Every stored text with the first and last date whose postings have it.

        Both dates are null for a text that no posting has any more; its vector stays.
        """
        used = self.postings().groupBy("text_key").agg(
            F.min("run_date").alias("first_used"), F.max("run_date").alias("last_used")
        )
        return self.vectors().join(used, "text_key", "left").select("clean_description", "first_used", "last_used", "embedding")
