"""Corpora as files of entropy-coded token ids, in ascending document order.

Documents are range-partitioned and sorted by id; each partition becomes one
shard.  A shard's rows are segments: the ids of whole documents, about a
million, coded as one message (see ``ans``), beside the documents' ids and token
counts.  Segments are independent, so reading splits wherever Spark likes.
Parquet files carry them, which gives atomic writes and retries on any store.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsift.llm import ans
from jobsift.llm.byte_bpe import byte_characters, default_vocabulary
from jobsift.llm.chunked_text import ChunkedTokenizer
from jobsift.llm.frames import read
from jobsift.session import work_dir

SEGMENT = 16 * ans.BLOCK
SEGMENT_FIELDS = "shard int, segment int, doc_ids array<long>, n_tokens array<long>, total long, message binary"

_LOADED: dict[str, ChunkedTokenizer] = {}


def library_tokenizer(path: str) -> ChunkedTokenizer:
    """The tokenizers library's encoding with the file at ``path``, without added special tokens."""
    if path not in _LOADED:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        special_id, special = next(iter(tokenizer.get_added_tokens_decoder().items()))

        model, characters = tokenizer.model, byte_characters()

        def tokenize(text: str) -> list[int]:
            # A word of letters needs no splitting: the model takes it as it is, a character for each byte.
            if text[:1] == " " and text[1:].isalpha():
                return [token.id for token in model.tokenize(text.encode().decode("latin-1").translate(characters))]
            return tokenizer.encode(text, add_special_tokens=False).ids

        _LOADED[path] = ChunkedTokenizer(tokenize, special.content, special_id)
    return _LOADED[path]


def write_tokens(docs: DataFrame, path: str, vocabulary: str, end_id: int) -> None:
    """Write the ids of each document's text, then ``end_id``, to new files at ``path``.

    ``docs`` has ``doc_id`` (long) and ``text``.  A null or empty text is stored
    as the end id alone; null document ids come first; rows that share an id
    are stored one after another.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = library_tokenizer(vocabulary)
        shard, segment = TaskContext.get().partitionId(), 0
        ids, counts, packed, total = [], [], [], 0

        def message() -> pa.RecordBatch:
            data = ans.encode(np.frombuffer(b"".join(packed), "<u4"))
            row = {"shard": shard, "segment": segment, "doc_ids": ids, "n_tokens": counts, "total": total, "message": data}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                tokens = tokenizer.encode(text.as_py()) + end
                ids.append(doc_id)
                counts.append(len(tokens) // 4)
                packed.append(tokens)
                total += counts[-1]
                if total >= SEGMENT:
                    yield message()
                    segment += 1
                    ids, counts, packed, total = [], [], [], 0
        if ids:
            yield message()

    schema = pa.schema(
        [("shard", pa.int32()), ("segment", pa.int32()), ("doc_ids", pa.list_(pa.int64()))]
        + [("n_tokens", pa.list_(pa.int64())), ("total", pa.int64()), ("message", pa.binary())]
    )
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, SEGMENT_FIELDS).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token files: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before.  Every block's checksum is
    verified; a damaged one fails the read.
    """
    return _documents(spark, path, "ids array<long>", lambda ids: ids.astype(np.int64), pa.list_(pa.int64()))


def _documents(spark: SparkSession, path: str, field: str, value, kind: pa.DataType) -> DataFrame:
    name = field.split()[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard, segment, doc_ids, counts, message = (column[row].as_py() for column in batch.columns)
                ids = ans.decode(message)
                ends = np.cumsum(counts)
                values = [value(ids[end - n : end]) for end, n in zip(ends, counts)]
                n = len(doc_ids)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard] * n, pa.int32()), pa.array([segment] * n, pa.int32())]
                    + [pa.array(doc_ids, pa.int64()), pa.array(ends - counts, pa.int64())]
                    + [pa.array(counts, pa.int64()), pa.array(values, kind)],
                    ["shard", "segment", "doc_id", "offset", "n_tokens", name],
                )

    files = spark.read.schema(SEGMENT_FIELDS).parquet(path)
    documents = files.select("shard", "segment", "doc_ids", "n_tokens", "message").mapInArrow(
        run, f"shard int, segment int, doc_id long, offset long, n_tokens long, {field}"
    )
    # First the totals of shards (one row for each written file), then of the segments in each.
    earlier = (Window.unboundedPreceding, -1)
    shards = files.groupBy("shard").agg(F.sum("total").alias("total"))
    shards = shards.select("shard", F.sum("total").over(Window.orderBy("shard").rowsBetween(*earlier)).alias("shard_start"))
    in_shard = Window.partitionBy("shard").orderBy("segment").rowsBetween(*earlier)
    segments = files.select("shard", "segment", F.sum("total").over(in_shard).alias("segment_start"))
    starts = segments.join(shards, "shard").select(
        "shard", "segment", (F.coalesce("shard_start", F.lit(0)) + F.coalesce("segment_start", F.lit(0))).alias("before")
    )
    return documents.join(starts, ["shard", "segment"]).select(
        "doc_id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", name
    )


def token_file_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write ``documents`` as token files and read back each document's place, length and checksum."""
    path = work_dir(spark, "token-files")
    write_tokens(read(spark, tables_dir, "documents"), path, default_vocabulary(), end_id=2)
    return _documents(spark, path, "ids_crc32 long", lambda ids: zlib.crc32(ids), pa.int64())
