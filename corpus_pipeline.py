"""From raw documents to a tokenized training mix, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame; all but
the last keep the columns of ``documents``.  Between stages the rows are written
as Parquet to the cluster's shared folder, so a lost executor costs one stage's
work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobsift.llm import byte_bpe, line_dedup, quality_rules, simhash_dedup, source_mixing
from jobsift.session import work_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop failing lines, then documents that fail or lose too much."""
    return quality_rules.clean_documents(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep only the first occurrence of passages of 50 words or three lines and more."""
    return line_dedup.clean_documents(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash_dedup.one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and leave out documents until sources stand at their target weights."""
    return source_mixing.mix(docs, weights=(5, 2, 1), share=1.5)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document of the mix, and the text they decode to."""
    return byte_bpe.encode(docs, byte_bpe.default_vocabulary(), keep=["doc_id", "lang", "source"])


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", remove_repeated_passages),
    ("near-duplicates", remove_near_duplicates),
    ("source mixing", mix_sources),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        path = work_dir(spark, name.replace(" ", "-"))
        result = stage(spark, docs, tables_dir)
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
