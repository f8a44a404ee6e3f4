"""Loading the project's Parquet tables from a folder.

Every table lives at ``<folder>/<name>.parquet``.  Reads select only the
columns a job uses, so Parquet prunes the rest at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.operators.text import Vocabulary

RAW_POSTINGS = "job_postings_raw"
API_RESPONSES = "api_responses"
RESUMES = "resumes"
RESUME_WISHES = "resume_wishes"
OCR_PAGES = "ocr_pages"
POSTING_VECTORS = "posting_vectors"
RESUME_VECTORS = "resume_vectors"
LEXICON = "lexicon"
STOP_WORDS = "stop_words"
SEARCH_PLAN = "search_plan"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


# Tables whose rows carry long texts; their scans are spread over the cluster.
TEXT_TABLES = {RAW_POSTINGS, API_RESPONSES}


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan that yields fewer tasks than the cluster has cores.

    A file written as one row group is read by one task however large it is;
    text cleaning over it would run on a single core.  Scans that already
    have enough partitions (any large input) are left alone, so this adds no
    shuffle at scale.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    try:
        current = df.rdd.getNumPartitions()
    except Exception:  # no RDD access (e.g. a remote session): leave as is
        return df
    return df.repartition(target) if current < target else df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    df = spark.read.parquet(table_path(folder, name))
    return spread(df) if name in TEXT_TABLES else df


def vocabulary(spark: SparkSession, folder: str) -> Vocabulary:
    """Stop words and lexicon of a table folder."""
    return Vocabulary.from_tables(read_table(spark, folder, STOP_WORDS), read_table(spark, folder, LEXICON))


def latest_run_date(raw: DataFrame):
    """The greatest run_date of a raw posting table (one small aggregate).

    Resolving it to a literal lets the date filter reach the Parquet scan
    (row-group skipping, partition pruning on a partitioned table).
    """
    return raw.agg(F.max("run_date")).first()[0]
