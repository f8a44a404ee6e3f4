"""Vector jobs: validation, the hashing encoder and posting embeddings."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.functions import text as tx
from jobsift.operators import cleaning
from jobsift.plans import sql_fragments as sq
from jobsift.operators import vectors as vx
from jobsift.operators.vector_store import VectorStore
from jobsift.schemas import CLEAN_COLUMNS
from jobsift.session import work_dir
from jobsift.sources import tables
from jobsift.sources.snapshots import read_snapshot, write_snapshot

HASH_DIMS = 64


def validate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every posting vector; unusable ones are written to a quarantine table."""
    vectors = tables.read_table(spark, tables_dir, tables.POSTING_VECTORS)
    raw = tables.read_table(spark, tables_dir, tables.RAW_POSTINGS)
    checked = vx.validate_vectors(vectors, raw.select("job_id"))
    path = work_dir(spark, "vector_quarantine")
    checked.where(F.col("status") != "ok").write.partitionBy("status").parquet(path)
    return checked.select("job_id", "model", "dims", "status")


def hashed_text_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """64-slot hashed term-count vectors of cleaned posting and resume texts."""
    vocab = tables.vocabulary(spark, tables_dir)
    raw = tables.read_table(spark, tables_dir, tables.RAW_POSTINGS)
    postings = (
        raw.where(cleaning.is_complete())
        .select(F.col("job_id").alias("owner"), F.col("job_description").alias("__text"))
        .distinct()
    )
    postings = vocab.with_clean_text(postings, "__text", "text").select(F.lit("posting").alias("kind"), "owner", "text")
    # Only null texts give null, and telling them before cleaning keeps Spark from cleaning twice.
    resumes = tables.read_table(spark, tables_dir, tables.RESUMES).where(F.col("resume_text").isNotNull()).select(
        F.col("resume_id").cast("string").alias("owner"), F.col("resume_text").alias("__text")
    )
    resumes = vocab.with_clean_text(resumes, "__text", "text").select(F.lit("resume").alias("kind"), "owner", "text")
    texts = postings.unionByName(resumes).distinct()
    return texts.withColumn("embedding", vx.hashed_vector(tx.words_of(F.col("text")), HASH_DIMS))


def embed_postings(spark: SparkSession, tables_dir: str, encoder: vx.Encoder | None = None) -> DataFrame:
    """Every clean posting with its clean_description embedded in document mode.

    Adds ``posting_key`` (SHA-256 of the clean row as JSON, so duplicate
    postings share it), ``model`` and ``embedding``.  Re-seen postings repeat
    their descriptions, so descriptions are deduplicated first: each distinct
    one is cleaned and embedded once, then joined back by digest.
    """
    encoder = encoder or vx.HashingEncoder()
    vocab = tables.vocabulary(spark, tables_dir)
    raw = tables.read_table(spark, tables_dir, tables.RAW_POSTINGS)
    shaped = cleaning.clean_postings(raw, vocab).drop("clean_description")
    keyed = shaped.withColumn("__text_key", F.sha2(F.col("description"), 256))
    texts = keyed.select("__text_key", "description").dropDuplicates(["__text_key"])
    texts = vocab.with_clean_text(texts, "description", "clean_description").drop("description")
    vectors = vx.embed_texts(texts, "clean_description", encoder, mode="document", deduplicate=False)
    joined = keyed.join(vectors, "__text_key").drop("__text_key")
    keyed_rows = joined.withColumn("posting_key", F.sha2(F.to_json(F.struct(*CLEAN_COLUMNS)), 256))
    return keyed_rows.select(*CLEAN_COLUMNS, "posting_key", F.lit(encoder.name).alias("model"), "embedding")


def hashed_text(clean_text: Column) -> Column:
    """The default encoder of cleaned text: unit-length counts of its words in 64 hashed slots."""
    return vx.hashed_vector(tx.words_of(clean_text), HASH_DIMS)


def embed_new_postings(
    spark: SparkSession, tables_dir: str, encode: Callable[[Column], Column] = hashed_text, model: str = "hashed-words"
) -> DataFrame:
    """Take the run dates one by one, as daily runs do, encoding each text when it first appears.

    Returns every stored text with its vector and the first and last date that used it.
    """
    raw = tables.read_table(spark, tables_dir, tables.RAW_POSTINGS)
    clean = cleaning.clean_postings(raw, tables.vocabulary(spark, tables_dir))
    root = work_dir(spark, "vector_store")
    dates = sorted(r.run_date for r in raw.select("run_date").distinct().collect())
    write_snapshot(clean, f"{root}/clean_postings", dates)
    postings = read_snapshot(spark, f"{root}/clean_postings", clean.schema)
    store = VectorStore(spark, root, model, encode)
    for day in dates:
        store.add_date(postings, day)
    return store.texts_in_use()


# Reference SQL (DuckDB) of the jobs above, over tables registered under their names.

VECTOR_STATUS_SQL = """
SELECT v.job_id, v.model, CAST(len(v.embedding) AS INT) AS dims,
       CASE WHEN v.embedding IS NULL THEN 'null'
            WHEN v.model <> 'enc-v2' THEN 'wrong_model'
            WHEN len(v.embedding) <> 64 THEN 'wrong_length'
            WHEN list_bool_or(list_transform(v.embedding, lambda x: isnan(x))) THEN 'nan'
            WHEN NOT list_bool_or(list_transform(v.embedding, lambda x: x <> 0)) THEN 'zero'
            WHEN NOT EXISTS (SELECT 1 FROM job_postings_raw r WHERE r.job_id = v.job_id) THEN 'orphan'
            ELSE 'ok' END AS status
FROM posting_vectors v"""

# Slots, counts and length of the vector of ``text`` in table ``t``, ending in ``n``.
_HASHED_CTES = f"""
s AS (SELECT *, list_transform(regexp_extract_all(text, '[a-z]+'),
                               lambda w: CAST(('0x' || substr(md5(w), 1, 8))::BIGINT % {HASH_DIMS} AS INT)) AS slots
      FROM t),
c AS (SELECT *, list_transform(range({HASH_DIMS}), lambda i: len(list_filter(slots, lambda x: x = i))) AS counts FROM s),
n AS (SELECT *, sqrt(list_sum(list_transform(counts, lambda x: x * x))) AS length FROM c)"""
_UNIT_COUNTS = "list_transform(counts, lambda x: CASE WHEN length > 0 THEN CAST(x / length AS FLOAT) ELSE CAST(0 AS FLOAT) END)"

HASHED_TEXT_VECTORS_SQL = f"""
WITH {sq.VOCABULARY_CTE},
p AS (SELECT 'posting' AS kind, job_id AS owner, {sq.clean_text('job_description')} AS text
      FROM job_postings_raw, vocab WHERE {sq.COMPLETE}),
r AS (SELECT 'resume' AS kind, CAST(resume_id AS VARCHAR) AS owner, {sq.clean_text('resume_text')} AS text
      FROM resumes, vocab),
t AS (SELECT DISTINCT * FROM (SELECT * FROM p UNION ALL SELECT * FROM r) WHERE text IS NOT NULL),{_HASHED_CTES}
SELECT kind, owner, text, {_UNIT_COUNTS} AS embedding
FROM n"""

STORED_TEXTS_SQL = f"""
WITH {sq.VOCABULARY_CTE},
p AS (SELECT run_date, {sq.clean_text('job_description')} AS text FROM job_postings_raw, vocab WHERE {sq.COMPLETE}),
t AS (SELECT text, min(run_date) AS first_used, max(run_date) AS last_used FROM p GROUP BY text),{_HASHED_CTES}
SELECT text AS clean_description, first_used, last_used, {_UNIT_COUNTS} AS embedding
FROM n"""
