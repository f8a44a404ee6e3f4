"""Resume jobs: OCR text, the matching table, cleaning and embedding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.operators import resumes as rs
from jobsift.operators import vectors as vx
from jobsift.plans import sql_fragments as sq
from jobsift.sources import files, tables


def resume_text_from_ocr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each resume's lowest-numbered OCR page text."""
    return rs.first_ocr_page(tables.read_table(spark, tables_dir, tables.OCR_PAGES))


def load_resumes_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    resumes = tables.read_table(spark, tables_dir, tables.RESUMES)
    pages = rs.first_ocr_page(tables.read_table(spark, tables_dir, tables.OCR_PAGES))
    return rs.load_resumes(resumes, pages)


def load_resumes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The resumes table used for matching: submitted text or first OCR page."""
    return load_resumes_frame(spark, tables_dir)


def resumes_from_uploads(spark: SparkSession, uploads: str, ocr_output: str) -> DataFrame:
    """The text of every uploaded file, or of the first recognized page where the file holds none.

    ``uploads`` holds ``<resume_id>/<file name>`` and ``ocr_output`` the OCR service's
    ``<resume_id>/<page>.json``.  Rows are as :func:`load_resumes` gives them.
    """
    typed = files.scan_uploads(spark, uploads).withColumns({"search_title": F.lit(None), "city": F.lit(None)})
    scanned = files.scan_ocr_files(spark, ocr_output).where(F.col("page").isNotNull())
    return rs.load_resumes(typed, rs.first_page(scanned)).select("resume_id", "resume_text", "source")


def clean_resume_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resume text cleaned like posting descriptions."""
    resumes = tables.read_table(spark, tables_dir, tables.RESUMES)
    return rs.clean_resume_text(resumes, tables.vocabulary(spark, tables_dir))


def parse_ocr_uris(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parts of every OCR output file URI."""
    return rs.parse_ocr_uris(tables.read_table(spark, tables_dir, tables.OCR_PAGES))


def embed_resumes(spark: SparkSession, tables_dir: str, encoder: vx.Encoder | None = None) -> DataFrame:
    """Embed every resume's text (submitted or OCR) in query mode.

    A pretrained encoder reads the raw text.  The default hashing encoder
    counts cleaned words, so for it the text is first cleaned with the
    posting vocabulary and both sides share one vocabulary.
    """
    encoder = encoder or vx.HashingEncoder()
    loaded = load_resumes_frame(spark, tables_dir)
    if encoder.needs_clean_text:
        vocab = tables.vocabulary(spark, tables_dir)
        texts = vocab.with_clean_text(loaded, "resume_text", "__text")
    else:
        texts = loaded.withColumn("__text", F.col("resume_text"))
    embedded = vx.embed_texts(texts, "__text", encoder, mode="query")
    return embedded.select(
        "resume_id", "source", "searchTitle", F.lit(encoder.name).alias("model"), "embedding"
    )


# Reference SQL (DuckDB) of the jobs above, over tables registered under their names.

_OCR_FILES = """(SELECT resume_id, page, uri, responses[1].fullTextAnnotation.text AS text
    FROM ocr_pages WHERE NOT ends_with(uri, '/') AND page IS NOT NULL)"""

FIRST_OCR_PAGE_SQL = f"""
SELECT resume_id, page, text FROM (
  SELECT *, row_number() OVER (PARTITION BY resume_id ORDER BY page, uri, text) AS n FROM {_OCR_FILES})
WHERE n = 1"""

MATCHING_RESUMES_SQL = f"""
WITH f AS ({FIRST_OCR_PAGE_SQL})
SELECT r.resume_id,
       CASE WHEN {sq.has_text('r.resume_text')} THEN r.resume_text
            WHEN {sq.has_text('f.text')} THEN f.text END AS resume_text,
       CASE WHEN {sq.has_text('r.resume_text')} THEN 'text' WHEN {sq.has_text('f.text')} THEN 'ocr' END AS source,
       r.search_title AS searchTitle, r.city
FROM resumes r LEFT JOIN f USING (resume_id)"""

CLEAN_RESUME_TEXT_SQL = f"""
WITH {sq.VOCABULARY_CTE},
t AS (SELECT resume_id, {sq.lemmatized(sq.without_stop_words(sq.tokens('resume_text')))} AS toks FROM resumes, vocab)
SELECT resume_id, array_to_string(toks, ' ') AS clean_text, CAST(len(toks) AS INT) AS n_tokens FROM t"""

_URI = "'^([^:/]+)://([^/]+)/(.*)$'"
_PAGE = "'(?:^|/)output-([0-9]+)-to-([0-9]+)\\.json$'"

OCR_URI_PARTS_SQL = f"""
WITH u AS (SELECT uri, regexp_matches(uri, {_URI}) AS ok,
                  CASE WHEN regexp_matches(uri, {_URI}) THEN regexp_extract(uri, {_URI}, 3) END AS prefix
           FROM ocr_pages),
v AS (SELECT *, regexp_extract(prefix, '^([^/]*)', 1) AS seg,
             regexp_extract(prefix, {_PAGE}, 1) AS p1, regexp_extract(prefix, {_PAGE}, 2) AS p2 FROM u)
SELECT uri,
       CASE WHEN ok THEN regexp_extract(uri, {_URI}, 1) END AS scheme,
       CASE WHEN ok THEN regexp_extract(uri, {_URI}, 2) END AS bucket,
       prefix,
       CASE WHEN ok THEN ends_with(uri, '/') END AS folder,
       CASE WHEN regexp_matches(seg, '^[0-9]+$') THEN TRY_CAST(seg AS BIGINT) END AS uri_resume_id,
       CASE WHEN p1 <> '' AND p1 = p2 THEN TRY_CAST(p1 AS INT) END AS uri_page
FROM v"""
