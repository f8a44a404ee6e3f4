"""Resumes: OCR output, the matching table and resume text cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.functions import postings as pf
from jobsift.functions import text as tx
from jobsift.operators.text import Vocabulary


def ocr_text(responses_col: str = "responses") -> F.Column:
    """``responses[0].fullTextAnnotation.text``; null when any level is missing."""
    return F.get(F.col(responses_col), 0)["fullTextAnnotation"]["text"]


def ocr_files(ocr_pages: DataFrame) -> DataFrame:
    """OCR page files without folder markers: ``(resume_id, page, uri, text)``."""
    return ocr_pages.where(~F.col("uri").endswith("/") & F.col("page").isNotNull()).select(
        "resume_id", "page", "uri", ocr_text().alias("text")
    )


def first_ocr_page(ocr_pages: DataFrame) -> DataFrame:
    """Each resume's numerically lowest page: ``(resume_id, page, text)``.

    ``min`` over a (page, uri, text) struct is partially aggregated, so even a
    resume with very many page files costs one small row per task.  Files
    listed twice share uri and content, so they cannot change the result.
    """
    return first_page(ocr_files(ocr_pages))


def first_page(files: DataFrame) -> DataFrame:
    """As :func:`first_ocr_page`, for page files ``(resume_id, page, uri, text)``."""
    return (
        files.groupBy("resume_id")
        .agg(F.min(F.struct("page", "uri", "text")).alias("__first"))
        .select("resume_id", F.col("__first.page").alias("page"), F.col("__first.text").alias("text"))
    )


def load_resumes(resumes: DataFrame, first_pages: DataFrame) -> DataFrame:
    """The matching table: submitted text, else the first OCR page's text.

    ``source`` says which was used ('text' or 'ocr'; null when neither holds
    text).  Titles and cities are copied unchanged.
    """
    ocr = first_pages.select(F.col("resume_id").alias("__rid"), F.col("text").alias("__ocr"))
    joined = resumes.join(ocr, resumes["resume_id"] == ocr["__rid"], "left")
    submitted = tx.has_text(F.col("resume_text"))
    scanned = tx.has_text(F.col("__ocr"))
    return joined.select(
        "resume_id",
        F.when(submitted, F.col("resume_text")).when(scanned, F.col("__ocr")).alias("resume_text"),
        F.when(submitted, F.lit("text")).when(scanned, F.lit("ocr")).alias("source"),
        F.col("search_title").alias("searchTitle"),
        "city",
    )


def clean_resume_text(resumes: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Resume text cleaned like posting descriptions, with its token count."""
    tokens = vocabulary.with_clean_tokens(resumes.select("resume_id", "resume_text"), "resume_text", "__tokens")
    return tokens.select(
        "resume_id",
        tx.join_tokens(F.col("__tokens")).alias("clean_text"),
        F.size("__tokens").alias("n_tokens"),
    ).withColumn("n_tokens", F.when(F.col("clean_text").isNotNull(), F.col("n_tokens")))


def parse_ocr_uris(ocr_pages: DataFrame) -> DataFrame:
    """Scheme, bucket, prefix, folder flag, resume id and page of every OCR file URI."""
    parts = pf.parse_object_uri(F.col("uri"))
    return ocr_pages.select("uri", *[c.alias(name) for name, c in parts.items()])
