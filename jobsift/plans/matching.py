"""Jobs over whole matchings: sharing postings out among resumes, and rating encoders by their matches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.operators import encoders as en
from jobsift.operators import search, spread
from jobsift.plans import sql_fragments as sq
from jobsift.plans.resumes import MATCHING_RESUMES_SQL, load_resumes_frame
from jobsift.plans.search import DEFAULT_MODEL, MODEL_DIMS, WORD_COUNTS_SQL, search_inputs, word_counts
from jobsift.session import ensure_checkpoint_dir
from jobsift.sources import tables


def spread_matches(spark: SparkSession, tables_dir: str, per_resume: int = 3, per_posting: int = 2) -> DataFrame:
    """The latest postings shared out: up to 3 for each resume, none to more than 2 resumes, best pairs first."""
    inputs = search_inputs(spark, tables_dir)
    sides = search.sides(inputs.queries, inputs.candidates, inputs.posting_vectors)
    return spread.spread_matches(spread.offers_of_vectors(*sides), per_resume, per_posting)


def compare_encoders(
    spark: SparkSession, tables_dir: str, encoders: dict[str, Callable[[Column], Column]] | None = None
) -> DataFrame:
    """How often each encoder places postings of the wanted title nearest to a resume, on the latest date.

    Rates the stored vectors, the default word-count encoder and any ``encoders``
    of cleaned text that the caller adds by name.
    """
    ensure_checkpoint_dir(spark)
    of_text = {"words": word_counts, **(encoders or {})}
    vectors = {DEFAULT_MODEL: "__stored"} | {name: f"__of_text_{i}" for i, name in enumerate(of_text)}
    raw = tables.read_table(spark, tables_dir, tables.RAW_POSTINGS)
    latest = search.candidate_postings(raw.where(F.col("run_date") == F.lit(tables.latest_run_date(raw))))
    titles = latest.select("id", "searchTitle").distinct()
    vocab = tables.vocabulary(spark, tables_dir)

    def encoded(rows: DataFrame, table: str, key: str, owner: str, text: str, prefix: str) -> DataFrame:
        stored = tables.read_table(spark, tables_dir, table).where((F.col("model") == DEFAULT_MODEL) & (F.size("embedding") == MODEL_DIMS))
        stored = stored.groupBy(F.col(key).alias(owner)).agg(F.min("embedding").alias("__stored"))
        added = {vectors[name]: encode(F.col(text)) for name, encode in of_text.items()}
        encoded_once = rows.join(stored, owner).withColumns(added).checkpoint()
        return en.with_each_encoder(encoded_once, vectors, prefix)

    postings = vocab.with_clean_text(latest.select("id", "description").distinct(), "description", "clean_description")
    postings = postings.select("id", "clean_description").distinct()
    resumes = load_resumes_frame(spark, tables_dir).join(titles.select("searchTitle").distinct(), "searchTitle", "left_semi")
    resumes = vocab.with_clean_text(resumes, "resume_text", "clean_text").select("resume_id", "searchTitle", "clean_text")
    return en.rate_encoders(
        encoded(resumes, tables.RESUME_VECTORS, "resume_id", "resume_id", "clean_text", "__q").drop("clean_text"),
        encoded(postings, tables.POSTING_VECTORS, "job_id", "id", "clean_description", "__p"),
        titles,
    )


# Reference SQL (DuckDB), over tables registered under their names.
ENCODER_RATINGS_SQL = f"""
WITH {sq.VOCABULARY_CTE}, {sq.LATEST_DAY_CTE}, {sq.candidates_cte('(SELECT day FROM latest)')},
p0 AS (SELECT DISTINCT id, {sq.clean_text('description')} AS text FROM cand, vocab),
r0 AS (SELECT resume_id, searchTitle, {sq.clean_text('resume_text')} AS text FROM ({MATCHING_RESUMES_SQL}), vocab
       WHERE searchTitle IN (SELECT searchTitle FROM cand)),
pw AS (SELECT p0.*, embedding AS stored, {WORD_COUNTS_SQL} AS words FROM p0 JOIN posting_vectors v ON v.job_id = p0.id
       WHERE model = '{DEFAULT_MODEL}' AND len(embedding) = {MODEL_DIMS} AND {sq.usable('embedding')} AND text <> ''),
rw AS (SELECT r0.*, embedding AS stored, {WORD_COUNTS_SQL} AS words FROM r0 JOIN resume_vectors USING (resume_id)
       WHERE model = '{DEFAULT_MODEL}' AND len(embedding) = {MODEL_DIMS} AND {sq.usable('embedding')} AND text <> ''),
pe AS (SELECT '{DEFAULT_MODEL}' AS encoder, id, text, CAST(stored AS DOUBLE[]) AS v FROM pw
       UNION ALL SELECT 'words', id, text, CAST(words AS DOUBLE[]) FROM pw),
re AS (SELECT '{DEFAULT_MODEL}' AS encoder, resume_id, searchTitle, CAST(stored AS DOUBLE[]) AS v FROM rw
       UNION ALL SELECT 'words', resume_id, searchTitle, CAST(words AS DOUBLE[]) FROM rw),
s AS (SELECT encoder, resume_id, searchTitle, id, text, {sq.cosine_score('re.v', 'pe.v')} AS score FROM re JOIN pe USING (encoder)),
h AS (SELECT *, row_number() OVER (PARTITION BY encoder, resume_id ORDER BY score DESC, id, text) AS rank,
             EXISTS (SELECT 1 FROM cand WHERE cand.id = s.id AND cand.searchTitle = s.searchTitle) AS relevant FROM s),
a AS (SELECT encoder, resume_id, avg(CAST(relevant AS INT)) AS share, 1 / min(rank) FILTER (relevant) AS reciprocal
      FROM h WHERE rank <= 10 GROUP BY ALL)
SELECT encoder, searchTitle, count(*) AS resumes, avg(coalesce(share, 0)) AS precision, avg(coalesce(reciprocal, 0)) AS mrr
FROM re LEFT JOIN a USING (encoder, resume_id) GROUP BY ALL"""
