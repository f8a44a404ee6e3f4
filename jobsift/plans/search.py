"""Matching jobs: candidates, exact and indexed top-k, explanations, recommendations.

All jobs search the clean postings of one run date (default: the latest
date in the raw table) with the vectors of one encoder model.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.functions.text import words_of
from jobsift.operators import explain, index, search
from jobsift.operators.cleaning import is_complete
from jobsift.operators.text import Vocabulary
from jobsift.operators.vectors import hashed_counts
from jobsift.plans import sql_fragments as sq
from jobsift.plans.resumes import MATCHING_RESUMES_SQL, load_resumes_frame
from jobsift.session import ensure_checkpoint_dir, work_dir
from jobsift.sources import tables

DEFAULT_MODEL = "enc-v2"
MODEL_DIMS = 64
DEFAULT_TITLE = "Data Scientist"


@dataclass
class SearchInputs:
    """The tables of one search run."""

    run_date: dt.date
    raw_of_date: DataFrame
    candidates: DataFrame
    posting_vectors: DataFrame
    resume_vectors: DataFrame
    resumes: DataFrame
    queries: DataFrame


def search_inputs(
    spark: SparkSession,
    tables_dir: str,
    run_date: dt.date | None = None,
    model: str = DEFAULT_MODEL,
    dims: int | None = None,
) -> SearchInputs:
    """Load candidates of ``run_date`` and the usable vectors of ``model``.

    ``dims`` additionally rejects vectors of any other length.
    """
    raw = tables.read_table(spark, tables_dir, tables.RAW_POSTINGS)
    day = run_date or tables.latest_run_date(raw)
    raw_of_date = raw.where(F.col("run_date") == F.lit(day))
    pv = search.usable_vectors(
        tables.read_table(spark, tables_dir, tables.POSTING_VECTORS), "job_id", model, dims, "__p"
    ).withColumnRenamed("job_id", "id")
    rv = search.usable_vectors(tables.read_table(spark, tables_dir, tables.RESUME_VECTORS), "resume_id", model, dims, "__q")
    resumes = tables.read_table(spark, tables_dir, tables.RESUMES)
    return SearchInputs(
        run_date=day,
        raw_of_date=raw_of_date,
        candidates=search.candidate_postings(raw_of_date),
        posting_vectors=pv,
        resume_vectors=rv,
        resumes=resumes,
        queries=search.search_queries(resumes, rv),
    )


def _hits(inputs: SearchInputs, k: int = 3) -> DataFrame:
    return search.top_k_per_resume(inputs.queries, inputs.candidates, inputs.posting_vectors, k)


def filter_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (resume, candidate posting) pair of the latest date, before vectors."""
    inputs = search_inputs(spark, tables_dir)
    return search.filter_candidates(inputs.resumes, inputs.candidates)


def top_k_per_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 3 best postings of its wanted title (and city) for every resume."""
    hits = _hits(search_inputs(spark, tables_dir))
    return hits.select("resume_id", "rank", "id", "similarity_score")


def top_k_for_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 3 best 'Data Scientist' postings for one resume's vector (the interactive search)."""
    inputs = search_inputs(spark, tables_dir)
    vectors = tables.read_table(spark, tables_dir, tables.RESUME_VECTORS).where(F.col("model") == DEFAULT_MODEL)
    first = vectors.orderBy("resume_id").select("embedding").first()
    if first is None or first.embedding is None:
        return spark.createDataFrame([], "rank int, id string, similarity_score double")
    top = search.top_k_for_query(list(first.embedding), DEFAULT_TITLE, inputs.candidates, inputs.posting_vectors)
    return top.select(F.col("rank").cast("int"), "id", "similarity_score")


def high_similarity_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resume-posting pairs of the same title scoring at least 0.85, over all dates."""
    raw = tables.read_table(spark, tables_dir, tables.RAW_POSTINGS)
    inputs = search_inputs(spark, tables_dir)
    title_ids = raw.where(is_complete()).select(F.col("job_id").alias("id"), F.col("search_title").alias("searchTitle"))
    return search.high_similarity_pairs(inputs.queries, title_ids, inputs.posting_vectors, 0.85)


def unmatched_resumes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resumes that cannot be matched on the latest date, with the reason."""
    inputs = search_inputs(spark, tables_dir, dims=MODEL_DIMS)
    return search.unmatched_resumes(
        inputs.resumes, inputs.raw_of_date, inputs.candidates, inputs.posting_vectors, inputs.resume_vectors
    )


def match_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each top-3 hit with the display fields of the posting row it was ranked from."""
    hits = _hits(search_inputs(spark, tables_dir))
    return hits.select(
        "resume_id", "rank", "id", "similarity_score", "companyName", "title", "location", "salary", "jobUrl"
    )


def _explained(spark: SparkSession, tables_dir: str, inputs: SearchInputs, resumes: DataFrame, k: int = 3) -> DataFrame:
    """Hits with clean descriptions, the words of ``resumes`` and the default explanation."""
    return _explain(_hits(inputs, k), resumes, tables.vocabulary(spark, tables_dir))


def _explain(hits: DataFrame, resumes: DataFrame, vocab: Vocabulary) -> DataFrame:
    ensure_checkpoint_dir(hits.sparkSession)
    hits = hits.checkpoint()  # read twice below: the search runs once
    with_clean = vocab.with_clean_text(hits, "description", "clean_description")
    texts = resumes.select("resume_id", "resume_text").join(hits.select("resume_id").distinct(), "resume_id", "left_semi")
    tokens = vocab.with_clean_tokens(texts, "resume_text", "__resume_tokens")
    joined = with_clean.join(tokens, "resume_id", "left")
    return explain.explain_hits(joined, "__resume_tokens", "clean_description")


def build_match_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The explanation prompt of every top-3 hit."""
    inputs = search_inputs(spark, tables_dir)
    explained = _explained(spark, tables_dir, inputs, inputs.resumes)
    return explained.select(
        "resume_id",
        "rank",
        "id",
        explain.fill_template(explain.DEFAULT_PROMPT, F.col("resume_text"), F.col("clean_description")).alias(
            "prompt"
        ),
    )


def explain_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shared keywords and coverage for every top-3 hit."""
    inputs = search_inputs(spark, tables_dir)
    explained = _explained(spark, tables_dir, inputs, inputs.resumes)
    return explained.select("resume_id", "rank", "id", "shared", "coverage", "matching_points")


def explain_matches_generated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Free-text explanations of every top-3 hit from a text generator.

    Uses the built-in offline generator, which needs no limit; pass another and its
    call rate to :func:`jobsift.operators.explain.generate_explanations` for a real model.
    The generated rows are written before being returned, so a retried task
    never calls the generator again for rows already used.
    """
    prompts = build_match_prompts(spark, tables_dir)
    generated = explain.generate_explanations(prompts, explain.template_generator, calls_per_second=None)
    path = work_dir(spark, "generated_explanations")
    generated.write.mode("overwrite").parquet(path)
    written = spark.read.schema(generated.schema).parquet(path)
    return written.select("resume_id", "rank", "id", "prompt", F.col("explanation").alias("matching_points"))


def recommend_frame(spark: SparkSession, tables_dir: str, run_date: dt.date | None = None, k: int = 3) -> DataFrame:
    """Explained top-k matches for every resume.

    Vectors of another model or of the wrong length are rejected on both sides.
    Scanned resumes are explained by their recognized text.
    """
    inputs = search_inputs(spark, tables_dir, run_date, DEFAULT_MODEL, MODEL_DIMS)
    explained = _explained(spark, tables_dir, inputs, load_resumes_frame(spark, tables_dir), k)
    return explained.select(
        "resume_id",
        "rank",
        "id",
        "companyName",
        "title",
        "location",
        "salary",
        "jobUrl",
        "similarity_score",
        "matching_points",
    )


def recommend_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explained top-3 matches per resume, written keyed by (resume_id, rank)."""
    matches = recommend_frame(spark, tables_dir)
    path = work_dir(spark, "recommendations")
    matches.repartition("resume_id").sortWithinPartitions("resume_id", "rank").write.mode("overwrite").parquet(path)
    return spark.read.schema(matches.schema).parquet(path)


def match_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display table of each resume's matches, score to two places."""
    return recommend_frame(spark, tables_dir).select(
        "resume_id",
        "rank",
        "companyName",
        "title",
        F.round("similarity_score", 2).alias("score"),
        "location",
        "salary",
        "jobUrl",
        "matching_points",
    )


def word_counts(clean_text: Column) -> Column:
    """The default encoder of cleaned text: its words counted in 64 hashed slots."""
    return hashed_counts(words_of(clean_text), MODEL_DIMS)


def recommend_from_text(
    spark: SparkSession, tables_dir: str, encode: Callable[[Column], Column] = word_counts
) -> DataFrame:
    """Explained top-3 matches from the texts alone, for typed and scanned resumes.

    ``encode`` turns cleaned text into a vector, for resumes and postings alike;
    a pandas UDF around a model will do.
    """
    raw = tables.read_table(spark, tables_dir, tables.RAW_POSTINGS)
    postings = search.candidate_postings(raw.where(F.col("run_date") == F.lit(tables.latest_run_date(raw))))
    resumes = load_resumes_frame(spark, tables_dir)
    vocab = tables.vocabulary(spark, tables_dir)
    hits = search.top_k_by_text(
        vocab.with_clean_text(resumes, "resume_text", "clean_text"),
        vocab.with_clean_text(postings, "description", "clean_description"),
        encode,
    )
    return _explain(hits, resumes, vocab).select("resume_id", "rank", "id", "similarity_score", "matching_points")


def salary_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per resume with a wanted pay range, the share of its top 3 matches that pay within it."""
    inputs = search_inputs(spark, tables_dir)
    stated = F.col("job_min_salary").isNotNull() & F.col("job_max_salary").isNotNull()
    yearly = inputs.raw_of_date.where((F.col("job_salary_period") == "YEAR") & stated)
    wishes = tables.read_table(spark, tables_dir, tables.RESUME_WISHES).join(inputs.resumes, "resume_id", "left_semi")
    return search.wanted_pay_share(_hits(inputs), search.candidate_postings(yearly), wishes)


def recommend_within_wishes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 3 best postings for every resume among those with its wanted pay and level."""
    inputs = search_inputs(spark, tables_dir)
    wishes = tables.read_table(spark, tables_dir, tables.RESUME_WISHES)
    return search.top_k_within_wishes(inputs.queries, search.rated_postings(inputs.raw_of_date), inputs.posting_vectors, wishes)


def posting_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-title k-means cells of the latest date's posting vectors."""
    inputs = search_inputs(spark, tables_dir)
    points = index.posting_points(inputs.candidates, inputs.posting_vectors)
    return index.train_centroids(points)


def _indexed_inputs(spark: SparkSession, tables_dir: str) -> tuple[SearchInputs, DataFrame]:
    """Search inputs with the candidates' vectors only, which each step of the index reads, and the cells."""
    inputs = search_inputs(spark, tables_dir)
    ensure_checkpoint_dir(spark)
    inputs.candidates = inputs.candidates.checkpoint()
    inputs.posting_vectors = inputs.posting_vectors.join(inputs.candidates.select("id"), "id", "left_semi").checkpoint()
    return inputs, index.train_centroids(index.posting_points(inputs.candidates, inputs.posting_vectors))


def indexed_top_k(spark: SparkSession, tables_dir: str, n_probe: int = 4) -> DataFrame:
    """Approximate top-3 per resume probing the 4 nearest cells of its title."""
    inputs, centroids = _indexed_inputs(spark, tables_dir)
    hits = index.indexed_top_k(inputs.queries, inputs.candidates, inputs.posting_vectors, centroids, n_probe)
    return hits.select("resume_id", "rank", "id", "similarity_score")


def indexed_search_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recall of the indexed search against exact top-3 and the share of pairs it scores, per probe count."""
    inputs, centroids = _indexed_inputs(spark, tables_dir)
    exact = _hits(inputs).select("resume_id", "id").checkpoint()
    n_pairs = search.count_pairs(inputs.queries, inputs.candidates, inputs.posting_vectors)
    results = []
    for n_probe in (1, 2, 4, index.MAX_CELLS):
        pairs = index.search_cells(inputs.queries, inputs.candidates, inputs.posting_vectors, centroids, n_probe, k=3).checkpoint()
        approx = search.best_rows(index.scored_pairs(pairs), inputs.candidates, 3)
        recall = index.recall_at(approx.select("resume_id", "id"), exact)
        n_scored = pairs.agg(F.sum("scored")).first()[0] or 0
        results.append(
            recall.agg(
                F.lit(n_probe).alias("n_probe"),
                F.count(F.lit(1)).alias("resumes"),
                F.avg("recall").alias("mean_recall"),
                F.min("recall").alias("min_recall"),
                F.lit(n_scored / max(1, n_pairs)).alias("scored_share"),
            )
        )
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def suggest_search_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each resume the search title whose postings, of all dates, resemble it most.

    Serves people who named no title, or one that is not searched for.
    """
    raw = tables.read_table(spark, tables_dir, tables.RAW_POSTINGS)
    inputs = search_inputs(spark, tables_dir, dims=MODEL_DIMS)
    postings = raw.where(is_complete() & F.col("search_title").isNotNull()).select(
        F.col("job_id").alias("id"), F.col("search_title").alias("searchTitle")
    )
    profiles = search.title_profiles(postings, inputs.posting_vectors, MODEL_DIMS)
    return search.suggest_titles(inputs.resumes, inputs.resume_vectors, profiles).select(
        "resume_id", "search_title", "suggested_title", "score"
    )


# Reference SQL (DuckDB) of the jobs above, over tables registered under their names.

TOP_K_PER_RESUME_SQL = f"WITH {sq.top_k_hits_ctes()} SELECT resume_id, rank, id, similarity_score FROM hits"

MATCH_DETAILS_SQL = f"""
WITH {sq.top_k_hits_ctes()}
SELECT resume_id, rank, id, similarity_score, companyName, title, location, salary, jobUrl FROM hits"""

CANDIDATE_PAIRS_SQL = f"""
WITH {sq.LATEST_DAY_CTE}, {sq.candidates_cte('(SELECT day FROM latest)')}
SELECT r.resume_id, c.id, c.searchTitle, c.location
FROM resumes r JOIN cand c ON c.searchTitle = r.search_title
                          AND (r.city IS NULL OR {sq.part('c.location', 0)} = r.city)"""

SINGLE_QUERY_TOP_K_SQL = f"""
WITH {sq.LATEST_DAY_CTE}, {sq.candidates_cte('(SELECT day FROM latest)')},
pv AS (SELECT job_id AS id, embedding FROM posting_vectors WHERE model = 'enc-v2' AND {sq.usable('embedding')}),
r AS (SELECT embedding FROM resume_vectors WHERE model = 'enc-v2' ORDER BY resume_id LIMIT 1),
s AS (SELECT c.id, c.description, {sq.cosine_score('r.embedding', 'pv.embedding')} AS similarity_score
      FROM cand c JOIN pv USING (id), r
      WHERE c.searchTitle = '{DEFAULT_TITLE}' AND len(r.embedding) = len(pv.embedding)),
o AS (SELECT *, CAST(row_number() OVER (ORDER BY similarity_score DESC, id, description) AS INT) AS rank
      FROM s WHERE similarity_score IS NOT NULL AND NOT isnan(similarity_score))
SELECT rank, id, similarity_score FROM o WHERE rank <= 3"""

HIGH_SIMILARITY_PAIRS_SQL = f"""
WITH pv AS (SELECT job_id AS id, embedding FROM posting_vectors WHERE model = 'enc-v2' AND {sq.usable('embedding')}),
rv AS (SELECT resume_id, embedding FROM resume_vectors WHERE model = 'enc-v2' AND {sq.usable('embedding')}),
ti AS (SELECT DISTINCT job_id AS id, search_title FROM job_postings_raw WHERE {sq.COMPLETE}),
s AS (SELECT DISTINCT r.resume_id, ti.id, {sq.cosine_score('rv.embedding', 'pv.embedding')} AS score
      FROM resumes r JOIN rv USING (resume_id) JOIN ti ON ti.search_title = r.search_title JOIN pv ON pv.id = ti.id
      WHERE len(rv.embedding) = len(pv.embedding))
SELECT resume_id, id, score FROM s WHERE score >= 0.85"""

UNMATCHED_RESUMES_SQL = f"""
WITH {sq.LATEST_DAY_CTE}, {sq.candidates_cte('(SELECT day FROM latest)')},
pv AS (SELECT job_id AS id FROM posting_vectors
       WHERE model = 'enc-v2' AND {sq.usable('embedding')} AND len(embedding) = {MODEL_DIMS}),
rv AS (SELECT resume_id FROM resume_vectors
       WHERE model = 'enc-v2' AND {sq.usable('embedding')} AND len(embedding) = {MODEL_DIMS}),
ok AS (SELECT * FROM cand WHERE id IN (SELECT id FROM pv)),
day_titles AS (SELECT DISTINCT search_title FROM job_postings_raw, latest
               WHERE run_date = latest.day AND search_title IS NOT NULL),
r AS (
  SELECT resume_id, search_title,
         CASE WHEN search_title IS NULL THEN 'no_title'
              WHEN search_title NOT IN (SELECT search_title FROM day_titles) THEN 'unknown_title'
              WHEN resume_id NOT IN (SELECT resume_id FROM rv) THEN 'no_vector'
              WHEN city IS NOT NULL AND NOT EXISTS (
                   SELECT 1 FROM ok WHERE ok.searchTitle = resumes.search_title
                                      AND {sq.part('ok.location', 0)} = resumes.city) THEN 'no_city_match'
              WHEN NOT EXISTS (SELECT 1 FROM ok WHERE ok.searchTitle = resumes.search_title) THEN 'no_candidates'
         END AS reason
  FROM resumes)
SELECT * FROM r WHERE reason IS NOT NULL"""

MATCH_PROMPTS_SQL = f"""
WITH {sq.explained_hits_ctes()}
SELECT resume_id, rank, id,
       'Resume:' || chr(10) || coalesce(resume_text, '') || chr(10) || chr(10) || 'Job description:' || chr(10)
       || coalesce(clean_description, '') || chr(10) || chr(10)
       || 'List two short bullet points naming keywords and skills found in both.' AS prompt
FROM explained"""

MATCH_EXPLANATIONS_SQL = f"""
WITH {sq.explained_hits_ctes()}
SELECT resume_id, rank, id, shared, coverage, {sq.MATCHING_POINTS} AS matching_points FROM explained"""

RECOMMENDATIONS_SQL = f"""
WITH {sq.explained_hits_ctes(MODEL_DIMS, f'({MATCHING_RESUMES_SQL})')}
SELECT resume_id, rank, id, companyName, title, location, salary, jobUrl, similarity_score,
       {sq.MATCHING_POINTS} AS matching_points
FROM explained"""

MATCH_REPORT_SQL = f"""
WITH {sq.explained_hits_ctes(MODEL_DIMS, f'({MATCHING_RESUMES_SQL})')}
SELECT resume_id, rank, companyName, title, round(similarity_score, 2) AS score, location, salary, jobUrl,
       {sq.MATCHING_POINTS} AS matching_points
FROM explained"""


def resume_skill_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per resume, the five most demanded skills of its wanted title it does not mention."""
    raw = tables.read_table(spark, tables_dir, tables.RAW_POSTINGS).where(is_complete())
    resumes = load_resumes_frame(spark, tables_dir)
    return explain.resume_skill_gaps(resumes, raw, tables.vocabulary(spark, tables_dir))


RESUME_SKILL_GAPS_SQL = f"""
WITH {sq.VOCABULARY_CTE},
s AS (SELECT search_title, job_id,
             unnest(list_distinct(list_filter(list_transform(job_required_skills, lambda x: lower(trim(x))),
                                              lambda x: x IS NOT NULL AND x <> ''))) AS skill
      FROM job_postings_raw WHERE {sq.COMPLETE}),
k AS (SELECT search_title, skill, count(DISTINCT job_id) AS postings FROM s GROUP BY ALL),
kw AS (SELECT k.*, {sq.lemmatized(sq.without_stop_words(sq.tokens('skill')))} AS sw FROM k, vocab),
r AS (SELECT resume_id, search_title,
             list_distinct({sq.lemmatized(sq.without_stop_words(sq.tokens('resume_text')))}) AS rw
      FROM (SELECT resume_id, searchTitle AS search_title, resume_text FROM ({MATCHING_RESUMES_SQL})), vocab
      WHERE search_title IS NOT NULL AND resume_text IS NOT NULL),
g AS (SELECT r.resume_id, kw.skill, kw.postings FROM r JOIN kw USING (search_title)
      WHERE len(kw.sw) > 0 AND NOT list_has_all(r.rw, kw.sw)),
o AS (SELECT *, CAST(row_number() OVER (PARTITION BY resume_id ORDER BY postings DESC, skill) AS INT) AS rank FROM g)
SELECT resume_id, rank, skill, postings FROM o WHERE rank <= 5"""


WORD_COUNTS_SQL = (
    f"list_transform(range({MODEL_DIMS}), lambda i: len(list_filter(regexp_extract_all(text, '[a-z]+'), "
    f"lambda w: ('0x' || substr(md5(w), 1, 8))::BIGINT % {MODEL_DIMS} = i)))"
)

TEXT_RECOMMENDATIONS_SQL = f"""
WITH {sq.VOCABULARY_CTE}, {sq.LATEST_DAY_CTE}, {sq.candidates_cte('(SELECT day FROM latest)')},
c AS (SELECT cand.*, {sq.clean_text('description')} AS text FROM cand, vocab),
r AS (SELECT l.*, {sq.clean_text('resume_text')} AS text FROM ({MATCHING_RESUMES_SQL}) l, vocab
      WHERE resume_text IS NOT NULL),
cv AS (SELECT text, {WORD_COUNTS_SQL} AS v FROM (SELECT DISTINCT text FROM c WHERE text <> '')),
rv AS (SELECT resume_id, searchTitle, city, text, {WORD_COUNTS_SQL} AS v FROM r WHERE text <> ''),
pairs AS (
  SELECT rv.resume_id, c.id, c.description, {sq.cosine_score('rv.v', 'cv.v')} AS similarity_score,
         list_distinct(string_split(rv.text, ' ')) AS rw, list_distinct(string_split(c.text, ' ')) AS jw
  FROM rv JOIN c ON c.searchTitle = rv.searchTitle AND (rv.city IS NULL OR {sq.part('c.location', 0)} = rv.city)
          JOIN cv ON cv.text = c.text),
hits AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY resume_id ORDER BY similarity_score DESC, id, description) AS INT) AS rank
  FROM pairs),
explained AS (
  SELECT *, list_slice(list_sort(list_intersect(rw, jw)), 1, 10) AS shared,
         (200 * len(list_intersect(rw, jw)) + len(jw)) // (2 * len(jw)) AS coverage
  FROM hits WHERE rank <= 3)
SELECT resume_id, rank, id, similarity_score, {sq.MATCHING_POINTS} AS matching_points FROM explained"""

SALARY_FIT_SQL = f"""
WITH {sq.top_k_hits_ctes()},
paid AS (SELECT DISTINCT job_id AS id, employer_name AS companyName, job_title AS title, {sq.SALARY} AS salary,
                job_apply_link AS jobUrl, {sq.LOCATION} AS location, job_posted_at_datetime_utc AS postedTime,
                job_description AS description, search_title AS searchTitle,
                CAST({sq.midpoint_decimal('job_min_salary', 'job_max_salary')} AS DOUBLE) AS midpoint
         FROM job_postings_raw WHERE run_date = (SELECT day FROM latest) AND job_salary_period = 'YEAR'
              AND job_min_salary IS NOT NULL AND job_max_salary IS NOT NULL),
rated AS (SELECT h.resume_id, h.id, p.midpoint FROM hits h LEFT JOIN paid p
          ON h.id = p.id AND h.companyName = p.companyName AND h.title = p.title AND h.salary = p.salary
             AND h.jobUrl = p.jobUrl AND h.location = p.location AND h.postedTime IS NOT DISTINCT FROM p.postedTime
             AND h.description = p.description AND h.searchTitle = p.searchTitle),
w AS (SELECT w.* FROM resume_wishes w SEMI JOIN resumes USING (resume_id)
      WHERE wanted_min IS NOT NULL OR wanted_max IS NOT NULL),
n AS (SELECT resume_id, count(id) AS matches, count(midpoint) AS salaried,
             count(*) FILTER (midpoint IS NOT NULL AND (wanted_min IS NULL OR midpoint >= wanted_min)
                              AND (wanted_max IS NULL OR midpoint <= wanted_max)) AS fitting
      FROM w LEFT JOIN rated USING (resume_id) GROUP BY resume_id)
SELECT *, CASE WHEN matches > 0 THEN fitting / matches END AS share FROM n"""

WISHED_TOP_K_SQL = f"""
WITH {sq.LATEST_DAY_CTE},
pv AS (SELECT job_id AS id, embedding FROM posting_vectors WHERE model = 'enc-v2' AND {sq.usable('embedding')}),
rv AS (SELECT resume_id, embedding FROM resume_vectors WHERE model = 'enc-v2' AND {sq.usable('embedding')}),
c AS (SELECT DISTINCT job_id AS id, employer_name, job_title, {sq.SALARY} AS salary, job_apply_link, {sq.LOCATION} AS location,
             job_posted_at_datetime_utc, job_description AS description, search_title, job_salary_period,
             CASE WHEN job_salary_period = 'YEAR'
                  THEN CAST({sq.midpoint_decimal('job_min_salary', 'job_max_salary')} AS DOUBLE) END AS midpoint,
             regexp_extract_all(lower(job_title), '[a-z]+') AS words
      FROM job_postings_raw WHERE run_date = (SELECT day FROM latest) AND {sq.COMPLETE}),
l AS (SELECT *, CASE WHEN list_has_any(words, ['senior', 'sr', 'lead', 'staff', 'principal']) THEN 'senior'
                     WHEN list_has_any(words, ['junior', 'jr', 'associate', 'intern']) THEN 'junior' ELSE 'mid' END AS level FROM c),
s AS (SELECT r.resume_id, l.id, l.description, l.level, l.midpoint, {sq.cosine_score('rv.embedding', 'pv.embedding')} AS similarity_score
      FROM resumes r JOIN rv USING (resume_id) LEFT JOIN resume_wishes w ON w.resume_id = r.resume_id
           JOIN l ON l.search_title = r.search_title AND (r.city IS NULL OR {sq.part('l.location', 0)} = r.city)
           JOIN pv ON pv.id = l.id
      WHERE len(rv.embedding) = len(pv.embedding) AND (wanted_min IS NULL OR midpoint >= wanted_min)
            AND (wanted_max IS NULL OR midpoint <= wanted_max) AND (wanted_level IS NULL OR level = wanted_level)),
o AS (SELECT *, CAST(row_number() OVER (PARTITION BY resume_id ORDER BY similarity_score DESC, id, description, level,
                                        midpoint NULLS FIRST) AS INT) AS rank FROM s)
SELECT resume_id, rank, id, similarity_score, level, midpoint FROM o WHERE rank <= 3"""
