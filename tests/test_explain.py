"""Prompts, deterministic explanations and the rate-limited generator."""

import time

from pyspark.sql import functions as F

from jobsift.operators import explain


def test_template_inserts_texts_verbatim(spark):
    # made-up resume and posting texts containing braces and percent signs
    df = spark.createDataFrame([("I know {job} and 100%", "sql spark"), (None, "")], "r string, j string")
    got = [r[0] for r in df.select(explain.fill_template("R:{resume}|J:{job}|{resume}", F.col("r"), F.col("j"))).collect()]
    assert got == ["R:I know {job} and 100%|J:sql spark|I know {job} and 100%", "R:|J:|"]


def test_overlap_and_coverage(spark):
    df = spark.createDataFrame(
        [(["sql", "spark", "sql", "ml"], "spark sql etl airflow"), ([], "x"), (None, ""), (["a"], "a b c d e f g h")],
        "r array<string>, j string",
    )
    shared, coverage = explain.keyword_overlap(F.col("r"), F.col("j"))
    rows = df.select(shared.alias("s"), coverage.alias("c"), explain.matching_points(shared, coverage).alias("m")).collect()
    assert [(r.s, r.c) for r in rows] == [(["spark", "sql"], 50), ([], 0), ([], 0), (["a"], 13)]
    assert rows[0].m == "- Shared keywords: spark, sql\n- Coverage: 50% of posting terms"


def test_generator_runs_once_per_prompt_within_the_rate(spark):
    prompts = spark.createDataFrame([(i, f"prompt {i}") for i in range(8)] + [(8, None)], "i int, prompt string")
    start = time.monotonic()
    out = explain.generate_explanations(prompts, lambda p: p.upper(), calls_per_second=8.0, max_parallel=2)
    rows = {r.i: r.explanation for r in out.collect()}
    elapsed = time.monotonic() - start
    assert rows == {**{i: f"PROMPT {i}" for i in range(8)}, 8: None}
    # 9 prompts over at most 2 tasks, each waiting 0.25 s between calls
    assert elapsed >= 0.25 * (9 // 2 - 1)


def test_resume_skill_gaps(spark):
    from jobsift.operators.text import Vocabulary
    from rows import raw, vocabulary_tables

    vocab = Vocabulary.from_tables(*vocabulary_tables(spark))
    postings = raw(
        spark,
        [
            {"job_id": "p1", "job_required_skills": ["SQL", "Vector Search", "spark", " sql "]},
            {"job_id": "p2", "job_required_skills": ["sql", "Airflow", "the"]},
            {"job_id": "p2", "job_required_skills": ["sql"]},
            {"job_id": "p3", "job_required_skills": ["airflow"], "search_title": "Data Analyst"},
        ],
    )
    # made-up resume texts
    resumes = spark.createDataFrame(
        [(1, "I use Spark and vector tools", "Data Scientist"), (2, None, "Data Scientist"), (3, "sql", None)],
        "resume_id long, resume_text string, searchTitle string",
    )
    got = {}
    for r in explain.resume_skill_gaps(resumes, postings, vocab).collect():
        got.setdefault(r.resume_id, []).append((r.rank, r.skill, r.postings))
    assert got == {
        1: [(1, "sql", 2), (2, "airflow", 1), (3, "vector search", 1)],
    }


def test_offline_generator_reads_resumes_with_blank_lines(spark):
    # made-up resume and posting texts
    texts = spark.createDataFrame([("Jane\n\nSkills: SQL, Spark\n\nJob description:\nnone", "sql etl spark")], "r string, j string")
    prompts = texts.select(explain.fill_template(explain.DEFAULT_PROMPT, F.col("r"), F.col("j")).alias("prompt"))
    out = explain.generate_explanations(prompts, explain.template_generator, calls_per_second=None).first()
    assert out.explanation == "- Both mention: spark, sql\n- Posting terms checked: 3"
