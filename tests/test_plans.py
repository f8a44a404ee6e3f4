"""Plan shapes: JVM-only cleaning and statistics, pruned scans, one scan for statistics."""

import contextlib
import datetime as dt
import io
import re
import tempfile

from jobsift.operators import cleaning, statistics
from jobsift.operators.text import Vocabulary
from jobsift.plans import search, text, vectors
from jobsift.sources import landing, tables
from rows import raw, vocabulary_tables


def plan_of(df, mode="formatted") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode=mode)
    return buf.getvalue()


def test_cleaning_and_statistics_stay_in_the_jvm(spark, sf001):
    vocab = Vocabulary.from_tables(*vocabulary_tables(spark))
    raw = tables.read_table(spark, sf001, tables.RAW_POSTINGS)
    clean = cleaning.clean_postings(raw, vocab)
    for df in (clean, statistics.summary_statistics(clean)):
        plan = plan_of(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_summary_statistics_scans_postings_once(spark, sf001):
    raw = tables.read_table(spark, sf001, tables.RAW_POSTINGS)
    clean = cleaning.with_salary(cleaning.with_location(statistics.clean_rows(raw)))
    plan = plan_of(statistics.summary_statistics(clean), mode="simple")
    assert plan.count("FileScan parquet") == 1


def test_landed_scan_prunes_dates(spark):
    root = f"{tempfile.mkdtemp(prefix='landing-')}/landed"
    day = dt.date(2026, 9, 2)
    df = spark.createDataFrame([("a", day, "Data Scientist", 1)], "job_id string, run_date date, search_title string, page int")
    df.write.partitionBy("run_date", "search_title").json(root)
    plan = plan_of(landing.scan_landed(spark, root, day))
    assert "PartitionFilters: [isnotnull(run_date" in plan and "= 2026-09-02" in plan


def test_search_date_filter_reaches_the_scan(spark, sf001):
    inputs = search.search_inputs(spark, sf001)
    plan = plan_of(inputs.candidates)
    assert f"EqualTo(run_date,{inputs.run_date.isoformat()})" in plan
    assert "job_publisher" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_top_k_columns_are_pruned(spark, sf001):
    inputs = search.search_inputs(spark, sf001)
    hits = search.top_k_per_resume(spark, sf001)
    plan = plan_of(hits)
    assert "fetched_at" not in plan
    assert inputs.queries.columns[:3] == ["resume_id", "searchTitle", "city"]


def test_terms_are_counted_once_per_posting_and_not_shuffled_one_by_one(spark, tmp_path):
    rows = [("a", "fast models"), ("a", "models models"), ("a", "fast models"), ("b", "models")]
    raw(spark, [{"job_id": i, "job_description": words} for i, words in rows]).write.parquet(f"{tmp_path}/job_postings_raw.parquet")
    for name, table in zip(("stop_words", "lexicon"), vocabulary_tables(spark)):
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    found = text.title_term_frequencies(spark, str(tmp_path))
    assert [(r.term, r.postings, r.share) for r in found.orderBy("rank").collect()] == [("model", 2, 1.0), ("fast", 1, 0.5)]
    assert not re.search(r"hashpartitioning\(searchTitle#\d+, id#\d+, term#", plan_of(found, "simple"))


def test_matches_are_searched_once_to_be_explained(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    hits = spark.createDataFrame([(1, "models"), (2, "pipelines")], "resume_id long, description string")
    hits = hits.mapInPandas(counted, hits.schema)
    resumes = spark.createDataFrame([(1, "models"), (2, "pipelines")], "resume_id long, resume_text string")
    explained = search._explain(hits, resumes, Vocabulary.from_tables(*vocabulary_tables(spark)))
    assert [r.coverage for r in explained.collect()] == [100, 100] and seen.value == 2


def test_texts_are_not_cleaned_once_more_to_be_filtered(spark, sf001):
    plan = plan_of(vectors.hashed_text_vectors(spark, sf001), mode="simple")
    filters = [line for line in plan.splitlines() if re.search(r"^\W*(\(\d+\) )?Filter ", line)]
    assert filters and not [line for line in filters if "array_join" in line or "regexp_extract_all" in line]
