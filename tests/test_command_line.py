"""The command-line entry."""

from jobsift.__main__ import jobs, main


def test_lists_every_job():
    names = jobs()
    for name in ("clean_postings", "summary_statistics", "recommend_jobs", "daily_refresh", "embed_postings"):
        assert name in names
    assert "search_inputs" not in names


def test_runs_a_job_to_parquet(spark, sf001, tmp_path):
    out = str(tmp_path / "jobs_per_title")
    assert main(["jobs_per_title", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
