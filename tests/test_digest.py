"""The daily run from responses to digests, on made-up postings."""

import datetime as dt
import json

from jobsift.operators.text import Vocabulary
from jobsift.plans import digest
from jobsift.sources.api import RESPONSE_SCHEMA
from jobsift.sources.snapshots import committed_dates

DAYS = [dt.date(2026, 9, 1), dt.date(2026, 9, 2)]


def response(number, day, *postings):
    """An answer whose postings are (id, description, link)."""
    data = [
        {"job_id": i, "employer_name": "Acme", "job_title": "DS", "job_apply_link": link, "job_description": text, "job_city": "Austin"}
        for i, text, link in postings
    ]
    return (number, day, "DS", number, dt.datetime(2026, 9, 3, number), 200, json.dumps({"status": "OK", "data": data}))


def resumes(spark):
    rows = [(1, "spark sql", "DS", None), (2, "java", "DS", "Austin"), (3, None, "DS", None), (4, "spark", None, None), (5, "spark", "DS", "Boston")]
    return spark.createDataFrame(rows, "resume_id long, resume_text string, searchTitle string, city string")


def rows(found):
    return sorted((r.run_date.day, r.resume_id, r.ids, r.links) for r in found.collect())


def test_each_date_is_matched_alone_and_runs_resume(spark, tmp_path):
    vocabulary = Vocabulary(stop_words=["and"], lexicon={})
    first = response(1, DAYS[0], ("a", "Spark and SQL", "l1"), ("a", "Spark and SQL", "l0"), ("b", "java", "l2"))
    both = spark.createDataFrame([first, response(2, DAYS[1], ("c", "sql", "l3")), response(3, DAYS[1])], RESPONSE_SCHEMA)
    expected = {1: [(1, 1, ["a", "a", "b"], ["l0", "l1", "l2"]), (1, 2, ["b", "a", "a"], ["l2", "l0", "l1"])], 2: [(2, 1, ["c"], ["l3"]), (2, 2, ["c"], ["l3"])]}

    def run(root, responses=both, dates=None):
        return rows(digest.run_day(spark, responses, resumes(spark), vocabulary, str(tmp_path / root), dates))

    assert run("all") == expected[1] + expected[2]
    assert run("one", dates=DAYS[1:]) == expected[2]

    def commits(name):
        return {r.run_date: r.committed_at for r in committed_dates(spark, str(tmp_path / "all" / name)).collect()}

    stages = ("clean_postings", "embedded_postings", "summary_statistics", "digests")
    before = {name: commits(name) for name in stages}
    run("all")
    assert {name: commits(name) for name in stages} == before  # nothing to do
    changed = spark.createDataFrame([response(1, DAYS[0], ("d", "sql", "l9"))], RESPONSE_SCHEMA)
    assert run("all", changed, DAYS[:1]) == [(1, 1, ["d"], ["l9"]), (1, 2, ["d"], ["l9"])]
    for name in stages:
        assert commits(name)[DAYS[0]] > before[name][DAYS[0]] and commits(name)[DAYS[1]] == before[name][DAYS[1]]
