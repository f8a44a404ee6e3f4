"""Salary estimates on made-up postings."""

import hashlib

from pyspark.sql import functions as F

from jobsift.operators import salaries
from rows import raw

YEARLY = {"job_salary_period": "YEAR", "job_min_salary": 90000.0, "job_max_salary": 110000.0}


def digit(job_id):
    return hashlib.md5(job_id.encode()).hexdigest()[0]


def test_splits(spark):
    ids = {digit(f"job{i}") in "012": f"job{i}" for i in range(50)}
    postings = raw(spark, [
        {**YEARLY, "job_id": ids[True]}, {**YEARLY, "job_id": ids[True], "job_max_salary": 130000.0}, {"job_id": ids[True]},
        {**YEARLY, "job_id": ids[False]},
        {"job_id": "none"}, {"job_id": "half", "job_min_salary": 5.0}, {**YEARLY, "job_id": "hourly", "job_salary_period": "HOUR"},
        {"job_id": "blank", "job_title": " "},
    ])
    found = {r.job_id: (r.split, r.known_salary) for r in salaries.salary_postings(postings).collect()}
    assert found == {ids[True]: ("held_out", 105000.0), ids[False]: ("training", 100000.0), "none": ("missing", None), "half": ("missing", None)}


def test_pay_follows_search_and_level(spark):
    pay = {("Data Analyst", "Analyst"): 80000.0, ("Data Analyst", "Senior Analyst"): 100000.0, ("AI Engineer", "Engineer"): 150000.0}
    rows = []
    for i in range(600):
        search, title = list(pay)[i % 3]
        amount = pay[search, title] + i % 7 * 1000
        stated = {} if i % 5 == 0 else {**YEARLY, "job_min_salary": amount, "job_max_salary": amount}
        rows.append({"job_id": f"p{i}", "search_title": search, "job_title": title, **stated})
    found = salaries.estimate_salaries(salaries.salary_postings(raw(spark, rows))).collect()
    assert {r.split for r in found} == {"held_out", "missing"}
    for r in found:
        search, title = list(pay)[int(r.job_id[1:]) % 3]
        assert abs(r.estimate - pay[search, title] - 3000) < 8000, r


def test_nothing_to_learn_from(spark):
    found = salaries.estimate_salaries(salaries.salary_postings(raw(spark, [{"job_id": "a"}]))).collect()
    assert [tuple(r) for r in found] == [("a", "missing", None, 0.0)]
    assert salaries.estimate_salaries(salaries.salary_postings(raw(spark, []))).count() == 0


def test_held_out_error_is_below_that_of_the_median(spark, sf001):
    postings = salaries.salary_postings(spark.read.parquet(f"{sf001}/job_postings_raw.parquet")).cache()
    median = postings.where("split = 'training'").agg(F.median("known_salary")).first()[0]
    held = salaries.estimate_salaries(postings).where("split = 'held_out'")
    own, plain = held.agg(F.avg(F.abs(F.expr("estimate - known_salary"))), F.avg(F.abs(F.col("known_salary") - median))).first()
    assert own <= 0.8 * plain
