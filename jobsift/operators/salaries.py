"""Estimating yearly pay from what postings say besides it.

A ridge regression over hashed features (search titles, words of the job title,
place, employment type, board, skills) learns from postings that state yearly pay.
Features fit a fixed number of slots, so training is one distributed pass over
the postings however many words they use.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.operators.cleaning import drop_incomplete

SLOTS = 1024
# A term seen on this many training postings keeps half of its effect, one seen on fewer keeps less.
PRIOR = 30
# Searches tell most about pay: counted this often, they are held back by its square less.
SEARCH_WEIGHT = 5
# First hexadecimal digits of a posting id's MD5 that keep it out of training.
HELD_OUT = ("0", "1", "2")


def salary_postings(raw: DataFrame) -> DataFrame:
    """``job_id, split, known_salary, terms`` per complete posting; ``split`` is ``training``, ``held_out`` or ``missing``.

    Postings that state pay, but none by the year, are left out.  ``terms`` are the
    features; nothing in them comes from pay fields.
    """
    middle = (F.col("job_min_salary") + F.col("job_max_salary")) / 2
    middle = F.when(~F.isnan(middle), middle)
    latest = F.struct("run_date", "fetched_at", "job_title", "job_state", "job_employment_type", "job_publisher", "job_required_skills")
    postings = drop_incomplete(raw).groupBy("job_id").agg(
        F.avg(F.when(F.col("job_salary_period") == "YEAR", middle)).alias("known_salary"),
        F.count(F.when(F.col("job_min_salary").isNotNull() & F.col("job_max_salary").isNotNull(), 1)).alias("stated"),
        F.collect_set("search_title").alias("searches"),
        F.max(latest).alias("latest"),
    )
    held_out = F.substring(F.md5("job_id"), 1, 1).isin(*HELD_OUT)
    split = F.when(F.col("stated") == 0, "missing").when(F.col("known_salary").isNotNull(), F.when(held_out, "held_out").otherwise("training"))
    return postings.select("job_id", split.alias("split"), "known_salary", _terms().alias("terms")).where(F.col("split").isNotNull())


def _terms() -> Column:
    last = F.col("latest")

    def marked(name: str, values: Column) -> Column:
        return F.transform(F.coalesce(values, F.array().cast("array<string>")), lambda v: F.concat(F.lit(name), F.lower(v)))

    words = F.array_distinct(F.regexp_extract_all(F.lower(last["job_title"]), F.lit("([a-z]+)"), F.lit(1)))
    fields = [marked(f"{f}=", F.array_compact(F.array(last[f]))) for f in ("job_state", "job_employment_type", "job_publisher")]
    skills = F.array_distinct(F.array_compact(last["job_required_skills"]))
    searches = F.flatten(F.array_repeat(marked("search=", F.col("searches")), SEARCH_WEIGHT))
    return F.concat(searches, marked("word=", words), marked("skill=", skills), *fields)


def estimate_salaries(postings: DataFrame) -> DataFrame:
    """``job_id, split, known_salary, estimate`` for the postings of :func:`salary_postings` outside training.

    Without any posting to learn from, estimates are 0.
    """
    hashed = HashingTF(numFeatures=SLOTS, inputCol="terms", outputCol="features").transform(postings)
    training = hashed.where(F.col("split") == "training")
    asked = hashed.where(F.col("split") != "training")
    n_training, spread = training.agg(F.count(F.lit(1)), F.stddev("known_salary")).first()
    if not n_training:
        return asked.select("job_id", "split", "known_salary", F.lit(0.0).alias("estimate"))
    # Spark divides the penalty by the label's spread.
    penalty = PRIOR / n_training * (spread or 1.0)
    ridge = LinearRegression(labelCol="known_salary", predictionCol="estimate", regParam=penalty, standardization=False, solver="l-bfgs")
    return ridge.fit(training).transform(asked).select("job_id", "split", "known_salary", F.greatest("estimate", F.lit(0.0)).alias("estimate"))
