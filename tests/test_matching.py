"""Sharing out postings and rating encoders, on made-up scores and vectors."""

import random

import pytest
from pyspark.sql import functions as F

from jobsift.functions import vectors
from jobsift.operators import blocks, encoders, spread


def one_by_one(pairs, per_resume, per_posting):
    """The chosen pairs, found by going through all pairs in order."""
    resumes, postings, chosen = {}, {}, []
    for resume, posting, score in sorted(pairs, key=lambda p: (-p[2], p[0], p[1])):
        if resumes.get(resume, 0) < per_resume and postings.get(posting, 0) < per_posting:
            resumes[resume] = resumes.get(resume, 0) + 1
            postings[posting] = postings.get(posting, 0) + 1
            chosen.append((resume, resumes[resume], posting, score))
    return sorted(chosen)


@pytest.mark.parametrize("per_resume, per_posting, depth", [(3, 2, 32), (3, 2, 3), (1, 1, 1), (2, 100, 2)])
def test_spread_equals_going_through_all_pairs(spark, per_resume, per_posting, depth):
    rng = random.Random(per_resume * 10 + depth)
    # few distinct scores, so that many pairs tie
    pairs = [(r, f"p{p}", rng.randrange(6) / 5) for r in range(12) for p in range(9) if rng.random() < 0.8]
    df = spark.createDataFrame(pairs, "resume_id long, id string, similarity_score double")
    got = spread.spread_matches(df, per_resume, per_posting, depth)
    assert sorted(tuple(r) for r in got.collect()) == one_by_one(pairs, per_resume, per_posting)


def test_only_resumes_short_of_matches_ask_again(spark):
    # 40 copies of a resume: all of them like the same postings best
    pairs = [(r, f"p{p:02}", 1 - p / 100) for r in range(40) for p in range(80)]
    pairs += [(r, f"q{r}-{i}", 0.9) for r in range(100, 160) for i in range(3)]
    offers = spread.offers_of_pairs(spark.createDataFrame(pairs, spread.PAIRS))
    asked = []

    def counted(full, taken, depth):
        found = offers(full, taken, depth)
        asked.append(found.select("resume_id").distinct().count())
        return found

    got = spread.spread_matches(counted, 3, 2, 8)
    assert sorted(tuple(r) for r in got.collect()) == one_by_one(pairs, 3, 2)
    assert asked[0] == 100 and max(asked[1:]) < 40 and len(asked) <= 6


def test_spread_by_vectors_equals_going_through_all_pairs(spark, monkeypatch):
    rng = random.Random(5)

    def side(prefix, ids):  # few distinct vectors, so that many pairs tie
        rows = [(x, "DS", "anywhere", [float(rng.randrange(1, 4)) for _ in range(3)]) for x in ids]
        name = "resume_id long" if prefix == "__q" else "id string"
        df = spark.createDataFrame(rows, f"{name}, searchTitle string, __place string, {prefix}vec array<double>")
        return df.withColumn(f"{prefix}norm", vectors.norm(F.col(f"{prefix}vec")))

    asked, offered = side("__q", range(30)), side("__p", [f"p{i}" for i in range(40)])
    score = vectors.similarity(*(F.col(c) for c in ("__qvec", "__qnorm", "__pvec", "__pnorm")))
    pairs = [tuple(r) for r in asked.join(offered, "searchTitle").select("resume_id", "id", score).collect()]
    monkeypatch.setattr(blocks, "BEST_BLOCK", 16)
    monkeypatch.setattr(spread, "TASK_PAIRS", 50)
    got = spread.spread_matches(spread.offers_of_vectors(asked, offered), 3, 2, 4)
    assert sorted(tuple(r) for r in got.collect()) == one_by_one(pairs, 3, 2)


def test_spread_of_nothing(spark):
    empty = spark.createDataFrame([], "resume_id long, id string, similarity_score double")
    assert spread.spread_matches(empty).collect() == []


def test_encoders_are_rated_on_the_same_rows(spark):
    vectors = {"good": "g", "bad": "b"}
    resumes = spark.createDataFrame(
        [(1, "DS", [1.0, 0.0], [1.0, 0.0]), (2, "DS", [1.0, 0.0], [0.0, 0.0]), (3, "DA", [0.0, 1.0], [0.0, 1.0])],
        "resume_id long, searchTitle string, g array<double>, b array<double>",
    )
    postings = spark.createDataFrame(
        [("x", "t", [1.0, 0.0], [0.0, 1.0]), ("y", "t", [0.0, 1.0], [1.0, 0.0]), ("z", "t", None, [1.0, 0.0])],
        "id string, clean_description string, g array<double>, b array<double>",
    )
    titles = spark.createDataFrame([("x", "DS"), ("x", "DS"), ("z", "DS")], "id string, searchTitle string")
    sides = encoders.with_each_encoder(resumes, vectors, "__q"), encoders.with_each_encoder(postings, vectors, "__p")
    nearest = {(r.encoder, r.searchTitle): (r.resumes, r.precision, r.mrr) for r in encoders.rate_encoders(*sides, titles, k=1).collect()}
    # resume 2 and posting z lack a vector of one encoder; no posting was found under DA
    assert nearest == {("good", "DS"): (1, 1.0, 1.0), ("bad", "DS"): (1, 0.0, 0.0), ("good", "DA"): (1, 0.0, 0.0), ("bad", "DA"): (1, 0.0, 0.0)}
    both = {(r.encoder, r.searchTitle): (r.precision, r.mrr) for r in encoders.rate_encoders(*sides, titles, k=2).collect()}
    assert both["bad", "DS"] == (0.5, 0.5)
