"""Comparing vectors in blocks, on made-up vectors."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobsift.functions import vectors as vf
from jobsift.operators import blocks


@pytest.fixture
def sides(spark):
    rng = random.Random(5)
    # few distinct directions, so that many pairs tie, and two lengths
    made = [[float(rng.randrange(-1, 2)) for _ in range(3 + i % 2)] + [0.5] for i in range(90)]

    def side(key, rows, prefix):
        df = spark.createDataFrame([(key(i), "ab"[i % 5 == 0], v) for i, v in enumerate(rows)], f"{prefix} string, kind string, __v array<double>")
        return df.select(prefix, "kind", F.col("__v").alias(f"__{prefix}vec"), vf.norm(F.col("__v")).alias(f"__{prefix}norm"))

    return side(lambda i: f"r{i}", made[:30], "q"), side(lambda i: f"p{i}", made[30:], "p")


def every_score(queries, postings):
    score = vf.similarity(F.col("__qvec"), F.col("__qnorm"), F.col("__pvec"), F.col("__pnorm"))
    return [tuple(r) for r in queries.join(postings, "kind").select("q", "p", score.alias("s")).where("s is not null").collect()]


def test_blocks_give_the_best_pairs_and_little_else(spark, sides, monkeypatch):
    monkeypatch.setattr(blocks, "BEST_BLOCK", 16)
    monkeypatch.setattr(blocks, "STEP", 4)
    found = [tuple(r) for r in blocks.compare_in_blocks(*sides, ["kind"], ["q"], ["p"], k=3).select("q", "p", "similarity_score").collect()]
    pairs = [r for r in found if r[2] is not None]
    every = every_score(*sides)
    for query in {q for q, _, _ in every}:
        best = [sorted((-s, p) for q, p, s in rows if q == query)[:3] for rows in (pairs, every)]
        assert best[0] == best[1]
    assert len(pairs) <= 30 * 3 * 3 < len(every)  # three pairs of a query in each of up to three blocks


def test_blocks_give_all_pairs_that_reach_a_score(spark, sides, monkeypatch):
    monkeypatch.setattr(blocks, "ANY_BLOCK", 16)
    found = blocks.compare_in_blocks(*sides, ["kind"], ["q"], ["p"], at_least=0.8)
    counts = found.agg(F.sum("compared"), F.sum("scored")).first()
    pairs = {tuple(r) for r in found.where("q is not null").select("q", "p", "similarity_score").collect()}
    assert pairs == {r for r in every_score(*sides) if r[2] >= 0.8}
    assert counts[0] == 24 * 48 + 6 * 12 and len(pairs) <= counts[1] < counts[0]


def test_halves_round_up_as_in_spark(spark):
    values = [0.1234565, 0.0000005, 0.9999995, 0.5, 0.1234564999, 1.0, 0.7071065]
    rounded = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v double").select(F.round("v", 6)).collect()]
    assert blocks.six_places(np.array(values)).tolist() == rounded
