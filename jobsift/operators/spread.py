"""Sharing postings out among resumes, best pairs first.

Going through all pairs from the best score down, a pair is chosen while its
resume and its posting both have room.  The same pairs result when resumes apply to
their best postings and each posting keeps the best applicants it has room for
(deferred acceptance, Gale and Shapley 1962), because both sides rank pairs alike.
In that form all resumes apply at once.  A resume that is turned down applies
again, only to postings that would still take it, so few resumes take part in later
rounds and no list of all pairs is ever made.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsift.operators.blocks import compare_in_blocks
from jobsift.operators.search import MEETING
from jobsift.session import ensure_checkpoint_dir, ship_package_code

ORDER = [F.desc, F.asc, F.asc]
FIELDS = ("similarity_score", "resume_id", "id")
PAIRS = "resume_id long, id string, similarity_score double"
# Postings that a resume looks at in the first round, growing from round to round up to a limit.
FIRST_DEPTH = 32
GROWTH = 2
MAX_DEPTH = 1_024
# Pairs that one task goes through in order.
TASK_PAIRS = 500_000

# Gives, for resumes without those of ``full`` (resume_id), their best pairs that postings
# would take, at least as many as asked for: ``searchTitle, resume_id, id, similarity_score``.
# ``taken`` (id, bar, bar_resume) has the last pair kept by each posting without room.
Offers = Callable[[DataFrame, DataFrame, int], DataFrame]


def _numbered(pairs: DataFrame, by: str, limit: int) -> DataFrame:
    """The first ``limit`` pairs of each ``by``, numbered from 1 in ``rank``."""
    order = [direction(name) for direction, name in zip(ORDER, FIELDS)]
    placed = pairs.withColumn("rank", F.row_number().over(Window.partitionBy(by).orderBy(*order)))
    return placed.where(F.col("rank") <= limit)


def _ahead(score: Column, resume: Column) -> Column:
    """Whether a pair with this score and resume comes before the row's own, for the same posting."""
    return (score > F.col("similarity_score")) | ((score == F.col("similarity_score")) & (resume < F.col("resume_id")))


def offers_of_pairs(pairs: DataFrame) -> Offers:
    """Offers from a table of all pairs ``resume_id, id, similarity_score``, each given once."""

    def offers(full: DataFrame, taken: DataFrame, depth: int) -> DataFrame:
        left = pairs.join(full, "resume_id", "left_anti").join(taken, "id", "left")
        return left.where(F.col("bar").isNull() | ~_ahead(F.col("bar"), F.col("bar_resume"))).withColumn("searchTitle", F.lit(""))

    return offers


def offers_of_vectors(asked: DataFrame, offered: DataFrame) -> Offers:
    """Offers by the likeness of vectors, between the two :func:`jobsift.operators.search.sides`."""
    ensure_checkpoint_dir(asked.sparkSession)
    asked, offered = asked.checkpoint(), offered.checkpoint()  # every round reads them

    def offers(full: DataFrame, taken: DataFrame, depth: int) -> DataFrame:
        left = asked.join(full, "resume_id", "left_anti")
        open_to = offered.join(taken, "id", "left")
        pairs = compare_in_blocks(left, open_to, MEETING, ["resume_id", "searchTitle"], ["id"], depth, bar=("bar", "bar_resume"))
        return pairs.where(F.col("similarity_score").isNotNull())

    return offers


def _apply(offers: DataFrame, held: DataFrame, per_resume: int, per_posting: int) -> DataFrame:
    """The pairs of ``offers`` for which resumes apply, going through them in order.

    Each task takes a part of a title's resumes, so a posting may get more
    applications than it has room for.
    """
    ship_package_code()
    parts = offers.groupBy("searchTitle").agg(F.ceil(F.count(F.lit(1)) / TASK_PAIRS).alias("parts"))
    kept = held.groupBy("id").agg(F.collect_list(F.struct("similarity_score", "resume_id")).alias("kept"))
    has = held.groupBy("resume_id").agg(F.count(F.lit(1)).alias("has"))
    before = F.filter("kept", lambda p: _ahead(p["similarity_score"], p["resume_id"]))
    known = offers.join(F.broadcast(parts), "searchTitle").join(kept, "id", "left").join(has, "resume_id", "left").select(
        *FIELDS,
        "searchTitle",
        F.pmod(F.xxhash64("resume_id"), "parts").alias("part"),
        F.coalesce(F.size(before), F.lit(0)).alias("before"),
        F.coalesce("has", F.lit(0)).alias("has"),
        F.coalesce(F.exists("kept", lambda p: p["resume_id"] == F.col("resume_id")), F.lit(False)).alias("is_kept"),
    )

    def choose(table: pa.Table) -> pa.Table:
        table = table.sort_by([("similarity_score", "descending"), ("resume_id", "ascending"), ("id", "ascending")])
        of_resume: dict[int, int] = {}
        of_posting: dict[str, int] = {}
        chosen = []
        columns = (table.column(c).to_pylist() for c in ("resume_id", "id", "has", "before"))
        for at, (resume, posting, has, before) in enumerate(zip(*columns)):
            mine, theirs = of_resume.get(resume, has), of_posting.get(posting, 0)
            if mine < per_resume and before + theirs < per_posting:
                of_resume[resume], of_posting[posting] = mine + 1, theirs + 1
                chosen.append(at)
        return table.select(["resume_id", "id", "similarity_score"]).take(pa.array(chosen, pa.int64()))

    return known.where(~F.col("is_kept")).drop("is_kept").groupBy("searchTitle", "part").applyInArrow(choose, PAIRS)


def spread_matches(
    pairs: DataFrame | Offers, per_resume: int = 3, per_posting: int = 2, first_depth: int = FIRST_DEPTH
) -> DataFrame:
    """``resume_id, rank, id, similarity_score`` of the chosen pairs, ranked per resume.

    ``pairs`` are all pairs, or a function that finds the best ones left (see :data:`Offers`).

    A posting only ever exchanges pairs for better ones, so one that would not take a
    resume now never will, and the result is final when no resume with room finds a posting.
    """
    spark = SparkSession.active()
    ensure_checkpoint_dir(spark)
    offers = pairs if callable(pairs) else offers_of_pairs(pairs)
    held = spark.createDataFrame([], f"{PAIRS}, rank int")
    depth = first_depth
    while True:
        full = held.groupBy("resume_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= per_resume).select("resume_id")
        last = held.where(F.col("rank") == per_posting)
        taken = last.select("id", F.col("similarity_score").alias("bar"), F.col("resume_id").alias("bar_resume"))
        # A resume may find the pairs it already has, fewer than per_resume, among its best.
        found = _numbered(offers(full, taken, depth + per_resume).select("searchTitle", *FIELDS), "resume_id", depth + per_resume)
        found = found.drop("rank").checkpoint()
        applied = _apply(found, held, per_resume, per_posting).checkpoint()
        if applied.isEmpty():
            return _numbered(held.select(*FIELDS), "resume_id", per_resume).select("resume_id", "rank", "id", "similarity_score")
        held = _numbered(held.select(*FIELDS).unionByName(applied), "id", per_posting).checkpoint()
        depth = max(depth, min(depth * GROWTH, MAX_DEPTH))
