"""Exact similarity search between resumes and postings.

A resume is matched only with postings of its wanted search title (and, when
it names a city, postings whose location starts with that city).  Scores are
``round((1 + cosine) / 2, 6)``.

Plan shape (see :func:`top_k_per_resume`):

1. Score at the grain of distinct (title, posting id[, city]) keys, the
   vectors carried with their norms computed once.  Both sides meet in blocks
   (:mod:`jobsift.operators.blocks`), so a search title holding a third of all
   postings is still spread over many tasks, and only each block's k best
   pairs leave it.
2. Keep each resume's k best ids.  ``row_number() <= k`` lets Spark insert a
   partial ``WindowGroupLimit`` before the shuffle, so only k rows per resume
   and task are shuffled.
3. Join the few hits back to the full posting rows for the final order
   (score, id, then the fields of ``TIES``) and the display fields.  Descriptions are
   never carried through the pair explosion.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from jobsift.functions import postings as pf
from jobsift.functions import vectors as vf
from jobsift.operators.blocks import compare_in_blocks
from jobsift.operators.cleaning import is_complete
from jobsift.session import ensure_checkpoint_dir

# Query rows (resumes with vectors) up to which the query side is broadcast:
# about 0.6 KB per 64-dimension row, so at most ~60 MB.
BROADCAST_QUERY_ROWS = 100_000
# Salt buckets per key when the query side is too large to broadcast.
SEARCH_SALT = 64

POSTING_FIELDS = [
    "id",
    "companyName",
    "title",
    "salary",
    "jobUrl",
    "location",
    "postedTime",
    "description",
    "searchTitle",
    "run_date",
]
# Order of a resume's matches that are equal in score and id.
TIES = ("description", "companyName", "title", "location", "salary", "jobUrl")


def first_location_part(location: Column) -> Column:
    return pf.part(location, 0)


def candidate_postings(raw_of_date: DataFrame, *more: Column | str) -> DataFrame:
    """Clean posting rows of one date, identical rows once, without the text cleaning.

    Columns of the raw rows in ``more`` are added and tell rows apart too.
    """
    kept = raw_of_date.where(is_complete())
    return kept.select(
        F.col("job_id").alias("id"),
        F.col("employer_name").alias("companyName"),
        F.col("job_title").alias("title"),
        pf.compose_salary(F.col("job_min_salary"), F.col("job_max_salary")).alias("salary"),
        F.col("job_apply_link").alias("jobUrl"),
        pf.compose_location(F.col("job_city"), F.col("job_state"), F.col("job_country")).alias("location"),
        F.col("job_posted_at_datetime_utc").alias("postedTime"),
        F.col("job_description").alias("description"),
        F.col("search_title").alias("searchTitle"),
        F.col("run_date"),
        *more,
    ).distinct()


def usable_vectors(vectors: DataFrame, key: str, model: str, dims: int | None = None, prefix: str = "__p") -> DataFrame:
    """Vectors of ``model`` that can be scored: ``(key, <prefix>vec, <prefix>norm)``.

    Elements are widened to double once here, and the norm computed once.
    """
    v = F.col("embedding")
    return (
        vectors.where((F.col("model") == model) & vf.usable(v, dims))
        .select(key, vf.as_doubles(v).alias(f"{prefix}vec"))
        .withColumn(f"{prefix}norm", vf.norm(F.col(f"{prefix}vec")))
    )


def search_queries(resumes: DataFrame, resume_vectors: DataFrame) -> DataFrame:
    """Resumes with a wanted title and a usable vector: ``(resume_id, searchTitle, city, __qvec, __qnorm)``."""
    return (
        resumes.where(F.col("search_title").isNotNull())
        .select("resume_id", F.col("search_title").alias("searchTitle"), "city")
        .join(resume_vectors, "resume_id")
    )


def query_side_is_small(queries: DataFrame, limit: int = BROADCAST_QUERY_ROWS) -> bool:
    return queries.limit(limit + 1).count() <= limit


def join_on_keys(
    queries: DataFrame, postings: DataFrame, keys: list[str], broadcast_queries: bool, salt_by: str = "id"
) -> DataFrame:
    """Equi-join queries to postings on ``keys`` without a skewed shuffle.

    Small query side: broadcast it.  Otherwise salt the posting side by
    ``salt_by`` and replicate each query once per salt bucket.
    """
    if broadcast_queries:
        return postings.join(F.broadcast(queries), keys)
    salted = postings.withColumn("__salt", F.pmod(F.xxhash64(salt_by), F.lit(SEARCH_SALT)))
    copies = queries.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(SEARCH_SALT - 1))))
    return salted.join(copies, keys + ["__salt"]).drop("__salt")


def _score() -> Column:
    return vf.similarity(F.col("__qvec"), F.col("__qnorm"), F.col("__pvec"), F.col("__pnorm"))


def vector_pairs(queries: DataFrame, candidates: DataFrame, posting_vectors: DataFrame) -> DataFrame:
    """Every (resume, posting id) pair that may match, with the columns of both sides' vectors.

    Resumes with a city join on (title, first location part); the others on
    title alone, against distinct (title, id) keys.
    """
    small = query_side_is_small(queries)
    return join_on_keys(*sides(queries, candidates, posting_vectors), MEETING, small).drop("__place")


def count_pairs(queries: DataFrame, candidates: DataFrame, posting_vectors: DataFrame) -> int:
    """How many :func:`vector_pairs` there are, without making them."""
    asked, offered = sides(queries, candidates, posting_vectors)
    asked, offered = (side.groupBy(*MEETING).agg(F.count(F.lit(1)).alias(n)) for side, n in ((asked, "asked"), (offered, "offered")))
    return asked.join(offered, MEETING).agg(F.sum(F.col("asked") * F.col("offered"))).first()[0] or 0


# Resumes and postings with equal values of these columns may match.
MEETING = ["searchTitle", "__place"]


def sides(queries: DataFrame, candidates: DataFrame, posting_vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Queries, and distinct posting ids with their vectors, each with the columns of ``MEETING``."""
    asked = queries.withColumn("__place", _place(F.col("city")))
    places = F.array(_place(F.lit(None)), _place(first_location_part(F.col("location"))))
    keyed = candidates.select("searchTitle", "id", F.explode(places).alias("__place")).distinct()
    return asked, keyed.join(posting_vectors, "id")


def best_pairs(queries: DataFrame, candidates: DataFrame, posting_vectors: DataFrame, k: int) -> DataFrame:
    """Each resume's ``k`` best posting ids, and some more: ``resume_id, searchTitle, city, id, similarity_score``."""
    pairs = compare_in_blocks(*sides(queries, candidates, posting_vectors), MEETING, ["resume_id", "searchTitle", "city"], ["id"], k)
    return pairs.where(F.col("similarity_score").isNotNull()).drop("compared", "scored")


def _place(city: Column) -> Column:
    """A key that resumes with a city share with its postings, and resumes without one with all."""
    return F.coalesce(F.concat(F.lit("in "), city), F.lit("anywhere"))


def _ranked(df: DataFrame, k: int, *order: Column | str, by: str = "resume_id") -> DataFrame:
    w = Window.partitionBy(by).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_k_per_resume(
    queries: DataFrame,
    candidates: DataFrame,
    posting_vectors: DataFrame,
    k: int = 3,
    ties: tuple[str, ...] = TIES,
) -> DataFrame:
    """Each resume's k best candidate rows: ``(resume_id, rank, similarity_score, <posting fields>)``.

    Order: score descending, then id, then ``ties`` ascending.  A posting
    id with several distinct rows can fill several ranks.
    """
    return best_rows(best_pairs(queries, candidates, posting_vectors, k), candidates, k, ties)


def best_rows(pairs: DataFrame, candidates: DataFrame, k: int, ties: tuple[str, ...] = TIES) -> DataFrame:
    """The rows of :func:`top_k_per_resume` from scored pairs."""
    best_ids = _ranked(pairs, k, F.desc("similarity_score"), F.asc("id")).drop("rank")
    rows = candidates.withColumn("__city", first_location_part(F.col("location")))
    hits = best_ids.join(rows, ["searchTitle", "id"]).where(
        F.col("city").isNull() | (F.col("city") == F.col("__city"))
    )
    ranked = _ranked(hits, k, F.desc("similarity_score"), "id", *ties)
    return ranked.select("resume_id", "rank", "similarity_score", *POSTING_FIELDS)


def top_k_by_text(
    resumes: DataFrame, postings: DataFrame, encode: Callable[[Column], Column], k: int = 3
) -> DataFrame:
    """Each resume's k best postings by the likeness of their texts, as :func:`top_k_per_resume` returns them.

    ``resumes`` has ``resume_id, searchTitle, city, clean_text``; ``postings`` the
    posting fields and ``clean_description``.  ``encode`` turns cleaned text into
    a vector on both sides; texts with an all-zero vector match nothing.
    """
    ensure_checkpoint_dir(resumes.sparkSession)  # texts are read and encoded once, though the search reads both sides repeatedly
    return top_k_embedded(
        resumes.withColumn("embedding", encode(F.col("clean_text"))).checkpoint(),
        postings.withColumn("embedding", encode(F.col("clean_description"))).checkpoint(),
        k,
    )


def top_k_embedded(resumes: DataFrame, postings: DataFrame, k: int = 3) -> DataFrame:
    """As :func:`top_k_by_text`, for resumes and postings that carry their vector as ``embedding``."""

    def vectors(rows: DataFrame, key: str, prefix: str) -> DataFrame:
        return usable_vectors(rows.select(key, "embedding", F.lit("text").alias("model")).distinct(), key, "text", prefix=prefix)

    # A posting may come with several descriptions on a date: each has a vector, and takes part, of its own.
    version = F.dense_rank().over(Window.partitionBy("id").orderBy("description"))
    versions = postings.withColumn("id", F.struct("id", version.alias("version")))
    queries = resumes.where(F.col("searchTitle").isNotNull()).select("resume_id", "searchTitle", "city")
    queries = queries.join(vectors(resumes, "resume_id", "__q"), "resume_id")
    hits = top_k_per_resume(queries, versions, vectors(versions, "id", "__p"), k, ties=("description", "jobUrl"))
    return hits.withColumn("id", F.col("id.id"))


def level_of(title: Column) -> Column:
    """``senior``, ``junior`` or ``mid``, by the words of a job title."""

    def has(*words: str) -> Column:
        return F.lower(title).rlike(f"(?<![a-z])({'|'.join(words)})(?![a-z])")

    senior = has("senior", "sr", "lead", "staff", "principal")
    return F.when(senior, "senior").when(has("junior", "jr", "associate", "intern"), "junior").otherwise("mid")


def rated_postings(raw_of_date: DataFrame) -> DataFrame:
    """Candidates with their ``level`` and the ``midpoint`` of their yearly pay, null where it is not stated."""
    pay = F.when(F.col("job_salary_period") == "YEAR", pf.salary_midpoint(F.col("job_min_salary"), F.col("job_max_salary")))
    rated = candidate_postings(raw_of_date, "job_salary_period", pay.alias("midpoint"))
    return rated.withColumn("level", level_of(F.col("title")))


def top_k_within_wishes(
    queries: DataFrame, rated: DataFrame, posting_vectors: DataFrame, wishes: DataFrame, k: int = 3
) -> DataFrame:
    """Each resume's k best postings among those that meet its wishes.

    ``rated`` is as :func:`rated_postings` gives it; ``wishes`` has ``resume_id,
    wanted_min, wanted_max, wanted_level``, where a missing row or null asks for
    nothing.  A posting without yearly pay meets no pay wish.  Wishes are
    applied to the pairs before any is scored or ranked, so a resume gets k
    rows whenever k postings qualify.
    """
    limits = ["wanted_min", "wanted_max", "wanted_level"]
    asked = queries.join(wishes.select("resume_id", *limits), "resume_id", "left")
    asked = asked.withColumn("__place", _place(F.col("city"))).withColumn("__rank", _rank_key(F.col("wanted_level")))
    rows = rated.withColumn("__city", first_location_part(F.col("location")))
    places = F.array(_place(F.lit(None)), _place(F.col("__city")))
    kinds = rows.select("searchTitle", "id", "level", "midpoint", F.explode(places).alias("__place"))
    kinds = kinds.withColumn("__rank", F.explode(F.array(_rank_key(F.lit(None)), _rank_key(F.col("level"))))).distinct()
    keys = ["searchTitle", "__place", "__rank"]
    fields = ["resume_id", "searchTitle", "city", *limits]
    pairs = compare_in_blocks(
        asked, kinds.join(posting_vectors, "id"), keys, fields, ["id", "level", "midpoint"], k,
        within=("midpoint", "wanted_min", "wanted_max"),
    )
    scored = pairs.where(F.col("similarity_score").isNotNull()).select(*fields, "id", "similarity_score")
    # All rows of the best ids are looked at: which of an id's rows come first is known only with their descriptions.
    best = _ranked(scored, k, F.desc("similarity_score"), "id").drop("rank").distinct()
    met = (
        (F.col("wanted_min").isNull() | F.coalesce(F.col("midpoint") >= F.col("wanted_min"), F.lit(False)))
        & (F.col("wanted_max").isNull() | F.coalesce(F.col("midpoint") <= F.col("wanted_max"), F.lit(False)))
        & (F.col("wanted_level").isNull() | (F.col("level") == F.col("wanted_level")))
        & (F.col("city").isNull() | (F.col("city") == F.col("__city")))
    )
    hits = best.join(rows, ["searchTitle", "id"]).where(met)
    order = [F.desc("similarity_score"), "id", "description", "level", F.asc_nulls_first("midpoint")]
    return _ranked(hits, k, *order).select("resume_id", "rank", "id", "similarity_score", "level", "midpoint")


def _rank_key(level: Column) -> Column:
    """A key that resumes wanting a level share with its postings, and other resumes with all."""
    return F.coalesce(F.concat(F.lit("as "), level), F.lit("any"))


def wanted_pay_share(hits: DataFrame, yearly: DataFrame, wishes: DataFrame) -> DataFrame:
    """Per resume with a wanted pay range, how many of its hits pay yearly within it.

    ``yearly`` holds the candidate rows that state both bounds of a yearly
    salary.  A missing limit does not bind; hits without yearly pay do not fit;
    the share is null without hits.
    """
    fields = F.struct(*POSTING_FIELDS)
    low, high = pf.parse_salary(F.col("salary"))
    paid = yearly.select(fields.alias("posting"), pf.salary_midpoint(low, high).alias("midpoint")).distinct()
    rated = hits.select("resume_id", fields.alias("posting")).join(paid, "posting", "left")
    asking = wishes.where(F.col("wanted_min").isNotNull() | F.col("wanted_max").isNotNull())
    fits = (F.col("midpoint") >= F.coalesce("wanted_min", F.lit(float("-inf")))) & (
        F.col("midpoint") <= F.coalesce("wanted_max", F.lit(float("inf")))
    )
    counted = asking.join(rated, "resume_id", "left").groupBy("resume_id")
    return counted.agg(
        F.count("posting").alias("matches"), F.count("midpoint").alias("salaried"), F.count_if(fits).alias("fitting")
    ).withColumn("share", F.try_divide("fitting", "matches"))


def top_k_for_query(
    query_vector: list[float], title: str, candidates: DataFrame, posting_vectors: DataFrame, k: int = 3
) -> DataFrame:
    """The k best candidates of ``title`` for one query vector.

    The vector (a few dozen numbers) is inlined as a literal, so scoring is a
    projection over the candidates.  The global ``orderBy().limit(k)`` plans
    as a ``TakeOrderedAndProject``: each task keeps its own k best, and only
    those reach the final merge.  A query vector with a null element matches nothing.
    """
    query_vector = [float("nan") if x is None else x for x in query_vector]
    qvec = F.array(*[F.lit(float(x)) for x in query_vector]).cast("array<double>")
    pool = candidates.where(F.col("searchTitle") == title).join(posting_vectors, "id")
    scored = pool.withColumn("__qvec", qvec).withColumn("__qnorm", vf.norm(qvec))
    scored = scored.withColumn("similarity_score", _score()).where(F.col("similarity_score").isNotNull())
    order = [F.desc("similarity_score"), F.asc("id"), F.asc("description")]
    top = scored.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order))).select(
        "rank", "similarity_score", *POSTING_FIELDS
    )


def filter_candidates(resumes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Every (resume, candidate row) pair a search may score, before vectors.

    ``(resume_id, id, searchTitle, location)``.  A null title matches nothing.
    """
    q = resumes.where(F.col("search_title").isNotNull()).select(
        "resume_id", F.col("search_title").alias("searchTitle"), "city"
    )
    small = query_side_is_small(q)
    rows = candidates.select("id", "searchTitle", "location").withColumn(
        "__city", first_location_part(F.col("location"))
    )
    with_city = join_on_keys(
        q.where(F.col("city").isNotNull()).withColumnRenamed("city", "__city"), rows, ["searchTitle", "__city"], small
    )
    without_city = join_on_keys(q.where(F.col("city").isNull()).drop("city"), rows.drop("__city"), ["searchTitle"], small)
    cols = ["resume_id", "id", "searchTitle", "location"]
    return with_city.select(*cols).unionByName(without_city.select(*cols))


def high_similarity_pairs(
    queries: DataFrame,
    title_ids: DataFrame,
    posting_vectors: DataFrame,
    threshold: float = 0.85,
    report: Observation | None = None,
) -> DataFrame:
    """All (resume, posting id) pairs of the same title scoring at least ``threshold``.

    ``title_ids`` holds distinct ``(id, searchTitle)`` keys; each pair appears once.
    ``report`` observes how many ``pairs`` were compared and ``scored``.
    """
    keyed = title_ids.select("searchTitle", "id").distinct().join(posting_vectors, "id")
    pairs = compare_in_blocks(queries, keyed, ["searchTitle"], ["resume_id"], ["id"], at_least=threshold)
    if report is not None:
        pairs = pairs.observe(report, F.sum("compared").alias("pairs"), F.sum("scored").alias("scored"))
    found = pairs.where(F.col("similarity_score").isNotNull())
    return found.select("resume_id", "id", F.col("similarity_score").alias("score")).dropDuplicates(["resume_id", "id"])


def unmatched_resumes(
    resumes: DataFrame,
    raw_of_date: DataFrame,
    candidates: DataFrame,
    posting_vectors: DataFrame,
    resume_vectors: DataFrame,
) -> DataFrame:
    """Resumes with no candidate on the date, with the first reason that applies.

    Reasons in order: ``no_title``, ``unknown_title`` (no posting of the date
    under that exact title), ``no_vector``, ``no_city_match`` (a city is given
    and no candidate of the title starts with it), ``no_candidates``.
    Candidates are clean postings that have a usable vector.
    """
    searchable = candidates.join(posting_vectors.select("id"), "id", "left_semi")
    titles_of_day = raw_of_date.select(F.col("search_title").alias("__t")).distinct()
    cand_titles = searchable.select(F.col("searchTitle").alias("__ct")).distinct()
    cand_cities = searchable.select(
        F.col("searchTitle").alias("__cct"), first_location_part(F.col("location")).alias("__cc")
    ).distinct()
    with_vec = resume_vectors.select(F.col("resume_id").alias("__rv"))
    r = (
        resumes.select("resume_id", "search_title", "city")
        .join(titles_of_day, F.col("search_title") == F.col("__t"), "left")
        .join(with_vec, F.col("resume_id") == F.col("__rv"), "left")
        .join(cand_titles, F.col("search_title") == F.col("__ct"), "left")
        .join(
            cand_cities,
            (F.col("search_title") == F.col("__cct")) & (F.col("city") == F.col("__cc")),
            "left",
        )
    )
    reason = (
        F.when(F.col("search_title").isNull(), "no_title")
        .when(F.col("__t").isNull(), "unknown_title")
        .when(F.col("__rv").isNull(), "no_vector")
        .when(F.col("city").isNotNull() & F.col("__cc").isNull(), "no_city_match")
        .when(F.col("__ct").isNull(), "no_candidates")
    )
    return r.select("resume_id", "search_title", reason.alias("reason")).where(F.col("reason").isNotNull())


def title_profiles(postings: DataFrame, posting_vectors: DataFrame, dims: int) -> DataFrame:
    """``searchTitle, __pvec, __pnorm``: the mean vector of each title's distinct postings (``id, searchTitle``)."""
    vectors = posting_vectors.groupBy("id").agg(F.min("__pvec").alias("__pvec"))
    means = F.array(*[F.avg(F.col("__pvec")[i]) for i in range(dims)])
    profiles = postings.distinct().join(vectors, "id").groupBy("searchTitle").agg(means.alias("__pvec"))
    return profiles.withColumn("__pnorm", vf.norm(F.col("__pvec")))


def suggest_titles(resumes: DataFrame, resume_vectors: DataFrame, profiles: DataFrame) -> DataFrame:
    """The title whose profile is most similar to each resume; ties to the first in code-point order.

    Profiles are one row per configured search, so scoring each resume against
    all of them is linear in the resumes.
    """
    vectors = resume_vectors.groupBy("resume_id").agg(F.min("__qvec").alias("__qvec"))
    queries = vectors.withColumn("__qnorm", vf.norm(F.col("__qvec")))
    scored = queries.crossJoin(profiles).select("resume_id", "searchTitle", _score().alias("score"))
    best = (
        scored.where(F.col("score").isNotNull())
        .groupBy("resume_id")
        .agg(F.min(F.struct((-F.col("score")).alias("away"), "searchTitle")).alias("best"))
        .select("resume_id", F.col("best.searchTitle").alias("suggested_title"), (-F.col("best.away")).alias("score"))
    )
    return resumes.select("resume_id", "search_title").distinct().join(best, "resume_id")
