"""Approximate search by cells and short codes.

Postings of each search title are clustered into cells by spherical k-means
(Lloyd iterations on unit vectors) written as DataFrame operations; each
resume then scores only the postings in the ``n_probe`` cells nearest to it
(inverted-file search, as in Jegou, Douze and Schmid 2011).  Scores of the
pairs that are scored are exact.

Within the cells, postings are first compared by short codes: of each dimension its
sign and whether it is large.  Only the share of postings with the likest codes is
scored.  Resumes and postings of a cell meet in blocks
(:mod:`jobsift.operators.blocks`), so no pair is a row unless it can be a result.  With every cell probed and a share of 1 the result equals the
exact search.

Scale: the centroid table holds ``titles x cells`` rows.  It is attached to
points by a broadcast join on title (its size is checked), each point picks
its nearest centroid with array functions, and new centroids are sums of
member vectors aggregated per (title, cell, dimension) with map-side partial
aggregation.  No step gathers a title's points in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsift.functions import vectors as vf
from jobsift.operators import search
from jobsift.operators.blocks import compare_in_blocks, count_likeness
from jobsift.session import ensure_checkpoint_dir

# Posting vectors barely cluster, so recall follows the share of cells probed:
# four of five cells find over nine tenths of the true neighbours at any size,
# while more cells lose recall as titles grow.
MAX_CELLS = 5
ITERATIONS = 6
# Share of a resume's postings, by likeness of codes, that is scored, and how many at least.
SCORED_SHARE = 0.2
MIN_SCORED = 40
# Centroid rows up to which the centroid table is broadcast.
BROADCAST_CENTROIDS = 200_000
# Titles up to which the per-title cell counts are broadcast.
BROADCAST_TITLES = 100_000


def _unit(v: Column, n: Column) -> Column:
    return F.transform(v, lambda x: F.try_divide(x, n))


def _centroid_lists(centroids: DataFrame) -> DataFrame:
    """One row per title holding all its centroids as an array of structs."""
    return centroids.groupBy("searchTitle").agg(
        F.collect_list(F.struct(F.col("cell"), F.col("centroid"))).alias("__cells")
    )


def _centroids_fit_broadcast(centroids: DataFrame) -> bool:
    return centroids.limit(BROADCAST_CENTROIDS + 1).count() <= BROADCAST_CENTROIDS


def _attach(points: DataFrame, centroids: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """Points with their title's centroid list; broadcast when the table's size allows."""
    lists = _centroid_lists(centroids)
    if broadcast if broadcast is not None else _centroids_fit_broadcast(centroids):
        lists = F.broadcast(lists)
    return points.join(lists, "searchTitle")


def _nearest(vec: Column) -> Column:
    """Cell of the centroid with the largest dot product (ties: lowest cell)."""
    best = F.array_max(
        F.transform(F.col("__cells"), lambda c: F.struct(vf.dot(c["centroid"], vec).alias("d"), (-c["cell"]).alias("neg")))
    )
    return -best["neg"]


def posting_points(candidates: DataFrame, posting_vectors: DataFrame) -> DataFrame:
    """Distinct (title, id) postings with unit vectors: ``(searchTitle, id, __u)``."""
    keys = candidates.select("searchTitle", "id").distinct()
    return keys.join(posting_vectors, "id").select(
        "searchTitle", "id", _unit(F.col("__pvec"), F.col("__pnorm")).alias("__u")
    )


def cells_per_title(points: DataFrame, max_cells: int = MAX_CELLS) -> DataFrame:
    """``(searchTitle, cells)``: round(sqrt(postings) / 2), clamped to [1, max_cells]."""
    n = F.count(F.lit(1))
    return points.groupBy("searchTitle").agg(
        F.greatest(F.lit(1), F.least(F.lit(max_cells), F.round(F.sqrt(n) / 2).cast("int"))).alias("cells")
    )


def train_centroids(points: DataFrame, cells: int | None = None, iterations: int = ITERATIONS) -> DataFrame:
    """Per-title spherical k-means centroids: ``(searchTitle, cell, centroid, members)``.

    ``cells`` fixes the number of cells per title; by default it follows
    :func:`cells_per_title`.  Seeds are the points of each title with the
    smallest id hash (a row_number limited by a constant, which Spark cuts
    per task before the shuffle).  Each iteration is checkpointed to the
    shared folder, which keeps the plan short and lets a lost executor
    recompute only the last step.
    """
    ensure_checkpoint_dir(points.sparkSession)
    points = points.checkpoint()  # every iteration reads them
    limit = cells or MAX_CELLS
    counts = cells_per_title(points, limit)
    if cells:
        counts = counts.withColumn("cells", F.lit(cells))
    if counts.limit(BROADCAST_TITLES + 1).count() <= BROADCAST_TITLES:
        counts = F.broadcast(counts)
    w = Window.partitionBy("searchTitle").orderBy(F.xxhash64("id"), F.col("id"))
    centroids = (
        points.withColumn("__r", F.row_number().over(w))
        .where(F.col("__r") <= limit)
        .join(counts, "searchTitle")
        .where(F.col("__r") <= F.col("cells"))
        .select(
            "searchTitle",
            (F.col("__r") - 1).alias("cell"),
            F.col("__u").alias("centroid"),
            F.lit(None).cast("long").alias("members"),
        )
        .checkpoint()
    )
    # The number of cells never changes between iterations: check its size once.
    broadcast = _centroids_fit_broadcast(centroids)
    for _ in range(iterations):
        assigned = _attach(points, centroids, broadcast).select(
            "searchTitle", "__u", _nearest(F.col("__u")).alias("cell")
        )
        sums = (
            assigned.select("searchTitle", "cell", F.posexplode("__u").alias("__d", "__x"))
            .groupBy("searchTitle", "cell", "__d")
            .agg(F.sum("__x").alias("__s"), F.count(F.lit(1)).alias("__n"))
        )
        updated = sums.groupBy("searchTitle", "cell").agg(
            F.transform(F.array_sort(F.collect_list(F.struct("__d", "__s"))), lambda e: e["__s"]).alias("__sum"),
            F.max("__n").alias("members"),
        )
        length = vf.norm(F.col("__sum"))
        updated = updated.select(
            "searchTitle", "cell", F.when(length > 0, _unit(F.col("__sum"), length)).alias("__new"), "members"
        )
        # A cell that lost all its members keeps its previous centroid.
        centroids_next = centroids.drop("members").join(updated, ["searchTitle", "cell"], "left").select(
            "searchTitle",
            "cell",
            F.coalesce(F.col("__new"), F.col("centroid")).alias("centroid"),
            F.coalesce(F.col("members"), F.lit(0)).alias("members"),
        )
        centroids = centroids_next.checkpoint()
    return centroids


def assign_cells(points: DataFrame, centroids: DataFrame) -> DataFrame:
    """Nearest cell of each posting: ``(searchTitle, id, cell)``."""
    return _attach(points, centroids).select("searchTitle", "id", _nearest(F.col("__u")).alias("cell"))


def probe_cells(queries: DataFrame, centroids: DataFrame, n_probe: int) -> DataFrame:
    """Each query repeated once for each of its ``n_probe`` nearest cells (column ``cell``)."""
    unit = _unit(F.col("__qvec"), F.col("__qnorm"))
    ranked = F.array_sort(
        F.transform(
            F.col("__cells"),
            lambda c: F.struct((-vf.dot(c["centroid"], unit)).alias("neg"), c["cell"].alias("cell")),
        )
    )
    probes = F.transform(F.slice(ranked, 1, n_probe), lambda e: e["cell"])
    return _attach(queries, centroids).select(*queries.columns, F.explode(probes).alias("cell"))


def search_cells(
    queries: DataFrame,
    candidates: DataFrame,
    posting_vectors: DataFrame,
    centroids: DataFrame,
    n_probe: int = 4,
    k: int | None = None,
    share: float = SCORED_SHARE,
) -> DataFrame:
    """Scores of the postings in each resume's probed cells whose codes are likest to its own.

    The least likeness that a resume accepts follows from how many of its postings
    have each value, so no list of postings is ever sorted.  Columns are those of
    :func:`jobsift.operators.blocks.compare_in_blocks`; with ``k``, each two blocks
    give a resume's ``k`` best pairs only.
    """
    cells = assign_cells(posting_points(candidates, posting_vectors), centroids)
    asked, offered = search.sides(probe_cells(queries, centroids, n_probe), candidates, posting_vectors)
    offered = offered.join(cells, ["searchTitle", "id"])
    keys = [*search.MEETING, "cell"]
    counts = count_likeness(asked, offered, keys, "resume_id", "id").groupBy("resume_id", "likeness").agg(F.sum("n").alias("n"))
    of_resume = Window.partitionBy("resume_id")
    enough = F.greatest(F.lit(MIN_SCORED), F.ceil(share * F.sum("n").over(of_resume)))
    reached = F.sum("n").over(of_resume.orderBy(F.desc("likeness"))) >= enough
    least = counts.select("resume_id", "likeness", reached.alias("reached")).groupBy("resume_id").agg(
        F.coalesce(F.max(F.when(F.col("reached"), F.col("likeness"))), F.min("likeness")).alias("__least")
    )
    fields = ["resume_id", "searchTitle", "city"]
    return compare_in_blocks(asked.join(least, "resume_id"), offered, keys, fields, ["id"], k, close="__least")


def close_pairs(
    queries: DataFrame,
    candidates: DataFrame,
    posting_vectors: DataFrame,
    centroids: DataFrame,
    n_probe: int = 4,
    share: float = SCORED_SHARE,
) -> DataFrame:
    """All pairs that :func:`search_cells` scores: ``resume_id, searchTitle, city, id, similarity_score``."""
    return scored_pairs(search_cells(queries, candidates, posting_vectors, centroids, n_probe, share=share))


def indexed_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    posting_vectors: DataFrame,
    centroids: DataFrame,
    n_probe: int = 4,
    k: int = 3,
    share: float = SCORED_SHARE,
) -> DataFrame:
    """Approximate top-k: exact scores, but only of :func:`close_pairs`."""
    pairs = search_cells(queries, candidates, posting_vectors, centroids, n_probe, k, share)
    return search.best_rows(scored_pairs(pairs), candidates, k)


def scored_pairs(pairs: DataFrame) -> DataFrame:
    """The pairs of :func:`search_cells` without its rows of counts."""
    return pairs.where(F.col("similarity_score").isNotNull()).drop("compared", "scored")


def recall_at(approx: DataFrame, exact: DataFrame) -> DataFrame:
    """Per resume: |approx ids in exact ids| / |exact ids| for resumes with exact hits."""
    e = exact.groupBy("resume_id").agg(F.collect_set("id").alias("__exact"))
    a = approx.groupBy("resume_id").agg(F.collect_set("id").alias("__approx"))
    joined = e.join(a, "resume_id", "left")
    found = F.size(F.array_intersect(F.col("__exact"), F.coalesce(F.col("__approx"), F.array().cast("array<string>"))))
    return joined.select("resume_id", (found / F.size("__exact")).alias("recall"))
