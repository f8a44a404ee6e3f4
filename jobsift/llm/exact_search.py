"""Exact top-k by inner product with a pivot-distance index.

Vectors are keyed by their nearest pivot and their distance to it, sorted by
that key, and cut into blocks: thin shells around a pivot.  A query first
searches the block it lies in; its k-th best score then bounds the distance of
any better vector.  By the triangle inequality such a vector's distance to a
pivot differs from the query's by no more than that bound, so a query visits
only the shells within it, nearest first, and stops when none is left.

Distances turn inner products into nearness: with one more coordinate that
brings every vector to the same length, and is zero for queries, a nearer
vector is one with a larger product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsift.llm.frames import map_values, read, stored

PIVOTS = 12
#: Pivots are chosen among this many vectors, those with the smallest hashes of their ids.
SAMPLE = 1024
#: Vectors, or queries, of one block.
BLOCK = 8192
#: A block's shells are searched this many vectors at a time.
SHELL = 1024

_PACKED = "pivot int, low double, high double, ids binary, distances binary, vectors binary, queries binary, bounds binary"


def _matrix(rows: list[list[int]], size: int) -> np.ndarray:
    """Vectors as rows of equal length; missing last components are zero."""
    matrix = np.zeros((len(rows), size), np.int64)
    for row, values in zip(matrix, rows):
        row[: len(values)] = values
    return matrix


def _distances(vectors: np.ndarray, pivots: np.ndarray, longest: float, as_queries: bool) -> np.ndarray:
    """From each vector, lifted to length ``longest`` or as a query, to each pivot (lifted)."""
    v, p = vectors.astype(float), pivots.astype(float)
    v_lift = np.zeros(len(v)) if as_queries else np.sqrt(np.maximum(longest**2 - (v**2).sum(axis=1), 0))
    p_lift = np.sqrt(np.maximum(longest**2 - (p**2).sum(axis=1), 0))
    lengths = (v**2).sum(axis=1) + v_lift**2
    products = v @ p.T + v_lift[:, None] * p_lift
    return np.sqrt(np.maximum(lengths[:, None] + longest**2 - 2 * products, 0))


def choose_pivots(vectors: np.ndarray, count: int) -> np.ndarray:
    """Vectors far from each other: each is the farthest from those before it."""
    chosen = [0]
    nearest = np.full(len(vectors), np.inf)
    while len(chosen) < min(count, len(vectors)):
        nearest = np.minimum(nearest, ((vectors - vectors[chosen[-1]]).astype(float) ** 2).sum(axis=1))
        chosen.append(int(nearest.argmax()))
    return vectors[chosen]


def best_of(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k best rows of each query, ties to the smaller id."""
    order = np.lexsort((ids, -scores, query))
    query, ids, scores = query[order], ids[order], scores[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return query[rank < k], ids[rank < k], scores[rank < k]


class Shells:
    """Vectors of one block, sorted by distance to its pivot."""

    def __init__(self, ids: np.ndarray, distances: np.ndarray, vectors: np.ndarray, longest: float):
        self.ids, self.distances, self.longest = ids, distances, longest
        # Products are below the square of the greatest length; floating point is exact up to 2 ** 53.
        self.kind = np.float64 if longest**2 < 2**53 else np.int64
        self.vectors = vectors.astype(self.kind)

    def search(self, ids: np.ndarray, queries: np.ndarray, to_pivot: np.ndarray, bounds: np.ndarray, k: int):
        """Best k for each query whose shells can hold a score of at least its bound: query number, id, score."""
        lengths = (queries.astype(float) ** 2).sum(axis=1) + self.longest**2
        queries, bounds = queries.astype(self.kind), bounds.copy()
        best = np.zeros(0, int), np.zeros(0, np.int64), np.zeros(0, self.kind)
        if not len(queries):
            return best
        starts = np.arange(0, len(self.ids), SHELL)
        shells = [(self.distances[a], self.distances[min(a + SHELL, len(self.ids)) - 1], a) for a in starts]
        middle = np.median(to_pivot)
        for low, high, a in sorted(shells, key=lambda s: max(s[0] - middle, middle - s[1])):
            gap = np.maximum(np.maximum(low - to_pivot, to_pivot - high), 0)
            # A little slack for rounding in distances; scores themselves are exact.
            active = np.flatnonzero(gap**2 <= (lengths - 2 * bounds) * (1 + 1e-9) + 1e-3)
            if not len(active):
                continue
            shell_ids = self.ids[a : a + SHELL]
            scores = queries[active] @ self.vectors[a : a + SHELL].T
            # One more than k: the query itself may be among them.
            last = np.partition(scores, -min(k + 1, scores.shape[1]), axis=1)[:, -min(k + 1, scores.shape[1])]
            row, column = np.nonzero(scores >= np.maximum(last, bounds[active])[:, None])
            other = shell_ids[column] != ids[active[row]]
            row, column = row[other], column[other]
            found = active[row], shell_ids[column], scores[row, column]
            best = best_of(*(np.concatenate(both) for both in zip(best, found)), k)
            full = np.flatnonzero(np.bincount(best[0], minlength=len(queries)) == k)
            kth = best[2][np.searchsorted(best[0], full, side="right") - 1]
            bounds[full] = np.maximum(bounds[full], kth)
        return best


def _pack(rows: DataFrame, size: int) -> DataFrame:
    """Rows ``pivot, distance, id, vector, is_query, bound``, sorted by these keys, as blocks of one pivot each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if held and (row[0] != held[0][0] or len(held) == BLOCK):
                    yield block(held)
                    held = []
                held.append(row)
        if held:
            yield block(held)

    def block(rows: list[tuple]) -> pa.RecordBatch:
        pivot, distances, ids, vectors, queries, bounds = zip(*rows)
        data = [np.array(ids, np.int64), np.array(distances), _matrix(vectors, size), np.array(queries), np.array(bounds)]
        values = [pivot[0], distances[0], distances[-1], *(part.tobytes() for part in data)]
        kinds = [pa.int32(), pa.float64(), pa.float64()] + [pa.binary()] * 5
        names = ["pivot", "low", "high", "ids", "distances", "vectors", "queries", "bounds"]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, kinds)], names)

    keys = ["pivot", "distance", "id"]
    ordered = rows.select(*keys, "vector", "is_query", "bound").repartitionByRange(*keys).sortWithinPartitions(*keys)
    blocks = ordered.mapInArrow(run, _PACKED)
    return stored(blocks.select(F.monotonically_increasing_id().alias("block"), "*"))


def exact_top_k(vectors: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, id, score``: for each query the ``k`` other vectors with the largest inner products.

    ``vectors`` has ``id`` (long), ``vector`` (array of long) and ``is_query``.  Ties
    go to the smaller id; with fewer than k other vectors all are returned.
    Rows with a null id or vector, or a null component, take no part; shorter
    vectors end in zeros; of rows with equal ids the smallest vector counts.
    """
    spark = vectors.sparkSession
    whole = vectors.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", F.isnull))
    whole = whole.groupBy("id").agg(F.min("vector").alias("vector"), F.max("is_query").alias("is_query"))
    whole = stored(whole)
    squares = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    size, square = whole.agg(F.max(F.size("vector")), F.max(squares)).first()
    if size is None:
        return spark.createDataFrame([], "query_id long, rank int, id long, score long")
    longest = float(np.sqrt(square)) * (1 + 1e-12)
    sample = whole.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").collect()
    pivots = choose_pivots(_matrix([row[0] for row in sample], size), PIVOTS)

    def place():
        def compute(values):
            distances = _distances(_matrix(values, size), pivots, longest, as_queries=False)
            nearest = distances.argmin(axis=1)
            return zip(nearest.tolist(), distances[np.arange(len(values)), nearest].tolist())

        return compute

    placed = map_values(whole.withColumn("values", F.col("vector")), "values", place, "pivot int, distance double", ["id", "vector", "is_query"])
    index = _pack(placed.withColumn("bound", F.lit(0.0)), size)

    def unpack(batch: pa.RecordBatch, row: int, prefix: str = "") -> tuple[np.ndarray, ...]:
        names = ("ids", "distances", "vectors", "queries", "bounds")
        kinds = (np.int64, float, np.int64, bool, float)
        parts = [np.frombuffer(batch.column(prefix + n)[row].as_py(), t) for n, t in zip(names, kinds)]
        parts[2] = parts[2].reshape(len(parts[0]), size)
        return tuple(parts)

    def at_home(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query with the k-th best score of its own block, or no bound if that has too few vectors."""
        for batch in batches:
            for row in range(batch.num_rows):
                ids, distances, block, asked, _ = unpack(batch, row)
                queries = block[asked]
                pivot = batch.column("pivot")[row].as_py()
                to_pivot = _distances(queries, pivots[pivot : pivot + 1], longest, as_queries=True)[:, 0]
                free = np.full(len(queries), -(longest**2))
                number, _, scores = Shells(ids, distances, block, longest).search(ids[asked], queries, to_pivot, free, k)
                full = np.flatnonzero(np.bincount(number, minlength=len(queries)) == k)
                free[full] = scores[np.searchsorted(number, full, side="right") - 1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(queries), pivot, np.int32)), pa.array(to_pivot), pa.array(ids[asked])]
                    + [pa.array(queries.tolist(), pa.list_(pa.int64())), pa.array(free)],
                    ["pivot", "distance", "id", "vector", "bound"],
                )

    queries = index.mapInArrow(at_home, "pivot int, distance double, id long, vector array<long>, bound double")
    packs = _pack(queries.withColumn("is_query", F.lit(True)), size)

    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each pivot, the range of distances that a pack's queries need to see."""
        for batch in batches:
            for row in range(batch.num_rows):
                _, _, asked, _, bounds = unpack(batch, row)
                to_pivots = _distances(asked, pivots, longest, as_queries=True)
                radius = np.sqrt(np.maximum((asked.astype(float) ** 2).sum(axis=1) + longest**2 - 2 * bounds, 0)) + 1
                low, high = (to_pivots - radius[:, None]).min(axis=0), (to_pivots + radius[:, None]).max(axis=0)
                pack = np.full(len(pivots), batch.column("block")[row].as_py())
                columns = pack, np.arange(len(pivots), dtype=np.int32), low, high
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["pack", "pivot", "from", "to"])

    visits = (
        packs.mapInArrow(reach, "pack long, pivot int, from double, to double")
        .join(index.select("block", "pivot", "low", "high"), "pivot")
        .where("high >= from and low <= to")
        .select("pack", "block")
    )
    asked = packs.select(F.col("block").alias("pack"), *[F.col(c).alias(f"q_{c}") for c in packs.columns[4:]])

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, distances, block, _, _ = unpack(batch, row)
                query_ids, _, queries, _, bounds = unpack(batch, row, "q_")
                pivot = batch.column("pivot")[row].as_py()
                to_pivot = _distances(queries, pivots[pivot : pivot + 1], longest, as_queries=True)[:, 0]
                shells = Shells(ids, distances, block, longest)
                number, found, scores = shells.search(query_ids, queries, to_pivot, bounds, k)
                columns = query_ids[number], found, scores.astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "id", "score"])

    met = visits.join(asked, "pack").join(index.drop("low", "high", "queries", "bounds"), "block")
    hits = met.select("*", F.lit(b"").alias("queries"), F.lit(b"").alias("bounds")).mapInArrow(visit, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = hits.select("query_id", F.row_number().over(order).alias("rank"), "id", "score")
    return ranked.where(F.col("rank") <= k)


def search_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest ``embeddings`` of every fiftieth, by inner product of components in steps of 1/256.

    Vectors with a null or non-finite component take no part.
    """
    rows = read(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("x"))
    finite = F.forall("x", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    steps = F.transform("x", lambda c: F.floor(c * 256))
    vectors = rows.where(finite).select(
        F.col("vec_id").alias("id"), steps.alias("vector"), (F.col("vec_id") % 50 == 0).alias("is_query")
    )
    return exact_top_k(vectors, 5).select("query_id", "rank", F.col("id").alias("vec_id"), "score")
