"""Comparing many query vectors with many posting vectors, block by block.

Spark deals both sides into blocks of rows that share their keys and brings every
two blocks that have to meet together.  A task compares two blocks by one matrix
product in single precision, which only decides what is worth scoring: a pair is
left out if it stays out of reach by more than that product can be wrong.  The
rest is scored in double precision, as :func:`jobsift.functions.vectors.similarity`
does it.  Memory is bounded by the block sizes, and no pair is ever shuffled or
sorted unless it can be part of the result.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobsift.session import ship_package_code

# Rows of a block when only the best pairs are kept, and when any number of them may be.
BEST_BLOCK = 16_384
ANY_BLOCK = 4_096
# Queries compared at a time with a whole block of postings.
STEP = 256

COUNTS = T.StructType([T.StructField("compared", T.LongType()), T.StructField("scored", T.LongType())])


def six_places(x: np.ndarray) -> np.ndarray:
    """``round(x, 6)`` as Spark rounds doubles: halves up, by their shortest decimal form."""
    scaled = x * 1e6
    whole = np.floor(scaled + 0.5)
    halves = np.flatnonzero(np.abs(scaled - np.floor(scaled) - 0.5) < 1e-6)
    values, places = np.unique(x[halves], return_inverse=True)
    exact = [int(Decimal(repr(float(v))).scaleb(6).quantize(Decimal(1), ROUND_HALF_UP)) for v in values]
    whole[halves] = np.array(exact, dtype=np.float64)[places]
    return whole / 1e6


def _least_of_best(likeness: np.ndarray, k: int) -> np.ndarray:
    """Per row a value that at least ``k`` elements reach, close to the k-th highest."""
    columns = likeness.shape[1]
    if columns <= k:
        return np.full(len(likeness), -np.inf, dtype=np.float32)
    width = min(64, max(1, columns // (4 * k)))
    groups = columns // width
    highest = likeness[:, : width * groups].reshape(len(likeness), width, groups).max(axis=1)
    return np.partition(highest, groups - k, axis=1)[:, groups - k]


def _vectors(rows: pa.Table, prefix: str) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per vector length: the positions of its rows, their vectors and norms."""
    vectors = rows.column(f"{prefix}vec").combine_chunks()
    norms = rows.column(f"{prefix}norm").to_numpy()
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    found = {}
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        values = vectors.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False)
        found[int(length)] = at, values.reshape(len(at), length), norms[at]
    return found


def _in_range(queries: pa.Table, i: np.ndarray, postings: pa.Table, j: np.ndarray, within: tuple[str, str, str]) -> np.ndarray:
    """Per query and posting, whether the posting's value lies within the query's limits; null limits do not bind."""
    value, low, high = (
        np.asarray(table.column(name).cast(pa.float64()).to_numpy(), dtype=np.float64)[at]
        for table, name, at in zip((postings, queries, queries), within, (j, i, i))
    )
    above = (value >= low[:, None]) | np.isnan(low)[:, None]
    return above & ((value <= high[:, None]) | np.isnan(high)[:, None])


def _codes(vectors: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """Each element's sign, times 3 where it is over the root mean square."""
    usual = (norms / np.sqrt(vectors.shape[1]))[:, None]
    return np.where(vectors > 0, 1, -1).astype(np.float32) * np.where(np.abs(vectors) > usual, 3, 1).astype(np.float32)


def _comparison(
    query_fields: list[str],
    posting_fields: list[str],
    k: int | None,
    at_least: float | None,
    within: tuple[str, str, str] | None,
    close: str | None,
    bar: tuple[str, str] | None,
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def compare(queries: pa.Table, postings: pa.Table) -> pa.Table:
        order = postings.select(posting_fields).flatten()
        order = pc.sort_indices(order, [(name, "ascending") for name in order.column_names], null_placement="at_start")
        postings = postings.take(order)
        found, scored = [], 0
        of_postings = _vectors(postings, "__p")
        for length, (query_at, q, q_norm) in _vectors(queries, "__q").items():
            if length not in of_postings:
                continue
            posting_at, p, p_norm = of_postings[length]
            # What rounding can do to a product of unit vectors, and to two scores that are equal at six places.
            doubt = np.float32(3e-6 + (length + 4) * 2.0**-23)
            q_unit, p_unit = ((v / n[:, None]).astype(np.float32) for v, n in ((q, q_norm), (p, p_norm)))
            if close is not None:
                q_code, p_code = _codes(q, q_norm), _codes(p, p_norm)
                bound = queries.column(close).to_numpy()[query_at]
            if bar is not None:
                least_score, least_query = (pc.fill_null(postings.column(c), x).to_numpy()[posting_at] for c, x in zip(bar, (-np.inf, 0)))
                asking = queries.column(query_fields[0]).to_numpy()[query_at]
            for start in range(0, len(q), STEP):
                likeness = q_unit[start : start + STEP] @ p_unit.T
                if within is not None:
                    likeness[~_in_range(queries, query_at[start : start + STEP], postings, posting_at, within)] = -np.inf
                if close is not None:
                    likeness[q_code[start : start + STEP] @ p_code.T < bound[start : start + STEP, None]] = -np.inf
                    scored += np.count_nonzero(likeness > -np.inf)
                least = np.full(len(likeness), -np.inf if at_least is None else 2 * at_least - 1, dtype=np.float32)
                surely = likeness
                if bar is not None:
                    edge = (2 * least_score - 1).astype(np.float32)
                    surely = np.where(likeness > edge + doubt, likeness, -np.inf)
                    likeness[likeness < edge - doubt] = -np.inf
                if k is not None:
                    least = np.maximum(least, _least_of_best(surely, k))
                i, j = np.nonzero(likeness >= np.maximum(least - doubt, np.finfo(np.float32).min)[:, None])
                if close is None:
                    scored += len(i)
                i += start
                dot = np.zeros(len(i))
                for d in range(length):  # in the order in which Spark adds them up
                    dot += q[i, d] * p[j, d]
                score = six_places((1.0 + dot / (q_norm[i] * p_norm[j])) / 2)
                if at_least is not None:
                    reached = score >= at_least
                    i, j, score = i[reached], j[reached], score[reached]
                if bar is not None:
                    over = (score > least_score[j]) | ((score == least_score[j]) & (asking[i] < least_query[j]))
                    i, j, score = i[over], j[over], score[over]
                if k is not None:
                    ranked = np.lexsort((j, -score, i))
                    i, j, score = i[ranked], j[ranked], score[ranked]
                    kept = np.arange(len(i)) - np.searchsorted(i, i) < k
                    i, j, score = i[kept], j[kept], score[kept]
                found.append((query_at[i], posting_at[j], score))
        i, j, score = (np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, int), np.empty(0, int), np.empty(0))
        # One row without a pair carries the counts.
        i, j, score = (pa.array(np.append(x, 0), mask=np.arange(len(x) + 1) == len(x)) for x in (i, j, score))
        counts = [pa.array([None] * (len(i) - 1) + [n], pa.int64()) for n in (len(queries) * len(postings), scored)]
        columns = [queries.column(c).take(i) for c in query_fields] + [postings.column(c).take(j) for c in posting_fields]
        return pa.table([*columns, score, *counts], names=[*query_fields, *posting_fields, "similarity_score", *COUNTS.names])

    return compare


def compare_in_blocks(
    queries: DataFrame,
    postings: DataFrame,
    keys: list[str],
    query_fields: list[str],
    posting_fields: list[str],
    k: int | None = None,
    at_least: float | None = None,
    within: tuple[str, str, str] | None = None,
    close: str | None = None,
    bar: tuple[str, str] | None = None,
) -> DataFrame:
    """The pairs with equal ``keys`` worth keeping, with their fields and ``similarity_score``.

    ``queries`` hold ``__qvec, __qnorm``, ``postings`` ``__pvec, __pnorm``.  Pairs score
    ``at_least`` that much, if given.  With ``k``, each two blocks give a query's ``k``
    best pairs, by score and then by ``posting_fields``; all blocks together give some
    more, for the caller to rank.  ``within`` names a posting field and the query fields
    that limit it; a posting without a value is in no range.  ``close`` names the query field
    that holds the least likeness of codes a pair needs (see :func:`count_likeness`); all
    pairs that have it count as scored.  ``bar`` names the posting fields with a score that
    pairs have to exceed, null for none, and a value of the first query field: a lower one
    will do with an equal score.  A row with null fields per two blocks tells
    how many pairs were ``compared`` and ``scored``.
    """
    schema = T.StructType(
        [T.StructField(c, queries.schema[c].dataType) for c in query_fields]
        + [T.StructField(c, postings.schema[c].dataType) for c in posting_fields]
        + [T.StructField("similarity_score", T.DoubleType()), *COUNTS.fields]
    )
    compare = _comparison(query_fields, posting_fields, k, at_least, within, close, bar)
    asked = query_fields if close is None else [*query_fields, close]
    return _meet(queries, postings, keys, asked, [*posting_fields, *(bar or ())], ANY_BLOCK if k is None else BEST_BLOCK, compare, schema)


def count_likeness(queries: DataFrame, postings: DataFrame, keys: list[str], query: str, posting: str) -> DataFrame:
    """How many postings with equal ``keys`` have each likeness of codes to a query: ``<query>, likeness, n``.

    A code keeps of each element its sign and whether it is large; the likeness of two
    codes is their product, large elements counting as 3 and others as 1.  Each two blocks
    give rows of their own, for the caller to add up.
    """

    def count(asked: pa.Table, offered: pa.Table) -> pa.Table:
        found = []
        of_postings = _vectors(offered, "__p")
        for length, (query_at, q, q_norm) in _vectors(asked, "__q").items():
            if length not in of_postings:
                continue
            _, p, p_norm = of_postings[length]
            q_code, p_code = _codes(q, q_norm), _codes(p, p_norm)
            width = 18 * length + 1  # from -9 to 9 for each element
            for start in range(0, len(q), STEP):
                likeness = (q_code[start : start + STEP] @ p_code.T).astype(np.int64) + 9 * length
                rows = len(likeness)
                likeness += width * np.arange(rows)[:, None]
                n = np.bincount(likeness.ravel(), minlength=width * rows).reshape(rows, width)
                i, value = np.nonzero(n)
                found.append((query_at[i + start], value - 9 * length, n[i, value]))
        i, value, n = (np.concatenate(x) for x in zip(*found)) if found else [np.empty(0, int)] * 3
        return pa.table([asked.column(query).take(pa.array(i)), pa.array(value, pa.int32()), pa.array(n, pa.int64())], names=[query, "likeness", "n"])

    schema = T.StructType(
        [T.StructField(query, queries.schema[query].dataType), T.StructField("likeness", T.IntegerType()), T.StructField("n", T.LongType())]
    )
    return _meet(queries, postings, keys, [query], [posting], BEST_BLOCK, count, schema)


def _meet(
    queries: DataFrame,
    postings: DataFrame,
    keys: list[str],
    query_fields: list[str],
    posting_fields: list[str],
    rows: int,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: T.StructType,
) -> DataFrame:
    """``compare`` of every two blocks, of about ``rows`` rows each, with equal ``keys``."""
    ship_package_code()
    queries = queries.where(F.col("__qnorm") < float("inf")).select(*keys, *_others(query_fields, keys), "__qvec", "__qnorm")
    postings = postings.where(F.col("__pnorm") < float("inf")).select(*keys, *_others(posting_fields, keys), "__pvec", "__pnorm")

    def blocks(side: DataFrame, name: str) -> DataFrame:
        return side.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / rows).alias(name))

    sizes = F.broadcast(blocks(queries, "__qblocks").join(blocks(postings, "__pblocks"), keys))

    def dealt(side: DataFrame, fields: list[str], own: str, other: str) -> DataFrame:
        """Each row in a block of its own side, once for every block of the other."""
        placed = side.join(sizes, keys).withColumn(own, F.pmod(F.xxhash64(*fields), F.col(f"{own}s")))
        placed = placed.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}s") - 1)))
        return placed.drop("__qblocks", "__pblocks")

    left, right = dealt(queries, query_fields, "__qblock", "__pblock"), dealt(postings, posting_fields, "__pblock", "__qblock")
    meet = [*keys, "__qblock", "__pblock"]
    return left.groupBy(*meet).cogroup(right.groupBy(*meet)).applyInArrow(compare, schema)


def _others(fields: list[str], keys: list[str]) -> list[str]:
    return [c for c in fields if c not in keys]
