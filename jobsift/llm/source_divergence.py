"""How far the sources of each language differ in their words, by a quadtree over their counts.

Per language, sources are the rows and terms the columns of a sparse matrix of
counts.  The matrix is cut into tiles that tasks work on independently.  In a
tile, a tree of quadrants (two by two, down to single cells) tells where counts
are.  Two sources are compared by going down both their branches together: where
both quadrants hold nothing, all their columns cost the same and are priced
outside by one multiplication; only columns that one of the two uses are visited.
The language's totals stand in the matrix as one more row, so the terms that a
source overuses come from the same walk.

Shares are smoothed, scaled to whole numbers and compared by the triangular
discrimination ``(p - q)^2 / (p + q)``, all in exact integers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsift.llm.frames import read, stored
from jobsift.llm.terms import LETTERS, terms

#: A term counts if at least this many documents of its language hold it.
MIN_DOCS = 10
#: Overused terms reported for each source.
TOP_TERMS = 10
#: Terms and sources of a tile, on average and at most.
TILE_TERMS = 1024
TILE_SOURCES = 32
#: Distinct terms that a task counts before it passes their counts on.
TERMS_AT_ONCE = 200_000

COUNTS = "lang string, source string, term binary, n long, n_docs long"


def count_terms(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, n_docs``: occurrences and documents, for ``docs`` of ``lang, source, text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def passed_on() -> Iterator[pa.RecordBatch]:
            for (lang, source), (n, n_docs) in found.items():
                columns = [[lang] * len(n), [source] * len(n), list(n), list(n.values()), [n_docs[term] for term in n]]
                kinds = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["lang", "source", "term", "n", "n_docs"])
            found.clear()

        held = 0
        for batch in batches:
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
                n, n_docs = found.setdefault((lang, source), (Counter(), Counter()))
                of_text = terms(text, LETTERS)
                held -= len(n)
                n.update(of_text)
                n_docs.update(set(of_text))
                held += len(n)
                if held > TERMS_AT_ONCE:
                    yield from passed_on()
                    held = 0
        yield from passed_on()

    counted = docs.select("lang", "source", F.col("text").cast("binary")).mapInArrow(run, COUNTS)
    return (
        counted.groupBy("lang", "source", F.col("term").cast("string").alias("term"))
        .agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
    )


def _halved(held: np.ndarray) -> list[np.ndarray]:
    """Levels of a quadrant tree from the root to the cells: whether each quadrant holds anything."""
    levels = [held]
    while max(levels[0].shape) > 1:
        rows, columns = levels[0].shape
        padded = np.pad(levels[0], ((0, rows % 2 if rows > 1 else 0), (0, columns % 2 if columns > 1 else 0)))
        if rows > 1:
            padded = padded[::2] | padded[1::2]
        if columns > 1:
            padded = padded[:, ::2] | padded[:, 1::2]
        levels.insert(0, padded)
    return levels


def joint_leaves(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row of ``first``, row of ``second`` and column of all cell pairs of which at least one is set.

    Both are matrices of booleans of one shape.  Quadrant pairs that hold
    nothing are left out as soon as they are met.
    """
    i = j = column = np.zeros(min(first.size, 1), np.int64)
    trees = list(zip(_halved(first), _halved(second)))
    for depth, (a, b) in enumerate(trees):
        if depth:
            above = trees[depth - 1][0].shape
            halves = [np.arange(2 if now > before else 1) for now, before in zip(a.shape, above)]
            steps = np.array(np.meshgrid(halves[0], halves[0], halves[1], indexing="ij")).reshape(3, -1)
            i, j, column = (
                (at[:, None] * len(half) + step).ravel()
                for at, half, step in zip((i, j, column), (halves[0], halves[0], halves[1]), steps)
            )
            inside = (i < a.shape[0]) & (j < a.shape[0]) & (column < a.shape[1])
            i, j, column = i[inside], j[inside], column[inside]
        held = a[i, column] | b[j, column]
        i, j, column = i[held], j[held], column[held]
    return i, j, column


def _difference(p, q):
    return (p - q) ** 2 // (p + q)


def compare_tile(rows: pd.DataFrame, n_terms: int) -> pd.DataFrame:
    """Differences between the sources of two blocks over one tile's terms.

    ``rows``: ``block_a, block_b, place`` (of the source; 0 for the language) and
    ``share``, of a ``term`` or, where that is null, of any term the source lacks.
    Returns a row per pair of sources with the sum over the ``visited`` columns,
    and a row per source and term for the ``n_terms`` most overused terms.
    """
    blank = rows["term"].isna()
    columns, names = pd.factorize(rows.loc[~blank, "term"].map(str.encode), sort=True)
    cells = rows[~blank]
    first, second = rows["block_a"].iat[0], rows["block_b"].iat[0]
    shares = np.zeros((2, TILE_SOURCES, len(names)), np.int64)
    held = np.zeros(shares.shape, bool)
    known = np.zeros((2, TILE_SOURCES), bool)
    for side, block in enumerate((first, second)):
        here = blank & (rows["place"] // TILE_SOURCES == block)
        at = rows.loc[here, "place"] % TILE_SOURCES
        shares[side, at] = rows.loc[here, "share"].to_numpy()[:, None]
        known[side, at] = True
        inside = (cells["place"] // TILE_SOURCES == block).to_numpy()
        at = (cells["place"][inside] % TILE_SOURCES).to_numpy()
        shares[side, at, columns[inside]] = cells["share"][inside]
        held[side, at, columns[inside]] = True
    i, j, column = joint_leaves(*held)
    real = known[0, i] & known[1, j] & ((i < j) | (first != second))
    i, j, column = i[real], j[real], column[real]
    p, q = shares[1, j, column], shares[0, i, column]
    leaves = pd.DataFrame(
        {"a": first * TILE_SOURCES + i, "b": second * TILE_SOURCES + j, "column": column, "value": _difference(p, q)}
    )
    of_language = leaves["a"] == 0
    pairs = leaves[~of_language].groupby(["a", "b"], as_index=False).agg(value=("value", "sum"), visited=("value", "size"))
    overused = leaves[of_language & (p > q) & held[1, j, column]].sort_values(["b", "value", "column"], ascending=[True, False, True])
    overused = overused.groupby("b").head(n_terms)
    overused = overused.assign(term=[names[c].decode() for c in overused["column"]], visited=1)
    return pd.concat([pairs.assign(term=None), overused])[["a", "b", "term", "value", "visited"]]


def _share(n: Column) -> Column:
    """Smoothed share of a row's terms in billionths; decimals keep products of large counts exact."""
    whole = (n + 2).cast("decimal(19,0)") * F.lit(1_000_000_000).cast("decimal(10,0)")
    return F.call_function("div", whole, F.nullif(F.col("total") + 2 * F.col("kept"), F.lit(0)).cast("decimal(20,0)")) + 1


def compare_sources(docs: DataFrame, min_docs: int = MIN_DOCS, n_terms: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank`` for ``docs`` with ``lang, source, text`` (null counts as empty).

    Part ``pair`` ranks each source's distances to the other sources of its
    language, part ``term`` the ``n_terms`` terms that it uses more than its
    language does.  Sources without terms take part with empty counts.  Of a
    language without kept terms all distances are 0.  Repeated rows count each.
    """
    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counted = stored(count_terms(texts))
    kept = stored(
        counted.groupBy("lang", "term")
        .agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
        .where(F.col("n_docs") >= min_docs)
        .select("lang", "term", "n")
    )
    cells = stored(counted.join(kept.select("lang", "term"), ["lang", "term"], "left_semi").select("lang", "source", "term", "n"))
    languages = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("kept"), F.sum("n").alias("in_lang"))
    totals = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = (
        texts.select("lang", "source").distinct()
        .join(totals, ["lang", "source"], "left").join(languages, "lang", "left")
        .select(
            "lang", "source", F.row_number().over(Window.partitionBy("lang").orderBy("source")).alias("place"),
            F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("kept", F.lit(0)).alias("kept"),
        )
    )
    whole = languages.select("lang", F.lit(None).cast("string").alias("source"), F.lit(0).alias("place"), F.col("in_lang").alias("total"), "kept")
    rows = stored(groups.unionByName(whole).withColumn("blank", _share(F.lit(0))))

    tiles = F.ceil(F.col("kept") / TILE_TERMS)
    everything = cells.unionByName(kept.withColumn("source", F.lit(None).cast("string")))
    of_row = rows.withColumnRenamed("source", "named").withColumnRenamed("lang", "spoken")
    shares = everything.join(
        of_row, (F.col("lang") == F.col("spoken")) & F.col("source").eqNullSafe(F.col("named"))
    ).select("lang", F.pmod(F.xxhash64("term"), tiles).alias("tile"), "place", "term", _share(F.col("n")).alias("share"))
    blanks = rows.where("kept > 0").select(
        "lang", F.explode(F.sequence(F.lit(0).cast("long"), tiles - 1)).alias("tile"), "place", F.lit(None).cast("string").alias("term"), F.col("blank").alias("share")
    )
    # A block of sources meets every block, itself included, once.
    last = rows.groupBy("lang").agg(F.floor(F.max("place") / TILE_SOURCES).cast("int").alias("last"))
    block = F.floor(F.col("place") / TILE_SOURCES).cast("int")
    tiled = (
        shares.unionByName(blanks).join(last, "lang")
        .withColumn("other", F.explode(F.sequence(F.lit(0), "last")))
        .select("lang", "tile", F.least(block, "other").alias("block_a"), F.greatest(block, "other").alias("block_b"), "place", "term", "share")
    )

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return compare_tile(rows, n_terms).assign(lang=key[0])

    compared = stored(
        tiled.groupBy("lang", "tile", "block_a", "block_b").applyInPandas(compare, "lang string, a long, b long, term string, value long, visited long")
    )
    return _pairs(rows, compared).unionByName(_overused(rows, compared, n_terms))


def _ranked(found: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return found.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def _pairs(rows: DataFrame, compared: DataFrame) -> DataFrame:
    """Distances between sources: the visited columns' sum, and the same price for each column that both lack."""
    sums = compared.where("term IS NULL").groupBy("lang", "a", "b").agg(F.sum("value").alias("value"), F.sum("visited").alias("visited"))
    own = rows.where("place > 0").select("lang", "source", "place", "blank", "kept")
    other = own.select("lang", F.col("source").alias("item"), F.col("place").alias("item_place"), F.col("blank").alias("item_blank"))
    p, q = F.col("blank"), F.col("item_blank")
    price = F.call_function("div", (p - q) * (p - q), p + q)
    unused = F.col("kept") - F.coalesce("visited", F.lit(0))
    pairs = (
        own.join(other, "lang").where("place <> item_place")
        .withColumns({"a": F.least("place", "item_place").cast("long"), "b": F.greatest("place", "item_place").cast("long")})
        .join(sums, ["lang", "a", "b"], "left")
        .select("lang", "source", "item", F.coalesce(F.coalesce("value", F.lit(0)) + unused * price, F.lit(0)).alias("value"))
    )
    return _ranked(pairs, "pair")


def _overused(rows: DataFrame, compared: DataFrame, n_terms: int) -> DataFrame:
    sources = rows.select("lang", "source", F.col("place").cast("long").alias("b"))
    terms_of = compared.where("term IS NOT NULL").join(sources, ["lang", "b"]).select("lang", "source", F.col("term").alias("item"), "value")
    return _ranked(terms_of, "term").where(F.col("rank") <= n_terms)


def divergence_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distances between all sources of ``documents`` in each language, and each source's overused terms."""
    return compare_sources(read(spark, tables_dir, "documents").select("lang", "source", "text"))


#: The same result, computed term by term.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS d, coalesce(lang, '') AS lang, coalesce(source, '') AS source, coalesce(text, '') AS text
    FROM documents),
words AS (
    SELECT d, lang, source, translate(unnest(regexp_extract_all(text, '[A-Za-z\x{80}-\x{10FFFF}]+')),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term FROM docs),
kept AS (
    SELECT lang, term, count(*) AS n FROM words GROUP BY ALL HAVING count(DISTINCT d) >= 10),
cells AS (
    SELECT lang, source, term, count(*) AS n FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL),
totals AS (
    SELECT g.lang, g.source, coalesce((SELECT sum(n) FROM cells c WHERE c.lang = g.lang AND c.source = g.source), 0) AS total,
        (SELECT count(*) FROM kept k WHERE k.lang = g.lang) AS v,
        (SELECT sum(n) FROM kept k WHERE k.lang = g.lang) AS lang_total
    FROM (SELECT DISTINCT lang, source FROM docs) g),
shares AS (
    SELECT t.lang, t.source, k.term, coalesce(c.n, 0) AS n,
        1 + (1000000000::HUGEINT * (coalesce(c.n, 0) + 2) // (t.total + 2 * v)) AS p,
        1 + (1000000000::HUGEINT * (k.n + 2) // (lang_total + 2 * v)) AS q
    FROM totals t JOIN kept k USING (lang) LEFT JOIN cells c ON c.lang = t.lang AND c.source = t.source AND c.term = k.term),
pairs AS (
    SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
    FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL),
found AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(p.value, 0) AS value
    FROM totals a JOIN totals b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN pairs p ON p.lang = a.lang AND p.source = a.source AND p.item = b.source
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
    row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM found QUALIFY part = 'pair' OR rank <= 10
"""
