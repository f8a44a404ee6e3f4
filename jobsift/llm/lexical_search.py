"""Ranked word search without random access (NRA) over impact-sorted lists.

A task turns its documents, a segment at a time, into one list per term: the
documents that hold it, by falling share in the score.  A query reads its terms'
lists only from the front, in growing steps.  What a document has been seen to
score is its lower bound; adding the next entry of every list in which it has not
been met gives its upper bound.  Documents whose upper bound falls short of the
k-th best lower bound are dropped, and reading ends when both bounds of every
document left are equal, so membership, ties and scores are final.  The k-th
score carries over to the task's next segments.

Documents are never shuffled: tasks return at most k rows for each query and
segment, and those are ranked together.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobsift.llm.frames import map_values, read, stored
from jobsift.llm.terms import LETTERS_AND_DIGITS, terms

#: Queries searched in one pass over the documents; a block ends early at this many different terms.
QUERIES_AT_ONCE = 1000
TERMS_AT_ONCE = 20_000
#: Entries of the lists that a task holds at a time, about.
ENTRIES_AT_ONCE = 1_000_000
ROWS_AT_ONCE = 1000
#: Entries first read from each list; every further step reads four times as many.
FIRST_STEP = 256
#: Partial rankings of a query that are merged in one group before the final one.
MERGE_GROUPS = 64


class Segment:
    """Impact-sorted lists of some documents, which are numbered in the order of their ids."""

    def __init__(self, counted: pa.Table, weights: np.ndarray):
        self.ids = counted.column("doc_id").combine_chunks()
        order = pc.sort_indices(self.ids, null_placement="at_end").to_numpy()
        self.ids = self.ids.take(pa.array(order))
        number = np.empty(len(order), np.int64)
        number[order] = np.arange(len(order))
        found, times = (counted.column(c).combine_chunks() for c in ("terms", "times"))
        sizes = pc.list_value_length(found).to_numpy(zero_copy_only=False)
        document = np.repeat(np.arange(len(sizes)), sizes)
        term, times = found.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
        length = counted.column("length").to_numpy()[document]
        impact = weights[term] * (1_000_000_000 * times // (1000 * times + 20 * length))
        by_impact = np.lexsort((-impact, term))
        self.documents, self.impacts = number[document][by_impact], impact[by_impact]
        self.starts = np.searchsorted(term[by_impact], np.arange(len(weights) + 1))

    def best(self, wanted: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and scores of the ``k`` best documents for some terms, of those that score ``floor`` or more."""
        size = len(self.ids)
        at, end = self.starts[wanted], self.starts[wanted + 1]
        lower, left = np.zeros(size), np.ones(size, bool)
        met, through = np.empty(0, np.int64), np.empty(0, np.int64)  # entries read of the documents left, and their lists
        step = FIRST_STEP
        while True:
            upto = np.minimum(at + step, end)
            lengths = upto - at
            lists = np.repeat(np.arange(len(wanted)), lengths)
            entries = np.arange(len(lists)) + np.repeat(at - np.cumsum(lengths) + lengths, lengths)
            documents = self.documents[entries]
            useful = left[documents]
            entries, documents, lists = entries[useful], documents[useful], lists[useful]
            lower += np.bincount(documents, self.impacts[entries], size)
            met, through = np.append(met, documents), np.append(through, lists)
            at, step = upto, 4 * step
            following = np.where(at < end, self.impacts[np.minimum(at, len(self.impacts) - 1)], 0) if len(self.impacts) else np.zeros(len(at))
            upper = lower + following.sum() - np.bincount(met, following[through], size)
            least = max(floor, np.partition(lower, size - k)[size - k] if size > k else 0)
            left &= upper >= least
            if (upper[left] == lower[left]).all():
                break
            kept = left[met]
            met, through = met[kept], through[kept]
        found = np.flatnonzero(left & (lower > 0))
        found = found[np.argsort(-lower[found], kind="stable")[:k]]
        return found, lower[found].astype(np.int64)


def _search_block(docs: DataFrame, queries: list[Row], k: int) -> DataFrame | None:
    """The ``k`` best documents of each segment for every query, or None where no document has a term."""
    words = [sorted(set(terms((query["text"] or "").encode(), LETTERS_AND_DIGITS))) for query in queries]
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*words)))}

    def count():
        def counts(texts):
            for text in texts:
                of_text = terms(text, LETTERS_AND_DIGITS)
                found = Counter(filter(vocabulary.__contains__, of_text))
                yield len(of_text), [vocabulary[term] for term in found], list(found.values())

        return counts

    counted = stored(
        map_values(docs.select("doc_id", F.col("text").cast("binary")), "text", count, "n long, terms array<int>, times array<int>", ["doc_id"])
        .where("n > 0")
    )
    n_docs, n_terms = counted.agg(F.count(F.lit(1)), F.sum("n")).first()
    if not n_docs:
        return None
    holders = np.zeros(len(vocabulary), np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
    wanted = [np.array([vocabulary[term] for term in of_query], np.int64) for of_query in words]
    # Length against the mean, in hundredths, counted half.
    length = F.lit(50) + F.call_function("div", F.lit(50) * F.col("n") * F.lit(n_docs), F.lit(n_terms))
    schema = T.StructType([T.StructField("query", T.IntegerType()), docs.schema["doc_id"], T.StructField("score", T.LongType())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = [np.zeros(k, np.int64) for _ in wanted]
        for table in _segments(batches):
            segment = Segment(table, weights)
            for query, of_query in enumerate(wanted):
                if len(of_query):
                    found, score = segment.best(of_query, k, scores[query][0])
                    scores[query] = np.sort(np.append(scores[query], score))[-k:]
                    columns = [pa.array(np.full(len(found), query, np.int32)), segment.ids.take(pa.array(found)), pa.array(score)]
                    yield pa.RecordBatch.from_arrays(columns, schema.names)

    return counted.select("doc_id", length.alias("length"), "terms", "times").mapInArrow(search, schema)


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, entries = [], 0
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(at, ROWS_AT_ONCE)
            held.append(part)
            entries += len(part.column("terms").flatten())
            if entries >= ENTRIES_AT_ONCE:
                yield pa.Table.from_batches(held)
                held, entries = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _blocks(queries: DataFrame) -> Iterator[list[Row]]:
    block, words = [], set()
    for query in queries.toLocalIterator():
        block.append(query)
        words.update(terms((query["text"] or "").encode(), LETTERS_AND_DIGITS))
        if len(block) == QUERIES_AT_ONCE or len(words) >= TERMS_AT_ONCE:
            yield block
            block, words = [], set()
    if block:
        yield block


def search(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best of all ``docs`` (``doc_id, text``) for each of ``queries`` (``item_id, text``).

    Only documents that share a term with the query are ranked; equal scores
    rank by doc_id, null last.  Null and empty texts have no terms.  Repeated
    rows of ``docs`` are documents of their own; equal rows of ``queries`` are
    one query.  Queries are taken in blocks, each with one pass over ``docs``.
    """
    types = {"item": queries.schema["item_id"].dataType, "doc": docs.schema["doc_id"].dataType}
    schema = T.StructType(
        [T.StructField("item_id", types["item"]), T.StructField("rank", T.IntegerType()), T.StructField("doc_id", types["doc"]), T.StructField("score", T.LongType())]
    )
    results = docs.sparkSession.createDataFrame([], schema)
    best_first = [F.desc("score"), F.asc_nulls_last("doc_id")]
    for block in _blocks(queries.select("item_id", "text").distinct()):
        found = _search_block(docs, block, k)
        if found is None:
            break
        grouped = stored(found.withColumn("group", F.spark_partition_id() % MERGE_GROUPS))
        part = Window.partitionBy("query", "group").orderBy(*best_first)
        merged = grouped.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= k).drop("rank", "group")
        ranked = merged.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*best_first))).where(F.col("rank") <= k)
        names = docs.sparkSession.createDataFrame(
            [(i, query["item_id"]) for i, query in enumerate(block)], T.StructType([T.StructField("query", T.IntegerType()), schema["item_id"]])
        )
        results = results.unionByName(ranked.join(F.broadcast(names), "query").select(*schema.names))
    return results


def benchmark_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents of ``documents`` that match each ``benchmark`` item best."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return search(docs, read(spark, tables_dir, "benchmark").select("item_id", "text"))


#: The same result, with every document's score computed in full.
RANKED_SEARCH_SQL = r"""
WITH words AS (
    SELECT doc_id, translate(unnest(regexp_extract_all(text, '[0-9A-Za-z\x{80}-\x{10FFFF}]+')),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term FROM documents),
asked AS (
    SELECT DISTINCT item_id, translate(unnest(regexp_extract_all(text, '[0-9A-Za-z\x{80}-\x{10FFFF}]+')),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term FROM benchmark),
corpus AS (SELECT count(DISTINCT doc_id) AS n_docs, count(*) AS n_terms FROM words),
lengths AS (
    SELECT doc_id, 50 + (50 * count(*) * any_value(n_docs)) // any_value(n_terms) AS m FROM words, corpus GROUP BY doc_id),
times AS (SELECT doc_id, term, count(*) AS tf FROM words SEMI JOIN asked USING (term) GROUP BY ALL),
weights AS (
    SELECT term, floor(1000 * ln((2 * any_value(n_docs) + 2) / (2 * count(*) + 1)))::BIGINT AS w FROM times, corpus GROUP BY term),
scores AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 20 * m)))::BIGINT AS score
    FROM asked JOIN times USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id) GROUP BY ALL HAVING score > 0)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores QUALIFY rank <= 50
"""
