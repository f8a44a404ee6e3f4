"""Near-duplicates by SimHash fingerprints and pivot distance tables.

Equal fingerprints are one node.  Two fingerprints that differ in at most
``max_bits`` bits agree on at least two of ``max_bits + 2`` blocks of bits, so
sorting them by every pair of blocks brings each such pair together once or
more.  Within a group, a table of Hamming distances to reference fingerprints
discards a pair when any of its coordinates differs by more than ``max_bits``
(the triangle inequality); only survivors are compared bit by bit.  A group
yields the links of a spanning forest, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.llm.components import connected_components
from jobsift.llm.frames import map_values, read, stored

SHINGLE = 3
MAX_BITS = 3
SEED = 42
#: Reference fingerprints of the pivot table.
PIVOTS = np.random.default_rng(1).integers(0, 2**64, 16, np.uint64)
#: Fingerprints of one group that a task compares; larger groups are cut and their pieces paired.
PIECE = 4096


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """A bit is set if it is set in over half of the shingles' hashes; a text without words gives zero."""
    words = (text or "").encode("utf-8", "replace").lower().split()  # bytes: only A-Z and ASCII white space count
    if not words:
        return 0
    if len(words) < shingle:
        shingles, n = [b" ".join(words)], 1
    else:
        shingles, n = map(b" ".join, zip(*(words[i:] for i in range(shingle)))), len(words) - shingle + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", n)
    parts = np.split(hashes.view(np.uint8).reshape(n, 8), range(65_536, n, 65_536))  # a long text's bits would fill memory
    ones = sum(np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64) for part in parts)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def spanning_links(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the fingerprints of a group just as all links of at most ``max_bits`` bits would."""
    distances = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    left, right = [], []
    rest = np.arange(len(prints))
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            near = np.abs(distances[rest] - distances[at]).max(axis=1) <= max_bits
            near[near] = np.bitwise_count(prints[rest[near]] ^ prints[at]) <= max_bits
            found = rest[near]
            if len(found):
                left.extend(repeat(at, len(found)))
                right.extend(found)
                reached.extend(found)
                rest = rest[~near]
    return prints[left], prints[right]


def link_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` that connect distinct ``fingerprint`` values (long) differing in at most ``max_bits`` bits."""
    edges = [round(i * 64 / (max_bits + 2)) for i in range(max_bits + 3)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    masks = [mask - (1 << 64 if mask >> 63 else 0) for mask in map(sum, combinations(blocks, 2))]
    keyed = prints.select(
        "fingerprint", F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")) for m in masks]))
    ).select("fingerprint", F.xxhash64("pos", "col").alias("key"))
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    pieces = F.ceil(F.col("n") / PIECE).cast("int")
    piece = F.pmod(F.xxhash64("fingerprint"), F.col("pieces")).cast("int")
    # Every two pieces of a group meet in one task: piece p goes to the pairs (p, q) and (q, p) in order.
    paired = (
        keyed.join(shared, "key")
        .withColumn("pieces", pieces)
        .withColumn("piece", piece)
        .select("fingerprint", "key", "piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("other"))
        .select("fingerprint", F.xxhash64("key", F.least("piece", "other"), F.greatest("piece", "other")).alias("task"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tasks, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            tasks = np.append(tasks, batch.column(0).to_numpy(zero_copy_only=False))
            prints = np.append(prints, batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64))
            whole = np.searchsorted(tasks, tasks[-1]) if len(tasks) else 0  # the last group may go on
            yield links(tasks[:whole], prints[:whole])
            tasks, prints = tasks[whole:], prints[whole:]
        yield links(tasks, prints)

    def links(tasks: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.append(True, tasks[1:] != tasks[:-1])) if len(tasks) else np.zeros(0, int)
        sizes = np.diff(np.append(starts, len(tasks)))
        # Most groups are pairs: those are compared together.
        two = starts[sizes == 2]
        two = two[np.bitwise_count(prints[two] ^ prints[two + 1]) <= max_bits] if len(two) else two
        found = [(prints[two], prints[two + 1])] if len(two) else []
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            found.append(spanning_links(prints[start : start + size], max_bits))
        a, b = (np.concatenate(side) for side in zip(*found)) if found else (prints[:0], prints[:0])
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    together = paired.select("task", "fingerprint").repartition("task").sortWithinPartitions("task")
    return together.mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, text_key, fingerprint, root, component_id`` of every document.

    ``root`` names the group of documents linked, directly or through others, at
    ``max_bits`` or fewer differing bits; ``component_id`` is its smallest
    doc_id, null if all are null.  ``text_key`` is a hash of the text.  Null
    and empty texts have fingerprint zero and are linked like any other.
    """

    def make():
        return lambda texts: ((np.uint64(fingerprint(text, shingle)).astype(np.int64).item(),) for text in texts)

    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    marked = stored(map_values(keyed, "text", make, "fingerprint long", ["doc_id", "text_key"]))
    nodes = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(link_fingerprints(nodes.select("fingerprint"), max_bits))
    grouped = nodes.join(roots, nodes["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    firsts = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = stored(grouped.select("fingerprint", "root").join(firsts, "root"))
    return marked.join(named, "fingerprint").select("doc_id", "text_key", "fingerprint", "root", "component_id")


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents of ``docs`` with one row left of every group of near-duplicates, its smallest doc_id."""
    found = near_duplicates(docs)
    smallest = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key"))
    chosen = found.groupBy("root").agg(smallest.alias("first")).select("first.doc_id", "first.text_key")
    chosen = stored(chosen.withColumnsRenamed({"doc_id": "__id", "text_key": "__key"}))
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.struct(*docs.columns).alias("doc"))
    same = keyed["doc_id"].eqNullSafe(chosen["__id"]) & (keyed["text_key"] == chosen["__key"])
    left = keyed.join(chosen, same, "left_semi")
    # Rows repeated whole are still there together.
    return left.dropDuplicates(["doc_id", "text_key"]).select("doc.*")


def near_duplicate_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and component of every row of ``documents``."""
    found = near_duplicates(read(spark, tables_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")
