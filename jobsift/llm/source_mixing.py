"""Mixing sources to target weights by weighted fair queueing.

Every source sends its documents in a fixed shuffled order, at most twice.  A
document's virtual finish time is the number of words its source has sent with
it, divided by the source's target.  Documents are served in order of finish
time, in ranges, until the total budget is spent; so all sources run out of
budget together, each near its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsift.llm.frames import WORD, broadcast_if_small, read, running_total, stored

#: Times that the mix may hold a document.
PASSES = 2
#: Ranges of finish time from 0 to 1, where every source reaches its target.
RANGES = 4096


def cycle_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Weigh sources in turn, by code point, null last; ``sources`` has one row for each."""
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.array(*map(F.lit, weights))[turn % len(weights)].cast("double"))


def set_targets(sources: DataFrame, share: float) -> DataFrame:
    """Add ``target``: ``share`` of all words, dealt by weight, none above ``PASSES`` times its source.

    What a full source can't take is dealt again among the others, until none is above.
    """
    sources = stored(sources)
    most = PASSES * F.col("source_size")
    # Words for each unit of weight; it rises as sources fill up, and sources once full stay so.
    level = 0.0
    while True:
        full = most <= level * F.col("weight")
        total, taken, weight = sources.agg(
            F.sum("source_size"), F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight")))
        ).first()
        if not weight:
            break
        risen = (share * total - (taken or 0)) / weight
        if risen <= level:
            break
        level = risen
    return sources.withColumn("target", F.least(most.cast("double"), level * F.col("weight")))


def size_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with ``size``, their words, and ``turn``, a hash that shuffles a source's documents."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return docs.withColumn("size", size).withColumn("turn", F.xxhash64("doc_id", "text", F.lit(7)))


def plan_mix(sized: DataFrame, weights: tuple[float, ...], share: float) -> DataFrame:
    """One row per source: its size, weight, target, and the last ``turn`` served in each pass.

    ``sized`` has ``source, size, turn``.  Rows equal in source and turn are
    served together.  A pass that serves nothing has a null last turn.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = stored(set_targets(cycle_weights(sizes, weights), share))
    sent = running_total(sized.where("size > 0"), "source", "turn", "size", into="sent")
    passes = F.explode(F.array(*map(F.lit, range(PASSES)))).alias("pass")
    finish = (F.col("sent") + F.col("pass") * F.col("source_size")) / F.col("target")
    queue = stored(
        sent.select("source", "turn", "size", "sent", passes)
        .join(
            broadcast_if_small(sources.withColumnRenamed("source", "__source")),
            F.col("source").eqNullSafe(F.col("__source")),
        )
        .select("source", "turn", "size", "pass", finish.alias("finish"))
    )
    last = _last_finish(queue, share * (sized.agg(F.sum("size")).first()[0] or 0))
    served = queue.where(F.col("finish") <= last)
    ends = served.groupBy(F.col("source").alias("__source")).agg(
        *[F.max(F.when(F.col("pass") == i, F.col("turn"))).alias(f"last_{i}") for i in range(PASSES)]
    )
    return stored(sources.join(ends, F.col("source").eqNullSafe(F.col("__source")), "left").drop("__source"))


def _last_finish(queue: DataFrame, budget: float) -> float:
    """The finish time at which the documents served so far fill the budget."""
    ranged = queue.withColumn("range", F.least(F.col("finish") * RANGES, F.lit(2 * RANGES)).cast("int"))
    served = Window.orderBy("range")
    ranges = ranged.groupBy("range").agg(F.sum("size").alias("size"))
    full = (
        ranges.select("range", "size", F.sum("size").over(served).alias("total"))
        .where(F.col("total") > budget)
        .orderBy("range")
        .first()
    )
    if full is None:
        return float("inf")
    # Within the range that the budget ends in, document by document.
    total = F.lit(full["total"] - full["size"]) + F.sum("size").over(Window.orderBy("finish"))
    inside = ranged.where(F.col("range") == full["range"]).select("finish", total.alias("total"))
    last = inside.where(F.col("total") <= budget).agg(F.max("finish")).first()[0]
    return last if last is not None else full["range"] / RANGES * (1 - 1e-12)


def served_passes(plan: DataFrame, docs: DataFrame) -> DataFrame:
    """``docs`` with the columns of their source's plan and ``copies``, the times that the mix holds them."""
    copies: Column = sum(
        F.coalesce((F.col("turn") <= F.col(f"last_{i}")).cast("int"), F.lit(0)) for i in range(PASSES)
    )
    plan = broadcast_if_small(plan.withColumnRenamed("source", "__source"))
    return docs.join(plan, docs["source"].eqNullSafe(plan["__source"]), "left").withColumn("copies", copies)


def mix(docs: DataFrame, weights: tuple[float, ...], share: float) -> DataFrame:
    """The mixed corpus: rows of ``docs`` as often as the mix holds them, with the columns of ``docs``.

    Documents without a word are never part of it.  The result depends only on
    the rows, not on their order.
    """
    whole = size_documents(docs.select("doc_id", "source", "text", F.struct(*docs.columns).alias("doc"))).drop("text")
    plan = plan_mix(stored(whole.drop("doc")), weights, share)
    held = served_passes(plan, whole).where("size > 0 and copies > 0")
    return held.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("doc.*")


def mixing_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of 150 % of ``documents``, weighted 5, 2, 1 in turn, takes from each document."""
    docs = size_documents(read(spark, tables_dir, "documents").select("doc_id", "source", "text"))
    sized = stored(docs.drop("text"))
    return served_passes(plan_mix(sized, (5, 2, 1), 1.5), sized).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
