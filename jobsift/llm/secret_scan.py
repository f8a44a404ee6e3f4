"""Credentials in texts, judged by how widely the corpus copies them.

Patterns find candidates and their places.  Each candidate value is then
counted over the whole corpus by distinct owners and repositories: a value that
many owners share, or that one owner has copied to many repositories, is a
documentation example; one that stays with its owner in a few places looks live.
Only hashes of values are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsift.llm.frames import read, stored


@dataclass(frozen=True)
class Kind:
    """A pattern; its secret is ``value`` (a group number), at least ``shortest`` characters long.

    Matches with a shorter value still take up their text.  Kinds that are not
    ``certain`` are reported only where they look live.
    """

    name: str
    pattern: str
    value: int = 0
    shortest: int = 1
    certain: bool = True


KINDS = (
    Kind(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        value=1,
        shortest=6,
    ),
    Kind("access", r"AKIA[A-Z0-9]+", shortest=20),
    Kind("hex", r"[0-9a-f]{24,}"),
    Kind("issued", r"(?:gh[pousr]_|glpat-|sk-|sk_live_|xox[abprs]-|eyJ)[A-Za-z0-9_.-]{20,}", certain=False),
)
#: A value seen with more owners than this is an example that people copy.
MAX_OWNERS = 2
#: So is one seen in more repositories than this, whoever owns them.
MAX_REPOSITORIES = 20


def _matches(text: Column, kind: Kind, order: int) -> Column:
    """Matches in order: the kind, and the lengths of the text up to the match's end, of the match and of its value.

    Each match is taken with the text since the one before, so lengths add up to places.
    """
    pattern = rf"\G(?s:.*?)({kind.pattern})"

    def every(group: int) -> Column:
        return F.regexp_extract_all(text, F.lit(pattern), F.lit(group))

    found = F.transform(
        F.arrays_zip(every(0).alias("through"), every(1).alias("match"), every(1 + kind.value).alias("value")),
        lambda m, i: F.struct(
            F.lit(order).alias("order"),
            i.alias("number"),
            F.length(m["through"]).alias("advance"),
            F.length(m["match"]).alias("length"),
            F.length(m["value"]).alias("value_length"),
            F.xxhash64(m["value"]).alias("value_hash"),
        ),
    )
    nothing = F.slice(F.array(F.struct(*[F.lit(0).alias(n) for n in ("order", "number", "advance", "length", "value_length")], F.lit(0).cast("long").alias("value_hash"))), 1, 0)
    return F.when(text.rlike(kind.pattern), found).otherwise(nothing)


def scan(docs: DataFrame, text: str, owner: str, repository: str) -> tuple[DataFrame, DataFrame]:
    """Rows of ``docs`` numbered by ``row`` (without the text), and the secrets found in them.

    Secrets: ``row, order`` (of the kind in ``KINDS``), ``start, end`` (code points,
    end excluded), ``n_owners, n_repositories`` that hold the value, and ``live``.
    Null texts hold none.  A null owner or repository counts as one of its own.
    Repeated rows each have their secrets, and count as one repository.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    found = F.concat(*[_matches(whole, kind, order) for order, kind in enumerate(KINDS)])
    rows = stored(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.struct(*[c for c in docs.columns if c != text]).alias("doc"),
            F.struct(owner).alias("owner"),
            F.struct(repository).alias("repository"),
            found.alias("found"),
        )
    )
    in_text = Window.partitionBy("row", "order").orderBy("number")
    spans = (
        rows.select("row", "owner", "repository", F.explode("found").alias("m"))
        .select("row", "owner", "repository", "m.*")
        .withColumn("end", F.sum("advance").over(in_text))
        .where(F.col("value_length") >= _by_order("shortest"))
        .select("row", "owner", "repository", "order", (F.col("end") - F.col("length")).alias("start"), "end", "value_hash")
    )
    spans = stored(spans)
    spread = stored(
        spans.select("value_hash", "owner", "repository").distinct()
        .groupBy("value_hash", "owner").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("value_hash").agg(F.count(F.lit(1)).alias("n_owners"), F.sum("n").alias("n_repositories"))
    )
    secrets = (
        spans.join(spread, "value_hash")
        .withColumn("live", (F.col("n_owners") <= MAX_OWNERS) & (F.col("n_repositories") <= MAX_REPOSITORIES))
        .where(F.col("live") | _by_order("certain"))
        .select("row", "order", "start", "end", "n_owners", "n_repositories", "live")
    )
    return rows.select("row", "doc"), secrets


def _by_order(field: str) -> Column:
    return F.array(*[F.lit(getattr(kind, field)) for kind in KINDS])[F.col("order")]


def secret_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of the secrets of every row of ``documents``; ``n_live`` of them look live.

    A source counts as an owner, and each of its documents as a repository.
    """
    docs = read(spark, tables_dir, "documents").select("doc_id", "source", "text")
    rows, secrets = scan(docs, "text", owner="source", repository="doc_id")
    names = F.array(*[F.lit(kind.name) for kind in KINDS])
    spans = F.array_sort(F.collect_list(F.struct("start", "order", "end")))

    def joined(chosen: Column) -> Column:
        return F.array_join(
            F.transform(chosen, lambda s: F.concat_ws(":", names[s["order"]], s["start"], s["end"])), ","
        )

    base = F.filter("spans", lambda s: s["order"] < 3)
    by_row = secrets.groupBy("row").agg(
        spans.alias("spans"),
        *[F.count(F.when(F.col("order") == i, 1)).alias(f"n_{kind.name}") for i, kind in enumerate(KINDS[:3])],
        F.count(F.when(F.col("live"), 1)).alias("n_live"),
    )
    return (
        rows.select("row", "doc.doc_id")
        .join(by_row, "row", "left")
        .select(
            "doc_id",
            *[F.coalesce(n, F.lit(0)).alias(n) for n in ("n_assign", "n_access", "n_hex")],
            F.sha2(F.coalesce(joined(base), F.lit("")), 256).alias("base_sha256"),
            F.coalesce(joined(F.col("spans")), F.lit("")).alias("spans"),
            F.coalesce("n_live", F.lit(0)).alias("n_live"),
        )
    )
