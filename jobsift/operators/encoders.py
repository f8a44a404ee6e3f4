"""Rating text encoders by what they place next to each resume."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsift.functions import vectors as vf
from jobsift.operators.blocks import compare_in_blocks


def with_each_encoder(rows: DataFrame, vectors: dict[str, str], prefix: str) -> DataFrame:
    """Each row once per encoder, as ``encoder, <prefix>vec, <prefix>norm``.

    ``vectors`` names the vector column of each encoder.  Rows for which any
    encoder has no usable vector are left out, so all encoders are rated on the
    same rows.
    """
    kept = rows
    for column in vectors.values():
        kept = kept.where(vf.usable(F.col(column)))
    each = F.array(*[F.struct(F.lit(name).alias("encoder"), vf.as_doubles(F.col(c)).alias(f"{prefix}vec")) for name, c in vectors.items()])
    others = [c for c in rows.columns if c not in vectors.values()]
    spread = kept.select(*others, F.inline(each))
    return spread.withColumn(f"{prefix}norm", vf.norm(F.col(f"{prefix}vec")))


def rate_encoders(resumes: DataFrame, postings: DataFrame, titles: DataFrame, k: int = 10) -> DataFrame:
    """Per encoder and wanted title, how often a resume's ``k`` nearest postings belong to that title.

    ``resumes`` (``resume_id, searchTitle``) and ``postings`` (``id,
    clean_description``) come from :func:`with_each_encoder`; ``titles`` holds the
    ``(id, searchTitle)`` under which postings were found.  ``precision`` is the
    mean share of such postings among the nearest, ``mrr`` the mean of 1 / rank of
    the first one; both count 0 for a resume without any.
    """
    version = F.row_number().over(Window.partitionBy("encoder", "id").orderBy("clean_description"))
    pairs = compare_in_blocks(
        resumes, postings.withColumn("version", version), ["encoder"], ["encoder", "resume_id", "searchTitle"], ["id", "version"], k
    )
    nearest = Window.partitionBy("encoder", "resume_id").orderBy(F.desc("similarity_score"), "id", "version")
    hits = pairs.where(F.col("similarity_score").isNotNull()).withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
    found = titles.distinct().withColumn("relevant", F.lit(True))
    rated = hits.join(found, ["id", "searchTitle"], "left").groupBy("encoder", "resume_id").agg(
        (F.count("relevant") / F.count(F.lit(1))).alias("share"),
        (1 / F.min(F.when(F.col("relevant"), F.col("rank")))).alias("reciprocal"),
    )
    asked = resumes.select("encoder", "resume_id", "searchTitle")
    return asked.join(rated, ["encoder", "resume_id"], "left").groupBy("encoder", "searchTitle").agg(
        F.count(F.lit(1)).alias("resumes"),
        F.avg(F.coalesce("share", F.lit(0.0))).alias("precision"),
        F.avg(F.coalesce("reciprocal", F.lit(0.0))).alias("mrr"),
    )
