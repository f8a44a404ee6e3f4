"""Which fields the job-search API sends, and how they change from one fetch to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsift.sources.landing import first_good_responses, response_status

# Variant type names, by how they start, and the JSON types that they stand for.
JSON_TYPES = {"BIGINT": "integer", "STRING": "string", "BOOLEAN": "boolean", "ARRAY": "array", "OBJECT": "object"}


def _json_type(value: Column) -> Column:
    """The JSON type of a variant; null for a JSON null.  Whole numbers beyond 64 bits are kept as long decimals."""
    kind = F.schema_of_variant(value)
    named = F.when(kind == "VOID", None).when(kind.rlike(r"^DECIMAL\((19|[23]\d),0\)$"), "integer")
    for start, name in JSON_TYPES.items():
        named = named.when(kind.startswith(start), name)
    return named.otherwise("decimal")


def field_changes(responses: DataFrame) -> DataFrame:
    """``run_date, field, postings, nulls, types, change`` for the top-level fields of each date's postings.

    A date is compared with the latest earlier date that has postings: a field is
    ``added``, ``removed``, ``retyped`` (both dates have values, of differing types)
    or the ``same``.  Retried requests count once.
    """
    good = first_good_responses(response_status(responses))
    elements = good.select("run_date", F.explode(F.try_variant_get("__body", "$.data", "array<variant>")).alias("posting"))
    postings = elements.where(F.schema_of_variant("posting").startswith("OBJECT"))
    fields = postings.select("run_date", F.explode(F.variant_get("posting", "$", "map<string,variant>")).alias("field", "value"))
    # A JSON null arrives as a null or as a variant that holds one.
    typed = fields.select("run_date", "field", F.when(F.col("value").isNotNull(), _json_type(F.col("value"))).alias("type"))
    seen = typed.groupBy("run_date", "field").agg(
        F.count(F.lit(1)).alias("postings"), F.count_if(F.col("type").isNull()).alias("nulls"),
        F.array_sort(F.collect_set("type")).alias("types"),
    )
    # One row per fetch date.
    dates = postings.select("run_date").distinct().withColumn("previous", F.lag("run_date").over(Window.orderBy("run_date")))
    before = (
        seen.withColumnRenamed("run_date", "previous").join(dates.where("previous IS NOT NULL"), "previous")
        .select("run_date", "field", F.col("types").alias("old_types"))
    )
    change = (
        F.when(F.col("types").isNull(), "removed").when(F.col("old_types").isNull(), "added")
        .when((F.size("types") > 0) & (F.size("old_types") > 0) & (F.col("types") != F.col("old_types")), "retyped")
        .otherwise("same")
    )
    return seen.join(before, ["run_date", "field"], "full").select(
        "run_date", "field", F.coalesce("postings", F.lit(0)).alias("postings"), F.coalesce("nulls", F.lit(0)).alias("nulls"),
        F.coalesce("types", F.array().cast("array<string>")).alias("types"), change.alias("change"),
    )
