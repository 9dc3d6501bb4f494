"""How claims of a service month keep arriving, and what is still to come.

A version of a claim is in force from the month it arrived until the month the
next one did. Versions are first summed per service month and span of months, so
only those few sums are repeated for every month in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimflow.functions.parse import to_timestamp
from claimflow.operators.claims import cast_claims, keep_valid, only_claims
from claimflow.session import checkpoint_root


def _month(c: str) -> F.Column:
    return F.trunc(c, "month")


def development_triangle(bronze: DataFrame) -> DataFrame:
    """Claims and billed total per service month, as known at each month's end.

    Runs to the month of the newest ingestion time; records without a readable
    one are left out. A NaN amount adds nothing.
    """
    newest = bronze.agg(_month(F.max(to_timestamp("_ingested_at"))).alias("newest")).scalar()
    versions = keep_valid(cast_claims(only_claims(bronze))).where(F.col("ingested_at").isNotNull()).select(
        "claim_id", "ingested_at", _month("service_date").alias("service_month"), _month("ingested_at").alias("arrived"),
        F.nanvl("billed_amount", F.lit(0.0)).alias("billed"))
    by_time = Window.partitionBy("claim_id").orderBy("ingested_at", "service_month", "billed")
    spans = versions.withColumn("replaced", F.lead("arrived").over(by_time)).where(
        F.col("replaced").isNull() | (F.col("replaced") > F.col("arrived"))).groupBy(
        "service_month", F.greatest("arrived", "service_month").alias("first"),
        F.coalesce(F.add_months("replaced", -1), newest).alias("last"),
    ).agg(F.count(F.lit(1)).alias("claims"), F.sum("billed").alias("billed")).where("first <= last")
    known = spans.withColumn("as_of_month", F.explode(F.expr("sequence(first, last, interval 1 month)")))
    return known.groupBy("service_month", "as_of_month").agg(
        F.sum("claims").alias("claims"), F.sum("billed").alias("total_billed")).select(
        "service_month", "as_of_month",
        F.months_between("as_of_month", "service_month").cast("int").alias("dev_months"), "claims", "total_billed")


def unreported_reserve(triangle: DataFrame) -> DataFrame:
    """Reported and expected final claims and billing per service month.

    Chain-ladder estimate: the growth from one development month to the next, over
    all service months that have reached it, is applied to the younger ones. All
    steps work on sums per month.
    """
    checkpoint_root(triangle.sparkSession)
    triangle = triangle.checkpoint()
    newest = triangle.agg(F.max("as_of_month")).scalar()
    months = triangle.select("service_month").distinct().select(
        "service_month", F.months_between(newest, "service_month").cast("int").alias("age"))
    cells = months.withColumn("dev_months", F.explode(F.sequence(F.lit(0), "age"))).join(
        triangle.drop("as_of_month"), ["service_month", "dev_months"], "left").fillna(0, ["claims", "total_billed"])
    later = Window.partitionBy("service_month").orderBy("dev_months")

    def growth(c: str) -> F.Column:
        before = F.sum(c)
        return F.when(before == 0, 1.0).otherwise(F.sum(f"next_{c}") / before).alias(c)

    factors = cells.select("*", *[F.lead(c).over(later).alias(f"next_{c}") for c in ("claims", "total_billed")]).where(
        "dev_months < age").groupBy("dev_months").agg(growth("claims"), growth("total_billed"))
    steps = factors.agg(F.sort_array(F.collect_list(F.struct("dev_months", "claims", "total_billed")))).scalar()

    def still_to_grow(c: str) -> F.Column:
        ahead = F.filter("steps", lambda step: step["dev_months"] >= F.col("age"))
        return F.aggregate(ahead, F.lit(1.0), lambda product, step: product * step[c])

    return cells.where("dev_months = age").withColumn("steps", steps).select(
        "service_month",
        F.col("claims").alias("reported_claims"), (F.col("claims") * still_to_grow("claims")).alias("ultimate_claims"),
        F.col("total_billed").alias("reported_billed"),
        (F.col("total_billed") * still_to_grow("total_billed")).alias("ultimate_billed"))
