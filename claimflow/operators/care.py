"""Care patterns in silver claims: episodes, diagnoses that occur together and
services billed more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def care_episodes(silver: DataFrame, gap_days: int = 30) -> DataFrame:
    """Claims of a patient whose service dates follow each other within
    ``gap_days``, one row per episode.

    Claims are summed per patient and day first, so the window over a patient's
    days is bounded by the calendar.
    """
    days = silver.where(F.col("patient_id").isNotNull()).groupBy("patient_id", "service_date").agg(
        F.count(F.lit(1)).alias("claims"), F.collect_set("provider_npi").alias("npis"),
        F.collect_set("diagnosis_code").alias("codes"),
        F.sum("billed_amount").alias("billed"), F.sum("approved_amount").alias("approved"))
    by_day = Window.partitionBy("patient_id").orderBy("service_date")
    gap = F.date_diff("service_date", F.lag("service_date").over(by_day))
    starts = days.withColumn("_start", F.when(gap.isNull() | (gap > gap_days), F.col("service_date")))
    episodes = starts.withColumn("episode_start", F.max("_start").over(by_day))
    return episodes.groupBy("patient_id", "episode_start").agg(
        F.max("service_date").alias("episode_end"), F.sum("claims").alias("claims"),
        F.size(F.array_distinct(F.flatten(F.collect_list("npis")))).cast("bigint").alias("providers"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("codes")))).alias("diagnosis_codes"),
        F.sum("billed").alias("total_billed"), F.sum("approved").alias("total_approved"))


def comorbidity(silver: DataFrame) -> DataFrame:
    """Pairs of diagnoses found in the same patients, and how much more often
    than by chance (lift). Patients with the same set of codes are counted
    together before pairs are formed."""
    rows = silver.where(F.col("patient_id").isNotNull() & F.col("diagnosis_code").isNotNull())
    sets = rows.groupBy("patient_id").agg(F.array_sort(F.collect_set("diagnosis_code")).alias("codes")).groupBy(
        "codes").agg(F.count(F.lit(1)).alias("patients"))
    having = sets.select("patients", F.explode("codes").alias("code")).groupBy("code").agg(F.sum("patients").alias("n"))
    pairs = sets.select("patients", "codes", F.posexplode("codes").alias("place", "code_a")).select(
        "patients", "code_a", F.explode(F.slice("codes", F.col("place") + 2, F.size("codes"))).alias("code_b")).groupBy(
        "code_a", "code_b").agg(F.sum("patients").alias("patients_both"))
    everyone = sets.agg(F.sum("patients")).scalar()
    return pairs.join(having.select(F.col("code").alias("code_a"), F.col("n").alias("patients_a")), "code_a").join(
        having.select(F.col("code").alias("code_b"), F.col("n").alias("patients_b")), "code_b").select(
        "code_a", "code_b", "patients_both", "patients_a", "patients_b",
        (F.col("patients_both").cast("double") * everyone / (F.col("patients_a").cast("double") * F.col("patients_b"))
         ).alias("lift"))


def duplicate_billing(silver: DataFrame) -> DataFrame:
    """Services of one patient, procedure and day under several claim ids, and
    what was billed beyond the largest of them."""
    total = F.sum("billed_amount")
    return silver.where(F.col("patient_id").isNotNull() & F.col("procedure_code").isNotNull()).groupBy(
        "patient_id", "procedure_code", "service_date").agg(
        F.count(F.lit(1)).alias("claims"), F.array_sort(F.collect_list("claim_id")).alias("claim_ids"),
        F.size(F.collect_set("provider_npi")).cast("bigint").alias("providers"),
        F.sum("is_denied").cast("bigint").alias("denied"), total.alias("total_billed"),
        (total - F.max("billed_amount")).alias("excess_billed")).where("claims > 1")
