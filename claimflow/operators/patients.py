"""Patient-level reports joining claims, admissions and labs to patient
master data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.functions.parse import pct, round_half_up
from claimflow.sources.fhir import full_birth_date

#: Age bands, as (label, lowest age, highest age or None).
AGE_BANDS = [("0-17", 0, 17), ("18-34", 18, 34), ("35-49", 35, 49), ("50-64", 50, 64), ("65+", 65, None)]

#: Demographic fields whose completeness the record-quality report measures.
QUALITY_FIELDS = ["family_name", "given_names", "gender", "birth_date", "city", "postal_code", "country", "phone"]


def age_at(birth: F.Column, on: F.Column) -> F.Column:
    """Whole years completed from ``birth`` to ``on``; a 29 February
    birthday falls on 1 March in other years."""
    before_birthday = (F.month(on) * 100 + F.dayofmonth(on)) < (F.month(birth) * 100 + F.dayofmonth(birth))
    return F.year(on) - F.year(birth) - F.when(before_birthday, 1).otherwise(0)


def age_band(age: F.Column) -> F.Column:
    """The band label of an age; NULL or negative ages are 'unknown'."""
    expr = F.when(age.isNull() | (age < 0), F.lit("unknown"))
    for label, low, high in AGE_BANDS:
        expr = expr.when(age >= low if high is None else age.between(low, high), F.lit(label))
    return expr


def _with_patient(silver: DataFrame, patients: DataFrame, *cols: str) -> DataFrame:
    return silver.join(patients.select("patient_id", *cols), "patient_id", "left")


def claims_by_age_band(silver: DataFrame, patients: DataFrame) -> DataFrame:
    """Claims, patients and cost by the patient's age at service."""
    joined = _with_patient(silver, patients, "birth_date")
    band = age_band(age_at(full_birth_date("birth_date"), F.col("service_date")))
    return joined.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("claims"),
        F.count_distinct("patient_id").alias("patients"),
        F.sum("billed_amount").alias("total_billed"),
        F.avg("billed_amount").alias("avg_billed"),
    )


def claims_by_state(silver: DataFrame, patients: DataFrame) -> DataFrame:
    """Claims, patients, billing and denials by the patient's current state."""
    joined = _with_patient(silver, patients, "state")
    return joined.groupBy(F.coalesce(F.col("state"), F.lit("unknown")).alias("state")).agg(
        F.count(F.lit(1)).alias("claims"),
        F.count_distinct("patient_id").alias("patients"),
        F.sum("billed_amount").alias("total_billed"),
        F.sum("is_denied").cast("bigint").alias("denied"),
    )


def orphan_patients(silver: DataFrame, patient_records: DataFrame) -> DataFrame:
    """Billed patients with no patient record at all."""
    known = patient_records.select(F.col("id").alias("patient_id"))
    return (
        silver.where(F.col("patient_id").isNotNull())
        .join(known, "patient_id", "left_anti")
        .groupBy("patient_id")
        .agg(
            F.count(F.lit(1)).alias("claims"),
            F.sum("billed_amount").alias("total_billed"),
            F.min("service_date").alias("first_service_date"),
            F.max("service_date").alias("last_service_date"),
        )
    )


def record_quality(patients: DataFrame) -> DataFrame:
    """Per demographic field: patients, how many have it filled, the share,
    and for the birth date how many are complete dates."""

    def filled(name: str) -> F.Column:
        c = F.col(name)
        if name == "given_names":
            return c.isNotNull() & (F.size(c) > 0)
        return c.isNotNull() & (c != F.lit(""))

    counts = patients.agg(
        F.count(F.lit(1)).alias("_patients"),
        *[F.count_if(filled(f)).alias(f"_f_{f}") for f in QUALITY_FIELDS],
        F.count_if(full_birth_date("birth_date").isNotNull()).alias("_full_dates"),
    )
    entries = [
        F.struct(
            F.lit(f).alias("field"),
            F.col(f"_f_{f}").alias("filled"),
            (F.col("_full_dates") if f == "birth_date" else F.lit(None).cast("bigint")).alias("full_dates"),
        )
        for f in QUALITY_FIELDS
    ]
    return counts.select(F.inline(F.array(*entries)), F.col("_patients").alias("patients")).select(
        "field", "patients", "filled", round_half_up(pct(F.col("filled"), F.col("patients"))).alias("filled_pct"),
        "full_dates",
    )


def activity_summary(silver: DataFrame, messages: DataFrame, labs: DataFrame, patient_records: DataFrame) -> DataFrame:
    """Per patient seen in any feed: claims, HL7 messages and lab results,
    and whether a patient record exists. Each feed is pre-counted per
    patient before the union, so only one row per patient and feed moves."""

    def per_patient(df: DataFrame, name: str) -> DataFrame:
        return df.where(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(F.count(F.lit(1)).alias(name))

    feeds = ["claims", "hl7_messages", "lab_results"]
    counts = [per_patient(silver, "claims"), per_patient(messages, "hl7_messages"), per_patient(labs, "lab_results")]
    stacked = None
    for name, frame in zip(feeds, counts):
        frame = frame.select("patient_id", *[(F.col(name) if f == name else F.lit(0).cast("bigint")).alias(f)
                                              for f in feeds])
        stacked = frame if stacked is None else stacked.unionByName(frame)
    totals = stacked.groupBy("patient_id").agg(*[F.sum(f).alias(f) for f in feeds])
    known = patient_records.select(F.col("id").alias("patient_id")).distinct().withColumn("has_record", F.lit(True))
    return totals.join(known, "patient_id", "left").select(
        "patient_id", *feeds, F.coalesce(F.col("has_record"), F.lit(False)).alias("has_record"))
