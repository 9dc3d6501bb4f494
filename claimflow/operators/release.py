"""Claims for research, without patient identities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.operators.patients import age_at, age_band
from claimflow.sources.fhir import full_birth_date

GROUP = ["age_band", "gender", "state"]


class SmallGroupError(ValueError):
    """A release would show a group of too few patients."""


def pseudonym(patient_id: Column, secret: Column) -> Column:
    """A keyed hash: equal ids give equal pseudonyms, and nobody without the secret
    can compute them from a list of ids."""
    return F.sha2(F.concat(secret, F.sha2(F.concat(secret, patient_id), 256)), 256)


def coarse_claims(silver: DataFrame, patients: DataFrame, secret: Column) -> DataFrame:
    """Claims with a pseudonym, the age band at service, gender and state in place
    of everything that names a patient, a day or a provider."""
    known = patients.select("patient_id", "birth_date", "gender", "state")
    unknown = F.lit("unknown")
    return silver.where(F.col("patient_id").isNotNull()).join(known, "patient_id", "left").select(
        pseudonym(F.col("patient_id"), secret).alias("patient_key"),
        age_band(age_at(full_birth_date("birth_date"), F.col("service_date"))).alias("age_band"),
        F.coalesce(F.lower("gender"), unknown).alias("gender"), F.coalesce("state", unknown).alias("state"),
        "service_year", "diagnosis_code", "procedure_code", "claim_status", "billed_amount", "approved_amount")


def hide_small_groups(claims: DataFrame, least: int) -> DataFrame:
    """Claims whose age band, gender and state are shared by ``least`` patients stay
    as they are. The others lose their state, and go if fewer than ``least`` patients
    among them share the age band and gender.

    Patients are counted once per group, so the claims meet only a table with a row
    per group.
    """
    people = claims.select("patient_key", *GROUP).distinct()
    groups = people.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("patients"))
    others = people.join(groups.where(F.col("patients") < least), GROUP).groupBy("age_band", "gender").agg(
        F.count_distinct("patient_key").alias("others"))
    shown = F.when(F.col("patients") >= least, F.col("state"))
    released = groups.join(others, ["age_band", "gender"], "left").where(
        (F.col("patients") >= least) | (F.col("others") >= least)).select(*GROUP, shown.alias("shown_state"))
    return claims.join(released, GROUP).withColumn("state", F.col("shown_state")).select(claims.columns)


def require_groups(claims: DataFrame, least: int) -> None:
    """Raise SmallGroupError if a group in ``claims`` has fewer than ``least`` patients."""
    smallest = claims.select("patient_key", *GROUP).distinct().groupBy(*GROUP).count().agg(F.min("count")).first()[0]
    if smallest is not None and smallest < least:
        raise SmallGroupError(f"the smallest group has {smallest} patients, {least} are needed")
