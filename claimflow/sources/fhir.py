"""FHIR Patient resources, flattened."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions.parse import ISO_DATE, to_timestamp
from claimflow.operators.dedup import latest_per_key

PATIENT_COLUMNS = [
    "patient_id", "family_name", "given_names", "gender", "birth_date", "city", "state",
    "postal_code", "country", "phone", "last_updated", "version_id",
]


def flatten_patient(df: DataFrame) -> DataFrame:
    """One flat row per Patient resource row: first name entry, first
    address, first phone, update time and version."""
    name = F.get(F.col("name"), 0)
    address = F.get(F.col("address"), 0)
    phones = F.filter(F.col("telecom"), lambda t: t["system"] == F.lit("phone"))
    return df.select(
        F.col("id").alias("patient_id"),
        name["family"].alias("family_name"),
        name["given"].alias("given_names"),
        "gender",
        "birth_date",
        address["city"].alias("city"),
        address["state"].alias("state"),
        address["postal_code"].alias("postal_code"),
        address["country"].alias("country"),
        F.get(phones, 0)["value"].alias("phone"),
        to_timestamp(F.col("meta.last_updated")).alias("last_updated"),
        F.col("meta.version_id").alias("version_id"),
    )


def current_patients(patient_records: DataFrame) -> DataFrame:
    """The current version of every patient, flattened: the resource with
    the latest update time (NULL oldest); exact repeats count once."""
    flat = flatten_patient(patient_records)
    return latest_per_key(flat, ["patient_id"], "last_updated").select(*PATIENT_COLUMNS)


def full_birth_date(c: str | Column = "birth_date") -> Column:
    """The birth date when complete (yyyy-MM-dd), else NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))
