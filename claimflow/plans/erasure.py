"""Erase patients from every stored layer, so that no later run brings them back.

Silver loses the claims first, then gold is rebuilt, and the raw tables come last:
which claims are concerned can only be told from them, so a run that breaks off can
be repeated in full. A table without rows to erase is not written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.operators.gold import GOLD_TABLES
from claimflow.plans.jobs import read_silver, run_gold
from claimflow.schemas import SILVER_PARTITIONS
from claimflow.session import work_dir
from claimflow.sinks.tables import finish_replacement, in_partitions, read_table, replace_partitions, table_exists, write_partitioned
from claimflow.sources.hl7 import parse_hl7


class PatientsLeftError(RuntimeError):
    """An erased patient still has rows in some layer."""


@dataclass(frozen=True)
class Lake:
    """Paths of the stored tables. ``partition_by`` has the partition columns of the
    raw tables that have any, by their name here."""

    claim_records: str
    patient_records: str
    hl7_messages: str
    lab_results: str
    silver: str
    gold_root: str
    partition_by: dict[str, list[str]] | None = None


def _with_patient(name: str, rows: DataFrame) -> DataFrame:
    """Raw rows with the patient each of them names, as ``_patient``."""
    if name == "hl7_messages":
        return parse_hl7(rows, keep=tuple(rows.columns)).select(*rows.columns, F.col("patient_id").alias("_patient"))
    return rows.withColumn("_patient", F.col("id" if name == "patient_records" else "patient_id"))


def _rest(name: str, rows: DataFrame, patients: DataFrame, claims: DataFrame) -> DataFrame:
    """Raw rows that neither name a listed patient nor are a version of a listed claim."""
    rest = _with_patient(name, rows).join(patients, "_patient", "left_anti").select(rows.columns)
    return rest.join(claims, rest["id"] == claims["_claim"], "left_anti") if name == "claim_records" else rest


def _erase_silver(spark: SparkSession, path: str, patients: DataFrame, claims: DataFrame) -> None:
    silver = read_silver(spark, path)
    listed: Column = silver["patient_id"] == patients["_patient"]
    gone = silver.join(claims, silver["claim_id"] == claims["_claim"], "left_semi").select(*SILVER_PARTITIONS).union(
        silver.join(patients, listed, "left_semi").select(*SILVER_PARTITIONS)).distinct().checkpoint()
    if gone.isEmpty():
        return
    rest = in_partitions(silver, gone, SILVER_PARTITIONS)
    rest = rest.join(claims, F.col("claim_id") == claims["_claim"], "left_anti").join(
        patients, F.col("patient_id") == patients["_patient"], "left_anti")
    replace_partitions(spark, rest, path, SILVER_PARTITIONS, gone)


def erase_patients(spark: SparkSession, requests: DataFrame, lake: Lake) -> DataFrame:
    """Erase every patient in ``requests`` (patient_id, compared exactly).

    A claim goes with all its versions if any of them names such a patient. Returns
    table_name, rows_before and rows_after, and raises PatientsLeftError if a listed
    patient is left anywhere.
    """
    raw = {name: getattr(lake, name) for name in ("claim_records", "patient_records", "hl7_messages", "lab_results")}
    gold = {name: f"{lake.gold_root.rstrip('/')}/{name}" for name in GOLD_TABLES}
    for path in (*raw.values(), lake.silver, *gold.values()):
        finish_replacement(spark, path)

    def rows() -> dict[str, int]:
        found = {name: read_table(spark, path).count() for name, path in raw.items()}
        found["silver"] = read_silver(spark, lake.silver).count()
        return found | {name: read_table(spark, path).count() if table_exists(spark, path) else 0 for name, path in gold.items()}

    folder = work_dir(spark, "erasure")
    requests.where("patient_id IS NOT NULL").select(F.col("patient_id").alias("_patient")).distinct().write.parquet(f"{folder}/patients")
    patients = spark.read.schema("_patient string").parquet(f"{folder}/patients")
    _with_patient("claim_records", read_table(spark, lake.claim_records)).join(patients, "_patient", "left_semi").where(
        "id IS NOT NULL").select(F.col("id").alias("_claim")).distinct().write.parquet(f"{folder}/claims")
    claims = spark.read.schema("_claim string").parquet(f"{folder}/claims")

    before = rows()
    _erase_silver(spark, lake.silver, patients, claims)
    run_gold(spark, lake.silver, lake.gold_root)
    for name, path in raw.items():
        rest = _rest(name, read_table(spark, path), patients, claims)
        if rest.count() < before[name]:
            write_partitioned(rest, path, (lake.partition_by or {}).get(name, []))
    after = rows()

    left = [name for name, path in raw.items()
            if _rest(name, read_table(spark, path), patients, claims).count() < after[name]]
    silver = read_silver(spark, lake.silver)
    if not silver.join(patients, silver["patient_id"] == patients["_patient"], "left_semi").isEmpty():
        left.append("silver")
    if left:
        raise PatientsLeftError(f"erased patients still have rows in {', '.join(left)}")
    return spark.createDataFrame([(name, before[name], after[name]) for name in before],
                                 "table_name string, rows_before long, rows_after long")
