"""Patient versions with the period in which each one held.

The stored history can take versions in any order: a late version splits the period
in which it falls, and loading a version again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow.functions.parse import to_timestamp
from claimflow.operators.claims import REDACTED
from claimflow.sinks.tables import fold_in, read_table

HISTORY_COLUMNS = [
    "patient_id", "valid_from", "valid_to", "is_current", "patient_name", "patient_dob",
    "gender", "city", "state", "postal_code", "country",
]
#: What a version tells about a patient.
_FACTS = ["gender", "city", "state", "postal_code", "country"]
#: Parts of the stored table. A patient's versions are all in one part.
BUCKETS = 32


def patient_versions(patient_records: DataFrame) -> DataFrame:
    """One row per Patient resource with an id: the time from which it holds (NULL if
    missing or unreadable, which counts as older than any), gender and first address."""
    address = F.get("address", 0)
    return patient_records.where(F.col("id").isNotNull()).select(
        F.col("id").alias("patient_id"), to_timestamp("meta.last_updated").alias("valid_from"), "gender",
        *[address[c].alias(c) for c in _FACTS[1:]])


def with_periods(versions: DataFrame) -> DataFrame:
    """One row per patient and version time, valid until the next one. Of versions with
    the same time one counts, whatever the order in which they came."""
    distinct = versions.groupBy("patient_id", "valid_from").agg(F.max(F.struct(*_FACTS)).alias("_facts"))
    following = F.lead("valid_from").over(Window.partitionBy("patient_id").orderBy(F.asc_nulls_first("valid_from")))
    return distinct.withColumn("valid_to", following).select(
        "patient_id", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"),
        F.lit(REDACTED).alias("patient_name"), F.lit(REDACTED).alias("patient_dob"), "_facts.*")


def _bucket() -> F.Column:
    return F.pmod(F.xxhash64("patient_id"), F.lit(BUCKETS)).cast("int").alias("bucket")


def load_patient_history(spark: SparkSession, patient_records: DataFrame, path: str) -> None:
    """Fold Patient resources into the history table at ``path``. Only the parts that
    hold their patients are rewritten."""
    updates = patient_versions(patient_records).select("*", _bucket())
    fold_in(spark, updates, path, ["bucket"], lambda rows: with_periods(rows).select("*", _bucket()))


def read_patient_history(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path).select(*HISTORY_COLUMNS)


def patients_at(history: DataFrame, moment: F.Column) -> DataFrame:
    """The version of every patient that held at ``moment`` (from inclusive, to
    exclusive), as a report on that day would show it."""
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= moment)
    return history.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))
