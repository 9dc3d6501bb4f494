"""Bring quarantined claims back into silver when their faults can be repaired.

Two repairs are made, and nothing else: a service date sent as yyyyMMdd becomes a date,
and a status loses the spaces around it.

The job moves rows between two stored tables, so its steps have an order: first the
repaired rows are noted in a table of their own, then silver takes them, and last they
leave the quarantine. A run that breaks off can be repeated: silver takes a row only if
it is strictly newer than the stored one, so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from claimflow.functions.parse import strict_date
from claimflow.operators.claims import cast_claims, redact, version_tie_breakers
from claimflow.operators.dedup import latest_per_key
from claimflow.operators.history import reject_reasons
from claimflow.plans.jobs import read_silver
from claimflow.schemas import SILVER_COLUMNS, SILVER_PARTITIONS, SILVER_SCHEMA
from claimflow.session import checkpoint_root
from claimflow.sinks.tables import (
    finish_replacement,
    in_partitions,
    read_table,
    replace_partitions,
    table_exists,
    upsert_table,
)

REPAIR_COLUMNS = [*SILVER_COLUMNS, "repaired_fields"]


def repair_records(rejected: DataFrame) -> DataFrame:
    """Rejected records with repaired values, ``repaired_fields`` (those that the repair
    changed) and the reasons that still speak against them."""
    compact = F.date_format(strict_date("service_date", "yyyyMMdd"), "yyyy-MM-dd")
    fixed = {"service_date": F.coalesce(compact, "service_date"), "status": F.trim("status")}
    changed = F.array_compact(F.array(*[
        F.when(~value.eqNullSafe(F.col(name)), F.lit(name)) for name, value in fixed.items()]))
    return rejected.withColumn("repaired_fields", changed).withColumns(fixed).withColumn("reject_reasons", reject_reasons())


def newest_repaired(rejected: DataFrame) -> DataFrame:
    """Silver rows of the records that are valid after the repair, one per claim."""
    valid = cast_claims(repair_records(rejected).where(F.size("reject_reasons") == 0), keep=["repaired_fields"])
    newest = latest_per_key(valid, ["claim_id"], "ingested_at", version_tie_breakers(valid))
    return redact(newest).select(*REPAIR_COLUMNS)


def still_rejected(rejected: DataFrame) -> DataFrame:
    """Records that stay invalid, as they were sent."""
    kept = rejected.withColumn("_sent", F.struct(*rejected.columns))
    return repair_records(kept).where(F.size("reject_reasons") > 0).select("_sent.*")


def repair_quarantine(spark: SparkSession, quarantine_path: str, silver_path: str, repairs_path: str) -> DataFrame:
    """Repair what can be repaired in the quarantine table.

    Returns every claim whose silver row is a repaired one, with ``repaired_fields``, as
    kept in the table of repairs. A stored silver row gives way only to a strictly newer
    one; of several repaired versions of a claim the newest counts. Records that stay
    invalid remain in quarantine.
    """
    for path in (quarantine_path, silver_path, repairs_path):
        finish_replacement(spark, path)
    silver = read_silver(spark, silver_path)
    if table_exists(spark, quarantine_path):
        rejected = read_table(spark, quarantine_path)
        stored = silver.select("claim_id", F.col("ingested_at").alias("_stored"), F.lit(True).alias("_known"))
        newer = F.col("_stored").isNull() | (F.col("ingested_at") > F.col("_stored"))
        taken = newest_repaired(rejected).join(stored, "claim_id", "left").where(
            F.col("_known").isNull() | (F.col("ingested_at").isNotNull() & newer)).select(*REPAIR_COLUMNS)
        checkpoint_root(spark)
        taken = taken.checkpoint(eager=True)
        upsert_table(spark, taken, repairs_path, ["claim_id"], SILVER_PARTITIONS, REPAIR_COLUMNS, materialized=True)
        upsert_table(spark, taken.drop("repaired_fields"), silver_path, ["claim_id"], SILVER_PARTITIONS, SILVER_COLUMNS,
                     "ingested_at", materialized=True)
        repaired_days = repair_records(rejected).where(F.size("reject_reasons") == 0).select("run_date").distinct()
        repaired_days = repaired_days.checkpoint(eager=True)
        if not repaired_days.isEmpty():
            replace_partitions(spark, in_partitions(still_rejected(rejected), F.broadcast(repaired_days), ["run_date"]),
                               quarantine_path, ["run_date"], repaired_days)
    schema = StructType([*SILVER_SCHEMA.fields, StructField("repaired_fields", ArrayType(StringType()))])
    repairs = read_table(spark, repairs_path, REPAIR_COLUMNS, empty=schema).alias("repairs")
    current = read_silver(spark, silver_path).select("claim_id", "ingested_at").alias("current")
    same = [F.col(f"repairs.{c}").eqNullSafe(F.col(f"current.{c}")) for c in ("claim_id", "ingested_at")]
    return repairs.join(current, same, "left_semi")
