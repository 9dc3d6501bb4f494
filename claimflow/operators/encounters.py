"""Hospital encounters: each admission with its later updates and its discharge.

Events can arrive in any order and more than once. The stored events include updates
and discharges whose admission has not arrived; when it does, or when an admission
turns up between two others, the encounters of its part are derived anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow.operators.claims import REDACTED
from claimflow.sinks.tables import finish_replacement, fold_in, in_partitions, read_table, replace_partitions
from claimflow.sources.hl7 import one_per_control_id, parse_hl7, store_messages

ADMIT, DISCHARGE, UPDATE = "A01", "A03", "A08"
ENCOUNTER_COLUMNS = [
    "encounter_id", "patient_id", "patient_name", "patient_dob", "admit_ts", "discharge_ts",
    "patient_class", "ward", "room", "bed", "diagnosis_code", "updates",
]
#: Fields whose last known value an encounter shows.
_LATEST = ["patient_class", "ward", "room", "bed", "diagnosis_code"]
#: Parts of the stored tables. A patient's events are all in one part.
BUCKETS = 32


def encounter_events(parsed: DataFrame) -> DataFrame:
    """Admissions, updates and discharges among parsed messages, once per control id;
    those without a control id, a patient or a time are left out."""
    known = parsed.where("patient_id IS NOT NULL AND event_ts IS NOT NULL").where(
        F.col("trigger_event").isin(ADMIT, DISCHARGE, UPDATE))
    return one_per_control_id(known).select("control_id", "patient_id", "event_ts", "trigger_event", *_LATEST)


def _with_admission(events: DataFrame, bucket_days: int) -> DataFrame:
    """Each event with the time of the patient's latest admission at or before it.

    A window covers one patient's events of ``bucket_days`` days. The last admission
    of earlier buckets comes from a second window over one row per patient and bucket,
    so a patient with very many events is spread over time.
    """
    events = events.withColumn("_bucket", F.floor(F.unix_seconds("event_ts") / (bucket_days * 86_400)))
    admit_ts = F.when(F.col("trigger_event") == ADMIT, F.col("event_ts"))
    until_now = Window.partitionBy("patient_id", "_bucket").orderBy(F.unix_micros("event_ts")).rangeBetween(
        Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("patient_id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = events.groupBy("patient_id", "_bucket").agg(F.max(admit_ts).alias("_last")).select(
        "patient_id", "_bucket", F.max("_last").over(earlier).alias("_carried"))
    return events.withColumn("_own", F.max(admit_ts).over(until_now)).join(carried, ["patient_id", "_bucket"]).withColumn(
        "admit_ts", F.coalesce("_own", "_carried")).drop("_bucket", "_own", "_carried")


def encounters(events: DataFrame, bucket_days: int = 30) -> DataFrame:
    """One row per admission. An update or discharge belongs to the patient's latest
    admission at or before it, and to each if several share that time; without one it
    gives no row. A field shows its last known value, by time and control id."""

    def version(field: str) -> F.Column:
        return F.when(F.col(field).isNotNull(), F.struct("event_ts", "control_id", F.col(field).alias("value")))

    placed = _with_admission(events, bucket_days)
    is_update = F.col("trigger_event") == UPDATE
    later = placed.where((F.col("trigger_event") != ADMIT) & F.col("admit_ts").isNotNull()).groupBy(
        "patient_id", "admit_ts").agg(
        F.min(F.when(F.col("trigger_event") == DISCHARGE, F.col("event_ts"))).alias("discharge_ts"),
        F.count_if(is_update).alias("updates"),
        *[F.max(F.when(is_update, version(c))).alias(f"_{c}") for c in _LATEST])
    admissions = events.where(F.col("trigger_event") == ADMIT).select(
        "control_id", "patient_id", F.col("event_ts").alias("admit_ts"), *[version(c).alias(c) for c in _LATEST])
    latest = {c: F.greatest(c, f"_{c}")["value"] for c in _LATEST}
    latest["diagnosis_code"] = F.trim(F.upper(latest["diagnosis_code"]))
    return admissions.join(later, ["patient_id", "admit_ts"], "left").select(
        F.col("control_id").alias("encounter_id"), "patient_id", F.lit(REDACTED).alias("patient_name"),
        F.lit(REDACTED).alias("patient_dob"), "admit_ts", "discharge_ts", *[latest[c].alias(c) for c in _LATEST],
        F.coalesce("updates", F.lit(0)).alias("updates"))


def load_encounters(spark: SparkSession, messages: DataFrame, root: str) -> None:
    """Load raw HL7 messages (path, message) under ``root``: unchanged into
    ``bronze``, their events into ``events``, and from these the ``encounters``.

    Only the parts of the patients concerned are rewritten. Loading messages again, also
    after a run that broke off, gives the same tables. Copies of a control id are taken
    to name the same patient.
    """
    store_messages(spark, messages, f"{root}/bronze")
    bucket = F.pmod(F.xxhash64("patient_id"), F.lit(BUCKETS)).cast("int").alias("bucket")
    updates = encounter_events(parse_hl7(messages)).select("*", bucket)
    kept = [c for c in updates.columns if c != "control_id"]

    def once(rows: DataFrame) -> DataFrame:
        return rows.groupBy("control_id").agg(F.max(F.struct(*kept)).alias("_row")).select("control_id", "_row.*")

    fold_in(spark, updates, f"{root}/events", ["bucket"], once)
    touched = updates.select("bucket").distinct()
    finish_replacement(spark, f"{root}/encounters")
    events = read_table(spark, f"{root}/events", empty=updates.schema)
    replace_partitions(spark, encounters(in_partitions(events, F.broadcast(touched), ["bucket"])).select("*", bucket),
                       f"{root}/encounters", ["bucket"], touched)


def read_encounters(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, f"{root}/encounters").select(*ENCOUNTER_COLUMNS)
