"""One timeline per patient across claims, HL7 messages and lab results."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def patient_events(silver: DataFrame, messages: DataFrame, labs: DataFrame) -> DataFrame:
    """Current claims, messages (one per control id) and current lab results in one
    shape. Rows without a patient or a time belong to no timeline and are left out."""
    claims = silver.select(
        "patient_id", F.col("service_date").cast("timestamp").alias("event_time"), F.lit("claim").alias("source"),
        F.col("claim_id").alias("event_id"), F.col("claim_status").alias("event"), F.col("diagnosis_code").alias("code"))
    visits = messages.select(
        "patient_id", F.col("event_ts").alias("event_time"), F.lit("hl7").alias("source"),
        F.col("control_id").alias("event_id"), F.col("trigger_event").alias("event"),
        F.trim(F.upper("diagnosis_code")).alias("code"))
    results = labs.select(
        "patient_id", F.coalesce("collected_ts", "reported_ts").alias("event_time"), F.lit("lab").alias("source"),
        F.col("result_id").cast("string").alias("event_id"), F.col("result_status").alias("event"),
        F.col("test_code").alias("code"))
    return claims.unionByName(visits).unionByName(results).where("patient_id IS NOT NULL AND event_time IS NOT NULL")


def number_events(events: DataFrame) -> DataFrame:
    """Each patient's events numbered from 1 by time, source and id.

    Events are sorted within a patient's month and moved up by the number of
    events in earlier months, so a patient with very many events is spread over
    tasks.
    """
    dated = events.withColumn("month", F.trunc("event_time", "month"))
    earlier = Window.partitionBy("patient_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = dated.groupBy("patient_id", "month").agg(F.count(F.lit(1)).alias("events")).select(
        "patient_id", "month", F.coalesce(F.sum("events").over(earlier), F.lit(0)).alias("before"))
    in_month = Window.partitionBy("patient_id", "month").orderBy("event_time", "source", "event_id")
    return dated.withColumn("place", F.row_number().over(in_month)).join(months, ["patient_id", "month"]).select(
        "patient_id", (F.col("before") + F.col("place")).alias("event_no"), "event_time", "source", "event_id", "event",
        "code")
