"""Declared schemas of the raw feeds and of the silver and gold tables."""

from __future__ import annotations

from pyspark.sql import types as T

#: Fields of a bronze claim record, in order; every value arrives as text.
CLAIM_RECORD_FIELDS = [
    "id", "resource_type", "patient_id", "status", "service_date",
    "provider_name", "provider_npi", "diagnosis_code", "diagnosis_description",
    "procedure_code", "procedure_description", "billed_amount", "approved_amount",
    "patient_responsibility", "insurance_plan", "_source", "_ingested_at", "source_file",
]

CLAIM_RECORD_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in CLAIM_RECORD_FIELDS])

#: The same record as it appears inside a landing JSON file (the file path,
#: not the record, says which file it came from).
CLAIM_JSON_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in CLAIM_RECORD_FIELDS[:-1]])

#: Silver claims: one current, typed, redacted row per claim.
SILVER_SCHEMA = T.StructType([
    T.StructField("claim_id", T.StringType()),
    T.StructField("patient_id", T.StringType()),
    T.StructField("service_date", T.DateType()),
    T.StructField("service_year", T.IntegerType()),
    T.StructField("service_month", T.IntegerType()),
    T.StructField("provider_name", T.StringType()),
    T.StructField("provider_npi", T.StringType()),
    T.StructField("diagnosis_code", T.StringType()),
    T.StructField("diagnosis_description", T.StringType()),
    T.StructField("procedure_code", T.StringType()),
    T.StructField("procedure_description", T.StringType()),
    T.StructField("claim_status", T.StringType()),
    T.StructField("is_denied", T.IntegerType()),
    T.StructField("billed_amount", T.DoubleType()),
    T.StructField("approved_amount", T.DoubleType()),
    T.StructField("patient_responsibility", T.DoubleType()),
    T.StructField("insurance_plan", T.StringType()),
    T.StructField("patient_name", T.StringType()),
    T.StructField("patient_dob", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])
SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]
SILVER_PARTITIONS = ["service_year", "service_month"]

#: Lab results as sent in CSV: the accession number is numeric, the rest text.
LAB_CSV_SCHEMA = T.StructType(
    [T.StructField("result_id", T.LongType())]
    + [T.StructField(f, T.StringType()) for f in (
        "patient_id", "order_id", "test_code", "test_name", "result_value", "unit",
        "reference_range", "abnormal_flag", "collected_at", "reported_at", "result_status")]
)
LAB_RECORD_FIELDS = [f.name for f in LAB_CSV_SCHEMA.fields] + ["source_file"]

#: Statuses a silver claim may carry.
CLAIM_STATUSES = ["APPROVED", "DENIED", "PENDING", "ADJUSTED"]
