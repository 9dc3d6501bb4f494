"""Named queries over HL7 messages, patient records, lab results and the
landing-zone listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.operators import admissions, labs, patients
from claimflow.operators.claims import REDACTED
from claimflow.operators.timeline import patient_events
from claimflow.plans.release import release_claims
from claimflow.plans.tables import load, silver, silver_facts
from claimflow.plans.timeline import read_timeline, store_timeline
from claimflow.session import checkpoint_root, work_dir
from claimflow.sources import listing
from claimflow.sources.fhir import current_patients
from claimflow.sources.hl7 import one_per_control_id, parse_hl7
from claimflow.sources.lab_csv import type_lab_results


def parsed_hl7(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed HL7 message parsed into one flat row."""
    return parse_hl7(load(spark, data_dir, "hl7_messages"))


def hl7_admissions_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsed_hl7(spark, data_dir)


def admissions_daily_census(spark: SparkSession, data_dir: str) -> DataFrame:
    return admissions.daily_census(parsed_hl7(spark, data_dir))


def readmissions_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    return admissions.readmissions(parsed_hl7(spark, data_dir), 30)


def admissions_length_of_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    return admissions.length_of_stay(parsed_hl7(spark, data_dir))


def hl7_diagnosis_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return admissions.diagnosis_counts(parsed_hl7(spark, data_dir))


def hl7_duplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = load(spark, data_dir, "hl7_messages")
    return admissions.duplicate_messages(parse_hl7(raw, keep=("path", "message")).select("path", "message", "control_id"))


def admission_claim_match(spark: SparkSession, data_dir: str) -> DataFrame:
    return admissions.admission_claims(
        parsed_hl7(spark, data_dir), silver(spark, data_dir), load(spark, data_dir, "patient_records"), 30)


def patient_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_patients(load(spark, data_dir, "patient_records"))


def phi_redaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient rows with name and birth date replaced by a constant token;
    no other personal field is carried."""
    return load(spark, data_dir, "patient_records").select(
        "id", F.lit(REDACTED).alias("patient_name"), F.lit(REDACTED).alias("patient_dob"), "gender", "source_file")


def claims_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return patients.claims_by_age_band(silver(spark, data_dir), patient_flatten(spark, data_dir))


def claims_by_patient_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return patients.claims_by_state(silver(spark, data_dir), patient_flatten(spark, data_dir))


def orphan_claim_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return patients.orphan_patients(silver(spark, data_dir), load(spark, data_dir, "patient_records"))


def patient_record_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return patients.record_quality(patient_flatten(spark, data_dir))


def typed_labs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lab rows typed as the CSV ingest types them."""
    return type_lab_results(load(spark, data_dir, "lab_results"))


def lab_latest_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return labs.latest_results(typed_labs(spark, data_dir))


def lab_abnormal_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return labs.abnormal_rates(lab_latest_results(spark, data_dir))


def lab_patient_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return labs.patient_panel(lab_latest_results(spark, data_dir))


def lab_turnaround_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return labs.turnaround_times(lab_latest_results(spark, data_dir))


def patient_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    messages = one_per_control_id(parsed_hl7(spark, data_dir))
    return patients.activity_summary(
        silver(spark, data_dir), messages, lab_latest_results(spark, data_dir),
        load(spark, data_dir, "patient_records"))


def patient_event_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every patient's events of all feeds in order, and read them back."""
    path = f"{work_dir(spark, 'patient-timeline')}/table"
    store_timeline(patient_events(silver_facts(spark, data_dir), one_per_control_id(parsed_hl7(spark, data_dir)),
                                  lab_latest_results(spark, data_dir)), path)
    return read_timeline(spark, path)


def deidentified_claims_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims for research, in groups of at least 11 patients. The setting
    ``spark.claimflow.pseudonymSecret`` names the folder of the secret; by default it
    lies in the shared checkpoint folder."""
    secret = spark.conf.get("spark.claimflow.pseudonymSecret", None) or f"{checkpoint_root(spark)}/pseudonym-secret"
    return release_claims(silver_facts(spark, data_dir), patient_flatten(spark, data_dir), secret)


def source_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing.files_per_day(load(spark, data_dir, "landed_files"))


def landing_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing.inventory(load(spark, data_dir, "landed_files"))


def missing_landing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing.missing_days(load(spark, data_dir, "landed_files"), "fhir_claims")
