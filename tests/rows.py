"""Helpers to build small claim tables for tests."""

from __future__ import annotations

from claimflow.schemas import CLAIM_RECORD_FIELDS

BASE = {
    "id": "CLM1",
    "resource_type": "Claim",
    "patient_id": "PAT1",
    "status": "APPROVED",
    "service_date": "2024-01-05",
    "provider_name": "Clinic A",
    "provider_npi": "NPI1",
    "diagnosis_code": "E11.9",
    "diagnosis_description": "Diagnosis",
    "procedure_code": "99213",
    "procedure_description": "Procedure",
    "billed_amount": "100.00",
    "approved_amount": "80.00",
    "patient_responsibility": "20.00",
    "insurance_plan": "Plan A",
    "_source": "FHIR_R4",
    "_ingested_at": "2024-01-06T01:00:00.000000",
    "source_file": "landing/fhir/claims/run_date=2024-01-06/claims_0000.json",
}


def claim(**overrides) -> tuple:
    """One claim record (all text), with overrides by field name."""
    row = {**BASE, **overrides}
    return tuple(row[f] for f in CLAIM_RECORD_FIELDS)


def claims_df(spark, *rows):
    from claimflow.schemas import CLAIM_RECORD_SCHEMA

    return spark.createDataFrame(list(rows), CLAIM_RECORD_SCHEMA)
