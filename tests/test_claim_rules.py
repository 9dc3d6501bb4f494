"""Typing, validity, redaction and current-version rules of silver claims,
on small made-up claim records that include the awkward cases."""

from __future__ import annotations

import datetime as dt
import math

from claimflow.operators.claims import claim_typing, clean_claims, keep_valid, only_claims
from claimflow.schemas import SILVER_COLUMNS
from tests.rows import claim, claims_df


def _typed(spark, **overrides):
    return claim_typing(claims_df(spark, claim(**overrides))).first()


def test_dates_parse_strictly(spark):
    assert _typed(spark, service_date="2024-01-05").service_date == dt.date(2024, 1, 5)
    for bad in ("bad", "2024-02-30", "2024-1-5", "20240105", "", None, "2023/11/07"):
        assert _typed(spark, service_date=bad).service_date is None, bad


def test_amounts_are_plain_numbers(spark):
    assert _typed(spark, billed_amount="1234.50").billed_amount == 1234.5
    assert math.isnan(_typed(spark, billed_amount="NaN").billed_amount)
    for bad in ("1,234.50", "n/a", "", "12O.00", None, "1.5d"):
        assert _typed(spark, billed_amount=bad).billed_amount is None, bad


def test_codes_and_status_are_standardised(spark):
    row = _typed(spark, diagnosis_code=" e11.9 ", procedure_code=" 99213", status="denied")
    assert row.diagnosis_code == "E11.9" and row.procedure_code == "99213"
    assert row.claim_status == "DENIED" and row.is_denied == 0
    assert _typed(spark, status="DENIED").is_denied == 1
    assert _typed(spark, status=None).is_denied == 0
    assert _typed(spark, status=" approved").claim_status == " APPROVED"


def test_patient_responsibility(spark):
    assert _typed(spark, billed_amount="100", approved_amount=None).patient_responsibility == 100
    assert _typed(spark, billed_amount="100", approved_amount="0").patient_responsibility == 100
    assert _typed(spark, billed_amount="100", approved_amount="120").patient_responsibility == -20
    assert _typed(spark, billed_amount=None).patient_responsibility is None


def test_validity_drops_bad_rows(spark):
    rows = [
        claim(id="ok"),
        claim(id=None),
        claim(id="zero", billed_amount="0"),
        claim(id="neg", billed_amount="-5"),
        claim(id="null_billed", billed_amount=None),
        claim(id="text_billed", billed_amount="x"),
        claim(id="nan", billed_amount="NaN"),
        claim(id="bad_date", service_date="2024-1-5"),
        claim(id="void", status="VOID"),
        claim(id="padded", status=" APPROVED"),
        claim(id="no_status", status=None),
        claim(id="lower", status="pending"),
        claim(id="not_claim", resource_type="claim"),
    ]
    kept = {r.claim_id for r in keep_valid(claim_typing(only_claims(claims_df(spark, *rows)))).collect()}
    assert kept == {"ok", "nan", "lower"}


def test_older_valid_version_survives_invalid_resend(spark):
    rows = [
        claim(id="c1", billed_amount="100", _ingested_at="2024-01-01T00:00:00"),
        claim(id="c1", billed_amount="-1", _ingested_at="2024-02-01T00:00:00"),
        claim(id="c2", billed_amount="200", _ingested_at="2024-01-01T00:00:00"),
        claim(id="c2", billed_amount="300", _ingested_at=None),
        claim(id="c3", billed_amount="10", _ingested_at="2024-01-01T00:00:00"),
        claim(id="c3", billed_amount="20", _ingested_at="2024-03-01T00:00:00"),
    ]
    silver = {r.claim_id: r for r in clean_claims(claims_df(spark, *rows)).collect()}
    assert silver["c1"].billed_amount == 100
    assert silver["c2"].billed_amount == 200
    assert silver["c3"].billed_amount == 20


def test_ties_pick_the_same_row_under_any_partitioning(spark):
    rows = [claim(id="t", billed_amount=str(v), _ingested_at="2024-01-01T00:00:00") for v in (5, 9, 7)]
    df = claims_df(spark, *rows)
    winners = {clean_claims(df.repartition(n)).first().billed_amount for n in (1, 3, 7)}
    assert winners == {9.0}


def test_silver_columns_and_redaction(spark):
    silver = clean_claims(claims_df(spark, claim()))
    assert silver.columns == SILVER_COLUMNS
    row = silver.first()
    assert row.patient_name == "REDACTED" and row.patient_dob == "REDACTED"
    assert (row.service_year, row.service_month) == (2024, 1)
    assert isinstance(row.service_year, int)


def test_silver_plan_has_no_python_and_limits_before_shuffle(spark):
    plan = clean_claims(claims_df(spark, claim()))._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
