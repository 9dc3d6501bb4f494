"""Physical plans have the shape a large cluster needs: filters and column
pruning reach the scan, top-k filters are applied before the shuffle,
partition predicates prune partitions, and no Python runs per row."""

from __future__ import annotations

import pytest

from claimflow.operators.history import duplicate_rates
from claimflow.plans import claim_queries as cq
from claimflow.plans import feed_queries as fq
from tests.rows import claim, claims_df


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_scan_is_pruned_and_filtered(spark, sf0001):
    plan = _plan(cq.silver_claims(spark, sf0001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "EqualTo(resource_type,Claim)" in scan
    assert "source_file" not in scan.split("ReadSchema")[1] and "_source" not in scan.split("ReadSchema")[1]


def test_reports_read_no_descriptions(spark, sf0001):
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    try:
        for query, read in ((cq.overall_denial_rate, False), (cq.duplicate_billing_review, False), (cq.silver_claims, True)):
            assert ("diagnosis_description:" in _plan(query(spark, sf0001))) == read
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_top1_and_topk_are_limited_before_the_shuffle(spark, sf0001):
    for df in (cq.silver_claims(spark, sf0001), cq.top_patients_by_cost(spark, sf0001),
               cq.top_diagnoses_per_month(spark, sf0001)):
        plan = _plan(df)
        assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("query", [
    cq.claims_summary, cq.provider_scorecard, cq.claim_version_changes, cq.high_cost_claims,
    fq.hl7_admissions_parse, fq.patient_flatten, fq.lab_patient_panel, fq.admission_claim_match,
])
def test_no_row_at_a_time_python(spark, sf0001, query):
    plan = _plan(query(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_resend_rates_shuffle_no_whole_records(spark):
    file = "landing/fhir/claims/run_date=2024-01-01/a.json"
    rows = [claim(id="a", status=status, source_file=file) for status in (None, "null", "", "", None)]
    rates = duplicate_rates(claims_df(spark, *rows))
    assert [(r.received, r.exact_repeats, r.distinct_ids) for r in rates.collect()] == [(5, 2, 1)]
    plan = rates._jdf.queryExecution().optimizedPlan().toString()
    grouped = [line for line in plan.splitlines() if "Aggregate [" in line]
    assert grouped and not any("provider_name" in line for line in grouped)
