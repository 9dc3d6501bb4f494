"""Expectation rules, the one-pass suite, critical checks and the gate."""

from __future__ import annotations

import pytest

from claimflow.operators import quality


def _frame(spark, rows):
    return spark.createDataFrame(rows, "claim_id string, service_date date, billed_amount double, "
                                       "diagnosis_code string, claim_status string")


def _report(spark, rows, rules):
    return {r.rule: r for r in quality.evaluate(_frame(spark, rows), rules).collect()}


def test_between_bounds_are_inclusive_and_nan_is_outside(spark):
    rows = [("a", None, v, None, None) for v in (0.0, 1_000_000.0, 1_000_000.01, float("nan"), None, -0.01)]
    r = _report(spark, rows, [quality.between("billed_amount", 0, 1_000_000)])["between:billed_amount"]
    assert (r.violations, r.total_rows, r.passed) == (3, 6, False)


def test_icd10_shape(spark):
    codes = ["E11.9", "I25.10", "A27", "J45.901", "123", "S72.001A", "e11.9", "E1", "E11.", None, "E11.9\n"]
    rows = [("a", None, 1.0, c, None) for c in codes]
    r = _report(spark, rows, [quality.matches("diagnosis_code")])["regex:diagnosis_code"]
    assert r.violations == 6


def test_in_set_and_not_null(spark):
    rows = [("a", None, 1.0, None, "APPROVED"), (None, None, 1.0, None, " DENIED"), ("b", None, 1.0, None, None)]
    rep = _report(spark, rows, [quality.in_set("claim_status", ["APPROVED", "DENIED"]),
                                quality.not_null("claim_id"), quality.not_null("service_date")])
    assert rep["in_set:claim_status"].violations == 1
    assert rep["not_null:claim_id"].violations == 1
    assert rep["not_null:service_date"].violations == 3


def test_row_count_rule(spark):
    assert not _report(spark, [], [quality.row_count_between(1, 5)])["row_count"].passed
    assert _report(spark, [("a", None, 1.0, None, None)], [quality.row_count_between(1, 5)])["row_count"].passed


def test_suite_runs_in_one_aggregation(spark):
    df = _frame(spark, [("a", None, 1.0, "E11.9", "APPROVED")])
    plan = quality.evaluate(df, quality.claims_suite())._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan ExistingRDD") + plan.count("LocalTableScan") + plan.count("Scan ") <= 2


@pytest.mark.parametrize("passed,opens", [(27, True), (26, False), (30, True), (0, False)])
def test_gate_opens_at_ninety_percent(spark, passed, opens):
    report = spark.createDataFrame([(f"r{i}", i < passed) for i in range(30)], "rule string, passed boolean")
    row = quality.score(report).first()
    assert row.rules_run == 30 and row.rules_passed == passed and row.gate_open is opens


def test_critical_checks_name_every_failure(spark):
    df = spark.createDataFrame([(None, None, 0.0), ("a", None, float("nan")), ("b", None, None)],
                               "claim_id string, service_date date, billed_amount double")
    report = quality.critical_checks(df)
    counts = {r.check_name: r.violations for r in report.collect()}
    assert counts == {"null_claim_ids": 1, "null_service_dates": 3, "negative_amounts": 1}
    with pytest.raises(ValueError, match="null_claim_ids.*null_service_dates.*negative_amounts"):
        quality.assert_checks(report)
