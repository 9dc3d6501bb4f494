"""Forecast, anomaly score and denial model on small made-up claims."""

from __future__ import annotations

import datetime as dt
import math
import random

from claimflow.operators import models


def _silver(spark, rows):
    return spark.createDataFrame(rows, "claim_id string, claim_status string, provider_npi string, "
                                       "diagnosis_code string, procedure_code string, insurance_plan string, "
                                       "billed_amount double, is_denied int, service_date date")


def test_forecast_extends_a_linear_trend(spark):
    rows = []
    for i in range(12):
        month = dt.date(2024, 1 + i, 1) if i < 12 else None
        for j in range(2 + i):
            rows.append((f"c{i}-{j}", "APPROVED", "N", "E11.9", "1", "P", 100.0, 0, month))
    out = {(r.year, r.month): r for r in models.cost_forecast(_silver(spark, rows), 3).collect()}
    assert sorted(out) == [(2025, 1), (2025, 2), (2025, 3)]
    assert math.isclose(out[(2025, 1)].forecast_claims, 14.0, rel_tol=1e-9)
    assert math.isclose(out[(2025, 3)].forecast_billed, 1600.0, rel_tol=1e-9)


def test_anomaly_scores_match_a_direct_computation(spark):
    rng = random.Random(7)
    rows = [(f"c{i}", "APPROVED", f"N{i % 3}", "E11.9", "1", "P", rng.uniform(50, 150), 0, dt.date(2024, 1, 1))
            for i in range(30)]
    rows.append(("outlier", "APPROVED", "N0", "E11.9", "1", "P", 100000.0, 0, dt.date(2024, 1, 1)))
    out = {r.claim_id: r for r in models.billing_anomalies(_silver(spark, rows)).collect()}
    logs = [math.log(r[6]) for r in rows]
    mean = sum(logs) / len(logs)
    sd = math.sqrt(sum((x - mean) ** 2 for x in logs) / len(logs))
    assert math.isclose(out["outlier"].z_score, (math.log(100000.0) - mean) / sd, rel_tol=1e-9)
    assert out["outlier"].is_anomaly and sum(r.is_anomaly for r in out.values()) == 1


def test_denial_model_learns_a_clear_signal_on_held_out_claims(spark):
    rng = random.Random(3)
    rows = []
    for i in range(600):
        plan = rng.choice(["Strict", "Lenient"])
        denied = int(rng.random() < (0.8 if plan == "Strict" else 0.05))
        status = "DENIED" if denied else "APPROVED"
        rows.append((f"c{i}", status, "N", "E11.9", "1", plan, 100.0, denied, dt.date(2024, 1, 1)))
    silver = _silver(spark, rows)
    train, test = silver.where("claim_id < 'c4'"), silver.where("claim_id >= 'c4'")
    model = models.denial_model(train)
    scored = {r.claim_id: r.denial_probability for r in models.score_denial_risk(model, test).collect()}
    truth = {r[0]: r[7] for r in rows if r[0] >= "c4"}
    correct = sum((scored[c] > 0.5) == bool(truth[c]) for c in truth)
    assert correct / len(truth) > 0.8
