"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from claimflow.plans import claim_queries as cq


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_approx_unique_patients_within_five_percent(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    approx = cq.approx_unique_patients(spark, data_dir)
    silver = cq.silver_claims(spark, data_dir)
    exact = silver.groupBy("provider_npi", F.year("service_date").alias("year"),
                           F.month("service_date").alias("month")).agg(
        F.count(F.lit(1)).alias("claims"), F.count_distinct("patient_id").alias("exact"))
    a, e = approx.alias("a"), exact.alias("e")
    on = (F.col("a.provider_npi").eqNullSafe(F.col("e.provider_npi")) & (F.col("a.year") == F.col("e.year"))
          & (F.col("a.month") == F.col("e.month")))
    rows = a.join(e, on, "full").select("a.approx_patients", "e.exact", F.col("a.claims").alias("claims")).collect()
    assert rows
    for r in rows:
        assert r.claims is not None and r.exact is not None
        assert abs(r.approx_patients - r.exact) <= 0.05 * r.exact


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_approx_quantiles_are_members_within_one_percent_of_rank(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    approx = {r.diagnosis_code: r for r in cq.approx_billed_quantiles(spark, data_dir).collect()}
    values = defaultdict(list)
    for r in cq.silver_claims(spark, data_dir).select("diagnosis_code", "billed_amount").collect():
        if r.diagnosis_code is not None and not math.isnan(r.billed_amount):
            values[r.diagnosis_code].append(r.billed_amount)
    assert set(approx) == set(values)
    for code, vals in values.items():
        vals.sort()
        n = len(vals)
        assert approx[code].claims == n
        for q, got in ((0.5, approx[code].p50), (0.9, approx[code].p90), (0.99, approx[code].p99)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(vals) if v == got]
            assert positions, (code, q)
            tolerance = max(1, 0.01 * n)
            assert min(abs(p - target) for p in positions) <= tolerance, (code, q)
