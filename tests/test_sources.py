"""Claim JSON in both layouts, bronze landing rules, lab CSV typing and the
landing listing, over small files written by the tests."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from claimflow.sources import listing


def _root(spark):
    return tempfile.mkdtemp(prefix="raw-", dir=spark.conf.get("spark.checkpoint.dir"))


def _write(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as out:
        out.write(text)
    return path


def _rec(i, **extra):
    return {"id": f"CLM{i}", "resource_type": "Claim", "billed_amount": "1,234.50", "status": "APPROVED", **extra}


def test_listing_counts_files_without_reading_them(spark):
    root = _root(spark)
    _write(root, "landing/fhir/claims/run_date=2024-01-02/a.json", "[]")
    _write(root, "landing/fhir/claims/run_date=2024-01-02/_committed_1", "")
    _write(root, "landing/hl7/run_date=2024-01-02/m.hl7", "MSH|^~\\&|x")
    files = listing.list_files(spark, root)
    per_day = {(r.source, r.file_count, r.empty_files) for r in listing.files_per_day(files).collect()}
    assert per_day == {("fhir_claims", 1, 1), ("hl7", 1, 0)}
    assert listing.require_files(files, "2024-01-02") == 2
    try:
        listing.require_files(files, "2024-01-03")
        raise AssertionError("expected a missing-files error")
    except listing.MissingInputFiles as err:
        assert "2024-01-03" in str(err)
    plan = files._jdf.queryExecution().executedPlan().toString()
    assert "content" not in plan.split("ReadSchema")[-1].split("]")[0]
    assert files.where(F.col("path").startswith("landing/")).count() == 2
