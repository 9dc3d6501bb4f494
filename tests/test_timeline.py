"""The patient timeline: numbering across months, and reading one patient alone."""

from __future__ import annotations

import datetime as dt

from claimflow.operators.timeline import number_events
from claimflow.plans.timeline import read_timeline, store_timeline

SCHEMA = "patient_id string, event_time timestamp, source string, event_id string, event string, code string"


def _events():
    start = dt.datetime(2024, 1, 30)
    rows = [("hot", start + dt.timedelta(hours=7 * (k // 2)), "lab" if k % 2 else "claim", f"e{k}", "final", None)
            for k in range(200)]
    return rows + [("calm", start, "hl7", "m1", "A01", "I10"), ("Calm", start, "hl7", "m2", "A03", None)]


def test_numbers_run_through_months_without_gaps(spark):
    found = number_events(spark.createDataFrame(_events(), SCHEMA).repartition(5)).where("patient_id = 'hot'")
    assert {r.event_id: r.event_no for r in found.collect()} == {f"e{k}": k + 1 for k in range(200)}


def test_one_patient_is_read_from_one_folder(spark, tmp_path):
    path = str(tmp_path / "timeline")
    store_timeline(spark.createDataFrame(_events(), SCHEMA), path)
    one = read_timeline(spark, path, "calm")
    assert [(r.event_no, r.event_id) for r in one.collect()] == [(1, "m1")]
    folders = {file.split("patient_bucket=")[1].split("/")[0] for file in one.inputFiles()}
    assert len(folders) <= 3 and read_timeline(spark, path).count() == 202
    assert "PartitionFilters: [isnotnull(patient_bucket" in one._jdf.queryExecution().toString()
    store_timeline(spark.createDataFrame([], SCHEMA), path)
    assert read_timeline(spark, path).count() == 0
