"""Updates of a lake over time: odd batches, reruns, crashes and mixed files."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest

from claimflow.functions.parse import pct, round_half_up
from claimflow.operators import claim_reports, models
from claimflow.operators.history import write_quarantine
from claimflow.schemas import CLAIM_RECORD_SCHEMA
from claimflow.sinks.tables import read_table, upsert_table
from pyspark.sql import functions as F
from tests.rows import claim, claims_df

COLUMNS = ["k", "v", "part"]
SCHEMA = "k string, v string, part string"


def _folder(spark, name="t"):
    return tempfile.mkdtemp(prefix=f"{name}-", dir=spark.conf.get("spark.checkpoint.dir"))


def _record(i, **kw):
    names = [f.name for f in CLAIM_RECORD_SCHEMA.fields][:-1]
    return dict(zip(names, claim(id=f"C{i}")[:-1])) | kw


def _land(root, day, text, name="claims.json"):
    path = os.path.join(root, f"landing/fhir/claims/run_date={day}", name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as out:
        out.write(text)


def _upsert(spark, path, rows, schema=SCHEMA, columns=COLUMNS):
    return upsert_table(spark, spark.createDataFrame(rows, schema), path, ["k"], ["part"], columns)


def test_emptied_and_null_partitions_leave_others_untouched(spark):
    path = _folder(spark) + "/t"
    _upsert(spark, path, [("a", "1", None), ("b", "1", "x y"), ("c", "1", "z")])
    files = sorted(os.listdir(f"{path}/part=z"))
    _upsert(spark, path, [("a", "2", None), ("b", "2", None)])
    rows = sorted(tuple(r) for r in read_table(spark, path, COLUMNS).collect())
    assert rows == [("a", "2", None), ("b", "2", None), ("c", "1", "z")]
    assert sorted(os.listdir(f"{path}/part=z")) == files


def test_a_plain_update_keeps_a_column_added_earlier(spark):
    path = _folder(spark) + "/t"
    _upsert(spark, path, [("a", "1", "x"), ("b", "1", "x")])
    _upsert(spark, path, [("a", "2", "x", "checked")], SCHEMA + ", flag string")
    _upsert(spark, path, [("a", "3", "x")])
    rows = {r.k: (r.v, r.flag) for r in read_table(spark, path, COLUMNS, merge_schema=True).collect()}
    assert rows == {"a": ("3", "checked"), "b": ("1", None)}


def test_a_rerun_stores_rejects_once(spark):
    path, bronze = _folder(spark) + "/q", claims_df(spark, claim(id="a", billed_amount="-1"), claim(id="b"))
    for _ in range(2):
        write_quarantine(spark, bronze, path)
    assert spark.read.parquet(path).count() == 1


def test_percentages_round_half_up(spark):
    assert spark.range(1).select(round_half_up(pct(F.lit(23), F.lit(160)))).first()[0] == 14.38


def test_patient_estimates_do_not_depend_on_order(spark):
    rows = spark.range(30_000).select(
        F.col("id").cast("string").alias("patient_id"), F.lit("N").alias("provider_npi"), F.lit("2024-01-01").cast("date").alias("service_date"))
    found = {claim_reports.approx_unique_patients(df).first().approx_patients
             for df in (rows.coalesce(1), rows.orderBy(F.desc("patient_id")), rows.repartition(7))}
    assert len(found) == 1


def test_every_claim_is_scored_among_some_peers(spark):
    rows = [(f"c{i}", "APPROVED", "N", "E11.9", "1", "P", 100.0 + i, 0, dt.date(2024, 1, 1)) for i in range(30)]
    rows += [("rare", "APPROVED", "N", None, "9", "P", 1e9, 0, dt.date(2024, 1, 1)),
             ("nan", "APPROVED", None, "E11.9", "1", "P", float("nan"), 0, dt.date(2024, 1, 1))]
    silver = spark.createDataFrame(rows, "claim_id string, claim_status string, provider_npi string, diagnosis_code string, "
                                         "procedure_code string, insurance_plan string, billed_amount double, is_denied int, "
                                         "service_date date")
    out = {r.claim_id: r for r in models.billing_anomalies(silver).collect()}
    assert len(out) == 32 and out["rare"].is_anomaly and out["nan"].z_score is None and not out["nan"].is_anomaly
