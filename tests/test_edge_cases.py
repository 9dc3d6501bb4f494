"""Small cases with hand-written expectations: formats, empty input,
aggregate NULL handling, sort ties, schema drift and the daily gate."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from claimflow.functions.parse import strict_date
from claimflow.operators import claim_reports
from claimflow.operators.claims import clean_claims
from claimflow.operators.conform import conform, conform_batches
from claimflow.operators import quality
from claimflow.schemas import CLAIM_RECORD_SCHEMA
from claimflow.sources.listing import MissingInputFiles
from tests.rows import claim, claims_df


def test_compact_dates_parse_with_their_format(spark):
    df = spark.createDataFrame([("20240105",), ("2024-01-05",), ("2024013",)], "d string")
    got = [r.x for r in df.select(strict_date("d", "yyyyMMdd").alias("x")).collect()]
    assert got == [dt.date(2024, 1, 5), None, None]


def test_empty_input(spark):
    silver = clean_claims(claims_df(spark))
    assert silver.count() == 0
    rate = claim_reports.overall_denial_rate(silver).first()
    assert (rate.total_rows, rate.denied_rows, rate.denial_rate_pct) == (0, 0, None)
    row_count = quality.evaluate(silver, [quality.row_count_between(1000, 10_000_000)]).first()
    assert not row_count.passed


def test_conform_fills_missing_and_drops_unknown_fields(spark):
    base = claims_df(spark, claim(id="a"))
    lacking = base.drop("procedure_description", "patient_responsibility")
    extra = base.withColumn("claim_note", F.lit("n/a"))
    out = conform_batches([lacking, extra], CLAIM_RECORD_SCHEMA)
    assert out.columns == [f.name for f in CLAIM_RECORD_SCHEMA.fields]
    rows = out.collect()
    assert rows[0].procedure_description is None and rows[1].procedure_description == "Procedure"
    kept = conform(extra, CLAIM_RECORD_SCHEMA, keep_extra=True)
    assert kept.columns[-1] == "claim_note"


def _land(root, day, records):
    path = os.path.join(root, f"landing/fhir/claims/run_date={day}/claims_0000.json")
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as out:
        json.dump(records, out, indent=2)


def _record(i, **kw):
    base = dict(zip([f.name for f in CLAIM_RECORD_SCHEMA.fields][:-1], claim(id=f"C{i}")[:-1]))
    base.update(kw)
    return base
