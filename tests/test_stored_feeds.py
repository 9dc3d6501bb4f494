"""Patient history and encounters: stored tables that give the same rows whatever the
order in which files arrive, checked against plain Python on small made-up rows."""

from __future__ import annotations

import random
import tempfile
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from claimflow.operators import encounters, patient_history
from claimflow.sinks.tables import read_table

PATIENT = ("id string, meta struct<version_id string, last_updated string>, gender string,"
           " address array<struct<city string, state string, postal_code string, country string>>")


@pytest.fixture
def root(spark):
    return tempfile.mkdtemp(prefix="feeds-", dir=spark.conf.get("spark.checkpoint.dir"))


def _patient(patient, day, city):
    when = None if day is None else {"version_id": "1", "last_updated": f"2024-01-{day:02d}T00:00:00Z"}
    return (patient, when, "male", [{"city": city, "state": None, "postal_code": "1", "country": "XY"}] if city else [])


PATIENTS = [_patient("a", 3, "first"), _patient("a", 9, "second"), _patient("a", 6, "between"), _patient("a", None, "oldest"),
            _patient("a", 9, "second"), _patient("b", 5, None), _patient("A", 5, "other case"), _patient(None, 5, "no id"),
            ("c", {"version_id": "1", "last_updated": "soon"}, None, None)]


def _day(day):
    return day and datetime(2024, 1, day)


def test_a_late_version_splits_a_period_in_any_order(spark, root):
    expected = {("a", None, _day(3), "oldest"), ("a", _day(3), _day(6), "first"), ("a", _day(6), _day(9), "between"),
                ("a", _day(9), None, "second"), ("b", _day(5), None, None), ("A", _day(5), None, "other case"),
                ("c", None, None, None)}
    for number, batches in enumerate(([PATIENTS], [PATIENTS[1:2], PATIENTS[3:], PATIENTS[:3], PATIENTS])):
        path = f"{root}/{number}"
        for batch in batches:
            patient_history.load_patient_history(spark, spark.createDataFrame(batch, PATIENT), path)
        history = patient_history.read_patient_history(spark, path)
        rows = history.collect()
        assert {(r.patient_id, r.valid_from, r.valid_to, r.city) for r in rows} == expected and len(rows) == len(expected)
        assert all(r.is_current == (r.valid_to is None) and r.patient_name == r.patient_dob == "REDACTED" for r in rows)
    then = patient_history.patients_at(history.where("patient_id = 'a'"), F.lit(_day(6))).collect()
    assert [r.city for r in then] == ["between"]


def _message(control, patient, event, when, place="W1^2^A", code="e11"):
    stamp = when.strftime("%Y%m%d%H%M%S")
    text = (f"MSH|^~\\&|S|F|R|F|{stamp}||ADT^{event}|{control}|P|2.5\rEVN|{event}|{stamp}\rPID|1||{patient}^^^H||Doe^Jo\r"
            f"PV1|1|I|{place}\rDG1|1||{code}^text\r")
    return (f"landing/hl7/run_date=2024-01-{1 + int(control) % 5:02d}/{control}.hl7", text)


@pytest.fixture(scope="module")
def messages():
    """Made-up messages of a few patients over 200 days, some at the same time."""
    rng = random.Random(8)
    start = datetime(2024, 1, 1)
    drawn = [(f"{k:03d}", rng.choice("pq"), rng.choice(["A01", "A03", "A08", "A08", "A99"]),
              start + timedelta(hours=12 * rng.randrange(400)), rng.choice(["W1^2^A", "W2^^", "^7^B", ""]), rng.choice(["e11", "", " j45 "]))
             for k in range(160)]
    return drawn


def _expected(drawn):
    out = {}
    for control, patient, event, when, place, code in drawn:
        if event == "A01":
            own = [(w, c, p, d) for c, q, e, w, p, d in drawn if q == patient and e == "A08" and when == max(
                (x[3] for x in drawn if x[1] == q and x[2] == "A01" and x[3] <= w), default=None)]
            ends = [w for _, q, e, w, *_ in drawn if q == patient and e == "A03" and when == max(
                (x[3] for x in drawn if x[1] == q and x[2] == "A01" and x[3] <= w), default=None)]
            known = sorted([*own, (when, control, place, code)])
            parts = [[(p.split("^") + ["", "", ""])[k] for _, _, p, _ in known] for k in range(3)] + [[d for *_, d in known]]
            last = [next((v for v in reversed(values) if v), None) for values in parts]
            last[3] = last[3] and last[3].upper().strip()
            out[control] = (patient, when, min(ends, default=None), *last, len(own))
    return out


def test_encounters_do_not_depend_on_the_order_of_messages(spark, root, messages):
    rows = [_message(*m) for m in messages]
    random.Random(1).shuffle(rows)
    copies = [(path.replace(".hl7", "_r1.hl7"), text) for path, text in rows[:20]]
    stray = [("landing/hl7/run_date=2024-01-01/_mark", "x"), ("landing/hl7/run_date=2024-01-01/e.json", "[]")]
    found = []
    for number, batches in enumerate(([rows], [rows[:50], copies + stray, rows[50:], rows[:90]])):
        for batch in batches:
            encounters.load_encounters(spark, spark.createDataFrame(batch, "path string, message string"), f"{root}/{number}")
        found.append({r.encounter_id: (r.patient_id, r.admit_ts, r.discharge_ts, r.ward, r.room, r.bed, r.diagnosis_code, r.updates)
                      for r in encounters.read_encounters(spark, f"{root}/{number}").collect()})
    assert found[0] == found[1] == _expected(messages)
    stored = read_table(spark, f"{root}/1/bronze").select("path", "message").collect()
    assert sorted(map(tuple, stored)) == sorted(rows + copies)
