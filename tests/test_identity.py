"""Patient ids of one person are found, and others kept apart, on made-up people."""

from __future__ import annotations

import random

import numpy as np
import pytest

from claimflow.operators.identity import FIELDS, candidate_pairs, match_people

SCHEMA = "patient_id string, " + ", ".join(f"{c} string" for c in FIELDS)


@pytest.fixture(scope="module")
def people():
    """600 invented people, of whom 80 are also filed under a second id with an error."""
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("ABDEGILMNORST", k=rng.randint(4, 7)))
    families, towns = [word() for _ in range(120)], [word() for _ in range(40)]
    rows = []
    for k in range(600):
        born = f"{rng.randint(1940, 2010)}-{rng.randint(1, 12):02d}-{rng.randint(1, 28):02d}"
        rows.append([f"p{k:04d}", rng.choice(families), word(), born, rng.choice("FM"), str(rng.randint(10_000, 99_999)),
                     rng.choice(towns), str(rng.randint(10**9, 10**10))])
    for k in range(80):
        again = ["q" + rows[k][0][1:], *rows[k][1:]]
        field = 1 + k % 7
        again[field] = None if k % 2 else again[field][:-1] + "9" if field in (3, 5, 7) else again[field][0] + again[field]
        if k % 3 == 0:  # moved, with a new phone
            again[5:] = [str(rng.randint(10_000, 99_999)), rng.choice(towns), str(rng.randint(10**9, 10**10))]
        rows.append(again)
    return rows


def test_precision_and_recall(spark, people):
    unknown = [("nobody", *[None] * 7), ("noone", *[None] * 7)]
    found = {r.patient_id: r.person_id for r in match_people(spark.createDataFrame([*people, *unknown], SCHEMA)).collect()}
    assert len(found) == 682
    merged = {p for p, person in found.items() if p != person}
    right = {p for p in merged if found[p] == "p" + p[1:]}
    assert len(right) >= 0.95 * 80 and len(right) >= 0.98 * len(merged)


def test_pairs_of_a_large_block_grow_with_its_size(spark):
    """One phone number and one birth date for everybody."""
    counts = []
    for size in (500, 1000):
        rows = [(f"p{k}", f"F{k}", f"G{k}", "2000-01-01", "F", "1", "T", "5550000") for k in range(size)]
        counts.append(candidate_pairs(spark.createDataFrame(rows, SCHEMA)).count())
    assert np.isclose(counts[1] / counts[0], 2, atol=0.2)


def test_nobody_to_match(spark):
    assert match_people(spark.createDataFrame([], SCHEMA)).count() == 0
    one = spark.createDataFrame([("a", *["X"] * 7)], SCHEMA)
    assert [tuple(r) for r in match_people(one).collect()] == [("a", "a")]
