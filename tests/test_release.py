"""De-identified claims: small groups are hidden, pseudonyms are stable and secret."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from claimflow.operators.release import SmallGroupError, hide_small_groups, require_groups
from claimflow.plans.feed_queries import patient_flatten
from claimflow.plans.release import release_claims, secret_table
from claimflow.plans.tables import silver_facts

SCHEMA = "patient_key string, age_band string, gender string, state string, billed_amount double"


def _groups(rows, *columns):
    found = defaultdict(set)
    for r in rows:
        found[tuple(r[c] for c in columns)].add(r["patient_key"])
    return found


def test_small_groups_lose_their_state_or_go(spark):
    rows = [(f"a{k}", "18-34", "male", "TX", 1.0) for k in range(3)] * 2       # large enough
    rows += [(f"b{k}", "18-34", "male", "NY", 2.0) for k in range(2)]          # small, together with the next
    rows += [("b0", "18-34", "male", "unknown", 3.0), ("c0", "18-34", "male", "CA", 3.0)]
    rows += [("d0", "65+", "male", "TX", 4.0), ("b0", "65+", "male", "NY", 4.0)]  # two patients in all
    found = hide_small_groups(spark.createDataFrame(rows, SCHEMA), 3)
    assert sorted((r.patient_key, r.state, r.billed_amount) for r in found.where("state IS NOT NULL").collect()) == sorted(
        (f"a{k}", "TX", 1.0) for k in [0, 1, 2] * 2)
    assert sorted((r.patient_key, r.billed_amount) for r in found.where("state IS NULL").collect()) == [
        ("b0", 2.0), ("b0", 3.0), ("b1", 2.0), ("c0", 3.0)]
    require_groups(found, 3)
    with pytest.raises(SmallGroupError):
        require_groups(found, 4)
    require_groups(found.limit(0), 3)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_released_claims_name_nobody(spark, data_root, folder, tmp_path):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"{folder} tables are not present")
    silver, path = silver_facts(spark, data_dir), str(tmp_path / "secret")
    released = release_claims(silver, patient_flatten(spark, data_dir), path)
    rows = released.collect()
    assert all(len(keys) >= 11 for keys in _groups(rows, "age_band", "gender", "state").values())
    assert all(len(r.patient_key) == 64 for r in rows) and len(rows) <= silver.where("patient_id IS NOT NULL").count()
    secret = secret_table(spark, path).first()[0]
    assert secret == secret_table(spark, path).first()[0] and secret not in released._jdf.queryExecution().toString()
    again = release_claims(silver, patient_flatten(spark, data_dir), path)
    assert {r.patient_key for r in again.select("patient_key").distinct().collect()} == {r.patient_key for r in rows}
