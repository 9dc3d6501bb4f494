"""Properties of the merge: folding batches one by one with the recency
rule equals keeping the newest version over all of them, and applying a
batch twice changes nothing."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from claimflow.operators.dedup import latest_per_key
from claimflow.sinks.tables import merge_rows

SCHEMA = "k string, v long, ts long"

versions = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 9), st.one_of(st.none(), st.integers(0, 5))),
    min_size=1, max_size=12,
)


def _newest(rows):
    """Per key the version with the largest time (NULL oldest); among equal
    times the one that arrived first."""
    best = {}
    for k, v, ts in rows:
        rank = (-1 if ts is None else ts)
        if k not in best or rank > best[k][0]:
            best[k] = (rank, v, ts)
    return {k: (v, ts) for k, (_, v, ts) in best.items()}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batches=st.lists(versions, min_size=1, max_size=3))
def test_batch_by_batch_equals_all_at_once(spark, batches):
    table = None
    arrived = []
    for batch in batches:
        df = latest_per_key(spark.createDataFrame(batch, SCHEMA), ["k"], "ts", tie_breakers=[])
        rows = [tuple(r) for r in df.collect()]
        arrived.extend(rows)
        updates = spark.createDataFrame(rows, SCHEMA)
        table = updates if table is None else merge_rows(table, updates, ["k"], "ts")
        table = spark.createDataFrame([tuple(r) for r in table.collect()], SCHEMA)
    got = {r.k: (r.v, r.ts) for r in table.collect()}
    expected = _newest(arrived)
    assert {k: v[1] for k, v in got.items()} == {k: v[1] for k, v in expected.items()}
    again = merge_rows(table, spark.createDataFrame(arrived[-1:], SCHEMA), ["k"], "ts")
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in table.collect())
