"""Provider components against a brute-force computation, with patients
both below and above the heavy-patient threshold."""

from __future__ import annotations

import itertools
import random

from claimflow.operators.networks import connected_components, provider_components, shared_patient_links


def _brute(incidences, min_shared=3):
    by_npi = {}
    for patient, npi in incidences:
        by_npi.setdefault(npi, set()).add(patient)
    parent = {n: n for n in by_npi}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in itertools.combinations(sorted(by_npi), 2):
        if len(by_npi[a] & by_npi[b]) >= min_shared:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    comp = {n: find(n) for n in by_npi}
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    return {n: (comp[n], sizes[comp[n]], len(by_npi[n])) for n in by_npi}


def _incidences(seed):
    rng = random.Random(seed)
    npis = [f"N{i:03d}" for i in range(40)]
    rows = set()
    for p in range(60):
        k = rng.choice([1, 2, 3, 4, 12, 15])
        for npi in rng.sample(npis, k):
            rows.add((f"P{p:03d}", npi))
    return sorted(rows)


def test_components_match_brute_force(spark):
    for seed in (1, 2):
        inc = _incidences(seed)
        df = spark.createDataFrame(inc, "patient_id string, provider_npi string")
        expected = _brute(inc)
        for heavy_after in (3, 64):
            nodes = df.select("provider_npi").distinct().withColumnRenamed("provider_npi", "node")
            comps = connected_components(nodes, shared_patient_links(df, 3, heavy_after)).collect()
            got = {r.node: r.component for r in comps}
            assert got == {n: v[0] for n, v in expected.items()}, (seed, heavy_after)


def test_provider_components_columns(spark):
    inc = _incidences(3)
    silver = spark.createDataFrame([(p, n) for p, n in inc] + [(None, "N999"), ("P999", None)],
                                   "patient_id string, provider_npi string")
    rows = {r.provider_npi: (r.component, r.component_size, r.patients)
            for r in provider_components(silver).collect()}
    assert rows == _brute(inc)
