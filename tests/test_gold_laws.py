"""Laws between layers on the landed tables: gold accounts for every silver
claim and dollar, silver keys are unique, and the layer counts agree."""

from __future__ import annotations

from claimflow.plans import claim_queries as cq


def test_gold_accounts_for_silver(spark, sf001):
    rows = cq.gold_totals_reconciliation(spark, sf001).collect()
    assert rows and all(r.balanced for r in rows)
    assert sum(r.silver_claims for r in rows) == cq.silver_claims(spark, sf001).count()


def test_silver_keys_are_unique_and_counts_agree(spark, sf001):
    silver = cq.silver_claims(spark, sf001)
    assert silver.select("claim_id").distinct().count() == silver.count()
    counts = {r.layer: r for r in cq.layer_row_counts(spark, sf001).collect()}
    assert counts["silver"].row_count == silver.count()
    assert counts["provider_scorecard"].row_count == cq.provider_scorecard(spark, sf001).count()
    removed = (counts["bronze"].row_count - counts["silver"].row_count) * 100 / counts["bronze"].row_count
    assert abs(counts["silver"].removed_pct - removed) <= 0.005
