"""Declarative data-quality rules, evaluated in one pass over a table.

A rule has a name and a violation predicate, or, for table-level rules, a
test of the row count. ``evaluate`` folds any number of rules into a single
aggregation (Spark pre-aggregates per split, so the cost is one scan and a
one-row shuffle) and reports one row per rule.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.schemas import CLAIM_STATUSES

#: ICD-10 shape: one capital, 2-3 digits, optionally a dot and 1-4 digits.
ICD10_PATTERN = r"^[A-Z][0-9]{2,3}(\.[0-9]{1,4})?\z"


@dataclass(frozen=True)
class Rule:
    """One expectation. ``violation`` marks a failing row; a table-level rule
    instead gives ``count_bounds`` for the number of rows."""

    name: str
    violation: Column | None = None
    count_bounds: tuple[int, int] | None = None


def not_null(column: str) -> Rule:
    """The column must be present."""
    return Rule(f"not_null:{column}", F.col(column).isNull())


def between(column: str, low: float, high: float) -> Rule:
    """Non-NULL values lie in [low, high]; NaN is outside."""
    c = F.col(column)
    return Rule(f"between:{column}", c.isNotNull() & (F.isnan(c) | ~c.between(low, high)))


def matches(column: str, pattern: str = ICD10_PATTERN) -> Rule:
    """Non-NULL values match the whole pattern."""
    c = F.col(column)
    return Rule(f"regex:{column}", c.isNotNull() & ~c.rlike(pattern))


def in_set(column: str, values: Sequence[str]) -> Rule:
    """Non-NULL values are exactly one of ``values``."""
    c = F.col(column)
    return Rule(f"in_set:{column}", c.isNotNull() & ~c.isin(*values))


def row_count_between(low: int, high: int) -> Rule:
    """The table holds between low and high rows, inclusive."""
    return Rule("row_count", count_bounds=(low, high))


def claims_suite() -> list[Rule]:
    """The six expectations declared for bronze and silver claims."""
    return [
        not_null("claim_id"),
        not_null("service_date"),
        between("billed_amount", 0, 1_000_000),
        matches("diagnosis_code"),
        in_set("claim_status", CLAIM_STATUSES),
        row_count_between(1_000, 10_000_000),
    ]


def evaluate(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per rule: rule, violations, total_rows, passed. All rules of
    the suite run in one aggregation over ``df``."""
    aggs = [F.count(F.lit(1)).alias("_total")]
    for i, rule in enumerate(rules):
        if rule.violation is not None:
            aggs.append(F.count_if(rule.violation).alias(f"_v{i}"))
    counts = df.agg(*aggs)
    total = F.col("_total")
    entries = []
    for i, rule in enumerate(rules):
        if rule.violation is not None:
            violations = F.col(f"_v{i}")
        else:
            low, high = rule.count_bounds
            violations = F.when(total.between(low, high), F.lit(0)).otherwise(F.lit(1)).cast("bigint")
        entries.append(F.struct(F.lit(rule.name).alias("rule"), violations.alias("violations")))
    return (
        counts.select(F.inline(F.array(*entries)), total.alias("total_rows"))
        .select("rule", "violations", "total_rows", (F.col("violations") == 0).alias("passed"))
    )


def evaluate_layers(layers: dict[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """``evaluate`` for several layers, with a leading ``layer`` column."""
    frames = [evaluate(df, rules).select(F.lit(name).alias("layer"), "*") for name, df in layers.items()]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def score(report: DataFrame, threshold: float = 90.0) -> DataFrame:
    """Percent of rules passed and whether the gate opens (at ``threshold``
    or above). The score counts rules, not rows."""
    return report.agg(
        F.count(F.lit(1)).cast("int").alias("rules_run"),
        F.count_if("passed").cast("int").alias("rules_passed"),
    ).select(
        "rules_run", "rules_passed",
        (F.col("rules_passed") * F.lit(100.0) / F.col("rules_run")).alias("score_pct"),
    ).select("*", F.coalesce(F.col("score_pct") >= F.lit(threshold), F.lit(False)).alias("gate_open"))


class QualityGateClosed(RuntimeError):
    """Raised when the quality score is below the gate threshold; ``run`` is what
    the run reports."""

    def __init__(self, run):
        super().__init__(f"quality gate closed at {run.dq_score:g} %")
        self.run = run


def critical_checks(typed: DataFrame) -> DataFrame:
    """The three checks that must hold before silver is written: no NULL
    claim ids, no NULL service dates, no billed amount <= 0 (NULL and NaN are
    not counted). One row per check."""
    checks = {
        "null_claim_ids": F.col("claim_id").isNull(),
        "null_service_dates": F.col("service_date").isNull(),
        "negative_amounts": F.col("billed_amount") <= F.lit(0.0),
    }
    counts = typed.agg(*[F.count_if(p).alias(n) for n, p in checks.items()])
    entries = [F.struct(F.lit(n).alias("check_name"), F.col(n).alias("violations")) for n in checks]
    return counts.select(F.inline(F.array(*entries))).select(
        "check_name", "violations", (F.col("violations") == 0).alias("passed")
    )


def assert_checks(report: DataFrame) -> None:
    """Raise one ValueError naming every failed check with its count."""
    failed = [r for r in report.collect() if not r["passed"]]
    if failed:
        detail = "; ".join(f"{r['check_name']}: {r['violations']} rows" for r in failed)
        raise ValueError(f"critical data-quality checks failed: {detail}")
