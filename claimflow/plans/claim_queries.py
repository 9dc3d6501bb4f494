"""Named queries over claim records and the silver claims derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.operators import claim_reports as reports
from claimflow.operators import gold
from claimflow.operators.claims import (
    cast_claims,
    claim_typing as type_claims,
    clean_claims,
    finish_silver,
    keep_valid,
    only_claims,
)
from claimflow.functions.parse import to_timestamp
from claimflow.operators.dedup import distinct_on, latest_per_key
from claimflow.operators import care, development, history, models, networks
from claimflow.operators import quality
from claimflow.plans import jobs, repair, views
from claimflow.plans.tables import claim_records, silver, silver_facts
from claimflow.session import work_dir


def claim_typing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bronze claim row typed and standardised, none dropped."""
    return type_claims(claim_records(spark, data_dir))


def valid_claims_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed Claim rows passing the silver validity tests, repeats kept."""
    return keep_valid(type_claims(only_claims(claim_records(spark, data_dir))))


def claims_dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recently ingested version of every claim id, before validation."""
    raw = claim_records(spark, data_dir).where(F.col("id").isNotNull())
    return latest_per_key(raw, ["id"], to_timestamp("_ingested_at"))


def composite_key_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One whole row per (id, patient_id, service_date as sent)."""
    return distinct_on(claim_records(spark, data_dir), ["id", "patient_id", "service_date"])


def silver_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver: one current, valid, redacted row per claim."""
    return silver(spark, data_dir)


def claims_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.claims_summary(silver(spark, data_dir))


def provider_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.provider_scorecard(silver_facts(spark, data_dir))


def diagnosis_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.diagnosis_trends(silver(spark, data_dir))


def monthly_diagnosis_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.monthly_diagnosis_provider(silver_facts(spark, data_dir))


def overall_denial_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.overall_denial_rate(silver_facts(spark, data_dir))


def patient_claim_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.patient_claim_history(silver_facts(spark, data_dir))


def top_patients_by_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_patients_by_cost(silver_facts(spark, data_dir), 100)


def diagnosis_cost_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.diagnosis_cost_rolling(silver_facts(spark, data_dir))


def month_over_month_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.month_over_month_cost(silver_facts(spark, data_dir))


def provider_denial_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.provider_denial_outliers(silver_facts(spark, data_dir))


def procedure_mix_by_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.procedure_mix_by_provider(silver_facts(spark, data_dir))


def high_cost_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.high_cost_claims(silver(spark, data_dir), 0.99)


def provider_cost_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.provider_cost_benchmark(silver_facts(spark, data_dir))


def plan_denial_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.plan_denial_rates(silver_facts(spark, data_dir))


def top_diagnoses_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_diagnoses_per_month(silver_facts(spark, data_dir), 5)


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.late_arrival_profile(silver_facts(spark, data_dir))


def approx_unique_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_unique_patients(silver_facts(spark, data_dir))


def approx_billed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_billed_quantiles(silver_facts(spark, data_dir))


def gold_totals_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    s = silver(spark, data_dir)
    return reports.gold_totals_reconciliation(s, gold.claims_summary(s), gold.diagnosis_trends(s))


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per lakehouse layer and the share of bronze rows removed on the
    way to silver. Silver is stored once and all later layers read it."""
    bronze = only_claims(claim_records(spark, data_dir))
    path = f"{work_dir(spark, 'layers')}/silver"
    clean_claims(bronze).write.parquet(path)
    s = spark.read.parquet(path)
    return history.layer_counts(
        {
            "bronze": bronze,
            "silver": s,
            "claims_summary": gold.claims_summary(s),
            "provider_scorecard": gold.provider_scorecard(s),
            "diagnosis_trends": gold.diagnosis_trends(s),
        },
        removed_from=("bronze", "silver"),
    )


def claims_as_of(spark: SparkSession, data_dir: str, as_of: str = "2024-12-31T23:59:59.999999") -> DataFrame:
    """Silver as it stood at ``as_of``, from the records ingested by then."""
    return history.silver_as_of(claim_records(spark, data_dir), as_of)


def claim_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.version_changes(claim_records(spark, data_dir))


def partition_move_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.partition_moves(claim_records(spark, data_dir))


def claim_rejects_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.rejects(claim_records(spark, data_dir))


def duplicate_rate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.duplicate_rates(claim_records(spark, data_dir))


def provider_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.provider_name_conflicts(claim_records(spark, data_dir))


def typed_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed Claim rows before any filter: the bronze layer of the suite."""
    return cast_claims(only_claims(claim_records(spark, data_dir)))


def dq_critical_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.critical_checks(typed_bronze(spark, data_dir))


def _silver_rules(spark: SparkSession, data_dir: str, names: list[str]) -> DataFrame:
    rules = [r for r in quality.claims_suite() if r.name in names]
    return quality.evaluate(silver(spark, data_dir), rules)


def dq_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return _silver_rules(spark, data_dir, ["not_null:claim_id", "not_null:service_date"])


def dq_between(spark: SparkSession, data_dir: str) -> DataFrame:
    return _silver_rules(spark, data_dir, ["between:billed_amount"])


def dq_matches_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    return _silver_rules(spark, data_dir, ["regex:diagnosis_code"])


def dq_in_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return _silver_rules(spark, data_dir, ["in_set:claim_status"])


def dq_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return _silver_rules(spark, data_dir, ["row_count"])


def dq_suite_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six expectations on typed bronze and on silver, 12 rows."""
    bronze = typed_bronze(spark, data_dir)
    return quality.evaluate_layers({"bronze": bronze, "silver": finish_silver(bronze)}, quality.claims_suite())


def dq_score_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.score(quality.evaluate(silver(spark, data_dir), quality.claims_suite()))


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver job over all claim records into a new silver folder
    and return the table as stored."""
    path = work_dir(spark, "silver")
    jobs.run_silver(spark, f"{data_dir.rstrip('/')}/claim_records.parquet", path)
    return jobs.read_silver(spark, path)


def quarantine_repair_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims that come back into silver once a compact service date or a padded status
    is repaired, from the tables that the silver job stores."""
    silver_path, quarantine, repairs = (work_dir(spark, name) for name in ("silver", "quarantine", "repairs"))
    jobs.run_silver(spark, f"{data_dir.rstrip('/')}/claim_records.parquet", silver_path, quarantine_path=quarantine)
    return repair.repair_quarantine(spark, quarantine, silver_path, repairs)


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver, then rebuild all gold tables; one row per summary table
    with its stored row count."""
    silver_path = work_dir(spark, "silver")
    gold_root = work_dir(spark, "gold")
    jobs.run_silver(spark, f"{data_dir.rstrip('/')}/claim_records.parquet", silver_path)
    counts = jobs.run_gold(spark, silver_path, gold_root)
    return spark.createDataFrame([(name, counts[name]) for name in gold.SUMMARY_TABLES], "table_name string, row_count bigint")


def silver_partition_read(spark: SparkSession, data_dir: str, first: str = "2024-01",
                          last: str = "2024-03") -> DataFrame:
    """Store silver partitioned by service month, then read back only the
    months ``first`` to ``last``."""
    path = work_dir(spark, "silver")
    jobs.run_silver(spark, f"{data_dir.rstrip('/')}/claim_records.parquet", path)
    return jobs.read_silver_months(spark, path, first, last)


def provider_shared_patient_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider care networks: components of providers linked by at least
    three shared patients."""
    return networks.provider_components(silver(spark, data_dir), 3)


def denial_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denial probability of every pending claim, from a model trained on
    decided silver claims."""
    return models.denial_risk(silver(spark, data_dir))


def diagnosis_cost_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-month claim and cost forecast per diagnosis."""
    return models.cost_forecast(silver(spark, data_dir), 3)


def billing_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How unusual each claim's billed amount is among its peers."""
    return models.billing_anomalies(silver(spark, data_dir))


def gold_sql_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and gold, register them as SQL views, and answer an
    analyst question through SQL: rows per view."""
    silver_path = work_dir(spark, "silver")
    gold_root = work_dir(spark, "gold")
    jobs.run_silver(spark, f"{data_dir.rstrip('/')}/claim_records.parquet", silver_path)
    jobs.run_gold(spark, silver_path, gold_root)
    names = views.register_views(spark, silver_path, gold_root)
    return spark.sql(" UNION ALL ".join(
        f"SELECT '{n}' AS view_name, count(*) AS row_count FROM {n}" for n in names))


def claim_rejects_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected claim records per landing day and reason, for feed alerts."""
    return history.rejects_by_reason(claim_records(spark, data_dir))


def provider_name_canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    """One canonical provider name per NPI."""
    return history.canonical_provider_names(claim_records(spark, data_dir))


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's claims grouped into episodes of care."""
    return care.care_episodes(silver_facts(spark, data_dir), 30)


def diagnosis_comorbidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which diagnoses occur together in the same patients?"""
    return care.comorbidity(silver_facts(spark, data_dir))


def duplicate_billing_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Services billed under more than one claim id."""
    return care.duplicate_billing(silver_facts(spark, data_dir))


def claims_development_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each service month grew as late claims and corrections arrived."""
    return development.development_triangle(claim_records(spark, data_dir))


def unreported_claims_reserve(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many claims and how much billing are still to come?"""
    return development.unreported_reserve(claims_development_triangle(spark, data_dir))
