"""Analyst reports over silver claims.

All are declarative aggregations and windows. Windows only ever run over
already-aggregated rows (one per code and month, or per year and patient), or
are rank filters that Spark turns into a partial top-k before the shuffle, so
a hot diagnosis, provider or year never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimflow.functions.parse import pct, round_half_up
from claimflow.operators.quantiles import exact_quantile


def _month_index(year: str = "year", month: str = "month"):
    return F.col(year) * F.lit(12) + F.col(month) - F.lit(1)


def overall_denial_rate(silver: DataFrame) -> DataFrame:
    """Silver rows, denied rows and the denial rate (NULL when empty)."""
    return silver.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("is_denied") == 1).alias("denied_rows"),
    ).select("*", round_half_up(pct(F.col("denied_rows"), F.col("total_rows"))).alias("denial_rate_pct"))


def patient_claim_history(silver: DataFrame) -> DataFrame:
    """Per patient: claims, first and last service, providers, money, denials."""
    return silver.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("claims"),
        F.min("service_date").alias("first_service_date"),
        F.max("service_date").alias("last_service_date"),
        F.count_distinct("provider_npi").alias("providers"),
        F.sum("billed_amount").alias("total_billed"),
        F.sum("approved_amount").alias("total_approved"),
        F.sum("is_denied").cast("bigint").alias("denied_claims"),
    )


def top_patients_by_cost(silver: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` patients of each service year by billed total, ties kept.

    rank <= top over a year lets Spark keep only each split's local top
    before the shuffle, so a year's full patient list never sits in one task.
    """
    per_patient = (
        silver.where(F.col("patient_id").isNotNull() & ~F.isnan("billed_amount"))
        .groupBy("service_year", "patient_id")
        .agg(F.sum("billed_amount").alias("total_billed"), F.count(F.lit(1)).alias("claims"))
    )
    rank = F.rank().over(Window.partitionBy("service_year").orderBy(F.desc("total_billed")))
    return (
        per_patient.withColumn("rank", rank)
        .where(F.col("rank") <= top)
        .select("service_year", "patient_id", "total_billed", "claims", F.col("rank").cast("int"))
    )


def _code_months(silver: DataFrame) -> DataFrame:
    return (
        silver.where(F.col("diagnosis_code").isNotNull())
        .groupBy("diagnosis_code", F.year("service_date").alias("year"), F.month("service_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("claims"), F.sum("billed_amount").alias("month_billed"))
        .withColumn("_m", _month_index())
    )


def diagnosis_cost_rolling(silver: DataFrame) -> DataFrame:
    """Monthly cost per diagnosis with rolling three-calendar-month totals;
    months without claims count 0, so a gap is not skipped."""
    w = Window.partitionBy("diagnosis_code").orderBy("_m").rangeBetween(-2, 0)
    return _code_months(silver).select(
        "diagnosis_code", "year", "month", "claims", "month_billed",
        F.sum("claims").over(w).alias("rolling_3m_claims"),
        F.sum("month_billed").over(w).alias("rolling_3m_billed"),
    )


def month_over_month_cost(silver: DataFrame) -> DataFrame:
    """Billed cost per diagnosis and month against the immediately
    preceding calendar month."""
    w = Window.partitionBy("diagnosis_code").orderBy("_m").rangeBetween(-1, -1)
    months = _code_months(silver).select(
        "diagnosis_code", "year", "month", F.col("month_billed").alias("total_cost"),
        F.first("month_billed").over(w).alias("prev_cost"),
    )
    change = (F.col("total_cost") - F.col("prev_cost")) / F.col("prev_cost") * F.lit(100.0)
    return months.withColumn(
        "change_pct", F.when(F.col("prev_cost").isNotNull() & (F.col("prev_cost") != 0), change)
    )


def provider_denial_outliers(silver: DataFrame) -> DataFrame:
    """Each NPI's denial rate against the overall rate, with a binomial z-score."""
    per_npi = (
        silver.where(F.col("provider_npi").isNotNull())
        .groupBy("provider_npi")
        .agg(F.count(F.lit(1)).alias("claims"), F.sum("is_denied").cast("bigint").alias("denials"))
    )
    totals = per_npi.agg((F.sum("denials") / F.sum("claims") * F.lit(100.0)).alias("overall_rate"))
    p = F.col("overall_rate") / F.lit(100.0)
    expected = F.col("claims") * p
    z = (F.col("denials") - expected) / F.sqrt(expected * (F.lit(1.0) - p))
    return per_npi.select(
        "provider_npi", "claims", "denials",
        (F.col("denials") / F.col("claims") * F.lit(100.0)).alias("denial_rate"),
        totals.scalar().alias("overall_rate"),
    ).select(
        "*",
        (F.col("denial_rate") - F.col("overall_rate")).alias("excess_points"),
        F.when((p > 0) & (p < 1), z).alias("z_score"),
    )


def procedure_mix_by_provider(silver: DataFrame) -> DataFrame:
    """Claims and billing per NPI and procedure, with the procedure's share
    of the provider's claims."""
    mix = (
        silver.where(F.col("provider_npi").isNotNull())
        .groupBy("provider_npi", "procedure_code")
        .agg(F.count(F.lit(1)).alias("claims"), F.sum("billed_amount").alias("total_billed"))
    )
    provider_claims = F.sum("claims").over(Window.partitionBy("provider_npi"))
    return mix.withColumn("share_pct", F.col("claims") / provider_claims * F.lit(100.0))


def plan_denial_rates(silver: DataFrame) -> DataFrame:
    """Denial rate and approved share per plan and service month."""
    return silver.groupBy(
        "insurance_plan", F.year("service_date").alias("year"), F.month("service_date").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("claims"),
        F.sum("is_denied").cast("bigint").alias("denied"),
        F.sum("billed_amount").alias("total_billed"),
        F.sum("approved_amount").alias("total_approved"),
    ).select(
        "insurance_plan", "year", "month", "claims", "denied",
        round_half_up(pct(F.col("denied"), F.col("claims"))).alias("denial_rate_pct"),
        "total_billed", "total_approved",
        F.when(F.col("total_billed") != 0, F.col("total_approved") / F.col("total_billed")).alias("approved_share"),
    )


def top_diagnoses_per_month(silver: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` most frequent diagnosis codes of each month, ties kept."""
    counts = (
        silver.where(F.col("diagnosis_code").isNotNull())
        .groupBy(F.year("service_date").alias("year"), F.month("service_date").alias("month"), "diagnosis_code")
        .agg(F.count(F.lit(1)).alias("claim_count"), F.sum("billed_amount").alias("total_billed"))
    )
    rank = F.rank().over(Window.partitionBy("year", "month").orderBy(F.desc("claim_count")))
    return (
        counts.withColumn("rank", rank.cast("int"))
        .where(F.col("rank") <= top)
        .select("year", "month", "diagnosis_code", "claim_count", "rank", "total_billed")
    )


def late_arrival_profile(silver: DataFrame) -> DataFrame:
    """Claims per service month by days between service and ingestion."""
    lag = F.datediff(F.to_date("ingested_at"), F.col("service_date"))

    def bucket(cond):
        return F.count_if(cond)

    return (
        silver.select(F.year("service_date").alias("year"), F.month("service_date").alias("month"), lag.alias("lag"))
        .groupBy("year", "month")
        .agg(
            F.count(F.lit(1)).alias("claims"),
            bucket(F.col("lag") <= 1).alias("lag_0_1"),
            bucket(F.col("lag").between(2, 7)).alias("lag_2_7"),
            bucket(F.col("lag").between(8, 30)).alias("lag_8_30"),
            bucket(F.col("lag").between(31, 90)).alias("lag_31_90"),
            bucket(F.col("lag") > 90).alias("lag_over_90"),
            F.max("lag").cast("int").alias("max_lag_days"),
        )
    )


def approx_unique_patients(silver: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Exact claims and an estimate of distinct patients per NPI and month.

    The estimate is a DataSketches HLL sketch: it keeps exact coupon lists
    while a group is small (so small groups are counted exactly) and a
    2^lg_config_k-register HyperLogLog beyond that (relative standard error
    about 0.8% at 14). Sketches merge, so they can be kept per month and
    unioned over any range of history without rescanning claims.
    """
    return silver.groupBy(
        "provider_npi", F.year("service_date").alias("year"), F.month("service_date").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("claims"),
        F.hll_sketch_agg("patient_id", lg_config_k).alias("_sketch"),
    ).select(
        "provider_npi", "year", "month", "claims",
        # A merged sketch is read from its registers alone, so the estimate does
        # not depend on the order in which patients came.
        F.hll_sketch_estimate(F.hll_union("_sketch", "_sketch")).cast("double").alias("approx_patients"),
    )


def approx_billed_quantiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of billed per diagnosis (rank error at
    most n / accuracy); each value is one of the code's billed amounts."""
    q = F.percentile_approx("billed_amount", [0.5, 0.9, 0.99], accuracy)
    return (
        silver.where(F.col("diagnosis_code").isNotNull() & ~F.isnan("billed_amount"))
        .groupBy("diagnosis_code")
        .agg(F.count(F.lit(1)).alias("claims"), q.alias("_q"))
        .select("diagnosis_code", "claims", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])
    )


def high_cost_claims(silver: DataFrame, q: float = 0.99) -> DataFrame:
    """Claims billed strictly above their diagnosis code's nearest-rank
    ``q`` percentile (the value at position ceil(q x n), ascending).

    The percentile is exact but found from a sketch bracket
    (``quantiles.exact_quantile``), so a code holding a large share of all
    claims is never sorted in one task; the per-code thresholds (one row per
    code) are then joined back to the claims.
    """
    rows = silver.where(F.col("diagnosis_code").isNotNull() & ~F.isnan("billed_amount"))
    thresholds = exact_quantile(rows, ["diagnosis_code"], "billed_amount", q, "threshold").withColumnRenamed(
        "n", "code_claims")
    return (
        rows.join(thresholds, "diagnosis_code")
        .where(F.col("billed_amount") > F.col("threshold"))
        .select("claim_id", "diagnosis_code", "provider_npi", "billed_amount", "threshold", "code_claims")
    )


def gold_totals_reconciliation(silver: DataFrame, summary: DataFrame, trends: DataFrame) -> DataFrame:
    """Per silver month: claims and billed in silver and as the gold tables
    account for them; balanced when all agree (relative 1e-9)."""
    s = silver.groupBy(F.year("service_date").alias("year"), F.month("service_date").alias("month")).agg(
        F.count(F.lit(1)).alias("silver_claims"), F.sum("billed_amount").alias("silver_billed"))
    cs = summary.groupBy(F.year("service_month").alias("year"), F.month("service_month").alias("month")).agg(
        F.sum("claim_count").alias("summary_claims"), F.sum("total_billed").alias("summary_billed"))
    dt = trends.groupBy("year", "month").agg(
        F.sum("claim_count").alias("trends_claims"), F.sum("total_cost").alias("trends_billed"))
    joined = s.join(cs, ["year", "month"], "left").join(dt, ["year", "month"], "left")

    def agree(a, b):
        both_nan = F.isnan(a) & F.isnan(b)
        close = F.abs(a - b) <= F.lit(1e-9) * F.greatest(F.abs(a), F.abs(b))
        return F.coalesce(both_nan | (a == b) | close, a.isNull() & b.isNull())

    balanced = (
        F.coalesce((F.col("silver_claims") == F.col("summary_claims"))
                   & (F.col("silver_claims") == F.col("trends_claims")), F.lit(False))
        & agree(F.col("silver_billed"), F.col("summary_billed"))
        & agree(F.col("silver_billed"), F.col("trends_billed"))
    )
    return joined.select(
        "year", "month", "silver_claims", "summary_claims", "trends_claims",
        "silver_billed", "summary_billed", "trends_billed", balanced.alias("balanced"),
    )


def provider_cost_benchmark(silver: DataFrame) -> DataFrame:
    """What each provider billed against what all providers bill on average for the
    same diagnoses and procedures; an index above 1 marks a dearer provider.

    Claims are summed per provider and combination first, so the window over a
    combination holds one row per provider.
    """
    sums = silver.where(F.col("provider_npi").isNotNull() & ~F.isnan("billed_amount")).groupBy(
        "provider_npi", "diagnosis_code", "procedure_code").agg(
        F.count(F.lit(1)).alias("claims"), F.sum("billed_amount").alias("billed"))
    mix = Window.partitionBy("diagnosis_code", "procedure_code")
    mean = F.sum("billed").over(mix) / F.sum("claims").over(mix)
    return sums.withColumn("expected", F.col("claims") * mean).groupBy("provider_npi").agg(
        F.sum("claims").alias("claims"), F.sum("billed").alias("actual_billed"),
        F.sum("expected").alias("expected_billed")).withColumn(
        "cost_index", F.col("actual_billed") / F.col("expected_billed"))
