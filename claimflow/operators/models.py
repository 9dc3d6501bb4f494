"""Predictive and statistical scores over silver claims: denial risk,
diagnosis cost forecasts and billing anomaly scores.

All are distributed: the denial model is Spark ML logistic regression on
hashed features (no driver-side vocabulary, so the feature space does not
grow with the data); the forecast fits one least-squares trend per diagnosis
with SQL regression aggregates; the anomaly score compares each claim with
its peer group through mergeable mean and variance aggregates.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DECIDED = ["APPROVED", "DENIED", "ADJUSTED"]
RISK_FEATURES = ["provider_npi", "diagnosis_code", "procedure_code", "insurance_plan", "log_billed"]


def _risk_frame(silver: DataFrame) -> DataFrame:
    return silver.select(
        "claim_id", "claim_status", "provider_npi", "diagnosis_code", "procedure_code", "insurance_plan",
        "billed_amount", (F.col("claim_status") == "DENIED").cast("double").alias("label"),
        F.when(F.isnan("billed_amount"), F.lit(0.0)).otherwise(F.log1p("billed_amount")).alias("log_billed"),
    ).fillna("unknown", subset=["provider_npi", "diagnosis_code", "procedure_code", "insurance_plan"])


def denial_model(silver: DataFrame, num_features: int = 1 << 14, reg: float = 0.01, max_iter: int = 50):
    """Fit a denial-probability model on decided claims (approved, denied,
    adjusted); returns the fitted pipeline."""
    train = _risk_frame(silver).where(F.col("claim_status").isin(*DECIDED))
    hasher = FeatureHasher(inputCols=RISK_FEATURES, outputCol="features", numFeatures=num_features,
                           categoricalCols=RISK_FEATURES[:-1])
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=max_iter)
    return Pipeline(stages=[hasher, lr]).fit(train)


def score_denial_risk(model, claims: DataFrame) -> DataFrame:
    """Denial probability of each claim under ``model``."""
    scored = model.transform(_risk_frame(claims))
    return scored.select(
        "claim_id", "claim_status", "provider_npi", "diagnosis_code", "procedure_code", "insurance_plan",
        "billed_amount", vector_to_array("probability")[1].alias("denial_probability"),
    )


def denial_risk(silver: DataFrame) -> DataFrame:
    """Train on decided silver claims and score the pending ones."""
    model = denial_model(silver)
    return score_denial_risk(model, silver.where(F.col("claim_status") == F.lit("PENDING")))


def cost_forecast(silver: DataFrame, horizon: int = 3) -> DataFrame:
    """Next ``horizon`` months of claims and billed cost per diagnosis, from
    a least-squares linear trend over all calendar months since the first claim
    (months without claims count as zero), floored at zero. Claims billed NaN are
    counted but add no cost."""
    monthly = (
        silver.where(F.col("diagnosis_code").isNotNull())
        .groupBy("diagnosis_code", (F.year("service_date") * 12 + F.month("service_date") - 1).alias("m"))
        .agg(F.count(F.lit(1)).alias("claims"), F.coalesce(F.sum(F.when(~F.isnan("billed_amount"), F.col("billed_amount"))), F.lit(0.0)).alias("billed"))
    )
    first, last = monthly.agg(F.min("m"), F.max("m")).first()
    if last is None:
        return silver.sparkSession.createDataFrame(
            [], "diagnosis_code string, year int, month int, forecast_claims double, forecast_billed double, "
                "history_months int")
    codes = monthly.select("diagnosis_code").distinct()
    grid = codes.select("diagnosis_code", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("m"))
    filled = grid.join(monthly, ["diagnosis_code", "m"], "left").fillna(0, subset=["claims", "billed"])
    fits = filled.groupBy("diagnosis_code").agg(
        F.regr_slope("claims", "m").alias("_cs"), F.regr_intercept("claims", "m").alias("_ci"),
        F.regr_slope("billed", "m").alias("_bs"), F.regr_intercept("billed", "m").alias("_bi"),
        F.count_if(F.col("claims") > 0).cast("int").alias("history_months"),
    )
    ahead = fits.select("*", F.explode(F.sequence(F.lit(last + 1), F.lit(last + horizon))).alias("m"))
    return ahead.select(
        "diagnosis_code",
        F.floor(F.col("m") / 12).cast("int").alias("year"),
        (F.col("m") % 12 + 1).cast("int").alias("month"),
        F.greatest(F.lit(0.0), F.col("_ci") + F.col("_cs") * F.col("m")).alias("forecast_claims"),
        F.greatest(F.lit(0.0), F.col("_bi") + F.col("_bs") * F.col("m")).alias("forecast_billed"),
        "history_months",
    )


def billing_anomalies(silver: DataFrame, threshold: float = 3.0, min_peers: int = 5) -> DataFrame:
    """Per claim: z-score of its log billed amount among its peers, the provider's
    mean z-score, and a flag when the claim is more than ``threshold`` deviations
    out.

    Peers are the claims of one diagnosis and procedure; if fewer than
    ``min_peers`` of them differ in amount at all, those of the diagnosis, and else
    all claims. NULL codes are a code of their own. A claim billed NaN has no score.
    """
    rows = silver.withColumn("_log", F.when(~F.isnan("billed_amount"), F.log("billed_amount")))
    scored, groups = rows, []
    for number, keys in enumerate((["diagnosis_code", "procedure_code"], ["diagnosis_code"], [])):
        group = F.struct(F.count("_log").alias("claims"), F.avg("_log").alias("mean"), F.stddev_pop("_log").alias("sd"))
        peers = rows.groupBy(*[F.col(k).alias(f"_{number}_{k}") for k in keys]).agg(group.alias(f"_peers{number}"))
        if keys:
            scored = scored.join(peers, [F.col(k).eqNullSafe(F.col(f"_{number}_{k}")) for k in keys], "left")
        else:
            overall = peers.first()[0]
            scored = scored.withColumn(f"_peers{number}", F.struct(
                F.lit(overall.claims).alias("claims"), F.lit(overall.mean).alias("mean"), F.lit(overall.sd).alias("sd")))
        usable = (F.col(f"_peers{number}.claims") >= min_peers) & (F.col(f"_peers{number}.sd") > 0)
        groups.append(F.when(usable, F.col(f"_peers{number}")) if keys else F.col(f"_peers{number}"))
    z = F.when(F.col("_peers.sd") > 0, (F.col("_log") - F.col("_peers.mean")) / F.col("_peers.sd")).otherwise(
        F.when(F.col("_log").isNotNull(), 0.0))
    scored = scored.withColumn("_peers", F.coalesce(*groups)).withColumn("z_score", z)
    provider = scored.groupBy(F.col("provider_npi").alias("_npi")).agg(F.avg("z_score").alias("provider_mean_z"))
    return scored.join(provider, F.col("provider_npi").eqNullSafe(F.col("_npi")), "left").select(
        "claim_id", "provider_npi", "diagnosis_code", "procedure_code", "billed_amount",
        F.col("_peers.claims").alias("peer_claims"), F.exp("_peers.mean").alias("peer_typical_billed"), "z_score",
        "provider_mean_z", F.coalesce(F.abs("z_score") > threshold, F.lit(False)).alias("is_anomaly"),
    )
