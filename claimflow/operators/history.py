"""Lineage of claim versions: time travel, change logs, partition moves,
rejects, resend rates and name conflicts across the bronze history."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow.functions.parse import pct, round_half_up, run_date_of, strict_date, to_double, to_timestamp
from claimflow.operators.claims import cast_claims, clean_claims, keep_valid, only_claims
from claimflow.schemas import CLAIM_RECORD_FIELDS, CLAIM_STATUSES
from claimflow.sinks.tables import replace_partitions

#: Business fields whose changes the claim change log reports, in order.
TRACKED_FIELDS = [
    "status", "service_date", "billed_amount", "approved_amount",
    "diagnosis_code", "procedure_code", "provider_npi", "insurance_plan",
]

#: Reasons a bronze row is rejected from silver, in report order.
REJECT_REASONS = ["not_a_claim", "missing_id", "bad_billed_amount", "bad_service_date", "bad_status"]


def layer_counts(layers: Mapping[str, DataFrame], removed_from: tuple[str, str] | None = None) -> DataFrame:
    """One row per layer with its row count; ``removed_pct`` on the second
    layer of ``removed_from`` is the share of the first layer's rows gone."""
    frames = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("layer"), "row_count")
              for name, df in layers.items()]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    removed = F.lit(None).cast("double")
    if removed_from:
        source, target = removed_from
        source_rows = F.max(F.when(F.col("layer") == source, F.col("row_count"))).over(Window.partitionBy())
        removed = F.when(
            F.col("layer") == target,
            round_half_up(pct(source_rows - F.col("row_count"), source_rows)),
        )
    return out.select("layer", "row_count", removed.alias("removed_pct"))


def silver_as_of(bronze: DataFrame, as_of: str) -> DataFrame:
    """Silver rebuilt from only the records ingested at or before ``as_of``;
    records without a parseable time are left out."""
    ts = to_timestamp("_ingested_at")
    return clean_claims(bronze.where(ts <= F.to_timestamp(F.lit(as_of))))


def version_changes(bronze: DataFrame) -> DataFrame:
    """For each pair of successive received versions of a claim, the tracked
    fields whose text changed.

    Versions are distinct records (file name ignored) with an id and a
    parseable time; a claim with two versions at the same time is left out,
    since their order is unknown.
    """
    fields = [c for c in CLAIM_RECORD_FIELDS if c != "source_file"]
    versions = (
        bronze.select(*fields).distinct()
        .withColumn("_ts", to_timestamp("_ingested_at"))
        .where(F.col("id").isNotNull() & F.col("_ts").isNotNull())
    )
    by_claim = Window.partitionBy("id")
    versions = versions.withColumn("_n", F.count(F.lit(1)).over(by_claim))
    ordered = Window.partitionBy("id").orderBy("_ts")
    prev = {c: F.lag(c).over(ordered) for c in TRACKED_FIELDS}
    changed = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(prev[c]), F.lit(c)) for c in TRACKED_FIELDS
    ]))
    pairs = versions.where(F.col("_n") >= 2).select(
        "id", "_n", "_ts",
        F.lag("_ts").over(ordered).alias("from_ingested_at"),
        changed.alias("changed_fields"),
        F.count(F.lit(1)).over(Window.partitionBy("id", "_ts")).alias("_same_time"),
    )
    tied = pairs.where(F.col("_same_time") > 1).select("id").distinct()
    return (
        pairs.where(F.col("from_ingested_at").isNotNull())
        .join(tied, "id", "left_anti")
        .select(F.col("id").alias("claim_id"), "from_ingested_at",
                F.col("_ts").alias("to_ingested_at"), "changed_fields")
    )


def partition_moves(bronze: DataFrame) -> DataFrame:
    """Claims whose current silver row sits in another service month than
    their first valid version, so stale partitions can be checked."""
    valid = keep_valid(cast_claims(only_claims(bronze))).where(F.col("ingested_at").isNotNull())
    oldest = F.min("ingested_at").over(Window.partitionBy("claim_id"))
    first = (
        valid.select("claim_id", "service_date", "ingested_at", oldest.alias("_oldest"))
        .where(F.col("ingested_at") == F.col("_oldest"))
        .groupBy("claim_id")
        .agg(F.min("service_date").alias("first_service_date"),
             F.max("service_date").alias("_last_of_first"),
             F.min("ingested_at").alias("first_ingested_at"))
        .where(F.col("first_service_date") == F.col("_last_of_first"))
    )
    current = clean_claims(bronze).select(
        "claim_id", F.col("service_date").alias("current_service_date"),
        F.col("ingested_at").alias("current_ingested_at"))
    def month(c: str) -> F.Column:
        return F.date_trunc("month", F.col(c))

    return (
        first.join(current, "claim_id")
        .where(month("first_service_date") != month("current_service_date"))
        .select("claim_id", "first_service_date", "current_service_date", "first_ingested_at", "current_ingested_at")
    )


def reject_reasons() -> F.Column:
    """The failed silver tests of a raw record, in report order."""
    billed = to_double("billed_amount")
    return F.array_compact(F.array(
        F.when(~F.coalesce(F.col("resource_type") == F.lit("Claim"), F.lit(False)), F.lit("not_a_claim")),
        F.when(F.col("id").isNull(), F.lit("missing_id")),
        F.when(~F.coalesce(billed > F.lit(0.0), F.lit(False)), F.lit("bad_billed_amount")),
        F.when(strict_date("service_date").isNull(), F.lit("bad_service_date")),
        F.when(~F.coalesce(F.upper("status").isin(*CLAIM_STATUSES), F.lit(False)), F.lit("bad_status")),
    ))


def rejects(bronze: DataFrame) -> DataFrame:
    """Every raw record that silver rejects, with the reasons; repeats kept."""
    return (
        bronze.select(*CLAIM_RECORD_FIELDS, reject_reasons().alias("reject_reasons"))
        .where(F.size("reject_reasons") > 0)
    )


def write_quarantine(spark: SparkSession, bronze: DataFrame, path: str) -> None:
    """Store every rejected record, with its reasons, in the quarantine table at
    ``path``, partitioned by the run date of its landing file. The run dates of
    ``bronze`` are replaced, so a rerun stores each record once."""
    day = run_date_of("source_file").alias("run_date")
    replace_partitions(spark, rejects(bronze).select("*", day), path, ["run_date"], bronze.select(day).distinct())


def rejects_by_reason(bronze: DataFrame) -> DataFrame:
    """Rejected records per landing day and reason (a record with several
    reasons counts once under each), with the day's records received."""
    with_day = bronze.select(run_date_of("source_file").alias("run_date"), reject_reasons().alias("_reasons"))
    received = with_day.groupBy("run_date").agg(F.count(F.lit(1)).alias("received"))
    reasons = (
        with_day.select("run_date", F.explode("_reasons").alias("reason"))
        .groupBy("run_date", "reason").agg(F.count(F.lit(1)).alias("rejected"))
    )
    return reasons.join(received, "run_date").select(
        "run_date", "reason", "rejected", "received",
        round_half_up(pct(F.col("rejected"), F.col("received"))).alias("rejected_pct"))


def canonical_provider_names(bronze: DataFrame) -> DataFrame:
    """One canonical name per NPI: the most frequent normal form of its
    reported names (ties to the smallest), with how many raw spellings it
    stands for. Forms are counted before ranking, so each NPI ranks only its
    few distinct forms."""
    named = bronze.where(F.col("provider_npi").isNotNull() & F.col("provider_name").isNotNull())
    forms = named.groupBy("provider_npi", normalise_name("provider_name").alias("canonical_name")).agg(
        F.count(F.lit(1)).alias("_rows"), F.count_distinct("provider_name").alias("_spellings"))
    per_npi = Window.partitionBy("provider_npi")
    ranked = Window.partitionBy("provider_npi").orderBy(F.desc("_rows"), F.asc("canonical_name"))
    return (
        forms.select("*", F.row_number().over(ranked).alias("_rank"),
                     F.sum("_spellings").over(per_npi).alias("raw_spellings"),
                     F.sum("_rows").over(per_npi).alias("claims"))
        .where(F.col("_rank") == 1)
        .select("provider_npi", "canonical_name", "raw_spellings", "claims")
    )


def duplicate_rates(bronze: DataFrame) -> DataFrame:
    """Per landing day: records received, exact repeats, distinct ids, ids
    already seen on an earlier day, and the repeat share.

    Records are compared by their SHA-256, so that no task holds whole records."""
    record = F.unhex(F.sha2(F.to_json(F.struct(*CLAIM_RECORD_FIELDS), {"ignoreNullFields": "false"}), 256))
    rows = bronze.select("id", run_date_of("source_file").alias("run_date"), record.alias("_record"))
    copies = rows.groupBy("run_date", "_record").agg(F.count(F.lit(1)).alias("_copies"))
    per_day = copies.groupBy("run_date").agg(
        F.sum("_copies").alias("received"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("exact_repeats"),
    )
    id_days = rows.where(F.col("id").isNotNull()).select("id", "run_date").distinct()
    first_day = F.min("run_date").over(Window.partitionBy("id"))
    ids = (
        id_days.withColumn("_first", first_day)
        .groupBy("run_date")
        .agg(F.count(F.lit(1)).alias("distinct_ids"),
             F.count_if(F.col("_first") < F.col("run_date")).alias("resent_ids"))
    )
    return (
        per_day.join(ids, "run_date", "left")
        .select(
            "run_date", "received", "exact_repeats",
            F.coalesce("distinct_ids", F.lit(0)).alias("distinct_ids"),
            F.coalesce("resent_ids", F.lit(0)).alias("resent_ids"),
        )
        .withColumn("repeat_pct", round_half_up(pct(F.col("exact_repeats") + F.col("resent_ids"), F.col("received"))))
    )


def normalise_name(c: str | F.Column) -> F.Column:
    """Trim spaces, collapse inner white space to one space, upper-case."""
    c = F.col(c) if isinstance(c, str) else c
    return F.upper(F.regexp_replace(F.trim(c), r"\s+", " "))


def provider_name_conflicts(bronze: DataFrame) -> DataFrame:
    """NPIs reported under more than one name, with the names and how many
    remain after normalising case and spaces."""
    named = bronze.where(F.col("provider_npi").isNotNull() & F.col("provider_name").isNotNull())
    names = named.groupBy("provider_npi", "provider_name").agg(F.count(F.lit(1)).alias("_rows"))
    return (
        names.groupBy("provider_npi")
        .agg(
            F.count(F.lit(1)).alias("raw_names"),
            F.count_distinct(normalise_name("provider_name")).alias("normal_names"),
            F.array_sort(F.collect_list("provider_name")).alias("names"),
            F.sum("_rows").alias("claims"),
        )
        .where(F.col("raw_names") > 1)
    )
