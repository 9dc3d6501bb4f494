"""Bronze -> silver claim rules: typing, standardising, redaction, validity,
and the current version per claim.

The rules, in order:

* only records whose ``resource_type`` is exactly ``Claim`` are claims;
* the service date is parsed strictly as ``yyyy-MM-dd``, amounts as plain
  numbers (``NaN`` stays NaN) and the ingestion time as ISO text, bad text
  becoming NULL;
* ``claim_status`` is the status upper-cased (not trimmed), diagnosis and
  procedure codes are upper-cased and trimmed of spaces;
* ``is_denied`` is 1 when the status as sent is exactly ``DENIED``;
* patient responsibility is billed minus approved, a missing approved amount
  counting as 0;
* a valid claim has an id, billed > 0, a date and one of the four statuses;
* validity is tested before de-duplication, so an invalid resend never hides
  an older valid version;
* the current version is the valid row with the newest ingestion time;
* patient name and birth date are replaced by a constant token.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions.parse import strict_date, to_double, to_timestamp
from claimflow.operators.dedup import latest_per_key
from claimflow.schemas import CLAIM_STATUSES, SILVER_COLUMNS

REDACTED = "REDACTED"

#: Columns of a typed claim row, as the typing step reports them.
TYPED_COLUMNS = [
    "claim_id", "patient_id", "service_date", "service_year", "service_month",
    "claim_status", "is_denied", "diagnosis_code", "procedure_code",
    "billed_amount", "approved_amount", "patient_responsibility", "ingested_at",
]

#: Free text of a claim, at times several KB long.
DESCRIPTIONS = ("diagnosis_description", "procedure_description")


def only_claims(raw: DataFrame) -> DataFrame:
    """Records whose resource type is exactly 'Claim' (case matters)."""
    return raw.where(F.col("resource_type") == F.lit("Claim"))


def standardize_code(c: str | Column) -> Column:
    """Upper-case, then trim spaces."""
    c = F.col(c) if isinstance(c, str) else c
    return F.trim(F.upper(c))


def denial_flag(status: str | Column) -> Column:
    """1 when the status is exactly DENIED, else 0 (NULL included)."""
    status = F.col(status) if isinstance(status, str) else status
    return F.when(status == F.lit("DENIED"), F.lit(1)).otherwise(F.lit(0))


def patient_responsibility(billed: str | Column, approved: str | Column) -> Column:
    """Billed minus approved, a NULL approved amount counting as 0."""
    billed = F.col(billed) if isinstance(billed, str) else billed
    approved = F.col(approved) if isinstance(approved, str) else approved
    return billed - F.coalesce(approved, F.lit(0.0))


def cast_claims(raw: DataFrame, date_format: str = "yyyy-MM-dd", keep: Sequence[str] = ()) -> DataFrame:
    """Type and standardise every row, dropping none.

    Keeps the descriptive text columns (provider, descriptions, plan) beside
    the typed ones so that silver can be projected from the result, plus the
    ``keep`` columns unchanged at the end.
    """
    billed = to_double("billed_amount")
    approved = to_double("approved_amount")
    service_date = strict_date("service_date", date_format)
    return raw.select(
        F.col("id").alias("claim_id"),
        "patient_id",
        service_date.alias("service_date"),
        F.year(service_date).alias("service_year"),
        F.month(service_date).alias("service_month"),
        "provider_name",
        "provider_npi",
        standardize_code("diagnosis_code").alias("diagnosis_code"),
        "diagnosis_description",
        standardize_code("procedure_code").alias("procedure_code"),
        "procedure_description",
        F.upper("status").alias("claim_status"),
        denial_flag("status").alias("is_denied"),
        billed.alias("billed_amount"),
        approved.alias("approved_amount"),
        patient_responsibility(billed, approved).alias("patient_responsibility"),
        "insurance_plan",
        to_timestamp("_ingested_at").alias("ingested_at"),
        *keep,
    )


def claim_typing(raw: DataFrame) -> DataFrame:
    """The typed view of every bronze row, none dropped, repeats kept."""
    return cast_claims(raw).select(*TYPED_COLUMNS)


def validity_tests(typed: DataFrame | None = None) -> dict[str, Column]:
    """The silver validity tests by name; each is TRUE when the row passes.

    A NULL value fails every test it takes part in; NaN billed passes > 0.
    """
    return {
        "missing_id": F.col("claim_id").isNotNull(),
        "bad_billed_amount": F.coalesce(F.col("billed_amount") > F.lit(0.0), F.lit(False)),
        "bad_service_date": F.col("service_date").isNotNull(),
        "bad_status": F.coalesce(F.col("claim_status").isin(*CLAIM_STATUSES), F.lit(False)),
    }


def keep_valid(typed: DataFrame) -> DataFrame:
    """Rows passing every silver validity test."""
    passes = None
    for test in validity_tests().values():
        passes = test if passes is None else passes & test
    return typed.where(passes)


def redact(df: DataFrame, columns: Sequence[str] = ("patient_name", "patient_dob"), token: str = REDACTED) -> DataFrame:
    """Set personal columns to a constant token, adding them when absent."""
    return df.withColumns({c: F.lit(token) for c in columns})


def version_tie_breakers(typed: DataFrame) -> list[str]:
    """Columns that choose between versions of a claim with one ingestion time, the
    long descriptions last: they decide only between versions alike in all else."""
    columns = [c for c in typed.columns if c not in ("claim_id", "ingested_at")]
    return sorted(columns, key=lambda c: c in DESCRIPTIONS)


def finish_silver(typed: DataFrame) -> DataFrame:
    """Validity filter, newest valid version per claim, redaction and the
    silver projection, applied to rows typed by ``cast_claims``."""
    current = redact(latest_per_key(keep_valid(typed), ["claim_id"], "ingested_at", version_tie_breakers(typed)))
    return current.select([c for c in SILVER_COLUMNS if c in current.columns])


def claim_facts(bronze: DataFrame) -> DataFrame:
    """Silver without the two descriptions, which are then neither read nor
    shuffled. All other columns hold the same values as in silver."""
    return finish_silver(cast_claims(only_claims(bronze)).drop(*DESCRIPTIONS))


def clean_claims(bronze: DataFrame) -> DataFrame:
    """The whole bronze -> silver transform: one current, valid, redacted row
    per claim, in silver column order."""
    return finish_silver(cast_claims(only_claims(bronze)))
