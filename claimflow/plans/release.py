"""The release of de-identified claims, and the secret behind its pseudonyms."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from claimflow.operators.release import coarse_claims, hide_small_groups, require_groups
from claimflow.session import work_dir
from claimflow.sinks.tables import table_exists


def secret_table(spark: SparkSession, path: str) -> DataFrame:
    """The one-row table that holds the secret, made on first use.

    Keep the folder readable to the release job alone. Whoever loses it can no
    longer give patients the same pseudonyms.
    """
    if not table_exists(spark, path):
        spark.createDataFrame([(secrets.token_hex(32),)], "secret string").write.parquet(path)
    return spark.read.schema("secret string").parquet(path)


def release_claims(silver: DataFrame, patients: DataFrame, secret_path: str, least: int = 11) -> DataFrame:
    """Store the claims that may be released, check them and return them.

    The secret is read by a subquery, so it stands in no query plan and no log.
    """
    spark, folder = silver.sparkSession, work_dir(silver.sparkSession, "claims-release")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    claims = stored(coarse_claims(silver, patients, secret_table(spark, secret_path).scalar()), "coarse")
    released = stored(hide_small_groups(claims, least), "released")
    require_groups(released, least)
    return released
