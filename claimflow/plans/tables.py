"""Loading the raw tables and the layers derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimflow.operators.claims import claim_facts, clean_claims


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table of a data folder, stored as ``<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def claim_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze claim records as received."""
    return load(spark, data_dir, "claim_records")


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver claims computed from all bronze claim records."""
    return clean_claims(claim_records(spark, data_dir))


def silver_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver claims without descriptions, for reports that don't show them."""
    return claim_facts(claim_records(spark, data_dir))
