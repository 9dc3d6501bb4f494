"""SQL access to the lakehouse: silver and gold as named views."""

from __future__ import annotations

from pyspark.sql import SparkSession

from claimflow.operators.gold import GOLD_TABLES
from claimflow.plans.jobs import read_silver


def register_views(spark: SparkSession, silver_path: str, gold_root: str, prefix: str = "") -> list[str]:
    """Register ``silver_claims`` and every gold table as temporary views so
    analysts can query them with ``spark.sql``; returns the view names."""
    names = []
    read_silver(spark, silver_path).createOrReplaceTempView(f"{prefix}silver_claims")
    names.append(f"{prefix}silver_claims")
    for table in GOLD_TABLES:
        spark.read.parquet(f"{gold_root.rstrip('/')}/{table}").createOrReplaceTempView(f"{prefix}{table}")
        names.append(f"{prefix}{table}")
    return names
