"""The stored patient timeline, and reading one patient's part of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimflow.operators.timeline import number_events
from claimflow.session import work_dir
from claimflow.sinks.tables import read_table, write_partitioned

#: Folders of the table. A reader of one patient opens one of them.
BUCKETS = 64
COLUMNS = (StructType().add("patient_id", "string").add("event_no", "long").add("event_time", "timestamp")
           .add("source", "string").add("event_id", "string").add("event", "string").add("code", "string")
           .add("patient_bucket", "integer"))


def _bucket(patient_id: Column) -> Column:
    return F.pmod(F.xxhash64(patient_id), F.lit(BUCKETS)).cast("int")


def store_timeline(events: DataFrame, path: str) -> None:
    """Replace the timeline table at ``path`` by the numbered ``events``.

    Events are stored once before they are numbered, as they are read twice.
    """
    spark = events.sparkSession
    staged = f"{work_dir(spark, 'timeline')}/events"
    events.write.parquet(staged)
    numbered = number_events(spark.read.schema(events.schema).parquet(staged))
    write_partitioned(numbered.withColumn("patient_bucket", _bucket(F.col("patient_id"))), path, ["patient_bucket"])


def read_timeline(spark: SparkSession, path: str, patient_id: str | None = None) -> DataFrame:
    """The stored timeline of everyone, or of one patient from that patient's folder alone."""
    rows = read_table(spark, path, empty=COLUMNS)
    if patient_id is not None:
        rows = rows.where((F.col("patient_bucket") == _bucket(F.lit(patient_id))) & (F.col("patient_id") == patient_id))
    return rows.drop("patient_bucket")
