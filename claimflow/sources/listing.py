"""The landing-zone listing: which files arrived, when, and how big.

Only the listing (path, size, modification time) is read, never file
contents: the ``binaryFile`` source prunes its content column when only these
are selected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow.functions.parse import file_name_of, relative_to, run_date_of, strict_date

#: Landing sub-folders of each feed.
SOURCE_FOLDERS = {
    "fhir_claims": "landing/fhir/claims/",
    "fhir_patients": "landing/fhir/patients/",
    "hl7": "landing/hl7/",
    "lab_csv": "landing/lab/",
}
EMPTY_FILE_BYTES = 2


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List the files under ``root`` like a landing listing: path relative
    to root, source by folder, run date from the path, size and time. Spark's
    file index already skips hidden and marker files (names starting with
    '_' or '.'), so they never appear here."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*").load(root)
        .select("path", "length", "modificationTime")
    )
    rel = relative_to(F.col("path"), root)
    source = None
    for name, folder in SOURCE_FOLDERS.items():
        test = rel.startswith(folder)
        source = F.when(test, F.lit(name)) if source is None else source.when(test, F.lit(name))
    return files.select(
        rel.alias("path"), source.alias("source"),
        F.date_format(run_date_of(rel), "yyyy-MM-dd").alias("run_date"),
        "length", F.col("modificationTime").alias("modification_time"),
    )


def is_stray(source: str = "source", path: str = "path") -> F.Column:
    """A stray file: no known source, or a hidden or marker name."""
    name = file_name_of(path)
    return F.col(source).isNull() | name.startswith("_") | name.startswith(".")


def files_per_day(listing: DataFrame) -> DataFrame:
    """Non-stray files per run date and source: count, bytes, empty files."""
    return (
        listing.where(~is_stray())
        .groupBy(run_date_of("path").alias("run_date"), "source")
        .agg(
            F.count(F.lit(1)).alias("file_count"),
            F.sum("length").alias("total_bytes"),
            F.count_if(F.col("length") <= EMPTY_FILE_BYTES).alias("empty_files"),
        )
    )


class MissingInputFiles(RuntimeError):
    """A run date has none of the files a run needs."""


def require_files(listing: DataFrame, run_date: str, sources: tuple[str, ...] = ("fhir_claims", "hl7")) -> int:
    """Count the run date's files of ``sources``; raise naming the date when
    there are none."""
    found = (
        listing.where(~is_stray() & F.col("source").isin(*sources)
                      & (run_date_of("path") == F.to_date(F.lit(run_date))))
        .count()
    )
    if found == 0:
        raise MissingInputFiles(f"no {' or '.join(sources)} files landed for run date {run_date}")
    return found


def inventory(listing: DataFrame) -> DataFrame:
    """Per run date and source (strays under 'stray'): files, bytes, empty
    files, files that landed on a later day, and the last landing time."""
    run_date = F.coalesce(strict_date("run_date"), run_date_of("path"))
    source = F.when(is_stray(), F.lit("stray")).otherwise(F.col("source"))
    return listing.groupBy(run_date.alias("run_date"), source.alias("source")).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("length").alias("bytes"),
        F.count_if(F.col("length") <= EMPTY_FILE_BYTES).alias("empty_files"),
        F.count_if(F.to_date("modification_time") > run_date).alias("late_files"),
        F.max("modification_time").cast("timestamp").alias("last_modified"),
    )


def missing_days(listing: DataFrame, source: str = "fhir_claims") -> DataFrame:
    """Calendar days between the first and last landing day of ``source``
    with no file of it, and the days since the previous day that had one.

    The calendar is generated from the two end dates, so its size is the
    length of the landing period, not the number of files.
    """
    days = (
        listing.where((F.col("source") == F.lit(source)) & ~is_stray())
        .select(strict_date("run_date").alias("run_date")).distinct()
    )
    bounds = days.agg(F.min("run_date").alias("first"), F.max("run_date").alias("last"))
    calendar = bounds.select(F.explode(F.sequence("first", "last")).alias("run_date"))
    missing = calendar.join(days, "run_date", "left_anti")
    previous = (
        missing.withColumn("_missing", F.lit(True))
        .unionByName(days.withColumn("_missing", F.lit(False)))
        .withColumn(
            "_prev",
            F.max(F.when(~F.col("_missing"), F.col("run_date"))).over(
                Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, -1)),
        )
    )
    return previous.where("_missing").select(
        "run_date", F.datediff("run_date", "_prev").cast("int").alias("days_since_previous"))
