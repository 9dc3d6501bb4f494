"""Vectors as whole numbers, so that sums and inner products are exact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Entries stay below this size, so that inner products of up to 2,048
#: dimensions are exact in double precision.
LARGEST = 1 << 21


def integer_vectors(rows: DataFrame, scale: int = 256) -> DataFrame:
    """``rows`` with each entry of ``vector`` as floor(scale * entry), an int.

    Rows take no part if their vector is NULL or empty, if an entry is NULL, not
    finite or beyond ``LARGEST`` after scaling, or if the vector has another length
    than most have (on ties the longer counts).
    """
    scaled = F.transform("vector", lambda entry: entry.cast("double") * scale)
    usable = F.forall(scaled, lambda entry: F.coalesce(F.abs(entry) < LARGEST, F.lit(False)))
    whole = rows.where(F.col("vector").isNotNull() & (F.size("vector") > 0)).where(usable).withColumn(
        "vector", F.transform(scaled, lambda entry: F.floor(entry).cast("int")))
    length = F.size("vector")
    common = whole.groupBy(length.alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return whole.where(length == (common["length"] if common else 0))
