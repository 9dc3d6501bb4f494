"""Whitening of embeddings: uncorrelated components of unit variance.

The covariance is summed over all distinct vectors on the executors: first exact
sums, then products of centred entries, so nothing cancels. Only the matrix, as
large as the square of the dimensions, reaches the driver, which finds the
leading eigenvectors. The projection then runs where the vectors are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm.eigen import leading_eigenpairs
from claimflow.session import work_dir


@dataclass(frozen=True)
class Whitening:
    """A fitted projection: components are unit rows by falling variance."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def covariance(vectors: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Number, sums and covariance (divisor n) of a column ``vector`` of
    equally long arrays. Sums of whole numbers are exact."""
    totals = vectors.select(F.posexplode("vector")).groupBy("pos").agg(
        F.sum("col").alias("total"), F.count(F.lit(1)).alias("n")).orderBy("pos").collect()
    if not totals:
        return 0, np.empty(0, dtype=np.int64), np.empty((0, 0))
    n, sums = totals[0]["n"], np.array([row["total"] for row in totals])
    width, mean = len(sums), sums / n
    upper = np.triu_indices(width)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            centred = _matrix(batch.column(0), width) - mean
            total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array([total[upper]], pa.list_(pa.float64()))], names=["products"])

    cells = vectors.select("vector").mapInArrow(products, "products array<double>").select(
        F.posexplode("products")).groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").collect()
    matrix = np.zeros((width, width))
    matrix[upper] = [row["total"] / n for row in cells]
    return n, sums, matrix + np.triu(matrix, 1).T


def fit(vectors: DataFrame, components: int) -> Whitening:
    """Fit on the rows' ``vector`` (arrays of whole numbers, equally long).
    Components without variance are left out, so constant data give none."""
    n, sums, matrix = covariance(vectors)
    values, rows = leading_eigenpairs(matrix, components)
    total = float(np.trace(matrix))
    kept = values > len(matrix) * np.finfo(float).eps * total
    return Whitening(n, sums, rows[kept], values[kept], total)


def _deviation(offsets: np.ndarray) -> list[int | None]:
    """Exact sums of squares by row; None beyond the range of a long."""
    if offsets.size and offsets.shape[1] * float(np.abs(offsets).max()) ** 2 < 2 ** 62:
        return (offsets ** 2).sum(axis=1).tolist()
    exact = [sum(int(v) ** 2 for v in row) for row in offsets]
    return [v if v < 2 ** 63 else None for v in exact]


def project(model: Whitening, rows: DataFrame) -> DataFrame:
    """``rows`` (vec_id, vector) with ``whitened``, one value per component, and
    ``deviation``, the squared distance of n times the vector from the sums."""
    width = len(model.sums)
    mean, weights = model.sums / max(model.n, 1), (model.components / np.sqrt(model.variances)[:, None]).T

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = _matrix(batch.column(1), width).astype(np.int64)
            whitened = (whole - mean) @ weights
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(list(whitened), pa.list_(pa.float64())),
                 pa.array(_deviation(whole * model.n - model.sums), pa.int64())],
                names=["vec_id", "whitened", "deviation"])

    id_type = dict(rows.dtypes)["vec_id"]
    return rows.select("vec_id", "vector").mapInArrow(
        run, f"vec_id {id_type}, whitened array<double>, deviation long")


def whiten(rows: DataFrame, components: int) -> DataFrame:
    """Whiten the vectors of ``rows`` (vec_id and ``vector``, whole numbers of equal
    length, as ``vectors.integer_vectors`` gives them).

    Each distinct vector counts once in the fit, however often it occurs. Returns
    one row for each row and component: vec_id, component (from 1), n (distinct
    vectors), deviation, whitened, explained (the component's share of the variance)
    and identity_error (how far the whitened vectors' covariance is from the
    identity). Without rows, or if all vectors are equal, the result is empty.
    """
    spark = rows.sparkSession
    path = f"{work_dir(spark, 'whitening')}/distinct"
    rows.select("vector").distinct().write.parquet(path)
    distinct = spark.read.parquet(path)
    model = fit(distinct, components)
    error = 0.0
    if len(model.variances):
        white = project(model, distinct.select(F.lit(0).alias("vec_id"), "vector"))
        found = covariance(white.select(F.col("whitened").alias("vector")))[2]
        error = float(np.abs(found - np.eye(len(found))).max())
    explained = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances]).cast("array<double>")
    return project(model, rows).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))
