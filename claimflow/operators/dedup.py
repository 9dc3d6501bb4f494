"""De-duplication: the newest version per key, or one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column | str,
    tie_breakers: Sequence[str] | None = None,
) -> DataFrame:
    """Keep, per key, the row with the largest ``order_by``; NULL ranks oldest.

    Ties on ``order_by`` are broken on the ``tie_breakers`` (by default every
    other column), so reruns on any partitioning keep the same row. The filter
    ``row_number() == 1`` lets Spark add a partial top-1 per key before the
    shuffle, so a hot key reaches the final task as one row per input split.
    """
    order = F.col(order_by) if isinstance(order_by, str) else order_by
    if tie_breakers is None:
        skip = set(keys) | ({order_by} if isinstance(order_by, str) else set())
        tie_breakers = [c for c in df.columns if c not in skip]
    window = Window.partitionBy(*keys).orderBy(
        order.desc_nulls_last(), *[F.col(c).desc_nulls_last() for c in tie_breakers]
    )
    rank = "_latest_rank"
    return df.withColumn(rank, F.row_number().over(window)).where(F.col(rank) == 1).drop(rank)


def distinct_on(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One whole row per distinct key combination (NULL equals NULL)."""
    return df.dropDuplicates(list(keys))
