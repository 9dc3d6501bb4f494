"""Parquet table writes with lakehouse semantics, using Spark writers only.

* ``write_partitioned``: a first load, replacing whatever the folder held.
* ``overwrite_table``: a snapshot (gold), rows and schema replaced.
* ``append_table``: append-only bronze; earlier loads are never modified.
* ``upsert_table``: merge a batch into a partitioned table by key.
* ``fold_in``: recompute the partitions that a batch belongs to.

The upsert rewrites only the partitions it touches: those of the updates and
those holding the old versions of updated keys; untouched partitions are never
read or rewritten. A partition that a merge leaves without rows is overwritten by
itself with nothing.

Spark removes old files before it moves new ones in, so a run that breaks off in
between would lose stored rows. Whatever replaces stored data is therefore written
in full to a folder beside the table first (``_<table>.replacement``), and then
marked as complete. Only then is stored data replaced. If the run breaks off, every
later write to the table, or a call of ``finish_replacement``, starts by repeating the
replacement from that folder. Before the mark nothing was replaced, and the rest of a
broken run is ignored. A table has a single writer at a time. Readers may see the
replacement of several partitions half done.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimflow.operators.dedup import latest_per_key
from claimflow.session import checkpoint_root


class DuplicateKeyError(ValueError):
    """The update batch holds a key more than once."""


def _hadoop_path(spark: SparkSession, path: str):
    """A path and its file system, which may be one that only Spark reaches."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds data files or partitions; a success marker
    alone, as an empty load leaves it, is no table yet."""
    hpath, fs = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return False
    return any(not s.getPath().getName().startswith(("_", ".")) for s in fs.listStatus(hpath))


def _writer(df: DataFrame, partition_by: Sequence[str]):
    if partition_by:
        # Rebalance on the partition columns: few, well-sized files per partition.
        return df.hint("rebalance", *partition_by).write.partitionBy(*partition_by)
    return df.write


def _replacement_folder(path: str) -> str:
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/_{name}.replacement"


def _stage(rows: DataFrame, path: str) -> DataFrame:
    """``rows``, stored in the replacement folder of the table at ``path``."""
    stored = f"{_replacement_folder(path)}/rows"
    rows.write.mode("overwrite").parquet(stored)
    return rows.sparkSession.read.schema(rows.schema).parquet(stored)


def _mark(spark: SparkSession, path: str, plan: dict | None) -> None:
    """Mark a replacement as complete, or with no plan as done."""
    mark, fs = _hadoop_path(spark, f"{_replacement_folder(path)}/complete")
    out = fs.create(mark, True)
    if plan is not None:
        out.write(json.dumps(plan).encode())
    out.close()


def _replace(staged: DataFrame, path: str, partition_by: Sequence[str], emptied: Sequence[str] | None) -> None:
    """Replace stored data by the ``staged`` rows: the whole table, or with ``emptied``
    (folders of partitions that lose all rows) only the partitions of ``staged`` and those."""
    spark = staged.sparkSession
    plan = {"schema": staged.schema.json(), "partition_by": list(partition_by), "emptied": emptied}
    _mark(spark, path, plan)
    _put_in_place(spark, path, plan)
    for made in ("complete", "rows"):
        hpath, fs = _hadoop_path(spark, f"{_replacement_folder(path)}/{made}")
        fs.delete(hpath, True)


def _put_in_place(spark: SparkSession, path: str, plan: dict) -> None:
    """Carry out a complete replacement. Doing it again gives the same table."""
    rows = spark.read.schema(StructType.fromJson(json.loads(plan["schema"]))).parquet(f"{_replacement_folder(path)}/rows")
    whole = plan["emptied"] is None
    if whole or not rows.isEmpty():
        (_writer(rows, plan["partition_by"]).mode("overwrite")
         .option("partitionOverwriteMode", "static" if whole else "dynamic").parquet(path))
    # Spark writes no file for a partitioned table without rows.
    nothing = rows.drop(*plan["partition_by"]).limit(0).withColumn("_none", F.lit(0))
    def empty(partition: str) -> None:
        nothing.write.partitionBy("_none").mode("overwrite").parquet(f"{path.rstrip('/')}/{partition}")

    # Each is a Spark job without tasks to speak of, so several run at a time.
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(empty, plan["emptied"] or ()))


def finish_replacement(spark: SparkSession, path: str) -> bool:
    """Complete what an earlier run began to replace in the table at ``path``.

    Every write does this first. A job that only reads the table calls it when the
    table's writer may have broken off. Returns whether there was anything to complete.
    """
    mark, fs = _hadoop_path(spark, f"{_replacement_folder(path)}/complete")
    if not fs.exists(mark):
        return False
    stream = fs.open(mark)
    text = bytes(stream.readAllBytes())
    stream.close()
    try:
        plan = json.loads(text)
    except ValueError:  # the run broke off before the mark was whole, or all is done
        return False
    _put_in_place(spark, path, plan)
    _mark(spark, path, None)
    return True


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """First load: write ``df`` partitioned, replacing the folder's content."""
    finish_replacement(df.sparkSession, path)
    if table_exists(df.sparkSession, path):
        _replace(_stage(df, path), path, partition_by, None)
    else:
        _writer(df, partition_by).mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)


def overwrite_table(df: DataFrame, path: str) -> None:
    """Replace a table's rows and schema (unpartitioned snapshot)."""
    write_partitioned(df, path, [])


def append_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows; existing files are never modified."""
    finish_replacement(df.sparkSession, path)
    _writer(df, partition_by).mode("append").parquet(path)


def read_table(spark: SparkSession, path: str, columns: Sequence[str] | None = None,
               merge_schema: bool = False, empty: StructType | None = None) -> DataFrame:
    """Read a table, restoring the declared column order (partition columns
    come back last from storage); columns beyond the declared ones follow. With
    ``empty``, a table that no load has filled yet reads as no rows of that schema."""
    if empty is not None and not table_exists(spark, path):
        return spark.createDataFrame([], empty)
    df = spark.read.option("mergeSchema", merge_schema).parquet(path)
    if columns is None:
        return df
    extra = [c for c in df.columns if c not in columns]
    return df.select(*[c for c in columns if c in df.columns], *extra)


def assert_unique_keys(updates: DataFrame, keys: Sequence[str]) -> None:
    """Raise DuplicateKeyError when a key occurs more than once."""
    dup = updates.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        shown = ", ".join(f"{k}={dup[0][k]!r}" for k in keys)
        raise DuplicateKeyError(f"update batch holds key {shown} more than once")


def merge_rows(target: DataFrame, updates: DataFrame, keys: Sequence[str],
               version_col: str | None = None) -> DataFrame:
    """Target rows and update rows reduced to one row per key.

    Without ``version_col`` an update always replaces the stored row. With
    it, a stored row is replaced only by a strictly newer version (NULL
    counts oldest), so replaying or reordering batches cannot regress a row.
    New update columns widen the result; target rows get NULL in them. A matched
    row keeps what it stored in columns that the updates lack.
    """
    kept = [c for c in target.columns if c not in updates.columns]
    if kept:
        updates = updates.join(target.select(*keys, *kept), list(keys), "left")
    side = "_merge_side"
    both = target.withColumn(side, F.lit(0)).unionByName(updates.withColumn(side, F.lit(1)),
                                                         allowMissingColumns=True)
    if version_col is None:
        winner = latest_per_key(both, keys, F.col(side), tie_breakers=[])
    else:
        order = F.col(version_col)
        ranked = both.withColumn("_merge_rank", F.struct(order.isNotNull().alias("has"), order.alias("v"),
                                                         (-F.col(side)).alias("s")))
        winner = latest_per_key(ranked, keys, F.col("_merge_rank"), tie_breakers=[]).drop("_merge_rank")
    return winner.drop(side)


def upsert_table(spark: SparkSession, updates: DataFrame, path: str, keys: Sequence[str],
                 partition_by: Sequence[str], columns: Sequence[str] | None = None,
                 version_col: str | None = None, materialized: bool = False) -> str:
    """Merge ``updates`` into the partitioned table at ``path`` by ``keys``:
    matched rows replaced whole (or only by newer versions when
    ``version_col`` is set), new keys inserted, nothing deleted.

    Returns how the table was written: 'created' or 'partitions'.
    ``materialized`` says the caller already cut the batch's lineage.
    """
    checkpoint_root(spark)
    if not materialized:
        # Materialise the batch once: it is read by the key check, the
        # touched-partition list and the merge.
        updates = updates.checkpoint(eager=True)
    assert_unique_keys(updates, keys)
    finish_replacement(spark, path)
    if not table_exists(spark, path):
        if not updates.isEmpty():
            write_partitioned(updates.select(*(columns or updates.columns)), path, partition_by)
        return "created"
    target = read_table(spark, path, columns, merge_schema=True)
    update_keys = updates.select(*keys)
    touched = (
        updates.select(*partition_by)
        .unionByName(target.join(update_keys, list(keys), "left_semi").select(*partition_by))
        .distinct()
    )
    # The touched-partition list has at most one row per partition of the
    # table, so it is small enough to broadcast.
    target_touched = in_partitions(target, F.broadcast(touched), partition_by)
    merged = merge_rows(target_touched, updates, keys, version_col)
    if columns is not None:
        extra = [c for c in merged.columns if c not in columns]
        merged = merged.select(*[c for c in columns if c in merged.columns], *extra)
    return replace_partitions(spark, merged, path, partition_by, touched)


def replace_partitions(spark: SparkSession, rows: DataFrame, path: str, partition_by: Sequence[str],
                       touched: DataFrame) -> str:
    """Make each ``touched`` partition of the table at ``path`` hold exactly
    the matching ``rows``; other partitions stay as they are.

    ``rows`` is stored first, so the write never reads the partitions it
    replaces. Returns 'created' or 'partitions'.
    """
    finish_replacement(spark, path)
    if not table_exists(spark, path):
        # Nothing is stored that could be lost.
        write_partitioned(rows, path, partition_by)
        return "created"
    rows = _stage(rows, path)
    stored = spark.read.parquet(path).select(*partition_by).distinct()
    emptied = in_partitions(
        in_partitions(stored, F.broadcast(touched), partition_by), rows.select(*partition_by).distinct(), partition_by,
        "left_anti").select(*[F.col(c).cast("string") for c in partition_by]).collect()
    names = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    folders = ["/".join(names.getPartitionPathString(c, row[c]) for c in partition_by) for row in emptied]
    _replace(rows, path, partition_by, folders)
    return "partitions"


def fold_in(spark: SparkSession, updates: DataFrame, path: str, partition_by: Sequence[str],
            combine: Callable[[DataFrame], DataFrame], touched: DataFrame | None = None) -> None:
    """Load ``updates`` into a table whose partitions stand for themselves: each touched
    partition becomes ``combine`` of its stored rows and the updates together.

    A row's partition must follow from what identifies it, so that no other partition
    can hold an older version of it. A caller that knows the ``touched`` partitions saves
    a pass over the updates.
    """
    finish_replacement(spark, path)
    if not table_exists(spark, path):
        return write_partitioned(combine(updates), path, partition_by)
    stored = read_table(spark, path, updates.columns, merge_schema=True)
    if touched is None:
        touched = updates.select(*partition_by).distinct()
    elif in_partitions(stored.select(*partition_by), F.broadcast(touched), partition_by).isEmpty():
        return append_table(combine(updates), path, partition_by)
    together = in_partitions(stored, F.broadcast(touched), partition_by).unionByName(updates, allowMissingColumns=True)
    replace_partitions(spark, combine(together), path, partition_by, touched)


def expire_partitions(spark: SparkSession, path: str, column: str, first_kept: Column) -> DataFrame:
    """Empty every partition of the table at ``path`` whose ``column`` is before
    ``first_kept``. Files of other partitions, and of rows without a value, stay untouched.

    Returns the partitions that held rows before, with ``row_count`` and ``kept``.
    """
    finish_replacement(spark, path)
    stored = read_table(spark, path)
    kept = F.coalesce(F.col(column) >= first_kept, F.lit(True))
    checkpoint_root(spark)
    held = stored.groupBy(column).agg(F.count(F.lit(1)).alias("row_count")).withColumn("kept", kept).checkpoint(eager=True)
    replace_partitions(spark, stored.limit(0), path, [column], held.where("NOT kept").select(column))
    return held


def in_partitions(rows: DataFrame, partitions: DataFrame, partition_by: Sequence[str], how: str = "left_semi") -> DataFrame:
    """The ``rows`` in (or, with ``left_anti``, outside) the given partitions;
    NULL partition values match each other."""
    named = partitions.select(*[F.col(c).alias(f"_partition_{c}") for c in partition_by])
    return rows.join(named, [F.col(c).eqNullSafe(F.col(f"_partition_{c}")) for c in partition_by], how)
