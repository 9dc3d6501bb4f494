"""Upsert laws on a partitioned table: replace whole rows, insert new keys,
delete nothing, move rows between partitions, drop emptied partitions,
reject duplicate keys, and replay without change."""

from __future__ import annotations

import os
import tempfile

import pytest

from claimflow.sinks import tables
from claimflow.sinks.tables import DuplicateKeyError, read_table, upsert_table

COLUMNS = ["k", "v", "ts", "y", "m"]
SCHEMA = "k string, v string, ts long, y int, m int"


def _table(spark):
    return tempfile.mkdtemp(prefix="upsert-", dir=spark.conf.get("spark.checkpoint.dir")) + "/t"


def _rows(spark, path):
    return sorted(tuple(r) for r in read_table(spark, path, COLUMNS).collect())


def _partitions(path):
    return sorted(d for d in os.listdir(path) if d.startswith("y="))


def test_upsert_replaces_inserts_and_keeps(spark):
    path = _table(spark)
    target = spark.createDataFrame([("a", "old", 1, 2024, 1), ("b", "keep", 1, 2024, 1)], SCHEMA)
    assert upsert_table(spark, target, path, ["k"], ["y", "m"], COLUMNS) == "created"
    updates = spark.createDataFrame([("a", "new", 2, 2024, 1), ("c", "ins", 2, 2024, 2)], SCHEMA)
    upsert_table(spark, updates, path, ["k"], ["y", "m"], COLUMNS)
    assert _rows(spark, path) == [("a", "new", 2, 2024, 1), ("b", "keep", 1, 2024, 1), ("c", "ins", 2, 2024, 2)]
    upsert_table(spark, updates, path, ["k"], ["y", "m"], COLUMNS)
    assert _rows(spark, path) == [("a", "new", 2, 2024, 1), ("b", "keep", 1, 2024, 1), ("c", "ins", 2, 2024, 2)]


def test_moved_row_leaves_no_copy_and_empty_partition_disappears(spark):
    path = _table(spark)
    upsert_table(spark, spark.createDataFrame([("a", "x", 1, 2024, 1), ("b", "y", 1, 2024, 2)], SCHEMA),
                 path, ["k"], ["y", "m"], COLUMNS)
    mode = upsert_table(spark, spark.createDataFrame([("a", "x2", 2, 2024, 3)], SCHEMA),
                        path, ["k"], ["y", "m"], COLUMNS)
    assert mode == "partitions"
    assert _rows(spark, path) == [("a", "x2", 2, 2024, 3), ("b", "y", 1, 2024, 2)]
    assert not os.path.exists(os.path.join(path, "y=2024", "m=1")) or not [
        f for f in os.listdir(os.path.join(path, "y=2024", "m=1")) if f.endswith(".parquet")]


def test_update_touching_a_shared_partition_rewrites_only_touched(spark):
    path = _table(spark)
    upsert_table(spark, spark.createDataFrame([("a", "x", 1, 2024, 1), ("b", "y", 1, 2024, 1),
                                               ("c", "z", 1, 2024, 2)], SCHEMA), path, ["k"], ["y", "m"], COLUMNS)
    untouched = sorted(os.listdir(os.path.join(path, "y=2024", "m=2")))
    mode = upsert_table(spark, spark.createDataFrame([("a", "x2", 2, 2024, 3)], SCHEMA), path, ["k"], ["y", "m"],
                        COLUMNS)
    assert mode == "partitions"
    assert sorted(os.listdir(os.path.join(path, "y=2024", "m=2"))) == untouched
    assert _rows(spark, path) == [("a", "x2", 2, 2024, 3), ("b", "y", 1, 2024, 1), ("c", "z", 1, 2024, 2)]


def test_duplicate_update_keys_fail(spark):
    path = _table(spark)
    dup = spark.createDataFrame([("a", "1", 1, 2024, 1), ("a", "2", 2, 2024, 1)], SCHEMA)
    with pytest.raises(DuplicateKeyError):
        upsert_table(spark, dup, path, ["k"], ["y", "m"], COLUMNS)


def test_version_column_keeps_newer_rows(spark):
    path = _table(spark)
    upsert_table(spark, spark.createDataFrame([("a", "new", 5, 2024, 1), ("b", "nulltime", None, 2024, 1)], SCHEMA),
                 path, ["k"], ["y", "m"], COLUMNS, version_col="ts")
    stale = spark.createDataFrame([("a", "stale", 3, 2024, 1), ("b", "timed", 1, 2024, 1)], SCHEMA)
    upsert_table(spark, stale, path, ["k"], ["y", "m"], COLUMNS, version_col="ts")
    assert _rows(spark, path) == [("a", "new", 5, 2024, 1), ("b", "timed", 1, 2024, 1)]
    tie = spark.createDataFrame([("a", "tie", 5, 2024, 1), ("b", "nullagain", None, 2024, 1)], SCHEMA)
    upsert_table(spark, tie, path, ["k"], ["y", "m"], COLUMNS, version_col="ts")
    assert _rows(spark, path) == [("a", "new", 5, 2024, 1), ("b", "timed", 1, 2024, 1)]


def test_new_update_column_widens_the_table(spark):
    path = _table(spark)
    upsert_table(spark, spark.createDataFrame([("a", "x", 1, 2024, 1), ("b", "y", 1, 2024, 2)], SCHEMA),
                 path, ["k"], ["y", "m"], COLUMNS)
    wide = spark.createDataFrame([("a", "x2", 2, 2024, 1, "Y")], SCHEMA + ", flag string")
    upsert_table(spark, wide, path, ["k"], ["y", "m"], COLUMNS + ["flag"])
    rows = sorted(tuple(r) for r in read_table(spark, path, COLUMNS + ["flag"], merge_schema=True).collect())
    assert rows == [("a", "x2", 2, 2024, 1, "Y"), ("b", "y", 1, 2024, 2, None)]


def test_the_first_load_of_partitions_is_written_once(spark, monkeypatch):
    path, staged, stage = _table(spark), [], tables._stage
    monkeypatch.setattr(tables, "_stage", lambda *a: staged.append(1) or stage(*a))
    rows = spark.createDataFrame([("a", "x", 1, 2024, 1), ("b", "y", 1, 2024, 2)], SCHEMA)
    for mode, times in (("created", 0), ("partitions", 1)):
        assert tables.replace_partitions(spark, rows, path, ["y", "m"], rows.select("y", "m")) == mode
        assert len(staged) == times and _rows(spark, path) == [("a", "x", 1, 2024, 1), ("b", "y", 1, 2024, 2)]
