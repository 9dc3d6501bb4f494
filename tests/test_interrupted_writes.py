"""A write that breaks off while stored data is being replaced loses nothing."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest

from claimflow.sinks import tables

SCHEMA = "k string, v int, y int"


class BrokenOff(Exception):
    pass


@pytest.fixture
def path(spark):
    return tempfile.mkdtemp(prefix="interrupted-", dir=spark.conf.get("spark.checkpoint.dir")) + "/t"


def _rows(spark, path):
    return sorted(tuple(r) for r in tables.read_table(spark, path, ["k", "v", "y"]).collect())


def _upsert(spark, path, *rows):
    tables.upsert_table(spark, spark.createDataFrame(rows, SCHEMA), path, ["k"], ["y"], ["k", "v", "y"])


def _breaks_off(monkeypatch, removed):
    """The next replacement removes stored data and then stops."""

    def stop(spark, path, plan):
        shutil.rmtree(os.path.join(path, removed))
        raise BrokenOff

    return monkeypatch.setattr(tables, "_put_in_place", stop)


def test_a_lost_partition_returns_with_the_next_upsert(spark, path, monkeypatch):
    _upsert(spark, path, ("a", 1, 2024), ("b", 1, 2024), ("c", 1, 2025), ("d", 1, 2023))
    with monkeypatch.context() as broken, pytest.raises(BrokenOff):
        _breaks_off(broken, "y=2024")
        _upsert(spark, path, ("a", 2, 2024), ("d", 2, 2024))
    assert _rows(spark, path) == [("c", 1, 2025), ("d", 1, 2023)]
    _upsert(spark, path, ("e", 3, 2025))
    assert _rows(spark, path) == [("a", 2, 2024), ("b", 1, 2024), ("c", 1, 2025), ("d", 2, 2024), ("e", 3, 2025)]
    assert not tables.finish_replacement(spark, path)


def test_a_lost_snapshot_returns(spark, path, monkeypatch):
    tables.overwrite_table(spark.createDataFrame([("a", 1, 1)], SCHEMA), path)
    with monkeypatch.context() as broken, pytest.raises(BrokenOff):
        _breaks_off(broken, "")
        tables.overwrite_table(spark.createDataFrame([("b", 2, 2)], SCHEMA), path)
    assert not tables.table_exists(spark, path)
    assert tables.finish_replacement(spark, path)
    assert _rows(spark, path) == [("b", 2, 2)]
    assert not tables.finish_replacement(spark, path)
    tables.overwrite_table(spark.createDataFrame([("c", 3, 3)], SCHEMA), path)
    assert _rows(spark, path) == [("c", 3, 3)]


def test_a_run_that_stops_before_its_mark_changes_nothing(spark, path, monkeypatch):
    _upsert(spark, path, ("a", 1, 2024))
    with monkeypatch.context() as broken, pytest.raises(BrokenOff):
        broken.setattr(tables, "_mark", lambda *_: (_ for _ in ()).throw(BrokenOff()))
        _upsert(spark, path, ("a", 2, 2024))
    assert _rows(spark, path) == [("a", 1, 2024)]
    assert not tables.finish_replacement(spark, path)
    _upsert(spark, path, ("b", 1, 2024))
    assert _rows(spark, path) == [("a", 1, 2024), ("b", 1, 2024)]
