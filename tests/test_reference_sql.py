"""Every query with reference SQL returns the same rows as that SQL."""

from __future__ import annotations

import os

import pytest

from claimflow.plans import claim_queries, feed_queries
from claimflow.plans.sql import available, reference_sql
from tests.compare import assert_same_rows, duck_rows, spark_rows


def _query(name: str):
    return getattr(claim_queries, name, None) or getattr(feed_queries, name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", available())
def test_query_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"{folder} tables are not present")
    expected = duck_rows(data_dir, reference_sql(name))
    actual = spark_rows(_query(name)(spark, data_dir))
    assert_same_rows(actual, expected)
