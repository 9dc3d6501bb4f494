"""Order-insensitive comparison of query results with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
from pyspark.sql import DataFrame

TABLES = ("claim_records", "patient_records", "hl7_messages", "lab_results", "landed_files")


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def _key(row: tuple) -> str:
    return repr(tuple(_norm(v, 6) for v in row))


def assert_same_rows(left, right, rel: float = 1e-9) -> None:
    """Both results hold the same multiset of rows (floats within a relative
    ``rel``, NaN equal to NaN)."""
    lcols, lrows = left
    rcols, rrows = right
    assert lcols == rcols, f"columns differ: {lcols} vs {rcols}"
    assert len(lrows) == len(rrows), f"{len(lrows)} rows from the query, {len(rrows)} from the SQL"
    lsorted = sorted((tuple(_norm(v, 17) for v in r) for r in lrows), key=_key)
    rsorted = sorted((tuple(_norm(v, 17) for v in r) for r in rrows), key=_key)
    bad = [(a, b) for a, b in zip(lsorted, rsorted) if not _close(a, b, rel)]
    assert not bad, f"{len(bad)} differing rows, e.g. query {bad[0][0]} vs SQL {bad[0][1]}"
