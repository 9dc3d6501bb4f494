"""Lenient parsers: bad text becomes NULL instead of failing the job.

Sources send every value as text. Spark's ANSI mode raises on a bad cast, so
every parser here uses the ``try_*`` forms behind a shape check, which also
rejects near misses that a lenient cast would accept ("2024-1-5", "1.5d").
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shapes accepted as they are sent.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
COMPACT_DATE = r"^[0-9]{8}$"
PLAIN_NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)$"
SQL_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?$"
HL7_TIMESTAMP = r"^[0-9]{14}$"

_DATE_SHAPES = {"yyyy-MM-dd": ISO_DATE, "yyyyMMdd": COMPACT_DATE}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(c: str | Column, fmt: str = "yyyy-MM-dd") -> Column:
    """Date from text in exactly ``fmt``; anything else, including impossible
    days such as 2024-02-30, is NULL."""
    c = _col(c)
    parsed = F.try_to_date(c, fmt)
    shape = _DATE_SHAPES.get(fmt)
    return F.when(c.rlike(shape), parsed) if shape else parsed


def to_double(c: str | Column) -> Column:
    """Double from a plain number ('NaN' included); thousands separators,
    units and free text give NULL."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_NUMBER) | (c == F.lit("NaN")), c.try_cast("double"))


def to_decimal_number(c: str | Column) -> Column:
    """Double from a plain decimal such as '4.5' or '-3'; '<0.5', 'POS' and
    empty text give NULL."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast("double"))


def to_timestamp(c: str | Column) -> Column:
    """Timestamp from ISO text (optional 'T', fraction and zone), else NULL."""
    return F.try_to_timestamp(_col(c))


def sql_datetime(c: str | Column) -> Column:
    """Timestamp from 'yyyy-MM-dd HH:mm:ss' with an optional fraction, else
    NULL (so 'MM/dd/yyyy HH:mm' is NULL)."""
    c = _col(c)
    return F.when(c.rlike(SQL_DATETIME), F.try_to_timestamp(c))


def hl7_timestamp(c: str | Column) -> Column:
    """Timestamp from HL7 'yyyyMMddHHmmss', else NULL."""
    c = _col(c)
    return F.when(c.rlike(HL7_TIMESTAMP), F.try_to_timestamp(c, F.lit("yyyyMMddHHmmss")))


def hl7_date(c: str | Column) -> Column:
    """Date from HL7 'yyyyMMdd', else NULL."""
    return strict_date(c, "yyyyMMdd")


def run_date_of(path: str | Column) -> Column:
    """The landing day encoded in a path as ``run_date=yyyy-MM-dd``."""
    text = F.regexp_extract(_col(path), r"run_date=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    return strict_date(F.nullif(text, F.lit("")))


def file_name_of(path: str | Column) -> Column:
    """The last component of a path."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)


def relative_to(file_path: str | Column, root: str | None) -> Column:
    """A file path or URI made relative to ``root`` (a path or URI)."""
    file_path = _col(file_path)
    if not root:
        return file_path
    tail = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:", "", root).strip("/")
    return F.regexp_replace(file_path, r"^.*?\Q" + tail + r"\E/", "")


def round_half_up(c: Column, scale: int = 2) -> Column:
    """Round half up on the decimal value, as reports show it."""
    return F.round(c, scale)


def pct(part: Column, whole: Column) -> Column:
    """part / whole x 100, NULL when whole is 0 or NULL."""
    # Multiplied first: 23 of 160 is exactly 14.375 and rounds up to 14.38.
    return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))
