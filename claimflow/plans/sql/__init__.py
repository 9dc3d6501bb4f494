"""Reference SQL (DuckDB dialect) stating what each exact query returns.

Tests run these over the raw tables, registered as views under their table
names, and compare the result with the Spark query. A file may use the
``silver`` relation; ``reference_sql`` then puts the silver definition in
front of it as common table expressions.
"""

from __future__ import annotations

from importlib import resources

_PRELUDE_USERS = ("silver", "typed_claims", "hl7", "labs_latest", "patients_current")


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and not p.name.startswith("_"))


def shared_relations() -> str:
    """Common table expressions (silver, parsed messages, typed labs and more)."""
    return _read("_prelude").strip()


def reference_sql(name: str) -> str:
    """The complete DuckDB query for ``name``."""
    body = _read(name).strip()
    return "WITH " + shared_relations() + "\n" + (body if body.startswith(",") else "SELECT * FROM (" + body + ")")
