"""SQL statements of query results.

Some queries have a plain-SQL statement of what they return, in a ``<query>.sql`` file beside
the code that computes it. The statements are written for DuckDB over the raw tables registered
under their names; the test suite compares each job with its statement.
"""

from __future__ import annotations

from importlib import resources

PACKAGES = ("cardspend.plans", "cardspend.streaming")


def _files():
    for pkg in PACKAGES:
        for p in resources.files(pkg).iterdir():
            if p.name.endswith(".sql"):
                yield p.name[: -len(".sql")], p


def reference_sql(name: str) -> str:
    """Text of the SQL statement of query ``name``."""
    for n, p in _files():
        if n == name:
            return p.read_text(encoding="utf-8")
    raise KeyError(name)


def reference_sql_names() -> list[str]:
    """Queries that have a SQL statement."""
    return sorted(n for n, _ in _files())
