"""Reference SQL (DuckDB dialect) stating what each query returns, used to test the Spark jobs.

Each ``<query>.sql`` file holds the final SELECT of one query. Files may refer
to the shared common table expressions in ``_base.sql`` (valid landed rows, the
raw table, staged bars, returns, ...), which are prepended when a file uses
them. The tables are expected as views named after the landed tables.
"""

from __future__ import annotations

from importlib import resources

_PACKAGE = "pricepanel.operators.sql"


def _text(filename: str) -> str:
    return resources.files(_PACKAGE).joinpath(filename).read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(_PACKAGE).iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("_")
    )
