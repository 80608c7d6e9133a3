"""Reference implementations of the queries in DuckDB SQL.

The statements favour clarity over scalability, and the tests compare the Spark results against
them. They require the input tables as views with the same names and the time zone set to UTC.
"""

from __future__ import annotations

from importlib import resources

_SQL_FILES = resources.files(__name__)
_SHARED_CTES_NAME = "shared_terms"


def with_shared_ctes(query: str) -> str:
    """Build a complete statement by prepending the shared CTEs, such as ``lookup``, to ``query``."""
    ctes = (_SQL_FILES / f"{_SHARED_CTES_NAME}.sql").read_text(encoding="utf-8")
    return f"{ctes}\nSELECT * FROM (\n{query}\n)"


def load_statements() -> dict[str, str]:
    """Load the complete SQL statement for each query that has one, keyed by query name."""
    files = {
        file.name.removesuffix(".sql"): file
        for file in _SQL_FILES.iterdir()
        if file.name.endswith(".sql")
    }
    return {
        name: with_shared_ctes(files[name].read_text(encoding="utf-8"))
        for name in sorted(files.keys() - {_SHARED_CTES_NAME})
    }
