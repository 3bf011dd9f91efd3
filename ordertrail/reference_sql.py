"""Reference SQL kept beside the operators, for checking them with DuckDB.

Each ``<name>.sql`` file states, in DuckDB's dialect over the tables
registered as views under their own names, what the report of the same name
returns. The tests run both and compare.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_ROOT = Path(__file__).resolve().parent


@cache
def _index() -> dict[str, Path]:
    return {p.stem: p for p in _ROOT.rglob("*.sql")}


def names() -> list[str]:
    """Names of all reports that have reference SQL."""
    return sorted(_index())


def reference_sql(name: str) -> str:
    """The reference SQL text for report ``name``."""
    return _index()[name].read_text()
