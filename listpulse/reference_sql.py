"""Reference SQL of the queries, for checking results with an independent engine.

Each query's SQL lives beside its code as ``<package>/sql/<query>.sql`` and is
written for DuckDB over the same tables registered as views under their names,
with the same default parameters as the jobs.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_FOLDERS = ("operators/sql", "plans/sql", "streaming/sql")


def reference_sql(query: str) -> str:
    for folder in _FOLDERS:
        path = _ROOT / folder / f"{query}.sql"
        if path.exists():
            return path.read_text()
    raise KeyError(query)


def queries_with_reference_sql() -> list[str]:
    return sorted(p.stem for folder in _FOLDERS for p in (_ROOT / folder).glob("*.sql"))
