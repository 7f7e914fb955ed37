"""End-to-end jobs: each public function of (spark, base_dir) returns one result table.

Beside the job modules, ``<job>.sql`` files restate a job's result in plain
SQL (DuckDB dialect, tables as views under their names), as an independent
check of the Spark plan.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def sql_restatement_names() -> list[str]:
    """Jobs that have a SQL restatement."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def sql_restatement(name: str) -> str:
    """The SQL restatement of a job's result."""
    return (_HERE / f"{name}.sql").read_text()
