"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<job>.sql`` file computes the result of the job of the same name
over the tables registered as views under their names. The test suite runs
both and compares; the Spark jobs never execute this SQL.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The SQL text of a job's reference query."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
