"""Reference SQL for the jobs, one ``<job>.sql`` file per job.

Each file states what its job returns in plain SQL over views named after the
stored tables (``quotes``, ``listings``, ``quote_lines``). The test suite runs
them in DuckDB and compares the rows with the Spark job's.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
