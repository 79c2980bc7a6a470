"""Reference SQL of the table jobs, for DuckDB over the same tables registered as views.

Each ``sql/<job>.sql`` states in plain SQL what the job of that name returns with its
default parameters; the tests run both and compare the results row for row.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``."""
    return (resources.files("featherlake.jobs") / "sql" / f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    folder = resources.files("featherlake.jobs") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
