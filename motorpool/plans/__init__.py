"""Ready-to-run jobs: each takes ``(spark, root)``, where ``root`` is the folder holding the
tables as ``<name>.parquet``, loads what it needs with the declared schemas and applies the
operators with the job's parameters (overridable by keyword).

``sql/<job>.sql`` holds, for jobs whose result can be stated in plain SQL, an independent
DuckDB statement of the same result over views named after the tables; the tests compare
the two.
"""

from __future__ import annotations

from importlib import resources


def oracle_sql(job: str) -> str:
    """The DuckDB statement of a job's result."""
    return resources.files("motorpool.plans").joinpath("sql", f"{job}.sql").read_text(encoding="utf-8")


def oracle_jobs() -> list[str]:
    folder = resources.files("motorpool.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
