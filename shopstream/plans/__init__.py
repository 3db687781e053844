"""Named jobs. Each takes a session and the folder holding the raw feeds and
returns its result as a DataFrame; ``run_*`` functions also write the job's
result tables and side outputs. Reference SQL (DuckDB dialect, one file per
job, over views named after the feeds) sits beside the modules and states
what each batch job returns; :func:`reference_sql` loads it."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of all jobs that have reference SQL."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
