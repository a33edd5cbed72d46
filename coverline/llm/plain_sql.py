"""Reference DuckDB SQL for selected corpus jobs. Tests compare each job's output with that of its SQL file."""

from __future__ import annotations

from importlib import resources


def get_job_sql(job_name: str) -> str:
    """Return the reference SQL for the given job."""
    return (resources.files(__package__) / "sql" / f"{job_name}.sql").read_text("utf-8")
