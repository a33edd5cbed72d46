"""Reference implementations of the jobs in plain DuckDB SQL over the raw tables. Tests compare each job with its query.

The files live in a ``sql`` directory next to their jobs and favour clarity over performance. A query can reference
another file by using its name as a table.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN|UNPIVOT)\s+(\w+)")


@cache
def _files() -> dict[str, str]:
    sql_dirs = (
        resources.files("coverline") / package / "sql"
        for package in ("plans", "streaming")
    )
    files = sorted(
        (file for sql_dir in sql_dirs for file in sql_dir.iterdir()),
        key=lambda file: file.name,
    )
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in files
        if file.name.endswith(".sql")
    }


def names() -> list[str]:
    """Return the names of all SQL statements."""
    return list(_files())


def build_statement(name: str) -> str:
    """Build a self-contained statement by prepending the named query's dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{_files()[cte_name]})"
        for cte_name in dict.fromkeys(_resolve_dependencies(name))
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    referenced_tables = [
        table
        for table in dict.fromkeys(_TABLE_REFERENCE_PATTERN.findall(_files()[name]))
        if table in _files()
    ]
    return [
        dependency
        for table in referenced_tables
        for dependency in _resolve_dependencies(table)
    ] + [name]
