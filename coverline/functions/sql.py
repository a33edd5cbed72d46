"""Helpers for building SQL expression strings and applying them to DataFrames."""

from __future__ import annotations

import datetime as dt
import itertools
import math
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

_variable_counter = itertools.count()


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int | float | dt.date | None) -> str:
    """Format a Python value as a SQL literal. Floats become doubles with no precision loss, never decimals."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, dt.datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    if isinstance(value, dt.date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, float):
        return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"
    return f"({value})"


def to_double(value: float | None) -> str:
    """Format a nullable Python number as a SQL double."""
    return f"double({literal(value)})"


def array(items: Iterable[str]) -> str:
    """Build an array from SQL expressions."""
    return f"array({', '.join(items)})"


def struct(fields: Mapping[str, str]) -> str:
    """Build a struct from a mapping of field names to SQL expressions."""
    return f"named_struct({', '.join(f'{literal(name)}, {value}' for name, value in fields.items())})"


def each(array_expr: str, body: Callable[[str], str]) -> str:
    """Apply ``body`` to each array element using ``transform``."""
    variable = f"item_{next(_variable_counter)}"
    return f"transform({array_expr}, {variable} -> {body(variable)})"


def let(value: str, body: Callable[[str], str]) -> str:
    """Apply ``body`` to an expensive ``value``, evaluating it once regardless of how often ``body`` references it."""
    return body(value) if value.isidentifier() else f"{each(array([value]), body)}[0]"


def to_named_columns(expressions: Mapping[str, str]) -> list[Column]:
    """Build aliased columns for ``select`` or ``agg`` from a mapping of names to SQL expressions."""
    return [
        expr(f"{expression} AS {quote(name)}")
        for name, expression in expressions.items()
    ]


def with_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns from a mapping of names to SQL expressions."""
    return df.withColumns(
        {name: expr(expression) for name, expression in expressions.items()}
    )


def aggregate(
    df: DataFrame, group_cols: Iterable[str], expressions: Mapping[str, str]
) -> DataFrame:
    """Group by ``group_cols`` and compute the named aggregate expressions."""
    return df.groupBy(*(expr(quote(name)) for name in group_cols)).agg(
        *to_named_columns(expressions)
    )
