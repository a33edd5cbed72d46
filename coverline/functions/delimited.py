"""SQL expressions for splitting delimited text into lines and fields."""

from __future__ import annotations

from collections.abc import Iterable

from coverline.functions.sql import array, each, literal

_LINE_END = literal(r"\r?\n")
_TRAILING_LINE_END = literal(r"\r?\n\z")
_FIRST_LINE = literal(r"(?s)\A(.*?)(?:\r?\n|\z)")
_CSV_FIELD = literal(r'\G((?:[^,"]++|"[^"]*+")*+),')
_QUOTED_FIELD = literal(r'\A *+"((?:[^"]++|"")*+)" *+\z')
_REGEX_SYMBOL = literal(r"([^A-Za-z0-9])")
_ESCAPED_SYMBOL = literal(r"\\$1")


def lines(text: str) -> str:
    """Split text on LF or CRLF. A trailing line ending does not produce an extra empty line."""
    return f"IF({text} = '', array(), split(regexp_replace({text}, {_TRAILING_LINE_END}, ''), {_LINE_END}))"


def extract_first_line(text: str) -> str:
    """Extract the first line, without its line ending."""
    return f"regexp_extract({text}, {_FIRST_LINE}, 1)"


def parse_csv_fields(line: str) -> str:
    """Split a CSV line into unquoted fields, returning null if its quotes are unbalanced."""
    unquoted = each(
        f"regexp_extract_all(concat({line}, ','), {_CSV_FIELD}, 1)", _unquote
    )
    quote_count = f"""(octet_length({line}) - octet_length(replace({line}, '"')))"""
    return f"""CASE WHEN NOT contains({line}, '"') THEN split({line}, ',') WHEN {quote_count} % 2 = 0 THEN {unquoted} END"""


def find_column_indices(header: str, columns: Iterable[str]) -> str:
    """Return the zero-based index of each column's first occurrence in the header array, or -1 if it is missing."""
    return f"transform({array(map(literal, columns))}, name -> int(array_position({header}, name)) - 1)"


def separator_pattern(separator: str) -> str:
    """Regex-escape a separator so that ``split`` matches it literally."""
    return f"regexp_replace({separator}, {_REGEX_SYMBOL}, {_ESCAPED_SYMBOL})"


def _unquote(field: str) -> str:
    content = f"""replace(regexp_extract({field}, {_QUOTED_FIELD}, 1), '""', '"')"""
    return f"""IF(contains({field}, '"') AND {field} RLIKE {_QUOTED_FIELD}, {content}, {field})"""
