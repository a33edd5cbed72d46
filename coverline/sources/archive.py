"""Parse a single CSV archive of scraped records, of any size, tracking the source line of each record.

Columns are matched by header name, in any order, and strings are preserved verbatim. In addition to the 33 game fields,
the file may contain ``record_id``, ``game_id``, ``league_id`` and ``scraped_at``. If these are absent, the line number
is the record ID, date and teams identify the game, all rows share one league, and later lines supersede earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField

from coverline.functions import delimited
from coverline.functions.sql import with_columns
from coverline.operators.games import (
    GAME_COLUMNS,
    RECORD_PRECEDENCE,
    nullify_unplayed_stats,
    validate_records,
)
from coverline.operators.relational import top_n_per_key
from coverline.schema import SCRAPE_SCHEMA
from coverline.sources.text_files import BYTE_ORDER_MARK, TextFiles

_MISSING_COLUMN_DEFAULTS = {
    "record_id": "line_no",
    "league_id": "0L",
    "scraped_at": "TIMESTAMP_NTZ '1970-01-01'",
    "game_id": "xxhash64(league_id, game_date, home_team, away_team)",
}


def judge_records(archive: TextFiles) -> DataFrame:
    """Parse and validate each non-empty, non-header line. Invalid records have a ``reject_reason`` and the raw line."""
    cleaned_files = archive.described(
        header=f"trim(LEADING '{BYTE_ORDER_MARK}' FROM header)"
    )
    with_header = cleaned_files.described(names=delimited.parse_csv_fields("header"))
    lines_df = with_header.described(
        positions=delimited.find_column_indices("names", SCRAPE_SCHEMA.names),
        width="array_size(names)",
    ).lines()
    parsed_df = with_columns(
        lines_df.filter("line_no > 1 AND line NOT IN ('', header)"),
        {"fields": delimited.parse_csv_fields("line")},
    )
    validated_df = validate_records(
        with_columns(
            parsed_df, {field.name: _field_value_expr(field) for field in SCRAPE_SCHEMA}
        )
    )
    id_exprs = {
        name: f"IF({_field_position_expr(name)} < 0, {default}, {name})"
        for name, default in _MISSING_COLUMN_DEFAULTS.items()
    }
    reason_expr = f"""CASE
        WHEN fields IS NULL THEN 'unclosed_quote'
        WHEN NOT size(fields) <=> width THEN 'field_count'
        WHEN {" OR ".join(f"{name} IS NULL" for name in _MISSING_COLUMN_DEFAULTS)} THEN 'bad_identifier'
        ELSE reject_reason END"""
    return nullify_unplayed_stats(
        with_columns(
            with_columns(validated_df, id_exprs), {"reject_reason": reason_expr}
        )
    ).selectExpr(
        *GAME_COLUMNS,
        "scraped_at",
        "line_no",
        "reject_reason",
        "IF(reject_reason IS NULL, NULL, line) AS line",
    )


def deduplicate_games_with_lineage(validated_df: DataFrame) -> DataFrame:
    """Return the highest-precedence valid record for each game, with the first line number it appears on."""
    order_by = [*(f"{name} DESC" for name in RECORD_PRECEDENCE), "line_no"]
    deduplicated_df = top_n_per_key(
        validated_df.filter("reject_reason IS NULL"), ["game_id"], order_by, 1
    )
    return deduplicated_df.select(*GAME_COLUMNS, "scraped_at", "line_no")


def rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation, for quarantine."""
    return validated_df.filter("reject_reason IS NOT NULL").selectExpr(
        "line_no", "reject_reason AS reason", "line"
    )


def _field_position_expr(name: str) -> str:
    return f"positions[{SCRAPE_SCHEMA.names.index(name)}]"


def _field_value_expr(field: StructField) -> str:
    raw_expr = f"get(fields, {_field_position_expr(field.name)})"
    is_string = field.dataType == StringType()
    return (
        f"nullif({raw_expr}, '')"
        if is_string
        else f"try_cast({raw_expr} AS {field.dataType.simpleString()})"
    )
