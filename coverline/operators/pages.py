"""Parse games from stored web pages.

A box-score page has its date and line score in ``div#content``, with the game notes and team statistics
embedded in HTML comments. Parsing runs row by row with Spark's built-in functions, before any shuffle, so
only the extracted fields are shuffled and a malformed page yields nulls instead of an error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from coverline.functions import boxscore, dates, markup, numbers
from coverline.functions.sql import array, with_columns, each, let, literal, struct
from coverline.operators.sides import explode_sides
from coverline.schema import (
    BOX_SCORE,
    GAME_FIELDS,
    SIDES,
    TABLE_SCHEMAS,
    get_box_score_field,
)

FETCHED = "http_status <=> 200 AND html IS NOT NULL"

# Maps each hidden table's ID to the div whose first HTML comment contains it.
HIDDEN_TABLES = {"team_stats": "all_team_stats", "game_info": "all_game_info"}

# Rows of the team statistics table, grouped by format: hyphenated numbers, conversion rates and compound text.
_NUMBER_ROWS = {
    2: ("rush_attempts", "rush_yards", "rush_touchdowns"),
    4: ("sacks", "sack_yards"),
    5: ("net_pass_yards",),
    6: ("total_yards",),
    8: ("turnovers",),
    9: ("penalties", "penalty_yards"),
}
_RATE_ROWS = {10: "third_rate", 11: "fourth_rate"}
_TEXT_ROWS = {3: "passing_line", 12: "clock"}
_STATISTIC_ROWS = 12

# The away side comes first, both among the line score's rows and among a statistic's cells.
_POSITION = {"away": 0, "home": 1}


def extract_commented_tables(
    fetches: DataFrame, div_ids: Sequence[str] = tuple(HIDDEN_TABLES.values())
) -> DataFrame:
    """Return ``page_id``, ``div_id`` and the ``markup`` in each div's first comment, skipping divs without one."""
    divs = array(
        struct(
            {
                "div_id": literal(div),
                "markup": markup.extract_first_comment("html", div),
            }
        )
        for div in div_ids
    )
    return (
        fetches.filter("html IS NOT NULL")
        .selectExpr("page_id", f"inline({divs})")
        .filter("markup IS NOT NULL")
    )


def extract_hidden_cells(fetches: DataFrame) -> DataFrame:
    """Extract the text of every body cell in the hidden tables, keyed by ``table_id``, ``row_no`` and ``cell_no``."""
    tables = array(
        struct({"table_id": literal(table_id), "body": _hidden_rows_expr(table_id)})
        for table_id in HIDDEN_TABLES
    )
    return (
        fetches.filter("html IS NOT NULL")
        .selectExpr("page_id", f"inline({tables})")
        .selectExpr("page_id", "table_id", "posexplode(body) AS (row_index, cells)")
        .selectExpr(
            "page_id",
            "table_id",
            "row_index + 1 AS row_no",
            "posexplode(cells) AS (cell_index, cell)",
        )
        .selectExpr(
            "page_id",
            "table_id",
            "row_no",
            "cell_index + 1 AS cell_no",
            f"{markup.text('cell')} AS cell_text",
        )
    )


def filter_box_score_fetches(fetches: DataFrame) -> DataFrame:
    """Return the successful fetches of box-score pages."""
    return fetches.filter(f"game_id IS NOT NULL AND {FETCHED}")


def with_header(fetches: DataFrame) -> DataFrame:
    """Add the date, teams and final scores, and the last two game notes as ``vegasline`` and ``overunder``."""
    sections_df = with_columns(
        fetches,
        {
            "_sections": markup.extract_child_divs(
                markup.split_div_fragments(
                    markup.strip_invisible_markup("html"), "content"
                )
            )
        },
    )
    metadata_div = f"get({markup.extract_child_divs('get(_sections, 1)')}, 2)"
    note_cells = f"flatten({_hidden_rows_expr('game_info')})"
    temp_columns = {
        "_date": markup.text(
            f"array_join(get({markup.extract_child_divs(metadata_div)}, 0), '')"
        ),
        "_line_score": markup.extract_table_rows("array_join(get(_sections, 2), '')"),
        "_notes": f"flatten({each(note_cells, markup.own_texts)})",
    }
    header_exprs = {"game_date": dates.parse_long_date("_date")}
    for side in SIDES:
        row = f"get(_line_score, {_POSITION[side]})"
        links = markup.extract_anchors(f"get({row}, 1)")
        last_cell = markup.text(f"try_element_at({row}, -1)")
        header_exprs[f"{side}_team"] = f"nullif({markup.text(f'get({links}, 0)')}, '')"
        header_exprs[f"{side}_score"] = let(
            last_cell, lambda text: numbers.whole_number(text, signed=False)
        )
    header_exprs["vegasline"] = "try_element_at(_notes, -2)"
    header_exprs["overunder"] = "IF(size(_notes) > 1, try_element_at(_notes, -1), NULL)"
    return with_columns(with_columns(sections_df, temp_columns), header_exprs).drop(
        "_sections", *temp_columns
    )


def parse_side_statistics(fetches: DataFrame) -> DataFrame:
    """Return one row of typed statistics per side for each page whose statistics table is complete."""
    complete_df = _with_statistic_cells(fetches).filter("_complete")
    stat_exprs = {side: _side_statistic_exprs(side) for side in SIDES}
    parsed_df = with_columns(
        complete_df,
        {
            f"{side}_{name}": expr
            for side in SIDES
            for name, expr in stat_exprs[side].items()
        },
    )
    return explode_sides(
        parsed_df,
        ["page_id"],
        lambda side: {name: f"{side}_{name}" for name in stat_exprs[side]},
    )


def with_game(fetches: DataFrame) -> DataFrame:
    """Add the 33 game fields, and a reject ``reason`` for box-score fetches that cannot be parsed into a game."""
    stat_exprs = {
        get_box_score_field(side, name): expr
        for side in SIDES
        for name, expr in _side_statistic_exprs(side).items()
    }
    reason_expr = f"""CASE
        WHEN game_id IS NULL THEN NULL
        WHEN NOT ({FETCHED}) THEN 'no_page'
        WHEN NOT _complete THEN 'no_team_stats'
        WHEN vegasline IS NULL THEN 'no_game_info'
        WHEN game_date IS NULL THEN 'bad_date'
        WHEN home_team IS NULL OR away_team IS NULL THEN 'no_team'
        WHEN home_score IS NULL OR away_score IS NULL THEN 'no_score' END"""
    parsed_df = with_columns(
        _with_statistic_cells(with_header(fetches)),
        {**stat_exprs, "reason": reason_expr},
    )
    return parsed_df.selectExpr(*fetches.columns, *GAME_FIELDS, "reason")


def validate_fetches(fetches: DataFrame) -> DataFrame:
    """Apply :func:`with_game` and add ``fetched``. Only rejected fetches retain their HTML, to keep the result small."""
    return with_columns(
        with_game(fetches),
        {"fetched": FETCHED, "html": "IF(reason IS NULL, NULL, html)"},
    )


def get_rejected_fetches(validated_fetches: DataFrame) -> DataFrame:
    """Return the fetches to quarantine, with their reject reason and HTML."""
    return validated_fetches.filter("reason IS NOT NULL").selectExpr(
        *TABLE_SCHEMAS["crawled_pages"].names, "reason"
    )


def get_valid_fetches(validated_fetches: DataFrame) -> DataFrame:
    """Return the fetches that were successfully parsed into a game."""
    return validated_fetches.filter("game_id IS NOT NULL AND reason IS NULL").drop(
        "http_status", "html", "fetched", "reason"
    )


def _hidden_rows_expr(table_id: str) -> str:
    return markup.extract_table_rows(
        markup.extract_first_comment("html", HIDDEN_TABLES[table_id]), table_id
    )


def _with_statistic_cells(fetches: DataFrame) -> DataFrame:
    cells_df = with_columns(
        fetches,
        {
            "_cells": each(
                _hidden_rows_expr("team_stats"), lambda row: each(row, markup.text)
            )
        },
    )
    complete_rows = f"filter(_cells, (row, index) -> index < {_STATISTIC_ROWS} AND size(row) >= {len(SIDES)})"
    return with_columns(
        cells_df, {"_complete": f"array_size({complete_rows}) <=> {_STATISTIC_ROWS}"}
    )


def _side_statistic_exprs(side: str) -> dict[str, str]:
    def cell_expr(row_no: int) -> str:
        return f"get(get(_cells, {row_no - 1}), {_POSITION[side]})"

    stat_exprs = {}
    for row_no, names in _NUMBER_ROWS.items():
        stat_exprs |= zip(
            names, boxscore.parse_hyphenated_ints(cell_expr(row_no), len(names))
        )
    stat_exprs |= {
        name: boxscore.conversion_rate(cell_expr(row_no))
        for row_no, name in _RATE_ROWS.items()
    }
    stat_exprs |= {
        name: f"nullif({cell_expr(row_no)}, '')" for row_no, name in _TEXT_ROWS.items()
    }
    return {name: expr for name, expr in stat_exprs.items() if name in BOX_SCORE}
