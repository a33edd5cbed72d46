"""Home and away game statistics: side-neutral columns, differentials and validation rules."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from coverline.functions import boxscore
from coverline.functions.sql import aggregate, array, with_columns, literal, struct
from coverline.schema import (
    COUNT_COLUMNS,
    FEATURE_TO_STATISTIC,
    FEATURES,
    OPPONENT,
    RATE_STATS,
    SIDES,
    STATISTICS,
    TEAM_SEASON,
    get_box_score_field,
)

MISSING_SENTINEL = -999999


def side_expressions(side: str) -> dict[str, str]:
    """Return SQL expressions over a game's fields for all raw and derived statistics of one side."""
    raw_stats = {
        stat: get_box_score_field(side, stat) for stat in (*COUNT_COLUMNS, *RATE_STATS)
    }
    passing = {
        stat: boxscore.parse_passing_stat(
            get_box_score_field(side, "passing_line"), stat
        )
        for stat in boxscore.PASSING_STATS
    }
    seconds, opponent_seconds = (
        boxscore.parse_clock_seconds(get_box_score_field(team, "clock"))
        for team in (side, OPPONENT[side])
    )
    return raw_stats | {
        "points_allowed": get_box_score_field(OPPONENT[side], "score"),
        "yards_allowed": get_box_score_field(OPPONENT[side], "total_yards"),
        "completions": passing["completions"],
        "pass_attempts": passing["attempts"],
        "gross_pass_yards": passing["yards"],
        "pass_touchdowns": passing["touchdowns"],
        "interceptions": passing["interceptions"],
        "poss_hours": f"{seconds} / 3600",
        "poss_share": boxscore.share_of_total(seconds, opponent_seconds),
        "yards_per_carry": f"try_divide({raw_stats['rush_yards']}, {raw_stats['rush_attempts']})",
        "yards_per_pass": f"try_divide({passing['yards']}, {passing['attempts']})",
    }


def side_columns(statistics: Sequence[str]) -> list[str]:
    """Return the ``home_`` and ``away_`` column names for the given statistics."""
    return [f"{side}_{name}" for name in statistics for side in SIDES]


def with_side_statistics(
    games_df: DataFrame, statistics: Sequence[str] = STATISTICS
) -> DataFrame:
    """Add ``home_<statistic>`` and ``away_<statistic>`` for each statistic."""
    exprs_by_side = {side: side_expressions(side) for side in SIDES}
    return with_columns(
        games_df,
        {
            f"{side}_{name}": exprs_by_side[side][name]
            for name in statistics
            for side in SIDES
        },
    )


def explode_sides(
    df: DataFrame,
    keep_cols: Sequence[str],
    build_columns: Callable[[str], Mapping[str, str]],
) -> DataFrame:
    """Explode each row into one row per side in a single scan, with ``keep_cols``, ``side`` and that side's columns."""
    side_structs = array(
        struct({"side": literal(side), **build_columns(side)}) for side in SIDES
    )
    return df.selectExpr(*keep_cols, f"inline({side_structs})")


def stack_sides(
    games_df: DataFrame,
    keep_cols: Sequence[str],
    statistics: Sequence[str] = STATISTICS,
) -> DataFrame:
    """Unpivot to one row per team and game, with ``team``, ``opponent`` and statistics under side-neutral names."""

    def build_columns(side: str) -> dict[str, str]:
        teams = {"team": f"{side}_team", "opponent": f"{OPPONENT[side]}_team"}
        return teams | {name: f"{side}_{name}" for name in statistics}

    return explode_sides(games_df, keep_cols, build_columns)


def teams_per_season(games_df: DataFrame) -> DataFrame:
    """Count each team's home and away games per league season."""
    sides_df = stack_sides(games_df, ["league_id", "season"], statistics=())
    return aggregate(
        sides_df,
        TEAM_SEASON,
        {f"{side}_games": f"count_if(side = '{side}')" for side in SIDES},
    )


def fill_missing(
    games_df: DataFrame, statistics: Sequence[str], value: int = MISSING_SENTINEL
) -> DataFrame:
    """Fill missing side statistics with a constant, as legacy training tables did before computing differentials."""
    return games_df.na.fill(value, side_columns(statistics))


def with_differentials(
    games_df: DataFrame, features: Sequence[str] = FEATURES, prefix: str = ""
) -> DataFrame:
    """Add each feature as ``home_<prefix><statistic>`` minus ``away_<prefix><statistic>``."""
    columns = {feature: prefix + FEATURE_TO_STATISTIC[feature] for feature in features}
    return with_columns(
        games_df,
        {
            feature: f"double(home_{name}) - away_{name}"
            for feature, name in columns.items()
        },
    )


def find_rule_violations(games_df: DataFrame) -> DataFrame:
    """Return one row per played game, side and violated rule; ``gap`` is reported minus computed yards."""
    statistics = (
        "total_yards",
        "rush_yards",
        "net_pass_yards",
        "gross_pass_yards",
        "sack_yards",
        "poss_hours",
        *RATE_STATS,
    )
    sides_df = stack_sides(
        with_side_statistics(games_df.filter("played"), statistics),
        ["game_id", "league_id"],
        statistics,
    )
    discrepancies = {
        "net_passing": "bigint(net_pass_yards) - gross_pass_yards + sack_yards",
        "total_yards": "bigint(total_yards) - net_pass_yards - rush_yards",
    }
    rules = {
        "passing_line": "gross_pass_yards IS NULL",
        "clock": "poss_hours IS NULL",
        **{rule: f"{discrepancy} <> 0" for rule, discrepancy in discrepancies.items()},
        "rate_range": " OR ".join(f"{rate} < 0 OR {rate} > 1" for rate in RATE_STATS),
    }
    checks = array(
        struct(
            {
                "rule": literal(rule),
                "broken": condition,
                "gap": discrepancies.get(rule, "bigint(NULL)"),
            }
        )
        for rule, condition in rules.items()
    )
    violations_df = sides_df.selectExpr(
        "game_id", "side", "league_id", "team", f"inline({checks})"
    ).filter("broken")
    return violations_df.select("game_id", "side", "rule", "league_id", "team", "gap")
