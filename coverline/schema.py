"""Shared definitions of table schemas, box-score fields, statistics and feature sets."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SIDES = ("home", "away")
OPPONENT = {"home": "away", "away": "home"}

LEAGUE_SEASON = ("league_id", "season")
TEAM_SEASON = (*LEAGUE_SEASON, "team")
TEAM_WEEK = (*TEAM_SEASON, "week")

# Map the side-neutral name of each box-score statistic to its (home, away) columns.
COUNT_COLUMNS = {
    "score": ("home_score", "away_score"),
    "total_yards": ("home_oyds", "away_oyds"),
    "rush_yards": ("home_rush", "away_rush"),
    "rush_attempts": ("hrush_att", "arush_att"),
    "net_pass_yards": ("home_pass", "away_pass"),
    "sacks": ("home_sack", "away_sack"),
    "sack_yards": ("hsack_yds", "asack_yds"),
    "turnovers": ("home_turn", "away_turn"),
    "penalties": ("home_pens", "away_pens"),
    "penalty_yards": ("hpens_yds", "apens_yds"),
}
RATE_STATS = {
    "third_rate": ("home_third", "away_third"),
    "fourth_rate": ("home_four", "away_four"),
}
COMPOSITE_STATS = {
    "passing_line": ("hpass_tot", "apass_tot"),
    "clock": ("home_poss", "away_poss"),
}
BOX_SCORE = COUNT_COLUMNS | RATE_STATS | COMPOSITE_STATS

COUNT_FIELDS = tuple(field for pair in COUNT_COLUMNS.values() for field in pair)
RATE_FIELDS = tuple(field for pair in RATE_STATS.values() for field in pair)
COMPOSITE_FIELDS = tuple(field for pair in COMPOSITE_STATS.values() for field in pair)
FIXTURE_FIELDS = ("game_date", "home_team", "away_team", "vegasline", "overunder")
RESULT_FIELDS = COUNT_FIELDS + RATE_FIELDS + COMPOSITE_FIELDS
GAME_FIELDS = FIXTURE_FIELDS + RESULT_FIELDS

STATISTICS = (
    "score",
    "total_yards",
    "rush_yards",
    "rush_attempts",
    "net_pass_yards",
    "gross_pass_yards",
    "pass_attempts",
    "sacks",
    "sack_yards",
    "turnovers",
    "penalties",
    "penalty_yards",
    "third_rate",
    "fourth_rate",
    "poss_share",
    "yards_per_carry",
    "yards_per_pass",
)

# Each feature is the home-minus-away differential of one statistic.
FEATURE_TO_STATISTIC = {
    "sack_diff": "sacks",
    "sack_ydiff": "sack_yards",
    "pens_diff": "penalty_yards",
    "poss_diff": "poss_share",
    "third_diff": "third_rate",
    "turn_diff": "turnovers",
    "pass_diff": "yards_per_pass",
    "rush_diff": "yards_per_carry",
    "fourth_diff": "fourth_rate",
    "yards_diff": "total_yards",
    "net_pass_diff": "net_pass_yards",
    "rush_yards_diff": "rush_yards",
    "rush_attempt_diff": "rush_attempts",
    "p_attempt_diff": "pass_attempts",
    "p_yards_diff": "gross_pass_yards",
}
FEATURES = tuple(FEATURE_TO_STATISTIC)

# Ordered feature sets: yards per play (EFF), raw yardage (RAW) and volume of play (VOL).
EFF8 = FEATURES[:8]
EFF9 = FEATURES[:9]
RAW8 = (*FEATURES[:6], "net_pass_diff", "rush_yards_diff")
VOL8 = (
    "rush_attempt_diff",
    "turn_diff",
    "yards_diff",
    "third_diff",
    "sack_diff",
    "sack_ydiff",
    "poss_diff",
    "p_attempt_diff",
)


def get_box_score_field(side: str, statistic: str) -> str:
    """Return the column for a side's box-score statistic, e.g. ``asack_yds`` for ``("away", "sack_yards")``."""
    return BOX_SCORE[statistic][SIDES.index(side)]


def get_required_statistics(features: Iterable[str]) -> tuple[str, ...]:
    """Return the side statistics required to compute the given features."""
    return tuple(FEATURE_TO_STATISTIC[feature] for feature in features)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_SCRAPED_FIELD_TYPES = {
    **dict.fromkeys(FIXTURE_FIELDS, StringType()),
    **dict.fromkeys(COUNT_FIELDS, IntegerType()),
    **dict.fromkeys(RATE_FIELDS, DoubleType()),
    **dict.fromkeys(COMPOSITE_FIELDS, StringType()),
}

GAME_RECORD_SCHEMA = _build_schema(**_SCRAPED_FIELD_TYPES)
GAME_EXPORT_SCHEMA = _build_schema(
    game_id=LongType(),
    league_id=LongType(),
    **_SCRAPED_FIELD_TYPES | {"game_date": DateType()},
)
LINE_EXPORT_SCHEMA = _build_schema(game_date=DateType(), home_line=DoubleType())

SCRAPE_SCHEMA = _build_schema(
    record_id=LongType(),
    game_id=LongType(),
    league_id=LongType(),
    scraped_at=TimestampNTZType(),
    **_SCRAPED_FIELD_TYPES,
)

TABLE_SCHEMAS = {
    "scraped_games": SCRAPE_SCHEMA,
    "paced_games": SCRAPE_SCHEMA,
    "crawled_pages": _build_schema(
        page_id=LongType(),
        league_id=LongType(),
        game_id=LongType(),
        url=StringType(),
        fetched_at=TimestampNTZType(),
        http_status=IntegerType(),
        html=StringType(),
    ),
    "game_files": _build_schema(
        file_id=LongType(),
        league_id=LongType(),
        file_name=StringType(),
        exported_at=TimestampNTZType(),
        file_text=StringType(),
    ),
    "forecasts": _build_schema(
        forecast_id=LongType(),
        game_id=LongType(),
        forecaster_id=LongType(),
        issued_at=TimestampNTZType(),
        home_prob=DoubleType(),
        home_margin=DoubleType(),
    ),
    "week_overrides": _build_schema(
        override_id=LongType(),
        league_id=LongType(),
        game_date=DateType(),
        week_no=IntegerType(),
    ),
    "feature_files": _build_schema(
        file_id=LongType(), field_sep=StringType(), file_text=StringType()
    ),
    "vector_files": _build_schema(
        file_id=LongType(),
        run_id=LongType(),
        vector_name=StringType(),
        file_text=StringType(),
    ),
    "stored_models": _build_schema(
        model_id=LongType(),
        model_name=StringType(),
        saved_at=TimestampNTZType(),
        intercept=DoubleType(),
        **{f"w_{feature}": DoubleType() for feature in EFF9},
    ),
}
