"""SQL expressions for game dates, seasons and weeks."""

from __future__ import annotations

import datetime as dt

from coverline.functions.numbers import extract_full_match
from coverline.functions.sql import array, literal

SEASON_START_MONTH = 8
MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
WEEKDAYS = ("MON", "TUE", "WED", "THU", "FRI", "SAT", "SUN")
WEEK_START = "TUE"

_YEAR = r"(?!0000)[0-9]{4}"
_ISO_DATE = rf"{_YEAR}-[0-9]{{2}}-[0-9]{{2}}"
_LONG_DATE = rf"\S++\s++({'|'.join(MONTHS)})\s++([0-9]{{1,2}}),\s++({_YEAR})"


def parse_iso_date(text: str) -> str:
    """Parse a strict ``YYYY-MM-DD`` date, returning null if invalid."""
    return f"try_cast({extract_full_match(text, _ISO_DATE)} AS DATE)"


def parse_long_date(text: str) -> str:
    """A real date written like ``Sunday Sep 14, 2008``, else null. The first word is not checked."""
    month, day, year = (
        extract_full_match(text, _LONG_DATE, group) for group in (1, 2, 3)
    )
    month_number = f"array_position({array(map(literal, MONTHS))}, {month})"
    return f"try_cast(concat({year}, '-', {month_number}, '-', {day}) AS DATE)"


def season(date: str) -> str:
    """Return the start year of the season containing ``date``."""
    return f"(year({date}) - IF(month({date}) < {SEASON_START_MONTH}, 1, 0))"


def get_season(date: dt.date) -> int:
    """Return the season's start year for a Python date, matching :func:`season`."""
    return date.year - (date.month < SEASON_START_MONTH)


def week_number(date: str, start_date: str, week_start: str = WEEK_START) -> str:
    """Return one plus the number of ``week_start`` days from ``start_date`` to ``date``, inclusive."""
    reference_monday = dt.date(1970, 1, 5)
    origin = literal(reference_monday + dt.timedelta(days=WEEKDAYS.index(week_start)))
    return f"int(1 + floor(datediff({date}, {origin}) / 7) - floor((datediff({start_date}, {origin}) - 1) / 7))"
