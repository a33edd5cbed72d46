"""SQL expressions for parsing compound box score fields: hyphenated stats, passing lines and possession clocks."""

from __future__ import annotations

from coverline.functions.numbers import INTEGER_PATTERN, extract_full_match

PASSING_STATS = ("completions", "attempts", "yards", "touchdowns", "interceptions")

_PASSING_LINE_PATTERN = (
    r"([0-9]{1,9})-([0-9]{1,9})-((?:-|neg)?[0-9]{1,9})-([0-9]{1,9})-([0-9]{1,9})"
)
_CLOCK_PATTERN = r"[0-9]{1,2}:[0-5][0-9]"


def parse_hyphenated_ints(text: str, count: int) -> list[str]:
    """Parse exactly ``count`` hyphen-separated integers, e.g. ``20--4-0`` as (20, -4, 0); all null if malformed."""
    pattern = "-".join([f"({INTEGER_PATTERN})"] * count)
    return [
        f"try_cast({extract_full_match(text, pattern, group)} AS INT)"
        for group in range(1, count + 1)
    ]


def conversion_rate(text: str) -> str:
    """Convert ``made-attempts`` to a ratio, returning null if there are no attempts."""
    made, attempts = parse_hyphenated_ints(text, 2)
    return f"try_divide({made}, {attempts})"


def parse_passing_stat(line: str, stat_name: str) -> str:
    """Extract one of the five stats from a passing line. Negative yardage may be written as ``-7`` or ``neg7``."""
    raw_value = extract_full_match(
        f"trim({line})", _PASSING_LINE_PATTERN, PASSING_STATS.index(stat_name) + 1
    )
    return f"try_cast(replace({raw_value}, 'neg', '-') AS INT)"


def parse_clock_seconds(clock: str) -> str:
    """Convert an ``MM:SS`` possession clock to seconds."""
    minutes, seconds = (
        f"try_cast(substring_index({clock}, ':', {index}) AS INT)" for index in (1, -1)
    )
    return f"IF({extract_full_match(f'trim({clock})', _CLOCK_PATTERN)} IS NULL, NULL, 60 * {minutes} + {seconds})"


def share_of_total(team_value: str, opponent_value: str) -> str:
    """Return a team's share of the combined total, or null if the total is zero."""
    return f"try_divide({team_value}, {team_value} + {opponent_value})"
