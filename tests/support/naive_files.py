"""Reference implementation of CSV export ingestion, parsing line by line with Python's ``csv`` module."""

import csv
import datetime as dt
import math
import re

from coverline.schema import COUNT_FIELDS, GAME_FIELDS, RATE_FIELDS, RESULT_FIELDS


def get_game_key(record):
    return (
        record["league_id"],
        record["game_date"],
        record["home_team"],
        record["away_team"],
    )


def validate_lines(files):
    """Yield one record per line with the file's columns, ``line_no``, ``kind`` and, if valid, the parsed game."""
    for file in files:
        lines = file["file_text"].replace("\r\n", "\n").split("\n")
        for line_no, line in enumerate(lines if lines[-1] else lines[:-1], start=1):
            game = None if line in ("", lines[0]) else _parse_game(lines[0], line)
            kind = (
                "empty"
                if not line
                else "header" if line == lines[0] else "valid" if game else "rejected"
            )
            yield file | (game or {}) | {"line_no": line_no, "kind": kind}


def deduplicate_lines(files):
    valid_records = [
        record for record in validate_lines(files) if record["kind"] == "valid"
    ]
    valid_records.sort(
        key=lambda record: (
            record["played"],
            record["exported_at"],
            record["file_id"],
            record["line_no"],
        )
    )
    return list({get_game_key(record): record for record in valid_records}.values())


def with_played_and_season(game):
    played = None not in (game["home_score"], game["away_score"]) and (
        game["home_poss"],
        game["away_poss"],
    ) != (
        "00:00",
        "00:00",
    )
    season = game["game_date"].year - (game["game_date"].month < 8)
    return (
        game
        | {"played": played, "season": season}
        | ({} if played else dict.fromkeys(RESULT_FIELDS))
    )


def _fields(line):
    # Temporarily replace embedded carriage returns, which csv.reader would treat as line terminators.
    return [
        value.replace("\0", "\r")
        for value in next(csv.reader([line.replace("\r", "\0")]))
    ]


def _parse_game(header, line):
    if line.count('"') % 2 or len(_fields(line)) != len(_fields(header)):
        return None
    raw_values = dict(zip(_fields(header), _fields(line)))
    game = {
        name: _parse_value(name, raw_values.get(name, "").strip(" "))
        for name in GAME_FIELDS
    }
    if (
        None in (game["game_date"], game["home_team"], game["away_team"])
        or game["home_team"] == game["away_team"]
    ):
        return None
    return with_played_and_season(game)


def _parse_value(name, text):
    try:
        if name == "game_date":
            return (
                dt.date.fromisoformat(text)
                if re.fullmatch(r"\d{4}-\d\d-\d\d", text)
                else None
            )
        if name in COUNT_FIELDS:
            return int(text) if re.fullmatch("-?[0-9]{1,9}", text) else None
        if name in RATE_FIELDS:
            return (
                float(text)
                if math.isfinite(float(text)) and text == text.strip()
                else None
            )
    except ValueError:
        return None
    return text or None
