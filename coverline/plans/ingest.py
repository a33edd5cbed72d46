"""Jobs that ingest games from scrapes and files, and export them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from coverline.functions.sql import with_columns, literal
from coverline.operators import calendar, games, maintenance
from coverline.operators.relational import with_row_number
from coverline.plans.inputs import (
    FIRST_PICK_WEEK,
    PICKS_START,
    load_games,
    load_overrides,
)
from coverline.sources import archive, exports, feature_files, game_files, vector_files
from coverline.sources.folders import Folder
from coverline.sources.store import TableStore
from coverline.sources.tables import read_table
from coverline.sources.text_files import read_text_files, load_files_from_table
from coverline.workspace import materialize, create_scratch_folder, stored

# A file archived in a table is stored as a single value, so its line numbers always fit in an int.
_LINE_NO_AS_INT = {"line_no": "int(line_no)"}


def clean_games(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean and deduplicate the raw scrapes into the typed games table (one row per game) used by all analysis.

    Publishes ``games``, partitioned by season, and ``rejected_records`` with a reason for each. Existing
    output rows are preserved, except for games that a scrape supersedes.
    """
    records = read_table(spark, data_dir, "scraped_games")
    store = TableStore(spark, output)
    store.quarantine_new(
        "rejected_records", games.rejected_records(records), ["record_id"]
    )
    maintenance.merge_scrape_folder(store, data_dir)
    store.commit()
    return store.read(maintenance.GAMES_TABLE).selectExpr(*games.GAME_COLUMNS)


def load_game_archive(
    spark: SparkSession,
    file: str,
    output: str | None = None,
    *,
    cutoff: dt.date = PICKS_START,
    first_week: int = FIRST_PICK_WEEK,
    calendar_dir: str | None = None,
) -> DataFrame:
    """Load one CSV file of scrapes of any size, record each game's source line, and export market lines for picks.

    Publishes ``games``, partitioned by season, ``rejected_lines`` with line number and reason, and ``market_lines``:
    the dated home lines from ``cutoff`` and ``first_week`` on. Concatenating its part files in name order gives one
    file sorted by date and game. Returns each game with its input ``line_no`` and, if exported, its
    ``export_line_no``. Manual week overrides are read from the data folder ``calendar_dir``.
    """
    if Folder(spark, file).is_folder():
        raise IsADirectoryError(f"{file} is a folder; load_game_folder reads those")
    store = TableStore(spark, output)
    validated_records = stored(archive.judge_records(read_text_files(spark, file)))
    store.quarantine("rejected_lines", archive.rejected_lines(validated_records))
    store.write_in_place(
        maintenance.GAMES_TABLE,
        archive.deduplicate_games_with_lineage(validated_records),
        split_by="season",
    )

    games_with_weeks = calendar.with_weeks(
        store.read(maintenance.GAMES_TABLE),
        load_overrides(spark, calendar_dir or store.root),
    )
    output_columns = (
        *games.GAME_COLUMNS[:8],
        "home_score",
        "away_score",
        "line_no",
        "week",
        "home_line",
    )
    games_with_lineage = stored(
        games.with_market(games_with_weeks).select(*output_columns)
    )
    games_to_pick = calendar.filter_from_week(
        games.filter_games_from(games_with_lineage, cutoff), first_week
    )
    exports.write_lines(games_to_pick, store.new_location("market_lines"))
    store.commit()
    export_line_numbers = with_row_number(
        games_to_pick.select(*exports.LINE_SORT_COLUMNS),
        exports.LINE_SORT_COLUMNS,
        "export_line_no",
    )
    # Games before the cutoff are never exported, so exclude them from the join to avoid shuffling them.
    recent_games = games.filter_games_from(games_with_lineage, cutoff).join(
        export_line_numbers.drop("game_date"), "game_id", "left"
    )
    return recent_games.unionByName(
        games_with_lineage.filter(f"game_date < {literal(cutoff)}"),
        allowMissingColumns=True,
    )


def load_game_folder(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    *,
    default_league: int = 0,
    names: DataFrame | None = None,
) -> DataFrame:
    """Upsert a CSV export of any size, or a folder of overlapping exports, into one typed games table.

    Publishes ``games``, partitioned by season, and ``rejected_lines`` with file, line number and reason. Both retain
    rows from earlier loads, and reloading the same files is idempotent. Quarantined lines identify their file by
    its path, or by its ``file_name`` in ``names``.
    """
    store = TableStore(spark, output)
    lines = materialize(
        game_files.validate_lines(
            game_files.identified(read_text_files(spark, folder), default_league)
        )
    )
    store.quarantine_new(
        "rejected_lines",
        game_files.rejected_lines(lines, names),
        ["file_id", "line_no", "line"],
    )
    maintenance.upsert_export_lines(store, lines)
    store.commit()
    return store.read(maintenance.GAMES_TABLE).drop("game_id", "exported_at")


def load_game_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Unpack the archived CSV exports to a folder and load them with ``load_game_folder``."""
    files = read_table(spark, data_dir, "game_files")
    folder = f"{create_scratch_folder(spark)}/exports"
    game_files.unpack_game_files(files, folder)
    return with_columns(
        load_game_folder(spark, folder, output, names=files), _LINE_NO_AS_INT
    )


def game_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every line of every archived CSV export, so that no game is silently dropped."""
    files = read_table(spark, data_dir, "game_files")
    return game_files.audit_lines(
        files, game_files.validate_lines(load_files_from_table(files))
    )


def export_games_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the games as CSV with and without headers, and return the round-tripped rows for each ``layout``.

    Publishes ``games_header`` and ``games_plain``.
    """
    store = TableStore(spark, output)
    layouts = {"header": True, "plain": False}
    games_df = materialize(load_games(spark, data_dir))
    for layout, header in layouts.items():
        exports.write_games(games_df, store.new_location(f"games_{layout}"), header)
    store.commit()
    header_df, plain_df = (
        exports.read_games(spark, store.location(f"games_{layout}"), header).selectExpr(
            f"'{layout}' AS layout", "*"
        )
        for layout, header in layouts.items()
    )
    return header_df.union(plain_df)


def export_market_lines(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    first_date: dt.date = PICKS_START,
    first_week: int = FIRST_PICK_WEEK,
) -> DataFrame:
    """Export the dated home lines of the games to be picked as headerless CSV, published as ``market_lines``.

    Concatenating the part files in name order gives one file sorted by date.
    """
    recent_games = games.filter_seasons_from(load_games(spark, data_dir), first_date)
    games_with_weeks = calendar.with_weeks(
        recent_games, load_overrides(spark, data_dir)
    )
    games_to_pick = calendar.filter_from_week(
        games.filter_games_from(games_with_weeks, first_date), first_week
    )
    store = TableStore(spark, output)
    exports.write_lines(
        games.with_market(games_to_pick), store.new_location("market_lines")
    )
    store.commit()
    return exports.read_lines(spark, store.location("market_lines"))


def read_feature_folder(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    *,
    separator: str = ",",
    label: str = feature_files.LABEL_FIELD,
    inputs: Sequence[str] = (),
) -> DataFrame:
    """Load a delimited numeric file of any size, or a folder of such files, as labelled examples.

    ``inputs`` defaults to all columns of the first file except ``label``. Publishes ``examples`` and ``rejected_lines``.
    """
    store = TableStore(spark, output)
    files = feature_files.add_file_metadata(read_text_files(spark, folder), separator)
    lines = materialize(
        feature_files.validate_examples(
            files, inputs or feature_files.infer_input_columns(files, label), label
        )
    )
    store.quarantine("rejected_lines", feature_files.get_rejected_examples(lines))
    store.write("examples", feature_files.get_valid_examples(lines))
    store.commit()
    return store.read("examples")


def read_feature_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Unpack the archived feature files to a folder and load them with ``read_feature_folder``."""
    folder = f"{create_scratch_folder(spark)}/examples"
    feature_files.unpack_feature_files(
        read_table(spark, data_dir, "feature_files"), folder
    )
    return with_columns(
        read_feature_folder(
            spark, folder, output, inputs=feature_files.DEFAULT_INPUT_COLUMNS
        ),
        _LINE_NO_AS_INT,
    )


def grade_vector_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Regrade legacy backtests whose scores and lines were saved as separate single-column files.

    Publishes ``graded_vectors``: each run's picks, covers and hits, as single-column text in line order.
    """
    lines = stored(
        vector_files.grade_vector_lines(read_table(spark, data_dir, "vector_files"))
    )
    store = TableStore(spark, output)
    vector_files.write_graded_vectors(lines, store.new_location("graded_vectors"))
    store.commit()
    return lines
