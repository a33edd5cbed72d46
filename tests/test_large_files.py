"""Tests for files read by multiple tasks: lines and line numbers must not depend on the input splits."""

import datetime as dt
import gzip
import itertools
import re
from pathlib import Path

import pytest

from coverline.plans import examples, games, ingest
from coverline.schema import SCRAPE_SCHEMA
from coverline.sources import text_files
from coverline.sources.store import TableStore
from coverline.sources.tables import create_small_table
from coverline.streaming import jobs
from tests.support.awkward import render_csv_export
from tests.support.tables import (
    assert_same_rows,
    configured,
    read_part_lines,
    select_columns,
    read_rows,
    collect_rows,
    make_scrape_record,
    stated,
    write_tables,
)


def override_split_size(spark, size):
    settings = {
        "spark.sql.files.maxPartitionBytes": str(size),
        "spark.sql.files.openCostInBytes": "0",
    }
    return configured(
        spark, settings | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )


@pytest.mark.parametrize("split_bytes", [37, 2**27])
def test_split_reads_match_whole_file_reads(spark, tmp_path, split_bytes):
    prefixes = ("", "\N{ZERO WIDTH NO-BREAK SPACE}")
    line_endings = ("", "\r", "\n", "\r\n", "\n\n")
    body = f"é,b\r\n\n1\r2\r\r\n{'😀' * 30}\n" + "\r\n".join(map(str, range(20)))
    texts = [
        body,
        *map("".join, itertools.product(prefixes, ["a"], line_endings)),
        "",
        "\n",
        "\r\nx",
    ]
    for file_id, text in enumerate(texts):
        (tmp_path / f"{file_id} %.csv").write_bytes(text.encode())
    (tmp_path / f"{len(texts)} %.csv.gz").write_bytes(gzip.compress(body.encode()))
    (tmp_path / f"{len(texts) + 1} %.csv.gz").write_bytes(gzip.compress(b"ab\n"))
    whole_files_df = create_small_table(
        spark, enumerate([*texts, body, "ab\n"]), "file_id bigint, file_text string"
    )
    columns = ["file_id", "header", "line_no", "line"]
    with override_split_size(spark, split_bytes):
        files = text_files.read_text_files(spark, str(tmp_path))
    actual_df = files.described(
        file_id="bigint(regexp_extract(file_path, '/([0-9]+)[^/]*$', 1))"
    ).lines()
    assert_same_rows(
        actual_df.select(columns),
        text_files.load_files_from_table(whole_files_df).lines().select(columns),
    )


def test_single_feature_file_is_read_in_multiple_partitions(
    spark, tmp_path, monkeypatch
):
    partition_counts = []
    original_stored = text_files.stored
    monkeypatch.setattr(
        text_files,
        "stored",
        lambda df: partition_counts.append(df.rdd.getNumPartitions())
        or original_stored(df),
    )
    lines = [
        f"{line_no},1,2,3,4,5,6,7,8" if line_no % 100 else ""
        for line_no in range(2, 10_000)
    ]
    (tmp_path / "examples.csv").write_text(
        "\n".join(["class,x1,x2,x3,x4,x5,x6,x7,x8", *lines])
    )
    with override_split_size(spark, 20_000):
        actual = collect_rows(
            ingest.read_feature_folder(spark, str(tmp_path / "examples.csv"))
        )
    assert partition_counts[0] > 10 and len(actual) == len(list(filter(None, lines)))
    assert all(row["line_no"] == row["label"] for row in actual)


def test_feature_file_supports_arbitrary_columns(spark, tmp_path):
    rows = [(i, i % 7, i % 5, i % 3) for i in range(200)]
    lines = [
        f"row {i};{line};{3 * line - fold + 1};{fold};{odd}"
        for i, line, fold, odd in rows
    ]
    (tmp_path / "a.txt").write_text(
        "\n".join([";line;margin; fold ;odd `name.", *lines])
    )
    (tmp_path / "b.txt").write_text("fold;margin;line\n1;2;3")
    options = {"separator": ";", "label": "margin"}

    actual_df = ingest.read_feature_folder(spark, str(tmp_path), **options).drop(
        "file_id"
    )
    assert actual_df.columns == ["line_no", "label", "line", "fold", "odd `name."]
    assert sorted(actual_df.collect()) == [
        (i + 2, 3 * line - fold + 1, line, fold, odd) for i, line, fold, odd in rows
    ]
    assert (
        ingest.read_feature_folder(
            spark, str(tmp_path), inputs=["line"], **options
        ).count()
        == 201
    )
    held_out = collect_rows(
        examples.pca_lasso_folder(spark, str(tmp_path), **options).filter("held_out")
    )
    assert len(held_out) > 20 and all(
        abs(row["prediction"] - row["label"]) < 0.05 for row in held_out
    )


def test_feature_file_with_missing_label_or_column_name_collision_raises(
    spark, tmp_path
):
    (tmp_path / "a.txt").write_text("class,Label\n1,2")
    for label, message in (
        ("margin", "no header has the column margin"),
        ("class", "more than case"),
    ):
        with pytest.raises(ValueError, match=message):
            ingest.read_feature_folder(spark, str(tmp_path), label=label)


def test_file_stream_reads_single_export_in_multiple_partitions(
    spark, tmp_path, monkeypatch
):
    partition_counts = []
    original_from_splits = jobs.from_splits
    monkeypatch.setattr(
        jobs,
        "from_splits",
        lambda df: partition_counts.append(df.rdd.getNumPartitions())
        or original_from_splits(df),
    )
    records = [
        make_scrape_record(line_no, away=f"Team {line_no % 300}", home_score=line_no)
        for line_no in range(2, 602)
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "games.csv").write_text(render_csv_export(records) + "short\n")
    with override_split_size(spark, 10_000):
        actual = collect_rows(
            jobs.stream_game_folder(spark, str(tmp_path / "in"), str(tmp_path / "out"))
        )
    assert len(partition_counts) == 1 and partition_counts[0] > 5
    expected = [
        {"line_no": line_no, "home_score": line_no, "sightings": 2}
        for line_no in range(302, 602)
    ]
    assert_same_rows(select_columns(actual, expected[0]), expected)
    assert [
        row["line_no"]
        for row in collect_rows(
            TableStore(spark, str(tmp_path / "out")).read("rejected_lines")
        )
    ] == [602]


def test_archive_load_matches_clean_games_and_writes_sorted_export(
    spark, awkward_dir, tmp_path
):
    records = [
        {
            name: (
                re.sub("[\r\n]", " ", value) or None
                if isinstance(value, str)
                else value
            )
            for name, value in row.items()
        }
        for row in read_rows(awkward_dir, "scraped_games")
    ]
    reference_dir = write_tables(
        tmp_path / "in",
        scraped_games=records,
        week_overrides=read_rows(awkward_dir, "week_overrides"),
    )
    archive_path = tmp_path / "games.csv"
    output_dir = str(tmp_path / "out")
    archive_path.write_bytes(
        render_csv_export(records, SCRAPE_SCHEMA.names[::-1], "\r\n").encode(
            "utf-8-sig"
        )
    )
    with override_split_size(spark, archive_path.stat().st_size // 7):
        actual = collect_rows(
            ingest.load_game_archive(
                spark, str(archive_path), output_dir, calendar_dir=reference_dir
            )
        )

    store = TableStore(spark, output_dir)
    expected_games = stated(reference_dir, "clean_games")
    assert_same_rows(store.read("games").drop("scraped_at", "line_no"), expected_games)
    for name, column in (("game_weeks", "week"), ("market_lines", "home_line")):
        assert_same_rows(
            select_columns(actual, ["game_id", column]),
            select_columns(stated(reference_dir, name), ["game_id", column]),
        )
    record_ids = [record["record_id"] for record in records]
    assert all(
        game["line_no"] == record_ids.index(game["record_id"]) + 2 for game in actual
    )
    valid_ids = {
        record["record_id"] for record in stated(reference_dir, "valid_scrapes")
    }
    rejected_line_nos = [
        row["line_no"] for row in collect_rows(store.read("rejected_lines"))
    ]
    assert (
        sorted(rejected_line_nos)
        == [
            i + 2
            for i, record_id in enumerate(record_ids)
            if record_id not in valid_ids
        ]
        != []
    )

    exported = [
        game
        for game in actual
        if game["game_date"] >= dt.date(2016, 8, 1) and game["week"] >= 4
    ]
    exported.sort(key=lambda game: (game["game_date"], game["game_id"]))
    assert [game["export_line_no"] for game in exported] == list(
        range(1, len(exported) + 1)
    )
    assert sum(game["export_line_no"] is not None for game in actual) == len(exported)
    expected_lines = [
        f"{game['game_date']},{'' if game['home_line'] is None else game['home_line']}"
        for game in exported
    ]
    export_dir = Path(store.location("market_lines"))
    assert (
        len(list(export_dir.glob("part-*"))) > 1
        and read_part_lines(export_dir) == expected_lines
    )


def test_archive_without_ids_keeps_latest_line_per_game_and_feeds_downstream_jobs(
    spark, tmp_path
):
    text = (
        render_csv_export([make_scrape_record(1), make_scrape_record(2, "2016-09-18")])
        + '\nshort\n"open\n'
    )
    (tmp_path / "games.csv").write_text(
        text + render_csv_export([make_scrape_record(1, home_score=8)])
    )
    actual_df = ingest.load_game_archive(
        spark, str(tmp_path / "games.csv"), str(tmp_path / "out")
    )
    assert sorted(actual_df.select("line_no", "home_score").collect()) == [
        (3, 1),
        (8, 8),
    ]
    rejected_df = TableStore(spark, str(tmp_path / "out")).read("rejected_lines")
    assert sorted(rejected_df.collect()) == [
        (5, "field_count", "short"),
        (6, "unclosed_quote", '"open'),
    ]
    assert sorted(
        row.margin for row in games.game_labels(spark, str(tmp_path / "out")).collect()
    ) == [0, 7]
    with pytest.raises(IsADirectoryError):
        ingest.load_game_archive(spark, str(tmp_path))
