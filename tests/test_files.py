"""Tests for loading and exporting delimited files."""

import datetime as dt
import itertools
from collections import Counter
from pathlib import Path

import pytest

from coverline.plans import examples, ingest
from coverline.sources import exports, vector_files
from coverline.sources.store import TableStore
from coverline.sources.tables import SchemaMismatchError, read_table
from tests.support import naive_files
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

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_schema_mismatch_raises_error(spark, awkward_dir, tmp_path):
    records_df = read_table(spark, awkward_dir, "scraped_games")
    records_df.drop("home_team").withColumn(
        "home_score", records_df.home_score.cast("string")
    ).write.parquet(f"{tmp_path}/scraped_games.parquet")
    with pytest.raises(
        SchemaMismatchError, match="home_team is missing; home_score is string, not int"
    ):
        ingest.clean_games(spark, str(tmp_path))


def test_clean_games_quarantines_rejects_and_partitions_by_season(spark, tmp_path):
    records = [
        make_scrape_record(1),
        make_scrape_record(2, "2016-01-03"),
        make_scrape_record(3, away=" Ash "),
        make_scrape_record(4, away=""),
        make_scrape_record(5) | {"game_date": "TBD"},
    ]
    ingest.clean_games(
        spark,
        write_tables(tmp_path / "in", scraped_games=records),
        str(tmp_path / "out"),
    )
    rejected = collect_rows(
        TableStore(spark, str(tmp_path / "out")).read("rejected_records")
    )
    assert {row["record_id"]: row["reason"] for row in rejected} == {
        3: "same_team",
        4: "missing_team",
        5: "bad_date",
    }
    assert {
        partition_dir.name
        for partition_dir in (tmp_path / "out").glob("games/*/season=*")
    } == {"season=2015", "season=2016"}


def test_load_game_files_matches_reference_and_is_idempotent(spark, data_dir, tmp_path):
    files = read_rows(data_dir, "game_files")
    result_df = ingest.load_game_files(spark, data_dir, str(tmp_path))
    assert_same_rows(
        result_df,
        select_columns(naive_files.deduplicate_lines(files), result_df.columns),
    )

    rejected = [
        line for line in naive_files.validate_lines(files) if line["kind"] == "rejected"
    ]
    quarantine_df = (
        TableStore(spark, str(tmp_path))
        .read("rejected_lines")
        .filter("reason IS NOT NULL")
    )
    assert_same_rows(
        quarantine_df.select("file_id", "line_no"),
        select_columns(rejected, ["file_id", "line_no"]),
    )
    source_files = {(file["file_id"], file["file_name"]) for file in files}
    assert set(quarantine_df.select("file_id", "file_name").collect()) <= source_files
    assert sorted(
        ingest.load_game_files(spark, data_dir, str(tmp_path)).inputFiles()
    ) == sorted(result_df.inputFiles())


def test_quarantine_accumulates_without_duplicates_and_preserves_file_names(
    spark, tmp_path
):
    file_names = {1: "week 1/é 100%~.csv", 2: f"_{'é*' * 148}.csv"}
    output_dir = str(tmp_path / "out")
    for file_id in (1, 2, 1):
        invalid_record = make_scrape_record(file_id, away="Ash")
        file = {
            "file_id": file_id,
            "league_id": 1,
            "exported_at": invalid_record["scraped_at"],
            "file_text": render_csv_export([invalid_record]),
        }
        tables = {
            "game_files": [file | {"file_name": file_names[file_id]}],
            "scraped_games": [invalid_record],
        }
        data_dir = write_tables(tmp_path / str(file_id), **tables)
        ingest.load_game_files(spark, data_dir, f"{output_dir}/files")
        ingest.clean_games(spark, data_dir, f"{output_dir}/scrapes")
    rejected_lines_df = (
        TableStore(spark, f"{output_dir}/files")
        .read("rejected_lines")
        .select("file_id", "file_name")
    )
    assert sorted(rejected_lines_df.collect()) == list(file_names.items())
    rejected_records_df = TableStore(spark, f"{output_dir}/scrapes").read(
        "rejected_records"
    )
    assert sorted(row.record_id for row in rejected_records_df.collect()) == [1, 2]


def test_audit_accounts_for_every_line(spark, data_dir):
    files = read_rows(data_dir, "game_files")
    deduplicated_kinds = {
        (line["file_id"], line["line_no"]): "played" if line["played"] else "unplayed"
        for line in naive_files.deduplicate_lines(files)
    }
    counts = Counter()
    for line in naive_files.validate_lines(files):
        kind = (
            deduplicated_kinds.get((line["file_id"], line["line_no"]), "superseded")
            if line["kind"] == "valid"
            else line["kind"]
        )
        counts.update([(line["file_id"], kind), (line["file_id"], "total")])
    kinds = ("total", "empty", "header", "rejected", "superseded", "played", "unplayed")
    expected = [
        file | {f"{kind}_lines": counts[file["file_id"], kind] for kind in kinds}
        for file in files
    ]
    result_df = ingest.game_file_audit(spark, data_dir)
    assert_same_rows(result_df, select_columns(expected, result_df.columns))


def test_loading_exports_into_scraped_games_store_raises_error(
    spark, awkward_dir, tmp_path
):
    ingest.clean_games(spark, awkward_dir, str(tmp_path))
    with pytest.raises(SchemaMismatchError, match="another kind of source"):
        ingest.load_game_files(spark, awkward_dir, str(tmp_path))


def test_loads_games_from_csv_directory(spark, tmp_path):
    placeholder = make_scrape_record(1, home_poss="00:00", away_poss="00:00")
    (tmp_path / "week 1.csv").write_text(
        render_csv_export([make_scrape_record(1, home_score=20)])
    )
    (tmp_path / "week 2.csv").write_text(
        render_csv_export(
            [placeholder, make_scrape_record(2, "2016-09-18", home_score=30)]
        )
    )
    games = collect_rows(
        ingest.load_game_folder(spark, str(tmp_path), default_league=9)
    )
    assert sorted((game["league_id"], game["home_score"]) for game in games) == [
        (9, 20),
        (9, 30),
    ]


@pytest.mark.parametrize("header", [True, False])
def test_csv_round_trip_preserves_special_characters(spark, tmp_path, header):
    alphabet = " ,\"\\\r\n\t#a'é\N{ZERO WIDTH NO-BREAK SPACE}\0"
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in itertools.product(alphabet, repeat=length)
    ]
    df = spark.createDataFrame(
        [(row_id, text, text) for row_id, text in enumerate(texts)],
        "id int, middle string, last string",
    )
    path = str(tmp_path / "csv")
    exports.write_csv(df, path, header)
    expected = [
        {"id": row_id, "middle": text or None, "last": text or None}
        for row_id, text in enumerate(texts)
    ]
    assert_same_rows(exports.read_csv(spark, path, df.schema, header), expected)


def test_rerun_overwrites_export(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    ingest.export_games_csv(
        spark,
        write_tables(
            tmp_path / "old",
            scraped_games=[make_scrape_record(1), make_scrape_record(2)],
        ),
        output_dir,
    )
    result_df = ingest.export_games_csv(
        spark,
        write_tables(tmp_path / "new", scraped_games=[make_scrape_record(3)]),
        output_dir,
    )
    assert sorted(
        (row["layout"], row["game_id"]) for row in collect_rows(result_df)
    ) == [("header", 3), ("plain", 3)]


def test_market_lines_export_is_sorted_across_part_files(spark, awkward_dir, tmp_path):
    with configured(spark, NO_COALESCE_CONF):
        ingest.export_market_lines(spark, awkward_dir, str(tmp_path))
    home_lines = {
        game["game_id"]: game["home_line"]
        for game in stated(awkward_dir, "market_lines")
    }
    eligible_games = [
        game
        for game in stated(awkward_dir, "game_weeks")
        if game["week"] >= 4 and game["season"] >= 2016
    ]
    sorted_keys = sorted(
        (game["game_date"], game["game_id"]) for game in eligible_games
    )
    expected = [
        f"{game_date},{'' if home_lines[game_id] is None else home_lines[game_id]}"
        for game_date, game_id in sorted_keys
    ]
    (export_dir,) = tmp_path.glob("market_lines/*")
    assert (
        len(list(export_dir.glob("part-*"))) == 4
        and read_part_lines(export_dir) == expected
    )


def test_every_non_empty_feature_line_is_loaded_or_quarantined(
    spark, awkward_dir, tmp_path
):
    loaded_df = ingest.read_feature_files(spark, awkward_dir, str(tmp_path))
    lines = [
        line
        for file in read_rows(awkward_dir, "feature_files")
        for line in file["file_text"].splitlines()[1:]
        if line
    ]
    rejected = collect_rows(TableStore(spark, str(tmp_path)).read("rejected_lines"))
    assert loaded_df.count() + len(rejected) == len(lines)
    assert {row["reason"] for row in rejected} == {
        "missing_column",
        "field_count",
        "not_a_number",
    }


def test_pca_lasso_on_feature_file_directory(spark, tmp_path):
    lines = [f"{2 * i + 1};{i};{i % 3};0;0;0;0;0;0" for i in range(200)]
    (tmp_path / "examples.txt").write_text(
        "\n".join(["class;x1;x2;x3;x4;x5;x6;x7;x8", *lines])
    )
    held_out = collect_rows(
        examples.pca_lasso_folder(spark, str(tmp_path), separator=";").filter(
            "held_out"
        )
    )
    assert len(held_out) > 20
    assert [row["prediction"] for row in held_out] == pytest.approx(
        [row["label"] for row in held_out], abs=0.05
    )


def test_graded_vectors_are_written_in_line_order(spark, awkward_dir, tmp_path):
    ingest.grade_vector_files(spark, awkward_dir, str(tmp_path))
    expected = {}
    for row in sorted(
        stated(awkward_dir, "grade_vector_files"), key=lambda row: row["line_no"]
    ):
        for name in ("pick", "cover", "hit"):
            expected.setdefault(f"run_id={row['run_id']}/vector={name}", []).append(
                "nan" if row[name] is None else str(row[name])
            )
    output_dir = Path(TableStore(spark, str(tmp_path)).location("graded_vectors"))
    assert {
        str(path.relative_to(output_dir)): read_part_lines(path)
        for path in output_dir.glob("*/vector=*")
    } == expected


def test_direct_vector_writes_match_spark_writer(spark, tmp_path, monkeypatch):
    def read_vectors(output_dir):
        return {
            str(path.relative_to(output_dir)): read_part_lines(path)
            for path in output_dir.glob("*/vector=*")
        }

    grade_exprs = ("id AS pick", "id % 2 AS cover", "nullif(id % 3, 0) AS hit")
    lines_df = spark.range(200).selectExpr(
        "nullif(id % 5, 0) AS run_id", "-id AS line_no", *grade_exprs
    )
    vector_files._write_with_spark(lines_df, f"{tmp_path}/moved")
    monkeypatch.delattr(type(lines_df.write), "text")
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        vector_files.write_graded_vectors(lines_df, f"{tmp_path}/in place")
    assert len(read_vectors(tmp_path / "moved")) == 15 and read_vectors(
        tmp_path / "in place"
    ) == read_vectors(tmp_path / "moved")


def test_large_vector_is_split_across_tasks(spark, tmp_path):
    lines_df = spark.range(30_000).selectExpr(
        "1L AS run_id", "id AS line_no", "id AS pick", "id AS cover", "id AS hit"
    )
    with configured(spark, NO_COALESCE_CONF | {"spark.sql.shuffle.partitions": "12"}):
        vector_files.write_graded_vectors(lines_df.repartition(5), f"{tmp_path}/out")
    partition_dir = tmp_path / "out/run_id=1/vector=hit"
    assert read_part_lines(partition_dir) == list(map(str, range(30_000)))
    assert (
        max(len(part.read_text().split()) for part in partition_dir.glob("part-*"))
        < 15_000
    )
