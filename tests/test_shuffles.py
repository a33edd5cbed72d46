"""Tests that jobs avoid unnecessary shuffles of wide rows and that hot-key handling does not change results."""

import re

import pytest

from coverline.operators import relational
from coverline.plans import form, ingest
from coverline.sources import store
from tests.support.awkward import render_csv_export
from tests.support.tables import (
    assert_same_rows,
    configured,
    make_scrape_record,
    stated,
    write_tables,
)


@pytest.fixture
def shuffles_of(spark, monkeypatch, capsys):
    """Return a helper listing each planned shuffle's columns for a job's writes and result, with auto-broadcast off."""
    writer_class = type(spark.range(0).write)
    original_parquet = writer_class.parquet

    def explain_and_write(self, *args, **kwargs):
        self._df.explain("formatted")
        original_parquet(self, *args, **kwargs)

    def get_shuffle_columns(job, *args):
        with monkeypatch.context() as patch, configured(
            spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
        ):
            patch.setattr(writer_class, "parquet", explain_and_write)
            job(spark, *args).explain("formatted")
        exchange_inputs = re.findall(
            r"\(\d+\) Exchange\s+Input \[\d+\]: (.*)", capsys.readouterr().out
        )
        return [re.findall(r"(\w+)#\d+", columns) for columns in exchange_inputs]

    return get_shuffle_columns


def test_incremental_refresh_shuffles_games_and_team_rows_once_per_batch(
    awkward_dir, shuffles_of, monkeypatch
):
    monkeypatch.setattr(store, "_SMALL_PATCH_BYTES", 0, raising=False)
    wide_shuffles = [
        columns
        for columns in shuffles_of(form.incremental_form_refresh, awkward_dir)
        if len(columns) > 15
    ]
    # Expect one shuffle for the initial records, one for the per-team rows of each of the two batches, and one to
    # compare the changed rows. Shuffles from reading patches are excluded.
    assert len([columns for columns in wide_shuffles if "_patch" not in columns]) == 4


def test_incremental_refresh_is_unchanged_with_hot_keys_and_large_patches(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(relational, "HOT_ROWS", 1)
    monkeypatch.setattr(store, "_SMALL_PATCH_BYTES", 0)
    refreshed_df = form.incremental_form_refresh(spark, awkward_dir).drop(
        "prior_games_before"
    )
    assert_same_rows(refreshed_df, stated(awkward_dir, "team_form"))


def test_large_patches_replace_and_delete_all_rows_per_key(
    spark, tmp_path, monkeypatch
):
    def make_df(*rows):
        return spark.createDataFrame(rows, "team int, week int")

    monkeypatch.setattr(relational, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(store, "_SMALL_PATCH_BYTES", 0)
    table_store = store.TableStore(spark, str(tmp_path))
    table_store.write("form", make_df((1, 1), (1, 1), (2, 1), (2, 2), (3, 1), (4, 1)))
    table_store.patch(
        "form",
        make_df((2, 3), (5, 1)),
        ["team"],
        make_df((2, 0), (3, 0), (4, 0)).select("team"),
    )
    table_store.patch("form", make_df((4, 2), (4, 3)), ["team"])
    assert sorted(map(tuple, table_store.read("form").collect())) == [
        (1, 1),
        (1, 1),
        (2, 3),
        (4, 2),
        (4, 3),
        (5, 1),
    ]


def test_same_week_games_have_identical_rounding_for_hot_and_regular_keys(
    spark, tmp_path, monkeypatch
):
    rates = {"2016-09-11": 0.1, "2016-09-15": 0.2, "2016-09-18": 0.3, "2016-09-25": 0.4}
    records = [
        make_scrape_record(record_id, game_date, home_third=rate)
        for record_id, (game_date, rate) in enumerate(rates.items())
    ]
    data_dir = write_tables(tmp_path, scraped_games=records)
    for hot_key_threshold in (100, 1):
        monkeypatch.setattr(relational, "HOT_ROWS", hot_key_threshold)
        last_week_row = (
            form.team_form(spark, data_dir).filter("team = 'Ash' AND week = 3").first()
        )
        assert last_week_row.third_rate == (0.1 + (0.2 + 0.3)) / 3


def test_split_hot_keys_isolates_only_hot_key_bucket(spark):
    skewed_df = spark.range(300_000).selectExpr("IF(id % 2 = 0, NULL, id) AS team")
    split_dfs = relational.split_hot_keys(skewed_df, ["team"])
    regular_counts, hot_counts = (
        df.selectExpr("count(*)", "count(team)").first() for df in split_dfs
    )
    assert (
        regular_counts[0] + hot_counts[0] == 300_000
        and regular_counts[0] == regular_counts[1]
        and hot_counts[1] < 100
    )


def test_form_as_known_shuffles_partial_sums_of_corrected_results_only(
    awkward_dir, shuffles_of
):
    sum_shuffles = [
        columns
        for columns in shuffles_of(form.form_as_known, awkward_dir)
        if "sum" in columns
    ]
    assert ["owner" in columns for columns in sum_shuffles] == [True]


def test_form_as_known_is_unchanged_with_hot_keys(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(relational, "HOT_ROWS", 2)
    assert_same_rows(
        form.form_as_known(spark, awkward_dir), stated(awkward_dir, "form_as_known")
    )


def test_archive_load_shuffles_wide_rows_once(shuffles_of, tmp_path):
    (tmp_path / "games.csv").write_text(
        render_csv_export([make_scrape_record(1), make_scrape_record(2, "2016-10-09")])
    )
    shuffles = shuffles_of(ingest.load_game_archive, f"{tmp_path}/games.csv")
    assert sum("home_oyds" in columns for columns in shuffles) == 1


def test_matchup_features_avoid_shuffling_weekly_sums_and_use_columnar_scan(
    spark, awkward_dir, shuffles_of
):
    assert not any(
        "sum" in columns for columns in shuffles_of(form.matchup_features, awkward_dir)
    )
    assert form.matchup_features(spark, awkward_dir).inputFiles()
