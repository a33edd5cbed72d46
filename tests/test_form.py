"""Tests for team form and matchup features: a hand-computed season and invariants that hold for any season."""

import datetime as dt

import pytest

from coverline.plans import form, ingest
from coverline.schema import BOX_SCORE, FEATURES, TEAM_WEEK
from coverline.sources.store import TableStore
from tests.support.tables import (
    assert_same_rows,
    read_rows,
    collect_rows,
    make_scrape_record,
    stated,
    write_tables,
)


def collect_by_game_id(df):
    return {row["game_id"]: row for row in collect_rows(df)}


def test_matchup_features_match_hand_computed_season(spark, tmp_path):
    records = [
        make_scrape_record(
            1,
            "2016-09-08",
            "A",
            "B",
            home_oyds=300,
            away_oyds=200,
            home_four=0.5,
            away_four=None,
        ),
        make_scrape_record(
            2,
            "2016-09-12",
            "C",
            "D",
            home_oyds=400,
            away_oyds=260,
            home_four=1.0,
            away_four=0.0,
        ),
        make_scrape_record(
            3,
            "2016-09-13",
            "B",
            "A",
            home_oyds=340,
            away_oyds=380,
            home_four=0.25,
            away_four=None,
        ),
        make_scrape_record(
            4,
            "2016-09-25",
            "A",
            "C",
            home_oyds=310,
            away_oyds=290,
            home_four=0.0,
            away_four=0.5,
        ),
        make_scrape_record(
            5,
            "2016-09-25",
            "D",
            "B",
            home_oyds=280,
            away_oyds=330,
            home_four=None,
            away_four=1.0,
        ),
    ]
    games = collect_by_game_id(
        form.matchup_features(spark, write_tables(tmp_path, scraped_games=records))
    )
    assert {
        game_id: (game["week"], game["yards_diff"], game["fourth_diff"])
        for game_id, game in games.items()
    } == {
        1: (1, None, None),
        2: (1, None, None),
        3: (2, -100, None),
        4: (3, -60, -0.5),
        5: (3, -10, -0.25),
    }


def test_matchup_features_do_not_leak_current_or_future_weeks(
    spark, awkward_dir, tmp_path
):
    later_game_ids = {
        game["game_id"]
        for game in stated(awkward_dir, "game_weeks")
        if game["week"] >= 6
    }
    records = [
        (
            record | {"home_oyds": 999, "away_turn": 9}
            if record["game_id"] in later_game_ids
            else record
        )
        for record in read_rows(awkward_dir, "scraped_games")
    ]
    modified_dir = write_tables(
        tmp_path,
        scraped_games=records,
        week_overrides=read_rows(awkward_dir, "week_overrides"),
    )
    expected = [
        game for game in stated(awkward_dir, "matchup_features") if game["week"] <= 6
    ]
    assert_same_rows(
        form.matchup_features(spark, modified_dir).filter("week <= 6"), expected
    )


def test_swapping_home_and_away_negates_every_feature(spark, awkward_dir, tmp_path):
    column_pairs = [("home_team", "away_team"), *BOX_SCORE.values()]
    swap_map = dict(column_pairs) | {away: home for home, away in column_pairs}
    records = [
        {swap_map.get(field, field): value for field, value in record.items()}
        for record in read_rows(awkward_dir, "scraped_games")
    ]
    swapped_dir = write_tables(
        tmp_path,
        scraped_games=records,
        week_overrides=read_rows(awkward_dir, "week_overrides"),
    )
    swapped = collect_by_game_id(form.matchup_features(spark, swapped_dir))
    for game in stated(awkward_dir, "matchup_features"):
        negated = [game[name] and -game[name] for name in FEATURES]
        assert [swapped[game["game_id"]][name] for name in FEATURES] == pytest.approx(
            negated, abs=1e-9
        )


def test_form_as_known_applies_correction_only_after_scrape_time(spark, tmp_path):
    records = [
        make_scrape_record(1, "2016-09-11", home_oyds=100, away_oyds=0),
        make_scrape_record(
            2,
            "2016-09-11",
            home_oyds=300,
            away_oyds=0,
            game_id=1,
            scraped_at=dt.datetime(2016, 9, 25),
        ),
        *(
            make_scrape_record(day, f"2016-09-{day}", home_score=None)
            for day in (12, 13, 25, 26)
        ),
    ]
    games = collect_by_game_id(
        form.form_as_known(spark, write_tables(tmp_path, scraped_games=records))
    )
    assert {game_id: game["yards_diff"] for game_id, game in games.items()} == {
        1: None,
        12: None,
        13: 100,
        25: 100,
        26: 300,
    }


def test_form_as_known_is_unaffected_by_outlier_after_correction(spark, tmp_path):
    def make_version(record_id, game_id, game_date, scrape_date, third_rate):
        scraped_at = dt.datetime.fromisoformat(scrape_date)
        return make_scrape_record(
            record_id,
            game_date,
            game_id=game_id,
            scraped_at=scraped_at,
            home_third=third_rate,
            away_third=0.6,
        )

    records = [
        make_version(1, 1, "2016-09-11", "2016-09-12", 1e17),
        make_version(2, 1, "2016-09-11", "2016-09-20", 0.5),
        make_version(3, 2, "2016-09-18", "2016-09-19", 0.5),
        make_version(4, 3, "2016-09-25", "2016-09-26", 0.5),
        # Game 4 was first reported with an earlier date, so on its actual date it must exclude its own outlier version.
        make_version(5, 4, "2016-09-26", "2016-09-27", 1e300),
        make_version(6, 4, "2016-10-09", "2016-10-10", 0.5),
    ]
    actual_df = form.form_as_known(spark, write_tables(tmp_path, scraped_games=records))
    expected = [(1, 0, None), (2, 1, 1e17), (3, 2, -0.1), (4, 3, -0.1)]
    columns = ["game_id", "home_known_games", "third_diff"]
    assert_same_rows(
        actual_df.select(*columns),
        [dict(zip(columns, row)) for row in expected],
        tolerance=1e-12,
    )


def test_incremental_refresh_matches_full_rebuild_and_is_idempotent(
    spark, data_dir, tmp_path
):
    initial_records = [
        record
        for record in read_rows(data_dir, "scraped_games")
        if record["scraped_at"] < form.UPDATE_FROM
    ]
    initial_dir = write_tables(
        tmp_path / "early",
        scraped_games=initial_records,
        week_overrides=read_rows(data_dir, "week_overrides"),
    )
    initial_counts = {
        tuple(row[name] for name in TEAM_WEEK): row["prior_games"]
        for row in stated(initial_dir, "team_form")
    }
    expected = [
        row
        | {
            "prior_games_before": initial_counts.get(
                tuple(row[name] for name in TEAM_WEEK)
            )
        }
        for row in stated(data_dir, "team_form")
    ]

    output_dir = str(tmp_path / "out")
    assert_same_rows(
        form.incremental_form_refresh(spark, data_dir, output_dir), expected
    )
    files = sorted(TableStore(spark, output_dir).read("form").inputFiles())
    form.incremental_form_refresh(spark, data_dir, output_dir)
    assert sorted(TableStore(spark, output_dir).read("form").inputFiles()) == files
    assert any("write=000001" in file for file in files) and any(
        "write=000002" in file for file in files
    )


def test_incremental_refresh_picks_up_external_changes(spark, tmp_path):
    tables = {
        "scraped_games": [
            make_scrape_record(1, "2015-09-13"),
            make_scrape_record(2, "2015-09-20"),
            make_scrape_record(3, "2016-10-09"),
        ]
    }
    data_dir = write_tables(tmp_path / "data", **tables)
    output_dir = str(tmp_path / "out")

    def run_refresh():
        return form.incremental_form_refresh(spark, data_dir, output_dir).drop(
            "prior_games_before"
        )

    run_refresh()
    tables["scraped_games"].append(make_scrape_record(4, "2015-09-06"))
    ingest.clean_games(
        spark, write_tables(tmp_path / "more games", **tables), output_dir
    )
    assert_same_rows(run_refresh(), stated(str(tmp_path / "more games"), "team_form"))

    tables["week_overrides"] = [
        {
            "override_id": 1,
            "league_id": 1,
            "game_date": dt.date(2015, 9, 6),
            "week_no": 9,
        }
    ]
    write_tables(data_dir, **tables)
    assert_same_rows(run_refresh(), stated(data_dir, "team_form"))
