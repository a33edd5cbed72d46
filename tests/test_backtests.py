"""Tests for backtests and pick sheets: game selection, model quality and pick grading."""

import datetime as dt
import itertools

import numpy as np
import pandas as pd
import pytest

from coverline.models import totals
from coverline.models.stages import load_model
from coverline.plans import backtests, fitting, form
from coverline.schema import EFF8, EFF9, FEATURES, RAW8, VOL8
from coverline.sources.store import TableStore
from tests.support import naive_models as naive
from tests.support.naive_models import AUGUST_2015, GameHistory, to_indexed_pandas
from tests.support.tables import (
    assert_same_rows,
    read_rows,
    make_scrape_record,
    stated,
    write_tables,
)


def assert_graded(picks, games):
    """Assert that ``picks`` lists exactly these games, with lines, picks and hits derived from its probabilities."""
    assert picks.index.equals(games.index)
    assert picks.home_prob.between(0, 1).all()
    np.testing.assert_array_equal(
        picks.model_line, naive.probabilities_to_spreads(picks.home_prob)
    )
    np.testing.assert_array_equal(
        picks[["home_line", "cover"]].astype(float),
        games[["home_line", "cover"]].astype(float),
    )
    np.testing.assert_array_equal(
        picks.pick,
        (picks.model_line <= games.home_line)
        .astype(float)
        .where(games.home_line.notna()),
    )
    np.testing.assert_array_equal(picks.hit, naive.hits(games, picks.model_line))


@pytest.fixture(scope="module")
def graded_games(sample_dir):
    return naive.matchups(sample_dir, AUGUST_2015, 5).dropna(subset="margin")


def test_svm_backtest(spark, sample_dir, graded_games, tmp_path):
    result = to_indexed_pandas(
        backtests.svm_winner_backtest(spark, sample_dir, str(tmp_path))
    )
    baseline = GameHistory.before(
        sample_dir, AUGUST_2015, EFF8
    ).least_squares_prediction("home_win", graded_games)
    assert (
        result.index.equals(graded_games.index)
        and naive.correlation(result.decision, baseline) > 0.98
    )
    assert (result.predicted_win == (result.decision > 0)).all() and (
        result.hit == (result.predicted_win == graded_games.home_win)
    ).all()
    metrics = TableStore(spark, str(tmp_path)).notes
    assert metrics == pytest.approx(
        {
            "holdout_accuracy": result.holdout_accuracy.iloc[0],
            "forecast_accuracy": result.hit.mean(),
        }
    )
    assert metrics["holdout_accuracy"] > 0.8 > metrics["forecast_accuracy"] > 0.55


@pytest.mark.parametrize(
    "job, features",
    [
        (backtests.forest_backtest, EFF9),
        (backtests.neural_classifier_backtest, RAW8),
        (backtests.neural_regressor_backtest, RAW8),
    ],
)
def test_nonlinear_backtests(spark, sample_dir, graded_games, tmp_path, job, features):
    picks = to_indexed_pandas(job(spark, sample_dir, str(tmp_path)))
    assert_graded(picks, graded_games)
    baseline = GameHistory.before(
        sample_dir, AUGUST_2015, features
    ).least_squares_prediction("home_win", graded_games)
    assert naive.correlation(picks.home_prob, baseline) > 0.85
    store = TableStore(spark, str(tmp_path))
    assert store.notes["hit_rate"] == pytest.approx(picks.hit.mean())
    saved_model = load_model(store.location("model"))
    if job is backtests.forest_backtest:
        assert saved_model.stages[-1].stages[-1].getNumTrees == 500
    else:
        assert store.notes["steps"] == (
            1000 if job is backtests.neural_classifier_backtest else 500
        )
    rescored = to_indexed_pandas(
        saved_model.transform(form.matchup_features(spark, sample_dir)).select(
            "game_id", "prediction"
        )
    )
    np.testing.assert_allclose(
        rescored.prediction[picks.index], picks.home_prob, atol=1e-9
    )
    if "raw_score" in picks:
        np.testing.assert_allclose(
            picks.home_prob,
            (picks.raw_score - picks.raw_score.min()) / np.ptp(picks.raw_score),
        )


@pytest.mark.parametrize(
    "job, options",
    [
        (backtests.forest_backtest, {"size": 5}),
        (backtests.neural_classifier_backtest, {"units": 8, "steps": 20}),
    ],
)
def test_randomized_models_ignore_row_order_and_unrelated_games(
    spark, awkward_dir, tmp_path, job, options
):
    unrelated_records = [
        make_scrape_record(10_000 + day, f"2016-09-{day}", league_id=50)
        for day in range(10, 20)
    ]
    records = unrelated_records + read_rows(awkward_dir, "scraped_games")[::-1]
    other_dir = write_tables(
        tmp_path,
        scraped_games=records,
        week_overrides=read_rows(awkward_dir, "week_overrides"),
    )
    assert_same_rows(
        job(spark, other_dir, **options), job(spark, awkward_dir, **options)
    )


def test_undefeated_team_is_picked_home_and_away(spark, tmp_path):
    records = []
    for i in range(40):
        game_date = dt.date(2014 + i // 20, 9, 7) + dt.timedelta(weeks=i % 20)
        winner, loser = ("home", "away") if i % 2 else ("away", "home")
        fields = {
            f"{winner}_team": "Strong",
            f"{loser}_team": "Weak",
            f"{winner}_score": 30,
            f"{loser}_turn": 4,
        }
        records.append(
            make_scrape_record(i, game_date.isoformat(), vegasline="Pick", **fields)
        )
    sweep = backtests.lasso_sweep_backtest(
        spark, write_tables(tmp_path, scraped_games=records)
    ).toPandas()
    assert set(sweep.hit_rate) == {1.0} and list(sweep.alpha[sweep.best]) == [0.0001]


def test_lasso_sweep(spark, data_dir):
    history = GameHistory.before(data_dir, AUGUST_2015, EFF8)
    games = naive.matchups(data_dir, AUGUST_2015, 5)
    sweep = (
        backtests.lasso_sweep_backtest(spark, data_dir)
        .toPandas()
        .set_index("alpha")
        .sort_index()
    )
    assert len(sweep) == 16 and list(sweep.index[sweep.best]) == [sweep.hits.idxmax()]
    labels = history.games.result_line.to_numpy(float)
    for alpha, row in sweep.iterrows():
        coefs = row[[*(f"w_{name}" for name in EFF8), "intercept"]].to_numpy(float)
        hits = naive.hits(games, naive.predict(history.scale(games), coefs))
        assert (row.graded, row.hits, row.hit_rate) == (
            hits.count(),
            hits.sum(),
            pytest.approx(hits.mean()),
        )
        actual_loss, reference_loss = (
            ((labels - naive.predict(history.inputs, weights)) ** 2).mean() / 2
            + alpha * np.abs(weights[:-1]).sum()
            for weights in (coefs, naive.fit_lasso(history.inputs, labels, alpha, 1000))
        )
        assert actual_loss <= reference_loss * (1.02 if len(labels) >= 1000 else 1.1)


def test_naive_bayes_winners(spark, data_dir):
    history = GameHistory.before(data_dir, AUGUST_2015, EFF8)
    games = naive.matchups(data_dir, AUGUST_2015, 5)
    likelihoods = []
    for label in (0, 1):
        class_inputs = history.inputs[history.games.home_win == label]
        variance = class_inputs.var(axis=0) + 1e-9 * history.inputs.var(axis=0).max()
        densities = np.exp(
            -((history.scale(games) - class_inputs.mean(axis=0)) ** 2) / (2 * variance)
        ) / np.sqrt(variance)
        likelihoods.append(len(class_inputs) * densities.prod(axis=1))
    result = to_indexed_pandas(backtests.naive_bayes_winners(spark, data_dir))
    np.testing.assert_allclose(
        result.home_prob, likelihoods[1] / sum(likelihoods), atol=1e-10
    )
    assert (result.predicted_win == (result.home_prob > 0.5)).all()


def test_walk_forward(spark, data_dir):
    played_games = naive.load_played_games(data_dir)
    expected = []
    for season, games in (
        naive.matchups(data_dir, dt.date.min, 4)
        .dropna(subset="cover")
        .groupby("season")
    ):
        history = GameHistory(played_games[played_games.season < season], VOL8)
        if len(history.games):
            model_lines = -naive.predict(
                history.scale(games), history.fit("margin", 1.0)
            )
            hits = naive.hits(games, model_lines)
            counts = {
                "season": season,
                "history_games": len(history.games),
                "graded": len(games),
                "hits": int(hits.sum()),
            }
            errors = {
                "model_mae": (games.margin + model_lines).abs().mean(),
                "market_mae": (games.margin + games.home_line).abs().mean(),
            }
            expected.append(counts | {"hit_rate": hits.mean()} | errors)
    assert_same_rows(backtests.walk_forward_backtest(spark, data_dir), expected)


def test_point_totals_match_ridge_fit_on_summed_team_averages(spark, awkward_dir):
    team_games = pd.DataFrame(stated(awkward_dir, "team_games"))
    opponent_renames = {
        "opponent": "team",
        "score": "points_allowed",
        "total_yards": "yards_allowed",
    }
    team_games = team_games.merge(
        team_games[["game_id", *opponent_renames]].rename(columns=opponent_renames)
    )
    stat_columns = list(totals.STATISTICS)

    def sum_team_averages(game):
        prior_games = team_games[
            (team_games.league_id == game.league_id)
            & (team_games.season == game.season)
            & (team_games.week < game.week)
        ]
        return sum(
            prior_games[prior_games.team == team][stat_columns].mean()
            for team in (game.home_team, game.away_team)
        )

    games = naive.matchups(awkward_dir, dt.date.min, 5)
    games = games.join(games.apply(sum_team_averages, axis=1)).assign(
        total=team_games.groupby("game_id").score.sum(min_count=2)
    )
    history = GameHistory(
        games[games.game_date < AUGUST_2015].dropna(subset="total"), stat_columns
    )
    test_games = games[games.game_date >= AUGUST_2015]

    picks = to_indexed_pandas(backtests.point_total_backtest(spark, awkward_dir))
    np.testing.assert_allclose(
        picks.predicted_total,
        naive.predict(history.scale(test_games), history.fit("total", 1.0)),
    )
    np.testing.assert_array_equal(picks.total_points, test_games.total)
    graded = picks.dropna(subset=["total_points", "market_total"])
    assert picks.hit.count() == len(graded)
    assert (
        graded.hit
        == (
            (graded.predicted_total > graded.market_total)
            == (graded.total_points > graded.market_total)
        )
    ).all()


def test_point_totals_beat_mean_baseline_when_team_scoring_differs(spark, tmp_path):
    rng, records = np.random.default_rng(0), []
    for season, week in itertools.product((2013, 2014, 2015), range(16)):
        for home, away in rng.permutation(8).reshape(4, 2):
            scores = {
                "home_score": 5 * home + rng.integers(10),
                "away_score": 5 * away + rng.integers(10),
            }
            game_date = dt.date(season, 9, 7) + dt.timedelta(weeks=week)
            records.append(
                make_scrape_record(
                    len(records),
                    game_date.isoformat(),
                    f"Team {home}",
                    f"Team {away}",
                    **scores,
                )
            )
    picks = backtests.point_total_backtest(
        spark, write_tables(tmp_path, scraped_games=records)
    ).toPandas()
    assert (
        naive.r_squared(picks.total_points, picks.predicted_total) > 0.8
        and picks.hit.mean() > 0.8
    )


def test_pace_based_predictions_correlate_with_actual_totals(spark, sample_dir):
    picks = (
        backtests.paced_total_backtest(spark, sample_dir)
        .toPandas()
        .dropna(subset="total_points")
    )
    assert naive.correlation(picks.total_points, picks.predicted_total) > 0.2


def test_deeper_forests_have_more_nodes_and_higher_train_r2(spark, awkward_dir):
    curve = (
        fitting.forest_depth_curve(spark, awkward_dir, size=5, depths=(2, 30))
        .toPandas()
        .set_index("depth")
    )
    assert (
        curve.nodes[2] <= 5 * 7 < curve.nodes[30]
        and curve.train_r2[2] < curve.train_r2[30]
    )
    hits = (
        backtests.forest_backtest(spark, awkward_dir, size=5, depth=30).toPandas().hit
    )
    assert (curve.graded[30], curve.hits[30]) == (hits.count(), hits.sum())


def test_saved_scaler_reproduces_scaled_features(spark, awkward_dir, tmp_path):
    scaled = to_indexed_pandas(form.scaled_matchups(spark, awkward_dir, str(tmp_path)))
    scaler = load_model(TableStore(spark, str(tmp_path)).location("scaler"))
    rescaled = to_indexed_pandas(
        scaler.transform(form.matchup_features(spark, awkward_dir))
    )
    pd.testing.assert_frame_equal(
        rescaled.loc[scaled.index, list(FEATURES)], scaled[list(FEATURES)]
    )
