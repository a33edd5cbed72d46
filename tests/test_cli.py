"""Tests for the CLI and for job behavior on empty or minimal input."""

import datetime as dt
import inspect

import pytest

from coverline import cli
from coverline.plans import backtests, fitting
from coverline.sources.store import TableStore
from tests.support.tables import make_scrape_record, write_tables

TABLE_JOBS = [
    name
    for name, job in cli.JOBS.items()
    if "data_dir" in inspect.signature(job).parameters
]

# These jobs emit rows for every column, variable, feature, penalty or training fraction, even on empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "column_levels": 33,
    "column_levels_approx": 33,
    "shape_moments": 9,
    "normal_probability_fit": 9,
    "correlation_matrix": 169,
    "margin_correlation_ranks": 13,
    "tree_importances": 15,
    "lasso_sweep_backtest": 16,
    "svm_learning_curve": 5,
    "lasso_learning_curve": 5,
    "naive_bayes_learning_curve": 5,
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for args in [[], *([name] for name in cli.JOBS)]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*args, "--help"])
    assert "--history-before" in capsys.readouterr().out


def test_parses_comma_separated_lists():
    options = cli.build_parser().parse_args(
        ["profile_report", "data", "--variables", "a,b", "--facets", ""]
    )
    assert (options.variables, options.facets) == (["a", "b"], [])


@pytest.mark.parametrize("name", TABLE_JOBS)
def test_every_job_handles_empty_tables(result_of, empty_dir, name):
    assert len(result_of(name, empty_dir)) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize(
    "job, rows",
    [
        (fitting.logistic_fit, 0),
        (fitting.tree_importances, 15),
        (backtests.naive_bayes_winners, 0),
        (backtests.forest_backtest, 2),
    ],
)
def test_models_handle_two_identical_training_games(spark, tmp_path, job, rows):
    test_records = [
        make_scrape_record(
            10 + week, str(dt.date(2016, 9, 11) + dt.timedelta(weeks=week))
        )
        for week in range(6)
    ]
    data_dir = write_tables(
        tmp_path,
        scraped_games=[
            make_scrape_record(1, "2014-09-07"),
            make_scrape_record(2, "2014-09-14"),
            *test_records,
        ],
    )
    assert len(job(spark, data_dir).collect()) == rows
