"""Evaluation metrics for picks and predictions, overall or by group. Each is computed in a single aggregation."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from coverline.functions import betting
from coverline.functions.sql import aggregate, array


class SweepRecord(NamedTuple):
    """The record against the spread of one model in a sweep."""

    graded: int
    hits: int
    hit_rate: float | None


def accuracy(label: str, prediction: str) -> str:
    """Return an aggregate expression for the fraction of correctly classified rows."""
    return f"avg({betting.hit(prediction, label)})"


def mean_squared_error(label: str, prediction: str) -> str:
    """Return an aggregate expression for the mean squared error."""
    return f"avg(pow({label} - {prediction}, 2))"


def r_squared(label: str, prediction: str) -> str:
    """Return an aggregate expression for 1 - SSE/SST, which may be negative and is null if all labels are equal."""
    r2_expr = (
        f"1 - try_divide({mean_squared_error(label, prediction)}, var_pop({label}))"
    )
    return f"CASE WHEN min({label}) < max({label}) THEN {r2_expr} END"


def mean_line_error(line: str) -> str:
    """Return an aggregate expression for a home line's mean absolute error against ``margin``, in points."""
    return f"avg(abs(margin + {line}))"


def evaluate_aggregate(df: DataFrame, agg_expr: str) -> float | None:
    """Evaluate one aggregate expression over the whole DataFrame."""
    return df.selectExpr(agg_expr).first()[0]


def summarize_picks(
    picks: DataFrame, by: Sequence[str] = (), **extra_exprs: str
) -> DataFrame:
    """Summarize graded picks against the spread, with and without pushes, plus any extra aggregates."""
    agg_exprs = {
        "graded": "count(hit)",
        "hits": "count_if(hit = 1)",
        "pushes": "count_if(push = 1 AND hit IS NOT NULL)",
        "home_picks": "count_if(pick = 1 AND hit IS NOT NULL)",
        "hit_rate": "avg(hit)",
        "hit_rate_no_push": "avg(IF(push = 0, hit, NULL))",
    }
    # Filtering on ``hit`` first would make Spark inline the whole model and spread ladder into the predicate.
    return aggregate(picks, by, agg_exprs | extra_exprs).filter("graded > 0")


def collect_sweep_records(
    picks: DataFrame, num_models: int, period_filters: Sequence[str]
) -> list[list[SweepRecord]]:
    """Collect every model's record for each of ``period_filters``, from graded picks with a zero-based ``model_no``."""
    tallies_expr = array(
        f"array(count_if({condition} AND hit IS NOT NULL), count_if({condition} AND hit = 1))"
        for condition in period_filters
    )
    tallies_by_model = dict(
        aggregate(picks, ["model_no"], {"tallies": tallies_expr}).collect()
    )
    ordered_tallies = [
        tallies_by_model.get(model_no, [(0, 0)] * len(period_filters))
        for model_no in range(num_models)
    ]
    return [
        [SweepRecord(n, hits, hits / n if n else None) for n, hits in period]
        for period in zip(*ordered_tallies)
    ]


def argmax_hits(records: Sequence[SweepRecord]) -> int:
    """Return the index of the model with the most hits, breaking ties by lowest index."""
    return max(range(len(records)), key=lambda model_no: records[model_no].hits)


def select_best_record(
    records: DataFrame, by: Sequence[str], candidate_col: str
) -> DataFrame:
    """Select the pick record with the highest hit rate in each group, breaking ties by lowest ``candidate_col``."""
    best_expr = (
        f"min(struct(-hit_rate AS rank, {candidate_col}, graded, hits, hit_rate))"
    )
    best_per_group = aggregate(
        records, by, {"leader": best_expr, "contenders": "count(*)"}
    )
    return best_per_group.selectExpr(*by, "leader.*", "contenders").drop("rank")


def compute_confusion_matrix(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the confusion matrix and accuracy, with a home win (1) as the positive class."""
    cells = {
        "true_home": (1, 1),
        "false_home": (1, 0),
        "false_away": (0, 1),
        "true_away": (0, 0),
    }
    count_exprs = {
        name: f"count_if({prediction} = {predicted} AND {label} = {actual})"
        for name, (predicted, actual) in cells.items()
    }
    return aggregate(
        df,
        by,
        {"games": "count(*)", **count_exprs, "accuracy": accuracy(label, prediction)},
    )


def compute_regression_metrics(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute MSE, MAE and R-squared over the rows with a non-null label and prediction."""
    agg_exprs = {
        "games": "count(*)",
        "mse": mean_squared_error(label, prediction),
        "mae": f"avg(abs({label} - {prediction}))",
        "r2": r_squared(label, prediction),
    }
    return aggregate(
        df.filter(f"{label} IS NOT NULL AND {prediction} IS NOT NULL"), by, agg_exprs
    )


def evaluate_baselines(games: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the hit rates of always picking home, away or the favourite, and the market MAE, over labelled games."""
    agg_exprs = {
        "graded": "count(*)",
        "pushes": "count_if(push = 1)",
        "home_rate": accuracy("cover", "1"),
        "away_rate": accuracy("cover", "0"),
        "favourite_rate": accuracy("cover", "int(home_line <= 0)"),
        "market_mae": mean_line_error("home_line"),
    }
    return aggregate(games.filter("played AND home_line IS NOT NULL"), by, agg_exprs)
