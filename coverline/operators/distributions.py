"""Distribution statistics for numeric columns: histograms, densities, moments and normality diagnostics.

Nulls are skipped per column. The size of each summary depends on the number of columns, not the number of rows.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame

from coverline.functions.normal import normal_quantile
from coverline.functions.sql import (
    aggregate,
    array,
    with_columns,
    literal,
    to_named_columns,
    quote,
    struct,
)
from coverline.operators.relational import (
    lookup_join,
    get_shuffle_partitions,
    with_prefix_sum,
    with_group_aggregates,
)
from coverline.sources.tables import create_small_table
from coverline.workspace import materialize

_RANKS_PER_ROW = 4096
_MOMENT_AGGREGATES = {
    "n": "count(value)",
    "mean": "avg(value)",
    "g1": "skewness(value)",
    "g2": "kurtosis(value)",
    "varies": "min(value) < max(value)",
}
_SHAPE_EXPRS = (
    "IF(varies AND n > 2, g1 * sqrt(n * (n - 1D)) / (n - 2), NULL) AS skewness",
    "IF(varies AND n > 3, ((n + 1) * g2 + 6) * (n - 1) / ((n - 2D) * (n - 3)), NULL) AS kurtosis",
)


def compute_histograms(
    df: DataFrame, columns: Sequence[str], bins: int = 10
) -> DataFrame:
    """Count each column's values in equal-width bins, including empty bins. The last bin includes the maximum."""
    binned, ranges = _assign_bins(df, columns, bins)
    counts = (
        binned.selectExpr("posexplode(bins) AS (column_no, bin)")
        .groupBy("column_no", "bin")
        .count()
    )
    edges = [
        (
            columns.index(name),
            name,
            i + 1,
            low + i * (high - low) / bins,
            low + (i + 1) * (high - low) / bins,
        )
        for name, (low, high) in ranges.items()
        for i in range(bins)
    ]
    schema = "column_no int, variable string, bin int, bin_low double, bin_high double"
    all_bins = create_small_table(df.sparkSession, edges, schema).join(
        counts, ["column_no", "bin"], "left"
    )
    return all_bins.selectExpr(
        "variable", "bin", "bin_low", "bin_high", "coalesce(count, 0) AS games"
    )


def compute_pairwise_histograms(
    df: DataFrame, columns: Sequence[str], bins: int = 10
) -> DataFrame:
    """Compute a 2D histogram for each pair of columns, omitting empty cells."""
    columns = sorted(columns)
    pairs = array(
        struct({"a": str(a), "b": str(b)})
        for a, b in itertools.combinations(range(len(columns)), 2)
    )
    binned, _ = _assign_bins(df, columns, bins)
    paired = binned.selectExpr("bins", f"inline({pairs})")
    cells = paired.selectExpr(
        "a", "b", "bins[a] AS bin_a", "bins[b] AS bin_b"
    ).na.drop()
    counts = cells.groupBy(*cells.columns).count()
    name_exprs = [
        f"{_column_name_expr(axis, columns)} AS variable_{axis}" for axis in "ab"
    ]
    return counts.selectExpr(*name_exprs, "bin_a", "bin_b", "count AS games")


def shape(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's count, mean, and bias-corrected skewness and excess kurtosis."""
    moments = aggregate(_stack_columns(df, columns), ["column_no"], _MOMENT_AGGREGATES)
    return _complete_column_summary(moments, columns).selectExpr(
        "variable", "n", "mean", *_SHAPE_EXPRS
    )


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Unpivot the columns into ``variable`` and ``value`` rows, preserving nulls and the ``id_cols``."""
    cells = array(
        struct({"variable": literal(name), "value": f"double({quote(name)})"})
        for name in columns
    )
    return df.selectExpr(*map(quote, dict.fromkeys(id_cols)), f"inline({cells})")


def summarize_by_group(
    df: DataFrame, columns: Sequence[str], target: str, group_cols: Sequence[str]
) -> DataFrame:
    """Compute counts, mean, range, skewness, kurtosis and target correlation (if both vary) per group and column."""
    both_not_null = f"value IS NOT NULL AND {quote(target)} IS NOT NULL"
    pair_exprs = {
        "_x": f"IF({both_not_null}, value, NULL)",
        "_y": f"IF({both_not_null}, double({quote(target)}), NULL)",
    }
    pearson = "greatest(-1D, least(1D, try_divide(covar_pop(_x, _y), stddev_pop(_x) * stddev_pop(_y))))"
    extra_aggs = {
        "missing": "count_if(value IS NULL)",
        "min_value": "min(value)",
        "max_value": "max(value)",
        "target_correlation": f"IF(min(_x) < max(_x) AND min(_y) < max(_y), {pearson}, NULL)",
    }
    summary = aggregate(
        with_columns(unpivot_columns(df, columns, [*group_cols, target]), pair_exprs),
        [*group_cols, "variable"],
        _MOMENT_AGGREGATES | extra_aggs,
    )
    stat_exprs = (
        "n",
        "missing",
        "mean",
        "min_value",
        "max_value",
        *_SHAPE_EXPRS,
        "target_correlation",
    )
    return summary.selectExpr(*map(quote, group_cols), "variable", *stat_exprs)


def kernel_density(
    df: DataFrame,
    column: str,
    group_cols: Sequence[str],
    num_points: int = 100,
    grid_by: Sequence[str] | None = None,
) -> DataFrame:
    """Estimate each group's Gaussian kernel ``density`` with Scott's bandwidth, on a grid from 0 to the global maximum.

    With ``grid_by``, groups with the same values in those columns share a grid from their minimum to their maximum.
    Values are pre-aggregated, so the kernel is evaluated once per distinct value rather than once per row.
    """
    values = df.selectExpr(
        *map(quote, group_cols), f"double({quote(column)}) AS _value"
    ).filter("_value IS NOT NULL")
    group_aggs = {
        "_n": "count(*)",
        "_width": "stddev_samp(_value) * pow(count(*), -0.2D)",
        "_low": "min(_value)",
        "_high": "max(_value)",
    }
    bounds = {
        "_start": "min(0D)" if grid_by is None else "min(_low)",
        "_end": "max(_high)",
    }
    groups = with_group_aggregates(
        aggregate(values, group_cols, group_aggs), grid_by or (), bounds
    ).filter("_low < _high")
    kernels = lookup_join(
        values.groupBy(*group_cols, "_value").count(), groups, group_cols
    )
    repartitioned = kernels.repartition(
        get_shuffle_partitions(df), *group_cols, "_value"
    )
    grid = repartitioned.selectExpr(
        "*", f"explode(sequence(0, {num_points - 1})) AS point"
    )
    kernel = "exp(-pow((value - _value) / _width, 2) / 2) / (_width * sqrt(2 * pi()))"
    grid_values = with_columns(
        grid, {"value": f"_start + (_end - _start) * point / {num_points - 1}"}
    )
    return aggregate(
        grid_values,
        [*group_cols, "point", "value"],
        {"density": f"sum(count / _n * {kernel})"},
    )


def fit_normal_qq(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the least-squares line and correlation of each column's normal Q-Q plot.

    Ranks are exact. Only distinct values are sorted, within range partitions, and the ranks of a frequent
    value are split into chunks across tasks to avoid skew.
    """
    counts = (
        _stack_columns(df, columns)
        .groupBy("column_no", "value")
        .count()
        .repartitionByRange("column_no", "value")
    )
    partitioned = materialize(
        with_columns(counts, {"range_no": "spark_partition_id()"})
    )
    rank_chunks = with_prefix_sum(
        partitioned, ["column_no"], "range_no", ["value"], weight="count"
    ).selectExpr(
        "column_no",
        "value",
        "total",
        "preceding + count AS last_rank",
        f"explode(sequence(preceding + 1, preceding + count, {_RANKS_PER_ROW}L)) AS first_rank",
    )
    ranks = rank_chunks.repartition(
        get_shuffle_partitions(df), "column_no", "first_rank"
    ).selectExpr(
        "*",
        f"explode(sequence(first_rank, least(first_rank + {_RANKS_PER_ROW - 1}, last_rank))) AS rank",
    )
    # Filliben's estimate of the median of each uniform order statistic.
    position = """CASE
        WHEN rank = total THEN pow(0.5D, 1 / total)
        WHEN rank = 1 THEN 1 - pow(0.5D, 1 / total)
        ELSE (rank - 0.3175D) / (total + 0.365D) END"""
    points = with_columns(
        with_columns(ranks, {"position": position}),
        {"quantile": normal_quantile("position")},
    )
    pearson = "try_divide(covar_pop(value, quantile), sqrt(var_pop(value) * var_pop(quantile)))"
    regression_aggs = {
        "n": "count(*)",
        "slope": "regr_slope(value, quantile)",
        "intercept": "regr_intercept(value, quantile)",
        "r": f"IF(min(value) < max(value), {pearson}, NULL)",
    }
    return _complete_column_summary(
        aggregate(points, ["column_no"], regression_aggs), columns
    )


def approximate_qq_points(
    df: DataFrame, columns: Sequence[str], accuracy: int = 10_000
) -> DataFrame:
    """Return each column's percentiles 1 to 99, within ``1 / accuracy`` in rank, with the standard normal quantiles."""
    probabilities = array(literal(percentile / 100) for percentile in range(1, 100))
    percentile_aggs = {
        "n": "count(*)",
        "observed": f"percentile_approx(value, {probabilities}, {accuracy})",
    }
    points = aggregate(_stack_columns(df, columns), ["column_no"], percentile_aggs)
    return points.selectExpr(
        "column_no", "n", "posexplode(observed) AS (index, observed)"
    ).selectExpr(
        f"{_column_name_expr('column_no', columns)} AS variable",
        "index + 1 AS percentile",
        "n",
        f"{normal_quantile('((index + 1) / 100)')} AS normal_quantile",
        "observed",
    )


def _stack_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    values = array(f"double({quote(name)})" for name in columns)
    return df.selectExpr(f"posexplode({values}) AS (column_no, value)").na.drop()


def _assign_bins(
    df: DataFrame, columns: Sequence[str], bins: int
) -> tuple[DataFrame, dict[str, tuple[float, float]]]:
    """Return each row's ``bins``, one per column, and the histogram range of each column with non-null values."""
    values = materialize(
        df.select(
            *to_named_columns({name: f"double({quote(name)})" for name in columns})
        )
    )
    bounds = values.selectExpr(
        *(f"array(min({quote(name)}), max({quote(name)}))" for name in columns)
    ).first()
    ranges = {
        name: (low, high) if low < high else (low - 0.5, high + 0.5)
        for name, (low, high) in zip(columns, bounds)
        if low is not None
    }

    def build_bin_expr(name: str) -> str:
        low, high = ranges.get(name, (0.0, 1.0))
        bin_number = f"1 + int({bins} * ({quote(name)} - {literal(low)}) / {literal(high - low)})"
        return f"IF({quote(name)} IS NULL, NULL, least({bins}, {bin_number}))"

    return values.selectExpr(f"{array(map(build_bin_expr, columns))} AS bins"), ranges


def _column_name_expr(index_expr: str, columns: Sequence[str]) -> str:
    return f"{array(map(literal, columns))}[{index_expr}]"


def _complete_column_summary(summary: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace ``column_no`` with the column name, adding a row with ``n`` = 0 for each column without values."""
    names = create_small_table(
        summary.sparkSession, enumerate(columns), "column_no int, variable string"
    )
    return names.join(summary, "column_no", "left").drop("column_no").na.fill(0, ["n"])
