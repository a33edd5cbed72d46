"""Column profiling and correlation summaries that provide the data for common charts."""

from __future__ import annotations

import functools
import itertools
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    lit,
    pandas_udf,
    posexplode,
    shiftrightunsigned,
    xxhash64,
)

from coverline.functions.sql import (
    aggregate,
    array,
    with_columns,
    literal,
    quote,
    struct,
)
from coverline.models.moments import compute_pairwise_moments
from coverline.operators.relational import lookup_join, get_shuffle_partitions
from coverline.sources.tables import create_small_table

_Z_SCORE_95 = 1.96

# A sketch of 2 ** 14 registers has a standard error of 0.8%.
_SKETCH_BITS = 14


def compute_exact_cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's type, distinct count and missing count, ranked by ascending cardinality.

    Columns of the same type are unpivoted and counted by value, so each is read once and none needs a cast.
    """
    dtypes, count_dfs = dict(df.dtypes), []
    for dtype in dict.fromkeys(dtypes[name] for name in columns):
        names = [name for name in columns if dtypes[name] == dtype]
        unpivoted_df = df.selectExpr(
            f"posexplode({array(_nan_to_null(name, dtype) for name in names)}) AS (column_no, value)"
        )
        agg_exprs = {
            "levels": "count(value)",
            "missing": "sum(IF(value IS NULL, count, 0))",
        }
        counts_df = aggregate(
            unpivoted_df.groupBy("column_no", "value").count(), ["column_no"], agg_exprs
        )
        count_dfs.append(
            counts_df.selectExpr(
                f"{array(map(literal, names))}[column_no] AS column_name", *agg_exprs
            )
        )
    column_types = [(name, dtypes[name]) for name in columns]
    columns_df = create_small_table(
        df.sparkSession, column_types, "column_name string, data_type string"
    )
    cardinality_df = columns_df.join(
        functools.reduce(DataFrame.union, count_dfs), "column_name", "left"
    ).na.fill(0)
    return with_columns(
        cardinality_df, {"position": "row_number() OVER (ORDER BY levels, column_name)"}
    )


def estimate_cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's type, non-missing count and approximate distinct count (within about 1%).

    A single aggregation builds a HyperLogLog sketch per column, so each task emits a few kilobytes at any data size.
    """
    dtypes = dict(df.dtypes)

    def build_summary_expr(name: str) -> str:
        value = _nan_to_null(name, dtypes[name])
        sketch = f"hll_sketch_agg(IF({value} IS NULL, NULL, xxhash64({value})), {_SKETCH_BITS})"
        metadata = {"column_name": literal(name), "data_type": literal(dtypes[name])}
        return struct(
            metadata
            | {
                "present": f"count({value})",
                "approx_levels": f"hll_sketch_estimate({sketch})",
            }
        )

    return df.selectExpr(
        f"{array(map(build_summary_expr, columns))} AS columns"
    ).selectExpr("inline(columns)")


def group_means(df: DataFrame, by: Sequence[str], target: str) -> DataFrame:
    """Return ``games``, ``mean`` and a normal 95% confidence interval per group; single-row groups have no interval."""
    value = quote(target)
    margin_of_error = f"{literal(_Z_SCORE_95)} * try_divide(stddev_samp({value}), sqrt(count({value})))"
    mean = f"avg({value})"
    agg_exprs = {
        "games": f"count({value})",
        "mean": mean,
        "ci_low": f"{mean} - {margin_of_error}",
        "ci_high": f"{mean} + {margin_of_error}",
    }
    return aggregate(df, by, agg_exprs)


def bootstrap_means(
    df: DataFrame,
    by: Sequence[str],
    target: str,
    num_resamples: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Return ``games``, ``mean`` and a bootstrap 95% confidence interval per group.

    Uses the Poisson bootstrap: each resample gives every row a Poisson(1) weight. The combined weight of ``n`` rows
    with the same value is Poisson(n), so only the distinct values need to be resampled.
    """

    @pandas_udf("array<bigint>")
    def sample_poisson_weights(counts: pd.Series, seeds: pd.Series) -> pd.Series:
        return pd.Series(
            [
                np.random.default_rng(rng_seed).poisson(count, num_resamples)
                for count, rng_seed in zip(counts, seeds)
            ]
        )

    values_df = df.selectExpr(
        *map(quote, by), f"double({quote(target)}) AS _value"
    ).where("_value IS NOT NULL")
    values_df = (
        values_df.groupBy(*by, "_value")
        .count()
        .repartition(get_shuffle_partitions(df), *by, "_value")
    )
    value_seed = shiftrightunsigned(xxhash64(lit(seed), *by, "_value"), 1)
    weights_df = values_df.select(
        *by,
        "_value",
        posexplode(sample_poisson_weights("count", value_seed)).alias(
            "_resample", "count"
        ),
    )
    mean = "try_divide(sum(count * _value), sum(count))"
    resample_means_df = aggregate(weights_df, [*by, "_resample"], {"mean": mean})
    interval_df = aggregate(
        resample_means_df,
        by,
        {"ci_low": "percentile(mean, 0.025)", "ci_high": "percentile(mean, 0.975)"},
    )
    return lookup_join(
        aggregate(values_df, by, {"games": "sum(count)", "mean": mean}), interval_df, by
    )


def compute_correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Return each pair's Pearson correlation over the ``games`` with both values; null if either is constant there."""
    unique_pairs = sorted({tuple(sorted(pair)) for pair in pairs})
    moments = compute_pairwise_moments(df, unique_pairs)
    denominators = np.sqrt(moments.scatter[:, 0, 0]) * np.sqrt(moments.scatter[:, 1, 1])
    pearson = np.clip(
        moments.scatter[:, 0, 1] / np.where(denominators > 0, denominators, np.nan),
        -1,
        1,
    )
    stats_by_pair = dict(
        zip(unique_pairs, zip(moments.rows.astype(int).tolist(), pearson.tolist()))
    )
    rows = [(*pair, *stats_by_pair[tuple(sorted(pair))]) for pair in pairs]
    return create_small_table(
        df.sparkSession,
        rows,
        "variable_a string, variable_b string, games bigint, correlation double",
    )


def compute_correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the full correlation matrix in long format."""
    return compute_correlations(df, list(itertools.product(columns, repeat=2)))


def rank_by_correlation(
    df: DataFrame, columns: Sequence[str], target: str
) -> DataFrame:
    """Rank columns by their absolute correlation (``strength``) with the target, weakest first."""
    return compute_correlations(df, [(name, target) for name in columns]).selectExpr(
        "variable_a AS variable",
        "correlation",
        "abs(correlation) AS strength",
        "row_number() OVER (ORDER BY round(abs(correlation), 12) NULLS LAST, variable_a) AS position",
    )


def _nan_to_null(name: str, dtype: str) -> str:
    return (
        f"nanvl({quote(name)}, NULL)" if dtype in ("float", "double") else quote(name)
    )
