"""Feature standardization, fitted on the training history and reused at prediction time."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from coverline.functions.sql import array, with_columns, to_double, literal, quote
from coverline.models.stages import SqlStage


def mean_of(value: str) -> str:
    """Build an aggregate expression for the mean that is exact for a constant column."""
    return f"IF(min({value}) = max({value}), min({value}), avg({value}))"


def deviation_of(value: str) -> str:
    """Build an aggregate expression for the population standard deviation, or 1 if there is no variance."""
    return f"IF(min({value}) < max({value}) AND stddev_pop({value}) > 0, stddev_pop({value}), 1D)"


def standard_score(value: str, mean: str, stddev: str) -> str:
    """Build a z-score expression. Nulls become 0, which is equivalent to mean imputation."""
    return f"coalesce(({value} - {mean}) / {stddev}, 0D)"


@dataclass(frozen=True)
class Scaler(SqlStage):
    """Each feature's mean and standard deviation over ``rows`` rows. The mean of an all-null feature is ``None``."""

    features: tuple[str, ...]
    means: tuple[float | None, ...]
    deviations: tuple[float, ...]
    rows: int

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> Scaler:
        """Fit the scaler on the non-null values in one aggregation."""
        values = [f"double({quote(name)})" for name in features]
        summary = df.selectExpr(
            array(map(mean_of, values)), array(map(deviation_of, values)), "count(*)"
        )
        means, stddevs, row_count = summary.first()
        return cls(tuple(features), tuple(means), tuple(stddevs), row_count)

    def outputs(self) -> dict[str, str]:
        return {
            name: (
                "0D"
                if mean is None
                else standard_score(quote(name), literal(mean), literal(stddev))
            )
            for name, mean, stddev in self.table()
        }

    def replaced(self) -> Sequence[str]:
        return self.features

    def only(self, features: Sequence[str]) -> Scaler:
        """Return a scaler restricted to the given features."""
        return Scaler(
            *zip(*(entry for entry in self.table() if entry[0] in features)), self.rows
        )

    def fill_gaps(self, df: DataFrame) -> DataFrame:
        """Impute nulls with each feature's mean, without scaling."""
        return with_columns(
            df,
            {
                name: f"coalesce({quote(name)}, {literal(mean or 0.0)})"
                for name, mean, _ in self.table()
            },
        )

    def table(self) -> list[tuple[str, float | None, float]]:
        """Return the name, mean and standard deviation of each feature, in order."""
        return list(zip(self.features, self.means, self.deviations))


@dataclass(frozen=True)
class MinMaxRescaler(SqlStage):
    """Clips predictions to ``[low, high]`` and rescales them to [0, 1]. A missing or zero-width range gives null."""

    low: float | None
    high: float | None

    def of(self, value: str) -> str:
        """Build the expression that clips and rescales ``value``."""
        low = to_double(self.low)
        high = to_double(self.high)
        return f"try_divide(least(greatest({value}, {low}), {high}) - {low}, {high} - {low})"

    def outputs(self) -> dict[str, str]:
        return {"prediction": self.of("prediction")}

    def replaced(self) -> Sequence[str]:
        return ("prediction",)
