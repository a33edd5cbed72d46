"""Fitted stages implemented in plain SQL, and their persistence as standard Spark ML pipelines."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame

from coverline.functions.sql import with_columns, quote


class SqlStage(ABC):
    """A fitted stage whose output columns are SQL expressions over its input, so it benefits from Spark codegen."""

    @abstractmethod
    def outputs(self) -> dict[str, str]:
        """Return the SQL expression for each output column."""

    def replaced(self) -> Sequence[str]:
        """Return the output columns that overwrite an input column."""
        return ()

    def transform(self, df: DataFrame) -> DataFrame:
        """Apply the stage."""
        return with_columns(df, self.outputs())

    def as_transformer(self) -> Transformer:
        """Convert the stage to a Spark ML transformer."""
        passthrough = (
            f"* EXCEPT ({', '.join(map(quote, self.replaced()))})"
            if self.replaced()
            else "*"
        )
        output_exprs = ", ".join(
            f"{expression} AS {quote(name)}"
            for name, expression in self.outputs().items()
        )
        return SQLTransformer(
            statement=f"SELECT {passthrough}, {output_exprs} FROM __THIS__"
        )


Stage = SqlStage | Transformer


def apply_stages(stages: Sequence[Stage], df: DataFrame) -> DataFrame:
    """Apply fitted stages in order."""
    for stage in stages:
        df = stage.transform(df)
    return df


def save_model(stages: Sequence[Stage], path: str) -> None:
    """Save fitted stages, typically a scaler and a model, to a new folder."""
    PipelineModel(
        [
            stage.as_transformer() if isinstance(stage, SqlStage) else stage
            for stage in stages
        ]
    ).save(path)


def load_model(path: str) -> PipelineModel:
    """Load a pipeline written by :func:`save_model`. No training data or refitting is needed."""
    return PipelineModel.load(path)
