"""A common interface for fitted models: their features, pipeline stages and output type."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from coverline.functions import betting
from coverline.functions.sql import array, with_columns, literal
from coverline.models.linear import LinearModel
from coverline.models.stages import Stage, apply_stages, load_model, save_model
from coverline.operators import metrics, picks
from coverline.sources.folders import Folder

# The implied home line for each output type: home win probability, home margin or the line itself.
MODEL_LINES = {
    "probability": betting.win_prob_to_spread("prediction"),
    "margin": "-prediction",
    "line": "prediction",
}

_METADATA_FILE = "predictor.json"


@dataclass(frozen=True)
class Predictor:
    """A pipeline that maps ``features`` to a ``prediction`` of one of the output types in ``MODEL_LINES``."""

    features: Sequence[str]
    stages: Sequence[Stage]
    output: str

    def __post_init__(self):
        if self.output not in MODEL_LINES:
            raise ValueError(
                f"a model's output must be one of {', '.join(MODEL_LINES)}"
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Predictor:
        """Load a predictor written by :meth:`save`. No training data or refitting is needed."""
        metadata = json.loads(Folder(spark, path).read_text(_METADATA_FILE))
        return cls(tuple(metadata["features"]), [load_model(path)], metadata["output"])

    def save(self, path: str) -> None:
        """Save a standard Spark ML pipeline to a new folder, with the features and output type as metadata."""
        save_model(self.stages, path)
        metadata = json.dumps({"features": list(self.features), "output": self.output})
        Folder(SparkSession.active(), path).publish_text(_METADATA_FILE, metadata)

    def after(self, scaler: Stage) -> Predictor:
        """Return a copy with ``scaler`` as its first stage, so that it accepts unscaled features."""
        return replace(self, stages=[scaler, *self.stages])

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` and drop the stages' intermediate columns."""
        return apply_stages(self.stages, df).select(*df.columns, "prediction")


def with_predictions(
    df: DataFrame, pipelines: Sequence[Sequence[Stage]]
) -> tuple[DataFrame, list[str]]:
    """Return the DataFrame with any required prediction columns added, and each pipeline's prediction expression."""
    predictions = []
    for index, stages in enumerate(pipelines):
        if len(stages) == 1 and isinstance(stages[0], LinearModel):
            predictions.append(stages[0].prediction())
        else:
            predictions.append(f"_prediction_{index}")
            df = (
                apply_stages(stages, df)
                .select(*df.columns, "prediction")
                .toDF(*df.columns, predictions[-1])
            )
    return df, predictions


def evaluate_predictors(
    predictors: Sequence[Predictor],
    matchups: DataFrame,
    periods: Sequence[str] = ("true",),
) -> list[list[metrics.SweepRecord]]:
    """Compute each model's record against the spread per period in one scan. Periods are predicates on the matchups."""
    matchups, predictions = with_predictions(
        matchups, [predictor.stages for predictor in predictors]
    )
    scored = with_columns(
        matchups, {"_periods": array(periods), "_predictions": array(predictions)}
    )
    exploded = scored.selectExpr(
        *picks.GRADING_COLUMNS,
        "_periods",
        "posexplode(_predictions) AS (model_no, prediction)",
    )
    output_type = (
        f"{array(literal(predictor.output) for predictor in predictors)}[model_no]"
    )
    when_clauses = " ".join(
        f"WHEN {literal(kind)} THEN {line}" for kind, line in MODEL_LINES.items()
    )
    graded = picks.grade_lines(exploded, f"CASE {output_type} {when_clauses} END")
    return metrics.collect_sweep_records(
        graded, len(predictors), [f"_periods[{i}]" for i in range(len(periods))]
    )
