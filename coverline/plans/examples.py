"""Jobs that train on examples from delimited feature files, independent of the games table."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from coverline.functions.sql import with_columns, literal
from coverline.models.components import fit_component_lasso, principal_axes
from coverline.models.moments import compute_moments_by_fold, compute_moments
from coverline.operators.splits import with_folds, with_holdout
from coverline.sources import feature_files
from coverline.sources.feature_files import DEFAULT_INPUT_COLUMNS, LABEL_FIELD
from coverline.sources.store import publish_table
from coverline.sources.tables import read_table, create_small_table
from coverline.sources.text_files import (
    TextFiles,
    read_text_files,
    load_files_from_table,
)
from coverline.workspace import materialize

HOLDOUT_FRACTION = 0.25
FOLDS = 5

_KEY = ("file_id", "line_no")


def principal_components(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run PCA on the examples and return each component's loadings and explained variance.

    Publishes ``coordinates``: every example, centred and projected onto the principal components.
    """
    examples = _load_valid_examples(
        load_files_from_table(read_table(spark, data_dir, "feature_files"))
    )
    moments = compute_moments(examples, DEFAULT_INPUT_COLUMNS)
    projection, variances = principal_axes(moments, DEFAULT_INPUT_COLUMNS)
    publish_table(
        projection.transform(examples).drop(*DEFAULT_INPUT_COLUMNS),
        "coordinates",
        output,
    )
    variance_ratios = variances / (variances.sum() or np.nan)
    rows = [
        (i + 1, name, loading, variances[i], variance_ratios[i])
        for i in range(len(DEFAULT_INPUT_COLUMNS) if moments.rows > 1 else 0)
        for name, loading in zip(DEFAULT_INPUT_COLUMNS, projection.axes[:, i])
    ]
    schema = "component int, feature string, loading double, variance double, variance_share double"
    return create_small_table(spark, rows, schema)


def pca_lasso_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a cross-validated lasso on principal components and predict a 25% holdout of the archived examples."""
    predictions = _predict_held_out(
        load_files_from_table(read_table(spark, data_dir, "feature_files"))
    )
    return with_columns(predictions, {"line_no": "int(line_no)"})


def pca_lasso_folder(
    spark: SparkSession,
    folder: str,
    *,
    separator: str = ",",
    label: str = LABEL_FIELD,
    inputs: Sequence[str] = (),
) -> DataFrame:
    """Run the ``pca_lasso_predictions`` pipeline on a delimited file of any size, or a folder of such files.

    ``inputs`` defaults to all columns of the first file except ``label``.
    """
    files = feature_files.add_file_metadata(read_text_files(spark, folder), separator)
    return _predict_held_out(
        files, inputs or feature_files.infer_input_columns(files, label), label
    )


def _load_valid_examples(
    files: TextFiles,
    inputs: Sequence[str] = DEFAULT_INPUT_COLUMNS,
    label: str = LABEL_FIELD,
) -> DataFrame:
    return feature_files.get_valid_examples(
        materialize(feature_files.validate_examples(files, inputs, label))
    )


def _predict_held_out(
    files: TextFiles,
    inputs: Sequence[str] = DEFAULT_INPUT_COLUMNS,
    label: str = LABEL_FIELD,
) -> DataFrame:
    # Rename the input columns by position so they cannot collide with the columns added here.
    feature_columns = [f"x{i}" for i in range(1, len(inputs) + 1)]
    examples = with_holdout(
        _load_valid_examples(files, inputs, label).toDF(
            *_KEY, "label", *feature_columns
        ),
        _KEY,
        HOLDOUT_FRACTION,
    )
    fold_moments = compute_moments_by_fold(
        with_folds(examples.filter("NOT held_out"), _KEY, FOLDS),
        [*feature_columns, "label"],
        FOLDS,
    )
    model, alpha = fit_component_lasso(fold_moments, feature_columns)
    prediction_expr = f"IF(held_out, {model.prediction()}, NULL) AS prediction"
    return examples.selectExpr(
        *_KEY, "label", "held_out", prediction_expr, f"{literal(alpha)} AS alpha"
    )
