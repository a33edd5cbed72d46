"""Logistic home-win models stored as table rows, with one weight per scaled feature."""

from __future__ import annotations

import datetime as dt
import functools
import math
from collections.abc import Iterable

from pyspark.sql import DataFrame

from coverline.models.linear import LinearModel, weighted_sum
from coverline.schema import EFF9, TABLE_SCHEMAS
from coverline.sources.tables import create_small_table

MODELS_TABLE = "stored_models"
MODELS_PER_SCAN = 1000

_WEIGHT_COLUMNS = tuple(f"w_{feature}" for feature in EFF9)


def append_model(models: DataFrame, name: str, model: LinearModel) -> DataFrame:
    """Return the table with a logistic model on the scaled EFF9 features appended as the latest entry."""
    last_id, last_saved_at = models.selectExpr(
        "coalesce(max(model_id), 0)", "max(saved_at)"
    ).first()
    now = dt.datetime.now(dt.UTC).replace(tzinfo=None)
    row = (
        last_id + 1,
        name,
        max(now, last_saved_at or now),
        model.intercept,
        *model.weights,
    )
    return models.union(
        create_small_table(models.sparkSession, [row], TABLE_SCHEMAS[MODELS_TABLE])
    )


def get_latest_model(models: DataFrame) -> tuple[int, LinearModel] | None:
    """Return ``(model_id, model)`` for the most recently saved model, or ``None`` if the table is empty."""
    row = models.orderBy("saved_at", "model_id", ascending=False).first()
    if row is None:
        return None
    return row.model_id, LinearModel(
        EFF9, tuple(row[name] for name in _WEIGHT_COLUMNS), row.intercept, logistic=True
    )


def cross_join_models(df: DataFrame, models: DataFrame) -> DataFrame:
    """Cross join the rows with the stored models, adding ``model_id``, ``intercept`` and the weights.

    The models are sent to the tasks as one array. They are counted first and split across several scans
    if there are more than ``MODELS_PER_SCAN``.
    """
    num_buckets = max(1, math.ceil(models.count() / MODELS_PER_SCAN))

    def cross_join_bucket(bucket_id: int) -> DataFrame:
        bucket = models.filter(f"pmod(xxhash64(model_id), {num_buckets}) = {bucket_id}")
        model_array = bucket.selectExpr(
            f"collect_list(struct(model_id, intercept, {', '.join(_WEIGHT_COLUMNS)}))"
        ).scalar()
        return df.withColumn("_models", model_array).selectExpr(
            "* EXCEPT (_models)", "inline(_models)"
        )

    return functools.reduce(DataFrame.union, map(cross_join_bucket, range(num_buckets)))


def log_odds(features: Iterable[str] = EFF9) -> str:
    """Build the expression for a stored model's log-odds on a row from :func:`cross_join_models`."""
    return weighted_sum(features, _WEIGHT_COLUMNS, "intercept")
