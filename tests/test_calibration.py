"""Tests comparing calibrated classifiers with NumPy, and Spark's tuners with the library's parameter sweep."""

import numpy as np
import pytest

from coverline.models import calibration
from coverline.models.linear import LinearModel
from coverline.models.predictors import evaluate_predictors
from coverline.sources.store import TableStore
from coverline.sources.tables import create_small_table
from tests.support import naive_models as naive


def test_calibration_handles_constant_and_perfectly_separable_scores(spark):
    games_df = create_small_table(
        spark, [(-2.0, 0), (1.0, 1), (2.0, 1), (5.0, 1)], "a double, win int"
    )
    constant_fit, separable_fit = calibration.fit_calibrations(
        [[LinearModel((), (), 7.0)], [LinearModel(("a",), (1e-6,), 0.0)]],
        games_df,
        "win",
    )
    assert (constant_fit.slope, constant_fit.shift) == pytest.approx((0, np.log(3)))
    assert naive.sigmoid(
        separable_fit.slope * np.array([-2e-6, 1e-6]) + separable_fit.shift
    ) == pytest.approx([0, 1], abs=1e-5)
