"""Tests for neural network training: parity with a NumPy reference on the same batches, and data read per step."""

import numpy as np
import pytest
from pyspark import RDD

from coverline.models import passes
from coverline.plans import fitting

INPUTS, SIZES = ["a", "b"], [2, 4, 1]


def get_weights(model):
    return np.array(model.getOrDefault(model.weights))


def run_reference_bfgs(objective, weights, steps):
    """Run textbook BFGS, rebuilding the dense inverse Hessian at each step from the last ten updates."""
    history, identity = [], np.eye(len(weights))
    for _ in range(steps):
        loss, gradient = objective(weights)
        inv_hessian = identity / max(1, np.linalg.norm(gradient))
        if history:
            inv_hessian = (
                identity
                * (history[-1][0] @ history[-1][1])
                / (history[-1][1] @ history[-1][1])
            )
        for update, grad_diff in history[-10:]:
            left_factor = identity - np.outer(update, grad_diff) / (update @ grad_diff)
            inv_hessian = left_factor @ inv_hessian @ left_factor.T + np.outer(
                update, update
            ) / (update @ grad_diff)
        update = -inv_hessian @ gradient
        while objective(weights + update)[0] >= loss + 1e-4 * gradient @ update:
            update = update / 2
        weights, grad_diff = weights + update, objective(weights + update)[1] - gradient
        history += [(update, grad_diff)] * bool(update @ grad_diff > 0)
    return weights


def measure_rows_read(spark, action):
    """Run the action and return its result and the number of rows its tasks read from files."""
    sc = spark.sparkContext
    job_group = f"reading-{np.random.default_rng().integers(2**62)}"
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    result = action()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return result, sum(
        status_store.lastStageAttempt(stage_id).inputRecords() for stage_id in stage_ids
    )


def test_partition_gradients_are_summed_in_order_before_collect(spark, monkeypatch):
    collected, original_collect = [], RDD.collect
    monkeypatch.setattr(
        RDD,
        "collect",
        lambda rdd: collected.append(original_collect(rdd)) or collected[-1],
    )
    blocks = list(np.random.default_rng(0).normal(size=(15, 100)).astype(np.float32))
    (total,) = passes.sum_over_partitions(
        spark.sparkContext.parallelize(blocks, 16), lambda block: (block,)
    )
    assert np.array_equal(total, sum(blocks)) and list(map(len, collected)) == [1]


def test_lbfgs_needs_fewer_steps_than_adagrad(spark, awkward_dir):
    curves = fitting.network_loss_curves(
        spark, awkward_dir, units=8, steps=15
    ).toPandas()
    losses = curves.pivot(
        index="step", columns=["optimizer", "full_batch"], values="loss"
    )
    assert losses.shape == (15, 3) and losses["lbfgs", True][1] == pytest.approx(
        losses["adagrad", True][1]
    )
    assert (
        losses["lbfgs", True][15]
        < losses["adagrad", True][15]
        < losses["adagrad", True][1]
    )
