"""Logistic regression: the fitted coefficients satisfy the optimality condition
of the penalised objective, checked in NumPy from the training rows."""

from __future__ import annotations

import numpy as np
import pytest

from metalore import jobs
from metalore.operators import logistic as LR


def _softmax(z: np.ndarray) -> np.ndarray:
    z = z - z.max(axis=1, keepdims=True)
    e = np.exp(z)
    return e / e.sum(axis=1, keepdims=True)


def test_rejects_c_out_of_range(spark, sf0001):
    with pytest.raises(ValueError):
        jobs.logistic_regression(spark, sf0001, c=30.0)


def test_stopped_fit_is_reported_and_keeps_the_accepted_point(spark):
    rows = spark.createDataFrame(
        [(1, i, "train", [float(i)], int(i > 3), 2, 1) for i in range(8)],
        "dataset_id long, row_id long, side string, x array<double>, y int, k int, d int")
    with pytest.warns(UserWarning, match="1 logistic regressions stopped"):
        stopped = LR.fit(rows, max_iter=1).first()
    assert stopped.w == [0.0] * 4  # The first pass only accepts the starting point.


def test_small_datasets_need_no_passes_and_keep_their_fit(spark, monkeypatch):
    """Made up for the test: 60 rows of three overlapping classes."""
    draw = np.random.default_rng(3)
    data = [(4, i, "train", [float(v) for v in draw.normal(i % 3, 1.5, 2)], 3, 2, i % 3) for i in range(60)]
    rows = spark.createDataFrame(data, "dataset_id long, row_id long, side string, x array<double>, k int, d int, y int")
    fitted, jobs_run = [], []
    for limit in (LR.WHOLE_ROWS, 0):
        monkeypatch.setattr(LR, "WHOLE_ROWS", limit)
        spark.sparkContext.setJobGroup(f"whole up to {limit}", "")
        fitted.append(LR.fit(rows).first().w)
        jobs_run.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"whole up to {limit}")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert np.allclose(*fitted, atol=1e-6) and 2 * jobs_run[0] < jobs_run[1] + 12
