"""Kernel feature maps: approximation of the Gaussian kernel, exact on landmarks."""

from __future__ import annotations

import math

import numpy as np
import pytest

from metalore.operators.kernels import nystroem, rbf_sampler

SCHEMA = "dataset_id bigint, row_id bigint, features array<double>"


def _made_up_vectors(spark, n, d, seed):
    # Made-up points: small Gaussian clouds so kernel values are informative.
    rng = np.random.default_rng(seed)
    rows = [(9, i, [float(v) for v in rng.normal(0, 0.4, d)]) for i in range(n)]
    return spark.createDataFrame(rows, SCHEMA), {r[1]: np.array(r[2]) for r in rows}


def test_rbf_sampler_approximates_gaussian_kernel(spark):
    df, pts = _made_up_vectors(spark, 40, 3, 1)
    z = {r.row_id: np.array(r.vector) for r in rbf_sampler(df, n_components=2000, gamma=1.0).collect()}
    assert all(len(v) == 2000 for v in z.values())
    errors = [abs(z[i] @ z[j] - math.exp(-np.sum((pts[i] - pts[j]) ** 2))) for i in range(40) for j in range(i, 40)]
    assert np.mean(errors) < 0.05
    again = {r.row_id: r.vector for r in rbf_sampler(df.repartition(7), n_components=2000).collect()}
    assert all(np.allclose(z[i], again[i]) for i in z)


def test_nystroem_exact_when_every_row_is_a_landmark(spark):
    df, pts = _made_up_vectors(spark, 8, 3, 2)
    z = {r.row_id: np.array(r.vector) for r in nystroem(df, n_components=10).collect()}
    gamma = 1.0 / 3
    for i in pts:
        for j in pts:
            assert z[i] @ z[j] == pytest.approx(math.exp(-gamma * np.sum((pts[i] - pts[j]) ** 2)), abs=1e-6)


def test_nystroem_computes_kernel_values_once_for_each_row(spark):
    df, _ = _made_up_vectors(spark, 8, 3, 2)
    plan = nystroem(df)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("exp(") == 1 and "transform(array(transform(" in plan
