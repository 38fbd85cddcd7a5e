"""FastICA recovers independent non-Gaussian sources from a linear mixture."""

from __future__ import annotations

import numpy as np
import pytest

from metalore.operators.ica import fast_ica


def test_unmixes_two_sources(spark):
    # Made-up sources: a uniform and a Laplace signal, mixed linearly.
    rng = np.random.default_rng(5)
    n = 2000
    sources = np.column_stack([rng.uniform(-1, 1, n), rng.laplace(0, 1, n)])
    mixed = sources @ np.array([[1.0, 0.6], [0.4, 1.0]]).T + np.array([3.0, -2.0])
    vectors = spark.createDataFrame([(8, i, [float(v) for v in row]) for i, row in enumerate(mixed)],
                                    "dataset_id bigint, row_id bigint, features array<double>")
    features = spark.createDataFrame(
        [(8, i, f"c{j}", j, float(v)) for i, row in enumerate(mixed) for j, v in enumerate(row)],
        "dataset_id bigint, row_id bigint, column_name string, position int, x double")
    got = {r.row_id: r.vector for r in fast_ica(features, vectors).collect()}
    comps = np.array([got[i] for i in range(n)])
    assert comps.shape == (n, 2)
    corr = np.abs(np.corrcoef(comps.T, sources.T)[:2, 2:])
    assert corr.max(axis=0).min() > 0.95
    assert np.allclose(np.cov(comps.T), np.eye(2), atol=0.05)


def _signals(spark, datasets, n):
    # Made-up signals: a uniform and a Laplace one for each dataset, mixed linearly.
    rng = np.random.default_rng(11)
    rows = [(d, i, [float(a), float(a + b)]) for d in datasets for i, (a, b) in enumerate(zip(rng.uniform(-1, 1, n), rng.laplace(0, 1, n)))]
    vectors = spark.createDataFrame(rows, "dataset_id bigint, row_id bigint, features array<double>")
    features = spark.createDataFrame([(d, i, f"c{j}", j, v) for d, i, x in rows for j, v in enumerate(x)],
                                     "dataset_id bigint, row_id bigint, column_name string, position int, x double")
    return features, vectors


def test_datasets_of_one_block_need_no_job_for_each_pass(spark):
    features, vectors = _signals(spark, [1, 2], 100)
    jobs = []
    for passes in (2, 12):
        spark.sparkContext.setJobGroup(f"passes-{passes}", "")
        with pytest.warns(UserWarning, match="2 datasets did not converge"):
            assert fast_ica(features, vectors, max_iter=passes, tol=-1.0).count() == 200
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"passes-{passes}")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[1] < jobs[0] + 10


def test_blocks_do_not_change_the_components(spark):
    features, vectors = _signals(spark, [3], 300)
    whole, cut = ({r.row_id: r.vector for r in fast_ica(features, vectors, **given).collect()} for given in ({}, {"block_cells": 200}))
    assert len(whole) == 300 and whole.keys() == cut.keys()
    assert all(np.allclose(whole[i], cut[i], atol=1e-6) for i in whole)
