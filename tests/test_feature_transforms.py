"""Feature transforms, tests and covariance measures: worked examples on a small
made-up store and brute-force NumPy versions over the sf0.01 tables."""

from __future__ import annotations

import math

import numpy as np
import pytest

from metalore import jobs
from metalore.operators.columns import imputed_features
from metalore.operators.transforms import instance_vectors
from metalore.sources.tables import Tables
from store import one_column_store, write_store

EXAMPLE = [1.0, 2.0, 3.0, 4.0, 10.0]


@pytest.fixture(scope="module")
def example_store(spark, tmp_path_factory):
    return one_column_store(spark, str(tmp_path_factory.mktemp("store")), EXAMPLE, ["x", "y", "x", "y", "x"])


def _by_row(df):
    return [r["value"] for r in df.orderBy("row_id").collect()]


def test_scale_standard_example(spark, example_store):
    got = _by_row(jobs.scale_standard(spark, example_store))
    assert got == pytest.approx([-0.948683, -0.632456, -0.316228, 0.0, 1.897367], abs=1e-6)


def test_scale_robust_example(spark, example_store):
    assert _by_row(jobs.scale_robust(spark, example_store)) == pytest.approx([-1, -0.5, 0, 0.5, 3.5])


def test_scale_min_max_and_max_abs(spark, example_store):
    assert _by_row(jobs.scale_min_max(spark, example_store)) == pytest.approx([0, 1 / 9, 2 / 9, 3 / 9, 1])
    assert _by_row(jobs.scale_max_abs(spark, example_store)) == pytest.approx([v / 10 for v in EXAMPLE])


def test_binarize_equality_gives_zero(spark, example_store):
    assert _by_row(jobs.binarize(spark, example_store, threshold=2.0)) == [0.0, 0.0, 1.0, 1.0, 1.0]


def test_constant_column_and_missing_values(spark, tmp_path):
    columns = [(3, 0, "c", "numeric", False, False), (3, 1, "m", "numeric", False, False),
               (3, 2, "t", "numeric", False, True)]
    cells = []
    for i in range(4):
        cells += [(3, i, "c", 5.0, None), (3, i, "m", [float("nan"), 1.0, None, 3.0][i], None),
                  (3, i, "t", float(i), None)]
    cells.append((3, 9, "c", 5.0, None))
    cells += [(3, 9, "m", 8.0, None), (3, 9, "t", None, None)]  # unlabelled: dropped
    folder = write_store(spark, str(tmp_path), columns, cells)
    mm = {(r.row_id, r.column_name): r.value for r in jobs.scale_min_max(spark, folder).collect()}
    assert mm[(0, "c")] == 0.0 and mm[(0, "m")] == 0.5 and (9, "c") not in mm
    var = {r.column_name: (r.variance, r.selected) for r in jobs.select_variance(spark, folder).collect()}
    assert var["c"] == (0.0, False) and var["m"][0] == pytest.approx(0.5) and var["m"][1]
    fwe = {r.column_name: r for r in jobs.select_fwe(spark, folder).collect()}
    assert fwe["c"].f_value is None and fwe["c"].p_value is None and not fwe["c"].selected


def test_normalize_and_polynomial(spark, tmp_path):
    columns = [(5, 0, "a", "numeric", False, False), (5, 1, "b", "numeric", False, False),
               (5, 2, "y", "nominal", False, True), (6, 0, "y", "nominal", False, True)]
    cells = [(5, 0, "a", 3.0, None), (5, 0, "b", -4.0, None), (5, 0, "y", None, "p"),
             (5, 1, "a", 0.0, None), (5, 1, "b", 0.0, None), (5, 1, "y", None, "q"),
             (6, 0, "y", None, "p")]
    folder = write_store(spark, str(tmp_path), columns, cells)
    norms = {(r.row_id, r.norm): r.vector for r in jobs.normalize_rows(spark, folder).where("dataset_id = 5").collect()}
    assert norms[(0, "l1")] == pytest.approx([3 / 7, -4 / 7])
    assert norms[(0, "l2")] == pytest.approx([0.6, -0.8])
    assert norms[(0, "max")] == pytest.approx([0.75, -1.0])
    assert norms[(1, "l2")] == [0.0, 0.0]
    poly = {(r.dataset_id, r.row_id): r.vector for r in jobs.polynomial_features(spark, folder).collect()}
    assert poly[(5, 0)] == pytest.approx([3, -4, 9, -12, 16])
    assert poly[(6, 0)] == []


# ---------------------------------------------------------------- brute force over sf0.01

@pytest.fixture(scope="module")
def matrices(spark, sf001):
    t = Tables(spark, sf001)
    pdf = imputed_features(t.dataset_cells, t.dataset_columns).toPandas()
    out = {}
    for ds, g in pdf.groupby("dataset_id"):
        wide = g.pivot(index="row_id", columns="position", values="x").sort_index(axis=1)
        out[ds] = wide.to_numpy(dtype=float)
    return out


def test_eigenvalues_and_correlation_brute_force(spark, sf001, matrices):
    eig = {(r.dataset_id, r.measure): r.value for r in jobs.mf_eigenvalues(spark, sf001).collect()}
    cor = {(r.dataset_id, r.measure): r.value for r in jobs.mf_correlation(spark, sf001).collect()}
    checked = 0
    for ds, x in matrices.items():
        if x.shape[0] < 2:
            continue
        c = np.atleast_2d(np.cov(x, rowvar=False))
        ev = np.linalg.eigvalsh(c)
        assert eig[(ds, "eigenvalues.mean")] == pytest.approx(ev.mean(), rel=1e-7, abs=1e-9)
        if len(ev) > 1:
            assert eig[(ds, "eigenvalues.sd")] == pytest.approx(ev.std(ddof=1), rel=1e-6, abs=1e-7)
        d = c.shape[0]
        if d >= 2:
            iu = np.triu_indices(d, 1)
            assert cor[(ds, "cov.mean")] == pytest.approx(np.abs(c[iu]).mean(), rel=1e-7, abs=1e-9)
            sd = np.sqrt(np.diag(c))
            with np.errstate(invalid="ignore", divide="ignore"):
                r = np.abs(c / np.outer(sd, sd))[iu]
            r = r[(sd[iu[0]] > 0) & (sd[iu[1]] > 0)]
            if len(r):
                assert cor[(ds, "cor.mean")] == pytest.approx(r.mean(), rel=1e-7, abs=1e-9)
                assert cor[(ds, "nr_cor_attr")] == pytest.approx((r >= 0.5).mean())
        checked += 1
    assert checked > 5


def test_pca_brute_force(spark, sf001, matrices):
    got = {}
    for r in jobs.pca(spark, sf001).collect():
        got.setdefault(r.dataset_id, {})[r.row_id] = r.vector
    for ds, x in matrices.items():
        if x.shape[0] < 2:
            continue
        xc = x - x.mean(axis=0)
        w, v = np.linalg.eigh(np.atleast_2d(np.cov(x, rowvar=False)))
        order = np.argsort(-w)
        w, v = w[order], v[:, order]
        v = v * np.where(v[np.argmax(np.abs(v), axis=0), np.arange(len(w))] < 0, -1, 1)
        scores = xc @ v
        distinct = [k for k in range(len(w))
                    if all(abs(w[k] - w[j]) > 1e-9 * max(abs(w[k]), 1.0) for j in range(len(w)) if j != k)]
        rows = sorted(got[ds])
        mine = np.array([got[ds][rid] for rid in rows])
        assert mine.shape == scores.shape
        for k in distinct:
            assert mine[:, k] == pytest.approx(scores[:, k], rel=1e-6, abs=1e-6)
