"""Per-dataset estimators against brute-force NumPy fits on the sf0.01 tables.

The reference side reads the Parquet files with pandas and rebuilds sides,
imputation and each model independently of the library."""

from __future__ import annotations

import hashlib
import math
import os

import numpy as np
import pandas as pd
import pytest

from metalore import jobs


@pytest.fixture(scope="module")
def datasets(sf001):
    cells = pd.read_parquet(os.path.join(sf001, "dataset_cells.parquet"))
    cols = pd.read_parquet(os.path.join(sf001, "dataset_columns.parquet"))
    out = {}
    for ds, dcols in cols.groupby("dataset_id"):
        target = dcols[dcols.is_target].iloc[0]
        feats = dcols[~dcols.is_target & (dcols.data_type == "numeric") & ~dcols.is_categorical].sort_values("position")
        c = cells[cells.dataset_id == ds]
        is_class = target.data_type != "numeric"
        t = c[c.column_name == target.column_name].set_index("row_id")
        y = t.str_value if is_class else t.num_value.where(np.isfinite(t.num_value))
        y = y.dropna()
        wide = c[c.column_name.isin(feats.column_name)].pivot(index="row_id", columns="column_name", values="num_value")
        wide = wide.reindex(index=y.index, columns=list(feats.column_name)).astype(float)
        wide = wide.where(np.isfinite(wide))
        test = np.array([int(hashlib.md5(f"{ds}:{r}".encode()).hexdigest()[:8], 16) % 100 < 33 for r in y.index])
        train_x = wide[~test]
        med = train_x.median(skipna=True)
        keep = med.notna()
        x = wide.loc[:, keep].fillna(med[keep])
        out[ds] = (is_class, x.to_numpy(float), y.to_numpy(), np.asarray(y.index), test)
    return out


def test_naive_bayes(spark, sf001, datasets):
    got = {(r.dataset_id, r.row_id): r.prediction for r in jobs.naive_bayes(spark, sf001).collect()}
    checked = 0
    for ds, (is_class, x, y, rows, test) in datasets.items():
        if not is_class or test.all() or not test.any():
            continue
        xtr, ytr = x[~test], y[~test]
        classes = np.array(sorted(set(ytr)))
        eps = 1e-9 * (xtr.var(axis=0).max() if xtr.shape[1] else 0.0)
        scores = []
        for c in classes:
            xc = xtr[ytr == c]
            s = np.full(test.sum(), math.log(len(xc) / len(xtr)))
            if x.shape[1]:
                mu, var = xc.mean(axis=0), xc.var(axis=0) + eps
                s = s + (-0.5 * np.log(2 * np.pi * var) - (x[test] - mu) ** 2 / (2 * var)).sum(axis=1)
            scores.append(s)
        pred = classes[np.argmax(np.array(scores), axis=0)]
        for rid, p in zip(rows[test], pred):
            assert got[(ds, rid)] == p, (ds, rid)
            checked += 1
    assert checked > 50


def test_linear_regression(spark, sf001, datasets):
    got = {(r.dataset_id, r.row_id): r.prediction for r in jobs.linear_regression(spark, sf001).collect()}
    checked = 0
    for ds, (is_class, x, y, rows, test) in datasets.items():
        if is_class or test.all() or not test.any():
            continue
        y = y.astype(float)
        a = np.column_stack([x[~test], np.ones((~test).sum())])
        coef, *_ = np.linalg.lstsq(a, y[~test], rcond=None)
        pred = np.column_stack([x[test], np.ones(test.sum())]) @ coef
        scale = max(1.0, float(np.abs(y).max()))
        for rid, p in zip(rows[test], pred):
            assert got[(ds, rid)] == pytest.approx(p, rel=1e-6, abs=1e-6 * scale), (ds, rid)
            checked += 1
    assert checked > 20


def test_knn_predict(spark, sf001, datasets):
    got = {(r.dataset_id, r.row_id): (r.prediction_text, r.prediction_value)
           for r in jobs.knn_predict(spark, sf001).collect()}
    checked = 0
    for ds, (is_class, x, y, rows, test) in datasets.items():
        if test.all() or not test.any():
            continue
        xtr, ytr, rtr = x[~test], y[~test], rows[~test]
        for xi, rid in zip(x[test], rows[test]):
            diff = xi[None, :] - xtr
            dist = np.sqrt((diff * diff).sum(axis=1))
            nearest = np.lexsort((rtr, dist))[:5]
            if is_class:
                labels, counts = np.unique(ytr[nearest], return_counts=True)
                expect = sorted(zip(-counts, labels))[0][1]
                assert got[(ds, rid)] == (expect, None), (ds, rid)
            else:
                assert got[(ds, rid)][1] == pytest.approx(float(np.mean(ytr[nearest].astype(float))), rel=1e-9)
                assert got[(ds, rid)][0] is None
            checked += 1
    assert checked > 50
