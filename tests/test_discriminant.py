"""Discriminant measures against a direct NumPy computation on the sf0.01 tables."""

from __future__ import annotations

import numpy as np
import pytest

from metalore import jobs
from metalore.operators.profile_inputs import ProfileInputs
from metalore.sources.tables import Tables


def test_canonical_correlations_and_wilks_lambda(spark, sf001):
    t = Tables(spark, sf001)
    inp = ProfileInputs.build(t.dataset_cells, t.dataset_columns)
    x = inp.features.toPandas()
    cls = inp.classes.where("is_class").toPandas()
    got = {(r.dataset_id, r.measure): r.value for r in jobs.mf_discriminant(spark, sf001).collect()}
    checked = 0
    for ds, g in x.groupby("dataset_id"):
        labels = cls[cls.dataset_id == ds].set_index("row_id")["cls"]
        if labels.empty:
            continue
        wide = g.pivot(index="row_id", columns="position", values="x").sort_index(axis=1)
        wide = wide.loc[wide.index.intersection(labels.index)]
        y = labels.loc[wide.index].to_numpy()
        xm = wide.to_numpy(float)
        classes = sorted(set(y))
        if len(classes) < 2:
            continue
        total = (xm - xm.mean(axis=0)).T @ (xm - xm.mean(axis=0))
        within = sum((xm[y == c] - xm[y == c].mean(axis=0)).T @ (xm[y == c] - xm[y == c].mean(axis=0))
                     for c in classes)
        lam = np.sort(np.clip(np.real(np.linalg.eigvals(np.linalg.pinv(within) @ (total - within))), 0, None))[::-1]
        lam = lam[: min(len(classes) - 1, xm.shape[1])]
        lam = lam[lam > 1e-12]
        assert got[(ds, "nr_disc")] == len(lam)
        assert got[(ds, "w_lambda")] == pytest.approx(float(np.prod(1 / (1 + lam))), rel=1e-6, abs=1e-9)
        if len(lam):
            assert got[(ds, "can_cor.mean")] == pytest.approx(float(np.sqrt(lam / (1 + lam)).mean()), rel=1e-6)
        checked += 1
    assert checked >= 5
