"""Information measures of datasets whose attributes are all numeric, against a NumPy computation."""

from __future__ import annotations

import numpy as np
import pytest

from metalore import jobs
from metalore.operators.profile_inputs import ProfileInputs
from metalore.sources.tables import Tables


def _entropy(*labels) -> float:
    counts = np.unique(np.stack([np.unique(v, return_inverse=True)[1] for v in labels]), axis=1, return_counts=True)[1]
    share = counts / counts.sum()
    return float(-(share * np.log2(share)).sum())


def test_numeric_attributes_are_measured_in_bins(spark, sf001):
    t = Tables(spark, sf001)
    inp = ProfileInputs.build(t.dataset_cells, t.dataset_columns)
    mixed = {r.dataset_id for r in t.dataset_columns.where("is_categorical AND NOT is_target").select("dataset_id").distinct().collect()}
    cells = inp.features.join(inp.classes.select("dataset_id", "row_id", "cls"), ["dataset_id", "row_id"]).toPandas()
    cells = cells[~cells["dataset_id"].isin(mixed)]
    assert len(cells)
    got = {(r.dataset_id, r.measure): r.value for r in jobs.mf_info_theory(spark, sf001).collect()}
    for dataset, own in cells.groupby("dataset_id"):
        attr, joint = [], []
        for _, column in own.groupby("column_name"):
            x = column["x"].to_numpy(float)
            bins = np.searchsorted(np.quantile(x, np.arange(1, 10) / 10), x - 1e-12 * np.abs(x))
            attr.append(_entropy(bins))
            joint.append(_entropy(bins, column["cls"].astype(str).to_numpy()))
        assert got[dataset, "attr_ent.mean"] == pytest.approx(np.mean(attr), abs=1e-6)
        assert got[dataset, "joint_ent.mean"] == pytest.approx(np.mean(joint), abs=1e-6)
