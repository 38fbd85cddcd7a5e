"""Normality counts: aggregated K^2 p-values against a per-column NumPy computation."""

from __future__ import annotations

import math

import numpy as np
import pytest

from metalore import jobs
from metalore.operators.metafeatures import normality_pvalues
from metalore.operators.profile_inputs import ProfileInputs
from metalore.sources.tables import Tables


def _k2_pvalue(x: np.ndarray) -> float | None:
    n = float(len(x))
    d = x - x.mean()
    m2, m3, m4 = (d ** 2).mean(), (d ** 3).mean(), (d ** 4).mean()
    if n < 8 or m2 <= 0:
        return None
    g1, b2 = m3 / m2 ** 1.5, m4 / m2 ** 2
    y = g1 * math.sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    beta2 = 3 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    w2 = math.sqrt(2 * (beta2 - 1)) - 1
    delta, alpha = 1 / math.sqrt(0.5 * math.log(w2)), math.sqrt(2 / (w2 - 1))
    y = (y if y != 0 else 1.0) / alpha
    zs = delta * math.log(y + math.sqrt(y * y + 1))
    e = 3 * (n - 1) / (n + 1)
    var_b2 = 24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    xk = (b2 - e) / math.sqrt(var_b2)
    sb1 = 6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * math.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    a = 6 + 8 / sb1 * (2 / sb1 + math.sqrt(1 + 4 / sb1 ** 2))
    denom = 1 + xk * math.sqrt(2 / (a - 4))
    if denom == 0:
        return None
    t2 = math.copysign(abs((1 - 2 / a) / abs(denom)) ** (1 / 3), denom)
    zk = (1 - 2 / (9 * a) - t2) / math.sqrt(2 / (9 * a))
    return math.exp(-(zs * zs + zk * zk) / 2)


def test_pvalues_match_direct_computation(spark, sf001):
    t = Tables(spark, sf001)
    inp = ProfileInputs.build(t.dataset_cells, t.dataset_columns)
    x = inp.features.toPandas()
    got = {(r.dataset_id, r.column_name): r.p_norm for r in normality_pvalues(inp.features).collect()}
    counts = {r.dataset_id: r.nr_norm for r in jobs.mf_normality(spark, sf001).collect()}
    expected_counts: dict[int, int] = {}
    for (ds, col), g in x.groupby(["dataset_id", "column_name"]):
        want = _k2_pvalue(g["x"].dropna().to_numpy(float))
        if want is None:
            assert got[(ds, col)] is None
        else:
            assert got[(ds, col)] == pytest.approx(want, rel=1e-6, abs=1e-12)
        expected_counts[ds] = expected_counts.get(ds, 0) + int(want is not None and want > 0.05)
    for ds, c in expected_counts.items():
        assert counts[ds] == c
    assert set(counts) == {r.dataset_id for r in inp.datasets.collect()}


def test_normal_sample_kept_and_skewed_sample_rejected(spark):
    rng = np.random.default_rng(7)
    rows = [(1, "normal", i, float(v)) for i, v in enumerate(rng.normal(size=2000))]
    rows += [(1, "exponential", i, float(v)) for i, v in enumerate(rng.exponential(size=2000))]
    rows += [(1, "short", i, float(i)) for i in range(5)]
    rows += [(1, "constant", i, 3.0) for i in range(50)]
    df = spark.createDataFrame(rows, "dataset_id bigint, column_name string, row_id bigint, x double")
    p = {r.column_name: r.p_norm for r in normality_pvalues(df).collect()}
    assert p["normal"] > 0.05
    assert p["exponential"] < 1e-6
    assert p["short"] is None and p["constant"] is None
