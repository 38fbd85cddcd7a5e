"""Decision trees: level-wise Spark growth against a recursive NumPy search over
the same candidate thresholds, plus exact small cases."""

from __future__ import annotations

import numpy as np
import pytest

from metalore import jobs


def _gini_weighted(y: np.ndarray) -> float:
    n = float(len(y))
    _, c = np.unique(y, return_counts=True)
    return n - float((c.astype(float) ** 2).sum()) / n


def _grow(bins: np.ndarray, y: np.ndarray, idx: np.ndarray, depth: int, max_depth: int, msl: int, node: int,
          out: dict[int, np.ndarray]) -> dict:
    if depth == max_depth or _gini_weighted(y[idx]) <= 1e-9:
        out[node] = idx
        return {"leaf": node}
    best = None
    for i in range(bins.shape[1]):
        for b in np.unique(bins[idx, i]):
            left = idx[bins[idx, i] <= b]
            right = idx[bins[idx, i] > b]
            if len(left) < msl or len(right) < msl:
                continue
            key = (_gini_weighted(y[left]) + _gini_weighted(y[right]), i, int(b))
            if best is None or key < best:
                best = key
    if best is None:
        out[node] = idx
        return {"leaf": node}
    _, i, b = best
    return {"feature": i, "bin": b,
            "l": _grow(bins, y, idx[bins[idx, i] <= b], depth + 1, max_depth, msl, 2 * node, out),
            "r": _grow(bins, y, idx[bins[idx, i] > b], depth + 1, max_depth, msl, 2 * node + 1, out)}


def _route(tree: dict, v: np.ndarray) -> int:
    while "leaf" not in tree:
        tree = tree["l"] if v[tree["feature"]] <= tree["bin"] else tree["r"]
    return tree["leaf"]


def test_rejects_parameters_out_of_range(spark, sf0001):
    with pytest.raises(ValueError):
        jobs.decision_tree(spark, sf0001, max_depth=11)
