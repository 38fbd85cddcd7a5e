"""Parameter grids against products built in Python; the grids are made up for the tests."""

from __future__ import annotations

from itertools import product

import pytest

from metalore.operators.search_space import expand_search_space

SCHEMA = "space string, component string, param string, choices array<string>"


@pytest.mark.parametrize("block_size", [1, 7, 1 << 16])
def test_every_valid_combination_once(spark, block_size):
    rows = [("s", "A", "q", ["1", "2", "2", "3"]), ("s", "A", "b", ["x", "y"]), ("s", "A", "b", ["x", "y"]),
            ("s", "A", "z", ["0"]), ("s", "Plain", None, None), ("s", "None", "p", []),
            ("t", "LinearSVC", "penalty", ["l1", "l2"]), ("t", "LinearSVC", "loss", ["hinge", "squared_hinge"]),
            ("t", "LinearSVC", "dual", ["True", "False"]),
            ("t", "Agg", "linkage", ["ward", "average"]), ("t", "Agg", "affinity", ["euclidean", "l1", "precomputed"])]
    expected = [("s", "A", f"b={b}, q={q}, z=0") for b, q in product("xy", "123")] + [("s", "Plain", "")]
    expected += [("t", "LinearSVC", f"dual={d}, loss={loss}, penalty={p}") for d, loss, p in (
        ("True", "hinge", "l2"), ("True", "squared_hinge", "l2"), ("False", "squared_hinge", "l1"), ("False", "squared_hinge", "l2"))]
    expected += [("t", "Agg", f"affinity={a}, linkage={k}") for a, k in (("euclidean", "ward"), ("euclidean", "average"), ("l1", "average"))]
    got = [tuple(r) for r in expand_search_space(spark.createDataFrame(rows, SCHEMA), block_size).collect()]
    assert sorted(got) == sorted(expected)
