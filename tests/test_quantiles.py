"""Exact quantiles without whole-group gathering, against Spark's exact percentile."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from metalore.operators import columns as C
from metalore.operators.quantiles import exact_quantiles
from metalore.sources.tables import Tables

PROBS = [0.25, 0.5, 0.75]


def _reference(df, keys, value):
    return {tuple(r[k] for k in keys): r["q"] for r in df.groupBy(*keys).agg(
        F.percentile(value, F.array(*[F.lit(p) for p in PROBS])).alias("q")).collect()}


@pytest.mark.parametrize("num_partitions", [1, 13])
def test_matches_percentile_on_stored_columns(spark, sf001, num_partitions):
    t = Tables(spark, sf001)
    x = C.numeric_feature_cells(t.dataset_cells, t.dataset_columns)
    keys = ["dataset_id", "column_name"]
    ref = _reference(x, keys, "x")
    got = {tuple(r[k] for k in keys): [r.q0, r.q1, r.q2]
           for r in exact_quantiles(x, keys, "x", PROBS, num_partitions=num_partitions).collect()}
    assert got
    for key, values in got.items():
        for a, b in zip(values, ref[key]):
            assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9), (key, values, ref[key])


def test_ties_nulls_and_large_group(spark):
    # Made-up values: a large group with many ties and a tiny one.
    rows = [(1, float(i % 37)) for i in range(30_000)] + [(1, None)] * 5 + [(2, 3.0), (2, 1.0)]
    df = spark.createDataFrame(rows, "g int, v double")
    ref = _reference(df, ["g"], "v")
    got = {r.g: [r.q0, r.q1, r.q2] for r in exact_quantiles(df, ["g"], "v", PROBS).collect()}
    for g in (1, 2):
        assert got[g] == pytest.approx(ref[(g,)], rel=1e-12)


def test_common_values_are_counted_before_ranking(spark):
    # Made-up columns: 0/1, constant and mostly zero, and a group without a key.
    rows = [(g, v) for i in range(20_000) for g, v in (("binary", float(i % 2)), ("constant", 0.1), ("sparse", float(max(i - 19_900, 0))))]
    df = spark.createDataFrame(rows + [(None, 2.0), (None, 3.0), ("empty", None)], "g string, v double")
    got = {r.g: (r.n_values, r.q0, r.q1) for r in exact_quantiles(df, ["g"], "v", [0.5, 0.999], num_partitions=4).collect()}
    assert got == {"binary": (20_000, 0.5, 1.0), "constant": (20_000, 0.1, 0.1), None: (2, 2.5, pytest.approx(2.999)),
                   "sparse": (20_000, 0.0, pytest.approx(79.001))}
