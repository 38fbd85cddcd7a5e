"""Constant columns, very short datasets and features of very different scale (made up for the tests)."""

from __future__ import annotations

import pytest

from metalore import jobs
from store import write_store


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    """Dataset 1: a constant 0.1 beside a varying column; dataset 2: two rows."""
    columns, cells = [], []
    for dataset, size in ((1, 12), (2, 2)):
        columns += [(dataset, 0, "same", "numeric", False, False), (dataset, 1, "grows", "numeric", False, False), (dataset, 2, "y", "nominal", False, True)]
        for i in range(size):
            cells += [(dataset, i, "same", 0.1, None), (dataset, i, "grows", float(i), None), (dataset, i, "y", None, f"class_{i % 2}")]
    return write_store(spark, str(tmp_path_factory.mktemp("store")), columns, cells)


def test_constant_column_is_never_selected(spark, store):
    rows = {(r.dataset_id, r.column_name): r for r in jobs.select_fwe(spark, store).collect()}
    assert rows[1, "same"].f_value is None and not rows[1, "same"].selected


def test_short_and_constant_columns_do_not_stop_the_profile(spark, store):
    assert {r.dataset_id for r in jobs.mf_normality(spark, store).collect()} == {1, 2}
    assert jobs.mf_correlation(spark, store).count() > 0


def test_a_constant_column_separates_no_classes(spark, tmp_path):
    """Classes of 3 and 7 rows, whose averages of 0.1 differ by rounding."""
    columns = [(1, 0, "same", "numeric", False, False), (1, 1, "y", "nominal", False, True)]
    cells = [c for i in range(10) for c in ((1, i, "same", 0.1, None), (1, i, "y", None, "a" if i < 3 else "b"))]
    got = {r.measure: r.value for r in jobs.mf_cluster_centroid(spark, write_store(spark, str(tmp_path / "store"), columns, cells)).collect()}
    assert got == {"ch": None, "vdb": None}


def test_a_column_constant_in_training_moves_no_prediction(spark, tmp_path):
    columns = [(1, 0, "same", "numeric", False, False), (1, 1, "grows", "numeric", False, False), (1, 2, "y", "numeric", False, True)]

    def predictions(name: str, odd: float) -> dict:
        sides = {r.row_id: r.side for r in jobs.holdout_split(spark, plain).collect()} if odd != 0.1 else {}
        cells = [c for i in range(30) for c in ((1, i, "same", odd if sides.get(i) == "test" else 0.1, None),
                                                (1, i, "grows", float(i), None), (1, i, "y", 2.0 * i + i % 3, None))]
        folder = write_store(spark, str(tmp_path / name), columns, cells)
        return folder, {r.row_id: r.prediction for r in jobs.linear_regression(spark, folder).collect()}

    plain, expected = predictions("plain", 0.1)
    _, got = predictions("odd", 5.0)
    assert got.keys() == expected.keys() and all(abs(got[i] - expected[i]) < 1e-9 for i in got)
