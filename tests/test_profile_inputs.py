"""What the measures of stored datasets share is prepared once, and only where it is needed."""

from __future__ import annotations

import pytest

from metalore.operators import metafeatures as MF
from metalore.operators import profile_inputs as PI
from metalore.sources.tables import Tables
from store import one_column_store


@pytest.fixture()
def tables(spark, tmp_path) -> Tables:
    # Made up for the test: a missing value takes the median, and the last row has no label.
    return Tables(spark, one_column_store(spark, str(tmp_path / "store"), [1.0, None, 3.0, 5.0, 99.0], ["x", "x", "y", "x", None]))


def test_class_balance_needs_no_features(tables, monkeypatch):
    def fail(*_, **__):
        raise AssertionError("features were imputed")

    monkeypatch.setattr(PI, "imputed_features", fail)
    inp = PI.ProfileInputs.build(tables.dataset_cells, tables.dataset_columns)
    got = {r.measure: r.value for r in MF.mf_class_balance(inp).collect()}
    assert got["c1"] == pytest.approx(0.811278, abs=1e-6) and got["sc"] == 2


def test_features_do_not_read_the_stored_cells_again(tables):
    inp = PI.ProfileInputs.build(tables.dataset_cells, tables.dataset_columns)
    stored = set(tables.dataset_cells.inputFiles())
    assert stored and not stored & (set(inp.features.inputFiles()) | set(inp.instances.inputFiles()))
    assert sorted((r.row_id, r.x) for r in inp.features.collect()) == [(0, 1.0), (1, 3.0), (2, 3.0), (3, 5.0)]


@pytest.mark.parametrize("measure", ["info_theory", "quantiles", "cluster_centroid"])
def test_summaries_do_not_read_the_stored_cells_again(tables, measure):
    cells, columns = tables.dataset_cells, tables.dataset_columns
    inp = PI.ProfileInputs.build(cells, columns)
    result = MF.mf_info_theory(inp, cells, columns) if measure == "info_theory" else getattr(MF, f"mf_{measure}")(inp)
    assert not set(cells.inputFiles()) & set(result.inputFiles())
    assert result.count()
