"""Jobs whose result SQL can state exactly, compared with DuckDB over the same tables."""

from __future__ import annotations

import pytest

from helpers import assert_same_rows, duckdb_over
from metalore import jobs
from metalore.operators import columns as C
from metalore.operators import history as H
from metalore.operators import quantiles as Q

CASES = [
    (jobs.best_score_runs, H.BEST_SCORE_RUNS_SQL),
    (jobs.fastest_runs, H.FASTEST_RUNS_SQL),
    (jobs.select_catalog_datasets, H.SELECT_CATALOG_DATASETS_SQL),
    (jobs.resume_pending_datasets, H.RESUME_PENDING_DATASETS_SQL),
    (jobs.column_roles, C.COLUMN_ROLES_SQL),
    (jobs.impute_numeric, C.IMPUTE_NUMERIC_SQL),
    (jobs.impute_categorical, C.IMPUTE_CATEGORICAL_SQL),
    (jobs.exact_quantiles, Q.EXACT_QUARTILES_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    expected = duckdb_over(tables_dir).execute(sql).fetchdf()
    assert_same_rows(job(spark, tables_dir), expected)
