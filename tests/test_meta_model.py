"""Improvement models: training summary, saved-model reuse and query statuses."""

from __future__ import annotations

from pyspark.sql import functions as F

from metalore import jobs


def test_train_then_predict_reuses_saved_models(spark, sf001):
    summary = {(r.task, r.family): r for r in jobs.train_meta_model(spark, sf001).collect()}
    assert summary, "no model was trained"
    for r in summary.values():
        assert 0 < r.n_test < r.n_rows
        assert abs(r.n_test / r.n_rows - 0.3) < 0.2
        assert 0.0 <= r.holdout_accuracy <= 1.0
    first = {r.query_id: (r.status, r.prediction) for r in jobs.predict_improvement(spark, sf001).collect()}
    again = {r.query_id: (r.status, r.prediction) for r in jobs.predict_improvement(spark, sf001).collect()}
    assert first == again
    queries = spark.read.parquet(f"{sf001}/chain_queries.parquet")
    assert len(first) == queries.count()
    for status, prediction in first.values():
        assert status in ("ok", "unknown_step", "invalid_task")
        assert (prediction is None) == (status != "ok")
        assert prediction in (None, 0, 1)
    bad_task = {r.query_id for r in queries.where(
        ~F.lower(F.trim("task")).isin("classification", "regression")).collect()}
    assert all(first[q][0] == "invalid_task" for q in bad_task)
