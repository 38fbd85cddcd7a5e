"""Ingest jobs write their tables and quarantine; small inputs made up for the tests."""

from __future__ import annotations

from datetime import datetime

from metalore import jobs

RUNS = ("dataset_id bigint, algorithm string, k int, processor_1 string, processor_2 string, processor_3 string, "
        "score double, cpu_time double, logged_at timestamp_ntz")


def _write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(str(folder / f"{name}.parquet"))


def test_run_history_is_written_by_task_with_its_quarantine(spark, sf0001, tmp_path):
    at = datetime(2024, 1, 2)
    catalog = spark.read.parquet(f"{sf0001}/dataset_catalog.parquet")
    known = catalog.where("n_classes >= 2").first().did
    catalog.write.parquet(str(tmp_path / "dataset_catalog.parquet"))
    run = (known, "Tree(b=0.50, a= 1.0, copy=True)", 5, "None", " PCA( n=2 ) ", None, float("nan"), 1.0, at)
    _write(spark, tmp_path, "run_log", [run, run, (known, "Tree()", 3, None, None, None, 0.5, 1.0, at),
                                        (-1, "Tree()", 5, None, None, None, 0.5, 1.0, at)], RUNS)
    out = str(tmp_path / "out")
    row, = jobs.ingest_run_history(spark, str(tmp_path), out).collect()
    assert (row.task, row.algorithm, row.steps, row.length, row.score) == (
        "classification", "Tree(a=1, b=0.5)", ["PCA(n=2)"], 2, None)
    assert spark.read.parquet(f"{out}/history/task=classification").count() == 1
    reasons = {r.dataset_id: r.reason for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert reasons == {known: "bad_threshold", -1: "unknown_dataset"}


def test_knowledge_base_is_written_with_its_profiles(spark, sf0001, tmp_path):
    out = str(tmp_path / "out")
    kb = jobs.build_knowledge_base(spark, sf0001, out)
    datasets = {r.dataset_id for r in kb.select("dataset_id").distinct().collect()}
    profiles = {r.dataset_id for r in spark.read.parquet(f"{out}/profiles").select("dataset_id").distinct().collect()}
    assert datasets and profiles == datasets
    assert kb.groupBy("dataset_id").count().where("count > 50").isEmpty()


def test_search_logs_are_written_with_their_quarantine(spark, sf0001, tmp_path):
    out = str(tmp_path / "out")
    evaluations = jobs.ingest_search_logs(spark, sf0001, out)
    assert evaluations.columns[:5] == ["file_name", "run_id", "dataset_id", "k", "task"]
    assert evaluations.count() == spark.read.parquet(f"{out}/evaluations").count() > 0
    assert "reason" in spark.read.parquet(f"{out}/quarantine").columns
