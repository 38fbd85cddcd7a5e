"""Ingest appended run records into the run history.

Records are validated against the run schema, made canonical (estimator and
step texts, empty slots removed), tagged with their dataset's task from the
catalog and written partitioned by task.  Records that cannot be used go to a
quarantine table with the reason, so nothing disappears silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metalore.functions.numeric import finite
from metalore.functions.steps import canonical_slot, canonical_step
from metalore.operators.history import SLOTS, THRESHOLDS, catalog_tasks
from metalore.sources.tables import write_by_task

RUN_COLUMNS = ["dataset_id", "algorithm", "k", "processor_1", "processor_2", "processor_3", "score",
               "cpu_time", "logged_at"]
REQUIRED = ["dataset_id", "algorithm", "k", "cpu_time", "logged_at"]
HISTORY_COLUMNS = ["dataset_id", "task", "k", "algorithm", "steps", "length", "score", "cpu_time", "logged_at"]


def tag_records(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Records joined with their dataset's task, with the rejection ``reason`` (NULL when valid)."""
    tasks = catalog_tasks(catalog).withColumn("_known", F.lit(True))
    j = records.join(tasks, "dataset_id", "left")
    reason = F.when(F.greatest(*[F.col(c).isNull().cast("int") for c in REQUIRED]) == 1, "missing_field")
    reason = (reason.when(F.col("_known").isNull(), "unknown_dataset")
              .when(F.col("task").isNull(), "no_task")
              .when(~F.col("k").isin(*THRESHOLDS), "bad_threshold"))
    return j.withColumn("reason", reason)


def to_history(records: DataFrame) -> DataFrame:
    """Canonical history rows from validated records that carry a ``task``."""
    steps = F.filter(F.array(*[canonical_slot(F.col(s)) for s in SLOTS]), lambda x: x.isNotNull())
    return records.select(
        "dataset_id", "task", "k", canonical_step(F.col("algorithm")).alias("algorithm"),
        steps.alias("steps"), (F.size(steps) + 1).alias("length"),
        finite(F.col("score")).alias("score"), "cpu_time", "logged_at",
    )


def ingest_run_history(run_log: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Returns ``(history, quarantine)`` for the distinct records of ``run_log``."""
    records = run_log.select(*RUN_COLUMNS).distinct()
    tagged = tag_records(records, catalog)
    history = to_history(tagged.where(F.col("reason").isNull()))
    quarantine = tagged.where(F.col("reason").isNotNull()).select(*RUN_COLUMNS, "reason")
    return history, quarantine


def write_run_history(run_log: DataFrame, catalog: DataFrame, out_dir: str, mode: str = "errorifexists") -> DataFrame:
    """Write the history partitioned by task to ``out_dir/history`` and rejected
    records to ``out_dir/quarantine``; returns the written history."""
    history, quarantine = ingest_run_history(run_log, catalog)
    quarantine.write.mode(mode).parquet(f"{out_dir}/quarantine")
    return write_by_task(history, f"{out_dir}/history", mode)
