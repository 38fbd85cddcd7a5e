"""Meta-feature groups of stored measure names and the subsets of groups per task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metalore.functions.measures import TASK_GROUPS, group_of_base, measure_base
from metalore.operators.history import catalog_tasks


def measure_groups(profiles: DataFrame) -> DataFrame:
    """Each distinct measure name with its base (before the first '.') and group,
    matched exactly on the base name."""
    m = profiles.where(F.col("measure").isNotNull()).select("measure").distinct()
    base = measure_base(F.col("measure"))
    return m.select("measure", base.alias("base"), group_of_base(base).alias("group"))


def profile_group_subsets(profiles: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every non-empty subset of a task's groups (bit i = i-th group in alphabetical
    order) with the number of distinct stored measures it selects for that task."""
    spark = profiles.sparkSession
    bits = [(t, g, i) for t, gs in TASK_GROUPS.items() for i, g in enumerate(sorted(gs))]
    bit_df = spark.createDataFrame(bits, "task string, group string, bit int")
    subsets = spark.createDataFrame(
        [(t, s) for t, gs in TASK_GROUPS.items() for s in range(1, 2 ** len(gs))], "task string, subset_id int")
    members = subsets.join(bit_df, "task").where(F.expr("shiftright(subset_id, bit) & 1 = 1"))
    tasks = catalog_tasks(catalog).where(F.col("task").isNotNull())
    measures = (profiles.where(F.col("measure").isNotNull()).select("dataset_id", "measure").distinct()
                .join(tasks, "dataset_id").select("task", "measure").distinct())
    measures = measures.withColumn("group", group_of_base(measure_base(F.col("measure"))))
    counts = members.join(measures, ["task", "group"], "left").groupBy("task", "subset_id").agg(
        F.array_sort(F.collect_set("group")).alias("groups"),
        F.count_distinct("measure").alias("n_measures"))
    return counts.select("task", F.col("subset_id").cast("int").alias("subset_id"), "groups",
                         F.col("n_measures").cast("bigint").alias("n_measures"))
