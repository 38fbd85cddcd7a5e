"""Reproducible splits and samples.

Sides, folds and samples depend only on the keys of a row (a seeded MD5
prefix, see ``metalore.functions.hashing``) or on an explicit order, never on
partitioning, so reruns and recomputed tasks give the same answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metalore.functions.hashing import md5_prefix_int
from metalore.operators.history import catalog_tasks
from metalore.operators.ranks import ranks_within_groups

TEST_PERCENT = 33
N_FOLDS = 10


def holdout_sides(instances: DataFrame, test_percent: int = TEST_PERCENT) -> DataFrame:
    """``dataset_id, row_id, side``: 'test' when the hash of '<dataset_id>:<row_id>'
    modulo 100 is below ``test_percent``; unstratified."""
    h = md5_prefix_int(F.concat_ws(":", F.col("dataset_id").cast("string"), F.col("row_id").cast("string")))
    return instances.select("dataset_id", "row_id",
                            F.when(F.pmod(h, F.lit(100)) < test_percent, "test").otherwise("train").alias("side"))


def holdout_split(cells: DataFrame, test_percent: int = TEST_PERCENT) -> DataFrame:
    return holdout_sides(cells.select("dataset_id", "row_id").distinct(), test_percent)


def assign_folds(instances: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Unshuffled, stratified folds: within each class (or the whole dataset for a
    numeric target) instances ordered by row_id are cut into ``min(n_folds, m)``
    consecutive runs whose sizes differ by at most one, larger runs first."""
    stratum = F.when(F.col("is_class"), F.col("label_text"))
    groups = instances.select("dataset_id", "row_id", stratum.alias("_stratum"))
    ranked = ranks_within_groups(groups, ["dataset_id", "_stratum"], ["row_id"])
    return ranked.select("dataset_id", "row_id", ntile_of(F.col("_rank"), F.col("_size"), n_folds).alias("fold"))


def ntile_of(rank: Column, size: Column, n: int) -> Column:
    """0-based tile of a 1-based ``rank`` among ``size`` rows cut into ``min(n, size)``
    consecutive runs whose sizes differ by at most one, larger runs first."""
    base = F.floor(size / n)
    extra = size - base * n
    r0 = rank - 1
    big = extra * (base + 1)
    tile = F.when(r0 < big, F.floor(r0 / (base + 1))).otherwise(extra + F.floor((r0 - big) / base))
    return tile.cast("int")


def sample_datasets(profiles: DataFrame, catalog: DataFrame, n: int = 5, seed: int = 420) -> DataFrame:
    """Per task, the ``n`` profiled datasets with the smallest hash of '<seed>:<id>'."""
    ds = profiles.select("dataset_id").distinct().join(
        catalog_tasks(catalog).where(F.col("task").isNotNull()), "dataset_id")
    h = md5_prefix_int(F.concat(F.lit(f"{seed}:"), F.col("dataset_id").cast("string")))
    w = Window.partitionBy("task").orderBy(h, "dataset_id")
    return ds.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n).select(
        "task", F.col("rank").cast("int").alias("rank"), "dataset_id")
