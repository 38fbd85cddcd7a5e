"""Row ranks within groups that may be arbitrarily large.

A window ``partitionBy(group).orderBy(...)`` sends a whole group to one task,
which fails when one dataset or column holds a large share of the data.
Instead the rows are range-partitioned on ``(group, order)`` (Spark samples
the boundaries, so a large group is split over many partitions), written once
as a checkpoint so the partition of every row is fixed, ranked within each
(partition, group) slice, and offset by the sizes of the same group's slices
in earlier partitions (a small table with one row per slice).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metalore.session import checkpoint


def ranks_within_groups(df: DataFrame, keys: list[str], order: list[str],
                        num_partitions: int | None = None) -> DataFrame:
    """``df`` plus ``_rank`` (1-based position by ``order`` within ``keys``) and
    ``_size`` (rows in the group).  ``order`` must make rows of a group distinct
    (end it with a unique column) for the ranks to be reproducible."""
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = checkpoint(df.repartitionByRange(n, *keys, *order).withColumn("_pid", F.spark_partition_id()))
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_pid", *keys).orderBy(*order)))
    slices = ranged.groupBy(*keys, "_pid").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select(*keys, "_pid", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"),
                            F.sum("_c").over(Window.partitionBy(*keys)).alias("_size"))
    # Group keys may be NULL (one group), so the offsets join is null-safe.
    o = offsets.select(*[F.col(k).alias(f"_o_{k}") for k in keys], F.col("_pid").alias("_o_pid"), "_off", "_size")
    cond = [local[k].eqNullSafe(o[f"_o_{k}"]) for k in keys] + [local["_pid"] == o["_o_pid"]]
    joined = local.join(o, cond)
    return joined.select(*local.columns, "_size", (F.col("_local") + F.col("_off")).alias("_rank")).drop(
        "_pid", "_local")
