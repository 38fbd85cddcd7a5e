"""Ranks within groups split over many partitions, against a window ranking."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from metalore.operators.ranks import ranks_within_groups
from metalore.operators.splits import ntile_of


def test_hot_group_and_null_group(spark):
    # Made-up rows: one group holds most rows, one group key is NULL.
    rows = [(1, i) for i in range(5000)] + [(2, i) for i in range(7)] + [(None, i) for i in range(30)]
    df = spark.createDataFrame(rows, "g int, r long")
    got = ranks_within_groups(df, ["g"], ["r"], num_partitions=16)
    w = Window.partitionBy("g").orderBy("r")
    ref = df.select("g", "r", F.row_number().over(w).alias("ref_rank"),
                    F.count(F.lit(1)).over(Window.partitionBy("g")).alias("ref_size"),
                    (F.ntile(10).over(w) - 1).alias("ref_tile"))
    j = got.join(ref, [got.g.eqNullSafe(ref.g), got.r == ref.r])
    assert j.count() == len(rows)
    assert j.where((F.col("_rank") != F.col("ref_rank")) | (F.col("_size") != F.col("ref_size"))).count() == 0
    tiles = j.select(ntile_of(F.col("_rank"), F.col("_size"), 10).alias("t"), "ref_tile")
    assert tiles.where(F.col("t") != F.col("ref_tile")).count() == 0
