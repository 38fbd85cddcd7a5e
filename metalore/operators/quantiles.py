"""Exact and approximate quantiles per group.

Exact quantiles rank each group's distinct values with their counts, spread
over range partitions, so neither a large group nor a very common value ends
up in one task.  ``approx_quantiles`` uses ``percentile_approx`` with a stated
rank error instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metalore.session import written


def approx_quantiles(df: DataFrame, keys: list[str], value: str, probs: list[float],
                     rel_error: float = 0.01) -> DataFrame:
    """Approximate quantiles: each result is an observed value whose rank is within
    ``rel_error * n`` of the exact rank.  One row per key group and probability."""
    accuracy = int(max(1.0, 1.0 / rel_error))
    agg = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.percentile_approx(value, probs, accuracy).alias("_qs")
    )
    return agg.select(*keys, F.posexplode("_qs").alias("_i", "value")).select(
        *keys, F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("_i") + 1).alias("q"), "value"
    )


def approx_quantile_profile(feature_cells: DataFrame, feature_columns: DataFrame,
                            rel_error: float = 0.001, probs: tuple[float, ...] = (0.25, 0.5, 0.75)) -> DataFrame:
    """Approximate quartiles of every numeric feature column from a mergeable
    sketch (``percentile_approx``), so a column of any size costs one small
    summary per task.  Columns without an observed value give NULL values.

    ``feature_cells`` has ``dataset_id, column_name, x`` with missing values NULL.
    """
    keys = ["dataset_id", "column_name"]
    qs = approx_quantiles(feature_cells, keys, "x", list(probs), rel_error)
    grid = feature_columns.select(*keys).distinct().select(
        *keys, F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("q"))
    return grid.join(qs, keys + ["q"], "left").select(*keys, "q", F.col("value").cast("double").alias("value"))


def exact_quantiles(df: DataFrame, keys: list[str], value: str, probs: list[float],
                    num_partitions: int | None = None) -> DataFrame:
    """Exact quantiles per group without gathering a whole group in one task.

    The q-quantile is the value at position ``(n-1)q`` of the sorted non-NULL
    values, interpolating linearly between the two neighbouring ranks (the
    definition of Spark's ``percentile``).

    Values are counted first (combined on the map side), then the distinct
    values are range-partitioned by group and value and written once, so the
    partition of each is fixed.  The sizes of a group's slices tell which slice
    holds a wanted rank; only those slices are ranked, each by itself.

    Output: ``keys``, the number of values ``n_values``, and one column
    ``q0, q1, ...`` per probability.  Groups without a value are left out.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # As one struct, group keys that are NULL join like any other.
    counts = df.where(F.col(value).isNotNull()).groupBy(
        F.struct(*keys).alias("_g"), F.col(value).cast("double").alias("_x")).agg(F.count(F.lit(1)).alias("_c"))
    ranged = written(counts.repartitionByRange(n, "_g", "_x").withColumn("_pid", F.spark_partition_id()))

    group = Window.partitionBy("_g")
    slices = ranged.groupBy("_g", "_pid").agg(F.sum("_c").alias("_in")).select(
        "_g", "_pid", (F.sum("_in").over(group.orderBy("_pid")) - F.col("_in")).alias("_before"), "_in",
        F.sum("_in").over(group).alias("n_values"))
    positions = [(F.col("n_values") - 1) * F.lit(float(p)) for p in probs]
    ranks = [(F.floor(pos), F.ceil(pos)) for pos in positions]
    holds = F.lit(False)
    for low, high in ranks:
        holds = holds | ((high >= F.col("_before")) & (low < F.col("_before") + F.col("_in")))

    end = F.col("_before") + F.sum("_c").over(Window.partitionBy("_g", "_pid").orderBy("_x"))
    placed = ranged.join(slices.where(holds), ["_g", "_pid"]).withColumn("_end", end)

    def value_at(rank):
        return F.max(F.when((rank < F.col("_end")) & (rank >= F.col("_end") - F.col("_c")), F.col("_x")))

    found = placed.groupBy("_g", "n_values").agg(
        *[value_at(rank).alias(f"_{side}{i}") for i, pair in enumerate(ranks) for side, rank in zip(("low", "high"), pair)])
    between = [F.when(F.col(f"_low{i}") == F.col(f"_high{i}"), F.col(f"_low{i}")).otherwise(
        F.col(f"_low{i}") + (pos - F.floor(pos)) * (F.col(f"_high{i}") - F.col(f"_low{i}"))).alias(f"q{i}")
        for i, pos in enumerate(positions)]
    return found.select("_g.*", "n_values", *between)


def exact_quartiles(feature_cells: DataFrame, feature_columns: DataFrame) -> DataFrame:
    """Exact quartiles of every numeric feature column and its number of observed values.

    One row per column and ``q``; the value is NULL where nothing was observed.
    """
    keys = ["dataset_id", "column_name"]
    quartiles = [0.25, 0.5, 0.75]
    found = exact_quantiles(feature_cells, keys, "x", quartiles)
    rows = F.explode(F.array(*[F.struct(F.lit(q).alias("q"), F.col(f"q{i}").alias("value")) for i, q in enumerate(quartiles)]))
    return feature_columns.select(*keys).distinct().join(found, keys, "left").select(
        *keys, F.coalesce("n_values", F.lit(0)).cast("long").alias("n_values"), rows.alias("_r")).select(
        *keys, "_r.q", "n_values", "_r.value")


#: What ``exact_quartiles`` returns for the stored datasets, as DuckDB SQL.
EXACT_QUARTILES_SQL = """
SELECT f.dataset_id, f.column_name, p.q,
       count(c.num_value) FILTER (WHERE isfinite(c.num_value)) AS n_values,
       CASE p.q WHEN 0.25 THEN quantile_cont(c.num_value, 0.25) FILTER (WHERE isfinite(c.num_value))
                WHEN 0.5 THEN quantile_cont(c.num_value, 0.5) FILTER (WHERE isfinite(c.num_value))
                ELSE quantile_cont(c.num_value, 0.75) FILTER (WHERE isfinite(c.num_value)) END AS value
FROM (SELECT DISTINCT dataset_id, column_name FROM dataset_columns
      WHERE NOT is_target AND data_type = 'numeric' AND NOT is_categorical) f
CROSS JOIN (SELECT unnest([0.25, 0.5, 0.75])::DOUBLE AS q) p
LEFT JOIN dataset_cells c ON c.dataset_id = f.dataset_id AND c.column_name = f.column_name
GROUP BY f.dataset_id, f.column_name, p.q
"""
