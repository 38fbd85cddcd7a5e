"""Feature transforms of stored datasets: scalers, binarizer, row norms,
degree-two expansion and variance selection.

All transforms work on the profiler's feature cells: numeric, non-categorical,
non-target columns of labelled instances with missing values replaced by the
column median (see ``metalore.operators.columns.imputed_features``).

Per-column statistics are one aggregate keyed by ``(dataset_id, column_name)``
(combined map-side, one small row per column) joined back to the long cells, so
a large dataset is spread over many tasks.  Per-instance transforms group the
cells of one instance, which is bounded by the dataset's column count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metalore.operators.columns import COL_KEY, KEY, feature_vectors
from metalore.operators.quantiles import exact_quantiles

CELL_COLUMNS = ["dataset_id", "row_id", "column_name", "value"]


def _scaled(features: DataFrame, stats: DataFrame, value: Column) -> DataFrame:
    return features.join(stats, COL_KEY, "inner").select(
        "dataset_id", "row_id", "column_name", value.cast("double").alias("value"))


def scale_max_abs(features: DataFrame) -> DataFrame:
    """``x / max|x|`` per column; a column of zeros stays unchanged."""
    stats = features.groupBy(*COL_KEY).agg(F.max(F.abs("x")).alias("_m"))
    return _scaled(features, stats, F.when(F.col("_m") == 0, F.col("x")).otherwise(F.col("x") / F.col("_m")))


def scale_min_max(features: DataFrame) -> DataFrame:
    """``(x - min) / (max - min)`` per column; a constant column gives 0."""
    stats = features.groupBy(*COL_KEY).agg(F.min("x").alias("_lo"), F.max("x").alias("_hi"))
    span = F.col("_hi") - F.col("_lo")
    return _scaled(features, stats,
                   F.when(span == 0, F.lit(0.0)).otherwise((F.col("x") - F.col("_lo")) / span))


def scale_standard(features: DataFrame) -> DataFrame:
    """``(x - mean) / sd`` with the population deviation; divisor 1 when sd is 0."""
    stats = features.groupBy(*COL_KEY).agg(F.avg("x").alias("_mu"), F.stddev_pop("x").alias("_sd"))
    div = F.when(F.col("_sd") == 0, F.lit(1.0)).otherwise(F.col("_sd"))
    return _scaled(features, stats, (F.col("x") - F.col("_mu")) / div)


def scale_robust(features: DataFrame) -> DataFrame:
    """``(x - median) / IQR``, quantiles at position (n-1)q with linear
    interpolation; divisor 1 when the interquartile range is 0."""
    stats = exact_quantiles(features, COL_KEY, "x", [0.25, 0.5, 0.75]).select(
        *COL_KEY, F.array("q0", "q1", "q2").alias("_q"))
    iqr = F.col("_q")[2] - F.col("_q")[0]
    div = F.when(iqr == 0, F.lit(1.0)).otherwise(iqr)
    return _scaled(features, stats, (F.col("x") - F.col("_q")[1]) / div)


def binarize(features: DataFrame, threshold: float = 0.0) -> DataFrame:
    """1.0 where the value is strictly above ``threshold``, else 0.0."""
    return features.select("dataset_id", "row_id", "column_name",
                           F.when(F.col("x") > F.lit(float(threshold)), 1.0).otherwise(0.0).alias("value"))


def select_variance(features: DataFrame, threshold: float = 0.0) -> DataFrame:
    """Population variance of each column and whether it is strictly above ``threshold``."""
    v = features.groupBy(*COL_KEY).agg(F.var_pop("x").alias("variance"))
    return v.select(*COL_KEY, "variance", (F.col("variance") > F.lit(float(threshold))).alias("selected"))


def instance_vectors(features: DataFrame, instances: DataFrame) -> DataFrame:
    """One row per labelled instance with its feature values in position order;
    an instance of a dataset without feature columns gets an empty vector."""
    vec = feature_vectors(features)
    return instances.select(*KEY).join(vec, KEY, "left").select(
        *KEY, F.coalesce(F.col("features"), F.array().cast("array<double>")).alias("features"))


NORMS = ("l1", "l2", "max")


def _divided_by(norm: Column):
    return lambda x: x / norm


def normalize_rows(vectors: DataFrame) -> DataFrame:
    """Each vector divided by its l1, l2 and max norm (unchanged when the norm is 0)."""
    v = F.col("features")
    zero = F.lit(0.0)
    norms = {
        "l1": F.aggregate(v, zero, lambda a, x: a + F.abs(x)),
        "l2": F.sqrt(F.aggregate(v, zero, lambda a, x: a + x * x)),
        "max": F.aggregate(v, zero, lambda a, x: F.greatest(a, F.abs(x))),
    }
    per_norm = F.array(*[
        F.struct(F.lit(name).alias("norm"),
                 F.when(norm == 0, v).otherwise(F.transform(v, _divided_by(norm))).alias("vector"))
        for name, norm in norms.items()
    ])
    return vectors.select(*KEY, F.explode(per_norm).alias("_n")).select(*KEY, "_n.norm", "_n.vector")


def polynomial_features(vectors: DataFrame) -> DataFrame:
    """``x_1..x_d`` followed by ``x_i x_j`` for all ``i <= j`` in row-major order."""
    v = F.col("features")
    d = F.size(v)
    products = F.flatten(F.transform(
        F.sequence(F.lit(0), d - 1),
        lambda i: F.transform(F.sequence(i, d - 1), lambda j: F.element_at(v, i + 1) * F.element_at(v, j + 1)),
    ))
    vector = F.when(d == 0, v).otherwise(F.concat(v, products))
    return vectors.select(*KEY, vector.alias("vector"))


__all__ = [
    "CELL_COLUMNS", "scale_max_abs", "scale_min_max", "scale_standard", "scale_robust", "binarize",
    "select_variance", "instance_vectors", "normalize_rows", "polynomial_features",
]
