"""Univariate feature tests: ANOVA / correlation F statistics and the selections
built on them (family-wise error bound, top percentile).

Per class and per column sums are aggregates keyed by ``(dataset_id,
column_name[, class])``, combined map-side, so the work spreads with the cells;
only one small row per feature column reaches the p-value computation.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metalore.functions.distributions import f_survival_udf
from metalore.operators.columns import COL_KEY, KEY


def f_statistics(features: DataFrame, instances: DataFrame) -> DataFrame:
    """Per feature column: the F statistic against the target, its degrees of
    freedom and p-value.

    A nominal target gives the one-way ANOVA F across classes, ``F(c-1, n-c)``;
    a numeric target gives ``r^2 / (1 - r^2) (n - 2)`` from the Pearson
    correlation, ``F(1, n-2)``.  A constant feature has NULL F and p.
    Output: ``dataset_id, column_name, position, f_value, p_value``.
    """
    fx = features.join(instances.select(*KEY, "is_class", "label_text", "label_value"), KEY)

    per_class = fx.where(F.col("is_class")).groupBy(*COL_KEY, "label_text").agg(
        F.count("x").alias("n_c"), F.avg("x").alias("m_c"), (F.var_pop("x") * F.count("x")).alias("ss_c"))
    overall = fx.where(F.col("is_class")).groupBy(*COL_KEY).agg(
        F.avg("x").alias("mu"), (F.min("x") < F.max("x")).alias("varies"))
    anova = per_class.join(overall, COL_KEY).groupBy(*COL_KEY).agg(
        F.sum(F.col("n_c") * (F.col("m_c") - F.col("mu")) ** 2).alias("ssb"),
        F.sum("ss_c").alias("ssw"), F.count(F.lit(1)).alias("c"), F.sum("n_c").alias("n"),
        F.bool_and("varies").alias("varies"),
    )
    c, n = F.col("c").cast("double"), F.col("n").cast("double")
    defined = (F.col("c") >= 2) & (F.col("n") > F.col("c")) & F.col("varies")
    f_anova = F.when(defined & (F.col("ssw") == 0), F.lit(math.inf)).when(
        defined, (F.col("ssb") / (c - 1)) / (F.col("ssw") / (n - c)))
    anova = anova.select(*COL_KEY, f_anova.alias("f_value"), (c - 1).alias("d1"), (n - c).alias("d2"))

    corr = fx.where(~F.col("is_class")).groupBy(*COL_KEY).agg(
        F.covar_pop("x", "label_value").alias("_sxy"), F.stddev_pop("x").alias("_sx"),
        F.stddev_pop("label_value").alias("_sy"), F.count("x").alias("n"),
        (F.min("x") < F.max("x")).alias("varies"))
    corr = corr.withColumn("r", F.when(F.col("varies") & (F.col("_sx") > 0) & (F.col("_sy") > 0),
                                       F.col("_sxy") / (F.col("_sx") * F.col("_sy"))))
    r2 = F.col("r") * F.col("r")
    nn = F.col("n").cast("double")
    f_corr = F.when(F.col("r").isNull() | (F.col("n") <= 2), F.lit(None).cast("double")).when(
        r2 >= 1, F.lit(math.inf)).otherwise(r2 / (1 - r2) * (nn - 2))
    regress = corr.select(*COL_KEY, f_corr.alias("f_value"), F.lit(1.0).alias("d1"), (nn - 2).alias("d2"))

    stats = anova.unionByName(regress)
    positions = features.select(*COL_KEY, "position").distinct()
    return positions.join(stats, COL_KEY, "left").select(
        *COL_KEY, "position", "f_value", f_survival_udf("f_value", "d1", "d2").alias("p_value"))


def select_fwe(features: DataFrame, instances: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Select features with ``p < alpha / d`` (Bonferroni family-wise bound)."""
    s = f_statistics(features, instances)
    d = F.count(F.lit(1)).over(Window.partitionBy("dataset_id"))
    return s.select(*COL_KEY, "f_value", "p_value",
                    F.coalesce(F.col("p_value") < F.lit(float(alpha)) / d, F.lit(False)).alias("selected"))


def select_percentile(features: DataFrame, instances: DataFrame, percentile: int = 10) -> DataFrame:
    """Rank features by F (descending, NULL last, ties by position) and select the
    first ``ceil(d * percentile / 100)`` of each dataset."""
    s = f_statistics(features, instances)
    by_dataset = Window.partitionBy("dataset_id")
    rank = F.row_number().over(by_dataset.orderBy(F.col("f_value").desc_nulls_last(), "position"))
    d = F.count(F.lit(1)).over(by_dataset)
    keep = F.floor((d * F.lit(int(percentile)) + 99) / 100)  # ceil(d p / 100) in integers
    return s.select(*COL_KEY, "f_value", rank.cast("int").alias("rank"), (rank <= keep).alias("selected"))
