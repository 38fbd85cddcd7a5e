"""Shared inputs of the dataset profiler: labelled instances, classes and features.

Profiling works on three tables derived once per job from the stored cells:

* ``instances``: one row per instance with a present target;
* ``classes``: the instance's class, the exact label for a nominal target or
  one of ten equal-count rank bins for a numeric one;
* ``features``: long numeric feature cells, median-imputed, restricted to
  labelled instances, all-missing columns dropped.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metalore.operators.columns import imputed_features, labelled_instances
from metalore.operators.ranks import ranks_within_groups
from metalore.session import written

N_TARGET_BINS = 10


def instance_classes(instances: DataFrame, n_bins: int = N_TARGET_BINS) -> DataFrame:
    """``dataset_id, row_id, cls``: the label text, or for a numeric target the rank
    bin ``floor(n_bins * (r - 1) / n)`` with ``r`` the rank by (value, row_id)."""
    num = ranks_within_groups(instances.where(~F.col("is_class")).select("dataset_id", "row_id", "label_value"),
                              ["dataset_id"], ["label_value", "row_id"])
    binned = num.select(
        "dataset_id", "row_id",
        F.format_string("%d", F.floor(F.lit(n_bins) * (F.col("_rank") - 1) / F.col("_size"))).alias("cls"),
        F.lit(False).alias("is_class"),
    )
    labels = instances.where(F.col("is_class")).select("dataset_id", "row_id", F.col("label_text").alias("cls"),
                                                       F.lit(True).alias("is_class"))
    return labels.unionByName(binned)


def class_sort_key(cls: F.Column, is_class: F.Column) -> F.Column:
    """Order classes by label text, or numerically for rank bins."""
    return F.when(is_class, cls).otherwise(F.lpad(cls, 12, "0"))


@dataclass
class ProfileInputs:
    datasets: DataFrame     # dataset_id of every stored dataset
    instances: DataFrame    # dataset_id, row_id, is_class, label_text, label_value
    cells: DataFrame
    columns: DataFrame

    @cached_property
    def features(self) -> DataFrame:
        """``dataset_id, row_id, column_name, position, x``; imputed only when asked for."""
        return imputed_features(self.cells, self.columns, instances=self.instances)

    @cached_property
    def classes(self) -> DataFrame:
        """``dataset_id, row_id, cls, is_class``; numeric targets are ranked only when asked for."""
        return instance_classes(self.instances)

    @classmethod
    def build(cls, cells: DataFrame, columns: DataFrame) -> "ProfileInputs":
        return cls(
            datasets=columns.select("dataset_id").distinct(),
            instances=written(labelled_instances(cells, columns)),
            cells=cells,
            columns=columns,
        )


def materialized(inp: ProfileInputs) -> ProfileInputs:
    """The same inputs written once to the session's checkpoint folder.

    Every meta-feature group reads these three tables; checkpointing them cuts
    the shared lineage (cell joins, target join, median imputation) so it runs
    once, keeps the plans of many groups small for the optimizer, and lets a
    lost executor recompute from the written tables instead of the raw cells.
    """
    shared = ProfileInputs(written(inp.datasets), inp.instances, inp.cells, inp.columns)
    shared.features = written(inp.features)
    shared.classes = written(inp.classes)
    return shared
