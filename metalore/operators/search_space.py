"""Expand the parameter grid of the searches into valid configurations.

Configurations of a component are numbered, the numbers are dealt to tasks in
blocks, and each number is decoded into one choice per parameter.  A grid of
any size is so spread over the cluster and never stands in one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def invalid_configuration(component: Column, params: Column) -> Column:
    """Combinations that the estimators reject: a precomputed affinity (no matrix is
    ever supplied), ward linkage with a non-euclidean affinity, and the three
    unsupported penalty/loss/dual combinations of LinearSVC."""
    def p(name: str) -> Column:
        return F.try_element_at(params, F.lit(name))

    return (
        (p("affinity") == "precomputed")
        | ((p("linkage") == "ward") & (p("affinity") != "euclidean"))
        | ((component == "LinearSVC") & (
            ((p("penalty") == "l1") & (p("loss") == "hinge"))
            | ((p("penalty") == "l1") & (p("dual") == "True"))
            | ((p("penalty") == "l2") & (p("loss") == "hinge") & (p("dual") == "False"))))
    )


def expand_search_space(space: DataFrame, block_size: int = 1 << 16) -> DataFrame:
    """One row per valid configuration: ``space, component, params`` with params
    written 'name=value' sorted by name and joined by ', '.

    A component with a parameter without choices has no configuration.
    """
    component = ["space", "component"]
    params = space.groupBy(*component, "param").agg(F.array_distinct(F.flatten(F.collect_list("choices"))).alias("choices"))
    grids = params.groupBy(*component).agg(F.array_sort(F.collect_list(F.when(F.col("param").isNotNull(), F.struct(
        F.col("param").alias("name"), F.col("choices").alias("values"))))).alias("_params"))
    total = F.aggregate("_params", F.lit(1).cast("long"), lambda n, p: n * F.size(p["values"]))
    blocks = grids.withColumn("_total", total).where("_total > 0").select(
        "*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_total") - 1, F.lit(block_size).cast("long"))).alias("_first"))
    # A stated number of partitions keeps the few small rows of blocks apart.
    tasks = int(space.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbers = blocks.repartition(tasks, *component, "_first").select(*component, "_params", F.explode(F.sequence(
        F.col("_first"), F.least(F.col("_first") + block_size, F.col("_total")) - 1)).alias("_number"))

    def choose(state: Column, param: Column) -> Column:
        size = F.size(param["values"])
        place = state["rest"] % size
        choice = F.struct(param["name"].alias("name"), F.get(param["values"], place.cast("int")).alias("value"))
        return F.struct(((state["rest"] - place) / size).cast("long").alias("rest"),
                        F.concat(state["chosen"], F.array(choice)).alias("chosen"))

    start = F.struct(F.col("_number").alias("rest"), F.array().cast("array<struct<name:string,value:string>>").alias("chosen"))
    chosen = numbers.select(*component, F.aggregate("_params", start, choose, lambda state: state["chosen"]).alias("_c"))
    text = F.array_join(F.transform("_c", lambda e: F.concat(e["name"], F.lit("="), e["value"])), ", ")
    invalid = invalid_configuration(F.col("component"), F.map_from_entries("_c"))
    return chosen.where(~F.coalesce(invalid, F.lit(False))).select(*component, text.alias("params"))
