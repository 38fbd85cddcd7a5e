"""Build a small experiment store (made up for the tests) as Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

CELLS_SCHEMA = "dataset_id bigint, row_id bigint, column_name string, num_value double, str_value string"
COLUMNS_SCHEMA = ("dataset_id bigint, position int, column_name string, data_type string, "
                  "is_categorical boolean, is_target boolean")


def write_store(spark: SparkSession, folder: str, columns: list[tuple], cells: list[tuple]) -> str:
    spark.createDataFrame(columns, COLUMNS_SCHEMA).write.parquet(
        os.path.join(folder, "dataset_columns.parquet"))
    spark.createDataFrame(cells, CELLS_SCHEMA).write.parquet(
        os.path.join(folder, "dataset_cells.parquet"))
    return folder


def one_column_store(spark: SparkSession, folder: str, values: list, labels: list[str]) -> str:
    """Dataset 7: numeric feature 'a' with ``values`` and a nominal target 'y'."""
    columns = [(7, 0, "a", "numeric", False, False), (7, 1, "y", "nominal", False, True)]
    cells = []
    for i, (v, lab) in enumerate(zip(values, labels)):
        cells.append((7, i, "a", v, None))
        cells.append((7, i, "y", None, lab))
    return write_store(spark, folder, columns, cells)
