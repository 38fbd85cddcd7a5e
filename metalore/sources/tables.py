"""Read the experiment store's tables from a folder of Parquet files.

Each table is one ``<name>.parquet`` file or folder.  Reading is lazy, so
column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "dataset_catalog",
    "dataset_columns",
    "dataset_cells",
    "run_log",
    "search_log_lines",
    "dataset_profiles",
    "search_space",
    "recommend_requests",
    "chain_queries",
)


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet") if "://" not in base_dir else f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessors for the store's tables under one folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)


def write_by_task(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet partitioned by its column ``task`` and read it back, columns in the same order."""
    df.write.mode(mode).partitionBy("task").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)
