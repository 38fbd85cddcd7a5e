"""Spark session and checkpoint-folder helpers."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(app_name: str = "metalore", cores: str = "*", shuffle_partitions: int = 8,
                  driver_memory: str = "8g") -> SparkSession:
    """A local session with settings suited to small inputs (tests, examples).

    On a cluster, build the session from the cluster's own configuration
    instead; nothing in the library depends on these values.
    """
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a private one only when none is set.

    A cluster names a shared folder in ``spark.checkpoint.dir``; that setting
    always wins.  Only a local session without one gets a fresh temporary folder;
    elsewhere executors couldn't share it, so a missing setting is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not (sc.master == "local" or sc.master.startswith("local[")):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    folder = tempfile.mkdtemp(prefix="metalore-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def checkpoint(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint in the session's checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _under(folder: str, name: str) -> str:
    return os.path.join(folder, name) if "://" not in folder else folder.rstrip("/") + "/" + name


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path under the checkpoint folder for intermediate tables written by a job."""
    return _under(ensure_checkpoint_dir(spark), name)


def state_path(spark: SparkSession, name: str) -> str:
    """A path for what later sessions need again: stream progress, saved models.

    Spark gives every session a new folder inside the configured one; this path
    lies beside those folders, so it stays the same.
    """
    return _under(ensure_checkpoint_dir(spark).rstrip("/").rsplit("/", 1)[0], name)


def written(df: DataFrame) -> DataFrame:
    """``df`` written to the checkpoint folder and read back.

    Long loops of joins need this in place of ``checkpoint``: a checkpoint keeps what the
    optimizer has derived about its columns, and that grows with every round.
    """
    path = scratch_path(df.sparkSession, f"table-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
