"""Continuous ingest of run records and search-log lines with Structured Streaming.

Both streams apply the same rules as the batch ingest
(``metalore.sources.run_history`` and ``metalore.sources.search_logs``), so
after all input is processed the written tables equal the batch results.

Fault tolerance comes from Spark itself: every output is a file sink with its
own checkpoint, which commits each micro-batch exactly once, and a restart
resumes from the last committed offsets.  Repeats are removed with streaming
de-duplication whose state lives in the checkpoint, so a record arriving again
in a later micro-batch (or after a restart) is not written twice.  No
watermark is set: late records are never dropped.  The de-duplication state
grows with the number of distinct records; on a cluster use the RocksDB state
store provider (``spark.sql.streaming.stateStore.providerClass``) so it lives
off-heap and on local disk, backed up to the checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metalore.sources import run_history as RH
from metalore.sources import search_logs as SL


def stream_source(spark: SparkSession, path: str, max_files_per_trigger: int = 100) -> DataFrame:
    """A file stream of the Parquet table at ``path``.

    A folder is watched for new files; a single file is watched in its parent
    folder under its own name pattern, so files appended next to it with the
    same name stem (``<stem>*.parquet``) are picked up too.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isdir(path) or "://" in path:
        return reader.parquet(path)
    folder, name = os.path.split(path)
    stem = name[: -len(".parquet")] if name.endswith(".parquet") else name
    return reader.option("pathGlobFilter", f"{stem}*.parquet").parquet(folder)


def _run_file_sink(df: DataFrame, out_path: str, checkpoint: str, partition_by: list[str] | None = None) -> None:
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("path", out_path).option("checkpointLocation", checkpoint)
              .trigger(availableNow=True))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.start().awaitTermination()


def run_history_stream(spark: SparkSession, run_log_path: str, catalog: DataFrame, out_dir: str) -> None:
    """Process every run record not yet processed: append canonical runs to
    ``out_dir/history`` (partitioned by task) and rejected records, with their
    reason, to ``out_dir/quarantine``.  Progress is kept under ``out_dir/_checkpoints``."""
    records = stream_source(spark, run_log_path).select(*RH.RUN_COLUMNS).dropDuplicates(RH.RUN_COLUMNS)
    tagged = RH.tag_records(records, catalog)
    history = RH.to_history(tagged.where(F.col("reason").isNull()))
    quarantine = tagged.where(F.col("reason").isNotNull()).select(*RH.RUN_COLUMNS, "reason")
    _run_file_sink(history, f"{out_dir}/history", f"{out_dir}/_checkpoints/history", ["task"])
    _run_file_sink(quarantine, f"{out_dir}/quarantine", f"{out_dir}/_checkpoints/quarantine")


def search_log_stream(spark: SparkSession, lines_path: str, catalog: DataFrame, out_dir: str) -> None:
    """Process every log line not yet processed: append evaluations to
    ``out_dir/evaluations`` and malformed lines, unusable file names and
    evaluations without a task to ``out_dir/quarantine``, each once."""
    lines = SL.line_text(stream_source(spark, lines_path)).dropDuplicates(["file_name", "text"])
    evaluations, quarantine = SL.evaluations_and_quarantine(SL.classify_distinct_lines(lines), catalog)
    _run_file_sink(evaluations, f"{out_dir}/evaluations", f"{out_dir}/_checkpoints/evaluations")
    _run_file_sink(quarantine, f"{out_dir}/quarantine", f"{out_dir}/_checkpoints/quarantine")


def read_history(spark: SparkSession, out_dir: str) -> DataFrame:
    """The run history written by :func:`run_history_stream`."""
    return spark.read.parquet(f"{out_dir}/history").select(*RH.HISTORY_COLUMNS)


def read_evaluations(spark: SparkSession, out_dir: str) -> DataFrame:
    """The evaluations written by :func:`search_log_stream`."""
    return spark.read.parquet(f"{out_dir}/evaluations").select(*SL.EVALUATION_COLUMNS)
