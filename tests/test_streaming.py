"""Streaming ingest: same result as the batch ingest, across micro-batches and restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from helpers import assert_same_rows
from metalore.sources.run_history import ingest_run_history
from metalore.sources.tables import Tables
from metalore.streaming import ingest as ST


def _split_into_files(df, folder, stem, order_col):
    """Write ``df`` as two appended files; the second repeats some rows of the first."""
    first = df.where(F.hash(order_col) % 2 == 0)
    second = df.where(F.hash(order_col) % 2 != 0).unionByName(first.limit(25))
    first.coalesce(1).write.parquet(os.path.join(folder, "_p1"))
    second.coalesce(1).write.parquet(os.path.join(folder, "_p2"))
    paths = []
    for part in ("_p1", "_p2"):
        src = [f for f in os.listdir(os.path.join(folder, part)) if f.endswith(".parquet")][0]
        dst = os.path.join(folder, "src", f"{stem}{part}.parquet")
        paths.append((os.path.join(folder, part, src), dst))
    return paths


def test_run_history_stream_matches_batch_across_restart(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    src = str(tmp_path / "src")
    os.makedirs(src)
    moves = _split_into_files(t.run_log, str(tmp_path), "run_log", "logged_at")
    out = str(tmp_path / "out")
    os.link(*moves[0])
    ST.run_history_stream(spark, src, t.dataset_catalog, out)
    os.link(*moves[1])
    ST.run_history_stream(spark, src, t.dataset_catalog, out)       # restart picks up the new file
    ST.run_history_stream(spark, src, t.dataset_catalog, out)       # nothing new: no change
    expected, quarantine = ingest_run_history(t.run_log, t.dataset_catalog)
    assert_same_rows(ST.read_history(spark, out), expected.toPandas())
    assert spark.read.parquet(f"{out}/quarantine").count() == quarantine.count()
