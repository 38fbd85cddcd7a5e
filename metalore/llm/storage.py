"""Intermediate tables kept in the cluster's shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metalore.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Cuts the lineage like a checkpoint, but compressed and by column.  Every
    call writes a new folder, so nothing is ever replaced.
    """
    path = scratch_path(df.sparkSession, f"{name}-{uuid.uuid4().hex}")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def beside_other_columns(documents: DataFrame, used: tuple[str, ...], stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``stage``, which drops rows or changes columns that it uses, and return the columns of ``documents``.

    All columns but those ``used`` are packed into one, ``row``, so that none can clash with a name the stage needs.
    """
    names = [c for c in documents.columns if c not in used]
    packed = F.struct(F.lit(0), *(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(names))).alias("row")
    done = stage(documents.select(*(c for c in documents.columns if c in used), packed))
    return done.select(*(F.col(c) if c in used else F.col(f"row.c{names.index(c)}").alias(c) for c in documents.columns))
