"""Token counts of whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metalore.llm.encoding import worker_encoder
from metalore.llm.words import text_slices


def count_tokens(documents: DataFrame, tokenizer_file: str, text: str = "text",
                 counted: str = "n_tokens") -> DataFrame:
    """Add ``counted``: the number of tokens of each row's whole text.

    Only lengths leave the Python workers.  Rows are encoded in batches of
    about equal bytes, and texts are cut at boundaries that no token crosses.
    A NULL or empty text has 0 tokens.  Other columns are kept, apart from one
    already named ``counted``, which is replaced.
    """
    rows = documents.drop(counted)
    size = "".join(rows.columns) + "_size"
    kept = [c for c in rows.columns if c != text]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer_file)
        for batch in batches:
            counts = [encoder.count(part.column(text))
                      for part in text_slices(batch, text)]
            column = pa.array(np.concatenate(counts) if counts else [], pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), column], [*kept, size])

    schema = T.StructType([*(rows.schema[c] for c in kept), T.StructField(size, T.LongType())])
    return rows.mapInArrow(count, schema).withColumnRenamed(size, counted)


def count_document_tokens(documents: DataFrame, tokenizer_file: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of each document, and whether it has more than ``limit`` tokens."""
    sized = documents.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return count_tokens(sized, tokenizer_file).withColumn("over_limit", F.col("n_tokens") > limit)
