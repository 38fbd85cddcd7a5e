"""Token-id files: ids stored as compressed byte planes with a chunk index.

A token file is a folder with two Parquet tables that Spark writes and commits
as a whole, so a lost executor leaves no half-written file:

* ``chunks``: runs of whole documents.  The ids of a chunk are cut into blocks
  of a fixed number of ids; each block is transposed into four byte planes
  (all lowest bytes, then all second bytes, ...), and each plane is compressed
  with zstandard.  ``planes`` holds the compressed planes one after another.
* ``index``: per chunk its shard, its number in the shard, its number of ids
  and documents, and the number of ids in the file before it.

Shards follow the order of doc_id, as do chunks in a shard and documents in a
chunk.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metalore.llm.encoding import worker_encoder
from metalore.llm.words import text_slices
from metalore.session import scratch_path

BLOCK_IDS = 1 << 16
_CHUNK = "shard int, chunk int, doc_ids array<long>, lengths array<long>, n_ids long, plane_sizes array<int>, planes binary"


def pack_planes(ids: np.ndarray, block_ids: int = BLOCK_IDS) -> tuple[list[int], bytes]:
    """Compress ids block by block and byte plane by byte plane: the planes' sizes and the planes joined."""
    import zstandard

    press = zstandard.ZstdCompressor(level=3)
    planes = [press.compress(plane.tobytes())
              for i in range(0, len(ids), block_ids)
              for plane in np.ascontiguousarray(ids[i:i + block_ids].astype("<u4").view(np.uint8).reshape(-1, 4).T)]
    return [len(p) for p in planes], b"".join(planes)


def unpack_planes(sizes: list[int], planes: bytes) -> np.ndarray:
    """The ids that ``pack_planes`` compressed."""
    import zstandard

    press = zstandard.ZstdDecompressor()
    ends = np.cumsum([0, *sizes]).tolist()
    raw = [np.frombuffer(press.decompress(planes[a:b]), np.uint8) for a, b in zip(ends, ends[1:])]
    blocks = [np.ascontiguousarray(np.stack(raw[i:i + 4], axis=1)).view("<u4").ravel() for i in range(0, len(raw), 4)]
    return np.concatenate(blocks) if blocks else np.zeros(0, np.uint32)


def _in_order(documents: DataFrame) -> DataFrame:
    """Deal documents to shards in ascending doc_id and sort each shard.

    The shards' bounds come from doc_id alone, which spares a second reading
    of the texts; documents of a doc_id so frequent that several bounds fall
    on it are spread over those shards.
    """
    shards = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = F.array(*(F.lit(i / shards) for i in range(1, shards))).cast("array<double>")
    bounds = np.array(documents.agg(F.percentile_approx("doc_id", shares, 20 * shards)).first()[0] or [], dtype=np.int64)

    @F.pandas_udf("int")
    def shard(doc_id: pd.Series, tie: pd.Series) -> pd.Series:
        wanted = doc_id.to_numpy(np.int64)
        low, high = np.searchsorted(bounds, wanted, side="left"), np.searchsorted(bounds, wanted, side="right")
        return pd.Series(low + tie.to_numpy() % np.maximum(high - low, 1))

    tied = documents.withColumn("tie", F.shiftrightunsigned(F.xxhash64("text"), 1))
    return (tied.repartitionById(shards, shard(F.coalesce("doc_id", F.lit(-(1 << 63))), "tie")).sortWithinPartitions("doc_id", "tie").drop("tie"))


def write_token_file(documents: DataFrame, tokenizer_file: str, path: str, end_id: int) -> None:
    """Write the ids of every whole text of ``documents`` to the new folder ``path``.

    Documents stand in ascending doc_id (NULL first), each followed by
    ``end_id``; rows that share a doc_id are all written.  A NULL text is
    empty.  Other columns are not read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, chunk = worker_encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in text_slices(batch, "text"):
                ids, bounds = encoder.encode(part.column("text"))
                ids = np.insert(ids, bounds[1:], end_id)
                sizes, planes = pack_planes(ids)
                yield pa.RecordBatch.from_pylist(
                    [{"shard": shard, "chunk": chunk, "doc_ids": part.column("doc_id").to_pylist(), "lengths": (np.diff(bounds) + 1).tolist(),
                      "n_ids": len(ids), "plane_sizes": sizes, "planes": planes}],
                    pa.schema([("shard", pa.int32()), ("chunk", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                               ("n_ids", pa.int64()), ("plane_sizes", pa.list_(pa.int32())), ("planes", pa.binary())]))
                chunk += 1

    ordered = _in_order(documents.select(F.col("doc_id").cast("long"), "text"))
    ordered.mapInArrow(encode, _CHUNK).write.option("compression", "uncompressed").parquet(f"{path}/chunks")
    spark = documents.sparkSession
    sizes = spark.read.schema(_CHUNK).parquet(f"{path}/chunks").select("shard", "chunk", "n_ids", F.size("lengths").alias("n_documents"))
    # One row per shard, so the running total over shards stays small.
    shards = sizes.groupBy("shard").agg(F.sum("n_ids").alias("total"))
    before = shards.select("shard", (F.sum("total").over(Window.orderBy("shard")) - F.col("total")).alias("before"))
    running = F.sum("n_ids").over(Window.partitionBy("shard").orderBy("chunk")) - F.col("n_ids")
    sizes.withColumn("first_id", running).join(before, "shard").withColumn("first_id", F.col("first_id") + F.col("before")).drop("before") \
        .write.parquet(f"{path}/index")


def read_token_file(spark: SparkSession, path: str, summarise: Callable[[np.ndarray], object] | None = None,
                    summary_type: T.DataType = T.ArrayType(T.LongType())) -> DataFrame:
    """Read a token file: doc_id, start (ids in the file before the document), n_tokens and ids.

    ``summarise`` turns a document's ids into a smaller value of
    ``summary_type`` where they are decoded, which then stands in ``ids``.
    """
    schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("start", T.LongType()),
                           T.StructField("n_tokens", T.LongType()), T.StructField("ids", summary_type)])
    value = summarise or (lambda ids: ids.tolist())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, lengths = unpack_planes(row["plane_sizes"], row["planes"]), np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                values = [value(ids[e - n:e]) for e, n in zip(ends.tolist(), lengths.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["first_id"] + ends - lengths), pa.array(lengths), pa.array(values)],
                    schema.names)

    chunks = spark.read.schema(_CHUNK).parquet(f"{path}/chunks")
    index = spark.read.parquet(f"{path}/index").select("shard", "chunk", "first_id")
    return chunks.join(index, ["shard", "chunk"]).mapInArrow(decode, schema)


def write_and_read_tokens(documents: DataFrame, tokenizer_file: str, end_id: int = 2) -> DataFrame:
    """Write all documents to a new token file and return, from the file, each one's place and checksum."""
    import zlib

    spark = documents.sparkSession
    path = scratch_path(spark, f"tokens-{uuid.uuid4().hex}")
    write_token_file(documents, tokenizer_file, path, end_id)
    return read_token_file(spark, path, lambda ids: zlib.crc32(ids.astype("<u4").tobytes()), T.LongType()).withColumnRenamed("ids", "ids_crc32")
