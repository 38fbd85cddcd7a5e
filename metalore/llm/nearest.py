"""Nearest vectors through multi-index hashing of learned binary codes.

Vectors are centred and rotated so that the signs of their coordinates keep as
much of them as they can (iterative quantisation, started at several random
rotations); the signs are the code.  Codes are cut into bytes and every byte
has its own index.  Codes that differ in at most ``r`` of their bits differ in
at most ``r / bytes`` bits in one byte at least, so looking up all byte values
that near retrieves every code within the radius.  Candidates are then ranked
by their exact distances.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROTATIONS = 4
SAMPLE_ROWS = 5000
BLOCK_VECTORS = 4096
BLOCK_QUERIES = 8192
_DISTANCE = np.bitwise_count(np.arange(256, dtype=np.uint8))


class Coder:
    """Binary codes of ``rotations`` bits for each dimension, fitted on a sample."""

    def __init__(self, sample: np.ndarray, rotations: int = ROTATIONS, passes: int = 20, seed: int = 7):
        random = np.random.default_rng(seed)
        self.mean = sample.mean(axis=0)
        centred, size = sample - self.mean, sample.shape[1]
        self.rotations = []
        for _ in range(rotations):
            rotation = np.linalg.qr(random.normal(size=(size, size)))[0]
            for _ in range(passes):
                u, _, vt = np.linalg.svd(np.where(centred @ rotation > 0, 1.0, -1.0).T @ centred)
                rotation = (u @ vt).T
            self.rotations.append(rotation)

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """One row of bytes for each vector, padded to whole 64-bit words."""
        bits = np.concatenate([(vectors - self.mean) @ r > 0 for r in self.rotations], axis=1)
        return np.packbits(np.pad(bits, ((0, 0), (0, -bits.shape[1] % 64))), axis=1)


class ByteIndex:
    """Rows of a block of codes by the value of each of their bytes."""

    def __init__(self, codes: np.ndarray):
        self.words = codes.view(np.uint64)
        self.order = np.argsort(codes, axis=0, kind="stable")
        self.bounds = np.stack([np.searchsorted(codes[self.order[:, b], b], np.arange(257)) for b in range(codes.shape[1])])

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose code differs from ``code`` in at most ``radius`` bits."""
        probes = [np.flatnonzero(_DISTANCE[np.arange(256) ^ int(value)] <= radius // len(code)) for value in code]
        sizes = sum(int((self.bounds[b, p + 1] - self.bounds[b, p]).sum()) for b, p in enumerate(probes))
        if sizes < len(self.words):
            rows = np.unique(np.concatenate([self.order[self.bounds[b, v]:self.bounds[b, v + 1], b] for b, p in enumerate(probes) for v in p.tolist()]))
        else:  # the lookups would touch more entries than there are rows
            rows = np.arange(len(self.words))
        return rows[np.bitwise_count(self.words[rows] ^ code.view(np.uint64)).sum(axis=1) <= radius]


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    flat = pa.concat_arrays(vectors.chunks).flatten() if vectors.num_chunks else pa.array([], pa.float64())
    return flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _search_block(coder: Coder, k: int):
    n_bits = sum(len(r) for r in coder.rotations)

    def search(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found = {"query_id": [], "vec_id": [], "score": []}
        if rows.num_rows and queries.num_rows:
            vectors, ids = _matrix(rows["vector"]), rows["vec_id"].to_numpy()
            index = ByteIndex(coder.codes(vectors))
            wanted = _matrix(queries["vector"])
            for query, code, own in zip(wanted, coder.codes(wanted), queries["vec_id"].to_pylist()):
                radius = 8 * len(code) // 8 - 1
                while True:
                    near = index.within(code, radius)
                    near = near[ids[near] != own]
                    distances = np.sqrt(((vectors[near] - query) ** 2).sum(axis=1))
                    best = np.lexsort((ids[near], distances))[:k]
                    if radius >= n_bits:
                        break
                    if len(best) == k:
                        # Widen the radius until it takes in whatever is nearer than the k-th found.
                        a, b = query - coder.mean, vectors[near[best[-1]]] - coder.mean
                        share = np.arccos(np.clip(a @ b / max(np.linalg.norm(a) * np.linalg.norm(b), 1e-300), -1, 1)) / np.pi
                        if radius >= n_bits * share + 3 * np.sqrt(n_bits * share * (1 - share)):
                            break
                    radius += len(code)
                found["query_id"] += [own] * len(best)
                found["vec_id"] += ids[near[best]].tolist()
                found["score"] += distances[best].tolist()
        return pa.table(found, pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))

    return search


def find_nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The ``k`` rows of ``vectors`` nearest to each of ``queries`` (vec_id, embedding) by Euclidean distance.

    Returns query_id, rank (from 1; ties to the smaller vec_id), vec_id and
    score, the exact distance.  The search is approximate: the codes are
    fitted on ``sample_rows`` vectors, all rows are indexed, and a neighbour
    is missed only when its code is unusually far from the query's.

    Rows with a query's own vec_id are no candidates for it.  Vectors that are
    NULL, zero, hold NULL or non-finite components, or differ in length from
    the first of the sample take no part, nor do rows without a vec_id;
    repeated rows are candidates each, repeated queries are one.
    """
    def usable(rows: DataFrame) -> DataFrame:
        vector = F.col("embedding").cast("array<double>")
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (rows.select(F.col("vec_id").cast("long"), vector.alias("vector")).dropna()
                .filter(finite & F.exists("vector", lambda x: x != 0)))

    rows, wanted = usable(vectors), usable(queries).dropDuplicates(["vec_id"])
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).collect()
    size = len(sample[0].vector) if sample else 1
    fitted = np.array([r.vector for r in sample if len(r.vector) == size]).reshape(-1, size)
    coder = Coder(fitted if len(fitted) else np.zeros((1, size)))
    rows, wanted = (x.filter(F.size("vector") == size) for x in (rows, wanted))
    blocks = -(-rows.count() // BLOCK_VECTORS) or 1
    query_blocks = -(-wanted.count() // BLOCK_QUERIES) or 1
    # Every block of rows meets every block of queries once.
    rows = (rows.withColumn("block", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(blocks)))
            .withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))))
    wanted = (wanted.withColumn("query_block", F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int"))
              .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<bigint>"))))
    found = (rows.groupBy("block", "query_block").cogroup(wanted.groupBy("block", "query_block"))
             .applyInArrow(_search_block(coder, k), "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
