"""Packing of documents into sequences of bounded length.

Items are dealt into groups that are packed side by side, each by best-fit
decreasing.  Dual-feasible functions give a lower bound on the number of
sequences any packing of a group needs; a group that meets its bound is
final.  The others exchange what stands in their partly filled sequences and
pack it again, as long as that saves sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metalore.llm.encoding import worker_encoder
from metalore.llm.storage import stored
from metalore.llm.words import text_slices

GROUP_ITEMS = 8192


def sequences_needed(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the sequences that any packing of ``lengths`` (1 to ``capacity``) needs.

    The largest bound by two families of dual-feasible functions: one counts
    items above ``capacity - t`` as full and drops those below ``t``, the
    other rounds each length's share down to steps of ``1 / k``.
    """
    if not len(lengths):
        return 0
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    number, total = np.cumsum(counts), np.cumsum(counts * sizes)
    t = np.arange(1, capacity // 2 + 1)
    full = number[-1] - number[capacity - t]
    middle = total[capacity - t] - total[t - 1]
    best = int(np.max(-(-(full * capacity + middle) // capacity), initial=-(-total[-1] // capacity)))
    for k in range(1, 33):
        steps = sizes * (k + 1)
        # In units of 1 / (k * capacity): exact multiples keep their length, others round down.
        weights = np.where(steps % capacity == 0, sizes * k, steps // capacity * capacity)
        best = max(best, -(-int((counts * weights).sum()) // (k * capacity)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack ``lengths``: each item's sequence number and offset, and the room left in each sequence.

    Longest first, each into the fullest sequence that still takes it; ties
    keep the input's order.
    """
    sequences, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room: list[int] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while a sequence has room for r more tokens
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = rooms >> length
        if fitting:
            left = length + (fitting & -fitting).bit_length() - 1
            sequence = by_room[left].pop()
            if not by_room[left]:
                rooms ^= 1 << left
        else:
            sequence, left = len(room), capacity
            room.append(capacity)
        sequences[item], offsets[item] = sequence, capacity - left
        room[sequence] = left = left - length
        if left:
            by_room[left].append(sequence)
            rooms |= 1 << left
    return sequences, offsets, np.array(room, np.int64)


def pack_sequences(items: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset``: a packing of all rows into few sequences of ``capacity``.

    ``length`` must be between 1 and ``capacity``.  Rows in a sequence stand
    without gaps from offset 0.  Repeated rows are packed one by one; columns
    named ``sequence_id`` or ``offset`` are replaced; an empty table gives an
    empty result.
    """
    rows = stored(items.drop("sequence_id", "offset"), "items-to-pack")
    added = ["packed_group", "packed_place", "packed_room", "packed_gap"]
    schema = T.StructType([*rows.schema, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType()),
                           *(T.StructField(c, T.LongType()) for c in added)])

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        lengths = group[length].to_numpy(np.int64)
        sequences, offsets, room = best_fit_decreasing(lengths, capacity)
        group["sequence_id"] = group["packed_group"] * (1 << 32) + sequences
        group["offset"] = offsets
        group["packed_room"] = room[sequences]
        group["packed_gap"] = len(room) - sequences_needed(lengths, capacity)
        return group[schema.names]

    def deal(waiting: DataFrame, first: int) -> tuple[DataFrame, int]:
        groups = -(-waiting.count() // GROUP_ITEMS)
        place = F.monotonically_increasing_id() if first == 0 else F.xxhash64("packed_place", F.lit(first))
        dealt = (waiting.withColumn("packed_place", place)
                 .withColumn("packed_group", F.pmod("packed_place", F.lit(max(groups, 1))) + first)
                 .withColumns({c: F.lit(0).cast("long") for c in ("packed_room", "packed_gap")}))
        return stored(dealt.groupBy("packed_group").applyInPandas(pack, schema), "packed"), first + groups

    packed, groups = deal(rows, 0)
    final = []
    while True:
        # Full sequences stay; groups above their bound exchange what the others hold.
        open_rows = (F.col("packed_gap") > 0) & (F.col("packed_room") > 0)
        waiting = packed.filter(open_rows)
        before = waiting.filter(F.col("offset") == 0).count()
        if not before:
            break
        again, groups = deal(waiting.drop("sequence_id", "offset"), groups)
        if again.filter(F.col("offset") == 0).count() >= before:
            break
        final.append(packed.filter(~open_rows))
        packed = again
    for part in final:
        packed = packed.unionByName(part)
    return packed.drop(*added)


def cut_into_pieces(documents: DataFrame, tokenizer_file: str, capacity: int, end_id: int) -> DataFrame:
    """Tokenize each document, append ``end_id`` and cut it into pieces of at most ``capacity`` ids.

    Returns per piece: doc_id, piece (from 0), start (ids of the document
    before it), length and ids (little-endian unsigned 32-bit).  A NULL or
    empty text is its end id alone.
    """
    schema = "doc_id long, piece int, start long, length long, ids binary"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer_file)
        for batch in batches:
            for part in text_slices(batch, "text"):
                ids, bounds = encoder.encode(part.column("text"))
                ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
                sizes = np.diff(bounds) + 1
                pieces = -(-sizes // capacity)
                document = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(document)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                lengths = np.minimum(sizes[document] - piece * capacity, capacity)
                raw, ends = ids.tobytes(), np.cumsum(lengths) * 4
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(document)), pa.array(piece, pa.int32()), pa.array(piece * capacity, pa.int64()),
                     pa.array(lengths, pa.int64()), pa.array([raw[e - 4 * n:e] for e, n in zip(ends.tolist(), lengths.tolist())], pa.binary())],
                    ["doc_id", "piece", "start", "length", "ids"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Where each piece of each document stands, with a checksum of its ids instead of the ids."""
    pieces = cut_into_pieces(documents, tokenizer_file, capacity, end_id)
    return pack_sequences(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity)
