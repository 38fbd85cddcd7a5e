"""Removal of passages that an earlier document already has.

Documents need not be compared word by word.  Of every seven places in a
document, the three in a difference cover carry an anchor: the hash of the
words that start there.  Wherever two documents share a long enough run, some
shift takes both runs' starts to covered places at once, so they share an
anchor.  Only windows around shared anchors are then hashed whole and compared.

Anchors and windows travel as packed arrays: map tasks deal them out by hash,
and what is shared returns to the group of documents that it came from.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metalore.llm.words import WHITE_SPACE, Words, WordSplitter, text_slices, window_hashes

WINDOW_WORDS = 13
PERIOD, COVER = 7, (1, 2, 4)
_LAST = np.iinfo(np.int64).max
_DEALT = "bucket int, rows binary, documents binary, sizes binary, hashes binary, places binary"
_RETURNED = "team int, rows binary, sizes binary, places binary"


def _blocks(key_name: str, keys: np.ndarray, rows: np.ndarray, columns: dict[str, np.ndarray], per_row: dict[str, np.ndarray]) -> pa.Table:
    """Pack entries into one line for each key: its distinct rows in turn, and the entries of each."""
    order = np.lexsort((rows, keys))
    keys, rows = keys[order], rows[order]
    fresh = np.ones(len(order), dtype=bool)
    fresh[1:] = (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1])
    heads = np.flatnonzero(fresh)
    sizes = np.diff(heads, append=len(order)).astype(np.uint32)
    lines = np.flatnonzero(np.diff(keys[heads], prepend=-1))
    entry_ends, head_ends = np.append(heads[lines[1:]], len(order)), np.append(lines[1:], len(heads))
    if not len(order):
        lines = entry_ends = head_ends = lines[:0]

    def cut(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        return pa.array([values[a:b].tobytes() for a, b in zip(starts.tolist(), ends.tolist())], pa.binary())

    packed = {key_name: pa.array(keys[heads[lines]], pa.int32())}
    packed |= {name: cut(values[rows[heads]], lines, head_ends) for name, values in per_row.items()}
    packed["sizes"] = cut(sizes, lines, head_ends)
    packed |= {name: cut(values[order], heads[lines], entry_ends) for name, values in columns.items()}
    return pa.table(packed)


def _unpack(lines: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(lines[name].to_pylist()), dtype=kind)


def _deal(table: pa.Table | pa.RecordBatch, words: Words, places: np.ndarray, hashes: np.ndarray, buckets: int, hash_type: type) -> pa.Table:
    """Entries of words at ``places``, dealt out by hash."""
    rows = np.searchsorted(words.bounds, places, side="right") - 1
    return _blocks("bucket", (hashes >> np.uint64(32)).astype(np.int64) % buckets, rows,
                   {"hashes": hashes.astype(hash_type), "places": (places - words.bounds[rows]).astype(np.uint32)},
                   {"rows": table.column("row").to_numpy(), "documents": table.column("doc_id").fill_null(_LAST).to_numpy()})


def _anchors(window: int, buckets: int):
    length = window - PERIOD + 1

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = WordSplitter(WHITE_SPACE, fold_case=False)
        for batch in batches:
            for part in text_slices(batch, "text"):
                words = splitter.split(part.column("text"))
                hashes, counts = window_hashes(words.hashes, length), np.diff(words.bounds)
                row = words.text_of_word()[:len(hashes)]
                place = np.arange(len(hashes)) - words.bounds[row]
                fits = np.isin(place % PERIOD, COVER) & (place + length <= counts[row]) & (counts[row] >= window)
                places = np.flatnonzero(fits)
                yield from _deal(part, words, places, hashes[places], buckets, np.uint32).to_batches()

    return find


def _shared(keep: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray], hash_type: type, teams: int):
    """Of the entries dealt to a bucket, return those to ``keep`` to their documents' teams."""
    def find(lines: pa.Table) -> pa.Table:
        sizes = _unpack(lines, "sizes", np.uint32)
        rows, documents = np.repeat(_unpack(lines, "rows", np.int64), sizes), np.repeat(_unpack(lines, "documents", np.int64), sizes)
        hashes, places = _unpack(lines, "hashes", hash_type), _unpack(lines, "places", np.uint32)
        order = np.argsort(hashes)
        heads = np.flatnonzero(np.append(True, np.diff(hashes[order]) != 0))
        run = np.repeat(np.arange(len(heads)), np.diff(heads, append=len(order)))
        own = documents[order]
        chosen = order[keep(own, np.minimum.reduceat(own, heads)[run], np.maximum.reduceat(own, heads)[run])]
        distinct, row = np.unique(rows[chosen], return_inverse=True)
        return _blocks("team", distinct[row] % teams, row, {"places": places[chosen]}, {"rows": distinct})

    return find


def _distinct_rows(texts: pa.Table) -> tuple[list[pa.RecordBatch], np.ndarray]:
    """The distinct rows of a team in slices, and where each row of the team stands among them."""
    _, first, places = np.unique(texts["row"].to_numpy(), return_index=True, return_inverse=True)
    batches = texts.take(pa.array(first)).combine_chunks().to_batches()
    return [part for batch in batches for part in text_slices(batch, "text")], places


def _returned_places(part: pa.RecordBatch, words: Words, lines: pa.Table) -> np.ndarray:
    """The places returned for the rows of ``part`` (ascending), as word numbers."""
    rows = np.repeat(_unpack(lines, "rows", np.int64), _unpack(lines, "sizes", np.uint32))
    own = part.column("row").to_numpy()
    found = np.minimum(np.searchsorted(own, rows), len(own) - 1)
    here = own[found] == rows
    return words.bounds[found[here]] + _unpack(lines, "places", np.uint32)[here]


def _spread(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in one of the spans."""
    return np.cumsum(np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1))[:size] > 0


def _windows(window: int, buckets: int):
    def find(texts: pa.Table, lines: pa.Table) -> pa.Table:
        splitter, dealt = WordSplitter(WHITE_SPACE, fold_case=False), []
        for part in _distinct_rows(texts)[0]:
            words = splitter.split(part.column("text"))
            anchors = _returned_places(part, words, lines)
            row = np.searchsorted(words.bounds, anchors, side="right") - 1
            first = np.maximum(anchors - PERIOD + 1, words.bounds[row])
            last = np.minimum(anchors, words.bounds[row + 1] - window)
            places = np.flatnonzero(_spread(first, last + 1, len(words.hashes)))
            dealt.append(_deal(part, words, places, window_hashes(words.hashes, window)[places], buckets, np.uint64))
        return pa.concat_tables(dealt) if dealt else _deal_nothing()

    return find


def _deal_nothing() -> pa.Table:
    return pa.table({"bucket": pa.array([], pa.int32()), **{c: pa.array([], pa.binary()) for c in ("rows", "documents", "sizes", "hashes", "places")}})


def _kept_words(words: Words, removed: np.ndarray) -> pa.Array:
    """Each text's words that stay, joined by single spaces."""
    data, kept = words.data.copy(), ~removed
    starts, ends = words.starts[kept], words.ends[kept]
    row = words.text_of_word()[kept]
    followed = np.append(row[1:] == row[:-1], False)[:len(row)]
    data[ends[followed]] = 0x20
    inside = np.zeros(len(data) + 1, dtype=np.int8)
    inside[starts] += 1
    inside[ends] -= 1
    keep = np.cumsum(inside[:-1], dtype=np.int8).view(bool)
    keep[ends[followed]] = True
    lengths = np.bincount(row, weights=ends - starts + followed, minlength=len(words.bounds) - 1).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.StringArray.from_buffers(len(lengths), pa.py_buffer(offsets), pa.py_buffer(data[keep]))


def _remove(window: int):
    def remove(texts: pa.Table, lines: pa.Table) -> pa.Table:
        splitter, done = WordSplitter(WHITE_SPACE, fold_case=False), []
        parts, places = _distinct_rows(texts)
        for part in parts:
            words = splitter.split(part.column("text"))
            starts = _returned_places(part, words, lines)
            removed = _spread(starts, starts + window, len(words.hashes))
            count = np.diff(np.concatenate([[0], np.cumsum(removed)])[words.bounds])
            done.append(pa.table({"doc_id": part.column("doc_id"), "n_words": np.diff(words.bounds), "n_removed": count, "kept_text": _kept_words(words, removed)}))
        return pa.concat_tables(done).take(pa.array(places)) if done else pa.table(
            {"doc_id": pa.array([], pa.int64()), "n_words": pa.array([], pa.int64()), "n_removed": pa.array([], pa.int64()), "kept_text": pa.array([], pa.string())})

    return remove


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove each word in a run of ``window`` words that also starts in a document with a smaller doc_id.

    Returns per row doc_id, n_words, n_removed and kept_text: the words that
    stay, joined by single spaces.  Runs are judged on the texts as they come
    in.  NULL texts have no words.  Rows that share a doc_id take nothing from
    each other; one without a doc_id counts as the last.  ``window`` is 7 at
    least.  Two different runs are taken for one with a chance of 2^-64.
    """
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    teams = parts
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    rows = rows.withColumn("row", F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1))
    by_team = rows.withColumn("team", (F.col("row") % teams).cast("int")).groupBy("team")
    anchors = rows.mapInArrow(_anchors(window, parts), _DEALT)
    shared = anchors.groupBy("bucket").applyInArrow(_shared(lambda own, least, most: least < most, np.uint32, teams), _RETURNED)
    windows = by_team.cogroup(shared.groupBy("team")).applyInArrow(_windows(window, parts), _DEALT)
    repeated = windows.groupBy("bucket").applyInArrow(_shared(lambda own, least, most: own > least, np.uint64, teams), _RETURNED)
    return by_team.cogroup(repeated.groupBy("team")).applyInArrow(_remove(window), "doc_id long, n_words long, n_removed long, kept_text string")


def report_repeats(documents: DataFrame) -> DataFrame:
    """Words and removed words of each document, with a digest of what stays."""
    return remove_repeated_passages(documents).withColumn("kept_sha256", F.sha2("kept_text", 256)).drop("kept_text")
