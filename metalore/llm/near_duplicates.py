"""Near-duplicate documents by MinHash.

A document is its set of distinct shingles.  For each of many universal hash
functions the set keeps its smallest value; the share of equal minima
estimates the similarity of two sets.  Minima are banded, and documents that
agree on a whole band become candidates, each with its neighbours in the
band's order rather than with the whole bucket.  Candidates are checked first
on their signatures and then on their full sets.

Large buckets that these links leave in several parts are searched again by
prefix filter: with shingles in one order, rare ones first, two similar sets
share one near the start of both.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metalore.llm.components import connected_components
from metalore.llm.storage import beside_other_columns, stored
from metalore.llm.words import WHITE_SPACE, WordSplitter, mix, text_slices, window_hashes

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 32, 4
_HASHES = BANDS * BAND_ROWS
#: Buckets of up to so many nodes have all their pairs compared.
_SMALL_BUCKET = 3
#: Large buckets are sorted in so many parts.
_BUCKET_PARTS = 64
#: Shingles are counted by so many bits of their hash, so that the counts fit in every task.
_SLOT_BITS = 20
_random = np.random.default_rng(11)
_FACTORS = _random.integers(0, 1 << 32, _HASHES, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, _HASHES, dtype=np.uint32)


def shingle_sets(texts: pa.Array, splitter: WordSplitter, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes in order; a text of fewer words has one shingle, one without words none."""
    words = splitter.split(texts)
    windows = window_hashes(words.hashes, size)
    for low, high in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if high - low >= size:
            own = np.sort(windows[low:high - size + 1])
            yield own[np.append(True, own[1:] != own[:-1])]
        elif high > low:
            # The count keeps a short text apart from a shingle that begins alike.
            yield window_hashes(words.hashes[low:high], high - low) ^ np.uint64(high - low)
        else:
            yield words.hashes[:0]


def _signatures(documents: DataFrame, size: int) -> DataFrame:
    """Per row its number of shingles, a hash of its set (``node``), its band keys and a byte of each minimum."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = WordSplitter(WHITE_SPACE, fold_case=True)
        for batch in batches:
            for part in text_slices(batch, "text"):
                counts, nodes, minima = [], [], np.zeros((part.num_rows, _HASHES), dtype=np.uint32)
                for row, own in enumerate(shingle_sets(part.column("text"), splitter, size)):
                    counts.append(len(own))
                    nodes.append(int(mix(own).sum(dtype=np.uint64).view(np.int64)) if len(own) else None)
                    low = own.astype(np.uint32)
                    for first in range(0, len(low), 4096):
                        values = np.multiply.outer(_FACTORS, low[first:first + 4096])
                        values ^= _SHIFTS[:, None]
                        smallest = values.min(axis=1)
                        minima[row] = np.minimum(minima[row], smallest) if first else smallest
                keys = np.zeros((part.num_rows, BANDS), dtype=np.uint64)
                for place in range(BAND_ROWS):
                    keys = mix(keys + minima[:, place::BAND_ROWS])
                offsets = pa.array(np.arange(0, (part.num_rows + 1) * BANDS, BANDS, dtype=np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(nodes, pa.int64()),
                     pa.ListArray.from_arrays(offsets, pa.array(keys.view(np.int64).ravel())),
                     pa.array([m.tobytes() for m in (minima >> np.uint32(7)).astype(np.uint8)], pa.binary())],
                    ["doc_id", "n_shingles", "node", "keys", "signature"])

    return documents.mapInArrow(sign, "doc_id long, n_shingles long, node long, keys array<long>, signature binary")


def _candidates(nodes: DataFrame) -> DataFrame:
    """Pairs of nodes that agree on a band: each with the first of its part of the bucket and with the one before it.

    Buckets are ordered by the next band, so that nodes which agree on that too stand side by side.  The first
    nodes of all parts of a bucket form one more part, which is the whole bucket when that is small.
    """
    each = nodes.select("node", F.posexplode("keys").alias("band", "key"), F.col("keys").alias("keys"))
    each = each.select("node", "band", "key", F.get("keys", (F.col("band") + 1) % BANDS).alias("next"),
                       F.pmod("node", F.lit(_BUCKET_PARTS)).alias("part"))
    part = Window.partitionBy("key", "band", "part").orderBy("next", "node")
    each = each.select("*", F.lag("node").over(part).alias("before"), F.row_number().over(part).alias("place"))
    each = each.withColumn("part", F.when(F.col("place") > _SMALL_BUCKET, F.col("part")).otherwise(-1))
    near = each.select("node", F.first("node").over(part).alias("first"),
                       F.when(F.col("part") < 0, F.lag("node").over(part)).otherwise(F.col("before")).alias("previous"))
    pairs = near.select("node", F.explode(F.array("first", "previous")).alias("other")).filter("node <> other")
    return pairs.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()


def _unsettled(nodes: DataFrame, joined: DataFrame) -> DataFrame:
    """Nodes, with their component, of buckets that are too large for all pairs and hold several components."""
    each = nodes.join(joined, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"), F.posexplode("keys").alias("band", "key"))
    apart = each.groupBy("band", "key").agg(F.count("*").alias("n"), F.min("component").alias("least"), F.max("component").alias("most"))
    apart = apart.filter((F.col("n") > _SMALL_BUCKET) & (F.col("least") < F.col("most")))
    return each.join(apart, ["band", "key"], "left_semi").select("node", "component").distinct()


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (mix(shingles) >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)


def _slot_counts(sets: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """For each slot of shingles how often it occurs, or 0 if in one component only, and its commonest component."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "shingles"):
                own = [np.frombuffer(v.as_buffer(), np.uint64) for v in part.column("shingles")]
                components, places = np.unique(part.column("component").to_numpy(), return_inverse=True)
                keys = _slots(np.concatenate(own)) * len(components) + np.repeat(places, [len(v) for v in own])
                keys, counts = np.unique(keys, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys // len(components)), pa.array(components[keys % len(components)]), pa.array(counts)],
                                                 ["slot", "component", "n"])

    counts = sets.select("component", "shingles").mapInArrow(count, "slot long, component long, n long")
    shared = (counts.groupBy("slot", "component").agg(F.sum("n").alias("n")).groupBy("slot")
              .agg(F.sum("n").alias("n"), F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("components"))
              .filter("components > 1").select("slot", "n", "main").toArrow())
    frequency, main = np.zeros(1 << _SLOT_BITS, np.int64), np.zeros(1 << _SLOT_BITS, np.int64)
    slots = shared.column("slot").to_numpy()
    frequency[slots], main[slots] = shared.column("n").to_numpy(), shared.column("main").to_numpy()
    return frequency, main


def _prefix_pairs(sets: DataFrame, similarity: float) -> DataFrame:
    """All pairs of sets (node, component, shingles) in different components that can reach the similarity.

    Sets of x <= y shingles reach p percent if they share p (x + y) / (100 + p).  So the first shared one leaves
    at least as many in both, and is among the first x - 2 p x / (100 + p) + 1 and y - p y / 100 + 1.
    """
    percent = round(100 * similarity)
    frequency, main = _slot_counts(sets)

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, component, own in zip(batch.column("node").to_pylist(), batch.column("component").to_pylist(), batch.column("shingles")):
                own = np.frombuffer(own.as_buffer(), np.uint64)
                slots, n = _slots(own), len(own)
                first = np.lexsort((own, frequency[slots]))[:n + 1 + -percent * n // 100]
                places = np.flatnonzero(frequency[slots[first]])
                first = first[places]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own[first].view(np.int64)), pa.array(np.full(len(first), node)), pa.array(np.full(len(first), component)),
                     pa.array(np.full(len(first), n)), pa.array(n - places), pa.array(places <= n + -2 * percent * n // (100 + percent)),
                     pa.array(main[slots[first]] != component)],
                    ["shingle", "node", "component", "n", "left", "early", "minor"])

    starts = stored(sets.mapInArrow(begin, "shingle long, node long, component long, n long, left long, early boolean, minor boolean"), "prefixes")
    # Of two components one isn't the shingle's commonest, whose own pairs are thus never formed.
    x = starts.filter("early").withColumn("minor", F.explode(F.when(F.col("minor"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True)))))
    x, y = x.alias("x"), starts.alias("y")
    pairs = x.join(y, F.expr(f"""x.shingle = y.shingle AND x.minor = y.minor AND x.component <> y.component
        AND (x.n < y.n OR x.n = y.n AND x.node < y.node) AND least(x.left, y.left) * {100 + percent} >= {percent} * (x.n + y.n)"""))
    return pairs.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def _similar_signatures(pairs: DataFrame, nodes: DataFrame, similarity: float) -> DataFrame:
    """Keep pairs whose signatures don't rule out the similarity (a true pair fails once in 200,000)."""
    least = _HASHES * similarity - 4.5 * np.sqrt(_HASHES * similarity * (1 - similarity))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, _HASHES) for c in ("signature_a", "signature_b"))
            equal = (a == b).sum(axis=1)
            table = pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(equal)], ["a", "b", "equal"])
            yield table.filter(pa.array(equal >= least))

    signed = (pairs.join(nodes.select(F.col("node").alias("a"), F.col("signature").alias("signature_a")), "a")
              .join(nodes.select(F.col("node").alias("b"), F.col("signature").alias("signature_b")), "b"))
    return signed.mapInArrow(compare, "a long, b long, equal long")


def _full_sets(documents: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """The full shingle set of each wanted node (node, doc_id of one document that has it)."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = WordSplitter(WHITE_SPACE, fold_case=True)
        for batch in batches:
            for part in text_slices(batch, "text"):
                sets = list(shingle_sets(part.column("text"), splitter, size))
                # Rows may share a doc_id; only the one with the node's own set counts.
                own = [bool(len(s)) and int(mix(s).sum(dtype=np.uint64).view(np.int64)) == n for s, n in zip(sets, part.column("node").to_pylist())]
                table = pa.RecordBatch.from_arrays([part.column("node"), pa.array([s.tobytes() for s in sets], pa.binary())], ["node", "shingles"])
                yield table.filter(pa.array(own, pa.bool_()))

    chosen = documents.join(wanted, documents["doc_id"].eqNullSafe(wanted["one_id"])).select("node", "text")
    return chosen.mapInArrow(gather, "node long, shingles binary").dropDuplicates(["node"])


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Keep pairs whose full sets reach the similarity."""
    percent = round(100 * similarity)

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("shingles_a"), batch.column("shingles_b")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = np.sort(np.concatenate([x, y]))
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["u", "v"]).filter(pa.array(keep, pa.bool_()))

    full = (pairs.select("a", "b").join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("shingles_a")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("shingles_b")), "b"))
    return full.mapInArrow(confirm, "u long, v long")


def _linked(pairs: DataFrame, sets: DataFrame, similarity: float, links: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Add the pairs that reach the similarity to ``links``, except within a component; return links and components."""
    # The likeliest partner of each node first: pairs that these links already join need no check.
    best = pairs.select(F.explode(F.array("a", "b")).alias("node"), "a", "b", "equal").groupBy("node").agg(
        F.max_by(F.struct("a", "b"), F.struct("equal", "a", "b")).alias("pair"))
    found = _confirmed(best.select("pair.*").distinct(), sets, similarity)
    links = stored(links.union(found) if links else found, "confirmed")
    joined = connected_components(links)
    apart = (pairs.join(joined.toDF("a", "component_a"), "a", "left").join(joined.toDF("b", "component_b"), "b", "left")
             .filter(~F.coalesce("component_a", "a").eqNullSafe(F.coalesce("component_b", "b"))))
    links = stored(links.union(_confirmed(apart, sets, similarity)), "confirmed")
    return links, connected_components(links)


def group_near_duplicates(documents: DataFrame, size: int = SHINGLE_WORDS, similarity: float = 0.75) -> DataFrame:
    """Group documents (doc_id, text) linked by a Jaccard similarity of at least ``similarity``.

    Returns per row doc_id, n_shingles, component_id (the smallest doc_id that
    links lead to) and kept (whether that is its own).  Words are runs of
    other characters than ASCII white space, with A-Z in lower case.  Texts
    that are NULL or have no words are linked with nothing.  Rows with equal
    sets are one node, so copies cost no pairs; rows that share a doc_id are
    grouped by their own texts; a group without any doc_id has none.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    rows = stored(_signatures(documents, size), "signatures")
    nodes = stored(rows.filter(F.col("node").isNotNull()).groupBy("node")
                   .agg(F.min("doc_id").alias("one_id"), F.first("keys").alias("keys"), F.first("signature").alias("signature")), "sets")
    pairs = stored(_similar_signatures(_candidates(nodes), nodes, similarity), "candidates")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    sets = stored(_full_sets(documents, nodes.select("node", "one_id").join(wanted, "node"), size), "full-sets")
    links, joined = _linked(pairs, sets, similarity)

    unsettled = stored(_unsettled(nodes, joined), "unsettled")
    if not unsettled.isEmpty():
        sets = stored(_full_sets(documents, nodes.select("node", "one_id").join(unsettled, "node"), size).join(unsettled, "node"), "full-sets")
        pairs = stored(_similar_signatures(_prefix_pairs(sets, similarity), nodes, similarity), "candidates")
        if not pairs.isEmpty():
            joined = _linked(pairs, sets, similarity, links)[1]

    member = nodes.select("node", "one_id").join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    first = member.groupBy("component").agg(F.min("one_id").alias("component_id"))
    named = member.join(first, "component").select("node", "component_id")
    return (rows.select("doc_id", "n_shingles", "node").join(named, "node", "left")
            .select("doc_id", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def keep_one_of_each_group(documents: DataFrame, size: int = SHINGLE_WORDS, similarity: float = 0.75) -> DataFrame:
    """Keep the document with the smallest doc_id of each near-duplicate group, with all its columns.

    Rows that share a doc_id stay or go together, but of those with equal texts one stays.
    """
    return beside_other_columns(documents, ("doc_id", "text"), lambda rows: _one_of_each_group(rows, size, similarity))


def _one_of_each_group(documents: DataFrame, size: int, similarity: float) -> DataFrame:
    groups = group_near_duplicates(documents, size, similarity)
    kept = groups.filter("kept").groupBy(F.col("doc_id").alias("kept_id")).agg(F.count("*").alias("kept_rows"))
    rows = documents.join(kept, documents["doc_id"].eqNullSafe(kept["kept_id"]))
    single = rows.filter("kept_rows = 1").select(documents.columns)
    return single.union(rows.filter("kept_rows > 1").dropDuplicates(["doc_id", "text"]).select(documents.columns))
