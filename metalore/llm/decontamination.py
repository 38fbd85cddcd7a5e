"""Removal of benchmark passages from training documents.

Documents are searched shard by shard: each batch of documents gets an
FM-index that is searched for every window of benchmark words.  Only runs of
words from the benchmark's vocabulary that are long enough for a window are
indexed, since no other word can be part of a match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metalore.llm.fm_index import FMIndex
from metalore.llm.storage import beside_other_columns
from metalore.llm.words import PUNCTUATION, WordSplitter, text_slices

WINDOW_WORDS = 10
#: Benchmark text sent to the tasks at a time.
BLOCK_BYTES = 16 << 20
_SPANS = T.ArrayType(T.StructType([T.StructField(c, T.LongType()) for c in ("first_word", "end_word", "first_byte", "end_byte")]))
_FOUND = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("spans", _SPANS), T.StructField("items", T.ArrayType(T.StringType()))])


class Phrases:
    """The distinct windows of some benchmark items, as rows of word symbols, and the items of each."""

    def __init__(self, ids: list[str | None], texts: list[str | None], window: int):
        words = WordSplitter(PUNCTUATION, fold_case=True).split(pa.array(texts, pa.string()))
        self.vocabulary, symbols = np.unique(words.hashes, return_inverse=True)
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, low, high in zip(ids, words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
            own = symbols[low:high].tolist()
            for i in range(max(len(own) - window, 0) + 1 if own else 0):
                owners.setdefault(tuple(own[i:i + window]), set()).update([item] if item is not None else [])
        self.sizes = np.array([len(p) for p in owners], dtype=np.int64)
        self.patterns = np.zeros((len(owners), window), dtype=np.int64)
        for row, phrase in enumerate(owners):
            self.patterns[row, :len(phrase)] = phrase
        self.items = [sorted(x) for x in owners.values()]


class _Shard:
    """Collects the words of documents that can be part of a match."""

    def __init__(self, phrases: Phrases):
        self.phrases = phrases
        self.shortest = int(phrases.sizes.min(initial=1 << 30))
        self.parts: list[tuple[np.ndarray, ...]] = []
        self.documents = 0

    def add(self, texts: pa.Array, splitter: WordSplitter) -> np.ndarray:
        """Take in texts; returns their numbers of words."""
        words = splitter.split(texts)
        vocabulary = self.phrases.vocabulary
        symbols = np.searchsorted(vocabulary, words.hashes)
        symbols[symbols == len(vocabulary)] = 0
        known = vocabulary[symbols] == words.hashes if len(vocabulary) else np.zeros(len(symbols), bool)
        document = words.text_of_word()
        # A run ends at an unknown word or at the end of its document.
        place = np.flatnonzero(known)
        fresh = np.ones(len(place), dtype=bool)
        fresh[1:] = (np.diff(place) > 1) | (np.diff(document[place]) > 0)
        run = np.cumsum(fresh) - 1
        keep = np.bincount(run)[run] >= self.shortest if len(run) else fresh
        place, fresh = place[keep], fresh[keep]
        text_start = np.zeros(len(words.bounds), np.int64)
        text_start[1:] = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False))
        own = document[place]
        self.parts.append((symbols[place], fresh, own + self.documents, place - words.bounds[own],
                           words.starts[place] - text_start[own], words.ends[place] - text_start[own]))
        self.documents += len(texts)
        return np.diff(words.bounds)

    def matches(self) -> tuple[list[list[tuple[int, ...]]], list[set[str]]]:
        """Merged spans of matching words and the matching items, by document."""
        spans, items = [[] for _ in range(self.documents)], [set() for _ in range(self.documents)]
        symbols, fresh, document, word, start, end = (np.concatenate(x) for x in zip(*self.parts))
        if not len(symbols):
            return spans, items
        index = FMIndex(symbols, np.diff(np.append(np.flatnonzero(fresh), len(symbols))), len(self.phrases.vocabulary))
        low, high = index.search(self.phrases.patterns, self.phrases.sizes)
        counts = high - low
        phrase = np.repeat(np.arange(len(counts)), counts)
        places = index.locate(np.repeat(low - (np.cumsum(counts) - counts), counts) + np.arange(len(phrase)))
        cover = np.bincount(places, minlength=len(symbols) + 1) - np.bincount(places + self.phrases.sizes[phrase], minlength=len(symbols) + 1)
        covered = np.flatnonzero(np.cumsum(cover)[:-1] > 0)
        if not len(covered):
            return spans, items
        breaks = np.flatnonzero((np.diff(covered) > 1) | fresh[covered[1:]])
        firsts, lasts = covered[np.append(0, breaks + 1)], covered[np.append(breaks, len(covered) - 1)]
        for d, *span in zip(document[firsts].tolist(), word[firsts].tolist(), (word[lasts] + 1).tolist(), start[firsts].tolist(), end[lasts].tolist()):
            spans[d].append(tuple(span))
        for pair in set(zip(document[places].tolist(), phrase.tolist())):
            items[pair[0]].update(self.phrases.items[pair[1]])
        return spans, items


def merge_spans(spans: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """Join spans (first word, end word, first byte, end byte) that touch or overlap."""
    merged: list[tuple[int, ...]] = []
    for a, b, c, d in sorted(spans):
        if merged and a <= merged[-1][1]:
            last = merged[-1]
            merged[-1] = (last[0], max(last[1], b), last[2], max(last[3], d))
        else:
            merged.append((a, b, c, d))
    return merged


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Add ``found``: each document's number of words, spans of benchmark passages and matching items.

    A passage is ``window`` consecutive words of a ``benchmark`` row (item_id,
    text), or all words of an item with fewer.  Spans are merged and count
    words and UTF-8 bytes of the document from 0, ends exclusive.  NULL texts
    have no words; items without words match nothing; rows that share an
    item_id count as one item, and one without an item_id marks words but is
    not listed.  A column already named ``found`` is replaced.

    The benchmark is read in blocks of bounded size, one pass over the
    documents each; a usual benchmark is one block.
    """
    items = benchmark.select(F.col("item_id").cast("string"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    rows = documents.drop("found").withColumn("found", F.lit(None).cast(_FOUND))
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        phrases = documents.sparkSession.sparkContext.broadcast(Phrases([r.item_id for r in part], [r.text for r in part], window))
        rows = rows.mapInArrow(_search(phrases), rows.schema)
    return rows


def _search(phrases):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = WordSplitter(PUNCTUATION, fold_case=True)
        for batch in batches:
            if not batch.num_rows:
                continue
            shard = _Shard(phrases.value)
            n_words = np.concatenate([shard.add(part.column("text"), splitter) for part in text_slices(batch, "text")])
            spans, items = shard.matches()
            place = batch.schema.get_field_index("found")
            before = batch.column(place).to_pylist() if batch.column(place).null_count < batch.num_rows else [None] * batch.num_rows
            found = []
            for n, own, names, old in zip(n_words.tolist(), spans, items, before):
                if old:
                    own = merge_spans(own + [tuple(s.values()) for s in old["spans"]])
                    names = names | set(old["items"])
                found.append({"n_words": n, "spans": [dict(zip(_SPANS.elementType.names, s)) for s in own], "items": sorted(names)})
            yield batch.set_column(place, "found", pa.array(found, batch.schema.field(place).type))

    return search


def report_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Words, benchmark words and matching items of each document."""
    found = find_benchmark_passages(documents.select("doc_id", "text"), benchmark)
    hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + s["end_word"] - s["first_word"])
    return found.select("doc_id", F.col("found.n_words").alias("n_words"), hit.alias("n_hit"),
                        F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "found.items"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def remove_benchmark_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Cut benchmark passages out of the texts; documents that held nothing else are dropped.

    Columns stay as they are, and so do documents without a passage.
    """
    return beside_other_columns(documents, ("text",), lambda rows: _without_passages(rows, benchmark, window))


def _without_passages(documents: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    found = find_benchmark_passages(documents, benchmark, window)
    hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + s["end_word"] - s["first_word"])
    whole = found.filter(hit < F.greatest("found.n_words", F.lit(1)))
    text = F.when(F.size("found.spans") > 0, _without_spans(F.col("text"), F.col("found.spans"))).otherwise(F.col("text"))
    return whole.withColumn("text", text).drop("found")


def _without_spans(text: Column, spans: Column) -> Column:
    """What stands before, between and after ``spans``, joined.

    Spans end at ASCII separators or at the text's ends, so no character is cut.
    """
    def rest(raw: Column) -> Column:
        begins = F.concat(F.array(F.lit(0).cast("long")), spans["end_byte"])
        ends = F.concat(spans["first_byte"], F.array(F.octet_length(raw).cast("long")))
        parts = F.zip_with(begins, ends, lambda a, b: F.substr(raw, (a + 1).cast("int"), (b - a).cast("int")).cast("string"))
        return F.array_join(parts, "")

    # A one-element array, so that the text's bytes are made once and not for each part.
    return F.get(F.transform(F.array(text.cast("binary")), rest), F.lit(0))
