"""Text scores by a Katz backoff model of word pairs.

Counts up to ``LARGEST_DISCOUNTED`` are discounted after Good and Turing.  What
a history's seen words leave goes to the words that never followed it, in
proportion to their own probability, and what all known words leave is the
probability of an unknown word.  Weights are computed from the exact sums, so
the probabilities after every history add up to one.

Texts are cut into slices of bounded size, one row each.  A slice asks for
each of its distinct words and word pairs once, and the tables of counts are
dealt out by hash, so that a pair that stands in every text costs one entry a
slice.  Words and pairs are 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from metalore.llm.storage import stored
from metalore.llm.words import WHITE_SPACE, WordSplitter, mix, text_slices

LARGEST_DISCOUNTED = 5
#: Stands for the end of a text and, as a history, for its beginning.
END = 0
SLICE_BYTES = 8 << 20
#: About how many keys one part of a table of counts takes in.
_PART_KEYS = 4_000_000
_PAIR_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _packed(values: np.ndarray) -> bytes:
    """Places and counts take few of their bits; hashes are stored as they are."""
    return zstandard.compress(values.tobytes())


def _unpacked(data: bytes, kind: type | np.dtype) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), kind)


def sliced(documents: DataFrame) -> DataFrame:
    """Cut ``documents`` (row, learned, text) into slices of one row each.

    ``vocabulary`` holds a slice's distinct word hashes in order and ``tokens``
    each token's place there; every text, even an empty or NULL one, closes with ``END``.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = WordSplitter(WHITE_SPACE, fold_case=True)
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                words = splitter.split(part.column("text"))
                vocabulary, tokens = np.unique(np.insert(words.hashes, words.bounds[1:], END), return_inverse=True)
                learned = part.column("learned").to_numpy(zero_copy_only=False).astype(bool)
                yield pa.RecordBatch.from_pydict({
                    "rows": pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column("row")),
                    "n": [len(tokens)], "learned": [learned.tobytes()], "sizes": [(np.diff(words.bounds) + 1).astype(np.int64).tobytes()],
                    "vocabulary": [vocabulary.tobytes()], "tokens": [_packed(tokens.astype(np.int32))]})

    schema = StructType().add("rows", ArrayType(documents.schema["row"].dataType)).add("n", "long")
    for name in ("learned", "sizes", "vocabulary", "tokens"):
        schema = schema.add(name, "binary")
    return documents.select("row", "learned", "text").mapInArrow(cut, schema).withColumn("slice", F.monotonically_increasing_id())


@dataclass
class Slice:
    """A slice's tokens and its distinct word pairs by ascending key."""

    learned: np.ndarray
    sizes: np.ndarray
    vocabulary: np.ndarray
    tokens: np.ndarray

    @classmethod
    def read(cls, row: dict) -> Slice:
        return cls(np.frombuffer(row["learned"], bool), np.frombuffer(row["sizes"], np.int64),
                   np.frombuffer(row["vocabulary"], np.uint64), _unpacked(row["tokens"], np.int32))

    def learned_tokens(self) -> np.ndarray:
        return np.repeat(self.learned, self.sizes)

    def histories(self) -> np.ndarray:
        """The word before each token; before a text's first stands the end of the last text, which is the same mark."""
        return np.concatenate([np.zeros(1, np.int32), self.tokens[:-1]])

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Keys, histories and words of the distinct pairs, and each token's place among them."""
        width = len(self.vocabulary)
        codes, place = np.unique(self.histories().astype(np.int64) * width + self.tokens, return_inverse=True)
        history, word = np.divmod(codes, width)
        keys = mix(self.vocabulary[history] * _PAIR_MULTIPLIER + self.vocabulary[word])
        order = np.argsort(keys, kind="stable")
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        return keys[order], history[order], word[order], rank[place]


def _totals(slices: DataFrame, shares: Callable[[dict], tuple[np.ndarray, np.ndarray]], n_keys: int) -> DataFrame:
    """Sum ``shares`` (ascending keys, a row of amounts for each) over all slices and hand each slice its keys' sums.

    Returns slice, answers (array of part, sums and first, to be joined in
    order) and facts (total, number of keys above zero, and numbers of keys
    with sums 1, 2, ...).  ``first`` marks each key in exactly one slice.
    """
    parts = max(1, -(-n_keys // _PART_KEYS))
    bounds = np.array([(i << 64) // parts for i in range(1, parts)], dtype=np.uint64)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                keys, amounts = shares(row)
                edges = np.concatenate([[0], np.searchsorted(keys, bounds), [len(keys)]]).astype(np.int64)
                yield pa.RecordBatch.from_pydict({
                    "slice": pa.array([row["slice"]] * parts, pa.int64()), "part": pa.array(range(parts), pa.int64()),
                    "keys": [keys[a:b].tobytes() for a, b in zip(edges, edges[1:])],
                    "amounts": [_packed(amounts[a:b]) for a, b in zip(edges, edges[1:])], "kind": [amounts.dtype.str] * parts})

    def answer(table: pa.Table) -> pa.Table:
        table = table.sort_by("slice")  # The same slice is first if a lost task runs again.
        chunks = [np.frombuffer(k.as_py(), np.uint64) for k in table["keys"]]
        edges = np.cumsum([0] + [len(c) for c in chunks])
        keys = np.concatenate(chunks)
        kind = np.dtype(table["kind"][0].as_py())
        amounts = np.concatenate([_unpacked(a.as_py(), kind) for a in table["amounts"]])
        if len(keys):
            amounts = amounts.reshape(len(keys), -1)
            order = np.argsort(keys, kind="stable")
            fresh = np.append(True, np.diff(keys[order]) != 0)
            sums = np.add.reduceat(amounts[order], np.flatnonzero(fresh), axis=0)
            first, totals = np.empty(len(keys), bool), np.empty(amounts.shape, kind)
            first[order], totals[order] = fresh, sums[np.cumsum(fresh) - 1]
            whole = sums[:, 0].astype(np.int64)
        else:
            first, totals, whole = np.zeros(0, bool), amounts, np.zeros(0, np.int64)
        tally = np.bincount(np.minimum(whole, LARGEST_DISCOUNTED + 2), minlength=LARGEST_DISCOUNTED + 3)[1:-1]
        facts = [int(whole.sum()), int((whole > 0).sum()), *map(int, tally)]
        return pa.table({"slice": table["slice"], "part": table["part"], "sums": [_packed(totals[a:b]) for a, b in zip(edges, edges[1:])],
                         "first": [_packed(first[a:b]) for a, b in zip(edges, edges[1:])],
                         "facts": [facts] + [[0] * len(facts)] * (table.num_rows - 1)})

    asked = slices.mapInArrow(ask, "slice long, part long, keys binary, amounts binary, kind string")
    answers = asked.groupBy("part").applyInArrow(answer, "slice long, part long, sums binary, first binary, facts array<long>")
    facts = F.array(*(F.sum(F.col("facts")[i]) for i in range(LARGEST_DISCOUNTED + 3)))
    return answers.groupBy("slice").agg(F.array_sort(F.collect_list(F.struct("part", "sums", "first"))).alias("answers"), facts.alias("facts"))


def _joined(answers: list[dict], field: str, kind: type) -> np.ndarray:
    return np.concatenate([_unpacked(a[field], kind) for a in answers])


def _facts(totals: DataFrame) -> tuple[int, int, dict[int, int]]:
    """Sum, number of keys above zero, and how many keys have each small sum."""
    total, distinct, *tally = totals.select(*(F.coalesce(F.sum(F.col("facts")[i]), F.lit(0)) for i in range(LARGEST_DISCOUNTED + 3))).first()
    return total, distinct, dict(enumerate(tally, 1))


def discounts(counts: dict[int, int]) -> dict[int, float]:
    """Good-Turing factors for counts up to ``LARGEST_DISCOUNTED`` from the numbers of events seen so often.

    A factor that the numbers don't support (not between 0 and 1) is 1.
    """
    k, once = LARGEST_DISCOUNTED, counts.get(1, 0)
    common = (k + 1) * counts.get(k + 1, 0) / once if once else 1.0
    factors = {}
    for r in range(1, k + 1):
        ratio = (r + 1) * counts.get(r + 1, 0) / (r * counts[r]) if counts.get(r) else 1.0
        factor = (ratio - common) / (1 - common) if common < 1 else 1.0
        factors[r] = factor if 0 < factor < 1 else 1.0
    return factors


def _discounted(n: np.ndarray, factors: dict[int, float]) -> np.ndarray:
    table = np.array([1.0, *(factors[r] for r in range(1, LARGEST_DISCOUNTED + 1)), 1.0])
    return n * table[np.minimum(n, LARGEST_DISCOUNTED + 1)]


def score_texts(documents: DataFrame, learned: Column, smoothing: float = 0.1) -> DataFrame:
    """Score all ``documents`` (text) by a model of those for which ``learned`` holds.

    Adds n_tokens (words and the end), n_known (tokens seen in learning),
    train_tokens (tokens learned from), base_score (add-``smoothing`` word
    frequencies) and score (the Katz model), both as log10 of the text's
    probability.  ``text`` is dropped and columns named like the results are
    replaced; at least one other column must be there.  Repeated rows each get
    their score; where nothing is learned all words are unknown.
    """
    results = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kept = [c for c in documents.columns if c not in ("text", *results)]
    slices = stored(sliced(documents.select(F.struct(*kept).alias("row"), F.coalesce(learned, F.lit(False)).alias("learned"), "text")), "text-slices")
    n_keys = slices.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]

    def word_shares(row: dict) -> tuple[np.ndarray, np.ndarray]:
        part = Slice.read(row)
        return part.vocabulary, np.bincount(part.tokens[part.learned_tokens()], minlength=len(part.vocabulary)).astype(np.int32)

    def pair_shares(row: dict) -> tuple[np.ndarray, np.ndarray]:
        part = Slice.read(row)
        keys, _, _, place = part.pairs()
        return keys, np.bincount(place[part.learned_tokens()], minlength=len(keys)).astype(np.int32)

    held = slices.select("slice", "learned", "sizes", "vocabulary", "tokens")
    words = stored(_totals(held, word_shares, n_keys), "word-counts")
    pairs = stored(_totals(held, pair_shares, n_keys), "pair-counts")
    total, distinct, word_tally = _facts(words)
    word_factors, pair_factors = discounts(word_tally), discounts(_facts(pairs)[2])
    # One more token than counted keeps some probability for unknown words where no count is discounted.
    cut = sum(word_tally[r] * r * (1 - factor) for r, factor in word_factors.items())
    unknown = (1 + cut) / (total + 1)

    def score_seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """All but the backoff weights, and each history's seen mass as far as this slice is the first with a pair."""
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names if name != "rows"}
                part = Slice.read(row)
                _, history, word, place = part.pairs()
                word_n = _joined(row["word_answers"], "sums", np.int32).astype(np.int64)
                pair_n = _joined(row["pair_answers"], "sums", np.int32).astype(np.int64)
                p_word = np.where(word_n > 0, _discounted(word_n, word_factors) / (total + 1), unknown)
                # Likewise one more event after each history; a word is a history as often as it occurs.
                room, kept_n, seen = word_n + 1.0, _discounted(pair_n, pair_factors), pair_n > 0
                log_p = np.log10(np.where(seen, kept_n / room[history], p_word[word]))
                log_base = np.log10((word_n + smoothing) / (total + smoothing * (distinct + 1)))
                heads = np.cumsum(part.sizes) - part.sizes
                by_text = lambda values: np.add.reduceat(values, heads)
                own = seen & _joined(row["pair_answers"], "first", bool)
                mass = np.stack([np.bincount(history[own], kept_n[own], len(room)), np.bincount(history[own], p_word[word[own]], len(room))], axis=1)
                backed = np.flatnonzero(~seen[place])
                used = np.union1d(np.flatnonzero(mass[:, 0]), part.histories()[backed])
                yield pa.RecordBatch.from_pydict({
                    "slice": [row["slice"]], "rows": batch.column("rows").slice(i, 1), "sizes": [row["sizes"]],
                    "known": [by_text((word_n > 0)[part.tokens].astype(np.int64)).tobytes()], "base": [by_text(log_base[part.tokens]).tobytes()],
                    "score": [by_text(log_p[place]).tobytes()], "histories": [part.vocabulary[used].tobytes()], "room": [room[used].tobytes()],
                    "mass": [mass[used].tobytes()], "backed_text": [(np.searchsorted(heads, backed, side="right") - 1).astype(np.int32).tobytes()],
                    "backed_history": [np.searchsorted(used, part.histories()[backed]).astype(np.int32).tobytes()]})

    rows_type = slices.schema["rows"].dataType
    seen_schema = StructType().add("slice", "long").add("rows", rows_type)
    for name in ("sizes", "known", "base", "score", "histories", "room", "mass", "backed_text", "backed_history"):
        seen_schema = seen_schema.add(name, "binary")
    partly = stored(slices.drop("n").join(words.select("slice", F.col("answers").alias("word_answers")), "slice")
                    .join(pairs.select("slice", F.col("answers").alias("pair_answers")), "slice").mapInArrow(score_seen, seen_schema), "partial-scores")

    def mass_shares(row: dict) -> tuple[np.ndarray, np.ndarray]:
        return np.frombuffer(row["histories"], np.uint64), np.frombuffer(row["mass"]).reshape(-1, 2)

    def back_off(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names if name != "rows"}
                kept_mass, p_seen = _joined(row["answers"], "sums", float).reshape(-1, 2).T
                log_weight = np.log10((1 - kept_mass / np.frombuffer(row["room"])) / (1 - p_seen))
                text, history = (np.frombuffer(row[name], np.int32) for name in ("backed_text", "backed_history"))
                sizes, score = np.frombuffer(row["sizes"], np.int64), np.frombuffer(row["score"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("rows").slice(i, 1).flatten(), pa.array(sizes), pa.array(np.frombuffer(row["known"], np.int64)),
                     pa.array(np.full(len(sizes), total)), pa.array(np.frombuffer(row["base"])),
                     pa.array(score + np.bincount(text, log_weight[history], len(sizes)))], ["row", *results])

    scored = StructType().add("row", rows_type.elementType)
    for name, kind in zip(results, ("long", "long", "long", "double", "double")):
        scored = scored.add(name, kind)
    masses = _totals(partly.select("slice", "histories", "mass"), mass_shares, n_keys)
    return partly.drop("histories", "mass").join(masses.select("slice", "answers"), "slice").mapInArrow(back_off, scored).select("row.*", *results)


def score_held_out(documents: DataFrame) -> DataFrame:
    """Score every document by a model of nine tenths of them.

    A document is held out when the CRC-32 of its doc_id as text is divisible by 10; one without a doc_id is not.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    return score_texts(documents.select("doc_id", held_out.alias("held_out"), "text"), ~F.col("held_out"))
