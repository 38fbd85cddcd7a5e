"""Words of UTF-8 texts and their hashes, found with array operations.

A word is a maximal run of bytes outside a set of ASCII separators, so the
split never cuts a character.  Word hashes are 64-bit polynomials over random
byte values; they depend on the word's bytes only, never on its place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
#: Bytes hashed at a time, so that the working arrays stay in the processor's cache.
_HASHED_BYTES = 1 << 15
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A mask over byte values holding the inclusive ``ranges``."""
    mask = np.zeros(256, dtype=bool)
    for low, high in ranges:
        mask[low:high + 1] = True
    return mask


#: ASCII white space: words are what stands between spaces and control white space.
WHITE_SPACE = byte_set((0x20, 0x20), (0x09, 0x0D))
#: ASCII other than digits and letters: words are letters, digits and all non-ASCII characters.
PUNCTUATION = byte_set((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


@dataclass
class Words:
    """Words of consecutive texts: word ``i`` is ``data[starts[i]:ends[i]]``;
    text ``t`` has words ``bounds[t]:bounds[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result (a bijection)."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all ``texts`` joined and the bounds of each text; NULL is empty."""
    texts = pa.concat_arrays([texts.fill_null("").cast(pa.large_string())])
    if not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    _, offsets, data = texts.buffers()
    edges = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if edges[0] == edges[-1]:
        return np.zeros(0, dtype=np.uint8), edges - edges[0]
    return np.frombuffer(data, dtype=np.uint8)[edges[0]:edges[-1]], edges - edges[0]


class SpanHasher:
    """64-bit hashes of spans of bytes; ``fold_case`` reads A-Z as a-z."""

    def __init__(self, fold_case: bool = False):
        self.values = _BYTE_VALUES.copy()
        if fold_case:
            self.values[0x41:0x5B] = self.values[0x61:0x7B]
        self.powers = self.inverses = np.ones(0, dtype=np.uint64)

    def hash(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of ``data[starts[i]:ends[i]]`` for ascending spans that don't overlap."""
        hashes = np.empty(len(starts), dtype=np.uint64)
        first = 0
        while first < len(starts):
            base = starts[first]
            last = max(first + 1, int(np.searchsorted(ends, base + _HASHED_BYTES, side="right")))
            size = int(ends[last - 1] - base)
            if size >= len(self.powers):
                room = 2 * max(size, _HASHED_BYTES) + 1
                self.powers, self.inverses = _powers(_MULTIPLIER, room), _powers(_INVERSE, room)
            sums = np.zeros(size + 1, dtype=np.uint64)
            np.cumsum(self.values[data[base:base + size]] * self.powers[:size], out=sums[1:])
            s, e = starts[first:last] - base, ends[first:last] - base
            hashes[first:last] = (sums[e] - sums[s]) * self.inverses[s]
            first = last
        return mix(hashes)


class WordSplitter:
    """Splits texts at ``separators``; ``fold_case`` reads A-Z as a-z."""

    def __init__(self, separators: np.ndarray, fold_case: bool):
        self.hasher = SpanHasher(fold_case)
        self.separators = separators.copy()
        if fold_case:
            self.separators[0x41:0x5B] = separators[0x61:0x7B]

    def split(self, texts: pa.Array) -> Words:
        """Words of ``texts`` (strings; NULL has none)."""
        data, edges = text_bytes(texts)
        inside = ~self.separators[data]
        heads = np.unique(edges[edges < len(data)])
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        begins[heads] = inside[heads]
        closes = inside.copy()
        closes[:-1] &= ~inside[1:]
        tails = heads[heads > 0] - 1
        closes[tails] = inside[tails]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
        return Words(data, starts, ends, np.searchsorted(starts, edges), self.hasher.hash(data, starts, ends))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every ``length`` consecutive word hashes (empty if there are fewer)."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = hashes[:n].copy()
    for k in range(1, length):
        total *= np.uint64(_MULTIPLIER)
        total += hashes[k:k + n]
    return mix(total)


def text_slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``max_bytes`` of text each (one row at least)."""
    lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths.astype(np.int64))
    first = 0
    while first < batch.num_rows:
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield batch.slice(first, last - first)
        first = last
