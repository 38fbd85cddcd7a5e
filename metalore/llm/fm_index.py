"""An FM-index over sequences of integer symbols, searched for many patterns at once.

The Burrows-Wheeler transform is kept in a wavelet matrix (a wavelet tree
whose levels are stored whole), which answers how often a symbol occurs before
a place.  Backward search narrows each pattern's range of suffixes symbol by
symbol; places in the text follow by stepping back to the next sampled suffix.
"""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8


def _ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    steps = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
    ranks = np.empty(len(keys), dtype=np.int64)
    ranks[order] = steps
    return order, ranks


class FMIndex:
    """Index of ``runs``: non-empty sequences of symbols from 0 to ``n_symbols - 1``, joined.

    ``lengths`` are the runs' lengths.  No match crosses the end of a run.
    """

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray, n_symbols: int):
        ends = np.cumsum(lengths + 1) - 1
        n = len(symbols) + len(lengths)
        self.text_size, end_mark = n, np.zeros(n, dtype=bool)
        end_mark[ends] = True
        # Symbol 0 ends runs; each end sorts as a symbol of its own, so suffixes differ within their runs.
        text = np.zeros(n, dtype=np.int64)
        text[~end_mark] = symbols + 1
        first = np.where(end_mark, np.cumsum(end_mark) - 1, text + len(lengths))
        order, ranks = _ranks(first)
        step = 1
        while n and ranks[order[-1]] < n - 1:
            following = np.zeros(n, dtype=np.int64)
            following[:-step] = ranks[step:] + 1
            order, ranks = _ranks(ranks * (n + 1) + following)
            step *= 2
        transform = text[order - 1]
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=n_symbols + 1))])
        self.levels: list[tuple[int, np.ndarray, int]] = []
        for bit in range(max(int(n_symbols).bit_length(), 1) - 1, -1, -1):
            ones = (transform >> bit) & 1
            count = np.concatenate([[0], np.cumsum(ones)])
            self.levels.append((bit, count, n - int(count[-1])))
            transform = np.concatenate([transform[ones == 0], transform[ones == 1]])
        self.first_place = self._descend(np.arange(n_symbols + 1), np.zeros(n_symbols + 1, dtype=np.int64))
        # A run's first symbol is always sampled, so stepping back never leaves the run.
        sampled = (np.arange(n) % SAMPLE_EVERY == 0) | end_mark
        if n:
            sampled[0] = True
            sampled[1:] |= end_mark[:-1]
        rows = sampled[order]
        self.sample_rank = np.concatenate([[0], np.cumsum(rows)])
        self.samples = order[rows]
        self.run_of = np.cumsum(end_mark) - end_mark

    def _descend(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        for bit, count, zeros in self.levels:
            ones = count[places]
            places = np.where((symbols >> bit) & 1, zeros + ones, places - ones)
        return places

    def _rank(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often each symbol stands before the place in the transform."""
        return self._descend(symbols, places) - self.first_place[symbols]

    def search(self, patterns: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of suffixes that start with each pattern (row ``i`` holds ``sizes[i]`` symbols from the left)."""
        low, high = np.zeros(len(sizes), np.int64), np.full(len(sizes), self.text_size, np.int64)
        for place in range(patterns.shape[1] - 1, -1, -1):
            live = np.flatnonzero((place < sizes) & (low < high))
            symbols = patterns[live, place] + 1
            low[live] = self.before[symbols] + self._rank(symbols, low[live])
            high[live] = self.before[symbols] + self._rank(symbols, high[live])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Places of suffixes in the joined symbols, without the marks between runs."""
        found, steps = rows.copy(), np.zeros(len(rows), dtype=np.int64)
        moving = np.flatnonzero(self.sample_rank[found + 1] == self.sample_rank[found])
        while len(moving):
            places, symbols = found[moving], np.zeros(len(moving), dtype=np.int64)
            for bit, count, zeros in self.levels:
                one = count[places + 1] - count[places]
                symbols |= one << bit
                places = np.where(one == 1, zeros + count[places], places - count[places])
            found[moving] = self.before[symbols] + places - self.first_place[symbols]
            steps[moving] += 1
            moving = moving[self.sample_rank[found[moving] + 1] == self.sample_rank[found[moving]]]
        places = self.samples[self.sample_rank[found]] + steps
        return places - self.run_of[places]
