"""Token ids of many texts, encoding each distinct piece of text once.

Texts are cut where a word is followed by white space, a comma or a full
stop.  For the kinds of tokenizers served here (byte-level BPE whose tokens
hold white space only at their start, and word BPE that drops white space) no
token crosses such a place and nothing before it changes what follows, so the
ids of the pieces joined are the ids of the text.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa

from metalore.llm.words import SpanHasher, byte_set, text_bytes

_WHITE = byte_set((0x20, 0x20), (0x0A, 0x0A))
_POINTS = byte_set((0x2C, 0x2C), (0x2E, 0x2E))
_LETTERS = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A))
#: New pieces encoded as one text.
_JOINED_PIECES = 200


def piece_starts(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Where the pieces of texts begin: each text's first byte and every safe place to cut.

    Safe are a space or line break after a character other than white space,
    and a comma or full stop after an ASCII letter or digit.  Characters whose
    first bytes they share with Unicode white space count as white space,
    which only makes pieces longer.
    """
    places = np.flatnonzero((_WHITE | _POINTS)[data])
    places = places[places > 0]
    last = data[places - 1]
    second, third = data[np.maximum(places - 2, 0)], data[np.maximum(places - 3, 0)]
    odd = (last >= 0x80) & ((second == 0xC2) | ((third >= 0xE1) & (third <= 0xE3) & np.isin(second, (0x80, 0x81, 0x9A))))
    safe = np.where(_WHITE[data[places]], (last > 0x20) & ~odd, _LETTERS[last])
    begins = np.zeros(len(data), dtype=bool)
    begins[places[safe]] = True
    begins[edges[edges < len(data)]] = True
    return np.flatnonzero(begins)


class TextEncoder:
    """Encodes texts with a tokenizer file of the tokenizers library.

    No special tokens are added; special strings inside texts are read as the
    library reads them.  Known pieces are found by a 64-bit hash (two of a
    million pieces share one with a chance below 1 in 30 million) and
    forgotten when there are more than ``max_pieces`` of them or their ids
    take more than ``max_ids`` places, so memory stays bounded on any corpus.
    """

    def __init__(self, tokenizer_file: str, max_pieces: int = 1_000_000, max_ids: int = 8_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.separator, self.separator_id = next(
            ((t.content.encode(), i) for i, t in self.tokenizer.get_added_tokens_decoder().items() if t.special),
            (b"", None))
        self.hasher = SpanHasher()
        self.max_pieces, self.max_ids = max_pieces, max_ids
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, dtype=np.uint64)
        self.numbers = np.zeros(0, dtype=np.int64)
        self.lengths = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)

    def _look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Piece numbers of all texts joined, and the bounds of each text's pieces."""
        if len(self.known) > self.max_pieces or len(self.ids) > self.max_ids:
            self._forget()
        data, edges = text_bytes(texts)
        starts = piece_starts(data, edges)
        ends = np.append(starts[1:], len(data))[:len(starts)]
        hashes = self.hasher.hash(data, starts, ends)
        order = np.argsort(hashes)
        ordered = hashes[order]
        fresh = np.ones(len(order), dtype=bool)
        fresh[1:] = ordered[1:] != ordered[:-1]
        distinct, first = ordered[fresh], order[fresh]
        places = np.empty(len(order), dtype=np.int64)
        places[order] = np.cumsum(fresh) - 1
        found = np.searchsorted(self.known, distinct)
        found[found == len(self.known)] = 0
        new = self.known[found] != distinct if len(self.known) else np.ones(len(distinct), dtype=bool)
        if new.any():
            raw = data.tobytes()
            pieces = [raw[s:e] for s, e in zip(starts[first[new]].tolist(), ends[first[new]].tolist())]
            added = np.arange(len(pieces)) + len(self.lengths)
            self._learn(pieces)
            known = np.concatenate([self.known, distinct[new]])
            by_hash = np.argsort(known, kind="stable")
            self.known, self.numbers = known[by_hash], np.concatenate([self.numbers, added])[by_hash]
            found = np.searchsorted(self.known, distinct)
        numbers = self.numbers[found][places] if len(places) else np.zeros(0, dtype=np.int64)
        return numbers, np.searchsorted(starts, edges)

    def _learn(self, pieces: list[bytes]) -> None:
        """Encode new pieces, many as one text around a special token unless some hold it themselves.

        The library encodes what stands between special tokens as texts of their own.
        """
        texts, mark = pieces, b""
        if self.separator and not any(self.separator in p for p in pieces):
            mark = self.separator
            texts = [mark.join([*pieces[i:i + _JOINED_PIECES], b""]) for i in range(0, len(pieces), _JOINED_PIECES)]
        encoded = self.tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)
        ids = [np.array(e.ids, dtype=np.uint32) for e in encoded]
        joined = np.concatenate(ids)
        if mark:
            cuts = np.flatnonzero(joined == self.separator_id)
            lengths = np.diff(cuts, prepend=-1) - 1
            joined = np.delete(joined, cuts)
        else:
            lengths = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, joined])

    def count(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of each text; a NULL or empty text has none."""
        numbers, bounds = self._look_up(texts)
        return np.diff(np.concatenate([[0], np.cumsum(self.lengths[numbers])])[bounds])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts joined, and the bounds of each text's ids."""
        numbers, bounds = self._look_up(texts)
        lengths = self.lengths[numbers]
        places = np.concatenate([[0], np.cumsum(lengths)])
        sources = (np.cumsum(self.lengths) - self.lengths)[numbers]
        ids = self.ids[np.repeat(sources - places[:-1], lengths) + np.arange(places[-1])]
        return ids, places[bounds]


@lru_cache(maxsize=1)
def worker_encoder(tokenizer_file: str) -> TextEncoder:
    """The encoder of this Python worker, which later tasks find with the pieces it knows."""
    return TextEncoder(tokenizer_file)
