"""Documents rearranged so that a model learns to fill in their middle.

A text is cut into prefix, middle and suffix.  Sentinels are inserted before
each segment, and the segments then change places inside one byte buffer by
rotations: reversing two neighbouring blocks and then both together exchanges
them.  The same rotation with the lengths swapped undoes this, so the text can
be restored exactly from the rearranged one and its form.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metalore.llm.words import WHITE_SPACE, text_slices

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"


def unit_ends(data: bytes) -> np.ndarray:
    """Where the units of a UTF-8 text end: words with the white space before them, and white space at the very end."""
    if not data:
        return np.zeros(0, dtype=np.int64)
    white = WHITE_SPACE[np.frombuffer(data, dtype=np.uint8)]
    return np.append(np.flatnonzero(~white[:-1] & white[1:]) + 1, len(data))


def exchange(buffer: bytearray, start: int, middle: int, end: int) -> None:
    """Exchange ``buffer[start:middle]`` and ``buffer[middle:end]`` in place by three reversals."""
    view = np.frombuffer(buffer, dtype=np.uint8)
    for low, high in ((start, middle), (middle, end), (start, end)):
        half = (high - low) // 2
        left, right = view[low:low + half], view[high - half:high][::-1]
        held = left.copy()
        left[:] = right
        right[:] = held


def rearrange(data: bytes, first: int, second: int, form: str) -> bytearray:
    """The text with its sentinels, its middle ``data[first:second]`` last."""
    buffer = bytearray(data)
    for place, sentinel in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):
        buffer[place:place] = sentinel
    middle, suffix = first + len(PREFIX), second + len(PREFIX) + len(MIDDLE)
    exchange(buffer, 0 if form == SUFFIX_FIRST else middle, suffix, len(buffer))
    return buffer


def restore(data: bytes, form: str) -> bytes | bytearray:
    """The text from which ``rearrange`` made ``data`` in this ``form``."""
    if form == PLAIN:
        return data
    buffer = bytearray(data)
    start = 0 if form == SUFFIX_FIRST else buffer.index(SUFFIX)
    exchange(buffer, start, buffer.index(PREFIX if form == SUFFIX_FIRST else MIDDLE), len(buffer))
    for sentinel in (PREFIX, MIDDLE, SUFFIX):
        place = buffer.index(sentinel)
        del buffer[place:place + len(sentinel)]
    return buffer


def _characters(data: bytes) -> int:
    return int(np.count_nonzero(np.frombuffer(data, dtype=np.int8) >= -0x40))


@dataclass(frozen=True)
class Infilling:
    """How texts are cut: percentages of rearranged texts and, of those, of texts with the suffix first."""

    seed: int = 42
    rearranged: int = 50
    suffix_first: int = 80

    def apply(self, name: str, data: bytes) -> tuple[int, str, int | None, int | None, bytes | bytearray]:
        """Units, form, characters of prefix and middle, and the new text, all decided by ``seed`` and ``name``."""
        one, two, whether, which = struct.unpack(">4I", hashlib.sha256(f"{self.seed}:{name}".encode()).digest()[:16])
        ends = unit_ends(data)
        n = len(ends)
        if not n or whether % 100 >= self.rearranged or any(s in data for s in (PREFIX, SUFFIX, MIDDLE)):
            return n, PLAIN, None, None, data
        cuts = sorted((one % (n + 1), two % (n + 1)))
        first, second = (int(ends[c - 1]) if c else 0 for c in cuts)
        form = SUFFIX_FIRST if which % 100 < self.suffix_first else PREFIX_FIRST
        return n, form, _characters(data[:first]), _characters(data[first:second]), rearrange(data, first, second, form)


def _map_texts(rows: DataFrame, made: T.StructType, function: Callable[..., tuple]) -> DataFrame:
    """``row`` of ``rows`` with the columns ``made`` by ``function`` from the other columns, ``text`` last, as bytes."""
    given = [c for c in rows.columns if c not in ("row", "text")]
    names = ["row", *made.names]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                texts = part.column("text").cast(pa.large_binary())
                results = [function(*values, text.as_py() or b"") for *values, text in
                           zip(*(part.column(c).to_pylist() for c in given), texts)]
                columns = zip(*results) if results else [[] for _ in made]
                arrays = [pa.array(values, kind) for values, kind in zip(columns, kinds)]
                yield pa.RecordBatch.from_arrays([part.column("row"), *arrays], names)

    kinds = [{"string": pa.string(), "bigint": pa.int64()}[f.dataType.simpleString()] for f in made]
    return rows.mapInArrow(apply, T.StructType([rows.schema["row"], *made]))


def infill_documents(documents: DataFrame, document: str = "doc_id", text: str = "text",
                     infilling: Infilling = Infilling()) -> DataFrame:
    """Rearrange a share of the texts for filling in the middle.

    Returns the columns of ``documents`` with the new ``text``, then ``n``
    (units of the original text), ``form`` (``plain``, ``psm`` or ``spm``: the
    order of prefix, suffix and middle), ``prefix_chars`` and ``middle_chars``
    (characters; NULL if plain), which replace columns of these names.

    Cuts and form depend on the seed and on ``document`` alone, so copies of a
    row get the same result; a NULL ``document`` counts as an empty name.  A
    NULL text becomes an empty one.  Empty texts and those that hold a sentinel
    stay plain.  Texts of any length are read whole, about a megabyte or one
    text at a time.
    """
    made = T.StructType.fromDDL("n bigint, form string, prefix_chars bigint, middle_chars bigint, text string")
    names = made.names[:-1]
    kept = [c for c in documents.columns if c != text and c not in names]
    rows = documents.select(F.struct(*kept).alias("row"), F.coalesce(F.col(document).cast("string"), F.lit("")).alias("name"),
                            F.col(text).alias("text"))
    done = _map_texts(rows, made, infilling.apply)
    return done.select(*(F.col("text").alias(text) if c == text else F.col("row")[c].alias(c)
                         for c in documents.columns if c not in names), *names)


def restore_documents(documents: DataFrame, text: str = "text", restored: str = "restored") -> DataFrame:
    """Add ``restored``: the original text, from ``text`` and ``form`` of ``infill_documents``.

    A NULL text is restored as an empty one; a column already named ``restored`` is replaced.
    """
    rows = documents.drop(restored)
    given = rows.select(F.struct(*rows.columns).alias("row"), F.col("form").alias("form"), F.col(text).alias("text"))
    done = _map_texts(given, T.StructType.fromDDL("restored string"), lambda form, data: (restore(data, form),))
    return done.select("row.*", F.col("restored").alias(restored))


def report_infilling(documents: DataFrame) -> DataFrame:
    """Form and lengths of each rearranged document, with hashes of the new and of the restored text."""
    done = restore_documents(infill_documents(documents.select("doc_id", "text")))
    return done.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("text", 256).alias("output_sha256"),
                       F.sha2("restored", 256).alias("restored_sha256"))
