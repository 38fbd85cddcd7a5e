"""Language identification by rank-order profiles of character n-grams.

A profile lists a language's most frequent 1- to 3-grams by rank.  A document
gets the language whose profile is nearest by out-of-place distance: the sum,
over the document's own most frequent n-grams, of how far each stands from its
rank in the profile, with the profile's length for n-grams it lacks.

Letters are lower-cased; a run of anything else is one word boundary.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metalore.llm.storage import beside_other_columns, stored
from metalore.llm.words import text_slices

PROFILE_LENGTH = 400
UNDETERMINED = "und"
_BOUNDARY = ord("_")


@cache
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def _characters(text: str) -> np.ndarray:
    """Code points of the text's letters, with one boundary around and between words."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), dtype=np.uint32)
    letter = _letters()[codes]
    keep = letter.copy()
    keep[0] = True
    keep[1:] |= letter[:-1]
    return np.where(letter, codes, _BOUNDARY)[keep].astype(np.int64)


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct 1- to 3-grams of a text, 21 bits a character, and their counts."""
    codes = _characters(text)
    if len(codes) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    alphabet, places = np.unique(codes, return_inverse=True)
    n, grams, counts = len(alphabet), [], []
    keys, packed = np.zeros(len(places), np.int64), alphabet[:0]
    for size in (1, 2, 3):
        keys = keys[:len(places) - size + 1] * n + places[size - 1:]
        if n ** size <= 1 << 22:
            number = np.bincount(keys, minlength=n ** size)
            found = np.flatnonzero(number)
            number = number[found]
        else:
            found, number = np.unique(keys, return_counts=True)
        packed = alphabet[found // n ** (size - 1)]
        for place in range(size - 2, -1, -1):
            packed = (packed << 21) | alphabet[found // n ** place % n]
        grams.append(packed)
        counts.append(number)
    return np.concatenate(grams), np.concatenate(counts)


def learn_profiles(labelled: DataFrame, length: int = PROFILE_LENGTH) -> DataFrame:
    """The ``length`` most frequent n-grams of each language over all ``labelled`` rows (text, lang).

    Returns lang, gram and rank (from 0; ties to the smaller gram).  Rows with
    a NULL text or language teach nothing.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                texts: dict[str, list[str]] = {}
                for text, lang in zip(part.column("text").to_pylist(), part.column("lang").to_pylist()):
                    texts.setdefault(lang, []).append(text)
                for lang, own in texts.items():
                    grams, counts = count_ngrams("\n".join(own))
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(counts)],
                                                     ["lang", "gram", "n"])

    counts = (labelled.select("text", "lang").dropna().mapInArrow(count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")) - 1
    return counts.withColumn("rank", rank).filter(F.col("rank") < length).drop("n")


def identify_language(documents: DataFrame, profiles: DataFrame, length: int = PROFILE_LENGTH) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (1 for a document that equals a profile, 0 for one that shares nothing).

    Only ``text`` is looked at.  A NULL text, one without letters, and every
    text when there are no profiles get ``und`` and score 0; ties go to the
    language first in the alphabet.  Columns named like the results are
    replaced.  The profiles, ``length`` rows a language, are sent to every task.
    """
    return _identified(documents.drop("lang_pred", "score"), profiles, length).drop("_ngrams")


def _identified(rows: DataFrame, profiles: DataFrame, length: int = PROFILE_LENGTH) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``_ngrams``, the number of the text's distinct n-grams."""
    table = profiles.toPandas()
    languages = sorted(table["lang"].unique())
    known = np.unique(table["gram"].to_numpy(np.int64))
    ranks = np.full((len(languages), len(known) + 1), -1, dtype=np.int64)
    ranks[np.searchsorted(languages, table["lang"].to_numpy(object)) if languages else [],
          np.searchsorted(known, table["gram"].to_numpy(np.int64))] = table["rank"]

    def nearest(text: str | None) -> tuple[str, float, int]:
        grams, counts = count_ngrams(text or "")
        if not languages or not len(grams):
            return UNDETERMINED, 0.0, len(grams)
        top = np.lexsort((grams, -counts))[:length]
        places = np.searchsorted(known, grams[top])
        places[known[np.minimum(places, len(known) - 1)] != grams[top]] = len(known)
        own = ranks[:, places]
        distances = np.where(own < 0, length, np.abs(own - np.arange(len(top)))).sum(axis=1)
        best = int(distances.argmin())
        return languages[best], 1.0 - float(distances[best]) / (length * len(top)), len(grams)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [nearest(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64()),
                 pa.array([f[2] for f in found], pa.int64())],
                [*batch.schema.names, "lang_pred", "score", "_ngrams"])

    return rows.mapInArrow(predict, T.StructType([
        *rows.schema, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("_ngrams", T.LongType())]))


def predict_held_out(documents: DataFrame) -> DataFrame:
    """Predict every document's language from profiles of three quarters of the labelled ones.

    A document is held out when the CRC-32 of its doc_id as text leaves 2
    modulo 4; one without a doc_id is not.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    profiles = learn_profiles(documents.filter(~held_out))
    return identify_language(documents.select("doc_id", held_out.alias("held_out"), "text"), profiles).drop("text")


def keep_known_languages(documents: DataFrame, least_score: float = 0.1, most_asked: float = 1 / 3) -> DataFrame:
    """Drop documents without letters and those that are far from every language's profile.

    Profiles come from the documents that have a ``lang``; where none has, all documents stay.  The score asked
    for comes from them too: it lies below the median of their scores by interquartile ranges, two for a text with
    as many n-grams as their median and more for one with few, whose score says less.  It stays between
    ``least_score`` and ``most_asked``, since few documents fit their own profile too well.  All other columns
    stay as they are, and texts of any length are read whole.
    """
    profiles = learn_profiles(documents).toPandas()
    if profiles.empty:
        return documents
    return beside_other_columns(documents, ("text", "lang"), lambda rows: _near_profiles(rows, profiles, least_score, most_asked))


def _near_profiles(documents: DataFrame, profiles: pd.DataFrame, least_score: float, most_asked: float) -> DataFrame:
    found = stored(_identified(documents, documents.sparkSession.createDataFrame(profiles)), "languages")
    labelled = found.filter(F.col("lang").isNotNull() & (F.col("_ngrams") > 0))
    quartiles, typical = labelled.agg(F.percentile_approx("score", [0.25, 0.5, 0.75]), F.percentile_approx("_ngrams", 0.5)).first()
    low, middle, high = quartiles or (0.0, 0.0, 0.0)
    asked = middle - 2 * (high - low) * F.sqrt((typical or 1) / F.col("_ngrams"))
    kept = found.filter((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= F.greatest(F.lit(least_score), F.least(F.lit(most_asked), asked))))
    return kept.select(documents.columns)
