"""Joins of many rows with what is known about their key, when one key may have most of the rows.

Rows are dealt to parts by their owner (a document, a conversation).  While a
key's rows are counted, its parts are noted as bits; what is known about the
key is then joined once for each part that has the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One for each bit of a long.
PARTS = 64


def part_of(owner: Column) -> Column:
    return F.pmod(F.xxhash64(owner), F.lit(PARTS)).cast("int")


def parts_seen(part: Column) -> Column:
    """Aggregate: the parts that occur, as bits."""
    return F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), part))


def for_each_part(known: DataFrame, seen: str, part: str) -> DataFrame:
    """Repeat each row for every part noted in its column ``seen``, which is replaced by ``part``."""
    noted = F.filter(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda p: F.getbit(seen, p) == 1)
    return known.withColumn(part, F.explode(noted)).drop(seen)
