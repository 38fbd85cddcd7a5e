"""Numeric guards shared by all operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def is_finite(c: Column) -> Column:
    """True when ``c`` is a number other than NULL, NaN and +-Infinity."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(INF))


def finite(c: Column) -> Column:
    """``c`` when finite, otherwise NULL (NaN and +-Infinity count as missing)."""
    return F.when(is_finite(c), c)


def nan_last_desc(c: Column) -> Column:
    """Sort key putting NaN and NULL below every number in a descending order."""
    return F.when(is_finite(c) | (F.abs(c) == F.lit(INF)), c).desc_nulls_last()


def mean_of(name: str) -> Column:
    """Aggregate: the mean; exactly the value itself where all are equal."""
    return F.when(F.min(name) == F.max(name), F.min(name)).otherwise(F.avg(name))
