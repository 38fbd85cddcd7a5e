"""Portable seeded hashing.

A value derived from the first eight hexadecimal digits of an MD5 digest is
the same in Spark, in Python's ``hashlib`` and in SQL engines, and does not
depend on partitioning, so samples and splits are reproducible everywhere.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_prefix_int(text: Column) -> Column:
    """Integer value of the first 8 hex digits of the lower-case MD5 of ``text``."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def md5_prefix_int_py(text: str) -> int:
    """The same value computed in Python."""
    return int(hashlib.md5(text.encode("utf-8")).hexdigest()[:8], 16)
