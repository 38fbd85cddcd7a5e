"""Lines that several documents share, kept only where they occur first.

Every line is normalised and hashed.  Distinct documents are counted for each
hash, and lines found in too many of them go from all documents but the first.
Only hashes and line numbers are shuffled for this; the texts meet the numbers
of their dropped lines once, at the end, and are joined again from what lies
between those.

Everything is a DataFrame expression.  A line that a large share of all
documents holds is spread over many tasks: documents are counted in two steps,
and the join deals each hash by parts of its documents.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metalore.llm.parts import for_each_part, part_of, parts_seen

WHITE_SPACE = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), string.ascii_uppercase, string.ascii_lowercase)


def _without(lines: Column, dropped: Column) -> Column:
    """``lines`` without those at the ascending places ``dropped`` (from 0)."""
    begins = F.concat(F.array(F.lit(0)), F.transform(dropped, lambda place: place + 1))
    stretches = F.arrays_zip(begins.alias("begin"), F.concat(dropped, F.array(F.size(lines))).alias("end"))
    return F.flatten(F.transform(stretches, lambda s: F.slice(lines, s["begin"] + 1, s["end"] - s["begin"])))


def drop_shared_lines(documents: DataFrame, document: str = "doc_id", text: str = "text",
                      max_documents: int = 1, min_characters: int = 10) -> DataFrame:
    """Drop lines found in more than ``max_documents`` documents from all but the first of them.

    Lines end at line feeds and are compared by ``line_key``; keys of fewer than
    ``min_characters`` characters are never dropped.  The first document is the
    one with the smallest ``document``; it keeps all its copies of the line.

    Returns the columns of ``documents`` with the remaining lines in ``text``,
    then ``n_lines`` (before dropping) and ``n_dropped``, which replace columns
    of these names.  A NULL text counts as an empty one: one empty line.  Texts
    of any length are split whole.  Rows with equal ``document`` count as one
    document and stay separate rows; a NULL ``document`` comes after all others.
    """
    kept = [c for c in documents.columns if c not in (text, "n_lines", "n_dropped")]
    rows = documents.select(F.struct(*kept).alias("row"), F.col(document).alias("document"),
                            F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    lines = rows.select("document", "text_hash", F.posexplode(F.split("text", "\n", -1)).alias("place", "line"))
    keys = (lines.withColumn("key", line_key(F.col("line"))).filter(F.length("key") >= min_characters)
            .select("document", "text_hash", "place", F.xxhash64("key").alias("key"), F.xxhash64(F.lit(1), "key").alias("check"),
                    part_of(F.col("document")).alias("part")))

    holders = keys.groupBy("key", "check", "document", "part").agg(F.lit(1).alias("one"))
    shared = (holders.groupBy("key", "check")
              .agg(F.count("*").alias("documents"), F.min("document").alias("first"), parts_seen(F.col("part")).alias("parts"))
              .filter(F.col("documents") > max_documents).select("key", "check", "first", "parts"))
    shared = for_each_part(shared, "parts", "part")
    dropped = (keys.join(shared, ["key", "check", "part"]).filter(~F.col("document").eqNullSafe(F.col("first")))
               .groupBy(F.col("document").alias("in_document"), F.col("text_hash").alias("in_text"))
               .agg(F.sort_array(F.collect_set("place")).alias("dropped")))

    same = rows["document"].eqNullSafe(dropped["in_document"]) & (rows["text_hash"] == dropped["in_text"])
    split = F.split("text", "\n", -1)
    remaining = F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(_without(split, F.col("dropped")), "\n"))
    counted = rows.join(dropped, same, "left").select(
        "row", remaining.alias("text"), F.size(split).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))
    columns = [F.col("text").alias(text) if c == text else F.col("row")[c].alias(c)
               for c in documents.columns if c not in ("n_lines", "n_dropped")]
    return counted.select(*columns, "n_lines", "n_dropped")


def report_shared_lines(documents: DataFrame) -> DataFrame:
    """Lines of each document, how many of them go, and the hash of what stays."""
    left = drop_shared_lines(documents.select("doc_id", "text"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
