"""Shared lines against a plain version on small made-up documents."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from metalore.llm import lines

WHITE = " \t\n\x0b\x0c\r"
SHARED = "A line that many documents share."
# Made up for the tests: shared, repeated, short and odd lines.
TEXTS = [None, "", "\n\n", SHARED, f"first\n  {SHARED.upper()}\t\nlast", f"{SHARED}\n{SHARED}\nown line of this one", "short\nshort", "short",
         f"tail\n{SHARED}\n", "ÄÖÜ shared words ", "äöü shared words", "ÄÖÜ Shared Words\r\nmore text here\r", "more text here",
         "\n".join(f"line number {i}" for i in range(3000)), "\n".join(f"line number {i}" for i in range(0, 3000, 2)), " " * 40, " " * 40,
         "\x00 zero and more\n\x00 zero and more", "\x00 zero and more", "123456789", "123456789", "1234567890", "1234567890"]


def plain(rows: list[tuple]) -> list[tuple]:
    def key(line: str) -> str:
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(WHITE))

    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(float("inf") if doc is None else doc)
    result = []
    for doc, text in rows:
        all_lines = (text or "").split("\n")
        stay = [x for x in all_lines if len(key(x)) < 10 or len(holders[key(x)]) < 2 or min(holders[key(x)]) == doc]
        result.append((doc, len(all_lines), len(all_lines) - len(stay), hashlib.sha256("\n".join(stay).encode()).hexdigest()))
    return sorted(result, key=repr)


@pytest.mark.parametrize("rows", [
    list(enumerate(TEXTS)),
    [(-i, t) for i, t in enumerate(TEXTS)],
    [*enumerate(TEXTS), *enumerate(TEXTS[3:9], 3), (5, "other text of five\n" + SHARED), (None, SHARED), (None, "only without id\nonly without id")],
], ids=["ascending", "descending", "repeated and missing ids"])
def test_lines_stay_in_their_first_document_only(spark, rows):
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, lines.report_shared_lines(documents).collect()), key=repr) == plain(rows)


def test_threshold_counts_documents(spark):
    documents = spark.createDataFrame([(i, "in three documents\nin three documents" if i < 3 else "in two documents") for i in range(5)],
                                      "doc_id long, text string")
    kept = {r.doc_id: r.text for r in lines.drop_shared_lines(documents, max_documents=2).collect()}
    assert kept == {0: "in three documents\nin three documents", 1: "", 2: "", 3: "in two documents", 4: "in two documents"}


def test_other_columns_stay_and_empty_tables_work(spark):
    documents = spark.createDataFrame([(1, SHARED, "a", "b", "c", "d"), (2, SHARED, None, "b", "c", "d")],
                                      "doc_id long, text string, document string, dropped string, `key` string, n_lines string")
    left = lines.drop_shared_lines(documents)
    assert left.columns == ["doc_id", "text", "document", "dropped", "key", "n_lines", "n_dropped"]
    assert sorted(map(tuple, left.collect())) == [(1, SHARED, "a", "b", "c", 1, 0), (2, "", None, "b", "c", 1, 1)]
    assert lines.drop_shared_lines(documents.filter(F.lit(False))).count() == 0


def test_runs_without_python_workers(spark):
    documents = spark.createDataFrame([(1, "x")], "doc_id long, text string")
    plan = lines.report_shared_lines(documents)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "InPandas" not in plan
