"""Texts rearranged for filling in the middle: cuts by a plain version, and exact restoring."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from metalore.llm import infill

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain(doc, text: str | None) -> tuple:
    text = text or ""
    units = UNIT.findall(text)
    n = len(units)
    digest = hashlib.sha256(f"42:{'' if doc is None else doc}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return doc, n, "plain", None, None, sha(text), sha(text)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    form = "spm" if h[3] % 100 < 80 else "psm"
    out = f"<P>{prefix}<S>{suffix}<M>{middle}" if form == "psm" else f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc, n, form, len(prefix), len(middle), sha(out), sha(text)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made up for the tests: random units of odd white space, letters of every UTF-8 length and parts of sentinels."""
    draw = random.Random(3)
    pieces = [" ", "\t", "\n", "\r\n", "a", "word", "é", "漢字", "🙂", "<", "<P", "P>", "\x00", " ", " "]
    texts = ["".join(draw.choices(pieces, k=draw.randint(0, 30))) for _ in range(300)]
    texts += [None, "", " ", "a <S> b", "<M>", "one " * 100_000, "x" * 300_000]
    return [*enumerate(texts), *enumerate(texts[:5]), (None, "no name at all"), (-7, "below zero it goes")]


def test_forms_and_hashes(spark, rows):
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(tuple, infill.report_infilling(documents).collect()), key=repr)
    assert got == sorted((plain(*r) for r in rows), key=repr)
    assert {r[2] for r in got} == {"plain", "psm", "spm"}


def test_shares_are_parameters(spark):
    documents = spark.createDataFrame([(i, "some words to cut") for i in range(50)], "doc_id long, text string")
    forms = lambda **shares: {r.form for r in infill.infill_documents(documents, infilling=infill.Infilling(**shares)).collect()}
    assert forms(rearranged=0) == {"plain"}
    assert forms(rearranged=100, suffix_first=0) == {"psm"}
    assert forms(rearranged=100, suffix_first=100) == {"spm"}


def test_other_columns_stay_and_empty_tables_work(spark):
    documents = spark.createDataFrame([(1, "a b c", "r", "x", 5), (2, None, None, None, None)],
                                      "doc_id long, text string, `row` string, name string, n int")
    done = infill.restore_documents(infill.infill_documents(documents))
    assert done.columns == ["doc_id", "text", "row", "name", "n", "form", "prefix_chars", "middle_chars", "restored"]
    assert sorted((r.doc_id, r.row, r.name, r.n, r.restored) for r in done.collect()) == [(1, "r", "x", 3, "a b c"), (2, None, None, 0, "")]
    assert infill.report_infilling(documents.filter(F.lit(False))).count() == 0
