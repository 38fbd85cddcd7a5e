"""The stages of the corpus pipeline on documents with columns of any name."""

from __future__ import annotations

import corpus_pipeline

NAMES = ["score", "lang_pred", "_ngrams", "kept_id", "kept_rows", "found", "text_key", "masked", "row", "a.b"]


def test_stages_return_the_columns_of_their_documents(spark, sf0001):
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    for i, name in enumerate(NAMES):
        documents = documents.withColumn(name, documents["doc_id"] * 100 + i)
    left = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, sf0001)
        assert left.schema.names == documents.schema.names, name
    rows = left.collect()
    assert 0 < len(rows) < documents.count()
    assert all(r[n] == r["doc_id"] * 100 + i for r in rows for i, n in enumerate(NAMES))
    assert all(r["n_chars"] == len(r["text"]) for r in rows)
    packed = corpus_pipeline.pack_sequences(spark, left, sf0001)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {r["doc_id"] for r in rows}


def test_stages_take_empty_tables(spark, sf0001):
    left = spark.read.parquet(f"{sf0001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        left = stage(spark, left, sf0001)
    assert left.count() == 0
