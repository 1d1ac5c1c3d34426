"""The corpus pipeline on a small made-up corpus."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.corpus import SCHEMA, documents, row


def test_stages_take_effect_and_keep_clean_documents(spark):
    rows = documents()
    secret = 'the river and the garden token = "' + "0a1b2c3d4e" * 4 + '" in winter with the letter'
    rows += [row(2000 + i, f"{secret} {i}") for i in range(3)]
    docs, columns = spark.createDataFrame(rows, SCHEMA), [name.split()[0] for name in SCHEMA.split(", ")]
    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.staged(stage(spark, docs, ""), "pipeline-test")
        results.append(docs)
    assert all(r.columns == columns for r in results[:-1])
    identified, distinct, clean, mixed, packed = results
    kept = {r.doc_id for r in identified.collect()}
    assert not kept & {1000, 1001, 1002, 1003} and len(kept) >= 130
    alone = {r.doc_id for r in distinct.collect()}
    assert alone < kept and 1008 not in alone  # an upper-case copy
    assert {r.doc_id for r in clean.collect()} == alone == {r.doc_id for r in mixed.collect()} == {r.doc_id for r in packed.collect()}


def test_documents_without_an_id_of_their_own_stay(spark):
    # Made-up rows: two texts share an id, two have none, one row is repeated.
    texts = ["a river in winter by the old stone bridge", "the letter came to the garden in the morning", "winter and stone", "bridge over the river", "winter and stone"]
    rows = [row(i, text) for i, text in zip([1, 1, None, None, 5], texts, strict=True)] + [row(1, texts[0])]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted([(1, texts[0]), (1, texts[1]), (0, texts[3]), (5, texts[2])])


def test_stages_on_an_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.staged(stage(spark, docs, ""), "pipeline-test")
        assert docs.count() == 0
