"""The stages of the corpus pipeline on real tables: what each keeps and what it drops."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def tables(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = {r.doc_id: r for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    return docs, labels


@pytest.mark.parametrize(
    ("stage", "label", "kept"),
    [(corpus_pipeline.keep_good_quality, "quality", 1), (corpus_pipeline.drop_toxic, "toxic", 0)],
)
def test_classifier_stages_follow_the_labels(spark, tables, folder, stage, label, kept):
    docs, labels = tables
    after = stage(spark, docs, folder)
    assert after.columns == docs.columns
    ids = {r.doc_id for r in after.select("doc_id").collect()}
    right = [(doc_id in ids) == (row[label] == kept) for doc_id, row in labels.items() if row[label] is not None]
    assert sum(right) > 0.9 * len(right) > 0


def test_one_of_equal_documents_stays(spark, tables, folder):
    docs, _ = tables
    some = docs.where("length(text) > 200")
    repeated = some.union(some.where("doc_id % 7 = 0"))
    after = corpus_pipeline.drop_near_duplicates(spark, repeated, folder).select("doc_id", "text").collect()
    before = some.select("doc_id", "text").collect()
    first: dict[str, int] = {}
    for row in sorted(before):
        first.setdefault(row.text, row.doc_id)
    kept = {r.doc_id: r.text for r in after}
    assert len(set(kept.values())) == len(kept) < len(before)
    assert set(kept) <= set(first.values())
    assert len(after) == sum(1 + (doc_id % 7 == 0) for doc_id in kept)


def test_packing_places_every_document(spark, tables, folder):
    docs, _ = tables
    placed = corpus_pipeline.pack_sequences(spark, docs, folder).collect()
    assert {r.doc_id for r in placed} == {r.doc_id for r in docs.select("doc_id").collect()}
    assert max(r.offset + r.length for r in placed) <= 2048
