"""Tests for the corpus pipeline on synthetic toxic, low-quality and duplicate documents."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import make_near_duplicate, make_toxic_text, junk, make_text
from tests.support import table

DOCUMENT_SCHEMA = (
    "doc_id long, text string, lang string, score string, toxic string, kept string"
)


def write_tables(spark, data_dir, docs, labels):
    table(spark, docs, DOCUMENT_SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    labels_df = table(spark, labels, "doc_id long, quality int, toxic int")
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_drops_expected_rows_and_clean_documents_are_packed(
    spark, tmp_path, plain_ids
):
    clean = [make_text(60 + seed, 1000 + seed) for seed in range(300)]
    toxic = [make_toxic_text(3, seed) for seed in range(90)]
    low_quality = list(map(junk, range(90)))
    duplicates = clean[:10] + [
        make_near_duplicate(text, 1, seed=0) for text in clean[-10:]
    ]
    texts = clean + duplicates + low_quality + toxic
    rows = [(i, text, None, "a", "b", "c") for i, text in enumerate(texts)]
    ground_truth = [
        (i, int(text not in low_quality), int(text in toxic))
        for i, text in enumerate(texts)
    ]
    labels = [label for label in ground_truth if label[0] % 3]
    data_dir = write_tables(spark, tmp_path, rows, labels)

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for (name, stage), expected_count in zip(corpus_pipeline.STAGES, (410, 320, 300)):
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        assert sorted(map(tuple, docs.collect())) == rows[:expected_count]

    tokens_per_doc = Counter()
    for piece in corpus_pipeline.run(spark, data_dir).collect():
        tokens_per_doc[piece.doc_id] += piece.length
    assert tokens_per_doc == {i: len(plain_ids(text)) for i, text in enumerate(clean)}


@pytest.mark.parametrize(("texts", "kept"), [([], []), ([None, "", "x", "x"], [0, 2])])
def test_only_removes_duplicates_when_labels_are_empty(spark, tmp_path, texts, kept):
    rows = [(i, text, None, None, None, None) for i, text in enumerate(texts)]
    pieces = corpus_pipeline.run(spark, write_tables(spark, tmp_path, rows + rows, []))
    assert sorted(piece.doc_id for piece in pieces.collect()) == kept
