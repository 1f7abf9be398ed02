"""Tests for ordinal toxicity grading. Synthetic nonsense words stand in for toxic terms."""

import numpy as np
import pytest

from clickrank.llm.arrays import lengths_to_offsets
from clickrank.llm.ordinal import fit_cumulative_link
from clickrank.llm.toxicity import fit_toxicity_model
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_toxic_text,
    make_text,
    with_conflicting_columns,
)
from tests.support import physical_plan, table

LABEL_SCHEMA = "doc_id long, toxic int"
TOXICITY_LEVELS = [(0, 0, 0, 0, 1, 2, 3)[doc_id % 7] for doc_id in range(900)]
TEXTS = [
    make_toxic_text((0, 2, 4, 7)[grade], seed)
    for seed, grade in enumerate(TOXICITY_LEVELS)
]


def test_fit_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    weights = [2.0, 0.0, 1.0, 3.0]
    thresholds = [0.5, 2.0, 4.0]
    indicators = rng.random((20_000, 4)) < 0.4
    ranks = np.searchsorted(
        thresholds, indicators @ weights + rng.logistic(size=len(indicators))
    )
    rows, counts = np.unique(
        np.column_stack([indicators, ranks]), axis=0, return_counts=True
    )
    features = np.nonzero(rows[:, :4])[1]
    offsets = lengths_to_offsets(rows[:, :4].sum(axis=1))
    fitted = fit_cumulative_link(
        features, offsets, rows[:, 4], counts, np.full(4, 0.25)
    )
    assert np.concatenate(fitted) == pytest.approx(weights + thresholds, abs=0.1)


@pytest.mark.parametrize("is_graded", [True, False])
def test_predicts_grades_of_held_out_texts(spark, is_graded):
    train_grades = [
        grade if is_graded else min(grade, 1) for grade in TOXICITY_LEVELS[:700]
    ]
    labels = table(
        spark,
        [*enumerate(train_grades), (0, None), (None, 1), (1, -1), (4, 1)],
        LABEL_SCHEMA,
    )
    long_toxic_text = f"{make_text(40_000, seed=1)} “GRAXNUB”,snorfle—blivetish!"
    docs = documents(spark, [*TEXTS, long_toxic_text, *EDGE_CASE_TEXTS])
    docs = with_conflicting_columns(docs, "grade", "toxic", "terms")
    model = fit_toxicity_model(docs, labels, severity_steps=() if is_graded else (3, 6))
    assert model.grades == (0, 1, 2, 3) and list(model.thresholds) == sorted(
        model.thresholds
    )

    rows = collect_by_id(model.score(docs))
    held_out = [(rows[doc_id], TOXICITY_LEVELS[doc_id]) for doc_id in range(700, 900)]
    assert all(row.toxic == (grade > 0) for row, grade in held_out)
    assert np.mean([row.grade == grade for row, grade in held_out]) > 0.95
    assert (
        np.mean([abs(row.expected_severity - grade) for row, grade in held_out]) < 0.1
    )
    assert [row.toxic for doc_id, row in sorted(rows.items())[900:]] == [True] + [
        False
    ] * 12


def test_ambiguous_word_is_toxic_only_when_repeated(spark):
    texts = [
        make_text(150, seed) + " quonk" * (0, 1, 1, 4)[seed % 4] for seed in range(200)
    ]
    docs = documents(spark, texts)
    labels = [(i, int(i % 4 == 3)) for i in range(120)]
    scored = fit_toxicity_model(docs, table(spark, labels, LABEL_SCHEMA)).score(docs)
    assert all(row.toxic == (row.doc_id % 4 == 3) for row in scored.collect())


def test_filter_fitted_on_sample_preserves_non_toxic_rows_without_shuffle(spark):
    labels = table(spark, enumerate(TOXICITY_LEVELS), LABEL_SCHEMA)
    model = fit_toxicity_model(documents(spark, TEXTS), labels, max_examples=400)
    rows = [
        (1, TEXTS[0], "x"),
        (1, TEXTS[0], "x"),
        (None, None, None),
        (2, TEXTS[6], "y"),
    ]
    filtered_df = model.keep_harmless(
        table(spark, rows, "doc_id long, text string, toxic string")
    )
    assert list(map(tuple, filtered_df.collect())) == rows[
        :3
    ] and "Exchange" not in physical_plan(filtered_df)


@pytest.mark.parametrize(("given", "grade"), [([], 0), ([0, 0], 0), ([2, 2], 2)])
def test_single_class_or_empty_labels_give_constant_grade(spark, given, grade):
    docs = documents(spark, TEXTS[:7])
    scored = fit_toxicity_model(
        docs, table(spark, enumerate(given), LABEL_SCHEMA)
    ).score(docs)
    assert {(row.grade, row.expected_severity) for row in scored.collect()} == {
        (grade, grade)
    }


def test_empty_table(spark):
    docs = documents(spark, [])
    model = fit_toxicity_model(
        docs, table(spark, [(1, 1)], LABEL_SCHEMA), severity_steps=(3,)
    )
    assert model.score(docs).collect() == []
