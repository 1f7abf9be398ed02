"""Tests for the kernel ridge quality classifier on synthetic clean and corrupted texts."""

import numpy as np
import pyarrow as pa
import pytest

from clickrank.llm import quality_classifier
from clickrank.llm.quality_classifier import (
    FourierMap,
    fit_quality_model,
    fit_isotonic_curve,
    compute_text_statistics,
)
from clickrank.llm.text_statistics import STATISTICS, text_statistics
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    junk,
    make_text,
    with_conflicting_columns,
)
from tests.support import table

LABEL_SCHEMA = "doc_id long, quality int"
TEXTS = [
    junk(seed) if seed % 5 == 0 else make_text(20 + seed, seed) for seed in range(400)
]


@pytest.fixture(scope="module")
def measured(spark):
    docs = documents(spark, TEXTS + EDGE_CASE_TEXTS)
    return compute_text_statistics(
        with_conflicting_columns(docs, "statistics", "label")
    )


@pytest.fixture(scope="module")
def labels(spark):
    valid = [(doc_id, int(doc_id % 5 > 0)) for doc_id in range(250)]
    return table(
        spark,
        [*valid, *valid[:9], (1, None), (None, 1), (2, 7), (10**6, 0)],
        LABEL_SCHEMA,
    )


def test_text_statistics_match_expected_values():
    stats, blank_stats = text_statistics(pa.array(["a b c a b c\nNO NO #1", " "]))
    shares = {
        name: value
        for name, value in zip(STATISTICS, stats)
        if value and "share" in name
    }
    byte_shares = {"upper_share": 4 / 12, "digit_share": 1 / 12, "symbol_share": 1 / 12}
    word_counts = {
        "repeated_word": 4,
        "top_word": 1,
        "stutter": 1,
        "repeated_triple": 1,
    }
    expected = byte_shares | {
        f"{name}_share": count / 9 for name, count in word_counts.items()
    }
    assert shares == pytest.approx(expected)
    assert not blank_stats.any()


def test_fourier_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(6, 3))
    bandwidths = np.array([1.0, 2.0, 4.0])
    features = FourierMap.draw(bandwidths, 20_000, seed=1)(pa.array(points.tolist()))[
        :, :-1
    ]
    squared_distances = (((points[:, None] - points) / bandwidths) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 2), abs=0.03
    )


def test_isotonic_curve_pools_adjacent_violators():
    curve = fit_isotonic_curve(
        [(0.3, 1, 4), (0.1, 0, 2), (0.2, 3, 4), (0.4, 1, 1), (0.5, 2, 2)]
    )
    assert np.interp([0, 0.2, 0.3, 0.35, 0.5], *curve) == pytest.approx(
        [0, 0.5, 0.5, 0.75, 1]
    )


def test_classifies_held_out_texts_and_scores_every_document(spark, measured, labels):
    model = fit_quality_model(measured, labels)
    rows = collect_by_id(model.score(measured))
    assert len(rows) == len(TEXTS) + len(EDGE_CASE_TEXTS)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in rows.values()
    )
    assert np.mean([rows[i].predicted == (i % 5 > 0) for i in range(250, 400)]) >= 0.98

    docs = with_conflicting_columns(documents(spark, TEXTS[:20]), "score")
    filtered_rows = model.keep_good(docs.union(docs)).collect()
    assert sorted(filtered_rows) == sorted(
        2 * [(i, TEXTS[i], "clash") for i in range(20) if i % 5]
    )


def test_model_weights_are_independent_of_partitioning(measured, labels, monkeypatch):
    baseline = fit_quality_model(measured, labels)
    monkeypatch.setattr(quality_classifier, "EXAMPLES_PER_TASK", 20)
    monkeypatch.setattr(quality_classifier, "SUMS_PER_TASK", 4)
    assert fit_quality_model(measured, labels).weights == pytest.approx(
        baseline.weights, abs=1e-8
    )


@pytest.mark.parametrize(
    ("condition", "score"), [("quality = 0", 0), ("quality = 1", 1), ("false", 0.5)]
)
def test_single_class_or_empty_labels_give_constant_score(
    measured, labels, condition, score
):
    scored = fit_quality_model(measured, labels.filter(condition)).score(measured)
    assert {row.score for row in scored.collect()} == {score}


def test_empty_table(spark, labels):
    empty_df = compute_text_statistics(documents(spark, []))
    assert fit_quality_model(empty_df, labels).score(empty_df).collect() == []
