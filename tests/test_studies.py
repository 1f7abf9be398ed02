"""Tests for the limit on how many model fits in a study hold training data concurrently."""

from contextlib import contextmanager

import pytest

from clickrank.plans import studies
from clickrank.runtime import limits
from tests.support import table
from tests.test_model import SETTINGS, make_features


@pytest.fixture
def inputs(spark, configure):
    """Features, templates and settings, with concurrency limited to one fit."""
    configure(limits.FIT_ROWS_PER_CORE_CONF, 1)
    return (
        make_features(spark, 1500),
        table(spark, [("a",)], "creative_image_md5 string"),
        SETTINGS,
    )


def test_smaller_training_sets_allow_more_concurrent_fits(spark, configure):
    configure(limits.FIT_ROWS_PER_CORE_CONF, 600)
    cores = spark.sparkContext.defaultParallelism
    assert [
        limits.get_max_concurrent_fits(spark, rows_per_core * cores)
        for rows_per_core in (100, 300, 9000)
    ] == [6, 2, 1]


def test_large_cross_validation_folds_are_fitted_sequentially(
    inputs, tmp_path, monkeypatch
):
    events = []
    original_encode = studies.encode_holdout

    @contextmanager
    def spy_encode(*args):
        events.append("start")
        with original_encode(*args) as holdout:
            yield holdout
        events.append("end")

    monkeypatch.setattr(studies, "encode_holdout", spy_encode)
    features_df, *other_inputs = inputs
    next_day_df = features_df.filter("dt = '2023-05-13'").replace(
        "2023-05-13", "2023-05-14", "dt"
    )
    days = ["2023-05-13", "2023-05-14"]
    report_df = studies.cross_validate_by_day(
        features_df.union(next_day_df), *other_inputs, 1, str(tmp_path), days
    )
    assert sorted(row.train_rows for row in report_df.collect()) == [1200, 1500]
    assert events == ["start", "end"] * 2


@pytest.mark.parametrize("study", ["tuning", "ablation"])
def test_large_variants_are_fitted_sequentially(inputs, tmp_path, monkeypatch, study):
    method_name = "fit_best" if study == "tuning" else "fit"
    events = []
    original_fit = getattr(studies.Holdout, method_name)

    def spy_fit(*args):
        events.append("start")
        result = original_fit(*args)
        events.append("end")
        return result

    monkeypatch.setattr(studies.Holdout, method_name, spy_fit)
    if study == "tuning":
        studies.tune_hyperparameters(*inputs, str(tmp_path), [1, 2], [0.3])
    else:
        studies.ablate_features(
            *inputs, 1, str(tmp_path), {"all": (), "no_price": ("price",)}
        )
    assert events == ["start", "end"] * 2
