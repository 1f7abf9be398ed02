"""Tests for model training, early stopping, persistence and scoring."""

from dataclasses import replace

import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from clickrank.errors import InputError
from clickrank.model import boosting
from clickrank.model.click_model import ClickModel
from clickrank.model.inputs import encode_training_rows
from clickrank.model.labelled_rows import LabelledRows
from clickrank.model.training import (
    estimate_next_fit_rounds,
    build_early_stopping_curve,
)
from clickrank.runtime import limits
from clickrank.runtime.scratch import store
from clickrank.settings import Settings
from tests.support import assert_same_rows, physical_plan, table, collect_tuples

SETTINGS = Settings(
    depth=2,
    learning_rate=0.3,
    min_leaf_rows=5,
    max_rounds=5,
    patience=2,
    categorical_features=("slot", "token"),
)


def make_features(spark, num_rows):
    """Build synthetic features: slot and price predict clicks; token is unique with no signal."""
    noise = F.pmod(F.xxhash64("id"), F.lit(100)) / 100
    click_probability = (F.col("id") % 7) / 14 + (F.col("id") % 11) / 22
    return spark.range(0, num_rows, numPartitions=2).select(
        F.col("id").alias("bid_id"),
        F.when(F.col("id") < 1200, "2023-05-12").otherwise("2023-05-13").alias("dt"),
        F.col("id").alias("uid"),
        F.lit("a").alias("creative_image_md5"),
        (noise < click_probability).cast("int").alias("click"),
        F.nullif(F.col("id") % 7, F.lit(6)).alias("slot"),
        F.col("id").cast("string").alias("token"),
        F.nullif(F.col("id") % 11, F.lit(0)).cast("double").alias("price"),
        F.lit(None).cast("double").alias("blank"),
    )


@pytest.fixture(scope="module")
def features(spark):
    return make_features(spark, 1500)


@pytest.mark.parametrize(
    ("aucs", "patience", "rounds", "best_round"),
    [
        ([0.60, 0.65, 0.65, 0.64, 0.70], 2, 4, 1),
        ([0.60, 0.65, 0.65, 0.64, 0.70], 3, 5, 4),
        ([0.5, 0.5, 0.5], 1, 2, 0),
        ([0.5], 200, 1, 0),
    ],
)
def test_early_stopping_after_patience_rounds_without_improvement(
    aucs, patience, rounds, best_round
):
    curve = build_early_stopping_curve(aucs, patience)
    assert [point.round_no for point in curve] == list(range(rounds))
    assert (curve[-1].best_round, curve[-1].best_auc) == (best_round, aucs[best_round])


@pytest.mark.parametrize(
    ("half_life", "max_rounds", "expected"),
    [
        (50, 10_000, 2400),
        (250, 10_000, 10_000),
        (250, 20_000, 3417),
        (5000, 10_000, 10_000),
    ],
)
def test_next_fit_rounds_are_estimated_from_curve_slope(
    half_life, max_rounds, expected
):
    curve = build_early_stopping_curve(
        (0.8 - 0.1 * 0.5 ** (n / half_life) for n in range(800)), patience=200
    )
    rounds = estimate_next_fit_rounds(curve, Settings(max_rounds=max_rounds))
    assert rounds == pytest.approx(expected, rel=0.02)


def test_seeded_training_is_deterministic_across_cluster_configs(
    spark, features, configure, monkeypatch
):
    jittered_price = F.col("price") + F.pmod(F.xxhash64("token"), F.lit(1000)) / 1000
    df = make_features(spark, 24_000).withColumn("price", jittered_price)
    duplicates_df = df.filter("bid_id = 1").withColumn(
        "uid", F.explode(F.array_repeat("uid", 2500))
    )
    train_set = LabelledRows.count(df.union(duplicates_df))
    expected = collect_tuples(
        ClickModel.fit(train_set, SETTINGS, rounds=3).score(features)
    )
    configure(limits.GROUP_ROWS_CONF, 1000)
    configure("spark.sql.shuffle.partitions", 5)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)
    refit_model = ClickModel.fit(
        replace(train_set, rows=train_set.rows.repartition(7)), SETTINGS, rounds=3
    )
    assert_same_rows(refit_model.score(features), expected)


def test_few_duplicates_get_same_partitioning_with_single_shuffle(features):
    train_set = LabelledRows.count(features.union(features.filter("bid_id < 9")))
    encoder, encoded_df = encode_training_rows(
        train_set, SETTINGS.categorical_features, seed=1
    )
    encoded_df = store(encoded_df, "encoded")
    max_duplicates = encoder.most_copies(train_set.rows)
    assert (
        max_duplicates
        >= encoded_df.groupBy(*encoded_df.columns)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )

    fast_path_df = boosting.to_training_matrix(encoded_df, 30_000, max_duplicates)
    baseline_df = boosting.to_training_matrix(encoded_df, 30_000)
    assert physical_plan(fast_path_df).count("Exchange") == 1
    actual, expected = (
        df.select("*", F.spark_partition_id()).collect()
        for df in (fast_path_df, baseline_df)
    )
    assert actual == expected


@pytest.mark.parametrize("label", [2, -1, None])
def test_labels_must_be_zero_or_one(spark, label):
    with pytest.raises(InputError, match="must be 0 or 1"):
        LabelledRows.count(table(spark, [(0,), (1,), (label,)], "click int"))


def test_only_rows_outside_float32_range_are_clamped_elementwise(spark, monkeypatch):
    rows = [([0.1, -2.0],), ([0.1, 1e300],), ([float("-inf"), 0.5],)]
    df = table(spark, rows, "_features array<double>").coalesce(1)
    float32_max = 3.4028234663852886e38
    float32_tenth = 0.10000000149011612
    actual = [list(row[0]) for row in boosting.to_matrix(df).collect()]
    assert actual == [
        [float32_tenth, -2.0],
        [float32_tenth, float32_max],
        [-float32_max, 0.5],
    ]
    monkeypatch.setattr(F, "transform", lambda *args: F.array(F.lit(7).cast("float")))
    actual = [list(row[0]) for row in boosting.to_matrix(df).collect()]
    assert actual == [[float32_tenth, -2.0], [7.0], [7.0]]
