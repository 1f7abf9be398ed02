"""Tests for click-rate target encoding of categorical columns on training and scoring rows."""

import hashlib
import random
import re

import pytest

from clickrank.operators.click_rates import apply_click_rates, learn_click_rates
from clickrank.operators.ordered_encoding import (
    _PARTITION_KEYS,
    _assign_salted_partitions,
    ordered_target_encode,
)
from tests.support import assert_same_rows, physical_plan, table

INPUT_SCHEMA = "bid_id long, click int, text string, number int"
OUTPUT_COLUMNS = {"text": "text_rate", "number": "number_rate"}


def position(bid_id, seed=42):
    return hashlib.md5(f"{seed}:{bid_id}".encode()).hexdigest()


@pytest.fixture(scope="module")
def crowded_rows():
    """Return rows skewed towards three bid IDs, with varying labels and categories."""
    rng = random.Random(3)
    return [
        (
            rng.choice([1, 2, 3, rng.randrange(500)]),
            rng.randrange(2),
            rng.choice(["a", "", "None", None]),
            rng.choice([1, -1, None, rng.randrange(100)]),
        )
        for _ in range(600)
    ]


def test_training_rows_use_preceding_labels_and_scoring_rows_use_all(spark):
    first, second, third = sorted(range(3), key=position)
    train_df = table(
        spark,
        [(first, 1, "a", 1), (second, 0, "a", 2), (third, 1, "a", 2)],
        INPUT_SCHEMA,
    )
    encoding = ordered_target_encode(train_df, OUTPUT_COLUMNS, seed=42)
    assert_same_rows(
        encoding.rows,
        [(first, 1, 0.5, 0.5), (second, 0, 0.75, 0.5), (third, 1, 0.5, 0.25)],
    )
    scoring_df = table(spark, [("a", 3), ("b", 1)], "text string, number int")
    assert_same_rows(
        apply_click_rates(scoring_df, encoding.rates, OUTPUT_COLUMNS),
        [("a", 3, 0.625, 0.5), ("b", 1, 0.5, 0.75)],
    )


def test_ordered_rates_match_python_reference(spark, crowded_rows, either_plans):
    sort_keys = {row[0]: position(row[0], seed=7) for row in crowded_rows}

    def reference_rate(row, column):
        preceding_labels = [
            other[1]
            for other in crowded_rows
            if str(other[column]) == str(row[column])
            and sort_keys[other[0]] < sort_keys[row[0]]
        ]
        return (sum(preceding_labels) + 0.5) / (len(preceding_labels) + 1)

    df = table(spark, crowded_rows, INPUT_SCHEMA)
    encoding = ordered_target_encode(df, OUTPUT_COLUMNS, seed=7)
    expected = [
        (*row[:2], reference_rate(row, 2), reference_rate(row, 3))
        for row in crowded_rows
    ]
    assert_same_rows(encoding.rows, expected)
    assert_same_rows(encoding.rates, learn_click_rates(df, list(OUTPUT_COLUMNS)))


def test_label_does_not_leak_into_rates_of_its_own_impression(spark, crowded_rows):
    flipped = [
        (bid, 1 - click if bid == 2 else click, *rest)
        for bid, click, *rest in crowded_rows
    ]
    before, after = (
        ordered_target_encode(
            table(spark, rows, INPUT_SCHEMA), OUTPUT_COLUMNS, seed=42
        ).rows.filter("bid_id = 2")
        for rows in (crowded_rows, flipped)
    )
    assert_same_rows(before.drop("click"), after.drop("click"))


def test_salting_splits_hot_bid_ids_and_duplicate_rows(
    spark, crowded_rows, large_data_plans
):
    rows = crowded_rows + crowded_rows[:1] * 300
    salted_df = _assign_salted_partitions(
        table(spark, rows, INPUT_SCHEMA).coalesce(1), "bid_id", 42, len(rows)
    )
    assert (
        max(
            row["count"]
            for row in salted_df.groupBy(*_PARTITION_KEYS).count().collect()
        )
        < 80
    )


def test_preserves_row_order_within_a_partition(spark):
    ids = [bid_id for bid_id in range(20_000) if position(bid_id) < "008"]
    df = table(spark, [(bid_id, 0, "a", 1) for bid_id in ids], INPUT_SCHEMA).coalesce(1)
    encoded = ordered_target_encode(df, OUTPUT_COLUMNS, seed=42).rows.collect()
    sorted_ids = sorted(ids, key=position)
    expected = [(bid_id, 0.5 / (sorted_ids.index(bid_id) + 1)) for bid_id in ids]
    assert [(row.bid_id, row.text_rate) for row in encoded] == expected


def test_integer_categories_are_aggregated_before_string_cast(spark, crowded_rows):
    df = table(spark, crowded_rows, INPUT_SCHEMA)
    columns = ["number", "bid_id"]
    string_df = df.withColumns({name: df[name].cast("string") for name in columns})
    rates = learn_click_rates(df, columns)
    _, before_shuffle = physical_plan(rates).split("Exchange", 1)
    assert (
        re.search(r"value#\d+L", before_shuffle) and "as string" not in before_shuffle
    )
    assert_same_rows(rates, learn_click_rates(string_df, columns))
