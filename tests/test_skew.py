"""Tests that joins, rankings and distinct counts stay correct and balanced under key skew."""

from collections import defaultdict
from itertools import islice

import pytest
from pyspark.sql import functions as F

from clickrank.operators import category_lookup, group_features, skew
from clickrank.operators.category_lookup import lookup_categories
from clickrank.operators.click_rates import (
    apply_click_rates,
    learn_click_rates,
    rate_names,
)
from clickrank.operators.columns import prepare_feature_inputs
from clickrank.operators.distinct import count_distinct_values, distinct_values
from clickrank.operators.lookup import Lookup, look_up
from clickrank.operators.ordering import ranking_order, add_row_numbers, top_k
from clickrank.operators.skew import find_hot_keys, key_hash
from clickrank.operators.vocabulary import apply_vocabulary, build_vocabulary
from clickrank.runtime import limits
from clickrank.runtime.scratch import store
from clickrank.schema import LABELLED
from clickrank.sources.tables import read_log
from tests.support import assert_same_rows, physical_plan, table, collect_tuples

ROW_COUNT = 3000


@pytest.fixture
def skewed(spark):
    """A DataFrame split evenly between key 0, null keys and unique keys."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id"))
    return spark.range(0, ROW_COUNT, numPartitions=32).select(
        "id", key.cast("int").alias("key")
    )


def max_partition_fraction(df, partition_col):
    return df.groupBy(partition_col).count().agg(F.max("count")).first()[0] / ROW_COUNT


def test_hot_keys_are_salted_in_proportion_to_row_count(skewed, configure):
    assert find_hot_keys(skewed, F.col("key")) is None
    configure(limits.GROUP_ROWS_CONF, 100)
    assert_same_rows(find_hot_keys(skewed, F.col("key")).table, [(0, 10), (None, 10)])


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(spark, skewed, either_plans, how):
    dim_df = table(
        spark, [(0, "hot"), (1, "one"), (None, "null"), (-5, "x")], "key long, v string"
    )
    assert_same_rows(
        look_up(skewed, dim_df, ["key"], how), skewed.join(dim_df, "key", how)
    )


def test_large_lookup_uses_sort_merge_join_and_distributes_hot_keys(
    spark, skewed, large_data_plans
):
    dim_df = spark.range(ROW_COUNT).select(
        F.col("id").alias("key"), F.lit("x").alias("name")
    )
    joined_df = look_up(skewed, dim_df, ["key"])
    assert "SortMergeJoin" in physical_plan(joined_df)
    assert max_partition_fraction(joined_df, F.spark_partition_id()) < 0.3


def test_duplicates_in_one_partition_are_distributed_across_tasks(
    spark, large_data_plans
):
    duplicates_df = spark.range(0, ROW_COUNT, numPartitions=1).select(
        (F.col("id") * 0).alias("key")
    )
    dim_df = spark.range(ROW_COUNT).select(
        F.col("id").alias("key"), F.lit("x").alias("name")
    )
    assert (
        max_partition_fraction(
            look_up(duplicates_df, dim_df, ["key"]), F.spark_partition_id()
        )
        < 0.3
    )


def test_string_length_counts_towards_broadcast_limit(spark, skewed, configure):
    configure(limits.BROADCAST_BYTES_CONF, 1000)
    short_df, long_df = (
        table(spark, [(0, "x" * n)], "key int, v string") for n in (10, 1000)
    )
    assert Lookup.plan(skewed, short_df, ["key"]).is_small
    assert not Lookup.plan(skewed, long_df, ["key"]).is_small


def test_only_high_cardinality_columns_are_shuffled(spark, configure):
    configure(limits.BROADCAST_BYTES_CONF, 1000)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    entries = [
        ("few", "1", 10),
        ("few", "None", 11),
        *(("many", str(n), n) for n in range(100)),
    ]
    codes_df = table(spark, entries, "column_name string, value string, code long")
    df = table(
        spark,
        [(1, "7", 1), (None, "x", 1), (7, "1", 1)],
        "few int, many string, no int",
    )
    encoded_df = lookup_categories(
        df, codes_df, "code", {"few": "few", "many": "code", "no": "no"}
    )
    assert physical_plan(encoded_df).count("SortMergeJoin") == 1
    assert_same_rows(
        encoded_df, [(10, "7", None, 7), (11, "x", None, None), (None, "1", None, 1)]
    )


@pytest.mark.parametrize(
    "payload, names", [("code", ["a"]), ("code", ["a", "b"]), ("rate", ["a"])]
)
def test_only_rows_with_a_rare_value_are_shuffled(
    spark, configure, monkeypatch, payload, names
):
    rows = [
        (n, 0, str(n) if n < 60 else None, str(n if n < 60 else 0))
        for n in range(1, 200)
    ]
    df = table(spark, rows, "id int, click int, a string, b string")
    vocabulary_df = store(
        build_vocabulary({LABELLED: df.filter("id > 5")}, names), "codes"
    )
    rates_df = store(learn_click_rates(df.filter("id > 5"), names), "rates")
    shuffled_dfs = []
    original_join = category_lookup.salted_join

    def encode():
        if payload == "code":
            return apply_vocabulary(df, vocabulary_df, names)
        return apply_click_rates(df, rates_df, rate_names(names))

    def spy_join(left_df, *args):
        shuffled_dfs.append(left_df)
        return original_join(left_df, *args)

    expected = collect_tuples(encode())
    configure(limits.BROADCAST_BYTES_CONF, 1000)
    monkeypatch.setattr(category_lookup, "salted_join", spy_join)
    assert_same_rows(encode(), expected)
    assert shuffled_dfs[-1].count() == 59


def test_low_cardinality_columns_reuse_one_broadcast(spark, skewed):
    entries = [("id", "1", 10), ("key", "0", 20)]
    codes_df = table(spark, entries, "column_name string, value string, code long")
    encoded_df = lookup_categories(skewed, codes_df, "code", {"id": "id", "key": "key"})
    assert set(collect_tuples(encoded_df)) == {(10, None), (None, 20), (None, None)}
    assert "ReusedExchange" in physical_plan(encoded_df)


def test_row_numbers_match_window_function(skewed, either_plans):
    scored_df = skewed.withColumn("score", F.nullif(F.col("id") % 7, F.lit(0)))
    window_expr = (
        "row_number() OVER (PARTITION BY key ORDER BY score DESC NULLS LAST, id)"
    )
    numbered_df = add_row_numbers(scored_df, ["key"], ranking_order("score", "id"))
    assert_same_rows(numbered_df, scored_df.selectExpr("*", window_expr))


def test_duplicate_rows_are_numbered_across_multiple_tasks(skewed, large_data_plans):
    duplicates_df = skewed.select(F.lit("a").alias("key"), F.lit(1).alias("score"))
    numbered_df = add_row_numbers(duplicates_df, ["key"], ["score"], start=0)
    assert sorted(row.rank for row in numbered_df.collect()) == list(range(ROW_COUNT))
    assert sum("sorted-rows" in path for path in numbered_df.inputFiles()) >= 4


def test_top_k_applies_partial_limit_before_shuffle(skewed):
    plan = physical_plan(top_k(skewed, ["key"], ranking_order("id"), 10))
    assert plan.index("Exchange") < plan.index("10, Partial")


def test_large_k_returns_same_rows_without_window(skewed, configure):
    expected = collect_tuples(top_k(skewed, ["key"], ranking_order("id"), 10))
    configure("spark.sql.optimizer.windowGroupLimitThreshold", 5)
    top_k_df = top_k(skewed, ["key"], ranking_order("id"), 10)
    assert "Window" not in physical_plan(top_k_df)
    assert_same_rows(top_k_df, expected)


def test_distinct_values_and_counts(skewed, either_plans):
    df = skewed.dropna().select(
        "key",
        (F.col("id") % 500).alias("many"),
        F.when(F.col("key") > 0, F.lit("")).alias("sparse"),
    )
    seen = defaultdict(lambda: {"many": set(), "sparse": set()})
    for row in df.collect():
        for name, values in seen[row.key].items():
            values.update({str(row[name])} - {"None"})

    hot_keys = find_hot_keys(df, key_hash(["key"]))
    assert_same_rows(
        count_distinct_values(df, ["key"], {"many": "a", "sparse": "b"}, hot_keys),
        [(key, len(sets["many"]), len(sets["sparse"])) for key, sets in seen.items()],
    )
    values = distinct_values(df, ["key"], ["many", "sparse"], hot_keys, F.count("*"))
    string_values_df = values.withColumn("many", F.col("many").cast("string"))
    assert_same_rows(
        string_values_df.unpivot("key", ["many", "sparse"], "name", "value").dropna(),
        [
            (key, name, value)
            for key in seen
            for name in seen[key]
            for value in seen[key][name]
        ],
    )
    assert_same_rows(
        values.select("key", "summary").dropna(), df.groupBy("key").count()
    )


def test_hot_keys_over_limit_are_salted_and_counted_exactly(
    spark, large_data_plans, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 2)
    df = spark.range(500).withColumn("key", F.col("id") % 5)
    hot_keys = find_hot_keys(df, key_hash(["key"]))
    counts_df = count_distinct_values(df, ["key"], {"id": "ids"}, hot_keys)
    assert "collect_set" not in physical_plan(counts_df)
    assert_same_rows(
        look_up(df, counts_df, ["key"]), [(n % 5, n, 100) for n in range(500)]
    )
    assert hot_keys.with_salt(df).select("key", skew.SALT).distinct().count() == 5 * 3


def test_hot_keys_are_detected_once_and_each_grouping_scans_at_most_twice(
    spark, odd_tables, large_data_plans, monkeypatch
):
    search_results, scan_counts = [], []
    original_search = skew.find_hot_keys_of_each
    original_store = group_features.store

    def spy_search(*args):
        search_results.append(original_search(*args))
        return search_results[-1]

    def spy_store(stats_df, purpose):
        scan_counts.append(physical_plan(stats_df).count("FileScan"))
        return original_store(stats_df, purpose)

    for module in (skew, group_features):
        monkeypatch.setattr(module, "find_hot_keys_of_each", spy_search)
    monkeypatch.setattr(group_features, "store", spy_store)
    df = prepare_feature_inputs(read_log(spark, odd_tables, LABELLED))
    lookups = group_features.materialize_group_stats(df)
    assert all(lookup.hot and not lookup.is_small for lookup in lookups)
    assert len(search_results) == 1 and sorted(scan_counts) == [1, 2, 2]


def test_salted_join_recovers_from_lost_shuffle_output(spark, skewed, large_data_plans):
    """Drop the shuffle output after reading half the result, forcing the rest to be recomputed."""
    dim_df = spark.range(ROW_COUNT).select(
        F.col("id").alias("key"), F.lit("x").alias("name")
    )
    rows = look_up(skewed.repartition(16, "id"), dim_df, ["key"]).toLocalIterator()
    ids = [row.id for row in islice(rows, ROW_COUNT // 2)]
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(ids + [row.id for row in rows]) == list(range(ROW_COUNT))


@pytest.mark.parametrize("uses", [None, "code"])
def test_strings_are_encoded_before_shuffle(spark, configure, monkeypatch, uses):
    configure(limits.BROADCAST_BYTES_CONF, 1000)
    entries = [("few", "long name", 10), *(("many", str(n), n) for n in range(66))]
    codes_df = table(spark, entries, "column_name string, value string, code long")
    rows = [("long name", "65"), ("long name", "7"), ("unknown", "7"), (None, None)]
    df = table(spark, rows, "few string, many string")
    shuffled_dtypes = []
    original_join = category_lookup.salted_join

    def spy_join(left_df, *args):
        shuffled_dtypes.append(dict(left_df.dtypes)["few"])
        return original_join(left_df, *args)

    monkeypatch.setattr(category_lookup, "salted_join", spy_join)
    output_cols = {"few": "few", "many": "many"}
    encoded_df = lookup_categories(
        df, codes_df, "code", output_cols, uses and F.col(uses)
    )
    assert_same_rows(encoded_df, [(10, 65), (10, 7), (None, 7), (None, None)])
    assert shuffled_dtypes == ["bigint"]
