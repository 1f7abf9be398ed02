"""Tests for group features, vocabularies, downcasting and data audits on hand-verified rows."""

import pytest

from clickrank.operators import group_features, lookup
from clickrank.operators.audit import count_bad_rows, measure_drift
from clickrank.operators.columns import feature_names
from clickrank.operators.narrowing import ColumnRange, downcast_columns, profile_numbers
from clickrank.operators.vocabulary import apply_vocabulary, build_vocabulary
from clickrank.plans.features import derive_features, features_from_raw
from clickrank.plans.workspace import Workspace
from clickrank.queries import audiences, features
from clickrank.runtime import limits
from clickrank.schema import LABELLED
from tests.support import (
    NAN,
    assert_same_rows,
    make_impression,
    physical_plan,
    make_spark_log,
    table,
    collect_tuples,
)

MIDNIGHT = 1683676800


@pytest.fixture(scope="module")
def featured(spark):
    """Return the feature rows for one synthetic day, keyed by bid ID."""
    rows = [
        make_impression(
            bid_id=1, bid_floor=1.0, bid_time=MIDNIGHT - 10, make="ac me", osv="None"
        ),
        make_impression(
            bid_id=2, bid_floor=3.0, bid_time=MIDNIGHT + 10, make="ACME", osv=None
        ),
        make_impression(bid_id=3, bid_floor=None, plan_id=None, uid="007"),
        make_impression(bid_id=4, bid_floor=NAN),
        make_impression(
            bid_id=5, creative_image_md5="na", bid_floor=5.0, agent_id=None, uid="8"
        ),
        make_impression(bid_id=6, creative_image_md5=None, os=2),
    ]
    features_df = derive_features(make_spark_log(spark, rows), LABELLED)
    assert len(feature_names(features_df)) == 52
    return {row.bid_id: row for row in features_df.collect()}


def test_price_statistics_skip_null_and_nan(featured):
    stats = [
        featured[4][f"image_bid_floor_dt_{s}"] for s in ("max", "min", "mean", "std")
    ]
    assert stats == pytest.approx([3, 1, 2, 2**0.5])
    assert featured[5].image_bid_floor_dt_std is None


def test_distinct_counts_skip_null_integers_and_treat_null_strings_as_category(
    featured,
):
    row = featured[1]
    assert (row.image_plan_id_dt_nunique, featured[5].image_agent_id_dt_nunique) == (
        1,
        0,
    )
    assert (row.image_osv_dt_nunique, row.image_make_dt_nunique) == (2, 1)
    assert row.image_uid_dt_nunique == 1


def test_null_creative_rows_are_included_in_user_and_day_aggregates(featured):
    assert [featured[bid_id].image_dt_count for bid_id in (1, 5, 6)] == [4, 1, None]
    assert [featured[bid_id].uid_os_dt_nunique for bid_id in (1, 5, 6)] == [2, 1, 2]
    assert featured[5].os_dt_nunique == 2


def test_span_uses_time_of_day_not_elapsed_time(featured):
    assert featured[1].image_bid_dt_seconds_dt_span == 86380


def test_vocabulary_is_shared_across_logs_and_ordered_by_code_point(
    spark, either_plans
):
    logs = {
        "one": table(
            spark, [(1, "2"), (2, "10"), (3, None), (4, "🎲")], "id int, x string"
        ),
        "two": table(
            spark, [(1, "a"), (2, "B"), (3, "2"), (4, "ｄ")], "id int, x string"
        ),
    }
    vocabulary = build_vocabulary(logs, ["x"])
    encoded = [
        sorted(collect_tuples(apply_vocabulary(df, vocabulary, ["x"])))
        for df in logs.values()
    ]
    assert [[code for _, code in rows] for rows in encoded] == [
        [1, 0, 3, 6],
        [4, 2, 1, 5],
    ]


@pytest.mark.parametrize(
    ("stored", "lowest", "highest", "expected"),
    [
        ("bigint", -127, 126, "tinyint"),
        ("bigint", 0, 127, "smallint"),
        ("bigint", -128, 0, "smallint"),
        ("int", 0, 32767, "int"),
        ("int", 0, 2**31 - 1, "bigint"),
        ("bigint", -(2**63), 2**63 - 1, "bigint"),
        ("int", None, None, "int"),
        ("double", 0.0, 1.5, "float"),
        ("double", 0.0, 1e39, "double"),
        ("double", None, None, "double"),
    ],
)
def test_narrow_type_strictly_contains_the_range(stored, lowest, highest, expected):
    assert ColumnRange("x", stored, lowest, highest).narrow_type == expected


def test_downcasting_preserves_integer_and_string_values(spark):
    rows = [(2**62 + 1, 5, 0.5, "a"), (None, None, NAN, None)]
    df = table(spark, rows, "big long, small long, price double, text string")
    profile = profile_numbers(df)
    downcast_df = downcast_columns(df, profile.ranges)
    assert [dtype for _, dtype in downcast_df.dtypes] == [
        "bigint",
        "tinyint",
        "float",
        "string",
    ]
    assert tuple(downcast_df.first()) == rows[0]
    assert profile.ranges[0].maximum == 2**62 + 1
    assert (profile.bytes_before, profile.bytes_after) == (48, 26)
    assert profile_numbers(df.limit(0)).percent_saved is None


def test_audit_counts_invalid_values_without_raising(spark):
    # Synthetic rows, deliberately corrupted for this test.
    rows = [
        make_impression(uid="12x", click=2),
        make_impression(uid=None, click=None, creative_image_md5="a" * 32 + "\n"),
        make_impression(
            bid_id=2, uid="9" * 20, creative_image_md5=None, bid_floor=NAN, os=None
        ),
        make_impression(dt="2023-05-11"),
    ]
    assert_same_rows(
        count_bad_rows(make_spark_log(spark, rows)),
        [
            ("2023-05-10", 3, 3, 2, 1, 1, 1, 1, 1, False),
            ("2023-05-11", 1, 0, 0, 0, 0, 0, 0, 0, True),
        ],
    )


def test_drift_is_null_for_constant_feature(spark):
    train_df = table(spark, [(1, 0.1), (3, 0.1), (None, 0.1)], "a int, b double")
    drift_df = measure_drift(
        train_df, table(spark, [(4, 0.2)], "a int, b double"), ["a", "b"]
    )
    assert_same_rows(
        drift_df, [("a", 1, 0, 2, 4, 2**0.5, 2**0.5), ("b", 0, 0, 0.1, 0.2, 0, None)]
    )


def test_scans_use_column_pruning_and_predicate_pushdown(
    spark, small_tables, configure
):
    configure("spark.sql.maxMetadataStringLength", 1000)
    plan = physical_plan(features.creative_day_floor_stats(spark, small_tables))
    assert (
        plan.count("struct<dt:string,creative_image_md5:string,bid_floor:double>") == 2
    )
    plan = physical_plan(audiences.validation_top_ten(spark, small_tables))
    assert "EqualTo(dt,2023-05-13)" in plan


def test_only_days_over_broadcast_limit_use_salted_join(
    spark, tmp_path, configure, monkeypatch
):
    users_per_day = {
        "2023-05-10": 20,
        "2023-05-11": 60,
        "2023-05-12": 20,
        "2023-05-13": 20,
        "": 2,
        None: 1,
    }
    rows = [
        make_impression(dt=day, uid=str(n))
        for day, count in users_per_day.items()
        for n in range(count)
    ]
    logs = {LABELLED: make_spark_log(spark, rows)}
    workspace = Workspace(str(tmp_path))
    shuffled_row_counts = []
    original_join = lookup.salted_join

    def salted_join_spy(left_df, *args):
        shuffled_row_counts.append(left_df.count())
        return original_join(left_df, *args)

    expected = collect_tuples(features_from_raw(logs, workspace)[LABELLED])
    configure(limits.BROADCAST_BYTES_CONF, 4000)
    monkeypatch.setattr(lookup, "salted_join", salted_join_spy)
    actual_df = features_from_raw(logs, workspace)[LABELLED]
    assert_same_rows(actual_df, expected)
    assert shuffled_row_counts == [60]
    assert actual_df.filter("image_dt_count IS NULL").count() == 1


def test_creative_features_aggregate_only_target_creatives(spark, monkeypatch):
    rows = [
        make_impression(creative_image_md5=creative, os=n)
        for n, creative in enumerate([*"aabb", None])
    ]
    log_df = make_spark_log(spark, rows)
    templates_df = make_spark_log(spark, rows[:2])
    expected_df = derive_features(log_df, LABELLED).filter("creative_image_md5 = 'a'")
    input_row_counts = {}
    original_group_stats = group_features._group_stats

    def group_stats_spy(df, group, hot_keys):
        input_row_counts[group.prefix] = df.count()
        return original_group_stats(df, group, hot_keys)

    monkeypatch.setattr(group_features, "_group_stats", group_stats_spy)
    actual_df = derive_features(log_df, LABELLED, templates=templates_df)
    assert_same_rows(actual_df.select(expected_df.columns), expected_df)
    assert input_row_counts == {"image_": 2, "": 5, "uid_": 5}
