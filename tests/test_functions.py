"""Tests for column expressions and row-level cleaning."""

from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickrank.errors import InputError
from clickrank.functions import clock
from clickrank.functions.hashing import FINGERPRINT, fingerprint
from clickrank.functions.numbers import is_digit_id, sample_deviation
from clickrank.functions.text import as_category, normalize_text
from clickrank.operators import columns
from tests.support import NAN, assert_same_rows, table, collect_tuples


def evaluate(spark, column_fn, values, dtype):
    df = table(spark, [(value,) for value in values], f"x {dtype}")
    return [result for (result,) in df.select(column_fn("x")).collect()]


def test_normalize_text_uppercases_and_removes_only_spaces_and_underscores(spark):
    cases = {
        "a b_c-d": "ABC-D",
        "华为 p_40": "华为P40",
        "straße": "STRASSE",
        "a\tb\u00a0c\u3000": "A\tB\u00a0C\u3000",
        " _ ": "",
        None: None,
    }
    assert evaluate(spark, normalize_text, cases, "string") == list(cases.values())


def test_uppercasing_is_locale_independent(spark):
    locale_class = spark._jvm.java.util.Locale
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class("tr", "TR"))
    try:
        assert evaluate(spark, normalize_text, ["iß"], "string") == ["ISS"]
    finally:
        locale_class.setDefault(original_locale)


def test_missing_values_become_a_category(spark):
    assert evaluate(spark, as_category, [None, "", "None"], "string") == [
        "None",
        "",
        "None",
    ]
    assert evaluate(spark, as_category, [None, -12], "long") == ["None", "-12"]


def test_time_fields_use_utc(spark):
    epochs_df = table(
        spark, [(1683936000,), (1684022399,), (-1,), (4102448461,)], "t long"
    )
    extractors = (
        clock.epoch_to_timestamp,
        clock.hour_of_day,
        clock.minute_of_hour,
        clock.second_of_minute,
        clock.second_of_day,
        clock.epoch_day,
    )
    assert collect_tuples(
        epochs_df.select(*(extract("t") for extract in extractors))
    ) == [
        (datetime(2023, 5, 13), 0, 0, 0, 0, 19490),
        (datetime(2023, 5, 13, 23, 59, 59), 23, 59, 59, 86399, 19490),
        (datetime(1969, 12, 31, 23, 59, 59), 23, 59, 59, 86399, -1),
        (datetime(2100, 1, 1, 1, 1, 1), 1, 1, 1, 3661, 47482),
    ]


def test_is_digit_id_accepts_only_ascii_digits_in_bigint_range(spark):
    valid = ["0", "007", "9223372036854775807"]
    invalid = ["9223372036854775808", "", " 1", "1\n", "-1", "1.0", "１", None]
    assert (
        evaluate(spark, is_digit_id, valid + invalid, "string")
        == [True] * 3 + [False] * 8
    )


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("uid", ["12.0", "abc", "", "9223372036854775808", None])
def test_cast_ids_raises_on_malformed_uid(spark, configure, ansi, uid):
    configure("spark.sql.ansi.enabled", ansi)
    with pytest.raises(PySparkException, match="Malformed uid"):
        columns.cast_ids(table(spark, [("12",), (uid,)], "uid string")).collect()


def test_nan_becomes_null_without_changing_types(spark):
    cleaned_df = columns.clean_numbers(
        table(spark, [(NAN, NAN), (0.5, -1.0)], "a float, b double")
    )
    assert cleaned_df.dtypes == [("a", "float"), ("b", "double")]
    assert collect_tuples(cleaned_df) == [(None, None), (0.5, -1.0)]


def test_stddev_of_constant_column_is_exactly_zero(spark):
    df = spark.range(0, 1001, numPartitions=7).select(F.lit(0.1).alias("x"))
    assert df.agg(sample_deviation("x")).first()[0] == 0
    assert df.limit(1).agg(sample_deviation("x")).first()[0] is None


def test_fingerprint_distinguishes_null_positions(spark):
    df = table(
        spark, [("a", None), (None, "a"), ("a", ""), ("a", None)], "x string, y string"
    )
    assert (
        df.withColumns(fingerprint(["x", "y"])).select(*FINGERPRINT).distinct().count()
        == 3
    )


def test_drop_columns_raises_on_missing_column(spark):
    with pytest.raises(InputError, match="lacks the columns: b"):
        columns.drop_columns(table(spark, [], "a int"), ["a", "b"])


def test_schema_validation_reports_all_mismatches(spark):
    actual = StructType.fromDDL("a int, c int")
    expected = StructType.fromDDL("a long, b string")
    with pytest.raises(InputError, match="a is int, expected bigint; b is missing"):
        columns.require_schema(actual, expected, "The log")


def test_union_matches_columns_by_name_and_keeps_duplicates(spark):
    tables = {
        "x": table(spark, [(1, 2)] * 2, "a int, b int"),
        "y": table(spark, [(3,)], "b int"),
    }
    assert_same_rows(
        columns.union_with_source(tables), [("x", 1, 2), ("x", 1, 2), ("y", None, 3)]
    )


def test_feature_names_exclude_id_and_label_columns(spark):
    schema = "bid_id long, dt string, uid long, creative_image_md5 string, click int, os long, x int"
    assert columns.feature_names(table(spark, [], schema)) == ["os", "x"]
