"""Helpers for validating, selecting, cleaning and reshaping log columns."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickrank.errors import InputError
from clickrank.functions import quoted
from clickrank.functions.clock import hour_of_day, second_of_day
from clickrank.functions.numbers import nan_to_null, parse_id
from clickrank.functions.text import as_category, normalize_text
from clickrank.schema import (
    BID_HOUR,
    BID_TIME,
    COLUMN_NAME,
    DEVICE_NAME_COLUMNS,
    ENCODED_COLUMNS,
    LABEL,
    LOG_NAME,
    ROW_IDENTITY,
    SECOND_OF_DAY,
    USER,
    VALUE,
)


def require_columns(
    df: DataFrame, columns: Iterable[str], table_name: str = "The table"
) -> None:
    """Raise an ``InputError`` listing any ``columns`` missing from ``df``."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise InputError(f"{table_name} lacks the columns: {', '.join(missing)}")


def require_schema(actual: StructType, expected: StructType, table_name: str) -> None:
    """Raise an ``InputError`` listing any expected columns that are missing or of another type."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, expected {expected_type}"
        for field in expected
        if actual_types.get(field.name)
        != (expected_type := field.dataType.simpleString())
    ]
    if mismatches:
        raise InputError(
            f"{table_name} does not match its schema: {'; '.join(mismatches)}"
        )


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop columns. Unlike ``DataFrame.drop``, raise an error if a column does not exist."""
    require_columns(df, columns)
    return df.drop(*columns)


def filter_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows with no nulls in ``columns``. Unlike ``dropna``, this allows predicate pushdown."""
    return df.filter(reduce(and_, map(F.isnotnull, columns)))


def feature_names(df: DataFrame) -> list[str]:
    """Return the feature column names: all columns except row identifiers and the label."""
    return [name for name in df.columns if name not in (*ROW_IDENTITY, LOG_NAME, LABEL)]


def cast_ids(df: DataFrame, columns: Sequence[str] = (USER,)) -> DataFrame:
    """Cast id columns to 64-bit integers. A malformed id fails the job."""
    return df.withColumns({name: parse_id(name) for name in columns})


def clean_numbers(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return df.withColumns({name: nan_to_null(quoted(name)) for name in float_cols})


def clean_devices(
    df: DataFrame, columns: Sequence[str] = DEVICE_NAME_COLUMNS
) -> DataFrame:
    """Normalise the spelling of device makes and models."""
    return df.withColumns({name: normalize_text(name) for name in columns})


def clean_categories(df: DataFrame) -> DataFrame:
    """Normalise device names and fill missing strings, so equal strings share a category code.

    Columns that are already encoded are left unchanged.
    """
    text_cols = [
        name
        for name, dtype in df.dtypes
        if dtype == "string" and name in ENCODED_COLUMNS
    ]
    cleaned = clean_devices(
        df, [name for name in DEVICE_NAME_COLUMNS if name in text_cols]
    )
    return cleaned.withColumns({name: as_category(name) for name in text_cols})


def with_clock_features(df: DataFrame) -> DataFrame:
    """Add the UTC hour and second of day of the bid."""
    return df.withColumns(
        {BID_HOUR: hour_of_day(BID_TIME), SECOND_OF_DAY: second_of_day(BID_TIME)}
    )


def prepare_feature_inputs(log: DataFrame) -> DataFrame:
    """Clean a raw or prepared log and add the time-of-day columns used in feature aggregation."""
    return with_clock_features(clean_categories(clean_numbers(log)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. Missing columns are filled with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source(
    dfs: Mapping[str, DataFrame], source_col: str = LOG_NAME
) -> DataFrame:
    """Union DataFrames, prepending a ``source_col`` column that names each row's source."""
    return union_all(
        df.select(F.lit(name).alias(source_col), "*") for name, df in dfs.items()
    )


def melt_categories(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` to ``(*keep, column_name, value)``, converting values to categories.

    The long format lets a single aggregation cover all the columns.
    """
    categories = df.select(*keep, *(as_category(name).alias(name) for name in columns))
    return categories.unpivot(list(keep), list(columns), COLUMN_NAME, VALUE)
