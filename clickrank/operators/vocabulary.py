"""Encode categorical string columns as dense integer codes.

A vocabulary is a table ``(column_name, value, code)``. It can have nearly as many rows as the log,
so it is built and applied on the executors and never collected to the driver.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrank.operators.category_lookup import lookup_categories
from clickrank.operators.columns import melt_categories, union_with_source
from clickrank.operators.ordering import add_row_numbers
from clickrank.schema import COLUMN_NAME, LOG_NAME, LOG_NAMES, VALUE

CODE = "code"


def rows_in(log_name: str) -> str:
    """Return the name of the vocabulary's row count column for ``log_name``."""
    return f"{log_name}_rows"


def count_category_values(
    logs: Mapping[str, DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Return the distinct values of ``columns`` across ``logs``, with a row count per log."""
    values = melt_categories(union_with_source(logs), columns, keep=[LOG_NAME])
    return values.groupBy(COLUMN_NAME, VALUE).agg(
        *(F.count_if(F.col(LOG_NAME) == name).alias(rows_in(name)) for name in logs)
    )


def assign_codes(values: DataFrame) -> DataFrame:
    """Assign zero-based codes to each column's distinct ``values`` in code-point order."""
    return add_row_numbers(
        values, [COLUMN_NAME], [VALUE], name=CODE, start=0, may_tie=False
    )


def build_vocabulary(
    logs: Mapping[str, DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Build a vocabulary shared by all ``logs``, including each value's row count per log."""
    vocabulary = assign_codes(count_category_values(logs, columns))
    return vocabulary.select(COLUMN_NAME, VALUE, CODE, *map(rows_in, logs))


def apply_vocabulary(
    df: DataFrame, vocabulary: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Encode ``columns`` using a materialized vocabulary; unknown values become null."""
    counts = [
        F.col(name) for name in map(rows_in, LOG_NAMES) if name in vocabulary.columns
    ]
    frequency = sum(counts) if counts else None
    return lookup_categories(
        df, vocabulary, CODE, {name: name for name in columns}, frequency
    )


def get_code_ranges(vocabulary: DataFrame, log_name: str) -> dict[str, tuple[int, int]]:
    """Return the min and max code per column for one of the vocabulary's source logs."""
    used_codes = vocabulary.filter(F.col(rows_in(log_name)) > 0)
    ranges = used_codes.groupBy(COLUMN_NAME).agg(F.min(CODE), F.max(CODE)).collect()
    return {name: (min_code, max_code) for name, min_code, max_code in ranges}
