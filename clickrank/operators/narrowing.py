"""Downcast numeric columns to the smallest types that fit their values."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrank.functions import quoted
from clickrank.operators.columns import clean_numbers
from clickrank.schema import LABEL

# Widths in bytes, narrowest first.
INTEGER_WIDTHS = {"tinyint": 1, "smallint": 2, "int": 4, "bigint": 8}
FLOAT_WIDTHS = {"float": 4, "double": 8}
WIDTHS = INTEGER_WIDTHS | FLOAT_WIDTHS


def _get_type_bounds(type_name: str) -> tuple[float, float]:
    bits = 8 * WIDTHS[type_name]
    if type_name in INTEGER_WIDTHS:
        return -(2 ** (bits - 1)), 2 ** (bits - 1) - 1
    type_max = float(np.finfo(f"float{bits}").max)
    return -type_max, type_max


@dataclass(frozen=True)
class ColumnRange:
    """The minimum and maximum of a numeric column. Both are None if it has no values."""

    name: str
    stored_type: str
    minimum: float | None
    maximum: float | None

    @property
    def is_integer(self) -> bool:
        """Whether the column has an integer type rather than a floating-point type."""
        return self.stored_type in INTEGER_WIDTHS

    @property
    def narrow_type(self) -> str:
        """The smallest type in the same numeric family whose bounds strictly contain the range."""
        if self.minimum is None:
            return self.stored_type
        *narrow_types, widest_type = INTEGER_WIDTHS if self.is_integer else FLOAT_WIDTHS
        for type_name in narrow_types:
            type_min, type_max = _get_type_bounds(type_name)
            if type_min < self.minimum and self.maximum < type_max:
                return type_name
        return widest_type


@dataclass(frozen=True)
class NumericProfile:
    """The row count of a table and the ranges of its numeric columns."""

    row_count: int
    ranges: tuple[ColumnRange, ...]

    @property
    def bytes_before(self) -> int:
        """The uncompressed size of the numeric columns before downcasting."""
        return self.row_count * sum(
            WIDTHS[column.stored_type] for column in self.ranges
        )

    @property
    def bytes_after(self) -> int:
        """The uncompressed size of the numeric columns after downcasting."""
        return self.row_count * sum(
            WIDTHS[column.narrow_type] for column in self.ranges
        )

    @property
    def percent_saved(self) -> float | None:
        """The percentage of bytes saved by downcasting, or None for an empty table."""
        bytes_before = self.bytes_before
        return (
            100 * (bytes_before - self.bytes_after) / bytes_before
            if bytes_before
            else None
        )


def profile_numbers(rows: DataFrame) -> NumericProfile:
    """Compute the range of every numeric column in one pass, ignoring null and NaN."""
    numeric_types = {name: dtype for name, dtype in rows.dtypes if dtype in WIDTHS}
    min_max_exprs = (
        F.array(F.min(name), F.max(name)) for name in map(quoted, numeric_types)
    )
    row_count, *ranges = clean_numbers(rows).agg(F.count("*"), *min_max_exprs).first()
    column_ranges = (
        ColumnRange(*column, *bounds)
        for column, bounds in zip(numeric_types.items(), ranges)
    )
    return NumericProfile(row_count, tuple(column_ranges))


def downcast_columns(rows: DataFrame, ranges: Iterable[ColumnRange]) -> DataFrame:
    """Cast each column to its ``narrow_type``. Lossless for integers; floats may lose precision."""
    return rows.withColumns(
        {
            column.name: F.col(quoted(column.name)).cast(column.narrow_type)
            for column in ranges
        }
    )


def widen_integers(rows: DataFrame) -> DataFrame:
    """Upcast narrow integer columns to data-independent types: int for the label, else bigint."""
    narrow_columns = [
        name
        for name, dtype in rows.dtypes
        if dtype in INTEGER_WIDTHS and dtype != "bigint"
    ]
    return rows.withColumns(
        {
            name: F.col(quoted(name)).cast("int" if name == LABEL else "bigint")
            for name in narrow_columns
        }
    )
