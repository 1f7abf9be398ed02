"""Extract UTC date and time fields from epoch seconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickrank.functions import ColumnOrName, to_column

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def _divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def epoch_to_timestamp(epoch: ColumnOrName) -> Column:
    """Convert epoch seconds to a ``TIMESTAMP_NTZ`` in UTC."""
    return F.timestamp_add(
        "SECOND", epoch, F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )


def second_of_day(epoch: ColumnOrName) -> Column:
    """Return the seconds since UTC midnight (0 to 86399)."""
    return F.pmod(epoch, F.lit(SECONDS_PER_DAY)).cast("int")


def hour_of_day(epoch: ColumnOrName) -> Column:
    """Return the UTC hour (0 to 23)."""
    return _divide(second_of_day(epoch), SECONDS_PER_HOUR).cast("int")


def minute_of_hour(epoch: ColumnOrName) -> Column:
    """Return the minute of the hour (0 to 59)."""
    return _divide(second_of_day(epoch) % SECONDS_PER_HOUR, SECONDS_PER_MINUTE).cast(
        "int"
    )


def second_of_minute(epoch: ColumnOrName) -> Column:
    """Return the second of the minute (0 to 59)."""
    return second_of_day(epoch) % SECONDS_PER_MINUTE


def epoch_day(epoch: ColumnOrName) -> Column:
    """Return the UTC date as days since 1970-01-01 (negative for earlier dates)."""
    return _divide(
        to_column(epoch).cast("long") - second_of_day(epoch), SECONDS_PER_DAY
    )
