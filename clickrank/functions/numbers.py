"""Parsing and cleaning of numeric columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickrank.functions import ColumnOrName, to_column


def nan_to_null(number: ColumnOrName) -> Column:
    """Replace NaN with null, since Spark counts NaN and sorts it above every other number."""
    return F.nanvl(number, F.lit(None))


def parse_id(column_name: str) -> Column:
    """Cast a column to a 64-bit integer. Invalid values fail the job regardless of ANSI mode."""
    message = F.format_string(
        f"Malformed {column_name}: '%s' is not a 64-bit integer", column_name
    )
    return F.coalesce(F.col(column_name).try_cast("long"), F.raise_error(message))


def is_digit_id(text: ColumnOrName) -> Column:
    """Check that ``text`` has only ASCII digits and fits a 64-bit integer. Never returns null."""
    text = to_column(text)
    return text.try_cast("long").isNotNull() & text.rlike(r"\A[0-9]+\z")


def smoothed_rate(
    clicks: ColumnOrName,
    impressions: ColumnOrName,
    prior_clicks: float,
    prior_impressions: float,
) -> Column:
    """Compute the click-through rate, smoothed with the prior pseudo-counts.

    Null counts are treated as zero, so a key with no history falls back to the prior rate.
    """
    return (F.zeroifnull(clicks) + prior_clicks) / (
        F.zeroifnull(impressions) + prior_impressions
    )


def sample_deviation(number: ColumnOrName) -> Column:
    """Aggregate the sample standard deviation, with no rounding error if all values are equal."""
    stddev = F.stddev_samp(number)
    return F.when(F.min(number) < F.max(number), stddev).otherwise(stddev * 0)
