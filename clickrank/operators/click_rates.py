"""Target encoding: represent each category by its smoothed click rate in the training data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from clickrank.functions.numbers import smoothed_rate
from clickrank.functions.text import as_category
from clickrank.operators.category_lookup import lookup_categories
from clickrank.operators.columns import melt_categories
from clickrank.operators.metrics import count_clicks
from clickrank.schema import COLUMN_NAME, LABEL, VALUE

ROW_COUNT = "row_count"
CLICK_COUNT = "click_count"
RATE = "rate"

# Click rate for unseen categories. In smoothing, it has the weight of one row.
PRIOR = 0.5


def rate_names(columns: Sequence[str]) -> dict[str, str]:
    """Map each column to its output column name, ``<column>_rate``."""
    return {name: f"{name}_{RATE}" for name in columns}


def count_categories(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count rows and clicks for each value of each column, optionally within ``by`` groups."""
    aggs = F.count("*").alias(ROW_COUNT), count_clicks().alias(CLICK_COUNT)
    if not all(
        isinstance(field.dataType, IntegralType) for field in df.select(*columns).schema
    ):
        melted = melt_categories(df, columns, keep=[*by, LABEL])
        return melted.groupBy(*by, COLUMN_NAME, VALUE).agg(*aggs)
    # Aggregate integers first, so that only distinct values are cast to strings.
    int_values = F.array(*(F.col(name).cast("long") for name in columns))
    melted = df.select(*by, LABEL, F.posexplode(int_values).alias("_place", VALUE))
    column_name = F.get(F.lit(list(columns)), "_place").alias(COLUMN_NAME)
    counts = melted.groupBy(*by, "_place", VALUE).agg(*aggs)
    return counts.select(
        *by, column_name, as_category(VALUE).alias(VALUE), ROW_COUNT, CLICK_COUNT
    )


def with_rate(counts: DataFrame, prior: float = PRIOR) -> DataFrame:
    """Add the smoothed ``rate`` to the output of ``count_categories``."""
    return counts.withColumn(RATE, smoothed_rate(CLICK_COUNT, ROW_COUNT, prior, 1))


def learn_click_rates(
    df: DataFrame, columns: Sequence[str], prior: float = PRIOR
) -> DataFrame:
    """Compute ``(column_name, value, row_count, click_count, rate)`` from labelled data."""
    return with_rate(count_categories(df, columns), prior)


def apply_click_rates(
    df: DataFrame, rates: DataFrame, outputs: Mapping[str, str], prior: float = PRIOR
) -> DataFrame:
    """Encode categories with their stored click rates, using the prior for unseen ones.

    ``outputs`` maps each categorical column to its output column. Use this only on rows that the
    rates were not fitted on; training rows need ``ordered_target_encode`` to avoid target leakage.
    """
    frequency = F.col(ROW_COUNT) if ROW_COUNT in rates.columns else None
    encoded = lookup_categories(df, rates, RATE, outputs, frequency)
    return encoded.fillna(prior, list(outputs.values()))
