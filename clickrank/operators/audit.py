"""Pre- and post-run data quality checks: invalid rows, late data, unseen categories and drift."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickrank.functions.clock import epoch_day
from clickrank.functions.numbers import is_digit_id, nan_to_null, sample_deviation
from clickrank.operators.columns import melt_categories, union_all
from clickrank.schema import (
    BID_FLOOR,
    BID_ID,
    BID_TIME,
    CATEGORICAL_FEATURES,
    COLUMN_NAME,
    CREATIVE,
    DAY,
    ENCODED_COLUMNS,
    LABEL,
    USER,
    VALUE,
)

_MD5_PATTERN = r"\A[0-9a-f]{32}\z"


def count_bad_rows(log: DataFrame) -> DataFrame:
    """Count the raw log rows per day that would fail a run or degrade its features.

    A day is ``usable`` unless a user id or a label is malformed. Bad values never raise here.
    """
    integer_categories = [
        name for name in CATEGORICAL_FEATURES if name not in ENCODED_COLUMNS
    ]
    bad_label = F.col(LABEL).isNull() | ~F.col(LABEL).isin(0, 1)
    checks = {
        "bad_uid": ~is_digit_id(USER),
        "bad_label": bad_label if LABEL in log.columns else F.lit(False),
        "null_creative": F.isnull(CREATIVE),
        "odd_creative": ~F.col(CREATIVE).rlike(_MD5_PATTERN),
        "missing_floor": nan_to_null(BID_FLOOR).isNull(),
        "missing_category": F.greatest(*map(F.isnull, integer_categories)),
    }
    counts = log.groupBy(DAY).agg(
        F.count("*").alias("row_count"),
        *(F.count_if(condition).alias(name) for name, condition in checks.items()),
    )
    # Count distinct ids separately to keep the other counters out of the only large shuffle.
    id_counts = log.groupBy(DAY).agg(F.count_distinct(BID_ID).alias("ids"))
    return counts.join(id_counts, DAY).select(
        *counts.columns,
        (F.col("row_count") - F.col("ids")).alias("repeated_ids"),
        (F.col("bad_uid") + F.col("bad_label") == 0).alias("usable"),
    )


def measure_day_lag(log: DataFrame) -> DataFrame:
    """Summarise each daily partition by the lag in days from UTC bid date to partition date."""
    lag = F.unix_date(F.to_date(DAY)) - epoch_day(BID_TIME)
    row_count = F.count("*")
    return log.groupBy(DAY, lag.alias("lag_days")).agg(
        row_count.alias("row_count"),
        (row_count / F.sum(row_count).over(Window.partitionBy(DAY))).alias("day_share"),
        F.min(BID_TIME).alias("first_bid_time"),
        F.max(BID_TIME).alias("last_bid_time"),
    )


def measure_unseen(
    df: DataFrame, history: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Count the categories absent from ``history``, and their rows, per day and column."""
    known = (
        melt_categories(history, columns).distinct().withColumn("_known", F.lit(True))
    )
    value_counts = (
        melt_categories(df, columns, keep=[DAY])
        .groupBy(DAY, COLUMN_NAME, VALUE)
        .count()
    )
    is_unseen = F.isnull("_known")
    return (
        value_counts.join(known, [COLUMN_NAME, VALUE], "left")
        .groupBy(DAY, COLUMN_NAME)
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(is_unseen, F.col("count")).otherwise(0)).alias("unseen_rows"),
            F.count("*").alias("value_count"),
            F.count_if(is_unseen).alias("unseen_values"),
        )
        .withColumn("unseen_share", F.col("unseen_rows") / F.col("row_count"))
    )


def measure_drift(
    train_df: DataFrame, scoring_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Measure the shift in each numeric feature's mean from training to scoring data.

    ``shift`` is in training standard deviations, and null if the training values are constant. Each
    input is aggregated to a single row before being unpivoted to one row per feature.
    """

    def describe(df: DataFrame, aggs: Mapping[str, Callable]) -> DataFrame:
        def summarise(name: str) -> Column:
            column = F.col(name).cast("double")
            stats = (
                agg_fn(column).alias(stat_name) for stat_name, agg_fn in aggs.items()
            )
            return F.struct(F.lit(name).alias("feature"), *stats)

        return df.agg(F.array(*map(summarise, features)).alias("all")).select(
            F.inline("all")
        )

    def count_nulls(column: Column) -> Column:
        return F.count("*") - F.count(column)

    train_aggs = {
        "train_missing": count_nulls,
        "train_mean": F.avg,
        "train_std": sample_deviation,
    }
    scoring_aggs = {"scoring_missing": count_nulls, "scoring_mean": F.avg}
    summaries = describe(train_df, train_aggs), describe(scoring_df, scoring_aggs)
    cols = (
        "train_missing",
        "scoring_missing",
        "train_mean",
        "scoring_mean",
        "train_std",
    )
    drift = (
        union_all(summaries)
        .groupBy("feature")
        .agg(*(F.max(name).alias(name) for name in cols))
    )
    shift = F.try_divide(F.col("scoring_mean") - F.col("train_mean"), "train_std")
    return drift.withColumn("shift", shift)
