"""Per-creative audience selection from scored impressions, and model-free baseline scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickrank.functions.numbers import nan_to_null, smoothed_rate
from clickrank.functions.text import as_category
from clickrank.operators.click_rates import PRIOR
from clickrank.operators.columns import cast_ids, union_with_source
from clickrank.operators.lookup import look_up
from clickrank.operators.metrics import count_clicks
from clickrank.operators.ordering import ranking_order, top_k
from clickrank.runtime.scratch import store
from clickrank.schema import (
    BID,
    BID_ID,
    CREATIVE,
    DAY,
    LABEL,
    LINE_NO,
    RANK,
    SCORE,
    USER,
)

# Smoothing prior: a user with no history defaults to one click in six impressions.
USER_PRIOR_CLICKS = 1
USER_PRIOR_ROWS = 6


def select_daily_audiences(scored: DataFrame, score_col: str, size: int) -> DataFrame:
    """Select the top ``size`` impressions per creative and day. Users are not deduplicated."""
    return top_k(scored, [DAY, CREATIVE], ranking_order(score_col, BID_ID, USER), size)


def select_daily_user_audiences(
    scored: DataFrame, score_col: str, size: int
) -> DataFrame:
    """Select the top ``size`` distinct users per creative and day, by their maximum score."""
    users = scored.groupBy(DAY, CREATIVE, USER).agg(
        F.max(score_col).alias(score_col), F.count("*").alias("impressions")
    )
    return top_k(users, [DAY, CREATIVE], ranking_order(score_col, USER), size)


def select_labelled_audiences(
    scored: DataFrame, score_col: str, size: int, by: Sequence[str] = ()
) -> DataFrame:
    """Select the top ``size`` labelled impressions per creative. Exact ties never favour clicks."""
    return top_k(
        scored, [*by, CREATIVE], ranking_order(score_col, BID_ID, USER, LABEL), size
    )


def add_line_numbers(audiences: DataFrame) -> DataFrame:
    """Add ``line_no``, a zero-based row number within each day, ordered by creative and rank.

    Each day has one audience per target, so the window partitions do not grow with the log.
    """
    day_window = Window.partitionBy(DAY).orderBy(CREATIVE, RANK)
    return audiences.withColumn(
        LINE_NO, F.row_number().over(day_window).cast("long") - 1
    )


def measure_overlap(first: DataFrame, second: DataFrame) -> DataFrame:
    """Count the (creative, user) pairs in each of two audience sets and in both, per day.

    Each input may be an audience table or loaded from the daily files, so a run can be compared
    with an earlier run's output. ``overlap`` is the Jaccard index (intersection over union).
    """
    sides = {"first": first, "second": second}
    combined = union_with_source(
        {side: cast_ids(df) for side, df in sides.items()}, "side"
    )
    pairs = combined.groupBy(DAY, CREATIVE, USER).agg(
        *(F.bool_or(F.col("side") == side).alias(side) for side in sides)
    )
    shared_count = F.count_if(F.col("first") & F.col("second"))
    return pairs.groupBy(DAY).agg(
        *(F.count_if(side).alias(f"{side}_pairs") for side in sides),
        shared_count.alias("shared_pairs"),
        (shared_count / F.count("*")).alias("overlap"),
    )


def score_by_bid(df: DataFrame, score_col: str = SCORE) -> DataFrame:
    """Use the logged bid as the score, converting NaN to null."""
    return df.withColumn(score_col, nan_to_null(BID))


def score_by_user_history(
    df: DataFrame, history: DataFrame, score_col: str = SCORE
) -> DataFrame:
    """Score each row by its user's smoothed click rate in the labelled ``history``."""
    users = history.groupBy(USER).agg(
        F.count("*").alias("_rows"), count_clicks().alias("_clicks")
    )
    rate = smoothed_rate("_clicks", "_rows", USER_PRIOR_CLICKS, USER_PRIOR_ROWS)
    joined = look_up(df, store(users, "user-history"), [USER])
    return joined.select(*df.columns, rate.alias(score_col))


def score_by_category_history(
    df: DataFrame, log: DataFrame, column: str, score_col: str
) -> DataFrame:
    """Score a subset ``df`` of a labelled ``log`` by each category's click rate on prior days."""
    category = as_category(column).alias("_category")
    daily_counts = log.groupBy(category, DAY).agg(
        F.count("*").alias("_rows"), count_clicks().alias("_clicks")
    )
    window = Window.partitionBy("_category").orderBy(DAY)
    window = window.rowsBetween(Window.unboundedPreceding, -1)
    rate = smoothed_rate(
        F.sum("_clicks").over(window), F.sum("_rows").over(window), PRIOR, 1
    )
    history = store(
        daily_counts.select("_category", DAY, rate.alias(score_col)), "daily-history"
    )
    joined = look_up(df.select("*", category), history, ["_category", DAY])
    return joined.select(*df.columns, score_col)
