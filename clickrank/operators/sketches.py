"""Approximate aggregations that scan the log once and shuffle only bounded-size sketches."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickrank.functions.text import as_category
from clickrank.operators.columns import union_with_source, filter_not_null
from clickrank.operators.group_features import GroupFeatureSpec
from clickrank.operators.metrics import QUARTILES
from clickrank.schema import COLUMN_NAME, CREATIVE, DAY, LABEL, LOG_NAME, USER

# With 2^13 entries, both distinct-count sketch types have a standard error of about 1.1%.
# HyperLogLog is smaller (8 KB). Theta sketches (64 KB) are used where estimates are stored
# or compared, because they depend only on the set of values and not on row order.
SKETCH_LG_K = 13

# Sketches over a full log are first merged in this many shards to avoid a single-task merge.
MERGE_SHARDS = 1024

# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# Number of evenly spaced score quantiles that represent each class when estimating AUC.
AUC_POINTS = 500


def _hash_column(name: str) -> Column:
    """Hash non-null values, since sketches would otherwise skip empty strings as they do nulls."""
    return F.when(F.isnotnull(name), F.xxhash64(name))


def estimate_group_counts(df: DataFrame, group: GroupFeatureSpec) -> DataFrame:
    """Compute the counts from ``group_stats``: exact row count and approximate distinct counts."""
    estimates = (
        F.hll_sketch_estimate(F.hll_sketch_agg(name, SKETCH_LG_K)).alias(output)
        for name, output in group.distinct_names.items()
    )
    hashed_df = group.members(df).withColumns(
        {name: _hash_column(name) for name in group.distinct}
    )
    grouped = hashed_df.groupBy(*group.keys)
    return grouped.agg(F.count("*").alias(group.row_count or "row_count"), *estimates)


def estimate_vocabulary_sizes(
    logs: Mapping[str, DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Estimate each column's cardinality per log and across all logs."""
    merged_sketch = F.theta_union_agg("sketch", SKETCH_LG_K)

    def build_sketches(log_df: DataFrame) -> DataFrame:
        sketches = (
            F.theta_sketch_agg(F.xxhash64(as_category(name)), SKETCH_LG_K).alias(name)
            for name in columns
        )
        shards = log_df.withColumn(
            "shard", F.spark_partition_id() % MERGE_SHARDS
        ).groupBy("shard")
        return (
            shards.agg(F.count("*").alias("rows"), *sketches)
            .unpivot("rows", list(columns), COLUMN_NAME, "sketch")
            .groupBy(COLUMN_NAME)
            .agg(F.sum("rows").alias("rows"), merged_sketch.alias("sketch"))
        )

    def estimate_cardinality(log_name: str) -> Column:
        cardinality = F.theta_sketch_estimate("sketch")
        return F.max(F.when(F.col(LOG_NAME) == log_name, cardinality).otherwise(0))

    return (
        union_with_source(
            {name: build_sketches(log_df) for name, log_df in logs.items()}
        )
        .groupBy(COLUMN_NAME)
        .agg(
            F.sum("rows").alias("row_count"),
            *(estimate_cardinality(name).alias(f"{name}_values") for name in logs),
            F.theta_sketch_estimate(merged_sketch).alias("all_values"),
        )
    )


def build_reach_sketches(log_df: DataFrame) -> DataFrame:
    """Count impressions and build a user sketch per creative and day. Days are independent."""
    return (
        filter_not_null(log_df, [CREATIVE])
        .groupBy(CREATIVE, DAY)
        .agg(
            F.count("*").alias("impressions"),
            F.theta_sketch_agg(_hash_column(USER), SKETCH_LG_K).alias("users"),
        )
    )


def estimate_reach(sketches_df: DataFrame) -> DataFrame:
    """Estimate daily and cumulative unique users per creative from ``build_reach_sketches``."""
    cumulative_window = Window.partitionBy(CREATIVE).orderBy(DAY)
    cumulative_sketch = F.theta_union_agg("users", SKETCH_LG_K).over(cumulative_window)
    return sketches_df.select(
        CREATIVE,
        DAY,
        "impressions",
        F.theta_sketch_estimate("users").alias("day_users"),
        F.theta_sketch_estimate(cumulative_sketch).alias("users_to_date"),
    )


def estimate_quartiles(df: DataFrame, score_col: str, by: Sequence[str]) -> DataFrame:
    """Compute exact count, min and max and approximate quartiles of non-null scores per group."""
    quartiles = F.percentile_approx(
        score_col, list(QUARTILES.values()), QUANTILE_ACCURACY
    )
    return (
        filter_not_null(df, [score_col])
        .groupBy(*by)
        .agg(
            F.count("*").alias("score_count"),
            F.min(score_col).alias("score_min"),
            *(quartiles[index].alias(name) for index, name in enumerate(QUARTILES)),
            F.max(score_col).alias("score_max"),
        )
    )


def estimate_auc(df: DataFrame, score_col: str, by: Sequence[str]) -> DataFrame:
    """Compute exact class counts and AUC to within 0.003 per group, ignoring null scores.

    Each class is reduced to evenly spaced quantiles, and the AUC is computed over those.
    Approximating a class changes the AUC by at most the maximum error in its CDF, which is
    half a quantile step plus the rank error, regardless of skew or ties in the scores.
    """
    probabilities = F.lit((np.arange(AUC_POINTS) + 0.5) / AUC_POINTS)
    class_quantiles_df = (
        filter_not_null(df, [score_col])
        .groupBy(*by, LABEL)
        .agg(
            F.count("*").alias("rows"),
            F.percentile_approx(score_col, probabilities, QUANTILE_ACCURACY).alias(
                "points"
            ),
        )
    )
    is_positive = F.col(LABEL) == 1
    is_negative = F.col(LABEL) == 0
    cumulative_negatives = F.count_if(is_negative).over(
        Window.partitionBy(*by).orderBy(score_col)
    )
    tied_negatives = F.count_if(is_negative).over(Window.partitionBy(*by, score_col))
    return (
        class_quantiles_df.select(
            *by, LABEL, "rows", F.explode("points").alias(score_col)
        )
        .withColumn("beaten", (cumulative_negatives - tied_negatives / 2) / AUC_POINTS)
        .groupBy(*by)
        .agg(
            F.max(F.when(is_positive, F.col("rows")).otherwise(0)).alias("positives"),
            F.max(F.when(is_negative, F.col("rows")).otherwise(0)).alias("negatives"),
            F.when(
                F.bool_or(is_negative), F.avg(F.when(is_positive, F.col("beaten")))
            ).alias("auc"),
        )
    )
