"""List target creatives and measure their coverage in the logs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrank.operators.lookup import filter_target_creatives
from clickrank.schema import CREATIVE, DAY, LABEL, USER


def list_targets(templates: DataFrame) -> DataFrame:
    """Aggregate all templates into one row per creative, with its ``days`` and ``line_count``."""
    return templates.groupBy(CREATIVE).agg(
        F.sort_array(F.collect_set(DAY)).alias("days"), F.count("*").alias("line_count")
    )


def count_targets(templates: DataFrame) -> DataFrame:
    """Return a single row with the number of distinct target creatives."""
    return templates.agg(F.count_distinct(CREATIVE).alias("target_count"))


def describe_targets(templates: DataFrame) -> DataFrame:
    """Return the target list with the total target count on every row."""
    return list_targets(templates).withColumn(
        "target_count", count_targets(templates).scalar()
    )


def measure_coverage(
    labelled: DataFrame,
    scoring: DataFrame,
    templates: DataFrame,
    validation_day: str,
    scoring_days: Sequence[str],
    audience_size: int,
) -> DataFrame:
    """Count labelled rows, clicks, candidates and unfilled slots per target and scoring day."""
    is_validation = F.col(DAY) == validation_day
    is_click = F.col(LABEL) == 1
    history_counts = (
        filter_target_creatives(labelled, templates)
        .groupBy(CREATIVE)
        .agg(
            F.count_if(~is_validation).alias("train_rows"),
            F.count_if(~is_validation & is_click).alias("train_clicks"),
            F.count_if(is_validation).alias("validation_rows"),
            F.count_if(is_validation & is_click).alias("validation_clicks"),
        )
    )
    candidate_counts = (
        filter_target_creatives(
            scoring.filter(F.col(DAY).isin(*scoring_days)), templates
        )
        .groupBy(CREATIVE, DAY)
        .agg(
            F.count("*").alias("candidate_rows"),
            F.count_distinct(USER).alias("candidate_users"),
        )
    )
    target_days = (
        list_targets(templates)
        .withColumn(DAY, F.explode(F.lit(list(scoring_days))))
        .select(
            CREATIVE, DAY, F.array_contains("days", F.col(DAY)).alias("in_template")
        )
    )
    unfilled_slots = F.greatest(audience_size - F.col("candidate_rows"), F.lit(0)).cast(
        "int"
    )
    return (
        target_days.join(history_counts, CREATIVE, "left")
        .join(candidate_counts, [CREATIVE, DAY], "left")
        .fillna(0)
        .withColumn("open_places", unfilled_slots)
    )
