"""Exact classification and ranking metrics for click prediction scores."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickrank.functions.numbers import sample_deviation
from clickrank.operators.columns import filter_not_null
from clickrank.operators.ordering import add_row_numbers
from clickrank.schema import CREATIVE, LABEL, RANK

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

_SLICE = "_slice"
_CLASS_COUNTS = ("positives", "negatives", "unscored_rows")


def count_clicks() -> Column:
    """Return an aggregate expression counting clicked rows."""
    return F.count_if(F.col(LABEL) == 1)


def _count_cross_slice_concordant_pairs() -> Column:
    """Count a group's pairs whose positive is in a higher score partition than the negative."""

    def add_partition(acc: Column, partition: Column) -> Column:
        return F.struct(
            (acc["negatives"] + partition["negatives"]).alias("negatives"),
            (acc["wins"] + acc["negatives"] * partition["positives"]).alias("wins"),
        )

    partition_counts = F.sort_array(
        F.collect_list(F.struct(_SLICE, "positives", "negatives"))
    )
    initial_value = F.struct(F.lit(0.0).alias("negatives"), F.lit(0.0).alias("wins"))
    return F.aggregate(partition_counts, initial_value, add_partition)["wins"]


def roc_auc(df: DataFrame, score_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact area under the ROC curve, overall or grouped by ``by``.

    AUC is the fraction of (clicked, unclicked) pairs in which the clicked row scores higher, with
    ties counting as half. It is null if there are no such pairs. Pairs are never materialized:
    rows are counted per score, then per score range partition, then per group, so even large
    groups are distributed across tasks.

    Returns ``(*by, positives, negatives, unscored_rows, auc)``. Rows with a null score count only
    towards ``unscored_rows``.
    """
    has_score = F.col(score_col).isNotNull()
    score_counts_df = df.groupBy(*by, score_col).agg(
        F.count_if(has_score & (F.col(LABEL) == 1)).alias("positives"),
        F.count_if(has_score & (F.col(LABEL) == 0)).alias("negatives"),
        F.count_if(~has_score).alias("unscored_rows"),
    )
    cumulative_window = Window.partitionBy(*by, _SLICE).orderBy(score_col)
    negatives_below = (
        F.sum("negatives").over(cumulative_window) - F.col("negatives") / 2
    )
    counts = [F.zeroifnull(F.sum(name)).alias(name) for name in _CLASS_COUNTS]
    totals_df = (
        score_counts_df.repartitionByRange(*by, score_col)
        .withColumn(_SLICE, F.spark_partition_id())
        .withColumn("wins", F.col("positives") * negatives_below)
        .groupBy(*by, _SLICE)
        .agg(*counts, F.sum("wins").alias("wins"))
        .groupBy(*by)
        .agg(
            *counts,
            (F.sum("wins") + _count_cross_slice_concordant_pairs()).alias("wins"),
        )
    )
    pair_count = F.col("positives").cast("double") * F.col("negatives")
    return totals_df.select(
        *by, *_CLASS_COUNTS, F.try_divide("wins", pair_count).alias("auc")
    )


def hits_per_creative(top_k_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``top_k`` output into each creative's rank-ordered labels and click count."""
    ranked_labels = F.sort_array(F.collect_list(F.struct(RANK, LABEL)))
    return top_k_df.groupBy(*by, CREATIVE).agg(
        ranked_labels[LABEL].alias("ranked_clicks"), count_clicks().alias("hits")
    )


def audience_quality(top_k_df: DataFrame, k: int, by: Sequence[str] = ()) -> DataFrame:
    """Compute hit rate and precision across creatives from each creative's top ``k`` rows.

    ``hit_rate`` is the fraction of creatives with at least one click in those rows.
    ``precision_at_<k>`` is the mean click count divided by ``k``, so unfilled ranks are misses.
    """
    hits = F.col("hits")
    return (
        hits_per_creative(top_k_df, by)
        .groupBy(*by)
        .agg(
            F.count("*").alias("creative_count"),
            F.avg((hits > 0).cast("double")).alias("hit_rate"),
            (F.avg(hits) / k).alias(f"precision_at_{k}"),
        )
    )


def quality_by_size(hits_df: DataFrame, max_size: int) -> DataFrame:
    """Compute hits, hit rate, precision and recall for each audience size ``k`` up to ``max_size``.

    ``hits_df`` has one row per creative, with its ``ranked_clicks`` and total ``click_count``.
    """
    k = F.col("k")
    exploded_df = hits_df.withColumn(
        "k", F.explode(F.sequence(F.lit(1), F.lit(max_size)))
    )
    clicks_at_k = F.size(F.array_remove(F.slice("ranked_clicks", 1, k), 0))
    totals_df = exploded_df.groupBy(k).agg(
        F.sum(clicks_at_k).alias("hits"),
        F.avg((clicks_at_k > 0).cast("double")).alias("hit_rate"),
        F.count("*").alias("creatives"),
        F.sum("click_count").alias("clicks"),
    )
    sizes_df = hits_df.sparkSession.range(1, max_size + 1).select(
        F.col("id").cast("int").alias("k")
    )
    return sizes_df.join(totals_df, "k", "left").select(
        k,
        F.zeroifnull("hits").alias("hits"),
        "hit_rate",
        F.try_divide("hits", k * F.col("creatives")).alias("precision_at_k"),
        F.try_divide("hits", "clicks").alias("recall_at_k"),
    )


def score_summary(df: DataFrame, score_col: str) -> DataFrame:
    """Summarize scores in one row: count, mean, sample stddev, min, max and exact quartiles.

    Quartiles use linear interpolation. Spark's ``percentile`` collects every distinct score in one
    task, so this assigns row numbers with a distributed sort and looks up values by index instead.
    """
    scores_df = filter_not_null(df, [score_col]).select(
        F.lit(0).alias("_group"), score_col
    )
    indexed_df = add_row_numbers(
        scores_df, ["_group"], [score_col], name="_place", start=0
    )
    last_index = scores_df.count() - 1

    def get_score_at(index: int) -> Column:
        return F.max(F.when(F.col("_place") == index, F.col(score_col)))

    def interpolate_quantile(probability: float) -> Column:
        index = probability * last_index
        lower = get_score_at(math.floor(index))
        upper = get_score_at(math.ceil(index))
        return lower + (upper - lower) * (index - math.floor(index))

    return indexed_df.agg(
        F.count("*").alias("score_count"),
        F.avg(score_col).alias("score_mean"),
        sample_deviation(score_col).alias("score_std"),
        F.min(score_col).alias("score_min"),
        *(
            interpolate_quantile(probability).alias(name)
            for name, probability in QUARTILES.items()
        ),
        F.max(score_col).alias("score_max"),
    )
