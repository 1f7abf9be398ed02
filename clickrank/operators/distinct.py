"""Exact distinct values and distinct counts of multiple columns per group.

With several ``count_distinct`` calls in one aggregation, Spark expands each row once per column.
That is only worthwhile for hot keys, where partial aggregation removes most duplicates before the
shuffle and the rest are partitioned by value. All other groups are within the group size limit, so
they are shuffled once and use ``collect_set`` per column, about five times faster for 15 columns.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from clickrank.operators.columns import union_all
from clickrank.operators.skew import HotKeys, split_hot_groups


def _repartition_and_group(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    # Avoid map-side aggregation: it barely reduces small groups and costs a second sort.
    return df.repartition(*keys).groupBy(*keys)


def distinct_values(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    hot_keys: HotKeys | None,
    summary: Column,
) -> DataFrame:
    """Return compact ``(*keys, summary, *columns)`` rows with each group's distinct values once.

    For non-hot groups, the values are zipped across columns and null-padded, so a group with one
    value per column yields one row. The ``summary`` aggregate is set on only one row per group.
    """
    regular_df, hot_df = split_hot_groups(df, hot_keys)
    value_sets = (F.collect_set(name).alias(name) for name in columns)
    zipped_values = F.posexplode_outer(F.arrays_zip(*columns)).alias(
        "_place", "_values"
    )
    first_row_summary = F.when(F.zeroifnull("_place") == 0, F.col("summary")).alias(
        "summary"
    )
    values = (
        _repartition_and_group(regular_df, keys)
        .agg(summary.alias("summary"), *value_sets)
        .select(*keys, "summary", zipped_values)
        .select(*keys, first_row_summary, "_values.*")
    )
    if hot_df is None:
        return values
    sparse_structs = (
        F.struct(
            *(
                F.when(F.lit(name == active_col), F.col(name)).alias(name)
                for name in columns
            )
        )
        for active_col in columns
    )
    hot_values = hot_df.select(*keys, F.inline(F.array(*sparse_structs))).distinct()
    return union_all(
        [values, hot_values, hot_df.groupBy(*keys).agg(summary.alias("summary"))]
    )


def count_distinct_values(
    df: DataFrame,
    keys: Sequence[str],
    outputs: Mapping[str, str],
    hot_keys: HotKeys | None,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute exact distinct counts of non-null values for multiple columns per group.

    ``outputs`` maps each column to its count column. ``extra_aggs`` run in the same aggregation.
    The ``keys`` must not be null. ``df`` is scanned twice if any key is hot, otherwise once.
    """
    regular_df, hot_df = split_hot_groups(df, hot_keys)
    sizes = (
        F.size(F.collect_set(name)).cast("long").alias(out)
        for name, out in outputs.items()
    )
    result = _repartition_and_group(regular_df, keys).agg(*extra_aggs, *sizes)
    if hot_df is None:
        return result
    distinct_counts = (
        F.count_distinct(name).alias(out) for name, out in outputs.items()
    )
    return result.unionByName(hot_df.groupBy(*keys).agg(*extra_aggs, *distinct_counts))
