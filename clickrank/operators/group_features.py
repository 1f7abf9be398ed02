"""Aggregate features per creative and day, per user and day, and per day."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickrank.functions import quoted_columns
from clickrank.functions.numbers import sample_deviation
from clickrank.operators.columns import filter_not_null
from clickrank.operators.distinct import count_distinct_values
from clickrank.operators.lookup import Lookup, estimate_broadcast_bytes
from clickrank.operators.skew import (
    HotKeys,
    find_hot_keys,
    find_hot_keys_of_each,
    key_hash,
)
from clickrank.runtime import limits
from clickrank.runtime.parallel import parallel_map
from clickrank.runtime.scratch import store
from clickrank.schema import BID_FLOOR, BID_HOUR, CREATIVE, DAY, SECOND_OF_DAY, USER

STATISTICS: Mapping[str, Callable[[str], Column]] = {
    "count": F.count,
    "max": F.max,
    "min": F.min,
    "mean": F.avg,
    "std": sample_deviation,
    "span": lambda column: F.max(column) - F.min(column),
}


@dataclass(frozen=True)
class GroupFeatureSpec:
    """Specification of the aggregate features to compute for each group in a log.

    Attributes:
        keys: The grouping columns.
        prefix: Prefix for feature names, which have the form ``<prefix><column>_dt_<statistic>``.
        row_count: Name of the row count feature, or None to omit it.
        distinct: Columns whose distinct non-null values are counted.
        measures: Maps each numeric column to the ``STATISTICS`` computed over its non-null values.
        few_groups: Whether every task sees the same few groups. If so, Spark's built-in distinct
            count deduplicates most values before the shuffle, which is cheaper than shuffling rows.
    """

    keys: tuple[str, ...]
    prefix: str = ""
    row_count: str | None = None
    distinct: tuple[str, ...] = ()
    measures: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    few_groups: bool = False

    @property
    def distinct_names(self) -> dict[str, str]:
        """The feature name for each column's distinct count."""
        return {column: f"{self.prefix}{column}_dt_nunique" for column in self.distinct}

    @property
    def measure_names(self) -> dict[tuple[str, str], str]:
        """The feature name for each ``(column, statistic)`` pair."""
        return {
            (column, statistic): f"{self.prefix}{column}_dt_{statistic}"
            for column, statistics in self.measures.items()
            for statistic in statistics
        }

    @property
    def names(self) -> list[str]:
        """All feature names, in output order."""
        count_names = [self.row_count] if self.row_count else []
        return [
            *count_names,
            *self.distinct_names.values(),
            *self.measure_names.values(),
        ]

    @property
    def inputs(self) -> list[str]:
        """The input columns required to compute the features."""
        return list(dict.fromkeys([*self.keys, *self.distinct, *self.measures]))

    @property
    def gathers_sets(self) -> bool:
        """Whether distinct values are collected per group, which requires hot key detection."""
        return bool(self.distinct) and not self.few_groups

    def members(self, rows: DataFrame) -> DataFrame:
        """Drop rows with a null grouping key and select the ``inputs`` columns."""
        return filter_not_null(rows, self.keys).select(*self.inputs)


# Network and device attributes whose distinct values are counted per day and per user.
TRAIT_COLUMNS = ("net_type", "region_id", "make", "model", "os", "osv")

# Plan, placement, device and user columns whose distinct values are counted per creative.
SPREAD_COLUMNS = (
    "plan_id",
    "campaign_id",
    "imp_id",
    "adx_app_id",
    "adx_app_name",
    "adx_app_pkg",
    "adx_slot_id",
    "agent_id",
    "net_type",
    "region_id",
    "make",
    "model",
    "os",
    "osv",
    "uid",
)

CREATIVE_DAY = GroupFeatureSpec(
    keys=(CREATIVE, DAY),
    prefix="image_",
    row_count="image_dt_count",
    distinct=SPREAD_COLUMNS,
    measures={BID_FLOOR: ("max", "min", "mean", "std"), SECOND_OF_DAY: ("std", "span")},
)
WHOLE_DAY = GroupFeatureSpec(keys=(DAY,), distinct=TRAIT_COLUMNS, few_groups=True)
USER_DAY = GroupFeatureSpec(keys=(USER, DAY), prefix="uid_", distinct=TRAIT_COLUMNS)

MODEL_GROUPS = (CREATIVE_DAY, WHOLE_DAY, USER_DAY)

# The 36 features not present in the raw logs: count and price features, then time-based ones.
DERIVED_FEATURES = (
    *(
        name
        for group in MODEL_GROUPS
        for name in group.names
        if SECOND_OF_DAY not in name
    ),
    BID_HOUR,
    SECOND_OF_DAY,
    *(name for name in CREATIVE_DAY.names if SECOND_OF_DAY in name),
)


def _group_stats(
    rows: DataFrame, group: GroupFeatureSpec, hot: HotKeys | None
) -> DataFrame:
    input_df = group.members(rows)
    aggregates = [
        STATISTICS[statistic](column).alias(name)
        for (column, statistic), name in group.measure_names.items()
    ]
    if group.row_count:
        aggregates.append(F.count("*").alias(group.row_count))
    if group.gathers_sets:
        stats_df = count_distinct_values(
            input_df, group.keys, group.distinct_names, hot, aggregates
        )
    else:
        counts = [
            F.count_distinct(name).alias(output)
            for name, output in group.distinct_names.items()
        ]
        stats_df = input_df.groupBy(*group.keys).agg(*aggregates, *counts)
    return stats_df.select(*group.keys, *group.names)


def group_stats(rows: DataFrame, group: GroupFeatureSpec) -> DataFrame:
    """Compute one row of aggregate features per group.

    ``rows`` should come from ``prepare_feature_inputs``, so that NaN is null and text is cleaned.
    """
    hot = (
        find_hot_keys(group.members(rows), key_hash(group.keys))
        if group.gathers_sets
        else None
    )
    return _group_stats(rows, group, hot)


def materialize_group_stats(
    rows: DataFrame,
    groups: Sequence[GroupFeatureSpec] = MODEL_GROUPS,
    targets: DataFrame | None = None,
    key_source: DataFrame | None = None,
) -> list[Lookup]:
    """Compute and materialize the statistics for each grouping, for use in ``join_group_stats``.

    Pass the full log: rows that are filtered out later still count towards the statistics.
    Hot keys are detected in a single pass and reused for both the aggregations and the joins.
    If given, ``key_source`` is scanned instead; it must hold the same keys in a cheaper form.

    If only some creatives need statistics, pass all of their rows as ``targets``. Per-creative
    groups are complete within that subset, which avoids shuffling other creatives' rows.
    """

    def build_lookup(
        group_and_hot_keys: tuple[GroupFeatureSpec, HotKeys | None],
    ) -> Lookup:
        group, hot = group_and_hot_keys
        input_df = targets if targets is not None and CREATIVE in group.keys else rows
        stats_df = store(_group_stats(input_df, group, hot), "group-stats")
        return Lookup.for_hot_keys(hot, stats_df, group.keys)

    keys_df = rows if key_source is None else key_source
    hot_keys = find_hot_keys_of_each(
        keys_df, [key_hash(group.keys) for group in groups]
    )
    return parallel_map(rows.sparkSession, build_lookup, zip(groups, hot_keys))


def join_group_stats(rows: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Left join the group statistics to ``rows``. Rows with a null join key get nulls."""
    feature_columns = [
        name
        for lookup in lookups
        for name in lookup.table.columns
        if name not in lookup.keys
    ]
    joined_df = rows
    # Run shuffle joins before broadcast joins, while the rows are still narrow.
    for lookup in sorted(lookups, key=lambda lookup: lookup.is_small):
        joined_df = lookup.join(joined_df)
    return joined_df.select(*quoted_columns(rows), *feature_columns)


def join_group_stats_by_days(
    rows: DataFrame, lookups: Sequence[Lookup]
) -> list[DataFrame]:
    """Apply ``join_group_stats`` in batches of whole days, to be computed one at a time.

    No group spans multiple days, so a batch needs only the statistics for its own days. Each batch
    covers as many days as fit in a broadcast, and a shuffle join is used only for a table where a
    single day is too large. ``rows`` should be partitioned by day, since every batch reads it.
    """
    if all(lookup.is_small for lookup in lookups):
        return [join_group_stats(rows, lookups)]

    def estimate_bytes_by_day(lookup: Lookup) -> dict[str, int]:
        return dict(
            lookup.table.groupBy(DAY)
            .agg(estimate_broadcast_bytes(lookup.table))
            .collect()
        )

    lookup_sizes = parallel_map(rows.sparkSession, estimate_bytes_by_day, lookups)
    threshold = limits.get_broadcast_threshold(rows.sparkSession)

    def get_broadcast_flags(days: Sequence[str]) -> list[bool]:
        return [
            sum(bytes_by_day.get(day, 0) for day in days) <= threshold
            for bytes_by_day in lookup_sizes
        ]

    def join_batch(days: Sequence[str], batch_filter: Column) -> DataFrame:
        batch_lookups = [
            replace(
                lookup,
                table=lookup.table.filter(F.col(DAY).isin(*days)),
                is_small=can_broadcast,
            )
            for lookup, can_broadcast in zip(lookups, get_broadcast_flags(days))
        ]
        return join_group_stats(rows.filter(batch_filter), batch_lookups)

    batches = []
    for day in sorted(set().union(*lookup_sizes)):
        if batches and get_broadcast_flags(batches[-1]) == get_broadcast_flags(
            [day]
        ) == get_broadcast_flags([*batches[-1], day]):
            batches[-1].append(day)
        else:
            batches.append([day])
    *earlier_batches, last_batch = batches
    # The last batch also includes rows whose day is null or has no statistics.
    in_last_batch = F.isnull(DAY) | ~F.col(DAY).isin(
        *(day for days in earlier_batches for day in days)
    )
    return [
        *(join_batch(days, F.col(DAY).isin(*days)) for days in earlier_batches),
        join_batch(last_batch, in_last_batch),
    ]
