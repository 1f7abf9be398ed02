"""Exact group statistics, updated incrementally without rescanning earlier log rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.incremental.deliveries import Contributions
from clickrank.operators.distinct import count_distinct_values, distinct_values
from clickrank.operators.group_features import GroupFeatureSpec
from clickrank.operators.skew import find_hot_keys, key_hash

FIRST_BATCH = "first_delivery"
LAST_BATCH = "last_delivery"

_SUMMARY = "summary"
_ROWS = "rows"


def _aggregate_moments(column: str) -> Column:
    """Aggregate ``column`` into the mergeable per-batch moments needed for all its statistics."""
    return F.struct(
        F.count(column).alias("count"),
        F.min(column).alias("min"),
        F.max(column).alias("max"),
        F.avg(column).alias("mean"),
        (F.var_pop(column) * F.count(column)).alias("squares"),
    )


def _merge_moments(moments: Column) -> Column:
    """Return an aggregate that merges a group's partial moments across its few state layers.

    The sum of squared deviations is computed from within-layer and between-layer terms, which
    avoids the catastrophic cancellation of a naive sum of squares.
    """
    count = F.sum(moments["count"])
    mean = F.try_divide(F.sum(moments["mean"] * moments["count"]), count)
    squared_deviations = F.aggregate(
        F.collect_list(F.when(moments["count"] > 0, moments)),
        F.lit(0.0),
        lambda acc, x: acc + x["squares"] + x["count"] * (x["mean"] - mean) ** 2,
    )
    return F.struct(
        count.alias("count"),
        F.min(moments["min"]).alias("min"),
        F.max(moments["max"]).alias("max"),
        mean.alias("mean"),
        squared_deviations.alias("squares"),
    )


def _get_statistic(moments: Column, name: str) -> Column:
    count = moments["count"]
    has_variance = moments["min"] < moments["max"]
    derived_stats = {
        "std": F.when(has_variance, F.sqrt(moments["squares"] / (count - 1))).when(
            count > 1, 0.0
        ),
        "span": moments["max"] - moments["min"],
    }
    return derived_stats.get(name, moments[name])


def merge_action(batch_id: int) -> Column:
    """Label each row as kept, inserted or updated by the latest batch, ``batch_id``."""
    return (
        F.when(F.col(LAST_BATCH) < batch_id, "kept")
        .when(F.col(FIRST_BATCH) == batch_id, "inserted")
        .otherwise("updated")
    )


@dataclass(frozen=True)
class GroupStatsTable:
    """Maintains the ``group_stats`` output across all batches. The keys must include the day.

    A batch upserts only its own groups, without reading existing state: it writes each group's
    summary and distinct values, which is usually a single row. A group's few partial aggregates
    are merged during layer compaction and on read.
    """

    spark: SparkSession
    path: str
    group: GroupFeatureSpec

    def merge(self, df: DataFrame, batch_id: int) -> None:
        """Merge one batch of ``prepare_feature_inputs`` output."""
        summary = F.struct(
            F.count("*").alias(_ROWS),
            *(
                F.lit(batch_id).cast("long").alias(name)
                for name in (FIRST_BATCH, LAST_BATCH)
            ),
            *(
                _aggregate_moments(column).alias(column)
                for column in self.group.measures
            ),
        )
        self._state.put(self._condense(self.group.members(df), summary), batch_id)

    def read(self, days: Sequence[str] | None = None) -> DataFrame:
        """Read the current statistics, with the first and last batch that updated each group."""
        spec = self.group
        state_df = self._state.read(days)
        summary = F.col(_SUMMARY)
        hot_keys = find_hot_keys(state_df, key_hash(spec.keys))
        merged = self._merged_summary()
        agg_df = count_distinct_values(
            state_df, spec.keys, spec.distinct_names, hot_keys, [merged]
        )
        features = {
            name: _get_statistic(summary[column], statistic)
            for (column, statistic), name in spec.measure_names.items()
        }
        features |= {spec.row_count or _ROWS: summary[_ROWS]}
        batch_columns = (
            summary[name].alias(name) for name in (FIRST_BATCH, LAST_BATCH)
        )
        return agg_df.withColumns(features).select(
            *spec.keys, *spec.names, *batch_columns
        )

    @property
    def _state(self) -> Contributions:
        return Contributions(
            self.spark, self.path, lambda df: self._condense(df, self._merged_summary())
        )

    def _merged_summary(self) -> Column:
        summary = F.col(_SUMMARY)
        return F.struct(
            F.sum(summary[_ROWS]).alias(_ROWS),
            F.min(summary[FIRST_BATCH]).alias(FIRST_BATCH),
            F.max(summary[LAST_BATCH]).alias(LAST_BATCH),
            *(
                _merge_moments(summary[column]).alias(column)
                for column in self.group.measures
            ),
        ).alias(_SUMMARY)

    def _condense(self, df: DataFrame, summary: Column) -> DataFrame:
        keys = self.group.keys
        columns = self.group.distinct
        if not columns:
            return df.groupBy(*keys).agg(summary.alias(_SUMMARY))
        return distinct_values(
            df, keys, columns, find_hot_keys(df, key_hash(keys)), summary
        )
