"""Model scores, recomputed as more batches arrive for the same day."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from clickrank.functions.hashing import FINGERPRINT, fingerprint
from clickrank.incremental.deliveries import Contributions, days_in
from clickrank.incremental.group_stats import GroupStatsTable
from clickrank.model.click_model import ClickModel
from clickrank.operators.group_features import (
    MODEL_GROUPS,
    GroupFeatureSpec,
    join_group_stats,
    materialize_group_stats,
)
from clickrank.operators.lookup import Lookup, filter_target_creatives
from clickrank.runtime.parallel import parallel_map
from clickrank.runtime.scratch import cleaning_up, store
from clickrank.schema import CREATIVE, SCORE_TABLE_COLUMNS
from clickrank.sources.stages import read_stage, replace_partitions


@dataclass(frozen=True)
class ScoreTable:
    """Maintains click probabilities for all ingested target impressions, using a fixed model.

    Some features are daily aggregates, so any new row can change every score for its day. Only
    target impressions are stored, and group statistics are updated incrementally. Each merge
    rescores the targets of the affected days and does not read other partitions.

    Attributes:
        model: A model that accepts categorical features as strings, such as a loaded model.
    """

    spark: SparkSession
    path: str
    templates: DataFrame
    model: ClickModel

    @cleaning_up()
    def merge(self, df: DataFrame, batch_id: int) -> None:
        """Merge one batch of ``compute_row_features`` output."""
        df = store(df, "delivery")
        days = days_in(df)
        new_targets_df = self._targets(df)
        target_state = Contributions(self.spark, f"{self.path}/targets")
        target_state.put(new_targets_df, batch_id)
        targets_df = target_state.read(days)

        def update_group_stats(spec: GroupFeatureSpec) -> Lookup:
            table = GroupStatsTable(self.spark, f"{self.path}/{spec.prefix}stats", spec)
            table.merge(new_targets_df if CREATIVE in spec.keys else df, batch_id)
            stats_df = store(
                table.read(days).select(*spec.keys, *spec.names), "group-stats"
            )
            return Lookup.plan(targets_df, stats_df, spec.keys)

        scores_df = self._score(
            targets_df, parallel_map(self.spark, update_group_stats, MODEL_GROUPS)
        )
        replace_partitions(scores_df, f"{self.path}/current")

    def read(self) -> DataFrame:
        """Read the current scores."""
        return read_stage(self.spark, f"{self.path}/current")

    def score(self, df: DataFrame) -> DataFrame:
        """Score target impressions in one pass, given ``compute_row_features`` for full days."""
        targets_df = self._targets(df)
        return self._score(targets_df, materialize_group_stats(df, targets=targets_df))

    def _targets(self, df: DataFrame) -> DataFrame:
        """Filter to target impressions and add a row fingerprint, since ids are not unique."""
        return filter_target_creatives(df, self.templates).withColumns(
            fingerprint(df.columns)
        )

    def _score(
        self, targets_df: DataFrame, stats_lookups: Sequence[Lookup]
    ) -> DataFrame:
        scored_df = self.model.score(join_group_stats(targets_df, stats_lookups))
        return scored_df.select(*SCORE_TABLE_COLUMNS, *FINGERPRINT)
