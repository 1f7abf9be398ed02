"""Daily audiences, updated incrementally from batches of scored impressions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from clickrank.incremental.deliveries import Contributions, days_in
from clickrank.operators.audiences import select_daily_audiences
from clickrank.operators.lookup import filter_target_creatives
from clickrank.schema import BID_ID, CREATIVE, DAY, RANK, SCORE, USER
from clickrank.sources.stages import read_stage, replace_partitions

INPUT_COLUMNS = (DAY, CREATIVE, BID_ID, USER, SCORE)


@dataclass(frozen=True)
class AudienceTable:
    """Maintains the top ``size`` impressions per target creative and day across all batches.

    A row outside the top N of its own batch cannot be in the overall top N, so only each batch's
    top rows are stored. State size is therefore bounded by the targets, regardless of input volume.
    """

    spark: SparkSession
    path: str
    templates: DataFrame
    size: int

    def merge(self, scored_df: DataFrame, batch_id: int) -> None:
        """Merge one batch of impressions that have a ``score`` column."""
        days = days_in(scored_df)
        candidates = Contributions(self.spark, f"{self.path}/contenders", self._best)
        candidates.put(
            self._best(filter_target_creatives(scored_df, self.templates)), batch_id
        )
        replace_partitions(self._best(candidates.read(days)), f"{self.path}/current")

    def read(self) -> DataFrame:
        """Read the current audiences."""
        return read_stage(self.spark, f"{self.path}/current")

    def _best(self, scored_df: DataFrame) -> DataFrame:
        top_df = select_daily_audiences(
            scored_df.select(*INPUT_COLUMNS), SCORE, self.size
        )
        return top_df.select(DAY, CREATIVE, RANK, BID_ID, USER, SCORE)
