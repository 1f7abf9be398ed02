"""Streaming jobs that write raw log rows to tables.

Late rows are always attributed to their event day, so there is no watermark. State is kept in
layered tables rather than in a state store, where it could never be evicted. A micro-batch reads
only the day partitions it affects; the vocabulary is not partitioned by day and is scanned once.

Each job takes a ``Schedule`` and returns its running query. A job restarted with the same
checkpoint resumes where it stopped, and replaying a micro-batch is idempotent.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clickrank.incremental.audiences import INPUT_COLUMNS, AudienceTable
from clickrank.incremental.group_stats import GroupStatsTable
from clickrank.incremental.scores import ScoreTable
from clickrank.incremental.vocabulary import VocabularyTable
from clickrank.operators.columns import (
    clean_devices,
    drop_columns,
    prepare_feature_inputs,
    with_clock_features,
)
from clickrank.plans.features import compute_row_features
from clickrank.plans.prepare import trim_log
from clickrank.schema import BID_TIME, DAY, LABEL, SCORING
from clickrank.settings import DEFAULTS, Settings


@dataclass(frozen=True)
class Schedule:
    """Checkpoint and trigger configuration for a streaming query.

    Attributes:
        checkpoint: Checkpoint directory on shared storage. It determines the micro-batch ids,
            so it belongs to a single table and must be retained for that table's lifetime.
        interval: Trigger interval, such as "15 minutes". If unset, the query processes all
            available data and then stops.
    """

    checkpoint: str
    interval: str | None = None

    def writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a stream writer for ``df`` with this checkpoint and trigger."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return df.writeStream.option("checkpointLocation", self.checkpoint).trigger(
            **trigger
        )

    def feed(
        self, df: DataFrame, merge: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start a query that calls ``merge`` with each micro-batch of ``df`` and its batch id."""
        return self.writer(df).foreachBatch(merge).start()


def transform_for_ingest(
    log: DataFrame, log_name: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Drop unused columns, normalize device names, add time features and move the label last."""
    df = with_clock_features(clean_devices(trim_log(log, log_name, settings)))
    df = drop_columns(df, [BID_TIME, *settings.free_text_columns])
    return df.select(*sorted(df.columns, key=lambda name: name == LABEL))


def append_by_day(df: DataFrame, path: str, schedule: Schedule) -> StreamingQuery:
    """Append each row exactly once to a Parquet table partitioned by day."""
    return schedule.writer(df).format("parquet").partitionBy(DAY).start(path)


def maintain_vocabulary(
    log: DataFrame, table: VocabularyTable, schedule: Schedule
) -> StreamingQuery:
    """Assign stable codes to incoming categorical values."""
    return schedule.feed(log.select(*table.columns), table.merge)


def maintain_group_stats(
    log: DataFrame, table: GroupStatsTable, schedule: Schedule
) -> StreamingQuery:
    """Incrementally update exact group statistics."""
    return schedule.feed(
        prepare_feature_inputs(log).select(*table.group.inputs), table.merge
    )


def maintain_audiences(
    scored_df: DataFrame, table: AudienceTable, schedule: Schedule
) -> StreamingQuery:
    """Incrementally update the daily audiences from impressions with a ``score`` column."""
    return schedule.feed(scored_df.select(*INPUT_COLUMNS), table.merge)


def maintain_scores(
    scoring_log: DataFrame,
    table: ScoreTable,
    schedule: Schedule,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Score incoming impressions, rescoring a day whenever new rows arrive for it."""
    features_df = compute_row_features(
        trim_log(scoring_log, SCORING, settings), settings
    )
    return schedule.feed(features_df, table.merge)
