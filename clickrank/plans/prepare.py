"""First pipeline job: prepare raw logs with shared codes, integer user ids and downcast types."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from clickrank.errors import InputError
from clickrank.operators.columns import (
    cast_ids,
    clean_numbers,
    drop_columns,
    require_columns,
)
from clickrank.operators.group_features import DERIVED_FEATURES
from clickrank.operators.narrowing import (
    ColumnRange,
    NumericProfile,
    downcast_columns,
    profile_numbers,
)
from clickrank.operators.ordering import cluster_within_partitions
from clickrank.operators.vocabulary import (
    apply_vocabulary,
    build_vocabulary,
    get_code_ranges,
)
from clickrank.plans.workspace import Workspace
from clickrank.runtime.parallel import run_parallel
from clickrank.runtime.scratch import cleaning_up
from clickrank.schema import CREATIVE, DAY, LABELLED, LOG_NAME, ROW_IDENTITY, SCORING
from clickrank.settings import DEFAULTS, Settings
from clickrank.sources.stages import write_stage


def trim_log(log: DataFrame, log_name: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Drop a raw log's unused columns, cast user ids to integers and replace NaN with null."""
    to_drop = settings.unused_columns + (
        settings.outcome_columns if log_name == LABELLED else ()
    )
    required = (*ROW_IDENTITY, *to_drop, *settings.placement_columns)
    require_columns(log, required, f"The {log_name} log")
    if reserved := sorted({*log.columns} & {*DERIVED_FEATURES, LOG_NAME}):
        raise InputError(
            f"The {log_name} log has columns that the jobs make: {', '.join(reserved)}"
        )
    return clean_numbers(cast_ids(drop_columns(log, to_drop)))


def trim_logs(
    logs: Mapping[str, DataFrame], settings: Settings = DEFAULTS
) -> dict[str, DataFrame]:
    """Trim each log and check that their columns are compatible.

    The remaining scoring columns become features, so the labelled log must also contain them.
    """
    trimmed = {name: trim_log(log, name, settings) for name, log in logs.items()}
    if {LABELLED, SCORING} <= trimmed.keys():
        require_columns(
            trimmed[LABELLED], trimmed[SCORING].columns, f"The {LABELLED} log"
        )
    return trimmed


@cleaning_up()
def prepare_logs(
    logs: Mapping[str, DataFrame], workspace: Workspace, settings: Settings = DEFAULTS
) -> dict[str, DataFrame]:
    """Write a prepared table per raw log and their shared vocabulary, and return the tables.

    Integer columns are downcast to the smallest type that fits; prices are not rounded.
    A malformed user id fails the job before any existing prepared table is overwritten.
    """
    trimmed = trim_logs(logs, settings)
    spark = next(iter(trimmed.values())).sparkSession
    codes, *profiles = run_parallel(
        spark,
        partial(build_vocabulary, trimmed, settings.placement_columns),
        *(partial(profile_numbers, log) for log in trimmed.values()),
    )
    vocabulary = write_stage(codes, workspace.prepared_vocabulary, partition_by=())

    def write_table(name: str, profile: NumericProfile) -> DataFrame:
        ranges = [column for column in profile.ranges if column.is_integer]
        for column, bounds in get_code_ranges(vocabulary, name).items():
            ranges.append(ColumnRange(column, "bigint", *bounds))
        encoded = apply_vocabulary(
            trimmed[name], vocabulary, settings.placement_columns
        )
        clustered = cluster_within_partitions(
            downcast_columns(encoded, ranges), [DAY, CREATIVE]
        )
        return write_stage(clustered, workspace.prepared(name))

    write_tasks = (
        partial(write_table, name, profile) for name, profile in zip(trimmed, profiles)
    )
    return dict(zip(trimmed, run_parallel(spark, *write_tasks)))
