"""Second pipeline job: build feature tables with the 52 model features from prepared tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.errors import InputError
from clickrank.operators.columns import drop_columns, prepare_feature_inputs
from clickrank.operators.group_features import (
    join_group_stats_by_days,
    join_group_stats,
    materialize_group_stats,
)
from clickrank.operators.lookup import filter_target_creatives
from clickrank.operators.narrowing import widen_integers
from clickrank.operators.ordering import cluster_within_partitions
from clickrank.operators.vocabulary import apply_vocabulary, build_vocabulary
from clickrank.plans.prepare import trim_log, trim_logs
from clickrank.plans.workspace import Workspace
from clickrank.runtime.parallel import parallel_map
from clickrank.runtime.scratch import cleaning_up, new_temporary_path
from clickrank.schema import (
    BID_TIME,
    CREATIVE,
    DAY,
    LABEL,
    LABELLED,
    LOG_NAMES,
    ROW_IDENTITY,
    SCORING,
)
from clickrank.settings import DEFAULTS, Settings
from clickrank.sources.codes import link_vocabularies
from clickrank.sources.stages import (
    read_stage,
    replace_partitions,
    stage_exists,
    write_stage,
)


def compute_row_features(log: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the identifiers, label and row-level features of a trimmed or prepared log."""
    df = prepare_feature_inputs(widen_integers(log))
    return drop_columns(df, [BID_TIME, *settings.free_text_columns])


def _materialize_by_day(df: DataFrame) -> DataFrame:
    # Prefix the partition value, since an empty string would be read back as null.
    prefixed = cluster_within_partitions(
        df.withColumn(DAY, F.concat(F.lit("d"), DAY)), [DAY, CREATIVE]
    )
    materialized = write_stage(
        prefixed, new_temporary_path(df.sparkSession, "coded-rows")
    )
    return materialized.withColumn(DAY, F.substr(DAY, F.lit(2)))


@cleaning_up()
def _write_feature_tables(
    logs: Mapping[str, DataFrame],
    encoded: Sequence[str],
    workspace: Workspace,
    settings: Settings,
    stored_by_day: bool = False,
) -> dict[str, DataFrame]:
    """Write feature tables with a shared vocabulary for ``encoded`` and per-log statistics."""
    inputs = {name: compute_row_features(log, settings) for name, log in logs.items()}
    spark = next(iter(inputs.values())).sparkSession
    codes = build_vocabulary(inputs, encoded)
    vocabulary = write_stage(codes, workspace.feature_vocabulary, partition_by=())

    pre_encoded = [name for name in settings.placement_columns if name not in encoded]
    vocabularies = {
        workspace.prepared_vocabulary: pre_encoded,
        workspace.feature_vocabulary: encoded,
    }

    def write_table(name: str) -> DataFrame:
        # Encoding preserves cardinality and greatly reduces shuffle size.
        encoded_df = apply_vocabulary(inputs[name], vocabulary, encoded)
        df = encoded_df if stored_by_day else _materialize_by_day(encoded_df)
        # Sample keys before encoding: Spark runs the lookups even if no encoded column is read.
        use_raw_keys = stored_by_day and not {*encoded} & {*ROW_IDENTITY}
        stats = materialize_group_stats(
            df, key_source=inputs[name] if use_raw_keys else df
        )
        first_batch, *remaining_batches = join_group_stats_by_days(df, stats)
        table = write_stage(
            first_batch, workspace.features(name), further=remaining_batches
        )
        link_vocabularies(spark, workspace.features(name), vocabularies)
        return table

    return dict(zip(inputs, parallel_map(spark, write_table, inputs)))


def build_features_from_prepared(
    spark: SparkSession, workspace: Workspace, settings: Settings = DEFAULTS
) -> dict[str, DataFrame]:
    """Write and return a feature table for each prepared table in ``workspace``."""
    prepared = {name: read_stage(spark, workspace.prepared(name)) for name in LOG_NAMES}
    encoded = settings.device_columns
    return _write_feature_tables(
        prepared, encoded, workspace, settings, stored_by_day=True
    )


def features_from_raw(
    logs: Mapping[str, DataFrame], workspace: Workspace, settings: Settings = DEFAULTS
) -> dict[str, DataFrame]:
    """Write the same feature tables directly from raw logs, skipping the prepared tables."""
    encoded = settings.placement_columns + settings.device_columns
    return _write_feature_tables(
        trim_logs(logs, settings), encoded, workspace, settings
    )


def read_labelled_features(spark: SparkSession, workspace: Workspace) -> DataFrame:
    """Read the labelled feature table.

    If the scoring feature table exists, keep only the shared columns and the label.
    """
    labelled = read_stage(spark, workspace.features(LABELLED))
    if not stage_exists(spark, workspace.features(SCORING)):
        return labelled
    allowed_columns = {*read_stage(spark, workspace.features(SCORING)).columns, LABEL}
    return labelled.drop(
        *(name for name in labelled.columns if name not in allowed_columns)
    )


def derive_features(
    log: DataFrame,
    log_name: str,
    settings: Settings = DEFAULTS,
    templates: DataFrame | None = None,
) -> DataFrame:
    """Compute features for one raw log, leaving categorical columns as cleaned strings.

    The model only compares categories for equality, so strings work as well as codes and need no
    vocabulary. If ``templates`` is given, only rows for target creatives are returned, but their
    statistics are still computed over the whole log.
    """
    df = compute_row_features(trim_log(log, log_name, settings), settings)
    target_df = df if templates is None else filter_target_creatives(df, templates)
    return join_group_stats(target_df, materialize_group_stats(df, targets=target_df))


@cleaning_up()
def append_feature_day(
    log: DataFrame, log_name: str, day: str, path: str, settings: Settings = DEFAULTS
) -> None:
    """Incrementally load one day of a raw log into the ``derive_features`` table at ``path``.

    Groups never span days, so no other day is read or written. Reprocessing a day overwrites its
    partition.
    """
    daily_log = log.filter(F.col(DAY) == day)
    if daily_log.isEmpty():
        raise InputError(f"The {log_name} log has no rows for {day}")
    replace_partitions(derive_features(daily_log, log_name, settings), path)
