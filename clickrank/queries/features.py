"""Queries for individual feature groups, the full feature table and feature drift."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from clickrank.functions.clock import (
    epoch_to_timestamp,
    minute_of_hour,
    second_of_minute,
)
from clickrank.operators.audit import measure_drift
from clickrank.operators.columns import (
    prepare_feature_inputs,
    union_with_source,
    with_clock_features,
)
from clickrank.operators.group_features import (
    CREATIVE_DAY,
    DERIVED_FEATURES,
    SPREAD_COLUMNS,
    TRAIT_COLUMNS,
    USER_DAY,
    WHOLE_DAY,
    GroupFeatureSpec,
    join_group_stats,
    group_stats,
    materialize_group_stats,
)
from clickrank.operators.lookup import filter_target_creatives
from clickrank.plans.features import derive_features, build_features_from_prepared
from clickrank.plans.prepare import prepare_logs
from clickrank.plans.workspace import Workspace
from clickrank.queries.inputs import ROW_SETS_SQL, read_training_rows, sql_list
from clickrank.runtime.parallel import run_parallel
from clickrank.schema import (
    BID_FLOOR,
    BID_HOUR,
    BID_ID,
    BID_TIME,
    CATEGORICAL_FEATURES,
    DAY,
    ENCODED_COLUMNS,
    LABEL,
    LABELLED,
    LOG_NAME,
    ROW_IDENTITY,
    SCORING,
    SECOND_OF_DAY,
)
from clickrank.settings import DEFAULTS
from clickrank.sources.tables import read_log, read_logs, read_template_table

NUMERIC_FEATURES = (BID_FLOOR, *DERIVED_FEATURES)


def _read_feature_inputs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return prepare_feature_inputs(union_with_source(read_logs(spark, sf_dir)))


def _with_log_name_key(spec: GroupFeatureSpec, **overrides) -> GroupFeatureSpec:
    return replace(spec, keys=(LOG_NAME, *spec.keys), **overrides)


_CREATIVE_COUNTS_SQL = sql_list(
    "count(DISTINCT {c}) AS image_{c}_dt_nunique", SPREAD_COLUMNS
)
_DAY_COUNTS_SQL = sql_list("count(DISTINCT {c}) AS {c}_dt_nunique", TRAIT_COLUMNS)
USER_COUNTS_SQL = sql_list("count(DISTINCT {c}) AS uid_{c}_dt_nunique", TRAIT_COLUMNS)
FLOOR_STATS_SQL = """
    max(bid_floor) AS image_bid_floor_dt_max, min(bid_floor) AS image_bid_floor_dt_min,
    avg(bid_floor) AS image_bid_floor_dt_mean, stddev_samp(bid_floor) AS image_bid_floor_dt_std"""
_TIME_STATS_SQL = """
    stddev_samp(bid_dt_seconds) AS image_bid_dt_seconds_dt_std,
    max(bid_dt_seconds) - min(bid_dt_seconds) AS image_bid_dt_seconds_dt_span"""
CREATIVE_STATS_SQL = f"count(*) AS image_dt_count, {_CREATIVE_COUNTS_SQL}, {FLOOR_STATS_SQL}, {_TIME_STATS_SQL}"


def creative_day_distinct_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the impression count and 15 exact distinct counts per creative and day."""
    return group_stats(
        _read_feature_inputs(spark, sf_dir),
        _with_log_name_key(CREATIVE_DAY, measures={}),
    )


CREATIVE_DAY_DISTINCT_COUNTS_SQL = f"""{ROW_SETS_SQL}
SELECT log_name, creative_image_md5, dt, count(*) AS image_dt_count, {_CREATIVE_COUNTS_SQL}
FROM logs WHERE creative_image_md5 IS NOT NULL GROUP BY ALL
"""


def creative_day_floor_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the count, min, max, mean and stddev of the bid floor per creative and day."""
    measures = {BID_FLOOR: ("count", "max", "min", "mean", "std")}
    spec = _with_log_name_key(
        CREATIVE_DAY, row_count=None, distinct=(), measures=measures
    )
    stats_df = group_stats(_read_feature_inputs(spark, sf_dir), spec)
    return stats_df.withColumnRenamed(
        spec.measure_names[BID_FLOOR, "count"], "floor_count"
    )


CREATIVE_DAY_FLOOR_STATS_SQL = f"""{ROW_SETS_SQL}
SELECT log_name, creative_image_md5, dt, count(bid_floor) AS floor_count, {FLOOR_STATS_SQL}
FROM logs WHERE creative_image_md5 IS NOT NULL GROUP BY ALL
"""


def creative_day_time_spread(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the min, max, stddev and range of the UTC second of day per creative and day."""
    measures = {SECOND_OF_DAY: ("max", "min", "std", "span")}
    spec = _with_log_name_key(
        CREATIVE_DAY, row_count=None, distinct=(), measures=measures
    )
    return group_stats(_read_feature_inputs(spark, sf_dir), spec)


CREATIVE_DAY_TIME_SPREAD_SQL = f"""{ROW_SETS_SQL}
SELECT log_name, creative_image_md5, dt, max(bid_dt_seconds) AS image_bid_dt_seconds_dt_max,
    min(bid_dt_seconds) AS image_bid_dt_seconds_dt_min, {_TIME_STATS_SQL}
FROM logs WHERE creative_image_md5 IS NOT NULL GROUP BY ALL
"""


def day_distinct_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count distinct network types, regions, device makes, models, OSes and OS versions per day."""
    return group_stats(
        _read_feature_inputs(spark, sf_dir),
        _with_log_name_key(WHOLE_DAY, row_count="row_count"),
    )


DAY_DISTINCT_COUNTS_SQL = f"""{ROW_SETS_SQL}
SELECT log_name, dt, count(*) AS row_count, {_DAY_COUNTS_SQL} FROM logs GROUP BY ALL
"""


def user_day_distinct_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count distinct network types, regions and device attributes per user and day."""
    return group_stats(
        _read_feature_inputs(spark, sf_dir),
        _with_log_name_key(USER_DAY, row_count="row_count"),
    )


USER_DAY_DISTINCT_COUNTS_SQL = f"""{ROW_SETS_SQL}
SELECT log_name, uid, dt, count(*) AS row_count, {USER_COUNTS_SQL} FROM logs GROUP BY ALL
"""


def time_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Derive the UTC timestamp, hour, minute, second and second of day from each bid time."""
    return with_clock_features(union_with_source(read_logs(spark, sf_dir))).select(
        LOG_NAME,
        BID_ID,
        DAY,
        epoch_to_timestamp(BID_TIME).alias("bid_dt"),
        BID_HOUR,
        minute_of_hour(BID_TIME).alias("bid_minute"),
        second_of_minute(BID_TIME).alias("bid_second"),
        SECOND_OF_DAY,
    )


CLOCK_FEATURES_SQL = f"""{ROW_SETS_SQL}
SELECT log_name, bid_id, dt, make_timestamp(bid_time * 1000000) AS bid_dt,
    hour(bid_dt)::INT AS bid_hour, minute(bid_dt)::INT AS bid_minute,
    second(bid_dt)::INT AS bid_second, bid_dt_seconds
FROM logs
"""


def target_rows_with_group_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join target impressions to creative, user and day aggregates of the unfiltered log."""
    df = _read_feature_inputs(spark, sf_dir)
    specs = [
        _with_log_name_key(CREATIVE_DAY, distinct=(), measures={BID_FLOOR: ("mean",)}),
        _with_log_name_key(USER_DAY, distinct=("net_type", "region_id")),
        _with_log_name_key(WHOLE_DAY, distinct=("region_id",)),
    ]
    targets_df = filter_target_creatives(df, read_template_table(spark, sf_dir))
    stats = materialize_group_stats(df, specs)
    return join_group_stats(targets_df.select(LOG_NAME, *ROW_IDENTITY), stats)


TARGET_ROWS_WITH_GROUP_STATS_SQL = f"""{ROW_SETS_SQL}
SELECT log_name, bid_id, dt, uid, creative_image_md5,
    count(*) OVER creative AS image_dt_count,
    avg(bid_floor) OVER creative AS image_bid_floor_dt_mean,
    count(DISTINCT net_type) OVER person AS uid_net_type_dt_nunique,
    count(DISTINCT region_id) OVER person AS uid_region_id_dt_nunique,
    count(DISTINCT region_id) OVER (PARTITION BY log_name, dt) AS region_id_dt_nunique
FROM logs
WINDOW creative AS (PARTITION BY log_name, creative_image_md5, dt),
    person AS (PARTITION BY log_name, uid, dt)
QUALIFY is_target
"""


def build_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Prepare both logs, run the feature job on the prepared tables and return its output."""
    workspace = Workspace.new(spark, "features")
    prepare_logs(read_logs(spark, sf_dir), workspace)
    return union_with_source(build_features_from_prepared(spark, workspace)).select(
        LOG_NAME, *ROW_IDENTITY, LABEL, *CATEGORICAL_FEATURES, *NUMERIC_FEATURES
    )


FEATURE_TABLE_SQL = f"""{ROW_SETS_SQL}, coded AS (
    SELECT * REPLACE (
            uid::BIGINT AS uid,
            {sql_list("dense_rank() OVER (ORDER BY {c}) - 1 AS {c}", ENCODED_COLUMNS)}),
        (bid_dt_seconds // 3600)::INT AS bid_hour
    FROM logs
), features AS (
    SELECT * FROM coded
    LEFT JOIN (
        SELECT log_name, creative_image_md5, dt, {CREATIVE_STATS_SQL} FROM coded GROUP BY ALL
    ) USING (log_name, creative_image_md5, dt)
    JOIN (SELECT log_name, dt, {_DAY_COUNTS_SQL} FROM coded GROUP BY ALL) USING (log_name, dt)
    JOIN (SELECT log_name, uid, dt, {USER_COUNTS_SQL} FROM coded GROUP BY ALL)
        USING (log_name, uid, dt)
), training_features AS (
    SELECT * FROM features WHERE log_name = 'labelled' AND dt <> '{DEFAULTS.validation_day}'
), candidate_features AS (
    SELECT * FROM features WHERE log_name = 'scoring' AND is_target
)"""

BUILD_FEATURES_SQL = f"""{FEATURE_TABLE_SQL}
SELECT log_name, bid_id, dt, uid, creative_image_md5, click,
    {", ".join(CATEGORICAL_FEATURES + NUMERIC_FEATURES)}
FROM features
"""


def feature_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the drift of each numeric feature between training rows and scoring candidates."""
    scoring_df = read_log(spark, sf_dir, SCORING)
    templates_df = read_template_table(spark, sf_dir)
    # Every group is keyed by day, so the validation day can be filtered out before aggregating.
    training_df, candidates_df = run_parallel(
        spark,
        lambda: derive_features(read_training_rows(spark, sf_dir), LABELLED),
        lambda: derive_features(scoring_df, SCORING, templates=templates_df),
    )
    return measure_drift(training_df, candidates_df, NUMERIC_FEATURES)


_DRIFT_OF_FEATURE_SQL = """
SELECT '{c}' AS feature, count(*) - count({c}) AS train_missing,
    (SELECT count(*) - count({c}) FROM candidate_features) AS scoring_missing,
    avg({c}) AS train_mean, (SELECT avg({c}) FROM candidate_features) AS scoring_mean,
    stddev_samp({c}) AS train_std, min({c}) < max({c}) AS varies
FROM training_features"""

FEATURE_DRIFT_SQL = f"""{FEATURE_TABLE_SQL}
SELECT * EXCLUDE (varies),
    CASE WHEN varies THEN (scoring_mean - train_mean) / train_std END AS shift
FROM ({sql_list(_DRIFT_OF_FEATURE_SQL, NUMERIC_FEATURES, " UNION ALL ")})
"""
