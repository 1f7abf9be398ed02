"""Data quality reports: invalid rows, late data, coverage, numeric types and unseen categories."""

from pyspark.sql import DataFrame, SparkSession

from clickrank.operators.audit import count_bad_rows, measure_day_lag, measure_unseen
from clickrank.operators.columns import clean_devices, require_schema
from clickrank.operators.narrowing import downcast_columns, profile_numbers
from clickrank.operators.targets import measure_coverage
from clickrank.queries.inputs import (
    ROW_SETS_SQL,
    union_per_log,
    read_candidates,
    sql_melt,
)
from clickrank.runtime.parallel import parallel_map
from clickrank.runtime.reports import create_report_df
from clickrank.runtime.scratch import new_scratch_path
from clickrank.schema import (
    CATEGORICAL_FEATURES,
    LABELLED,
    LOG_NAMES,
    LOG_SCHEMAS,
    SCORING,
)
from clickrank.settings import DEFAULTS
from clickrank.sources.stages import write_stage
from clickrank.sources.tables import log_path, read_log, read_template_table


def check_raw_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate both log schemas, then count invalid and low-quality rows per day."""
    for name, expected_schema in LOG_SCHEMAS.items():
        actual_schema = spark.read.parquet(log_path(sf_dir, name)).schema
        require_schema(actual_schema, expected_schema, f"The {name} log")
    return union_per_log(spark, sf_dir, count_bad_rows)


CHECK_RAW_LOGS_SQL = f"""{ROW_SETS_SQL}
SELECT log_name, dt, count(*) AS row_count,
    count(*) FILTER (TRY_CAST(uid AS BIGINT) IS NULL OR NOT regexp_full_match(uid, '[0-9]+'))
        AS bad_uid,
    count(*) FILTER (log_name = 'labelled' AND coalesce(click, -1) NOT IN (0, 1)) AS bad_label,
    count(*) FILTER (creative_image_md5 IS NULL) AS null_creative,
    count(*) FILTER (NOT regexp_full_match(creative_image_md5, '[0-9a-f]{{32}}')) AS odd_creative,
    count(*) FILTER (bid_floor IS NULL) AS missing_floor,
    count(*) FILTER (master_id IS NULL OR plan_id IS NULL OR campaign_id IS NULL
        OR agent_id IS NULL OR net_type IS NULL OR region_id IS NULL OR os IS NULL)
        AS missing_category,
    count(*) - count(DISTINCT bid_id) AS repeated_ids,
    bad_uid = 0 AND bad_label = 0 AS usable
FROM logs GROUP BY log_name, dt
"""


def partition_day_lag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each day's rows by the lag between bid date and partition date.

    Reveals late-arriving data and day boundary offsets.
    """
    return union_per_log(spark, sf_dir, measure_day_lag)


FOLDER_DAY_LAG_SQL = f"""{ROW_SETS_SQL}
SELECT log_name, dt, dt::DATE - make_timestamp(bid_time * 1000000)::DATE AS lag_days,
    count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY log_name, dt) AS day_share,
    min(bid_time) AS first_bid_time, max(bid_time) AS last_bid_time
FROM logs GROUP BY log_name, dt, lag_days
"""


def target_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report training, validation and candidate coverage per target and scoring day."""
    return measure_coverage(
        read_log(spark, sf_dir, LABELLED),
        read_log(spark, sf_dir, SCORING),
        read_template_table(spark, sf_dir),
        DEFAULTS.validation_day,
        DEFAULTS.scoring_days,
        DEFAULTS.audience_size,
    )


TARGET_COVERAGE_SQL = f"""{ROW_SETS_SQL}, wanted AS (
    SELECT DISTINCT creative_image_md5 AS creative, unnest({list(DEFAULTS.scoring_days)}) AS day
    FROM target_templates
)
SELECT *, greatest(10 - candidate_rows, 0)::INT AS open_places FROM (
    SELECT creative AS creative_image_md5, day AS dt,
        EXISTS (FROM target_templates t WHERE t.creative_image_md5 = creative AND t.dt = day)
            AS in_template,
        (SELECT count(*) FROM training t WHERE t.creative_image_md5 = creative) AS train_rows,
        (SELECT count(*) FROM training t WHERE t.creative_image_md5 = creative AND click = 1)
            AS train_clicks,
        (SELECT count(*) FROM validation t WHERE t.creative_image_md5 = creative)
            AS validation_rows,
        (SELECT count(*) FROM validation t WHERE t.creative_image_md5 = creative AND click = 1)
            AS validation_clicks,
        (SELECT count(*) FROM scoring t WHERE t.creative_image_md5 = creative AND t.dt = day)
            AS candidate_rows,
        (SELECT count(DISTINCT uid) FROM scoring t
            WHERE t.creative_image_md5 = creative AND t.dt = day) AS candidate_users
    FROM wanted)
"""


def narrow_numeric_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each log with its numeric columns downcast, and report their ranges and types."""
    output_dir = new_scratch_path(spark, "narrow-logs")

    def downcast_log(name: str) -> list[dict]:
        log = read_log(spark, sf_dir, name)
        ranges = profile_numbers(log).ranges
        write_stage(
            downcast_columns(log, ranges), f"{output_dir}/{name}", partition_by=()
        )
        return [
            {
                "log_name": name,
                "column_name": column.name,
                "min_integer" if column.is_integer else "min_float": column.minimum,
                "max_integer" if column.is_integer else "max_float": column.maximum,
                "narrow_type": column.narrow_type,
            }
            for column in ranges
        ]

    return create_report_df(
        spark,
        (row for rows in parallel_map(spark, downcast_log, LOG_NAMES) for row in rows),
        "log_name string, column_name string, min_integer long, max_integer long, "
        "min_float double, max_float double, narrow_type string",
    )


_INTEGER_RANGE_SQL = """
    SELECT '{log}' AS log_name, '{c}' AS column_name, '{kind}' AS stored_type, count(*) AS n,
        min({c})::BIGINT AS min_integer, max({c})::BIGINT AS max_integer
    FROM {log}_log"""

_FLOAT_RANGE_SQL = """
    SELECT '{log}' AS log_name, '{c}' AS column_name, '{kind}' AS stored_type, count(*) AS n,
        min({c}) FILTER (NOT isnan({c})) AS min_float, max({c}) FILTER (NOT isnan({c})) AS max_float
    FROM {log}_log"""

_RANGES_SQL = " UNION ALL BY NAME ".join(
    (
        _FLOAT_RANGE_SQL
        if field.dataType.simpleString() == "double"
        else _INTEGER_RANGE_SQL
    ).format(log=log, c=field.name, kind=field.dataType.simpleString())
    for log, schema in LOG_SCHEMAS.items()
    for field in schema
    if field.dataType.simpleString() != "string"
)

_NARROW_TYPES_SQL = f"""
SELECT *, CASE
    WHEN min_integer > -128 AND max_integer < 127 THEN 'tinyint'
    WHEN min_integer > -32768 AND max_integer < 32767 THEN 'smallint'
    WHEN min_integer > -2147483648 AND max_integer < 2147483647 THEN 'int'
    WHEN min_integer IS NOT NULL THEN 'bigint'
    WHEN greatest(-min_float, max_float) < 3.4028234663852886e38 THEN 'float'
    ELSE stored_type END AS narrow_type
FROM ({_RANGES_SQL})
"""

NARROW_NUMERIC_TYPES_SQL = (
    f"SELECT * EXCLUDE (stored_type, n) FROM ({_NARROW_TYPES_SQL})"
)


def narrowing_savings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the size in bytes of each log's numeric columns before and after downcasting."""

    def compute_savings(name: str) -> dict:
        profile = profile_numbers(read_log(spark, sf_dir, name))
        return {
            "log_name": name,
            "row_count": profile.row_count,
            "bytes_before": profile.bytes_before,
            "bytes_after": profile.bytes_after,
            "percent_saved": profile.percent_saved,
        }

    return create_report_df(
        spark,
        parallel_map(spark, compute_savings, LOG_NAMES),
        "log_name string, row_count long, bytes_before long, bytes_after long, "
        "percent_saved double",
    )


_WIDTH_SQL = (
    "CASE {} WHEN 'tinyint' THEN 1 WHEN 'smallint' THEN 2 WHEN 'int' THEN 4 WHEN 'float' THEN 4 "
    "ELSE 8 END"
)

NARROWING_SAVINGS_SQL = f"""
SELECT log_name, n AS row_count,
    (n * sum({_WIDTH_SQL.format("stored_type")}))::BIGINT AS bytes_before,
    (n * sum({_WIDTH_SQL.format("narrow_type")}))::BIGINT AS bytes_after,
    100 * (bytes_before - bytes_after) / nullif(bytes_before, 0) AS percent_saved
FROM ({_NARROW_TYPES_SQL}) GROUP BY log_name, n
"""


def unseen_category_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the rate of candidate categories unseen in the labelled log, per day and feature."""
    candidates = clean_devices(read_candidates(spark, sf_dir))
    history = clean_devices(read_log(spark, sf_dir, LABELLED))
    return measure_unseen(candidates, history, CATEGORICAL_FEATURES)


UNSEEN_CATEGORY_RATES_SQL = f"""{ROW_SETS_SQL}
SELECT dt, column_name, count(*) AS row_count, count(*) - count(known) AS unseen_rows,
    count(DISTINCT value) AS value_count,
    count(DISTINCT value) FILTER (known IS NULL) AS unseen_values,
    unseen_rows / row_count AS unseen_share
FROM {sql_melt("candidates", CATEGORICAL_FEATURES, "dt")}
LEFT JOIN (SELECT DISTINCT * FROM {sql_melt("labelled", CATEGORICAL_FEATURES, "true AS known")})
    USING (column_name, value)
GROUP BY dt, column_name
"""
