"""Input datasets shared across queries, as DataFrames and as SQL CTEs."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from clickrank.operators.audiences import score_by_bid
from clickrank.operators.columns import union_with_source
from clickrank.operators.lookup import filter_target_creatives
from clickrank.operators.sampling import select_training_rows, select_validation_rows
from clickrank.schema import DEVICE_NAME_COLUMNS, LABELLED, PLACEMENT_COLUMNS, SCORING
from clickrank.settings import DEFAULTS
from clickrank.sources.tables import read_log, read_logs, read_template_table


def union_per_log(
    spark: SparkSession, sf_dir: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to each log and union the results, adding a ``log_name`` column."""
    return union_with_source(
        {name: transform(df) for name, df in read_logs(spark, sf_dir).items()}
    )


def read_training_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the labelled log, excluding the validation day."""
    return select_training_rows(
        read_log(spark, sf_dir, LABELLED), DEFAULTS.validation_day
    )


def read_validation_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the target impressions for the validation day, using the bid as ``score``."""
    labelled_df = read_log(spark, sf_dir, LABELLED)
    templates_df = read_template_table(spark, sf_dir)
    return score_by_bid(
        select_validation_rows(labelled_df, templates_df, DEFAULTS.validation_day)
    )


def read_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the scoring log, filtered to target creatives."""
    return filter_target_creatives(
        read_log(spark, sf_dir, SCORING), read_template_table(spark, sf_dir)
    )


def sql_list(template: str, columns: Iterable[str], separator: str = ", ") -> str:
    """Substitute each column for ``{c}`` in ``template`` and join with ``separator``."""
    return separator.join(template.format(c=column) for column in columns)


def sql_melt(table: str, columns: Iterable[str], id_columns: str) -> str:
    """Build a subquery that unpivots ``columns`` into ``(id_columns, column_name, value)`` rows."""
    select_template = (
        f"SELECT {id_columns}, '{{c}}' AS column_name, coalesce({{c}}::VARCHAR, 'None') AS value "
        f"FROM {table}"
    )
    return f"({sql_list(select_template, columns, ' UNION ALL ')})"


# DuckDB uppercases one character at a time, so replace the sharp s (U+00DF) with SS explicitly.
CLEAN_NAME_SQL = "replace(replace(upper(replace({c}, 'ß', 'SS')), ' ', ''), '_', '')"

ROW_SETS_SQL = f"""
WITH raw_logs AS (
    SELECT 'labelled' AS log_name, * FROM labelled_log
    UNION ALL BY NAME
    SELECT 'scoring' AS log_name, * FROM scoring_log
), logs AS (
    SELECT * REPLACE (
            {sql_list(CLEAN_NAME_SQL + " AS {c}", DEVICE_NAME_COLUMNS)},
            {sql_list("coalesce({c}, 'None') AS {c}", [*PLACEMENT_COLUMNS, "osv"])},
            if(isnan(bid_floor), NULL, bid_floor) AS bid_floor),
        if(isnan(bid), NULL, bid) AS score,
        ((bid_time % 86400 + 86400) % 86400)::INT AS bid_dt_seconds,
        coalesce(creative_image_md5 IN (SELECT creative_image_md5 FROM target_templates), false)
            AS is_target
    FROM raw_logs
), labelled AS (
    SELECT * FROM logs WHERE log_name = 'labelled'
), scoring AS (
    SELECT * FROM logs WHERE log_name = 'scoring'
), training AS (
    SELECT * FROM labelled WHERE dt <> '{DEFAULTS.validation_day}'
), validation AS (
    SELECT * FROM labelled WHERE dt = '{DEFAULTS.validation_day}' AND is_target
), candidates AS (
    SELECT * FROM scoring WHERE is_target
)"""
