"""Queries that normalize device names and build, apply and extend vocabularies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.functions.text import normalize_text
from clickrank.incremental.deliveries import DELIVERY, days_in
from clickrank.incremental.vocabulary import VocabularyTable
from clickrank.operators.columns import clean_devices, melt_categories, union_all
from clickrank.operators.vocabulary import CODE, apply_vocabulary, build_vocabulary
from clickrank.queries.inputs import CLEAN_NAME_SQL, ROW_SETS_SQL, sql_list, sql_melt
from clickrank.runtime.scratch import new_scratch_path, store
from clickrank.schema import (
    BID_ID,
    COLUMN_NAME,
    DAY,
    DEVICE_NAME_COLUMNS,
    ENCODED_COLUMNS,
    LABELLED,
    SCORING,
    USER,
    VALUE,
)
from clickrank.sources.stages import write_stage
from clickrank.sources.tables import read_log, read_logs


def clean_device_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each raw device make and model to its normalized value, with row and variant counts."""
    melted_df = melt_categories(
        union_all(read_logs(spark, sf_dir).values()), DEVICE_NAME_COLUMNS
    )
    counts_df = melted_df.groupBy(COLUMN_NAME, F.col(VALUE).alias("raw_value")).agg(
        F.count("*").alias("row_count")
    )
    variants_df = store(
        counts_df.withColumn("clean_value", normalize_text("raw_value")), "spellings"
    )
    variant_counts_df = variants_df.groupBy(COLUMN_NAME, "clean_value").agg(
        F.count("*").alias("spellings")
    )
    return variants_df.join(variant_counts_df, [COLUMN_NAME, "clean_value"]).select(
        COLUMN_NAME, "raw_value", "clean_value", "row_count", "spellings"
    )


CLEAN_DEVICE_NAMES_SQL = f"""{ROW_SETS_SQL}
SELECT *, count(*) OVER (PARTITION BY column_name, clean_value) AS spellings FROM (
    SELECT column_name, value AS raw_value, {CLEAN_NAME_SQL.format(c="value")} AS clean_value,
        count(*) AS row_count
    FROM {sql_melt("raw_logs", DEVICE_NAME_COLUMNS, "dt")} GROUP BY column_name, value)
"""


def shared_vocabulary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build and write a vocabulary of dense, ordered codes shared by both logs."""
    logs = {name: clean_devices(df) for name, df in read_logs(spark, sf_dir).items()}
    vocabulary_df = build_vocabulary(logs, ENCODED_COLUMNS)
    return write_stage(
        vocabulary_df, new_scratch_path(spark, "vocabulary"), partition_by=()
    )


SHARED_VOCABULARY_SQL = f"""{ROW_SETS_SQL}
SELECT column_name, value, row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS code,
    count(*) FILTER (log_name = 'labelled') AS labelled_rows,
    count(*) FILTER (log_name = 'scoring') AS scoring_rows
FROM {sql_melt("logs", ENCODED_COLUMNS, "log_name")} GROUP BY column_name, value
"""


def encode_with_saved_vocabulary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode the scoring log with the labelled log's vocabulary; unseen values become null."""
    labelled_df = clean_devices(read_log(spark, sf_dir, LABELLED))
    vocabulary_df = build_vocabulary({LABELLED: labelled_df}, ENCODED_COLUMNS)
    saved_vocabulary_df = write_stage(
        vocabulary_df, new_scratch_path(spark, "vocabulary"), partition_by=()
    )
    scoring_df = clean_devices(read_log(spark, sf_dir, SCORING))
    df = scoring_df.select(BID_ID, DAY, USER, *ENCODED_COLUMNS)
    unseen_count = sum(F.isnull(name).cast("int") for name in ENCODED_COLUMNS)
    return apply_vocabulary(df, saved_vocabulary_df, ENCODED_COLUMNS).withColumn(
        "unseen_columns", unseen_count
    )


_CODE_JOIN_SQL = (
    "LEFT JOIN codes {c}_of ON {c}_of.column_name = '{c}' AND {c}_of.value = s.{c}"
)

ENCODE_WITH_SAVED_VOCABULARY_SQL = f"""{ROW_SETS_SQL}, codes AS (
    SELECT column_name, value,
        row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS code
    FROM {sql_melt("labelled", ENCODED_COLUMNS, "dt")} GROUP BY column_name, value
)
SELECT bid_id, dt, uid, {sql_list("{c}_of.code AS {c}", ENCODED_COLUMNS)},
    {sql_list("({c}_of.code IS NULL)::INT", ENCODED_COLUMNS, " + ")} AS unseen_columns
FROM scoring s {sql_list(_CODE_JOIN_SQL, ENCODED_COLUMNS, " ")}
"""


def extend_vocabulary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a vocabulary from the labelled log, then merge in each scoring day, oldest first."""
    table = VocabularyTable(spark, new_scratch_path(spark, "growing-vocabulary"))
    table.merge(read_log(spark, sf_dir, LABELLED), LABELLED)
    scoring_df = read_log(spark, sf_dir, SCORING)
    for day in days_in(scoring_df):
        table.merge(scoring_df.filter(F.col(DAY) == day), day)
    added_date = F.nullif(DELIVERY, F.lit(LABELLED)).alias("added_dt")
    return table.read().select(COLUMN_NAME, VALUE, CODE, added_date)


EXTEND_VOCABULARY_SQL = f"""{ROW_SETS_SQL}
SELECT column_name, value,
    row_number() OVER (PARTITION BY column_name ORDER BY added_dt NULLS FIRST, value) - 1 AS code,
    added_dt
FROM (
    SELECT column_name, value,
        CASE WHEN bool_and(log_name = 'scoring') THEN min(dt) END AS added_dt
    FROM {sql_melt("logs", ENCODED_COLUMNS, "log_name, dt")} GROUP BY column_name, value)
"""
