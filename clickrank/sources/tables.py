"""Readers for input tables, stored as ``<name>.parquet`` files or directories in one directory."""

from pyspark.sql import DataFrame, SparkSession

from clickrank.schema import LOG_NAMES, LOG_SCHEMAS, TEMPLATE_SCHEMA


def log_path(input_dir: str, log_name: str) -> str:
    """Return the path of the labelled or scoring log."""
    return f"{input_dir}/{log_name}_log.parquet"


def read_log(spark: SparkSession, input_dir: str, log_name: str) -> DataFrame:
    """Read the labelled or scoring log with its declared schema."""
    return spark.read.schema(LOG_SCHEMAS[log_name]).parquet(
        log_path(input_dir, log_name)
    )


def read_logs(spark: SparkSession, input_dir: str) -> dict[str, DataFrame]:
    """Read both logs, keyed by log name."""
    return {name: read_log(spark, input_dir, name) for name in LOG_NAMES}


def read_template_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all target templates, one row per template line."""
    return spark.read.schema(TEMPLATE_SCHEMA).parquet(
        f"{input_dir}/target_templates.parquet"
    )
