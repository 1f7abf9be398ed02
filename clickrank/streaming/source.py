"""Streaming file source for impression logs."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from clickrank.runtime import files
from clickrank.schema import LOG_SCHEMAS

# Cap the micro-batch size to limit the work lost on failure while processing a backlog.
MAX_BATCH_BYTES = 256 * 1024**3


def read_log_stream(
    spark: SparkSession,
    path: str,
    log_name: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read a directory of Parquet files, or a single file, at ``path`` as a stream."""
    if files.is_file(spark, path):
        # Spark treats a plain path as a directory, but a glob can match a single file.
        parent_dir, filename = posixpath.split(path)
        path = posixpath.join(parent_dir, f"{{{filename}}}")
    reader = spark.readStream.schema(LOG_SCHEMAS[log_name])
    return reader.option("maxBytesPerTrigger", max_batch_bytes).parquet(path)
