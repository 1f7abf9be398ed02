"""Size thresholds used to select an execution strategy. They never affect results.

All are Spark session configs, so they can be tuned to the cluster's executor memory.
"""

from pyspark.sql import SparkSession

BROADCAST_BYTES_CONF = "spark.clickrank.broadcastBytes"
GROUP_ROWS_CONF = "spark.clickrank.groupRows"
FIT_ROWS_PER_CORE_CONF = "spark.clickrank.fitRowsPerCore"


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(128 * 1024 * 1024)))


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key in a single task. Larger groups are split."""
    return int(spark.conf.get(GROUP_ROWS_CONF, "200000"))


def get_max_concurrent_fits(spark: SparkSession, rows_per_fit: int) -> int:
    """Return how many models can train concurrently with their data held in executor memory."""
    row_capacity = (
        int(spark.conf.get(FIT_ROWS_PER_CORE_CONF, "500000"))
        * spark.sparkContext.defaultParallelism
    )
    return max(1, row_capacity // max(1, rows_per_fit))
