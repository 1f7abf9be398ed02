"""Spark performance tuning for wide log tables. These settings do not affect results."""

import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

WIDE_ROW_SETTINGS = {
    # Keep one writer open per day partition so that tasks need not sort by day before writing.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # Logs take about 10x their file size in memory, so sorting larger partitions would spill.
    "spark.sql.files.maxPartitionBytes": "32m",
    # The 4 MB default causes skew: some tasks get only tiny files and a few get nearly all rows.
    "spark.sql.files.openCostInBytes": "256k",
    # A row group is read by one task, so large ones would leave the other splits of a file empty.
    "parquet.block.size": str(4 * 1024 * 1024),
    # Whole-stage codegen emits one method. With more fields, it is JIT-compiled late or never.
    "spark.sql.codegen.maxFields": "32",
    # Feature tables are about 20% smaller than with Snappy and no slower to write.
    "spark.sql.parquet.compression.codec": "zstd",
}

_lock = threading.Lock()
_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


@contextmanager
def tuned_for_wide_rows(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any ``WIDE_ROW_SETTINGS`` that are not already set on the session.

    Contexts may be nested or overlap across threads. The last one to exit restores the config.
    """
    with _lock:
        managed_keys = [
            key
            for key in WIDE_ROW_SETTINGS
            if _ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            spark.conf.set(key, WIDE_ROW_SETTINGS[key])
            _ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _lock:
            for key in managed_keys:
                _ref_counts[spark, key] -= 1
                if not _ref_counts[spark, key]:
                    del _ref_counts[spark, key]
                    spark.conf.unset(key)
