"""Daily reach job: estimate distinct users per creative without rescanning earlier logs."""

from pyspark.sql import DataFrame

from clickrank.operators.sketches import estimate_reach, build_reach_sketches
from clickrank.sources.stages import read_stage, replace_partitions


def update_reach(log: DataFrame, path: str) -> DataFrame:
    """Write user sketches for each day in ``log`` and estimate reach across all stored days.

    ``log`` must contain complete days. Their partitions are overwritten; others are preserved.
    """
    replace_partitions(build_reach_sketches(log), path)
    return estimate_reach(read_stage(log.sparkSession, path))
