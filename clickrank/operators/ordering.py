"""Row numbering and ranking within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickrank.functions import ColumnOrName
from clickrank.runtime.scratch import store
from clickrank.schema import RANK

_SLICE_ID = "_slice"

# For k up to this threshold, Spark keeps only each group's top k rows per task before the shuffle.
_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


def ranking_order(score_col: str, *tiebreak: str) -> list[Column]:
    """Return the ranking sort order: score descending with nulls last, then ``tiebreak``."""
    return [F.desc_nulls_last(score_col), *map(F.asc, tiebreak)]


def sort_with_salt(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Sort like ``orderBy``, but spread long runs of tied rows across partitions.

    The input partition ID is the salt that splits ties. The partition count is set explicitly;
    otherwise Spark would coalesce the partitions again because tied rows compress so well.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = df.withColumn("_source", F.spark_partition_id())
    partitioned_df = salted_df.repartitionByRange(num_partitions, *order_by, "_source")
    return partitioned_df.drop("_source").sortWithinPartitions(*order_by)


def cluster_within_partitions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Cluster rows by key within each partition, without a shuffle.

    This improves compression of their shared values in files and in later shuffles.
    """
    return df.sortWithinPartitions(F.hash(*keys))


def add_row_numbers(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    name: str = RANK,
    start: int = 1,
    may_tie: bool = True,
) -> DataFrame:
    """Assign unique, consecutive row numbers from ``start`` per group, sorted by ``order_by``.

    Equivalent to ``row_number``, but without sending a whole group to one task. Rows are globally
    sorted and materialized with their position in the partition. The row number is that position
    plus the group's row count in preceding partitions.

    Set ``may_tie`` to False if ``order_by`` is unique within a group, to let Spark size the
    partitions.
    """
    sort_keys = [*group_keys, *order_by]
    sorted_df = sort_with_salt(df, sort_keys) if may_tie else df.orderBy(*sort_keys)
    position_columns = {
        _SLICE_ID: F.spark_partition_id(),
        "_position": F.monotonically_increasing_id(),
    }
    indexed_df = store(sorted_df.withColumns(position_columns), "sorted-rows")
    partition_stats_df = indexed_df.groupBy(*group_keys, _SLICE_ID).agg(
        F.count("*").alias("_rows"), F.min("_position").alias("_first")
    )
    preceding_rows = F.sum("_rows").over(
        Window.partitionBy(*group_keys).orderBy(_SLICE_ID)
    ) - F.col("_rows")
    # A struct join key makes the join null-safe for groups with a null key.
    join_key = F.struct(*group_keys, _SLICE_ID).alias("_run")
    offsets_df = partition_stats_df.select(
        join_key, (preceding_rows - F.col("_first") + start).alias("_shift")
    )
    # Spark picks the join strategy from the materialized size. Each join key covers at most one
    # partition of rows, so a shuffle join has no hot keys.
    joined_df = indexed_df.select("*", join_key).join(
        store(offsets_df, "slice-offsets"), "_run"
    )
    return joined_df.select(
        *df.columns, (F.col("_position") + F.col("_shift")).alias(name)
    )


def top_k(
    df: DataFrame, group_keys: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return up to the first ``k`` rows per group by ``order_by``, with a 1-based ``rank``."""
    if k <= int(df.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_CONF)):
        row_number = F.row_number().over(
            Window.partitionBy(*group_keys).orderBy(*order_by)
        )
        return df.withColumn(RANK, row_number).filter(F.col(RANK) <= k)
    top_k_df = add_row_numbers(df, group_keys, order_by).filter(F.col(RANK) <= k)
    return top_k_df.withColumn(RANK, F.col(RANK).cast("int"))
