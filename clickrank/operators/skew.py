"""Detect hot keys, which have too many rows for one task, and salt them to mitigate skew.

Impression logs are always skewed: one creative, the anonymous user or a default device can each
hold a large share of all rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickrank.functions import quoted
from clickrank.runtime import limits

HOT_KEY = "_hot_key"
SPLITS = "_splits"
SALT = "_salt"

# Caps the size of the broadcast table. Any key beyond the cap has under 1/100,000 of the rows.
MAX_HOT_KEYS = 100_000

# Expected sample size for a key at the group limit. A key twice that size goes undetected with
# probability 1e-14.
SAMPLED_ROWS_AT_LIMIT = 100


def _row_hash(rows: DataFrame) -> Column:
    """Hash all columns of each row.

    Spark cannot hash maps or variants, so they are cast to strings. It also skips nulls, so null
    indicators are included.
    """
    columns = [
        (
            F.col(quoted(name)).cast("string")
            if "map<" in dtype or "variant" in dtype
            else quoted(name)
        )
        for name, dtype in rows.dtypes
    ]
    return F.xxhash64(*columns, *map(F.isnull, columns))


def key_hash(keys: Sequence[str]) -> Column:
    """Return a fixed-size hash of the key columns, independent of their integer width."""
    return F.xxhash64(*(F.col(key).cast("string") for key in keys))


@dataclass(frozen=True)
class HotKeys:
    """The values of ``key`` that exceed the group limit, with the split count for each.

    If the table is truncated, unlisted values default to the smallest listed split count.
    """

    key: Column
    table: DataFrame
    other_splits: int = 1

    def with_splits(self, rows: DataFrame) -> DataFrame:
        """Add the split count for each row's key."""
        joined_df = rows.join(
            F.broadcast(self.table), self.key == F.col(HOT_KEY), "left"
        )
        return joined_df.withColumn(
            SPLITS, F.coalesce(SPLITS, F.lit(self.other_splits))
        ).drop(HOT_KEY)

    def with_salt(self, rows: DataFrame) -> DataFrame:
        """Add the split count and a salt that assigns each row to a split.

        Salts are assigned round-robin, which spreads even duplicate rows within a partition. Rows
        are sorted deterministically first so that a retried task assigns the same salts.
        """
        sort_key = F.when(F.col(SPLITS) > 1, _row_hash(rows))
        sorted_df = self.with_splits(rows).sortWithinPartitions(sort_key)
        round_robin_index = (
            F.monotonically_increasing_id() % (1 << 33) + F.spark_partition_id()
        )
        return sorted_df.withColumn(SALT, F.pmod(round_robin_index, SPLITS))

    def with_every_salt(self, rows: DataFrame) -> DataFrame:
        """Replicate each row once per salt of its key, for the other side of a salted join."""
        salts = F.sequence(F.lit(0), F.col(SPLITS) - 1)
        return self.with_splits(rows).withColumn(SALT, F.explode(salts)).drop(SPLITS)


def find_hot_keys_of_each(
    rows: DataFrame, keys: Sequence[Column], most: int | None = None
) -> list[HotKeys | None]:
    """For each fixed-size key, return the values that exceed the group limit, or None.

    Scans ``rows`` once and estimates group sizes from a sample. The estimates only affect
    partitioning and never cause rows to be dropped. Only the ``most`` largest groups are listed
    (default: ``MAX_HOT_KEYS``).
    """
    spark = rows.sparkSession
    most = most or MAX_HOT_KEYS
    max_group_rows = limits.get_max_group_rows(spark)
    fraction = min(1.0, SAMPLED_ROWS_AT_LIMIT / max_group_rows)
    all_hot_keys = (
        rows.select(F.array(*keys).alias("keys"))
        .sample(fraction, seed=0)
        .select(F.posexplode("keys").alias("place", HOT_KEY))
        .groupBy("place", HOT_KEY)
        .agg(F.ceil(F.count("*") / (max_group_rows * fraction)).alias(SPLITS))
        .filter(F.col(SPLITS) > 1)
        .orderBy(F.desc(SPLITS))
        .limit(most)
        .toArrow()
    )
    other_splits = all_hot_keys[SPLITS][-1].as_py() if len(all_hot_keys) == most else 1

    def build_hot_keys(key_index: int, key: Column) -> HotKeys | None:
        key_table = all_hot_keys.filter(pc.field("place") == key_index).drop_columns(
            "place"
        )
        if not len(key_table) and other_splits == 1:
            return None
        return HotKeys(key, spark.createDataFrame(key_table), other_splits)

    return [build_hot_keys(key_index, key) for key_index, key in enumerate(keys)]


def find_hot_keys(
    rows: DataFrame, key: Column, most: int | None = None
) -> HotKeys | None:
    """Return the values of the fixed-size ``key`` that exceed the group limit, or None."""
    return find_hot_keys_of_each(rows, [key], most)[0]


def split_hot_groups(
    rows: DataFrame, hot_keys: HotKeys | None
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into groups known to be within the group limit and the remainder, if any."""
    if hot_keys is None:
        return rows, None
    if hot_keys.other_splits > 1:
        return rows.filter(F.lit(False)), rows
    annotated_df = hot_keys.with_splits(rows)
    is_hot = F.col(SPLITS) > 1
    return annotated_df.filter(~is_hot).drop(SPLITS), annotated_df.filter(is_hot).drop(
        SPLITS
    )
