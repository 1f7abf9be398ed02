"""Join a log to lookup tables with one row per key: group statistics, histories, target lists.

These tables grow with the data, so their size is estimated first. Small tables are broadcast.
Large tables use a sort-merge join with the log's hot keys salted.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickrank.operators.skew import SALT, SPLITS, HotKeys, find_hot_keys, key_hash
from clickrank.runtime import limits
from clickrank.schema import CREATIVE

# Memory used by a row in a join's hash table, excluding string data.
BYTES_PER_ROW = 48
BYTES_PER_FIELD = 8


def estimate_broadcast_bytes(table: DataFrame) -> Column:
    """Return an aggregate expression estimating the in-memory broadcast size of ``table``."""
    fixed_bytes = F.lit(BYTES_PER_ROW + BYTES_PER_FIELD * len(table.columns))
    string_bytes = [
        F.zeroifnull(F.octet_length(name))
        for name, dtype in table.dtypes
        if dtype == "string"
    ]
    return F.zeroifnull(F.sum(sum(string_bytes, fixed_bytes)))


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether ``table`` is within the broadcast threshold. Triggers a scan of the table."""
    return table.agg(estimate_broadcast_bytes(table)).first()[
        0
    ] <= limits.get_broadcast_threshold(table.sparkSession)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    hot: HotKeys | None,
    how: str = "left",
) -> DataFrame:
    """Perform a sort-merge join, salting hot keys to spread their rows across tasks.

    ``how`` can be any join type that does not keep unmatched rows from ``table``.
    """
    if hot is not None:
        rows = hot.with_salt(rows)
        table = hot.with_every_salt(table)
        keys = [*keys, SALT]
    # Without the hint, Spark would use the compressed file size and might still broadcast.
    return rows.join(table.hint("merge"), list(keys), how).drop(SPLITS, SALT)


@dataclass(frozen=True)
class Lookup:
    """A lookup table and the join strategy chosen for its estimated size."""

    table: DataFrame
    keys: tuple[str, ...]
    is_small: bool
    hot: HotKeys | None

    @classmethod
    def plan(cls, rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Plan the join, detecting hot keys in ``rows`` if ``table`` is too large to broadcast.

        This scans ``table`` once, so it should be materialized or cheap to compute.
        """
        is_small = fits_broadcast(table)
        hot = None if is_small else find_hot_keys(rows, key_hash(keys))
        return cls(table, tuple(keys), is_small, hot)

    @classmethod
    def for_hot_keys(
        cls, hot: HotKeys | None, table: DataFrame, keys: Sequence[str]
    ) -> "Lookup":
        """Plan the join like ``plan``, using precomputed hot keys."""
        return cls(table, tuple(keys), fits_broadcast(table), hot)

    def join(self, rows: DataFrame, how: str = "left") -> DataFrame:
        """Join ``rows`` to the lookup table. Null join keys never match."""
        if self.is_small:
            return rows.join(F.broadcast(self.table), list(self.keys), how)
        return salted_join(rows, self.table, self.keys, self.hot, how)


def look_up(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to ``table`` on ``keys``, choosing the strategy by estimated table size."""
    return Lookup.plan(rows, table, keys).join(rows, how)


def filter_target_creatives(rows: DataFrame, templates: DataFrame) -> DataFrame:
    """Keep rows whose creative appears in ``templates``, regardless of day."""
    return look_up(rows, templates.select(CREATIVE), [CREATIVE], "left_semi")
