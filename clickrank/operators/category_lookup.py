"""Join multiple categorical columns to a lookup table keyed by ``(column_name, value)``.

Low-cardinality columns share one broadcast, which Spark builds once. Frequent values of
high-cardinality columns, such as impression ids, share another. Only rows with a rare value are
shuffled.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickrank.functions import quoted, quoted_columns
from clickrank.functions.hashing import fingerprint
from clickrank.functions.text import as_category
from clickrank.operators.columns import melt_categories
from clickrank.operators.lookup import salted_join, estimate_broadcast_bytes
from clickrank.operators.skew import find_hot_keys, key_hash
from clickrank.runtime import limits
from clickrank.schema import COLUMN_NAME, VALUE

_ENTRY_KEY = [COLUMN_NAME, VALUE]
_PAYLOAD = "_payload"
_USES = "_uses"


def _found(name: str) -> str:
    return f"_{name}_found"


def _columns_to_broadcast(entries: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the columns whose entries fit in a single broadcast, smallest first."""
    sizes = dict.fromkeys(columns, 0)
    sizes.update(
        entries.groupBy(COLUMN_NAME).agg(estimate_broadcast_bytes(entries)).collect()
    )
    sorted_cols = sorted(columns, key=sizes.get)
    threshold = limits.get_broadcast_threshold(entries.sparkSession)
    cumulative_sizes = accumulate(sizes[name] for name in sorted_cols)
    return [
        name for name, total in zip(sorted_cols, cumulative_sizes) if total <= threshold
    ]


def _join_by_broadcast(
    rows: DataFrame, entries: DataFrame, columns: Sequence[str]
) -> DataFrame:
    # Include the column name in the join key so that every join reuses the same broadcast.
    lookup_df = F.broadcast(entries.select(F.concat_ws("=", *_ENTRY_KEY), _PAYLOAD))
    for name in columns:
        join_key = f"_{name}_key"
        condition = F.concat(F.lit(f"{name}="), as_category(name)) == F.col(join_key)
        rows = rows.join(lookup_df.toDF(join_key, _found(name)), condition, "left")
    return rows


def _join_one_by_shuffle(rows: DataFrame, entries: DataFrame, name: str) -> DataFrame:
    keyed = rows.withColumn("_category", as_category(name))
    table = entries.select(VALUE, _PAYLOAD).toDF("_category", _found(name))
    return salted_join(
        keyed, table, ["_category"], find_hot_keys(keyed, key_hash(["_category"]))
    )


def _join_multiple_by_shuffle(
    rows: DataFrame, entries: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Look up each distinct combination of ``columns``, so the wide rows are shuffled only once."""
    join_keys = ("_combination_high", "_combination_low")
    keyed = rows.withColumns(fingerprint(columns, join_keys))
    melted = melt_categories(
        keyed.select(*join_keys, *columns).distinct(), columns, join_keys
    )
    hot_keys = find_hot_keys(melt_categories(rows, columns), key_hash(_ENTRY_KEY))
    payloads = (
        F.max(F.when(F.col(COLUMN_NAME) == name, F.col(_PAYLOAD))).alias(_found(name))
        for name in columns
    )
    matched = salted_join(melted, entries, _ENTRY_KEY, hot_keys, "inner")
    table = matched.groupBy(*join_keys).agg(*payloads)
    return salted_join(
        keyed, table, join_keys, find_hot_keys(keyed, key_hash(join_keys))
    )


def _join_by_shuffle(
    rows: DataFrame, entries: DataFrame, columns: Sequence[str]
) -> DataFrame:
    if len(columns) == 1:
        return _join_one_by_shuffle(rows, entries, *columns)
    return _join_multiple_by_shuffle(rows, entries, columns)


def _frequent_entries(entries: DataFrame) -> DataFrame | None:
    """Return the entries in the top log2 frequency buckets that fit in a broadcast, or None."""
    repeated = entries.filter(F.col(_USES) > 1)
    bucket_expr = F.floor(F.log2(_USES))
    sizes = dict(
        repeated.groupBy(bucket_expr)
        .agg(estimate_broadcast_bytes(entries.drop(_USES)))
        .collect()
    )
    buckets = sorted(sizes, reverse=True)
    threshold = limits.get_broadcast_threshold(entries.sparkSession)
    cumulative_sizes = accumulate(sizes[bucket] for bucket in buckets)
    selected = [
        bucket for bucket, total in zip(buckets, cumulative_sizes) if total <= threshold
    ]
    return repeated.filter(bucket_expr >= selected[-1]) if selected else None


def _join_frequent_first(
    rows: DataFrame,
    frequent: DataFrame,
    entries: DataFrame,
    columns: Sequence[str],
    compact_rows: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Broadcast-join rows whose values are all in ``frequent``, and shuffle-join the rest.

    ``rows`` is scanned twice. ``compact_rows`` is applied to each row once, before any shuffle.
    """
    joined = _join_by_broadcast(rows, frequent, columns)
    all_matched = reduce(and_, (F.isnotnull(_found(name)) for name in columns))
    unmatched = joined.filter(~all_matched).select(*quoted_columns(rows))
    shuffled = _join_by_shuffle(compact_rows(unmatched), entries, columns)
    out_cols = [*quoted_columns(rows), *map(_found, columns)]
    return (
        compact_rows(joined.filter(all_matched))
        .select(*out_cols)
        .union(shuffled.select(*out_cols))
    )


def lookup_categories(
    rows: DataFrame,
    table: DataFrame,
    payload_col: str,
    outputs: Mapping[str, str],
    frequency: Column | None = None,
) -> DataFrame:
    """Look up the numeric ``payload_col`` for each category, or null if ``table`` has no match.

    ``outputs`` maps each input column to its output column, which may be the same column.
    ``frequency`` optionally gives the occurrence count of each entry in ``table``.
    It only affects which entries are broadcast.
    """

    def get_entries(columns: Sequence[str], *extra_cols: Column) -> DataFrame:
        filtered = table.filter(F.col(COLUMN_NAME).isin(*columns))
        return filtered.select(
            *_ENTRY_KEY, F.col(payload_col).alias(_PAYLOAD), *extra_cols
        )

    broadcast_cols = _columns_to_broadcast(get_entries(list(outputs)), list(outputs))
    shuffle_cols = [name for name in outputs if name not in broadcast_cols]
    pre_shuffle_cols = [
        name for name in broadcast_cols if shuffle_cols and outputs[name] == name
    ]
    post_shuffle_cols = [
        name for name in broadcast_cols if name not in pre_shuffle_cols
    ]

    def compact_rows(df: DataFrame) -> DataFrame:
        # Replace strings with their numeric payloads first to reduce shuffle size.
        if not pre_shuffle_cols:
            return df
        payloads = {name: F.col(_found(name)) for name in pre_shuffle_cols}
        replaced = _join_by_broadcast(
            df, get_entries(pre_shuffle_cols), pre_shuffle_cols
        ).withColumns(payloads)
        return replaced.select(*quoted_columns(df))

    joined, frequent = rows, None
    if shuffle_cols and frequency is not None:
        frequent = _frequent_entries(get_entries(shuffle_cols, frequency.alias(_USES)))
    if frequent is not None:
        joined = _join_frequent_first(
            rows, frequent, get_entries(shuffle_cols), shuffle_cols, compact_rows
        )
    elif shuffle_cols:
        joined = _join_by_shuffle(
            compact_rows(rows), get_entries(shuffle_cols), shuffle_cols
        )
    if post_shuffle_cols:
        joined = _join_by_broadcast(
            joined, get_entries(post_shuffle_cols), post_shuffle_cols
        )

    projection = {name: quoted(name) for name in rows.columns}
    for name, output in outputs.items():
        if name not in pre_shuffle_cols:
            projection[output] = F.col(_found(name)).alias(output)
    return joined.select(*projection.values())
