"""Ordered target encoding of training rows, which avoids target leakage.

Rows are ordered by a seeded random permutation, and each row's click rate uses only the preceding
rows in its category. These are the ordered target statistics of Prokhorenkova et al.
(NeurIPS 2018).

A window per category would shuffle the table once per column and be heavily skewed: most rows
would go to the task holding the most common operating system. Instead, the permutation is split
into segments of bounded size, independent of the categories:

1. Count rows and clicks per segment and category.
2. Sum those counts over preceding segments.
3. Within each segment, continue the running totals row by row. This runs on Arrow batches and
   sorts only row indices; windows would re-sort the wide rows for each column.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegralType, StructField, StructType

from clickrank.functions.text import MISSING_CATEGORY, as_category
from clickrank.operators.click_rates import (
    CLICK_COUNT,
    PRIOR,
    ROW_COUNT,
    count_categories,
    with_rate,
)
from clickrank.operators.skew import HOT_KEY, SALT, SPLITS, find_hot_keys
from clickrank.runtime import limits
from clickrank.runtime.scratch import store
from clickrank.schema import BID_ID, COLUMN_NAME, LABEL, VALUE

_POSITION = "_position"
_SEGMENT = "_segment"
_PARTITION_KEYS = [_SEGMENT, SALT]

# Number of leading hex digits of the position hash that determine the segment.
_HASH_PREFIX_LENGTH = 8


@dataclass(frozen=True)
class OrderedEncoding:
    """The encoded training ``rows``, and ``rates`` over the full set for encoding other data."""

    rows: DataFrame
    rates: DataFrame


def _permutation_hash(key: str, seed: int) -> Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def _range_bucket(position: Column, num_buckets: int) -> Column:
    hash_prefix = F.conv(F.substring(position, 1, _HASH_PREFIX_LENGTH), 16, 10).cast(
        "long"
    )
    return F.shiftright(hash_prefix * num_buckets, 4 * _HASH_PREFIX_LENGTH)


def _assign_salted_partitions(
    df: DataFrame, key: str, seed: int, row_count: int
) -> DataFrame:
    """Add position, segment and salt columns so that no partition is too large for one task.

    Positions are uniformly distributed, so equal-width ranges give evenly sized segments. Only
    duplicate keys can cause skew. Each hot key therefore gets its own segment, which is safe to
    salt because rows with the same key are excluded from each other's statistics.
    """
    spark = df.sparkSession
    min_segments = math.ceil(row_count / limits.get_max_group_rows(spark))
    num_buckets = max(min_segments, spark.sparkContext.defaultParallelism)
    position = F.col(_POSITION)
    segmented_df = df.withColumn(_POSITION, _permutation_hash(key, seed))
    segmented_df = segmented_df.withColumn(
        _SEGMENT, _range_bucket(position, num_buckets)
    )
    # Only listed keys can be salted. This limit covers every hot key and keeps the list on the
    # order of the segment count.
    hot_keys = find_hot_keys(df, F.col(key), most=2 * min_segments + 1)
    if hot_keys is None:
        return segmented_df.withColumn(SALT, F.lit(0))

    hot_position = _permutation_hash(HOT_KEY, seed)
    boundaries_df = hot_keys.table.groupBy(
        _range_bucket(hot_position, num_buckets).alias(_SEGMENT)
    ).agg(F.collect_list(hot_position).alias("_cuts"))
    subsegment_index = F.aggregate(
        "_cuts",
        F.lit(0),
        lambda acc, boundary: acc
        + (boundary <= position).cast("int")
        + (boundary < position).cast("int"),
    )
    refined_segment = F.shiftleft(_SEGMENT, 32) + F.zeroifnull(subsegment_index)
    refined_df = segmented_df.join(
        F.broadcast(boundaries_df), _SEGMENT, "left"
    ).withColumn(_SEGMENT, refined_segment)
    # Materialize the result because it is read twice and both reads must get the same salts.
    return store(
        hot_keys.with_salt(refined_df.drop("_cuts")).drop(SPLITS), "salted-parts"
    )


def _preceding_segment_totals(counts_df: DataFrame) -> DataFrame:
    """Sum rows and clicks over preceding segments, if any, for each partition and category."""
    preceding_window = (
        Window.partitionBy(COLUMN_NAME, VALUE)
        .orderBy(_SEGMENT)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    totals = {
        name: F.sum(name).over(preceding_window) for name in (ROW_COUNT, CLICK_COUNT)
    }
    return counts_df.withColumns(totals).filter(F.col(ROW_COUNT).isNotNull())


def _make_partition_encoder(
    passthrough_columns: list[str], output_names: Mapping[str, str], prior: float
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build the partition encoder as a closure, so executors do not need this package installed."""

    def get_run_starts(values: np.ndarray) -> np.ndarray:
        """Return the start index of each element's run of consecutive equal values."""
        return np.maximum.accumulate(
            np.arange(len(values)) * (np.diff(values, prepend=-1) != 0)
        )

    def encode(partition: pa.Table, preceding_totals: pa.Table) -> pa.Table:
        # Sort only the indices. Keeping similar rows adjacent preserves the compression ratio.
        position_order = (
            pc.sort_indices(partition[_POSITION]).to_numpy().astype(np.intp)
        )
        positions = (
            partition[_POSITION].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        is_clicked = partition[LABEL].to_numpy() == 1
        result = partition.select(passthrough_columns)
        for name, output in output_names.items():
            categories = (
                partition[name]
                .combine_chunks()
                .dictionary_encode(null_encoding="encode")
            )
            codes = categories.indices.to_numpy()
            downcast_codes = codes.astype(
                np.min_scalar_type(len(categories.dictionary))
            )
            order = position_order[
                np.argsort(downcast_codes[position_order], kind="stable")
            ]
            codes, clicks = codes[order], is_clicked[order]
            # Count only rows in the same category with a strictly earlier position.
            start = get_run_starts(codes)
            stop = np.maximum(start, get_run_starts(positions[order]))
            prefix_sums = np.cumsum(clicks) - clicks
            running_totals = {
                ROW_COUNT: stop - start,
                CLICK_COUNT: prefix_sums[stop] - prefix_sums[start],
            }

            offsets = preceding_totals.filter(
                pc.equal(preceding_totals[COLUMN_NAME], name)
            )
            values = categories.dictionary.cast(offsets[VALUE].type).fill_null(
                MISSING_CATEGORY
            )
            offsets = offsets.take(pc.index_in(values, value_set=offsets[VALUE]))
            for count_col in (ROW_COUNT, CLICK_COUNT):
                running_totals[count_col] += (
                    offsets[count_col].fill_null(0).to_numpy()[codes]
                )
            rates = np.empty(len(order))
            rates[order] = (running_totals[CLICK_COUNT] + prior) / (
                running_totals[ROW_COUNT] + 1
            )
            result = result.append_column(output, pa.array(rates))
        return result

    return encode


def ordered_target_encode(
    df: DataFrame,
    output_names: Mapping[str, str],
    seed: int,
    key: str = BID_ID,
    prior: float = PRIOR,
    row_count: int | None = None,
) -> OrderedEncoding:
    """Encode categories as ``(clicks + prior) / (rows + 1)`` over preceding rows in the category.

    Args:
        df: Labelled rows. Columns that are not encoded pass through.
        output_names: Maps each categorical column to the name of the rate column that replaces it.
        seed: Permutation seed. Rows are ordered by the MD5 of ``<seed>:<key>``.
        key: A non-null ID column. Rows with the same ID, such as duplicate deliveries of one
            impression, are excluded from each other's statistics.
        prior: The rate assigned to the first row in a category.
        row_count: The number of rows, if already known.
    """
    row_count = df.count() if row_count is None else row_count
    # Leave integer columns uncast, since strings would increase the shuffle size.
    columns_to_cast = [
        name
        for name in output_names
        if not isinstance(df.schema[name].dataType, IntegralType)
    ]
    cleaned_df = df.withColumns({name: as_category(name) for name in columns_to_cast})
    salted_df = _assign_salted_partitions(cleaned_df, key, seed, row_count)
    counts_df = count_categories(
        salted_df.repartition(*_PARTITION_KEYS), list(output_names), by=_PARTITION_KEYS
    )
    counts_df = store(counts_df, "segment-counts")

    passthrough_fields = [
        field for field in df.schema if field.name not in output_names
    ]
    schema = StructType(
        [
            *passthrough_fields,
            *(StructField(name, DoubleType()) for name in output_names.values()),
        ]
    )
    encoded_df = (
        salted_df.withColumn(_POSITION, F.unhex(_POSITION))
        .groupBy(*_PARTITION_KEYS)
        .cogroup(_preceding_segment_totals(counts_df).groupBy(*_PARTITION_KEYS))
        .applyInArrow(
            _make_partition_encoder(
                [field.name for field in passthrough_fields], dict(output_names), prior
            ),
            schema,
        )
    )
    totals_df = counts_df.groupBy(COLUMN_NAME, VALUE).agg(
        *(F.sum(name).alias(name) for name in (ROW_COUNT, CLICK_COUNT))
    )
    return OrderedEncoding(encoded_df, with_rate(totals_df, prior))
