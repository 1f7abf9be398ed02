"""Train/validation splitting, exact-size sampling and negative downsampling."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickrank.errors import InputError
from clickrank.functions import quoted_columns
from clickrank.functions.hashing import FINGERPRINT, fingerprint
from clickrank.operators.lookup import filter_target_creatives, look_up
from clickrank.operators.ordering import sort_with_salt
from clickrank.runtime import limits
from clickrank.runtime.scratch import store
from clickrank.schema import CREATIVE, DAY, LABEL

SPLIT = "split"

_DUPLICATE_COUNT = "_copies"
_DUPLICATE_INDEX = "_copy_no"
_SAMPLE_KEY = "_ticket"

# Half-width, in standard deviations, of the band expected to contain the n-th smallest sample key.
_BAND_STDDEVS = 6


def select_training_rows(labelled_df: DataFrame, held_out_day: str) -> DataFrame:
    """Return rows from every day except the held-out day, regardless of creative."""
    return labelled_df.filter(F.col(DAY) != held_out_day)


def select_validation_rows(
    labelled_df: DataFrame, templates: DataFrame, held_out_day: str
) -> DataFrame:
    """Return rows for target creatives on the held-out day."""
    return filter_target_creatives(
        labelled_df.filter(F.col(DAY) == held_out_day), templates
    )


def assign_splits(
    labelled_df: DataFrame, templates: DataFrame, held_out_day: str
) -> DataFrame:
    """Add a ``split`` column: train_positive, train_negative, validation or unused."""
    targets_df = templates.select(CREATIVE, F.lit(True).alias("_is_target")).distinct()
    training_split = F.when(F.col(LABEL) == 0, "train_negative").otherwise(
        "train_positive"
    )
    held_out_split = F.when(F.col("_is_target"), "validation").otherwise("unused")
    split = F.when(F.col(DAY) == held_out_day, held_out_split).otherwise(training_split)
    return look_up(labelled_df, targets_df, [CREATIVE]).select(
        *labelled_df.columns, split.alias(SPLIT)
    )


def split_by_label(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into positives (clicked) and negatives (unclicked)."""
    return df.filter(F.col(LABEL) != 0), df.filter(F.col(LABEL) == 0)


def _explode_duplicates(df: DataFrame) -> DataFrame:
    """Explode each row into ``_copies`` numbered rows, splitting large counts across tasks."""
    chunk_size = limits.get_max_group_rows(df.sparkSession)
    duplicate_count = F.col(_DUPLICATE_COUNT)
    chunk_start = F.col("_first")
    single_chunk_df = df.filter(duplicate_count <= chunk_size).withColumn(
        "_first", F.lit(1)
    )
    chunk_starts = F.explode(F.sequence(F.lit(1), duplicate_count, F.lit(chunk_size)))
    multi_chunk_df = df.filter(duplicate_count > chunk_size).withColumn(
        "_first", chunk_starts
    )
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    chunks_df = single_chunk_df.unionByName(
        multi_chunk_df.repartition(num_partitions, "_first")
    )
    indices = F.sequence(
        chunk_start, F.least(chunk_start + (chunk_size - 1), duplicate_count)
    )
    return chunks_df.withColumn(_DUPLICATE_INDEX, F.explode(indices)).drop(
        "_first", _DUPLICATE_COUNT
    )


def _sample_key(seed: int, duplicate_index: Column) -> Column:
    """Build a row's sample key: a ``number`` uniform on [0, 1], followed by tiebreakers."""
    duplicate_index = duplicate_index.cast("long").alias(_DUPLICATE_INDEX)
    uniform_value = (
        F.xxhash64(F.lit(seed), *FINGERPRINT, duplicate_index) / 2.0**64 + 0.5
    )
    return F.struct(uniform_value.alias("number"), *FINGERPRINT, duplicate_index)


def _select_smallest_keys(
    keys_df: DataFrame, n: int, population: int
) -> tuple[DataFrame, Column]:
    """Return the ``n`` smallest of ``population`` keys and the cutoff key, without a full sort.

    The cutoff is the n-th smallest key, expected in a narrow band around n / population. Keys below
    the band are accepted, and only the O(sqrt n) keys within it are sorted (Meng, "Scalable Simple
    Random Sampling and Stratified Sampling", ICML 2013). The band is widened until it contains
    the cutoff.
    """
    uniform_value = F.col(_SAMPLE_KEY)["number"]
    margin = _BAND_STDDEVS * (math.sqrt(n) + 1)
    while True:
        lower_bound = (n - margin) / population
        upper_bound = (n + margin) / population
        candidates_df = store(
            keys_df.filter(uniform_value <= upper_bound), "sample-tickets"
        )
        accepted_count, candidate_count = candidates_df.agg(
            F.count_if(uniform_value < lower_bound), F.count("*")
        ).first()
        if accepted_count < n <= candidate_count:
            break
        if upper_bound >= 1 and candidate_count < n:
            raise InputError(f"Cannot draw {n} rows from {candidate_count}")
        margin *= 4
    band_sample_df = (
        candidates_df.filter(uniform_value >= lower_bound)
        .orderBy(_SAMPLE_KEY)
        .limit(n - accepted_count)
    )
    (max_key,) = band_sample_df.agg(F.max(_SAMPLE_KEY)).first()
    cutoff = F.struct(*map(F.lit, max_key)).cast(
        candidates_df.schema[_SAMPLE_KEY].dataType
    )
    return candidates_df.filter(F.col(_SAMPLE_KEY) <= cutoff), cutoff


def sample_exact(
    df: DataFrame,
    n: int,
    seed: int,
    id_columns: Sequence[str] | None = None,
    population: int | None = None,
    exempt: Column | None = None,
) -> DataFrame:
    """Sample exactly ``n`` rows, uniformly and without replacement.

    Each row gets a sample key by hashing its values, its index among its duplicates and the seed.
    The rows with the smallest keys are selected, so duplicates are sampled independently and the
    result does not depend on row order or partitioning. Only fingerprints and sampled rows with
    duplicates are shuffled, unless the lookup table of those rows is too large to broadcast.

    Args:
        df: The rows to sample from.
        n: The sample size. Raises an error if it exceeds the number of eligible rows.
        seed: The random seed.
        id_columns: Columns that determine all other columns. Defaults to all columns.
        population: The number of rows eligible for sampling, if already known.
        exempt: True for rows that bypass sampling and are kept in addition to the ``n`` sampled.
    """
    exempt = F.lit(False) if exempt is None else exempt.eqNullSafe(True)
    population = df.filter(~exempt).count() if population is None else population
    if not 0 <= n <= population:
        raise InputError(f"Cannot draw {n} rows from {population}")
    if n in (0, population):
        return df if n else df.filter(exempt)

    fingerprinted_df = df.withColumns(fingerprint(id_columns or df.columns))
    counts_df = (
        fingerprinted_df.filter(~exempt)
        .groupBy(*FINGERPRINT)
        .agg(F.count("*").alias(_DUPLICATE_COUNT))
    )
    exploded_df = _explode_duplicates(
        counts_df.withColumn("_is_repeated", F.col(_DUPLICATE_COUNT) > 1)
    )
    keys_df = exploded_df.select(
        _sample_key(seed, F.col(_DUPLICATE_INDEX)).alias(_SAMPLE_KEY), "_is_repeated"
    )
    selected_keys_df, cutoff = _select_smallest_keys(keys_df, n, population)

    # Unique rows can be compared with the cutoff directly. Only duplicated rows need a lookup.
    duplicate_keys_df = selected_keys_df.filter("_is_repeated").select(
        f"{_SAMPLE_KEY}.*"
    )
    sample_counts_df = duplicate_keys_df.groupBy(*FINGERPRINT).agg(
        F.count("*").alias(_DUPLICATE_COUNT)
    )
    joined_df = look_up(
        fingerprinted_df, store(sample_counts_df, "sample-wins"), FINGERPRINT
    )
    is_sampled_duplicate = F.isnotnull(_DUPLICATE_COUNT) & ~exempt
    filtered_df = joined_df.filter(
        exempt | is_sampled_duplicate | (_sample_key(seed, F.lit(1)) <= cutoff)
    )
    # Fingerprints do not compress, so null them out except on sampled duplicates, which need them.
    masked_fingerprints = {
        name: F.when(is_sampled_duplicate, F.col(name)) for name in FINGERPRINT
    }
    sampled_df = store(filtered_df.withColumns(masked_fingerprints), "sample-rows")
    duplicates_df = _explode_duplicates(
        sampled_df.filter(is_sampled_duplicate).dropDuplicates(list(FINGERPRINT))
    )
    columns = quoted_columns(df)
    sampled_duplicates_df = store(duplicates_df.select(*columns), "sample-copies")
    return (
        sampled_df.filter(~is_sampled_duplicate)
        .select(*columns)
        .union(sampled_duplicates_df)
    )


def downsample_negatives(
    df: DataFrame,
    n: int,
    seed: int,
    id_columns: Sequence[str] | None = None,
    negatives: int | None = None,
) -> DataFrame:
    """Keep all clicked rows and sample exactly ``n`` unclicked rows with ``sample_exact``.

    ``negatives`` is the number of unclicked rows, if already known.
    """
    labelled_df = df.filter(F.isnotnull(LABEL))
    return sample_exact(
        labelled_df, n, seed, id_columns, negatives, exempt=F.col(LABEL) != 0
    )


def sort_by_creative(df: DataFrame, tiebreak: Sequence[str] = ()) -> DataFrame:
    """Sort by creative, nulls last. High-volume creatives span multiple partitions."""
    return sort_with_salt(df, [F.asc_nulls_last(CREATIVE), *tiebreak])
