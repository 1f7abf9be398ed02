"""Row fingerprints for logs that have no unique key column."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickrank.functions import quoted

FINGERPRINT = ("fingerprint_high", "fingerprint_low")


def fingerprint(
    columns: Sequence[str], names: Sequence[str] = FINGERPRINT
) -> dict[str, Column]:
    """Hash ``columns`` into a 128-bit surrogate key, as two 64-bit columns keyed by ``names``.

    Spark's hash functions skip nulls, so a null indicator for each column is hashed as well.
    """
    quoted_names = list(map(quoted, columns))
    hash_input = F.struct(*quoted_names, *map(F.isnull, quoted_names))
    return {
        name: F.xxhash64(F.lit(seed), hash_input) for seed, name in enumerate(names)
    }
