"""Text normalization and conversion of categorical values to strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickrank.functions import ColumnOrName, to_column

# Placeholder category for null values.
MISSING_CATEGORY = "None"


def normalize_text(text: ColumnOrName) -> Column:
    """Uppercase ``text`` and remove ASCII spaces and underscores. Nulls are preserved.

    Uses the root collation because plain ``upper`` depends on the JVM locale for non-ASCII text.
    """
    upper = F.upper(F.collate(text, "UNICODE")).cast("string")
    return F.replace(F.replace(upper, F.lit(" ")), F.lit("_"))


def as_category(value: ColumnOrName) -> Column:
    """Cast ``value`` to a string, mapping null to its own category, ``MISSING_CATEGORY``."""
    return F.coalesce(to_column(value).cast("string"), F.lit(MISSING_CATEGORY))
