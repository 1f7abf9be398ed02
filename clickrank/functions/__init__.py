"""Column expressions that use only built-in Spark functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return a ``Column`` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def quoted_columns(df: DataFrame) -> list[str]:
    """Return the backtick-quoted names of all columns in ``df``."""
    return list(map(quoted, df.columns))
