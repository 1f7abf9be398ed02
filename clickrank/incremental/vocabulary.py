"""An append-only vocabulary whose assigned codes stay stable across batches."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.incremental.deliveries import DELIVERY, Contributions
from clickrank.operators.columns import clean_categories, melt_categories
from clickrank.operators.lookup import look_up
from clickrank.operators.vocabulary import CODE, assign_codes
from clickrank.runtime.scratch import cleaning_up, store
from clickrank.schema import COLUMN_NAME, ENCODED_COLUMNS, VALUE

_ROW_COUNT = "row_count"
_ENTRY_KEY = [COLUMN_NAME, VALUE]


def _sum_row_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_ENTRY_KEY).agg(F.sum(_ROW_COUNT).alias(_ROW_COUNT))


@dataclass(frozen=True)
class VocabularyTable:
    """Maintains codes and row counts for the categorical values in ``columns``.

    A batch is committed once its codes are written, and is skipped on replay. A merge scans the
    stored values once, and shuffles them only if the batch has too many values to broadcast.
    """

    spark: SparkSession
    path: str
    columns: Sequence[str] = ENCODED_COLUMNS

    @cleaning_up()
    def merge(self, df: DataFrame, batch_id: int | str) -> None:
        """Assign the next available codes to new values in a raw log batch, in code-point order."""
        if self._codes.has(batch_id):
            return
        values_df = melt_categories(clean_categories(df), self.columns)
        counts = store(
            _sum_row_counts(values_df.withColumn(_ROW_COUNT, F.lit(1))), "value-counts"
        )
        self._counts.put(counts, batch_id)

        new_df = counts.select(*_ENTRY_KEY)
        next_code = F.lit(0)
        if vocab_sizes := self._codes.sizes():
            existing_df = look_up(self._codes.read(), new_df, _ENTRY_KEY, "left_semi")
            new_df = store(
                new_df.join(existing_df, _ENTRY_KEY, "left_anti"), "new-values"
            )
        for name, size in vocab_sizes.items():
            next_code = F.when(F.col(COLUMN_NAME) == name, size).otherwise(next_code)
        entry_columns = {CODE: F.col(CODE) + next_code, DELIVERY: F.lit(str(batch_id))}
        self._codes.put(assign_codes(new_df).withColumns(entry_columns), batch_id)

    def read(self) -> DataFrame:
        """Read the vocabulary. The ``delivery`` column holds the batch that added each value."""
        return self._codes.read()

    def read_with_counts(self) -> DataFrame:
        """Read the vocabulary with each value's total row count across all batches."""
        return (
            self.read()
            .drop(DELIVERY)
            .join(_sum_row_counts(self._counts.read()), _ENTRY_KEY)
        )

    @property
    def _codes(self) -> Contributions:
        return Contributions(self.spark, f"{self.path}/codes", part=COLUMN_NAME)

    @property
    def _counts(self) -> Contributions:
        return Contributions(
            self.spark, f"{self.path}/counts", _sum_row_counts, COLUMN_NAME
        )
