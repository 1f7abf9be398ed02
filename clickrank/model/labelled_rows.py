"""Labelled data with its class counts, so labels are validated and counted only once."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrank.errors import InputError
from clickrank.operators.group_features import MODEL_GROUPS
from clickrank.operators.metrics import count_clicks
from clickrank.operators.sampling import downsample_negatives
from clickrank.runtime.tuning import tuned_for_wide_rows
from clickrank.schema import LABEL
from clickrank.sources.stages import write_stage


@dataclass(frozen=True)
class LabelledRows:
    """Rows of a feature table whose labels are all 0 or 1.

    Attributes:
        kept_share: Fraction of the original negative rows retained after downsampling.
    """

    rows: DataFrame
    positives: int
    negatives: int
    kept_share: float = 1.0

    @classmethod
    def count(cls, df: DataFrame) -> "LabelledRows":
        """Count both classes in ``df``. Raise ``InputError`` on null or non-binary labels."""
        counts = df.agg(F.count("*"), count_clicks(), F.count_if(F.col(LABEL) == 0))
        total, positives, negatives = counts.first()
        if num_invalid := total - positives - negatives:
            raise InputError(
                f"Labels must be 0 or 1, but {num_invalid} rows have another or none"
            )
        return cls(df, positives, negatives)

    @property
    def size(self) -> int:
        """The number of rows."""
        return self.positives + self.negatives

    @property
    def has_both_classes(self) -> bool:
        """Whether both classes are present, as required to fit a model or compute AUC."""
        return self.positives > 0 and self.negatives > 0

    def require_both_classes(self, split_name: str) -> None:
        """Raise an ``InputError`` that mentions ``split_name`` if either class is missing."""
        if not self.has_both_classes:
            raise InputError(
                f"The {split_name} rows need both classes, but {self.positives} are clicked "
                f"and {self.negatives} unclicked"
            )

    def thinned(
        self, negatives: int, seed: int, path: str | None = None
    ) -> "LabelledRows":
        """Keep all positives, downsample to ``negatives`` negative rows and write to ``path``.

        If there are at most that many negatives, return ``self`` without writing anything.
        Without a ``path``, the result is backed by the sampling step's temporary table.
        """
        if self.negatives <= negatives:
            return self
        # Exclude group statistics: they are derived, and their low-order bits vary between runs.
        derived_cols = {name for group in MODEL_GROUPS for name in group.names}
        key_cols = [name for name in self.rows.columns if name not in derived_cols]
        with tuned_for_wide_rows(self.rows.sparkSession):
            sample = downsample_negatives(
                self.rows, negatives, seed, key_cols, self.negatives
            )
        stored = write_stage(sample, path, partition_by=()) if path else sample
        return LabelledRows(
            stored, self.positives, negatives, negatives / self.negatives
        )
