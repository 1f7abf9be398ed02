"""Pipeline configuration. The defaults correspond to a full production run."""

from dataclasses import dataclass

from clickrank.errors import InputError
from clickrank.schema import (
    CATEGORICAL_FEATURES,
    DEVICE_COLUMNS,
    FREE_TEXT_COLUMNS,
    OUTCOME_COLUMNS,
    PLACEMENT_COLUMNS,
    UNUSED_COLUMNS,
)

_MIN_VALUES = {
    "negatives": 0,
    "depth": 1,
    "min_leaf_rows": 1,
    "max_rounds": 1,
    "patience": 1,
    "extra_rounds": 1,
    "report_every": 1,
    "audience_size": 1,
}
_REQUIRED_LISTS = (
    "scoring_days",
    "placement_columns",
    "device_columns",
    "categorical_features",
)


@dataclass(frozen=True)
class Settings:
    """Dates, sizes, model hyperparameters and column lists for a run.

    Attributes:
        validation_day: Labelled day held out from training.
        scoring_days: Days to build audiences for.
        template_days: Days whose templates list the targets; defaults to the scoring days.
        audience_size: Number of impressions selected per creative and day.
        negatives: Number of unclicked training rows to sample; all are kept if there are fewer.
        seed: Random seed for sampling, the ordering of category statistics and the trees.
        depth: Depth of each tree.
        learning_rate: Weight of each tree after the first.
        min_leaf_rows: Minimum number of training rows per leaf.
        max_rounds: Maximum number of boosting rounds in the validation fit.
        patience: Rounds without a validation AUC improvement before early stopping.
        extra_rounds: Added to the zero-based best round to get the final fit's round count.
        report_every: Rounds between progress reports during training.
        unused_columns: Dropped from both logs in the prepare stage.
        outcome_columns: Dropped from the labelled log in the prepare stage.
        placement_columns: Encoded in the prepare stage.
        device_columns: Encoded in the feature stage.
        free_text_columns: Dropped in the feature stage.
        categorical_features: Features that the model treats as categorical.
    """

    validation_day: str = "2023-05-13"
    scoring_days: tuple[str, ...] = ("2023-05-14", "2023-05-15", "2023-05-16")
    template_days: tuple[str, ...] = ()
    audience_size: int = 10
    negatives: int = 3_900_000
    seed: int = 42
    depth: int = 6
    learning_rate: float = 0.01
    min_leaf_rows: int = 50
    max_rounds: int = 10_000
    patience: int = 200
    extra_rounds: int = 500
    report_every: int = 100
    unused_columns: tuple[str, ...] = UNUSED_COLUMNS
    outcome_columns: tuple[str, ...] = OUTCOME_COLUMNS
    placement_columns: tuple[str, ...] = PLACEMENT_COLUMNS
    device_columns: tuple[str, ...] = DEVICE_COLUMNS
    free_text_columns: tuple[str, ...] = FREE_TEXT_COLUMNS
    categorical_features: tuple[str, ...] = CATEGORICAL_FEATURES

    def __post_init__(self) -> None:
        for name, min_value in _MIN_VALUES.items():
            if getattr(self, name) < min_value:
                raise InputError(f"{name} must be at least {min_value}")
        for name in _REQUIRED_LISTS:
            if not getattr(self, name):
                raise InputError(f"{name} must not be empty")
        if not 0 < self.learning_rate <= 1:
            raise InputError("learning_rate must be above 0 and at most 1")


DEFAULTS = Settings()

# Same rows and features but only a few trees, for trial runs. The default for built-in queries.
SHORT_RUN = Settings(max_rounds=10, patience=3, extra_rounds=2)
