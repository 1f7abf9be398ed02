"""Output paths for the jobs in a pipeline run."""

import hashlib
from dataclasses import dataclass

from pyspark.sql import SparkSession

from clickrank.runtime.scratch import new_scratch_path


@dataclass(frozen=True)
class Workspace:
    """Output paths under a root directory, which must be accessible to every executor."""

    root: str

    @classmethod
    def new(cls, spark: SparkSession, purpose: str) -> "Workspace":
        """Return an empty workspace in the cluster's shared directory."""
        return cls(new_scratch_path(spark, purpose))

    def prepared(self, log_name: str) -> str:
        """Return the path to a log's prepared table."""
        return f"{self.root}/prepared_{log_name}"

    def features(self, log_name: str) -> str:
        """Return the path to a log's feature table."""
        return f"{self.root}/features_{log_name}"

    def progress(self, step: str) -> str:
        """Return the path to a step's completion status file."""
        return f"{self.root}/progress/{step}.json"

    def fits(self, *key_parts: object) -> str:
        """Return the cache path for completed long-running fits, keyed by ``key_parts``."""
        return (
            f"{self.root}/fits/{hashlib.sha256(repr(key_parts).encode()).hexdigest()}"
        )

    @property
    def prepared_vocabulary(self) -> str:
        """Path to the vocabulary built by the prepare job."""
        return f"{self.root}/prepared_vocabulary"

    @property
    def feature_vocabulary(self) -> str:
        """Path to the vocabulary built by the feature job."""
        return f"{self.root}/features_vocabulary"

    @property
    def training_sample(self) -> str:
        """Path to the training sample, written only if negatives were downsampled."""
        return f"{self.root}/training_sample"

    @property
    def validation_scores(self) -> str:
        """Path to the predicted click probabilities for the validation set."""
        return f"{self.root}/validation_scores"

    @property
    def corrected_scores(self) -> str:
        """Path to the validation scores corrected for negative downsampling."""
        return f"{self.root}/corrected_scores"

    @property
    def validation_report(self) -> str:
        """Path to the JSON report of the best round, metrics and feature importances."""
        return f"{self.root}/validation_report.json"

    @property
    def validation_model(self) -> str:
        """Path to the early-stopped model, trained without the validation day."""
        return f"{self.root}/validation_model"

    @property
    def refit_report(self) -> str:
        """Path to the JSON report of the final fit's size and training AUC."""
        return f"{self.root}/refit_report.json"

    @property
    def model(self) -> str:
        """Path to the final model."""
        return f"{self.root}/model"

    @property
    def scores(self) -> str:
        """Path to the predicted click probabilities for all candidate impressions."""
        return f"{self.root}/scores"

    @property
    def audiences(self) -> str:
        """Path to the table of selected impressions."""
        return f"{self.root}/audiences"

    @property
    def audience_files(self) -> str:
        """Path to the selected impressions, exported as one CSV file per day."""
        return f"{self.root}/audience_files"
