"""A fitted click model: everything needed to score a feature table."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.model.boosting import MARGIN, to_matrix, to_training_matrix, with_margin
from clickrank.model.calibration import SigmoidCalibrator, fit_calibrator
from clickrank.model.inputs import FEATURES, InputEncoder, encode_training_rows
from clickrank.model.labelled_rows import LabelledRows
from clickrank.model.training import Trainer
from clickrank.runtime import files
from clickrank.runtime.parallel import run_parallel
from clickrank.runtime.scratch import cached
from clickrank.runtime.tuning import tuned_for_wide_rows
from clickrank.schema import PROBABILITY
from clickrank.settings import Settings
from clickrank.sources.codes import LinkedVocabulary


class FeatureImportance(NamedTuple):
    """The importance of one feature to a model, as a percentage."""

    feature: str
    is_categorical: bool
    importance: float
    rank: int


@dataclass(frozen=True)
class ClickModel:
    """Gradient-boosted trees with their feature encoder and probability calibrator.

    Attributes:
        training_aucs: Training AUC at each reported boosting round, populated by ``fit``.
    """

    encoder: InputEncoder
    trees: GBTClassificationModel
    link: SigmoidCalibrator
    training_aucs: Mapping[int, float] = field(default_factory=dict)

    @classmethod
    def calibrated(
        cls, encoder: InputEncoder, trees: GBTClassificationModel, train_df: DataFrame
    ) -> "ClickModel":
        """Build a model from fitted trees by calibrating their margins on the training matrix."""
        return cls(encoder, trees, fit_calibrator(with_margin(trees, train_df), MARGIN))

    @classmethod
    def fit(
        cls,
        train_data: LabelledRows,
        settings: Settings,
        rounds: int,
        checkpoint_path: str | None = None,
    ) -> "ClickModel":
        """Fit the encoder, exactly ``rounds`` trees and the calibrator on labelled feature rows."""
        train_data.require_both_classes("training")
        categorical_cols = settings.categorical_features
        with tuned_for_wide_rows(train_data.rows.sparkSession):
            encoder, encoded_df = encode_training_rows(
                train_data, categorical_cols, settings.seed
            )
            max_copies = encoder.most_copies(train_data.rows)
            with cached(
                to_training_matrix(encoded_df, train_data.size, max_copies)
            ) as matrix_df:
                trees, aucs = Trainer(
                    matrix_df, settings, checkpoint_path
                ).fit_and_report(rounds)
                return replace(
                    cls.calibrated(encoder, trees, matrix_df), training_aucs=aucs
                )

    def score_matrix(
        self, matrix_df: DataFrame, output_col: str = PROBABILITY
    ) -> DataFrame:
        """Score a feature matrix, replacing its vector column with the click probability."""
        probability = self.link.probability(F.col(MARGIN))
        scored_df = with_margin(self.trees, matrix_df).withColumn(
            output_col, probability
        )
        return scored_df.drop(FEATURES, MARGIN)

    def score(self, df: DataFrame, output_col: str = PROBABILITY) -> DataFrame:
        """Add a click probability column to a feature table.

        Probabilities are calibrated to the training data and are not corrected for its sampling.
        """
        return self.score_matrix(to_matrix(self.encoder.encode(df)), output_col)

    def importances(self) -> list[FeatureImportance]:
        """Return the impurity-based importance of every feature, in descending order."""
        percentages = (100 * self.trees.featureImportances.toArray()).tolist()
        scores = dict(zip(self.encoder.features, percentages))
        ranked_features = sorted(scores, key=lambda name: (-scores[name], name))
        return [
            FeatureImportance(
                name, name in self.encoder.categorical, scores[name], rank
            )
            for rank, name in enumerate(ranked_features, start=1)
        ]

    def save(self, path: str, vocabulary: LinkedVocabulary | None = None) -> None:
        """Write or overwrite the trees, calibrator, feature list, category rates and fill values.

        Pass the ``vocabulary`` of the table that the model was fitted on. Rates are keyed by
        decoded category value, so the saved model does not depend on any vocabulary.
        """
        spark = self.encoder.rates.sparkSession
        run_parallel(
            spark,
            lambda: self.trees.write().overwrite().save(f"{path}/trees"),
            lambda: self.encoder.by_value(vocabulary).save(path),
        )
        files.write_json(spark, f"{path}/link.json", self.link._asdict())

    @staticmethod
    def parts(path: str) -> list[str]:
        """Return the artifact paths of a model saved at ``path``."""
        return [
            f"{path}/{name}" for name in ("trees", "rates", "inputs.json", "link.json")
        ]

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, vocabulary: LinkedVocabulary | None = None
    ) -> "ClickModel":
        """Load a saved model to score a table encoded with ``vocabulary``, or raw text if None."""
        encoder = InputEncoder.load(spark, path).for_codes(vocabulary)
        calibrator = SigmoidCalibrator(**files.read_json(spark, f"{path}/link.json"))
        return cls(encoder, GBTClassificationModel.load(f"{path}/trees"), calibrator)
