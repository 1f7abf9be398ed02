"""Calibrate boosted tree margins into probabilities with Platt scaling (Platt, 1999).

MLlib gives its first tree full weight and takes small steps afterwards, so its own probabilities
stay underconfident for thousands of rounds. An increasing sigmoid, fitted on the training data
only, corrects this while preserving the ranking.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickrank.schema import LABEL

# Bin width and maximum absolute margin, which bound the histogram collected to the driver.
MARGIN_STEP, MOST_MARGIN = 0.001, 20.0

MIN_SLOPE = 0.01
NEWTON_STEPS = 50


class SigmoidCalibrator(NamedTuple):
    """Maps a margin to the probability ``sigmoid(slope * margin + intercept)``."""

    slope: float
    intercept: float

    def probability(self, margin: Column) -> Column:
        """Return the calibrated probability for a margin."""
        return 1 / (1 + F.exp(-self.slope * margin - self.intercept))


def _fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression by Newton's method, capping each step's log-odds change at 1."""
    weights = np.zeros(features.shape[1])
    for _ in range(NEWTON_STEPS):
        probs = 1 / (1 + np.exp(-features @ weights))
        hessian = features.T * (counts * probs * (1 - probs)) @ features
        step = np.linalg.pinv(hessian) @ features.T @ (counts * (targets - probs))
        weights += step / max(1, np.abs(features @ step).max())
    return weights


def fit_calibrator(labelled_df: DataFrame, margin_col: str) -> SigmoidCalibrator:
    """Fit a calibrator by maximum likelihood. Its mean prediction matches the data's click rate."""
    clamped = F.greatest(F.least(margin_col, F.lit(MOST_MARGIN)), F.lit(-MOST_MARGIN))
    histogram_df = labelled_df.groupBy(
        F.rint(clamped / MARGIN_STEP) * MARGIN_STEP, LABEL
    ).count()
    margins, labels, counts = np.array(sorted(histogram_df.collect())).T
    n_positive = counts @ labels
    n_negative = counts @ (1 - labels)
    # Label smoothing keeps the slope finite when the margins perfectly separate the classes.
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    slope, intercept = _fit_logistic(np.vander(margins, 2), targets, counts).tolist()
    if slope < MIN_SLOPE:
        return SigmoidCalibrator(MIN_SLOPE, float(np.log(n_positive / n_negative)))
    return SigmoidCalibrator(slope, intercept)
