"""Long-running training with early stopping on validation AUC, progress logging and checkpoints.

MLlib's built-in early stopping monitors the loss and stops at the first round without improvement,
which at a low learning rate is the second. MLlib also cannot warm-start a model or expose its trees
mid-fit. Training therefore runs as a few increasingly long fits, each rebuilding the earlier trees.
"""

import logging
import math
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame

from clickrank.model.boosting import auc_by_round, fit_trees, slice_trees
from clickrank.runtime import files
from clickrank.settings import Settings

logger = logging.getLogger(__name__)

# Rounds in the first early-stopping fit, as a multiple of the patience.
INITIAL_FIT_PATIENCE_FACTOR = 4

# Minimum growth factor between fits, which keeps the overhead of earlier fits below 50%.
MIN_GROWTH = 3

# An AUC gain per patience window below this is within noise, so early stopping will soon trigger.
NEGLIGIBLE_GAIN = 1e-5

# A fixed-length fit is previewed by one this many times shorter, keeping the overhead below 1/7.
PREVIEW_SHARE = 8


class CurvePoint(NamedTuple):
    """The validation AUC after a round, and the best round so far (the earliest on ties)."""

    round_no: int
    auc: float
    best_round: int
    best_auc: float


def build_early_stopping_curve(
    aucs: Iterable[float], patience: int
) -> list[CurvePoint]:
    """Build the per-round AUC curve, stopping after ``patience`` rounds without improvement."""
    curve = []
    best_round, best_auc = 0, float("-inf")
    for round_no, auc in enumerate(aucs):
        if auc > best_auc:
            best_round, best_auc = round_no, auc
        curve.append(CurvePoint(round_no, auc, best_round, best_auc))
        if round_no - best_round >= patience:
            break
    return curve


def estimate_next_fit_rounds(curve: Sequence[CurvePoint], settings: Settings) -> int:
    """Estimate the number of rounds for the next fit when early stopping has not triggered.

    AUC gains over the curve's last two quarters are extrapolated geometrically until negligible.
    An estimate that leaves no room for another fit is raised to ``max_rounds``.
    """
    rounds = len(curve)
    quarter = max(1, len(curve) // 4)
    best_aucs = [
        curve[max(0, rounds - 1 - lag * quarter)].best_auc for lag in (2, 1, 0)
    ]
    previous_gain = best_aucs[1] - best_aucs[0]
    recent_gain = best_aucs[2] - best_aucs[1]
    next_rounds = MIN_GROWTH * rounds
    if 0 < recent_gain < previous_gain:
        gain_ratio = recent_gain * settings.patience / quarter / NEGLIGIBLE_GAIN
        remaining_rounds = (
            quarter * math.log(gain_ratio) / math.log(previous_gain / recent_gain)
        )
        next_rounds = max(
            next_rounds, math.ceil(rounds + remaining_rounds) + settings.patience
        )
    return (
        next_rounds
        if MIN_GROWTH * next_rounds <= settings.max_rounds
        else settings.max_rounds
    )


def reported_rounds(rounds: int, interval: int) -> list[int]:
    """Return the zero-based rounds to report: each multiple of ``interval``, plus the last."""
    return sorted({*range(0, rounds, interval), rounds - 1})


@dataclass(frozen=True)
class Trainer:
    """Fits gradient-boosted trees to one training matrix.

    Attributes:
        keep_at: Checkpoint directory, which must be unique to this matrix and these tree settings.
            Fits longer than the report interval are saved there and reloaded if the job restarts.
    """

    matrix: DataFrame
    settings: Settings
    keep_at: str | None = None

    def _fit(self, rounds: int) -> GBTClassificationModel:
        logger.info("Fitting %d rounds", rounds)
        if self.keep_at is None or rounds <= self.settings.report_every:
            return fit_trees(self.matrix, self.settings, rounds)
        spark = self.matrix.sparkSession
        manifest_path = f"{self.keep_at}/{rounds}.json"
        if manifest := files.read_json(spark, manifest_path):
            return GBTClassificationModel.load(f"{self.keep_at}/{manifest['folder']}")
        model = fit_trees(self.matrix, self.settings, rounds)
        folder = uuid.uuid4().hex
        model.save(f"{self.keep_at}/{folder}")
        files.write_json(spark, manifest_path, {"folder": folder})
        return model

    def _logged(self, aucs: Iterable[float], start_round: int) -> Iterator[float]:
        for round_no, auc in enumerate(aucs):
            if round_no >= start_round and round_no % self.settings.report_every == 0:
                logger.info("Round %d: validation AUC %.5f", round_no, auc)
            yield auc

    def fit_best(
        self, validation: DataFrame
    ) -> tuple[GBTClassificationModel, list[CurvePoint]]:
        """Fit with early stopping. Return the model at its best round and the validation curve."""
        settings, curve = self.settings, []
        rounds = min(
            settings.max_rounds, INITIAL_FIT_PATIENCE_FACTOR * settings.patience
        )
        while True:
            model = self._fit(rounds)
            aucs = self._logged(auc_by_round(model, validation), len(curve))
            curve = build_early_stopping_curve(aucs, settings.patience)
            last_point = curve[-1]
            stopped_early = (
                last_point.round_no - last_point.best_round >= settings.patience
            )
            if stopped_early or rounds == settings.max_rounds:
                stop_reason = "Patience" if stopped_early else "The round limit"
                hyperparams = f"depth {settings.depth}, rate {settings.learning_rate}"
                logger.info(
                    "%s ended the fit of %s at %s", stop_reason, hyperparams, last_point
                )
                return slice_trees(model, 0, last_point.best_round + 1), curve
            rounds = estimate_next_fit_rounds(curve, settings)

    def fit_and_report(
        self, rounds: int
    ) -> tuple[GBTClassificationModel, dict[int, float]]:
        """Fit exactly ``rounds`` trees. Return the model and training AUC per reported round."""
        interval = self.settings.report_every
        preview_aucs = {}
        if last_preview_round := rounds // (PREVIEW_SHARE * interval) * interval:
            _, preview_aucs = self.fit_and_report(last_preview_round + 1)
        model = self._fit(rounds)
        eval_rounds = reported_rounds(rounds, interval)
        aucs = dict(zip(eval_rounds, auc_by_round(model, self.matrix, eval_rounds)))
        for round_no in eval_rounds[len(preview_aucs) :]:
            logger.info("Round %d: training AUC %.5f", round_no, aucs[round_no])
        return model, aucs
