"""Experiments that compare scores, features and settings.

A study trains models concurrently, limited by the executor memory available for training data.
When models are compared, each one's validation scores are written under ``folder`` for inspection.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrank.model.holdout import Holdout, encode_holdout, split_rows
from clickrank.model.labelled_rows import LabelledRows
from clickrank.operators.audiences import (
    select_labelled_audiences,
    score_by_bid,
    score_by_category_history,
)
from clickrank.operators.columns import feature_names
from clickrank.operators.group_features import CREATIVE_DAY, USER_DAY, WHOLE_DAY
from clickrank.operators.lookup import filter_target_creatives
from clickrank.operators.metrics import audience_quality, roc_auc
from clickrank.plans.validate import measure_scores
from clickrank.runtime.limits import get_max_concurrent_fits
from clickrank.runtime.parallel import parallel_map
from clickrank.runtime.reports import create_report_df
from clickrank.runtime.scratch import store
from clickrank.schema import (
    BID_HOUR,
    CREATIVE,
    DAY,
    LABEL,
    PROBABILITY,
    ROW_IDENTITY,
    SCORE,
    SECOND_OF_DAY,
)
from clickrank.settings import Settings
from clickrank.sources.stages import write_stage

_CLOCK_FEATURES = (BID_HOUR, SECOND_OF_DAY)

# Features excluded by each ablation variant.
ABLATIONS = {
    "all": (),
    "no_creative": CREATIVE_DAY.names,
    "no_user": USER_DAY.names,
    "no_day": WHOLE_DAY.names,
    "no_clock": _CLOCK_FEATURES,
    "raw_only": (
        *CREATIVE_DAY.names,
        *USER_DAY.names,
        *WHOLE_DAY.names,
        *_CLOCK_FEATURES,
    ),
}


def trace_early_stopping(
    features: DataFrame, templates: DataFrame, settings: Settings
) -> DataFrame:
    """Report the validation AUC and best round so far after each round, until boosting stops."""
    training, validation = split_rows(features, templates, settings)
    with encode_holdout(training, validation, settings) as holdout:
        _, curve = holdout.fit_best(settings)
    run_metadata = {
        "max_rounds": settings.max_rounds,
        "patience": settings.patience,
        "validation_rows": validation.size,
        "validation_clicks": validation.positives,
    }
    return create_report_df(
        features.sparkSession,
        ({**point._asdict(), **run_metadata} for point in curve),
        "round_no int, auc double, best_round int, best_auc double, max_rounds int, "
        "patience int, validation_rows long, validation_clicks long",
    )


def ablate_features(
    features: DataFrame,
    templates: DataFrame,
    settings: Settings,
    rounds: int,
    folder: str,
    ablations: Mapping[str, Sequence[str]] = ABLATIONS,
) -> DataFrame:
    """Report validation AUC without each feature group, and its change from the first variant.

    All variants use the same rows, seed and ``rounds``. The AUC is null if a class is missing.
    """
    training, validation = split_rows(features, templates, settings)
    results = [
        {
            "variant": variant,
            "feature_count": len(set(feature_names(features)) - set(excluded)),
            "train_rows": training.size,
            "validation_rows": validation.size,
        }
        for variant, excluded in ablations.items()
    ]

    def evaluate_variant(holdout: Holdout, variant: str) -> float:
        ablated = holdout.without(ablations[variant])
        scores = write_stage(
            ablated.scores(ablated.fit(settings, rounds)), f"{folder}/{variant}"
        )
        return roc_auc(scores, PROBABILITY).first().auc

    if training.has_both_classes and validation.has_both_classes:
        spark = features.sparkSession
        parallelism = get_max_concurrent_fits(spark, training.size)
        with encode_holdout(training, validation, settings) as holdout:
            aucs = parallel_map(
                spark, partial(evaluate_variant, holdout), ablations, parallelism
            )
        for row, auc in zip(results, aucs):
            row.update(auc=auc, auc_change=auc - aucs[0])
    return create_report_df(
        features.sparkSession,
        results,
        "variant string, feature_count int, train_rows long, validation_rows long, "
        "auc double, auc_change double",
    )


def cross_validate_by_day(
    features: DataFrame,
    templates: DataFrame,
    settings: Settings,
    rounds: int,
    folder: str,
    days: Sequence[str],
) -> DataFrame:
    """Run walk-forward validation over ``days``, training for ``rounds`` on earlier days only.

    A day's metrics are null if its training or validation set is missing a class.
    """

    def build_fold(day: str) -> tuple[LabelledRows, LabelledRows]:
        features_to_date = features.filter(F.col(DAY) <= day)
        return split_rows(
            features_to_date, templates, replace(settings, validation_day=day)
        )

    spark = features.sparkSession
    folds = dict(zip(days, parallel_map(spark, build_fold, days)))

    def evaluate_fold(day: str) -> dict:
        training, validation = folds[day]
        counts = {
            DAY: day,
            "train_rows": training.size,
            "train_clicks": training.positives,
            "validation_rows": validation.size,
            "validation_clicks": validation.positives,
        }
        if not (training.has_both_classes and validation.has_both_classes):
            return {
                **counts,
                "creative_count": validation.rows.select(CREATIVE).distinct().count(),
            }
        with encode_holdout(training, validation, settings) as holdout:
            scores = write_stage(
                holdout.scores(holdout.fit(settings, rounds)), f"{folder}/{day}"
            )
        return {**counts, **measure_scores(scores, settings.audience_size)}

    max_train_rows = max((training.size for training, _ in folds.values()), default=0)
    return create_report_df(
        spark,
        parallel_map(
            spark, evaluate_fold, days, get_max_concurrent_fits(spark, max_train_rows)
        ),
        "dt string, train_rows long, train_clicks long, validation_rows long, "
        "validation_clicks long, creative_count long, auc double, hit_rate double, "
        f"precision_at_{settings.audience_size} double",
    )


def tune_hyperparameters(
    features: DataFrame,
    templates: DataFrame,
    settings: Settings,
    folder: str,
    depths: Sequence[int],
    learning_rates: Sequence[float],
) -> DataFrame:
    """Run a grid search over depth and learning rate with early stopping.

    Reports each trial's best round and AUC. The trial with the highest AUC is marked ``chosen``;
    ties go to the smaller depth, then the smaller learning rate.
    """
    training, validation = split_rows(features, templates, settings)

    def run_trial(holdout: Holdout, trial: Settings) -> dict:
        model, curve = holdout.fit_best(trial)
        path = f"{folder}/depth-{trial.depth}-rate-{trial.learning_rate}"
        write_stage(holdout.scores(model), path)
        return {
            "depth": trial.depth,
            "learning_rate": trial.learning_rate,
            "train_rows": training.size,
            "validation_rows": validation.size,
            "best_round": curve[-1].best_round,
            "auc": curve[-1].best_auc,
        }

    trials = [
        replace(settings, depth=depth, learning_rate=rate)
        for depth, rate in product(depths, learning_rates)
    ]
    parallelism = get_max_concurrent_fits(features.sparkSession, training.size)
    with encode_holdout(training, validation, settings) as holdout:
        results = parallel_map(
            features.sparkSession, partial(run_trial, holdout), trials, parallelism
        )
    best = min(
        results, key=lambda row: (-row["auc"], row["depth"], row["learning_rate"])
    )
    return create_report_df(
        features.sparkSession,
        [{**row, "chosen": row is best} for row in results],
        "depth int, learning_rate double, train_rows long, validation_rows long, "
        "best_round int, auc double, chosen boolean",
    )


def backtest_baselines(
    labelled: DataFrame, templates: DataFrame, size: int
) -> DataFrame:
    """Backtest audience selection on every labelled day with two heuristic baselines.

    The baselines are the logged bid and the ad slot's click-through rate on earlier days.
    """
    candidates = score_by_bid(filter_target_creatives(labelled, templates), "bid")
    candidates = score_by_category_history(
        candidates, labelled, "adx_slot_id", "slot_history"
    )
    id_cols = [*ROW_IDENTITY, LABEL]
    scorers = ["bid", "slot_history"]
    wide_scores = store(candidates.select(*id_cols, *scorers), "backtest-scores")
    scored = wide_scores.unpivot(id_cols, scorers, "scorer", SCORE).fillna(
        float("-inf"), [SCORE]
    )

    keys = [DAY, "scorer"]
    quality = audience_quality(
        select_labelled_audiences(scored, SCORE, size, keys), size, keys
    )
    return quality.join(roc_auc(scored, SCORE, keys).select(*keys, "auc"), keys)
