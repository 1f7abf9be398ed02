"""Quality scoring using kernel ridge regression on text statistics, with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel with a fixed-size
linear model. Each partition aggregates its normal equations per fold, so one pass over the labelled
rows yields the full model and, by subtraction, one model per held-out fold. The calibration is
fitted on their out-of-fold scores to avoid label leakage.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickrank.llm.arrays import from_binary, to_lists, to_matrix
from clickrank.llm.text_statistics import STATISTICS, text_statistics
from clickrank.llm.texts import DOC_ID, doc_id, sanitize_text
from clickrank.llm.workers import make_arrow_udf, map_partitions
from clickrank.runtime.scratch import store

MEASURES = "statistics"
KEEP_FROM = 0.5

FOLDS = 5
EXAMPLES_PER_TASK = 20_000
SUMS_PER_TASK = 32

# For calibration, ridge scores are clipped to this range and binned with this step size.
SCORE_RANGE, SCORE_STEP = (-1.0, 2.0), 0.001

# Minimum standard deviation, so a statistic that barely varies in training can't dominate distances.
LEAST_SPREAD = 0.05


@dataclass(frozen=True)
class FourierMap:
    """Random Fourier features approximating a Gaussian kernel, followed by an intercept term."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(cls, bandwidths: np.ndarray, count: int, seed: int) -> "FourierMap":
        """Sample ``count`` features for a kernel with the given bandwidth per statistic."""
        rng = np.random.default_rng(seed)
        frequencies = rng.normal(size=(len(bandwidths), count)) / bandwidths[:, None]
        return cls(frequencies, rng.uniform(0, 2 * np.pi, count))

    def __call__(self, statistics: pa.Array) -> np.ndarray:
        angles = (
            to_matrix(statistics, len(self.frequencies)) @ self.frequencies
            + self.phases
        )
        features = math.sqrt(2 / len(self.phases)) * np.cos(angles)
        return np.column_stack([features, np.ones(len(features))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and the knots of the isotonic curve mapping ridge scores to probabilities."""

    features: FourierMap
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def _score(self, rows: DataFrame, statistics: Column) -> Column:
        def score_batch(batch: pa.Array) -> pa.Array:
            ridge_scores = self.features(batch) @ self.weights
            return pa.array(np.interp(ridge_scores, self.knots, self.probabilities))

        return make_arrow_udf(rows.sparkSession, score_batch, "double")(statistics)

    def score(self, stats_df: DataFrame) -> DataFrame:
        """Add ``score`` (0 to 1) and ``predicted`` to the output of ``compute_text_statistics``."""
        scored = stats_df.withColumn("score", self._score(stats_df, F.col(MEASURES)))
        return scored.withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int"))

    def keep_good(self, docs: DataFrame) -> DataFrame:
        """Filter to the rows whose text scores at least 0.5, unchanged and without a shuffle."""
        return docs.filter(
            self._score(docs, _text_statistics_column(docs)) >= KEEP_FROM
        )


def _text_statistics_column(docs: DataFrame) -> Column:
    def compute_statistics(texts: pa.Array) -> pa.Array:
        return to_lists(
            text_statistics(texts).ravel(), len(STATISTICS) * np.arange(len(texts) + 1)
        )

    return make_arrow_udf(docs.sparkSession, compute_statistics, "array<double>")(
        sanitize_text()
    )


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Materialise each row's ``doc_id`` and ``statistics``. Null or empty texts get all zeros."""
    return store(
        docs.select(doc_id(), _text_statistics_column(docs).alias(MEASURES)),
        "text-statistics",
    )


def _sum_normal_equations(
    examples: DataFrame, n_partitions: int, features: FourierMap
) -> np.ndarray:
    """Compute the augmented matrix ``[Z'Z | Z'y]`` per fold, for features ``Z`` and labels ``y``."""
    size = len(features.phases) + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((FOLDS, size, size + 1))
        for batch in batches:
            rows = np.column_stack([features(batch[MEASURES]), batch["label"]])
            for fold in range(FOLDS):
                fold_rows = rows[batch["fold"].to_numpy() == fold]
                sums[fold] += fold_rows[:, :-1].T @ fold_rows
        yield pa.record_batch({"sums": [sums.tobytes()]})

    def merge_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(FOLDS * size * (size + 1))
        for batch in batches:
            sums += (
                from_binary(batch["sums"])[0]
                .view(float)
                .reshape(-1, len(sums))
                .sum(axis=0)
            )
        yield pa.record_batch({"sums": [sums.tobytes()]})

    partial_sums = map_partitions(examples, sum_partition, "sums binary")
    while n_partitions > 1:
        n_partitions = math.ceil(n_partitions / SUMS_PER_TASK)
        partial_sums = map_partitions(
            partial_sums.repartition(n_partitions), merge_sums, "sums binary"
        )
    ((total,),) = partial_sums.collect()
    return np.frombuffer(total).reshape(FOLDS, size, size + 1)


def _solve_ridge(equations: np.ndarray, ridge: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + ridge * np.eye(len(equations)), equations[:, -1]
    )


def fit_isotonic_curve(
    bins: list[tuple[float, int, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit isotonic regression to ``(score, positives, rows)`` bins; return its knots and values."""
    pools = []
    for high, positives, rows in sorted(bins):
        low = high
        while pools and pools[-1][2] * rows >= positives * pools[-1][3]:
            low, _, prev_positives, prev_rows = pools.pop()
            positives, rows = positives + prev_positives, rows + prev_rows
        pools.append((low, high, positives, rows))
    knots = {
        bound: positives / rows
        for *bounds, positives, rows in pools
        for bound in bounds
    }
    return np.array(list(knots)), np.array(list(knots.values()))


def _out_of_fold_bins(
    examples: DataFrame, features: FourierMap, fold_weights: np.ndarray
) -> list[tuple[float, int, int]]:
    def score_batch(statistics: pa.Array, folds: pa.Array) -> pa.Array:
        scores = np.einsum(
            "ij,ij->i", features(statistics), fold_weights[folds.to_numpy()]
        )
        return pa.array(
            np.round(np.clip(scores, *SCORE_RANGE) / SCORE_STEP) * SCORE_STEP
        )

    score_bin = make_arrow_udf(examples.sparkSession, score_batch, "double")(
        MEASURES, "fold"
    )
    bins = examples.select(score_bin.alias("step"), "label").groupBy("step")
    return list(map(tuple, bins.agg(F.sum("label"), F.count("*")).collect()))


def fit_quality_model(
    stats_df: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    n_features: int = 256,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on all rows from ``compute_text_statistics`` labelled good (1) or bad (0).

    Null and other labels are ignored, and an id with conflicting labels counts as bad. Duplicate
    documents count once per row. With only one class, every score equals that class. With no
    labels, every score is 0.5, so nothing is rejected.
    """
    labels_by_id = labels.filter(F.col(label_col).isin(0, 1)).groupBy(doc_id())
    doc_labels = labels_by_id.agg(F.min(label_col).cast("int").alias("label"))
    # Duplicates have equal statistics, so they share a fold and cannot leak labels across folds.
    fold = F.pmod(F.xxhash64(MEASURES), F.lit(FOLDS)).alias("fold")
    examples = store(
        stats_df.join(doc_labels, DOC_ID).select(MEASURES, "label", fold), "examples"
    )
    stddevs = (
        F.zeroifnull(F.stddev_pop(F.col(MEASURES)[i])) for i in range(len(STATISTICS))
    )
    count, *stddevs = examples.agg(F.count("*"), *stddevs).first()

    bandwidths = np.maximum(stddevs, LEAST_SPREAD) * math.sqrt(len(STATISTICS))
    features = FourierMap.draw(bandwidths, n_features, seed)
    if not count:
        return QualityModel(
            features, np.zeros(n_features + 1), np.zeros(1), np.full(1, KEEP_FROM)
        )
    n_partitions = math.ceil(count / EXAMPLES_PER_TASK)
    repartitioned = examples.repartition(n_partitions)
    fold_sums = _sum_normal_equations(repartitioned, n_partitions, features)
    total = fold_sums.sum(axis=0)
    fold_weights = np.array(
        [_solve_ridge(total - held_out, ridge) for held_out in fold_sums]
    )
    curve = fit_isotonic_curve(_out_of_fold_bins(repartitioned, features, fold_weights))
    return QualityModel(features, _solve_ridge(total, ridge), *curve)
