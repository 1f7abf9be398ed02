"""Train MLlib gradient-boosted trees and evaluate their AUC per boosting round.

A feature matrix is a DataFrame whose features column holds MLlib vectors.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickrank.model.inputs import FEATURES
from clickrank.operators.metrics import roc_auc
from clickrank.runtime.scratch import enable_checkpoints, store
from clickrank.schema import LABEL
from clickrank.settings import Settings

MARGIN = "_margin"

_MAX_FLOAT = float(np.finfo(np.float32).max)

# Training data partitioning affects the fitted trees, so it must not depend on cluster settings.
# Every task builds its own histograms, an overhead that small partitions do not justify.
MIN_ROWS_PER_TASK = 10_000
MAX_ROWS_PER_TASK = 100_000
DEFAULT_TASKS = 8
COPIES_PER_RUN = 1000

# Number of boosting rounds whose AUC is computed in one Spark job.
ROUNDS_PER_PASS = 25


def _to_float32(features_col: str) -> Column:
    def clamp_to_float(value: Column) -> Column:
        return F.greatest(F.least(value, F.lit(_MAX_FLOAT)), F.lit(-_MAX_FLOAT)).cast(
            "float"
        )

    # Spark interprets lambdas element by element, so only transform rows that need clamping.
    in_range = (F.array_min(features_col) >= -_MAX_FLOAT) & (
        F.array_max(features_col) <= _MAX_FLOAT
    )
    downcast = F.col(features_col).cast("array<float>")
    return F.when(in_range, downcast).otherwise(
        F.transform(features_col, clamp_to_float)
    )


def to_matrix(encoded_df: DataFrame) -> DataFrame:
    """Convert the ``features`` array to an MLlib vector.

    Casting to float32 hides the rounding noise of distributed sums, which could change a split.
    Values outside the float32 range are clamped because MLlib rejects infinity.
    """
    return encoded_df.withColumn(FEATURES, array_to_vector(_to_float32(FEATURES)))


def to_training_matrix(
    encoded_df: DataFrame, row_count: int, max_copies: float = math.inf
) -> DataFrame:
    """Build an evenly partitioned feature matrix, since each tree level waits for the slowest task.

    MLlib samples split candidates by row position. Partitioning and sort order therefore depend
    only on the data, so that a seed gives the same trees on any cluster. Duplicate rows are
    shuffled together in batches of up to ``COPIES_PER_RUN``.

    ``max_copies`` is an upper bound on the occurrences of any row. If they fit in one batch,
    duplicates need not be counted, and the same matrix takes one shuffle instead of two.
    """
    min_partitions = min(DEFAULT_TASKS, math.ceil(row_count / MIN_ROWS_PER_TASK))
    n_partitions = max(min_partitions, math.ceil(row_count / MAX_ROWS_PER_TASK))
    if max_copies <= COPIES_PER_RUN:
        shuffle_key = F.xxhash64(FEATURES, LABEL, F.lit(0).cast("long")).alias(
            "_ticket"
        )
        keyed_df = encoded_df.select(
            shuffle_key, _to_float32(FEATURES).alias(FEATURES), LABEL
        )
        sorted_df = keyed_df.repartition(n_partitions, "_ticket").sortWithinPartitions(
            "_ticket"
        )
        return sorted_df.select(array_to_vector(FEATURES).alias(FEATURES), LABEL)
    n_copies = F.col("count")
    batch_start = F.col("_first")
    batch_starts = F.explode(F.sequence(F.lit(0), n_copies - 1, F.lit(COPIES_PER_RUN)))
    batches_df = (
        encoded_df.groupBy(FEATURES, LABEL).count().withColumn("_first", batch_starts)
    )
    shuffle_key = F.xxhash64(FEATURES, LABEL, batch_start)
    labels = F.array_repeat(
        LABEL, F.least(n_copies - batch_start, F.lit(COPIES_PER_RUN)).cast("int")
    )
    sorted_df = batches_df.repartition(n_partitions, shuffle_key).sortWithinPartitions(
        shuffle_key
    )
    return to_matrix(sorted_df).select(FEATURES, F.explode(labels).alias(LABEL))


def select_features(matrix_df: DataFrame, indices: Sequence[int]) -> DataFrame:
    """Return the feature matrix with only the features at ``indices``."""
    slicer = VectorSlicer(inputCol="_all", outputCol=FEATURES, indices=list(indices))
    return slicer.transform(matrix_df.withColumnRenamed(FEATURES, "_all")).drop("_all")


def fit_trees(
    train_df: DataFrame, settings: Settings, rounds: int
) -> GBTClassificationModel:
    """Fit ``rounds`` boosted trees on a labelled feature matrix, which is scanned several times."""
    enable_checkpoints(train_df.sparkSession)
    classifier = GBTClassifier(
        featuresCol=FEATURES,
        labelCol=LABEL,
        maxIter=rounds,
        maxDepth=settings.depth,
        stepSize=settings.learning_rate,
        minInstancesPerNode=settings.min_leaf_rows,
        seed=settings.seed,
    )
    return classifier.fit(train_df)


def with_margin(
    trees: GBTClassificationModel, matrix_df: DataFrame, output_col: str = MARGIN
) -> DataFrame:
    """Add the margin: the weighted sum of tree outputs, which increases with click probability."""
    output_params = {
        trees.rawPredictionCol: output_col,
        trees.probabilityCol: "",
        trees.predictionCol: "",
    }
    return trees.transform(matrix_df, output_params).withColumn(
        output_col, vector_to_array(output_col)[1]
    )


def slice_trees(
    trees: GBTClassificationModel, start: int, stop: int
) -> GBTClassificationModel:
    """Build a model from trees ``[start, stop)``. The constructor is only available on the JVM."""
    if (start, stop) == (0, trees.getNumTrees):
        return trees
    java_model = trees._to_java()
    sliced_java_model = JavaWrapper._new_java_obj(
        java_model.getClass().getName(),
        trees.uid,
        java_model.trees()[start:stop],
        java_model.treeWeights()[start:stop],
        trees.numFeatures,
    )
    return trees._copyValues(GBTClassificationModel(sliced_java_model))


def auc_by_round(
    trees: GBTClassificationModel,
    labelled_df: DataFrame,
    round_numbers: Sequence[int] | None = None,
) -> Iterator[float]:
    """Lazily yield a feature matrix's exact AUC after each of ``round_numbers`` (default: all)."""
    stops = [
        round_number + 1 for round_number in round_numbers or range(trees.getNumTrees)
    ]
    tree_ranges = list(zip([0, *stops], stops))
    scored_df = labelled_df.select(FEATURES, LABEL, F.lit(0.0).alias(MARGIN))
    for start in range(0, len(tree_ranges), ROUNDS_PER_PASS):
        margins = [F.col(MARGIN)]
        for i, tree_range in enumerate(tree_ranges[start : start + ROUNDS_PER_PASS]):
            scored_df = with_margin(
                slice_trees(trees, *tree_range), scored_df, f"_span_{i}"
            )
            margins.append(margins[-1] + F.col(f"_span_{i}"))
        staged_df = scored_df.select(
            LABEL, F.posexplode(F.array(*margins[1:])).alias("place", "margin")
        )
        auc_rows = (
            roc_auc(staged_df, "margin", by=["place"]).select("place", "auc").collect()
        )
        yield from (auc for _, auc in sorted(auc_rows))
        if start + ROUNDS_PER_PASS < len(tree_ranges):
            scored_df = store(
                scored_df.select(FEATURES, LABEL, margins[-1].alias(MARGIN)), "margins"
            )
