"""Queries that prepare model input: train/validation split, sampling and categorical encoding."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.model.inputs import FEATURES, InputEncoder
from clickrank.operators import sampling
from clickrank.operators.click_rates import (
    apply_click_rates,
    learn_click_rates,
    rate_names,
)
from clickrank.operators.columns import clean_devices, union_with_source
from clickrank.operators.group_features import materialize_group_stats
from clickrank.operators.ordered_encoding import ordered_target_encode
from clickrank.plans.features import derive_features, compute_row_features
from clickrank.plans.prepare import trim_log
from clickrank.queries.features import FEATURE_TABLE_SQL, NUMERIC_FEATURES
from clickrank.queries.inputs import (
    ROW_SETS_SQL,
    read_candidates,
    read_training_rows,
    read_validation_rows,
    sql_list,
    sql_melt,
)
from clickrank.runtime.parallel import run_parallel
from clickrank.runtime.scratch import new_scratch_path
from clickrank.schema import (
    BID_ID,
    CATEGORICAL_FEATURES,
    CREATIVE,
    DAY,
    LABEL,
    LABELLED,
    ROW_IDENTITY,
    SCORING,
)
from clickrank.settings import DEFAULTS
from clickrank.sources.stages import write_stage
from clickrank.sources.tables import read_log, read_template_table

# Correlated subquery for the smoothed training click rate of row r's value in column {c}.
_RATE_SQL = """(
    SELECT (count(*) FILTER (t.click = 1) + 0.5::DOUBLE) / (count(*) + 1)
    FROM {training} t WHERE t.{{c}} IS NOT DISTINCT FROM r.{{c}})"""


def holdout_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each labelled row to a split: train positive, train negative, validation or unused."""
    df = read_log(spark, sf_dir, LABELLED).select(*ROW_IDENTITY, LABEL)
    return sampling.assign_splits(
        df, read_template_table(spark, sf_dir), DEFAULTS.validation_day
    )


HOLDOUT_SPLIT_SQL = f"""{ROW_SETS_SQL}
SELECT bid_id, dt, uid, creative_image_md5, click, CASE
    WHEN dt = '{DEFAULTS.validation_day}' THEN if(is_target, 'validation', 'unused')
    ELSE if(click = 0, 'train_negative', 'train_positive') END AS split
FROM labelled
"""


def sample_exact_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take a deterministic uniform sample of exactly 10% of labelled rows, capped at 3,900,000."""
    df = read_log(spark, sf_dir, LABELLED).select(*ROW_IDENTITY, LABEL)
    row_count = df.count()
    sample_size = min(row_count // 10, DEFAULTS.negatives)
    return sampling.sample_exact(df, sample_size, DEFAULTS.seed, population=row_count)


def downsample_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all training positives and 25% of negatives (at most 3,900,000), sorted by creative."""
    df = read_training_rows(spark, sf_dir).select(*ROW_IDENTITY, LABEL)
    _, negatives_df = sampling.split_by_label(df)
    negative_count = negatives_df.count()
    sample_size = min(negative_count // 4, DEFAULTS.negatives)
    sampled_df = sampling.downsample_negatives(
        df, sample_size, DEFAULTS.seed, negatives=negative_count
    )
    sorted_df = sampling.sort_by_creative(sampled_df, tiebreak=[BID_ID])
    return write_stage(
        sorted_df, new_scratch_path(spark, "training-set"), partition_by=()
    )


def ordered_target_encoding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Target-encode each training row from preceding rows only, so its own label does not leak."""
    training_df = clean_devices(read_training_rows(spark, sf_dir))
    df = training_df.select(BID_ID, DAY, LABEL, *CATEGORICAL_FEATURES)
    return ordered_target_encode(
        df, rate_names(CATEGORICAL_FEATURES), DEFAULTS.seed
    ).rows


_ORDERED_RATE_SQL = (
    "(count(*) FILTER (click = 1) OVER {c}_before + 0.5::DOUBLE) / (count(*) OVER {c}_before + 1)"
    " AS {c}_rate"
)
_ROWS_BEFORE_SQL = (
    "{c}_before AS (PARTITION BY {c} ORDER BY place"
    " RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)

ORDERED_TARGET_ENCODING_SQL = f"""{ROW_SETS_SQL}
SELECT bid_id, dt, click, {sql_list(_ORDERED_RATE_SQL, CATEGORICAL_FEATURES)}
FROM (SELECT *, dense_rank() OVER (ORDER BY md5('42:' || bid_id)) AS place FROM training)
WINDOW {sql_list(_ROWS_BEFORE_SQL, CATEGORICAL_FEATURES)}
"""


def category_click_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute and write the smoothed training click rate for each categorical feature value."""
    training_df = clean_devices(read_training_rows(spark, sf_dir))
    rates_df = learn_click_rates(training_df, CATEGORICAL_FEATURES)
    return write_stage(
        rates_df, new_scratch_path(spark, "click-rates"), partition_by=()
    )


CATEGORY_CLICK_RATES_SQL = f"""{ROW_SETS_SQL}
SELECT column_name, value, count(*) AS row_count, count(*) FILTER (click = 1) AS click_count,
    (click_count + 0.5::DOUBLE) / (row_count + 1) AS rate
FROM {sql_melt("training", CATEGORICAL_FEATURES, "click")} GROUP BY column_name, value
"""


def encode_scoring_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Target-encode validation rows and scoring candidates using the training click rates."""
    splits = {
        "validation": read_validation_rows(spark, sf_dir),
        "scoring": read_candidates(spark, sf_dir),
    }
    df = clean_devices(union_with_source(splits, sampling.SPLIT))
    df = df.select(sampling.SPLIT, BID_ID, DAY, CREATIVE, *CATEGORICAL_FEATURES)
    rates_df = category_click_rates(spark, sf_dir)
    encoded_df = apply_click_rates(df, rates_df, rate_names(CATEGORICAL_FEATURES))
    return encoded_df.drop(*CATEGORICAL_FEATURES)


ENCODE_SCORING_CATEGORIES_SQL = f"""{ROW_SETS_SQL}
SELECT split, bid_id, dt, creative_image_md5,
    {sql_list(_RATE_SQL.format(training="training") + " AS {c}_rate", CATEGORICAL_FEATURES)}
FROM (
    SELECT 'validation' AS split, * FROM validation UNION ALL SELECT 'scoring', * FROM candidates
) r
"""


def assemble_model_input(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the 52-element feature vector for each scoring candidate, ordered by feature name."""

    def fit_encoder() -> InputEncoder:
        training_df = compute_row_features(
            trim_log(read_training_rows(spark, sf_dir), LABELLED)
        )
        stats = [lookup.table for lookup in materialize_group_stats(training_df)]
        return InputEncoder.fit(training_df, CATEGORICAL_FEATURES, stats)

    scoring_df = read_log(spark, sf_dir, SCORING)
    templates_df = read_template_table(spark, sf_dir)
    encoder, candidates_df = run_parallel(
        spark,
        fit_encoder,
        lambda: derive_features(scoring_df, SCORING, templates=templates_df),
    )
    return encoder.encode(candidates_df).select(
        *ROW_IDENTITY, F.col(FEATURES).alias("features")
    )


_FILLED_NUMBER_SQL = "coalesce(r.{c}, (SELECT min({c}) - 1 FROM training_features), -1)"
_MODEL_NUMBERS_SQL = ", ".join(
    (
        _RATE_SQL.format(training="training_features").format(c=name)
        if name in CATEGORICAL_FEATURES
        else _FILLED_NUMBER_SQL.format(c=name)
    )
    for name in sorted(CATEGORICAL_FEATURES + NUMERIC_FEATURES)
)

ASSEMBLE_MODEL_INPUT_SQL = f"""{FEATURE_TABLE_SQL}
SELECT bid_id, dt, uid, creative_image_md5, [{_MODEL_NUMBERS_SQL}]::DOUBLE[] AS features
FROM candidate_features r
"""
