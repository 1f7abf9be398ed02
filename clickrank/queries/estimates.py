"""Low-cost approximate queries with error bounds, for capacity planning and daily monitoring."""

from pyspark.sql import DataFrame, SparkSession

from clickrank.operators import sketches
from clickrank.operators.audiences import score_by_bid
from clickrank.operators.columns import clean_devices, prepare_feature_inputs
from clickrank.operators.group_features import CREATIVE_DAY
from clickrank.plans.reach import update_reach
from clickrank.runtime.scratch import new_scratch_path
from clickrank.schema import DAY, ENCODED_COLUMNS, LABEL, LABELLED, SCORE
from clickrank.sources.tables import read_log, read_logs


def approx_creative_day_distinct_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the 15 distinct counts per creative and day without shuffling the log."""
    labelled_df = prepare_feature_inputs(read_log(spark, sf_dir, LABELLED))
    return sketches.estimate_group_counts(labelled_df, CREATIVE_DAY)


def approx_vocabulary_sizes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the cardinality of each encoded column without building a vocabulary."""
    logs = {name: clean_devices(df) for name, df in read_logs(spark, sf_dir).items()}
    return sketches.estimate_vocabulary_sizes(logs, ENCODED_COLUMNS)


def approx_creative_reach(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct users per creative from stored daily sketches."""
    return update_reach(
        read_log(spark, sf_dir, LABELLED), new_scratch_path(spark, "reach-summaries")
    )


def approx_score_quartiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate bid quartiles per day and click label."""
    scored_df = score_by_bid(read_log(spark, sf_dir, LABELLED))
    return sketches.estimate_quartiles(scored_df, SCORE, by=[DAY, LABEL])


def approx_daily_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the AUC of the bid for each labelled day in a single pass, without sorting."""
    return sketches.estimate_auc(
        score_by_bid(read_log(spark, sf_dir, LABELLED)), SCORE, by=[DAY]
    )
