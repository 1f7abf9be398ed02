"""Streaming queries that each process a full log and return the output table."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.functions.hashing import FINGERPRINT
from clickrank.incremental.audiences import AudienceTable
from clickrank.incremental.group_stats import GroupStatsTable
from clickrank.incremental.scores import ScoreTable
from clickrank.incremental.vocabulary import VocabularyTable
from clickrank.model.click_model import ClickModel
from clickrank.operators.audiences import score_by_bid
from clickrank.operators.group_features import CREATIVE_DAY, USER_DAY, GroupFeatureSpec
from clickrank.operators.lookup import look_up
from clickrank.plans.features import compute_row_features
from clickrank.plans.prepare import trim_log
from clickrank.queries.audiences import DAILY_TOP_TEN_AUDIENCES_SQL
from clickrank.queries.features import CREATIVE_STATS_SQL, USER_COUNTS_SQL
from clickrank.queries.inputs import CLEAN_NAME_SQL, ROW_SETS_SQL
from clickrank.queries.models import run_validation
from clickrank.runtime.parallel import run_parallel
from clickrank.runtime.scratch import new_scratch_path, store
from clickrank.schema import LABELLED, PROBABILITY, SCORE_TABLE_COLUMNS, SCORING
from clickrank.settings import DEFAULTS, SHORT_RUN, Settings
from clickrank.sources.tables import log_path, read_log, read_template_table
from clickrank.streaming import jobs
from clickrank.streaming.source import read_log_stream


def _read_stream(spark: SparkSession, sf_dir: str, log_name: str) -> DataFrame:
    return read_log_stream(spark, log_path(sf_dir, log_name), log_name)


def _new_table_path_and_schedule(
    spark: SparkSession, purpose: str
) -> tuple[str, jobs.Schedule]:
    base_path = new_scratch_path(spark, purpose)
    return f"{base_path}/table", jobs.Schedule(f"{base_path}/checkpoint")


def _run_group_stats_stream(log: DataFrame, spec: GroupFeatureSpec) -> DataFrame:
    path, schedule = _new_table_path_and_schedule(log.sparkSession, "streamed-stats")
    table = GroupStatsTable(log.sparkSession, path, spec)
    jobs.maintain_group_stats(log, table, schedule).awaitTermination()
    return table.read().select(*spec.keys, *spec.names)


def stream_ingest_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean the labelled log, add time features and append it to a table partitioned by day."""
    path, schedule = _new_table_path_and_schedule(spark, "ingested-log")
    stream_df = jobs.transform_for_ingest(
        _read_stream(spark, sf_dir, LABELLED), LABELLED
    )
    jobs.append_by_day(stream_df, path, schedule).awaitTermination()
    return spark.read.schema(stream_df.schema).parquet(path).select(*stream_df.columns)


STREAM_INGEST_LOGS_SQL = f"""
SELECT bid_id, dt, uid::BIGINT AS uid, creative_image_md5, master_id, campaign_id, plan_id,
    agent_id, imp_id, adx_app_id, adx_app_name, adx_app_pkg, adx_slot_id,
    {CLEAN_NAME_SQL.format(c="make")} AS make, {CLEAN_NAME_SQL.format(c="model")} AS model,
    os, osv, net_type, region_id, if(isnan(bid_floor), NULL, bid_floor) AS bid_floor,
    hour(make_timestamp(bid_time * 1000000))::INT AS bid_hour,
    ((bid_time % 86400 + 86400) % 86400)::INT AS bid_dt_seconds, click
FROM labelled_log
"""


def stream_vocabulary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally build a new vocabulary, with row counts per value, from the scoring stream."""
    path, schedule = _new_table_path_and_schedule(spark, "streamed-vocabulary")
    table = VocabularyTable(spark, path)
    jobs.maintain_vocabulary(
        _read_stream(spark, sf_dir, SCORING), table, schedule
    ).awaitTermination()
    return table.read_with_counts()


def stream_creative_day_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update all 22 features per creative and day from the labelled stream."""
    return _run_group_stats_stream(_read_stream(spark, sf_dir, LABELLED), CREATIVE_DAY)


STREAM_CREATIVE_DAY_STATS_SQL = f"""{ROW_SETS_SQL}
SELECT creative_image_md5, dt, {CREATIVE_STATS_SQL}
FROM labelled WHERE creative_image_md5 IS NOT NULL GROUP BY ALL
"""


def stream_user_day_distinct_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update the features per user and day from the scoring stream."""
    spec = replace(USER_DAY, row_count="row_count")
    return _run_group_stats_stream(_read_stream(spark, sf_dir, SCORING), spec)


STREAM_USER_DAY_DISTINCT_COUNTS_SQL = f"""{ROW_SETS_SQL}
SELECT uid, dt, count(*) AS row_count, {USER_COUNTS_SQL} FROM scoring GROUP BY ALL
"""


def stream_top_ten_audiences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update the top 10 bids per target creative and day from the scoring stream."""
    path, schedule = _new_table_path_and_schedule(spark, "streamed-audiences")
    table = AudienceTable(
        spark, path, read_template_table(spark, sf_dir), DEFAULTS.audience_size
    )
    scored_df = score_by_bid(_read_stream(spark, sf_dir, SCORING))
    jobs.maintain_audiences(scored_df, table, schedule).awaitTermination()
    return table.read()


STREAM_TOP_TEN_AUDIENCES_SQL = DAILY_TOP_TEN_AUDIENCES_SQL


def stream_score_days(
    spark: SparkSession, sf_dir: str, settings: Settings = SHORT_RUN
) -> DataFrame:
    """Apply a saved model to the scoring stream and join the batch scores for comparison."""
    workspace, _ = run_validation(spark, sf_dir, settings)
    path, schedule = _new_table_path_and_schedule(spark, "streamed-scores")
    templates_df = read_template_table(spark, sf_dir)
    table = ScoreTable(
        spark, path, templates_df, ClickModel.load(spark, workspace.validation_model)
    )

    def compute_batch_scores() -> DataFrame:
        scoring_df = trim_log(read_log(spark, sf_dir, SCORING), SCORING, settings)
        scores_df = table.score(compute_row_features(scoring_df, settings))
        deduplicated_df = scores_df.groupBy(*FINGERPRINT).agg(
            F.max(PROBABILITY).alias("batch_pro")
        )
        return store(deduplicated_df, "batch-scores")

    query = jobs.maintain_scores(
        _read_stream(spark, sf_dir, SCORING), table, schedule, settings
    )
    batch_scores_df, _ = run_parallel(
        spark, compute_batch_scores, query.awaitTermination
    )
    return look_up(table.read(), batch_scores_df, FINGERPRINT).select(
        *SCORE_TABLE_COLUMNS, "batch_pro"
    )
