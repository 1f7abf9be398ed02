"""Ranking quality metrics for click prediction, using the logged bid as the score."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.operators.audiences import select_labelled_audiences, score_by_bid
from clickrank.operators.columns import filter_not_null
from clickrank.operators.metrics import (
    audience_quality,
    count_clicks,
    hits_per_creative,
    quality_by_size,
    roc_auc,
    score_summary,
)
from clickrank.plans.studies import backtest_baselines
from clickrank.queries.inputs import ROW_SETS_SQL, read_validation_rows
from clickrank.schema import CREATIVE, DAY, LABEL, LABELLED, SCORE
from clickrank.settings import DEFAULTS
from clickrank.sources.tables import read_log, read_template_table

LARGEST_AUDIENCE = 100

_RANKED_VALIDATION_SQL = f"""{ROW_SETS_SQL}, ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY creative_image_md5 ORDER BY score DESC NULLS LAST, bid_id, uid, click) AS rank
    FROM validation
)"""

# Rank-sum (Mann-Whitney U) formula for AUC, with tied scores assigned their average rank.
_MID_RANK_SQL = """rank() OVER (PARTITION BY {by} ORDER BY score NULLS FIRST)
    + (count(*) OVER (PARTITION BY {by}, score) - 1) / 2 AS mid_rank"""
_AUC_SQL = """(sum(mid_rank * click) - sum(click) * (sum(click) + 1) / 2)
    / nullif(sum(click) * sum(1 - click), 0) AS auc"""


def _join_hits_with_totals(validation: DataFrame, size: int) -> DataFrame:
    totals_df = validation.groupBy(CREATIVE).agg(
        F.count("*").alias("row_count"), count_clicks().alias("click_count")
    )
    return hits_per_creative(select_labelled_audiences(validation, SCORE, size)).join(
        totals_df, CREATIVE
    )


def clicked_score_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute bid count, mean, stddev, min, max and exact quartiles for clicked validation rows."""
    return score_summary(
        read_validation_rows(spark, sf_dir).filter(F.col(LABEL) == 1), SCORE
    )


CLICKED_SCORE_SUMMARY_SQL = f"""{ROW_SETS_SQL}
SELECT count(score) AS score_count, avg(score) AS score_mean, stddev_samp(score) AS score_std,
    min(score) AS score_min, quantile_cont(score, 0.25) AS q25, quantile_cont(score, 0.5) AS q50,
    quantile_cont(score, 0.75) AS q75, max(score) AS score_max
FROM validation WHERE click = 1
"""


def top_ten_hits_per_creative(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each target creative's top-10 validation hits, with its total rows and clicks."""
    return _join_hits_with_totals(
        read_validation_rows(spark, sf_dir), DEFAULTS.audience_size
    )


TOP_TEN_HITS_PER_CREATIVE_SQL = f"""{_RANKED_VALIDATION_SQL}
SELECT creative_image_md5, list(click ORDER BY rank) FILTER (rank <= 10) AS ranked_clicks,
    count(*) FILTER (click = 1 AND rank <= 10) AS hits, count(*) AS row_count,
    count(*) FILTER (click = 1) AS click_count
FROM ranked GROUP BY creative_image_md5
"""


def top_ten_hit_rate_precision(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute hit rate@10 and precision@10 on the validation day."""
    audience_size = DEFAULTS.audience_size
    audiences_df = select_labelled_audiences(
        read_validation_rows(spark, sf_dir), SCORE, audience_size
    )
    return audience_quality(audiences_df, audience_size)


TOP_TEN_HIT_RATE_PRECISION_SQL = f"""
SELECT count(*) AS creative_count, avg((hits > 0)::INT) AS hit_rate,
    avg(hits / 10) AS precision_at_10
FROM ({TOP_TEN_HITS_PER_CREATIVE_SQL})
"""


def quality_by_audience_size(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute hit rate, precision and recall on the validation day for audience sizes 1 to 100."""
    hits_df = _join_hits_with_totals(
        read_validation_rows(spark, sf_dir), LARGEST_AUDIENCE
    )
    return quality_by_size(hits_df, LARGEST_AUDIENCE)


QUALITY_BY_AUDIENCE_SIZE_SQL = f"""{_RANKED_VALIDATION_SQL}, totals AS (
    SELECT nullif(count(DISTINCT creative_image_md5), 0) AS creatives,
        nullif(sum(click), 0) AS clicks
    FROM ranked
)
SELECT k::INT AS k, count(rank) AS hits,
    count(DISTINCT creative_image_md5) / (SELECT creatives FROM totals) AS hit_rate,
    count(rank) / k / (SELECT creatives FROM totals) AS precision_at_k,
    count(rank) / (SELECT clicks FROM totals) AS recall_at_k
FROM range(1, {LARGEST_AUDIENCE + 1}) sizes(k) LEFT JOIN ranked ON click = 1 AND rank <= k
GROUP BY sizes.k
"""


def validation_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact AUC of the bid on the validation day."""
    return roc_auc(read_validation_rows(spark, sf_dir), SCORE)


VALIDATION_AUC_SQL = f"""{ROW_SETS_SQL}
SELECT count(*) FILTER (click = 1) AS positives, count(*) FILTER (click = 0) AS negatives,
    (SELECT count(*) - count(score) FROM validation) AS unscored_rows, {_AUC_SQL}
FROM (SELECT click, {_MID_RANK_SQL.format(by="dt")} FROM validation WHERE score IS NOT NULL)
"""


def creative_day_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact AUC of the bid per creative and day, the grain of audience selection."""
    scored_df = filter_not_null(
        score_by_bid(read_log(spark, sf_dir, LABELLED)), [CREATIVE, SCORE]
    )
    return roc_auc(scored_df, SCORE, by=[CREATIVE, DAY]).drop("unscored_rows")


CREATIVE_DAY_AUC_SQL = f"""{ROW_SETS_SQL}
SELECT creative_image_md5, dt, count(*) FILTER (click = 1) AS positives,
    count(*) FILTER (click = 0) AS negatives, {_AUC_SQL}
FROM (
    SELECT *, {_MID_RANK_SQL.format(by="creative_image_md5, dt")}
    FROM labelled WHERE creative_image_md5 IS NOT NULL AND score IS NOT NULL)
GROUP BY creative_image_md5, dt
"""


def daily_ranking_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backtest audience quality per labelled day for the bid and historical slot CTR baselines."""
    labelled_df = read_log(spark, sf_dir, LABELLED)
    templates_df = read_template_table(spark, sf_dir)
    return backtest_baselines(labelled_df, templates_df, DEFAULTS.audience_size)


DAILY_RANKING_BACKTEST_SQL = f"""{ROW_SETS_SQL}, with_history AS (
    SELECT *, (coalesce(sum(click) OVER past, 0) + 0.5::DOUBLE) / (count(*) OVER past + 1) AS rate
    FROM labelled
    WINDOW past AS (PARTITION BY adx_slot_id ORDER BY dt::DATE
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
), scored AS (
    SELECT dt, creative_image_md5, bid_id, uid, click, unnest(['bid', 'slot_history']) AS scorer,
        unnest([score, rate]) AS score
    FROM with_history WHERE is_target
), ranked AS (
    SELECT *, {_MID_RANK_SQL.format(by="dt, scorer")},
        click = 1 AND row_number() OVER (PARTITION BY dt, scorer, creative_image_md5
            ORDER BY score DESC NULLS LAST, bid_id, uid, click) <= 10 AS is_hit
    FROM scored
)
SELECT dt, scorer, count(DISTINCT creative_image_md5) AS creative_count,
    count(DISTINCT creative_image_md5) FILTER (is_hit) / creative_count AS hit_rate,
    count(*) FILTER (is_hit) / 10 / creative_count AS precision_at_10, {_AUC_SQL}
FROM ranked GROUP BY dt, scorer
"""
