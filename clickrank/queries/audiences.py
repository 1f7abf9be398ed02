"""Rank impressions and select audiences using heuristic scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.operators.audiences import (
    select_daily_audiences,
    select_daily_user_audiences,
    select_labelled_audiences,
    measure_overlap,
    score_by_bid,
    score_by_user_history,
)
from clickrank.operators.columns import filter_not_null
from clickrank.operators.ordering import ranking_order, add_row_numbers
from clickrank.plans.export import export_audiences
from clickrank.plans.score import write_scores
from clickrank.plans.workspace import Workspace
from clickrank.queries.inputs import ROW_SETS_SQL, read_candidates, read_validation_rows
from clickrank.schema import (
    BID_ID,
    CREATIVE,
    DAY,
    LABEL,
    LABELLED,
    PROBABILITY,
    RANK,
    SCORE,
    USER,
)
from clickrank.settings import DEFAULTS
from clickrank.sources.daily_files import AUDIENCE_FILE_SCHEMA, read_daily_files
from clickrank.sources.tables import read_log

AUDIENCE_COLUMNS = (DAY, CREATIVE, RANK, BID_ID, USER, SCORE)

_DAILY_TOP_TEN_SQL = """
SELECT dt, creative_image_md5, row_number() OVER (PARTITION BY dt, creative_image_md5
        ORDER BY score DESC NULLS LAST, bid_id, uid)::INT AS rank,
    bid_id, uid, score
FROM {scored} QUALIFY rank <= 10
"""


def rank_impressions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all labelled impressions by bid within each creative."""
    scored = filter_not_null(
        score_by_bid(read_log(spark, sf_dir, LABELLED)), [CREATIVE]
    )
    detail_columns = (BID_ID, DAY, USER, LABEL, SCORE)
    sort_order = ranking_order(SCORE, BID_ID, USER, LABEL, DAY)
    ranked = add_row_numbers(
        scored.select(CREATIVE, *detail_columns), [CREATIVE], sort_order
    )
    return ranked.select(CREATIVE, RANK, *detail_columns)


RANK_IMPRESSIONS_SQL = f"""{ROW_SETS_SQL}
SELECT creative_image_md5, row_number() OVER (PARTITION BY creative_image_md5
        ORDER BY score DESC NULLS LAST, bid_id, uid, click, dt) AS rank,
    bid_id, dt, uid, click, score
FROM labelled WHERE creative_image_md5 IS NOT NULL
"""


def validation_top_ten(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each target's ten highest bids on the validation day, with their click labels."""
    audiences = select_labelled_audiences(
        read_validation_rows(spark, sf_dir), SCORE, DEFAULTS.audience_size
    )
    return audiences.select(CREATIVE, RANK, BID_ID, USER, LABEL, SCORE)


VALIDATION_TOP_TEN_SQL = f"""{ROW_SETS_SQL}
SELECT creative_image_md5, row_number() OVER (PARTITION BY creative_image_md5
        ORDER BY score DESC NULLS LAST, bid_id, uid, click)::INT AS rank,
    bid_id, uid, click, score
FROM validation QUALIFY rank <= 10
"""


def daily_top_ten_audiences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run only audience selection, returning the ten highest bids per target and scoring day."""
    scored = score_by_bid(read_candidates(spark, sf_dir))
    return select_daily_audiences(scored, SCORE, DEFAULTS.audience_size).select(
        *AUDIENCE_COLUMNS
    )


DAILY_TOP_TEN_AUDIENCES_SQL = ROW_SETS_SQL + _DAILY_TOP_TEN_SQL.format(
    scored="candidates"
)


def distinct_user_audiences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the top ten distinct users per target and day, ranked by each user's highest bid."""
    scored = score_by_bid(read_candidates(spark, sf_dir))
    audiences = select_daily_user_audiences(scored, SCORE, DEFAULTS.audience_size)
    return audiences.select(DAY, CREATIVE, RANK, USER, SCORE, "impressions")


DISTINCT_USER_AUDIENCES_SQL = f"""{ROW_SETS_SQL}
SELECT dt, creative_image_md5, row_number() OVER (
        PARTITION BY dt, creative_image_md5 ORDER BY score DESC NULLS LAST, uid)::INT AS rank,
    uid, score, impressions
FROM (
    SELECT dt, creative_image_md5, uid, max(score) AS score, count(*) AS impressions
    FROM candidates GROUP BY ALL)
QUALIFY rank <= 10
"""


def user_history_audiences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select baseline audiences per target, ranked by each user's historical click-through rate."""
    history = read_log(spark, sf_dir, LABELLED).filter(
        F.col(DAY) < DEFAULTS.validation_day
    )
    scored = score_by_user_history(read_candidates(spark, sf_dir), history)
    return select_daily_audiences(scored, SCORE, DEFAULTS.audience_size).select(
        *AUDIENCE_COLUMNS
    )


USER_HISTORY_AUDIENCES_SQL = f"""{ROW_SETS_SQL}, by_history AS (
    SELECT candidates.* REPLACE ((coalesce(clicks, 0) + 1) / (coalesce(n, 0) + 6) AS score)
    FROM candidates LEFT JOIN (
        SELECT uid, count(*) AS n, count(*) FILTER (click = 1) AS clicks
        FROM labelled WHERE dt < '{DEFAULTS.validation_day}' GROUP BY uid
    ) USING (uid)
){_DAILY_TOP_TEN_SQL.format(scored="by_history")}"""


def audience_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure daily overlap between audiences selected by bid (first) and user history (second)."""
    bid_audiences = daily_top_ten_audiences(spark, sf_dir)
    return measure_overlap(bid_audiences, user_history_audiences(spark, sf_dir))


AUDIENCE_OVERLAP_SQL = f"""
SELECT dt, count(by_bid) AS first_pairs, count(by_history) AS second_pairs,
    count(by_bid AND by_history) AS shared_pairs, shared_pairs / count(*) AS overlap
FROM (
    SELECT DISTINCT dt, creative_image_md5, uid::BIGINT AS uid, true AS by_bid
    FROM ({DAILY_TOP_TEN_AUDIENCES_SQL})
) FULL JOIN (
    SELECT DISTINCT dt, creative_image_md5, uid::BIGINT AS uid, true AS by_history
    FROM ({USER_HISTORY_AUDIENCES_SQL})
) USING (dt, creative_image_md5, uid)
GROUP BY dt
"""


def export_daily_audiences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the export job with the bid as the score, and read its daily CSV files back."""
    workspace = Workspace.new(spark, "export")
    write_scores(score_by_bid(read_candidates(spark, sf_dir), PROBABILITY), workspace)
    export_audiences(spark, workspace)
    days = DEFAULTS.scoring_days
    return read_daily_files(spark, workspace.audience_files, days, AUDIENCE_FILE_SCHEMA)


EXPORT_DAILY_AUDIENCES_SQL = f"""
SELECT dt, row_number() OVER (PARTITION BY dt ORDER BY creative_image_md5, rank) - 1 AS line_no,
    uid, creative_image_md5, score AS pro
FROM ({DAILY_TOP_TEN_AUDIENCES_SQL}) WHERE dt IN {DEFAULTS.scoring_days}
"""
