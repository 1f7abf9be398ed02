"""Tests for queries that train models, evaluated on the holdout day of the supplied tables."""

import statistics
from dataclasses import replace

import pytest
from clickrank.queries import streams
from clickrank.queries.inputs import ROW_SETS_SQL
from clickrank.settings import SHORT_RUN
from tests.support import (
    assert_same_rows,
    make_impression,
    run_sql,
    write_tables,
)

GOOD_AUC = 0.65
FIVE_ROUNDS = replace(SHORT_RUN, max_rounds=5)
IDENTITY = "bid_id, creative_image_md5, uid::BIGINT"


def select(sql, tables_dir):
    return run_sql(f"{ROW_SETS_SQL} {sql}", tables_dir)[1]


@pytest.fixture(scope="module")
def clickless_tables(tmp_path_factory):
    labelled_rows = [
        make_impression(click=1),
        make_impression(),
        make_impression(dt="2023-05-13"),
    ]
    targets = {"2023-05-14": ["a" * 32]}
    return write_tables(
        tmp_path_factory.mktemp("clickless"), labelled_rows, [], targets
    )


def with_slot_click_rates(scores_df, tables_dir):
    """Return aligned scores and slot CTRs, skipping rows whose slot has no labelled data."""
    slot_ctr_sql = "SELECT adx_slot_id, avg(click) AS share FROM labelled GROUP BY ALL"
    sql = f"SELECT bid_id, share FROM candidates JOIN ({slot_ctr_sql}) USING (adx_slot_id)"
    ctr_by_bid_id = dict(select(sql, tables_dir))
    return zip(
        *(
            (row.pro, ctr_by_bid_id[row.bid_id])
            for row in scores_df.collect()
            if row.bid_id in ctr_by_bid_id
        )
    )


def test_streaming_scores_correlate_with_slot_ctr(spark, large_tables):
    scores_df = streams.stream_score_days(spark, large_tables, FIVE_ROUNDS)
    assert (
        statistics.correlation(*with_slot_click_rates(scores_df, large_tables)) >= 0.3
    )


def test_streaming_scores_match_batch_scores(spark, odd_tables):
    scores_df = streams.stream_score_days(spark, odd_tables)
    sql = f"SELECT {IDENTITY}, dt FROM candidates"
    matching_df = scores_df.filter("pro = batch_pro").drop("pro", "batch_pro")
    assert_same_rows(matching_df, select(sql, odd_tables))
