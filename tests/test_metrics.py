"""Tests for exact and approximate metrics against their reference definitions."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickrank.operators import sketches
from clickrank.operators.audiences import (
    select_daily_audiences,
    select_labelled_audiences,
)
from clickrank.operators.group_features import GroupFeatureSpec
from clickrank.operators.metrics import audience_quality, roc_auc, score_summary
from clickrank.plans.reach import update_reach
from clickrank.queries import categories, estimates, features
from tests.support import assert_same_rows, pairwise_auc, run_sql, table, collect_tuples


def scored_rows(tables_dir):
    return run_sql(
        "SELECT dt, bid, click FROM labelled_log WHERE NOT isnan(bid)", tables_dir
    )[1]


def test_auc_gives_ties_half_weight(spark):
    df = table(
        spark,
        [(0.1, 0), (0.5, 0), (0.5, 1), (0.9, 1), (None, 1)],
        "s double, click int",
    )
    assert collect_tuples(roc_auc(df, "s")) == [(2, 2, 1, 0.875)]
    assert collect_tuples(roc_auc(df.filter("click = 1"), "s")) == [(2, 0, 1, None)]


def test_auc_matches_pairwise_definition(spark, either_plans):
    rng = random.Random(5)
    scores = [0.0, -0.0, float("-inf"), *(rng.random() for _ in range(50))]
    groups = [1, 1, 1, 2, None]
    rows = [
        (rng.choice(groups), rng.choice(scores), rng.randrange(2)) for _ in range(600)
    ]
    auc_df = roc_auc(table(spark, rows, "g int, s double, click int"), "s", by=["g"])
    assert_same_rows(
        auc_df.select("g", "auc"),
        [
            (g, pairwise_auc(row[1:] for row in rows if row[0] == g))
            for g in (1, 2, None)
        ],
    )


def test_hit_rate_and_precision_use_fixed_denominators(spark):
    clicks = {"A": [1, 0, 0, 0, 0, 0, 0, 0, 0, 1, 1, 0], "B": [0, 1, 0], "C": [0, 0]}
    rows = [
        (creative, -n, n, 0, click)
        for creative in clicks
        for n, click in enumerate(clicks[creative])
    ]
    scored_df = table(
        spark, rows, "creative_image_md5 string, s int, bid_id int, uid int, click int"
    )
    assert_same_rows(
        audience_quality(select_labelled_audiences(scored_df, "s", 10), 10),
        [(3, 2 / 3, 0.1)],
    )


def test_audience_breaks_ties_by_bid_id_without_deduplicating_users(spark):
    rows = [("d", "A", 1, bid_id, 7) for bid_id in range(12, 0, -1)]
    scored_df = table(
        spark, rows, "dt string, creative_image_md5 string, s int, bid_id int, uid int"
    )
    audience_df = select_daily_audiences(scored_df, "s", 10).select("rank", "bid_id")
    assert_same_rows(audience_df, [(n, n) for n in range(1, 11)])


def test_quartiles_use_linear_interpolation(spark, either_plans):
    scores = [0.1, 0.2, 0.4, 0.8]
    summary_df = score_summary(
        table(spark, [(s,) for s in [None, *scores]], "s double"), "s"
    )
    assert_same_rows(
        summary_df, [(4, 0.375, np.std(scores, ddof=1), 0.1, 0.175, 0.3, 0.5, 0.8)]
    )


@pytest.mark.parametrize("tables", ["odd_tables", "medium_tables"])
class TestEstimates:
    @pytest.fixture
    def folder(self, request, tables):
        return request.getfixturevalue(tables)

    def test_distinct_counts(self, spark, folder):
        _, rows = run_sql(features.CREATIVE_DAY_DISTINCT_COUNTS_SQL, folder)
        exact = {row[1:3]: row[3:] for row in rows if row[0] == "labelled"}
        estimated = collect_tuples(
            estimates.approx_creative_day_distinct_counts(spark, folder)
        )
        assert len(estimated) == len(exact)
        for row in estimated:
            assert row[2] == exact[row[:2]][0]
            assert row[2:] == pytest.approx(exact[row[:2]], rel=0.05)

    def test_vocabulary_sizes(self, spark, folder):
        sql = f"""SELECT column_name, sum(labelled_rows + scoring_rows),
            count_if(labelled_rows > 0), count_if(scoring_rows > 0), count(*)
            FROM ({categories.SHARED_VOCABULARY_SQL}) GROUP BY 1"""
        exact = {row[0]: row[1:] for row in run_sql(sql, folder)[1]}
        estimated = {
            r[0]: r[1:]
            for r in collect_tuples(estimates.approx_vocabulary_sizes(spark, folder))
        }
        assert estimated.keys() == exact.keys()
        for column_name, sizes in estimated.items():
            assert sizes[0] == exact[column_name][0]
            assert sizes == pytest.approx(exact[column_name], rel=0.05)

    def test_reach(self, spark, folder):
        sql = """SELECT DISTINCT creative_image_md5, dt,
            count(*) OVER day, count(DISTINCT uid) OVER day,
            count(DISTINCT uid) OVER (PARTITION BY creative_image_md5 ORDER BY dt)
            FROM labelled_log WHERE creative_image_md5 IS NOT NULL
            WINDOW day AS (PARTITION BY creative_image_md5, dt)"""
        assert_same_rows(
            estimates.approx_creative_reach(spark, folder), run_sql(sql, folder)[1]
        )

    def test_quartiles(self, spark, folder):
        bids_by_group = defaultdict(list)
        for day, bid, click in scored_rows(folder):
            bids_by_group[day, click].append(bid)
        rows = estimates.approx_score_quartiles(spark, folder).collect()
        assert len(rows) == len(bids_by_group)
        for row in rows:
            bids = np.array(bids_by_group[row.dt, row.click])
            assert row.score_count == len(bids)
            assert (row.score_min, row.score_max) == (bids.min(), bids.max())
            for probability, quartile in (
                (0.25, row.q25),
                (0.5, row.q50),
                (0.75, row.q75),
            ):
                assert quartile in bids
                assert (bids < quartile).mean() - 0.005 <= probability
                assert (bids <= quartile).mean() + 0.005 >= probability

    def test_auc(self, spark, folder):
        samples_by_day = defaultdict(list)
        for day, bid, click in scored_rows(folder):
            samples_by_day[day].append((bid, click))
        rows = estimates.approx_daily_auc(spark, folder).collect()
        assert len(rows) == len(samples_by_day)
        for row in rows:
            clicks = sum(click for _, click in samples_by_day[row.dt])
            assert (row.positives, row.negatives) == (
                clicks,
                len(samples_by_day[row.dt]) - clicks,
            )
            assert row.auc == pytest.approx(
                pairwise_auc(samples_by_day[row.dt]), abs=0.003
            )


def test_estimated_auc_is_null_without_both_classes(spark):
    df = table(
        spark, [(1, 0.5, 1), (2, 0.5, 0), (3, None, 0)], "g int, s double, click int"
    )
    assert_same_rows(
        sketches.estimate_auc(df, "s", ["g"]), [(1, 1, 0, None), (2, 0, 1, None)]
    )


def test_reach_updates_incrementally_from_stored_sketches(spark, tmp_path):
    for day, users in [
        ("2023-05-10", "ab"),
        ("2023-05-11", "xyz"),
        ("2023-05-11", "bcc"),
    ]:
        rows = [("A", day, user) for user in users]
        log_df = table(spark, rows, "creative_image_md5 string, dt string, uid string")
        reach_df = update_reach(log_df, str(tmp_path))
    assert_same_rows(
        reach_df, [("A", "2023-05-10", 2, 2, 2), ("A", "2023-05-11", 3, 2, 3)]
    )


def test_sketch_size_and_error_are_bounded_at_high_cardinality(spark):
    log_df = spark.range(300_000).select(
        F.lit("A").alias("creative_image_md5"),
        F.when(F.col("id") < 150_000, "day 1").otherwise("day 2").alias("dt"),
        (F.col("id") % 200_000).cast("string").alias("uid"),
    )
    sketches_df = sketches.build_reach_sketches(log_df)
    assert all(len(row.users) <= 2**16 + 64 for row in sketches_df.collect())
    reach = sorted(
        collect_tuples(sketches.estimate_reach(sketches_df).drop("impressions"))
    )
    assert reach[0][2:] + reach[1][2:] == pytest.approx(
        [150_000] * 3 + [200_000], rel=0.05
    )

    duplicated_log_sketches_df = sketches.build_reach_sketches(
        log_df.union(log_df).repartition(3)
    )
    assert (
        sorted(
            collect_tuples(
                sketches.estimate_reach(duplicated_log_sketches_df).drop("impressions")
            )
        )
        == reach
    )
    counts_df = sketches.estimate_group_counts(
        log_df, GroupFeatureSpec(("dt",), distinct=("uid",))
    )
    assert [row[2] for row in counts_df.collect()] == pytest.approx(
        [150_000] * 2, rel=0.05
    )
