"""Tests that incrementally built tables match a full recompute, even when batches are replayed."""

from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from clickrank.incremental.audiences import AudienceTable
from clickrank.incremental.group_stats import GroupStatsTable
from clickrank.incremental.scores import ScoreTable
from clickrank.incremental.vocabulary import VocabularyTable
from clickrank.model.click_model import ClickModel
from clickrank.model.labelled_rows import LabelledRows
from clickrank.operators import group_features
from clickrank.operators.audiences import score_by_bid
from clickrank.operators.columns import prepare_feature_inputs
from clickrank.operators.group_features import CREATIVE_DAY, USER_DAY, group_stats
from clickrank.operators.lookup import filter_target_creatives
from clickrank.plans.features import features_from_raw
from clickrank.plans.workspace import Workspace
from clickrank.queries import streams
from clickrank.queries.categories import SHARED_VOCABULARY_SQL
from clickrank.runtime import files
from clickrank.schema import LABELLED, SCORE_TABLE_COLUMNS, SCORING
from clickrank.settings import Settings
from clickrank.sources.codes import read_linked_vocabulary
from clickrank.sources.tables import log_path, read_logs, read_template_table
from clickrank.streaming import jobs
from clickrank.streaming.source import read_log_stream
from tests.support import (
    make_arrow_log,
    assert_matches_sql,
    assert_same_rows,
    get_file_mtimes,
    make_impression,
    make_spark_log,
    collect_tuples,
)

SCORING_VALUES_SQL = f"""
SELECT column_name, value, scoring_rows AS row_count FROM ({SHARED_VOCABULARY_SQL})
WHERE scoring_rows > 0
"""


@pytest.fixture
def deliver_in_pieces(spark, odd_tables, tmp_path):
    """Return a helper that streams a log as three data files and an empty one, with a restart.

    It simulates a crash after a micro-batch has written its output but before the commit is
    recorded in the checkpoint, so the restarted query replays that micro-batch.
    """

    def stream_with_replay(log_name, start_job):
        input_dir = tmp_path / "arrivals"
        checkpoint_dir = tmp_path / "checkpoint"
        input_dir.mkdir()
        arrow_log = pq.read_table(log_path(odd_tables, log_name))

        def process_chunks(chunks):
            for name, chunk in chunks.items():
                pq.write_table(chunk, input_dir / f"{name}.parquet")
            stream_df = read_log_stream(
                spark, str(input_dir), log_name, max_batch_bytes=1
            )
            start_job(stream_df, jobs.Schedule(str(checkpoint_dir))).awaitTermination()

        process_chunks({"first": arrow_log[:200], "second": arrow_log[200:250]})
        for commit_file in ("1", ".1.crc"):
            (checkpoint_dir / "commits" / commit_file).unlink(missing_ok=True)
        process_chunks({"empty": arrow_log[:0], "third": arrow_log[250:]})

    return stream_with_replay


def test_rows_are_ingested_exactly_once(spark, odd_tables, deliver_in_pieces, tmp_path):
    path = str(tmp_path / "table")
    deliver_in_pieces(
        LABELLED,
        lambda df, schedule: jobs.append_by_day(
            jobs.transform_for_ingest(df, LABELLED), path, schedule
        ),
    )
    schema = jobs.transform_for_ingest(make_spark_log(spark, []), LABELLED).schema
    ingested_df = spark.read.schema(schema).parquet(path).select(*schema.names)
    assert_matches_sql(ingested_df, streams.STREAM_INGEST_LOGS_SQL, odd_tables)


def test_ingest_fails_on_malformed_uid(spark, tmp_path):
    # The user ID is deliberately corrupted for this test.
    pq.write_table(
        make_arrow_log([make_impression(uid="12x")]), tmp_path / "labelled_log.parquet"
    )
    with pytest.raises(StreamingQueryException, match="Malformed uid"):
        streams.stream_ingest_logs(spark, str(tmp_path))


def test_streaming_group_stats_are_exact(
    spark, odd_tables, deliver_in_pieces, tmp_path
):
    table = GroupStatsTable(spark, str(tmp_path / "table"), CREATIVE_DAY)
    deliver_in_pieces(
        LABELLED, lambda df, schedule: jobs.maintain_group_stats(df, table, schedule)
    )
    stats_df = table.read().select(*CREATIVE_DAY.keys, *CREATIVE_DAY.names)
    assert_matches_sql(stats_df, streams.STREAM_CREATIVE_DAY_STATS_SQL, odd_tables)


def test_later_batches_evict_lower_ranked_audience_rows(
    spark, odd_tables, deliver_in_pieces, tmp_path
):
    templates_df = read_template_table(spark, odd_tables)
    table = AudienceTable(spark, str(tmp_path / "table"), templates_df, size=10)
    deliver_in_pieces(
        SCORING,
        lambda df, schedule: jobs.maintain_audiences(score_by_bid(df), table, schedule),
    )
    assert_matches_sql(table.read(), streams.STREAM_TOP_TEN_AUDIENCES_SQL, odd_tables)


def assert_complete_vocabulary(vocabulary_df, tables_dir):
    assert_matches_sql(vocabulary_df.drop("code"), SCORING_VALUES_SQL, tables_dir)
    for _, codes in (
        vocabulary_df.groupBy("column_name").agg(F.collect_list("code")).collect()
    ):
        assert sorted(codes) == list(range(len(codes)))


def test_streaming_vocabulary_codes_are_contiguous(
    spark, odd_tables, deliver_in_pieces, tmp_path
):
    table = VocabularyTable(spark, str(tmp_path / "table"))
    deliver_in_pieces(
        SCORING, lambda df, schedule: jobs.maintain_vocabulary(df, table, schedule)
    )
    assert_complete_vocabulary(table.read_with_counts(), odd_tables)


def test_streaming_vocabulary_covers_full_log(spark, small_tables):
    assert_complete_vocabulary(
        streams.stream_vocabulary(spark, small_tables), small_tables
    )


def test_processing_time_trigger_picks_up_new_files(spark, tmp_path):
    input_dir = tmp_path / "arrivals"
    table = VocabularyTable(spark, f"{tmp_path}/table", ["osv"])
    input_dir.mkdir()
    stream_df = read_log_stream(spark, str(input_dir), LABELLED)
    query = jobs.maintain_vocabulary(
        stream_df, table, jobs.Schedule(f"{tmp_path}/progress", "1 second")
    )
    try:
        for os_version in ("b", "a"):
            pq.write_table(
                make_arrow_log([make_impression(osv=os_version)]), tmp_path / "upload"
            )
            (tmp_path / "upload").rename(input_dir / f"{os_version}.parquet")
            query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(table.read().select("value", "code"), [("b", 0), ("a", 1)])


def test_vocabulary_codes_are_stable_across_merges_and_replays(spark, tmp_path):
    table = VocabularyTable(spark, str(tmp_path), ["osv"])
    batches = {1: ["m", "z"], 2: ["z", "b", "a"], 3: ["a"]}
    for batch_id in (1, 2, 1, 3, 2):
        table.merge(
            make_spark_log(spark, [make_impression(osv=v) for v in batches[batch_id]]),
            batch_id,
        )
    assert_same_rows(
        table.read_with_counts().drop("column_name"),
        [("m", 0, 1), ("z", 1, 2), ("a", 2, 2), ("b", 3, 1)],
    )


def test_partial_day_scores_are_overwritten(
    spark, odd_tables, deliver_in_pieces, tmp_path
):
    workspace = Workspace(str(tmp_path / "run"))
    templates_df = read_template_table(spark, odd_tables)
    features = features_from_raw(read_logs(spark, odd_tables), workspace)
    model = ClickModel.fit(
        LabelledRows.count(features[LABELLED]), Settings(min_leaf_rows=2), 2
    )
    model.save(
        workspace.model, read_linked_vocabulary(spark, workspace.features(LABELLED))
    )
    loaded_model = ClickModel.load(spark, workspace.model)
    table = ScoreTable(spark, str(tmp_path / "table"), templates_df, loaded_model)
    deliver_in_pieces(
        SCORING, lambda df, schedule: jobs.maintain_scores(df, table, schedule)
    )
    expected_df = model.score(
        filter_target_creatives(features[SCORING], templates_df)
    ).select(*SCORE_TABLE_COLUMNS)
    assert_same_rows(table.read().select(*SCORE_TABLE_COLUMNS), expected_df)


def test_late_row_rewrites_only_its_group_and_file_count_stays_bounded(spark, tmp_path):
    table = GroupStatsTable(spark, str(tmp_path), USER_DAY)
    batches = [[make_impression(uid=str(uid)) for uid in range(400)]]
    batches += [[make_impression(uid=str(n % 5), region_id=n)] for n in range(22)]

    def merge_batch(batch_id):
        previous_mtimes = get_file_mtimes(tmp_path)
        table.merge(
            prepare_feature_inputs(make_spark_log(spark, batches[batch_id])), batch_id
        )
        written_paths = (
            path
            for path, mtime in get_file_mtimes(tmp_path).items()
            if previous_mtimes.get(path) != mtime
        )
        arrow_tables = (
            pq.ParquetFile(path).read()
            for path in written_paths
            if path.suffix == ".parquet"
        )
        return [
            uid
            for arrow_table in arrow_tables
            for uid in arrow_table["uid"].to_pylist()
        ]

    assert len(merge_batch(0)) == 400 and merge_batch(1) == ["0"]
    assert all(
        set(merge_batch(batch_id)) <= set("01234")
        for batch_id in range(2, len(batches))
    )
    assert (
        merge_batch(3) == merge_batch(22) == []
        and len(list(tmp_path.rglob("*.parquet"))) <= 6
    )
    expected_df = group_stats(
        prepare_feature_inputs(make_spark_log(spark, sum(batches, []))), USER_DAY
    )
    assert_same_rows(table.read().select(*expected_df.columns), expected_df)


def test_merge_is_exact_for_skewed_groups(
    spark, odd_tables, large_data_plans, tmp_path
):
    table = GroupStatsTable(spark, str(tmp_path), CREATIVE_DAY)
    df = prepare_feature_inputs(read_logs(spark, odd_tables)[LABELLED])
    for batch_id in (0, 1):
        table.merge(df.filter(F.col("bid_id") % 2 == batch_id), batch_id)
    stats_df = table.read().select(*CREATIVE_DAY.keys, *CREATIVE_DAY.names)
    assert_matches_sql(stats_df, streams.STREAM_CREATIVE_DAY_STATS_SQL, odd_tables)


def test_scoring_computes_creative_stats_only_for_target_creatives(
    spark, tmp_path, monkeypatch
):
    rows = [
        make_impression(creative_image_md5=creative, os=n)
        for n, creative in enumerate("aabbb")
    ]
    templates_df = make_spark_log(spark, rows[:1])
    stats_col = F.array("image_dt_count", "os_dt_nunique", "uid_os_dt_nunique")
    stub_model = SimpleNamespace(score=lambda df: df.withColumn("pro", stats_col))
    input_row_counts = {}
    original_group_stats = group_features._group_stats

    def group_stats_spy(df, group, hot_keys):
        input_row_counts[group.prefix] = df.count()
        return original_group_stats(df, group, hot_keys)

    monkeypatch.setattr(group_features, "_group_stats", group_stats_spy)
    df = prepare_feature_inputs(make_spark_log(spark, rows))
    scores_df = ScoreTable(spark, str(tmp_path), templates_df, stub_model).score(df)
    assert [row.pro for row in scores_df.collect()] == [[2, 5, 5]] * 2
    assert input_row_counts == {"image_": 2, "": 5, "uid_": 5}
