"""Tests for the Spark configuration used to write wide tables."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from clickrank.runtime.tuning import WIDE_ROW_SETTINGS, tuned_for_wide_rows
from clickrank.sources.stages import read_stage, replace_partitions, write_stage
from tests.support import assert_same_rows


def current(spark):
    return {key: spark.conf.get(key, None) for key in WIDE_ROW_SETTINGS}


@pytest.mark.parametrize("write", [write_stage, replace_partitions])
def test_day_partitions_are_written_without_sorting(
    spark, tmp_path, monkeypatch, write
):
    df = (
        spark.range(100).withColumn("dt", (F.col("id") % 40).cast("string")).coalesce(1)
    )
    sort_flags = []
    original_parquet = DataFrameWriter.parquet

    def requires_sort():
        return spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"

    def spy_parquet(writer, path):
        sort_flags.append(requires_sort())
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    write(df, str(tmp_path))
    assert sort_flags == [False] and requires_sort()
    assert_same_rows(read_stage(spark, str(tmp_path)), df)


def test_session_config_is_restored_when_last_overlapping_context_exits(spark):
    first_context = tuned_for_wide_rows(spark)
    second_context = tuned_for_wide_rows(spark)
    first_context.__enter__()
    with pytest.raises(ZeroDivisionError), second_context:
        first_context.__exit__(None, None, None)
        assert current(spark) == WIDE_ROW_SETTINGS
        raise ZeroDivisionError
    assert current(spark) == dict.fromkeys(WIDE_ROW_SETTINGS)


def test_user_config_is_preserved(spark, configure):
    key = "spark.sql.files.maxPartitionBytes"
    configure(key, "1g")
    with tuned_for_wide_rows(spark):
        assert current(spark) == WIDE_ROW_SETTINGS | {key: "1g"}
    assert current(spark)[key] == "1g"


def test_small_files_do_not_skew_input_partitions(spark, tmp_path, configure):
    configure("spark.sql.files.minPartitionNum", 4)
    for num_rows, num_partitions in [(2_000_000, 8), (24, 24)]:
        df = spark.range(0, num_rows, numPartitions=num_partitions).select(
            F.xxhash64("id").alias("id")
        )
        df.write.parquet(str(tmp_path), mode="append")
    with tuned_for_wide_rows(spark):
        partition_counts = (
            spark.read.parquet(str(tmp_path))
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert max(row["count"] for row in partition_counts) <= 750_000


def test_large_stage_file_is_split_across_input_partitions(spark, tmp_path, configure):
    configure("spark.sql.files.minPartitionNum", 4)
    df = spark.range(0, 2_000_000, numPartitions=1).select(F.xxhash64("id").alias("id"))
    stored_df = write_stage(df, str(tmp_path), partition_by=())
    assert stored_df.select(F.spark_partition_id()).distinct().count() >= 3


@pytest.mark.parametrize("write", [write_stage, replace_partitions])
def test_tables_are_written_with_zstd_compression(spark, tmp_path, write):
    write(spark.range(100).withColumn("dt", F.lit("2023-05-13")), str(tmp_path))
    row_groups = (
        pq.read_metadata(path).row_group(0) for path in tmp_path.glob("*/*.parquet")
    )
    assert {row_group.column(0).compression for row_group in row_groups} == {"ZSTD"}
