"""Tests for data sources: input ORC directories, daily CSV files and stage tables."""

import csv

import pyarrow as pa
import pyarrow.orc as orc
import pytest
from pyspark.sql import functions as F

from clickrank.errors import InputError
from clickrank.operators.columns import clean_numbers
from clickrank.sources.stages import (
    read_stage,
    overwrite_day_partition,
    replace_partitions,
    write_stage,
)
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    table,
)

LINE_SCHEMA = (
    "dt string, line_no long, uid string, creative_image_md5 string, pro double"
)
DAYS = ["2023-05-14", "2023-05-15"]


def test_write_stage_preserves_types_and_overwrites_all_partitions(
    spark, tmp_path, configure
):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    path = str(tmp_path)
    schema = "dt string, small tinyint"
    write_stage(table(spark, [("2023-05-13", 0)], schema), path)
    rows = [(DAYS[0], 1), (DAYS[1], 2)]
    assert write_stage(table(spark, rows, schema), path).dtypes == [
        ("dt", "string"),
        ("small", "tinyint"),
    ]
    assert_same_rows(read_stage(spark, path), rows)
    assert_same_rows(read_stage(spark, path, [DAYS[1], "2024-01-01"]), rows[1:])
    assert_same_rows(read_stage(spark, path, ["2024-01-01"]), [])
    assert_same_rows(write_stage(table(spark, [], schema), path), [])


def test_write_stage_does_not_overwrite_non_table_files(spark, tmp_path):
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("keep")
    for path in (tmp_path, unrelated_file):
        with pytest.raises(InputError, match="not part of a table"):
            write_stage(spark.range(1), str(path), partition_by=())
    assert unrelated_file.read_text() == "keep"


def test_read_stage_rejects_incomplete_write(spark, tmp_path):
    df = spark.range(4).withColumn("dt", F.lit(DAYS[0]))
    write_stage(df, str(tmp_path))
    with pytest.raises(Exception, match="lost"):
        write_stage(df.filter("id < 3 OR raise_error('lost')"), str(tmp_path))
    with pytest.raises(InputError, match="no finished table"):
        read_stage(spark, str(tmp_path))


def test_replace_partitions_leaves_other_partitions_unchanged(spark, tmp_path):
    path, schema = str(tmp_path), "dt string, n int"
    replace_partitions(table(spark, [(DAYS[0], 1), (DAYS[1], 2)], schema), path)
    original_mtimes = get_file_mtimes(tmp_path / f"dt={DAYS[0]}")
    replace_partitions(table(spark, [(DAYS[1], 3)], schema), path)
    assert_same_rows(read_stage(spark, path), [(DAYS[0], 1), (DAYS[1], 3)])
    assert get_file_mtimes(tmp_path / f"dt={DAYS[0]}") == original_mtimes
    with pytest.raises(InputError, match="n is string, expected int"):
        replace_partitions(table(spark, [(DAYS[1], "3")], "dt string, n string"), path)


def test_overwrite_with_empty_dataframe_clears_day_partition(spark, tmp_path):
    df = table(spark, zip(DAYS, [1, 2]), "dt string, n int")
    path = str(tmp_path)
    replace_partitions(df, path)
    assert overwrite_day_partition(df.limit(0), path, DAYS[0]).isEmpty()
    assert_same_rows(read_stage(spark, path), [(DAYS[1], 2)])
