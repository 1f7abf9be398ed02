"""Parquet stage tables that pass data between jobs, partitioned by day by default.

The schema is saved in a metadata file once a write completes. This makes empty tables readable,
keeps the day column a string, and distinguishes complete tables from partial writes.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickrank.errors import InputError
from clickrank.functions import quoted
from clickrank.operators.columns import require_schema
from clickrank.runtime import files
from clickrank.runtime.tuning import tuned_for_wide_rows
from clickrank.schema import DAY

_METADATA_FILE = "_layout.json"


def _read_metadata(spark: SparkSession, path: str) -> dict | None:
    return files.read_json(spark, f"{path}/{_METADATA_FILE}")


def _write_metadata(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    metadata = {
        "schema": rows.schema.jsonValue(),
        "partition_by": list(partition_by),
        "id": uuid.uuid4().hex,
    }
    files.write_json(rows.sparkSession, f"{path}/{_METADATA_FILE}", metadata)


def _has_unexpected_files(
    spark: SparkSession, path: str, partition_by: Sequence[str]
) -> bool:
    table_globs = ",".join(
        ["_*", ".*", "part-*.parquet", *(f"{name}=*" for name in partition_by)]
    )
    num_expected = files.count_glob_matches(spark, f"{path}/{{{table_globs}}}")
    return (
        files.is_file(spark, path)
        or files.count_glob_matches(spark, f"{path}/*") > num_expected
    )


def stage_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a fully written table exists at ``path``."""
    return _read_metadata(spark, path) is not None


def get_stage_id(spark: SparkSession, path: str) -> str | None:
    """Return the unique id of the table at ``path``, if any. Each full rewrite gets a new id."""
    return (_read_metadata(spark, path) or {}).get("id")


def _require_metadata(spark: SparkSession, path: str) -> dict:
    metadata = _read_metadata(spark, path)
    if metadata is None:
        raise InputError(f"There is no finished table at {path}")
    return metadata


def read_partitions(
    spark: SparkSession, path: str, partitions: Sequence[str]
) -> DataFrame:
    """Read the given partition directories of a stage table without listing the others."""
    schema = StructType.fromJson(_require_metadata(spark, path)["schema"])
    reader = spark.read.schema(schema).option("basePath", path)
    df = reader.parquet(*(f"{path}/{partition}" for partition in partitions))
    return df.selectExpr(*map(quoted, schema.names))


def read_stage(
    spark: SparkSession, path: str, days: Sequence[str] | None = None
) -> DataFrame:
    """Read a stage table with its saved schema, optionally filtered to ``days``."""
    partitions = [""]
    if days is not None and _require_metadata(spark, path)["partition_by"][:1] == [DAY]:
        requested = (f"{DAY}={day}" for day in set(days))
        partitions = [
            subdir for subdir in requested if files.exists(spark, f"{path}/{subdir}")
        ]
    df = read_partitions(spark, path, partitions)
    return df if days is None else df.filter(F.col(DAY).isin(*days))


def write_stage(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (DAY,),
    further: Sequence[DataFrame] = (),
) -> DataFrame:
    """Write ``rows`` to ``path``, overwriting any existing table, and read the result back.

    Refuses to overwrite a directory containing unrelated files, in case the path is mistyped.
    Each DataFrame in ``further`` is appended in a separate job, and the table is marked complete
    only after the last one.
    """
    spark = rows.sparkSession
    if _has_unexpected_files(spark, path, partition_by):
        raise InputError(
            f"{path} holds files that are not part of a table, so it is not replaced"
        )
    with tuned_for_wide_rows(spark):
        for index, df in enumerate([rows, *further]):
            writer = df.write.mode("append" if index else "overwrite").partitionBy(
                *partition_by
            )
            writer.option("partitionOverwriteMode", "static").parquet(path)
    _write_metadata(rows, path, partition_by)
    return read_stage(spark, path)


def replace_partitions(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (DAY,)
) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite).

    The write is idempotent, so a failed call can be recovered by retrying it.
    """
    metadata = _read_metadata(rows.sparkSession, path)
    if metadata is not None:
        require_schema(
            rows.schema,
            StructType.fromJson(metadata["schema"]),
            f"The update of {path}",
        )
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    with tuned_for_wide_rows(rows.sparkSession):
        writer.partitionBy(*partition_by).parquet(path)
    if metadata is None:
        _write_metadata(rows, path, partition_by)


def overwrite_day_partition(rows: DataFrame, path: str, day: str) -> DataFrame:
    """Overwrite the ``day`` partition with ``rows``, even if empty, and read it back."""
    spark = rows.sparkSession
    partition_path = f"{path}/{DAY}={day}"
    if files.exists(spark, partition_path) and rows.isEmpty():
        write_stage(rows.drop(DAY).limit(0), partition_path, partition_by=())
    else:
        replace_partitions(rows, path)
    return read_stage(spark, path, [day])
