"""Running NumPy and Arrow code on the executors, in batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from clickrank.runtime import files
from clickrank.runtime.scratch import new_scratch_path

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Working arrays take some tens of bytes per byte of text, which Spark's default would not allow.
BATCH_BYTES = "2m"

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_initialized_contexts = WeakSet()


def _distribute_package(spark: SparkSession) -> None:
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as content:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            content.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    folder = new_scratch_path(spark, "code")
    files.make_temporary_folder(spark, folder)
    files.write_bytes(spark, f"{folder}/clickrank-workers.zip", archive.getvalue())
    spark.sparkContext.addPyFile(f"{folder}/clickrank-workers.zip")


def prepare_workers(spark: SparkSession) -> None:
    """Let executors import this library, and bound Arrow batches unless the session does."""
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    # A package that is no folder came in an archive, which Spark has already passed on.
    if _PACKAGE_DIR.is_dir() and spark.sparkContext not in _initialized_contexts:
        _initialized_contexts.add(spark.sparkContext)
        _distribute_package(spark)


def arrow_type(kind: str) -> pa.DataType:
    """The Arrow form of a DDL type. This needs the session, so a task cannot call it."""
    return to_arrow_type(DataType.fromDDL(kind))


def make_arrow_udf(
    spark: SparkSession, function: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """A column function that applies ``function`` to one Arrow array per argument."""
    prepare_workers(spark)

    def apply(*columns: pa.Array) -> pa.Array:
        return function(*columns)

    apply.__name__ = function.__name__
    return F.arrow_udf(apply, result_type)


def map_partitions(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    columns: str,
) -> DataFrame:
    """Turn each partition's stream of batches into a stream with the DDL ``columns``."""
    prepare_workers(rows.sparkSession)
    return rows.mapInArrow(function, columns)
