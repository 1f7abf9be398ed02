"""Intermediate tables written to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from clickrank.errors import InputError
from clickrank.runtime import files

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset, and is then given a temporary one.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if scratch_dir:
        return scratch_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise InputError(
            f"Set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clickrank-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the scratch directory, with ``purpose`` as its name prefix."""
    return f"{get_scratch_dir(spark)}/clickrank/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def cleaning_up() -> Iterator[None]:
    """On exit, delete the temporary tables created in a ``with`` block or decorated call.

    Intended for jobs that write out all their results, so no return value depends on those tables.
    """
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def new_temporary_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path that is deleted by ``cleaning_up`` or on application exit."""
    temp_dir = new_scratch_path(spark, purpose)
    cleanup = files.make_temporary_folder(spark, temp_dir)
    if (stack := _cleanup_stack.get()) is not None:
        stack.callback(cleanup)
    return f"{temp_dir}/data"


def store(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` as a temporary Parquet table and read it back.

    This truncates the lineage like a checkpoint, and also gives downstream reads column pruning,
    predicate pushdown and an accurate size estimate.
    """
    spark = rows.sparkSession
    path = new_temporary_path(spark, purpose)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def enable_checkpoints(spark: SparkSession) -> None:
    """Set the checkpoint directory, if unset, so iterative MLlib jobs can truncate lineage."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_scratch_dir(spark))
