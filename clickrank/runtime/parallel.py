"""Run independent Spark jobs concurrently so that small jobs do not underutilize the cluster."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_PARALLEL_JOBS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_parallel(
    spark: SparkSession, *jobs: Callable[[], Any], at_once: int = MAX_PARALLEL_JOBS
) -> list:
    """Run the jobs, up to ``at_once`` concurrently, and return their results in order.

    The jobs inherit the caller's job group, scheduler pool and context variables. If any fail,
    the first exception in submission order is raised after all jobs have finished.
    """
    with ThreadPoolExecutor(min(at_once, MAX_PARALLEL_JOBS)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]


def parallel_map(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = MAX_PARALLEL_JOBS,
) -> list[Result]:
    """Apply ``func`` to each item concurrently and return the results in order."""
    return run_parallel(
        spark, *(partial(func, item) for item in items), at_once=at_once
    )
