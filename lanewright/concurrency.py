"""Run independent Spark jobs concurrently to make use of idle executor cores."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


class JobPool(ThreadPoolExecutor):
    """Thread pool whose tasks inherit the caller's job group, tags and scratch scope."""

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(max_workers=32, thread_name_prefix="lanewright")
        self._spark = spark

    def submit(self, fn: Callable, /, *args, **kwargs) -> Future:
        wrapped_fn = inheritable_thread_target(self._spark)(fn)
        return super().submit(copy_context().run, wrapped_fn, *args, **kwargs)


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run the actions concurrently and return their results in submission order."""
    with JobPool(spark) as pool:
        return [
            future.result() for future in [pool.submit(action) for action in actions]
        ]
