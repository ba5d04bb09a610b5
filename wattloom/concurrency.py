"""Submit independent Spark jobs concurrently so that straggler tasks don't leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Key = TypeVar("Key")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8


def map_concurrently(
    spark: SparkSession, keys: Iterable[Key], job: Callable[[Key], Result]
) -> dict[Key, Result]:
    """Run ``job`` concurrently for each key in the caller's job group. Raise the first failure in key order."""
    keys = list(keys)
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(job), key) for key in keys
        }
        return {key: future.result() for key, future in futures.items()}


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list:
    """Run distinct jobs concurrently and return their results in argument order."""
    return list(map_concurrently(spark, jobs, lambda job: job()).values())
