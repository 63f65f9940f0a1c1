"""Run independent loads concurrently."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, loads: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run the loads in a thread pool and return their results by name.

    A failed load does not cancel the others. Failures are raised as an ``ExceptionGroup`` once all have finished.
    """
    with ThreadPoolExecutor() as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(load))
            for name, load in loads.items()
        }
    failures = {
        name: future.exception()
        for name, future in futures.items()
        if future.exception()
    }
    if failures:
        raise ExceptionGroup(
            f"Failed to load: {', '.join(failures)}", list(failures.values())
        )
    return {name: future.result() for name, future in futures.items()}
