"""Submit independent Spark jobs concurrently, so straggler tasks do not leave the cluster idle."""

from __future__ import annotations

import contextvars
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8


def run_in_parallel(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Return ``func(item)`` for each item in input order, or raise the first failed item's error.

    Worker threads inherit the caller's job group and scratch scope, so the caller's cancellation
    and cleanup also apply to them.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run,
                _with_inherited_context(spark, func),
                item,
            )
            for item in items
        ]
        return [future.result() for future in futures]


def _with_inherited_context(
    spark: SparkSession, func: Callable[[Item], Result]
) -> Callable[[Item], Result]:
    # With pinned thread mode off, there is nothing to inherit and Spark returns its argument as is.
    decorator = inheritable_thread_target(spark)
    return func if decorator is spark else decorator(func)
