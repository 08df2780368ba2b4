"""Run independent Spark actions concurrently, so that small writes do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run all actions in the caller's job group and return their results in order.

    If an action fails, the others still finish before its exception is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def memoize_action(action: Callable[[], Result]) -> Callable[[], Result]:
    """Return a lazy, thread-safe wrapper: the first caller runs `action`, and the others wait for the cached result."""
    lock, cached_action = Lock(), cache(action)

    def get_result() -> Result:
        with lock:
            return cached_action()

    return get_result
