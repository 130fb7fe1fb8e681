"""Helpers for running independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


@contextmanager
def background(
    spark: SparkSession, threads: int = 16
) -> Iterator[Callable[[Callable[[], T]], Future[T]]]:
    """Yield a non-blocking function that submits an action to a thread pool. Waits for all actions on exit.

    Actions inherit the caller's job group and scratch scope.
    """
    with ThreadPoolExecutor(threads) as pool:
        yield lambda action: pool.submit(
            copy_context().run, inheritable_thread_target(spark)(action)
        )


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run the actions concurrently, so straggler tasks don't leave the cluster idle, and return their results.

    If an action fails, its exception is raised after all actions have finished.
    """
    if len(actions) < 2:
        return [action() for action in actions]
    with background(spark, len(actions)) as submit:
        futures = [submit(action) for action in actions]
    return [future.result() for future in futures]
