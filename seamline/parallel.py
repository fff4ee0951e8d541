"""Running independent Spark actions concurrently, so that straggler tasks don't leave the cluster idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Action = Callable[[], Any]
ActionSubmitter = Callable[[Action], Future]


@contextmanager
def background(spark: SparkSession) -> Iterator[ActionSubmitter]:
    """Yield a function that submits actions to a thread pool. On exit, wait for all and raise if any failed."""
    futures = []
    with ThreadPoolExecutor() as pool:

        def submit(action: Action) -> Future:
            futures.append(
                pool.submit(
                    copy_context().run, inheritable_thread_target(spark)(action)
                )
            )
            return futures[-1]

        yield submit
    for future in futures:
        future.result()


def run_concurrently(spark: SparkSession, *actions: Action) -> list[Any]:
    """Run the actions concurrently and return their results in argument order."""
    with background(spark) as submit:
        futures = [submit(action) for action in actions]
    return [future.result() for future in futures]
