"""Run independent Spark jobs concurrently, so that small jobs and straggler tasks do not leave cores idle."""

from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


class JobPool(ThreadPoolExecutor):
    """Thread pool whose Spark jobs inherit the caller's job group, tags and scheduler pool. Waits for them on exit."""

    def __init__(self, spark: SparkSession, max_workers: int) -> None:
        super().__init__(max_workers)
        self._spark = spark

    def submit(self, job: Callable, /, *args: Any, **kwargs: Any) -> Future:
        return super().submit(
            inheritable_thread_target(self._spark)(job), *args, **kwargs
        )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list:
    """Run jobs concurrently and return their results in order. Errors are raised only after all jobs have finished."""
    with JobPool(spark, len(jobs)) as pool:
        return [future.result() for future in list(map(pool.submit, jobs))]


def prefetch(
    spark: SparkSession,
    items: Iterable,
    prepare: Callable[[Any], Any],
    cleanup: Callable[[Any], None],
) -> Iterator[tuple]:
    """Yield ``(item, prepare(item))`` pairs while preparing the next item in the background.

    Results and errors arrive in input order. If the iterator fails or is closed early, ``cleanup`` is called on any
    successfully prepared results for the caller's current item and the prefetched one.
    """
    pending = deque()

    def yield_next_result() -> Iterator[tuple]:
        item, future = pending[0]
        yield item, future.result()
        pending.popleft()

    with JobPool(spark, 2) as pool:
        try:
            for item in items:
                pending.append((item, pool.submit(prepare, item)))
                if len(pending) == 2:
                    yield from yield_next_result()
            if pending:
                yield from yield_next_result()
        finally:
            for _, future in pending:
                if future.exception() is None:
                    cleanup(future.result())
