"""Submit independent Spark jobs concurrently to improve cluster utilization."""

from collections.abc import Callable, Collection, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import Any, NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


class Step(NamedTuple):
    work: Callable[[], Any]
    after: Collection[str] = ()


def _run_after_dependencies(earlier: list[Future], work: Callable[[], Any]) -> Any:
    for future in earlier:
        future.result()
    return work()


def run_steps(spark: SparkSession, steps: Mapping[str, Step]) -> dict[str, Any]:
    """Run each step once its dependencies have succeeded, and return the results by step name.

    Dependencies that do not appear earlier in ``steps`` are ignored.
    """
    futures: dict[str, Future] = {}
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        for name, step in steps.items():
            dependencies = [
                futures[upstream] for upstream in step.after if upstream in futures
            ]
            run_in_job_group = inheritable_thread_target(spark)(_run_after_dependencies)
            futures[name] = pool.submit(
                copy_context().run, run_in_job_group, dependencies, step.work
            )
    return {name: future.result() for name, future in futures.items()}


def run_each(spark: SparkSession, work: Callable[[Any], Any], items: Iterable) -> list:
    """Apply ``work`` to all items concurrently and return the results in input order."""
    steps = {str(index): Step(partial(work, item)) for index, item in enumerate(items)}
    return list(run_steps(spark, steps).values())
