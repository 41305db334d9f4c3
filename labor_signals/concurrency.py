"""Run independent Spark actions concurrently so that small jobs do not leave the cluster idle."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Step:
    """An action and the names of the upstream steps that must succeed before it starts."""

    action: Callable[[], Any]
    after: Sequence[str] = ()


def run_steps(spark: SparkSession, steps: Mapping[str, Step]) -> dict[str, Any]:
    """Run each step once its dependencies succeed, and return the results by step name.

    Failures are raised only after all steps finish, so no writes continue in the background.
    """

    def run_step(step: Step, dependencies: list[Future]) -> Any:
        for dependency in dependencies:
            dependency.result()
        return step.action()

    futures = {}
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        for name, step in steps.items():
            dependencies = [futures[upstream_name] for upstream_name in step.after]
            futures[name] = pool.submit(
                inheritable_thread_target(spark)(run_step), step, dependencies
            )
    return {name: future.result() for name, future in futures.items()}


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in input order."""
    steps = {str(index): Step(action) for index, action in enumerate(actions)}
    return list(run_steps(spark, steps).values())
