"""Runtime helpers shared by all jobs: data validation, step timing and concurrent execution."""

import logging
import time
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

MAX_PARALLEL_STEPS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


class DataCheckError(RuntimeError):
    """Raised when a job's output fails reconciliation with its input. The output is not published."""


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Fail fast with a ``ValueError`` if any required column is missing."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")


def require_equal_counts(description: str, expected: int, actual: int) -> None:
    """Raise ``DataCheckError`` with both row counts if they differ."""
    if expected != actual:
        raise DataCheckError(f"{description}: expected {expected} rows, found {actual}")


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where tasks run in the driver process and share its disk and memory."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


@contextmanager
def timed(step: str) -> Iterator[None]:
    """Log the start of a step, and its duration when it finishes."""
    log.info("%s: started", step)
    start_time = time.monotonic()
    yield
    log.info("%s: finished in %.1f s", step, time.monotonic() - start_time)


def parallel_map(
    spark: SparkSession, step: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``step`` to each item in a thread pool, so that small Spark jobs can share the cluster."""
    with ThreadPoolExecutor(MAX_PARALLEL_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in order."""
    return parallel_map(spark, lambda step: step(), steps)
