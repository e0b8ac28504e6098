"""Spark session creation, temporary config overrides and concurrent job submission."""

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column costs more than planning a wide feature table.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A play compresses to about ten bytes, so even a file of a few megabytes is worth splitting.
    "spark.sql.files.openCostInBytes": str(256 * 1024),
    # Rolling means cost far more per byte than a plain scan, so keep small shuffles parallel too.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": str(256 * 1024),
    # A single feature job generates more classes than fit in the default codegen cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Maps (session, config key) to (reference count, value before the first override).
_ACTIVE_CONF_OVERRIDES: dict[tuple[SparkSession, str], tuple[int, str | None]] = {}
_CONF_OVERRIDES_LOCK = threading.Lock()


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session tuned for these jobs. The tuning does not affect results."""
    builder = SparkSession.builder.appName("formbook").config(
        map={**SESSION_DEFAULTS, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def holding(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Temporarily override a session config, restoring it when the last thread using the override exits."""
    with _CONF_OVERRIDES_LOCK:
        ref_count, original_value = _ACTIVE_CONF_OVERRIDES.get((spark, setting)) or (
            0,
            spark.conf.get(setting, None),
        )
        spark.conf.set(setting, value)
        _ACTIVE_CONF_OVERRIDES[spark, setting] = ref_count + 1, original_value
    try:
        yield
    finally:
        with _CONF_OVERRIDES_LOCK:
            ref_count, original_value = _ACTIVE_CONF_OVERRIDES.pop((spark, setting))
            if ref_count > 1:
                _ACTIVE_CONF_OVERRIDES[spark, setting] = ref_count - 1, original_value
            elif original_value is None:
                spark.conf.unset(setting)
            else:
                spark.conf.set(setting, original_value)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete the shuffle files of queries planned inside the block once they have run.

    Otherwise the files remain until driver garbage collection, and a multi-step job needs disk for all of them at once.
    """
    return holding(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def run_in_parallel(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Run the independent Spark jobs of ``func(item)`` concurrently and return the results in input order.

    The first failure is raised after running items finish; pending items are cancelled.
    """
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
