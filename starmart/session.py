"""Helpers for creating a Spark session and temporarily overriding its settings."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# These settings improve performance and cleanup; they do not affect job results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.maxConcurrentOutputFileWriters": "64",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Per session and config key: the original value, then the active overrides from oldest to newest.
_conf_overrides: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_conf_lock = Lock()


def create_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session with the recommended settings. Omit ``master`` under ``spark-submit``."""
    builder = SparkSession.builder.appName("starmart")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(overrides or {})}
    ).getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit.

    If blocks overlap across threads, the most recent active override takes precedence.
    """
    with ExitStack() as stack:
        for key, value in values.items():
            stack.enter_context(_override_setting(spark, key, value))
        yield


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks for a stage that is compute-heavy relative to its input size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so that small jobs share the cluster.

    Every action runs to completion even if another fails; the first failure is then raised.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def _override_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    token = object()
    with _conf_lock:
        values = _conf_overrides.get((spark, key)) or {None: spark.conf.get(key, None)}
        spark.conf.set(key, value)
        _conf_overrides[spark, key] = values | {token: value}
    try:
        yield
    finally:
        with _conf_lock:
            values = _conf_overrides.pop((spark, key))
            del values[token]
            *earlier, latest = values.values()
            if earlier:
                _conf_overrides[spark, key] = values
            if latest is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, latest)
