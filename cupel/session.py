"""Spark session setup, library settings, and helpers for running independent Spark jobs concurrently."""

import math
from collections.abc import Callable, Collection, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

BROADCAST_BYTES = "spark.cupel.broadcastBytes"
HOT_KEY_ROWS = "spark.cupel.hotKeyRows"
HISTORY_BUCKETS = "spark.cupel.historyBuckets"
TASK_ROWS = "spark.cupel.taskRows"

_SETTING_DEFAULTS = {
    # Maximum measured, uncompressed size for broadcasting a lookup table.
    BROADCAST_BYTES: 96 * 1024 * 1024,
    # Keys with fewer rows than this are never treated as skewed, regardless of their share of the table.
    HOT_KEY_ROWS: 20_000,
    # Number of product history buckets. If this changes, the next merge rebuckets the history.
    HISTORY_BUCKETS: 32,
    # Target rows per task for steps that hold a whole partition in memory.
    TASK_ROWS: 1_000_000,
}

_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Parquet files of this size hold about a million sales lines.
_BOUNDED_SPLIT_BYTES = 16 * 1024 * 1024

# These only affect performance. An externally created session produces the same results.
_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for the warehouse. If `master` is omitted, the launcher's setting applies."""
    builder = SparkSession.builder.appName("cupel").config(
        map={**_SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_setting(spark: SparkSession, name: str) -> int:
    """Return a library setting from the session config, falling back to its default."""
    return int(spark.conf.get(name, str(_SETTING_DEFAULTS[name])))


@contextmanager
def override_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before any AQE coalescing."""
    initial_partitions = spark.conf.get(_INITIAL_PARTITIONS, None)
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def partition_count_for_rows(spark: SparkSession, rows: int) -> int:
    """Return the shuffle partition count, increased if needed to average at most `TASK_ROWS` rows per task."""
    return max(
        get_shuffle_partitions(spark), math.ceil(rows / get_setting(spark, TASK_ROWS))
    )


@contextmanager
def limit_task_size(spark: SparkSession, rows: int) -> Iterator[None]:
    """Temporarily size input splits and shuffle partitions so that about `rows` rows sort without spilling."""
    split_bytes = min(spark._jconf.filesMaxPartitionBytes(), _BOUNDED_SPLIT_BYTES)
    count_key = (
        _INITIAL_PARTITIONS
        if spark.conf.get(_INITIAL_PARTITIONS, None)
        else "spark.sql.shuffle.partitions"
    )
    overrides = {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        count_key: str(partition_count_for_rows(spark, rows)),
    }
    with override_settings(spark, overrides):
        yield


def submit_all(
    spark: SparkSession, func: Callable[[Item], Result], items: Collection[Item]
) -> list[Future[Result]]:
    """Submit `func` for each item in its own thread and return the futures. Intended for a few items only.

    Running the jobs concurrently keeps a small table's job from leaving the cluster idle.
    """
    pool = ThreadPoolExecutor(max_workers=max(len(items), 1))
    futures = [
        pool.submit(inheritable_thread_target(spark)(func), item) for item in items
    ]
    pool.shutdown(wait=False)
    return futures


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Collection[Item]
) -> list[Result]:
    """Run `func` via `submit_all` and return results in input order. All calls finish before any error is raised."""
    futures = submit_all(spark, func, items)
    wait(futures)
    return [future.result() for future in futures]
