"""SparkSession setup and helpers for running independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Allow tables bucketed by employee to be joined on (employee, year) without a shuffle.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Jobs run many short queries, so reduce the per-query planning and codegen overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession with skew join handling. Cluster sizing is left to the cluster config.

    `settings` override this module's defaults, which override those passed to `spark-submit`.
    """
    builder = SparkSession.builder.appName("staycast").config(
        map={**_DEFAULT_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    if is_local(spark) and not spark.conf.get(_SHUFFLE_PARTITIONS_SETTING, None):
        spark.conf.set(
            _SHUFFLE_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism
        )
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 5,
) -> list[Result]:
    """Apply `func`, which runs Spark jobs, to each item in a thread pool, preserving input order.

    A chain of short jobs, such as boosting, leaves executors idle between stages when run alone.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, so a small write does not block a large one.

    If any step fails, waits for all steps to finish, then raises the first error in argument order.
    """
    return map_concurrently(spark, lambda step: step(), steps)
