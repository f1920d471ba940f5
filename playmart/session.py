"""Helpers for configuring a Spark session and running jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 shuffle partitions, Spark reports average block sizes, which would hide key skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Keep the generated code for a stream's many small jobs cached across micro-batches.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Use RocksDB because the default state store keeps all per-user state on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Streaming queries list each micro-batch's files again, by default with one task per file.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "200",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "playmart", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; master, memory and parallelism come from ``spark-submit``."""
    merged_settings = {**DEFAULT_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


def side_by_side(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so small jobs do not leave the cluster idle.

    Actions inherit the caller's job group. If one fails, the rest finish before its error is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def small_scan_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce the input partition size so tasks can sort without spilling.

    In memory, rows take over ten times their on-disk size. An explicit session setting is preserved.
    """
    config_key = "spark.sql.files.maxPartitionBytes"
    if spark.conf.get(config_key, None) is not None:
        yield
        return
    spark.conf.set(config_key, "16m")
    try:
        yield
    finally:
        spark.conf.unset(config_key)
