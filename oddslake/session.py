"""Spark session configuration and parallelism helpers."""

from __future__ import annotations

import contextvars
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Required for correct results, so always applied.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Performance tuning only, so values already configured on the cluster take precedence.
PREFERRED_SETTINGS = {
    # Split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Merge a high-volume market's session windows locally before the shuffle.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# Order book history compresses so well that Spark's default partition sizes leave most cores idle in local mode.
LOCAL_SETTINGS = {
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}
# In local mode, default these to one task per core to avoid hundreds of tiny tasks.
_LOCAL_TASK_COUNTS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism",
)

# These can only be set at session creation. A streaming query reuses a few hundred generated classes in every
# micro-batch, far more than Spark's codegen cache holds by default.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# File splits are rarely smaller than 4 MB, but parsing even 256 KB justifies a separate task.
_MIN_SCAN_BYTES = 4 << 20
_REPARTITION_BYTES = 256 << 10


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to a session. Called automatically when a `Store` is opened."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    num_cores = str(spark.sparkContext.defaultParallelism)
    preferred_settings = dict(PREFERRED_SETTINGS)
    if is_local(spark):
        preferred_settings |= LOCAL_SETTINGS | dict.fromkeys(
            _LOCAL_TASK_COUNTS, num_cores
        )
    for key, value in preferred_settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def _estimate_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_input_bytes(df: DataFrame) -> list[int]:
    """Estimate the size of each leaf of the logical plan, left to right, without triggering a Spark job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return [int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())]


def is_broadcastable(staged_df: DataFrame) -> bool:
    """Return whether a staged table fits the auto-broadcast threshold and can be joined without a shuffle."""
    return (
        _estimate_bytes(staged_df)
        <= staged_df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def spread(df: DataFrame, unique_column: str) -> DataFrame:
    """Repartition a small input to increase parallelism before work that costs far more than the shuffle.

    Streaming inputs and inputs already large enough to use the whole cluster are returned unchanged.
    """
    if df.isStreaming:
        return df
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = _estimate_bytes(df)
    num_partitions = min(num_cores, size_bytes // _REPARTITION_BYTES)
    return (
        df.repartition(num_partitions, unique_column)
        if num_partitions >= 2 * (1 + size_bytes // _MIN_SCAN_BYTES)
        else df
    )


@contextmanager
def in_background(
    spark: SparkSession, *steps: Callable[[], Any]
) -> Iterator[list[Future]]:
    """Run each step on its own thread and wait for all of them on exit.

    The threads inherit the caller's job group, so cancelling the caller cancels their Spark jobs too.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(step)
            )
            for step in steps
        ]
        yield futures
    for future in futures:
        future.result()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, so small writes can use the cores a large write leaves idle."""
    with in_background(spark, *steps) as futures:
        return [future.result() for future in futures]
