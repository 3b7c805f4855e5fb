"""Operational queries on the collector's runs, progress and requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oddslake.jobs import collector, logs
from oddslake.operators import requests, runs
from oddslake.sources.store import Store


def collector_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collector end to end on the landed data and report the growth of each market table."""
    source_store = Store(spark, data_dir)
    return collector.run_collector(source_store.branch(), source_store)


def channel_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last sequence number per market and channel, which marks where collection stopped."""
    store = Store(spark, data_dir).branch()
    return logs.track_progress(store, store.read("feed_frames")).drop("last_ts")


def run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each collector run with the traffic it processed."""
    store = Store(spark, data_dir).branch()
    return logs.update_run_ledger(
        store, *map(store.read, ("run_records", "request_records", "feed_frames"))
    )


def collector_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each host's downtime between consecutive runs."""
    return runs.compute_downtime(
        *map(
            Store(spark, data_dir).read,
            ("run_records", "request_records", "feed_frames"),
        )
    )


def request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated HTTP attempts as request log rows."""
    store = Store(spark, data_dir).branch()
    return logs.log_requests(store, store.read("request_records")).drop("week_start")


def endpoint_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate failure rates, rate limit hits and latency by endpoint class and hour."""
    return requests.compute_endpoint_health(
        Store(spark, data_dir).read("request_records")
    )
