"""Queries that check the health and completeness of the collected data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from oddslake.jobs import monitor
from oddslake.operators import freshness, health, reconciliation, requests, statuses
from oddslake.operators.health import Cycle
from oddslake.plans import AS_OF
from oddslake.sources.scratch import stage
from oddslake.sources.store import Store


def health_report(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run one monitor cycle and return the results of all six health checks."""
    results = monitor.run_checks(Store(spark, data_dir).branch(), Cycle(as_of))
    return results.select("name", "ticker", "ok", "level", "observed", "message")


def monitor_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the alerts raised by one monitor cycle."""
    return monitor.raise_alerts(Store(spark, data_dir).branch(), Cycle(as_of)).drop(
        "as_of", "week_start"
    )


def _load_recent_requests(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> DataFrame:
    return health.count_recent_requests(
        Store(spark, data_dir).read("request_records"), Cycle(as_of)
    )


def _load_book_ages(spark: SparkSession, data_dir: str, as_of: datetime) -> DataFrame:
    tables = Store(spark, data_dir)
    return stage(
        health.compute_book_ages(
            tables.read("markets"), tables.read("orderbook_snapshots"), Cycle(as_of)
        )
    )


def check_failure_rate(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Check whether the request failure rate over the last hour exceeds the threshold."""
    return health.check_failure_rate(
        _load_recent_requests(spark, data_dir, as_of), Cycle(as_of)
    )


def check_rate_limits(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Check whether requests were rate limited in the last hour."""
    return health.check_rate_limits(
        _load_recent_requests(spark, data_dir, as_of), Cycle(as_of)
    )


def check_stale_markets(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Check for open markets without a recent book."""
    return health.check_stale_markets(
        _load_book_ages(spark, data_dir, as_of), Cycle(as_of)
    )


def check_ingestion_lag(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Check for open markets whose latest book is more than five minutes old."""
    return health.check_ingestion_lag(_load_book_ages(spark, data_dir, as_of))


def check_partitions(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Check whether any fact table is missing the partition for the upcoming week."""
    return health.check_partitions(Store(spark, data_dir).facts(), Cycle(as_of))


def check_schema_drift(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Check whether unknown fields were logged in the last hour."""
    return health.check_schema_drift(
        Store(spark, data_dir).read("quality_events"), Cycle(as_of)
    )


def monitor_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the request checks at 30-second intervals over the full history and return the alert episodes."""
    attempts = requests.deduplicate_requests(
        Store(spark, data_dir).read("request_records"), "ts", "status_code"
    )
    return requests.alert_episodes(requests.request_ticks(attempts))


def stale_episodes(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find past intervals in which an open market had no stored book for longer than the staleness threshold."""
    tables = Store(spark, data_dir)
    return freshness.find_stale_episodes(
        tables.read("markets"), tables.read("orderbook_snapshots"), as_of
    )


def stale_threshold_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-series quantiles of the time between book updates, for tuning staleness thresholds."""
    tables = Store(spark, data_dir)
    return freshness.compute_pause_quantiles(
        tables.read("orderbook_snapshots"), tables.read("markets")
    )


def market_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each market's books, trades, polls and outcome were all recorded."""
    tables = Store(spark, data_dir)
    return reconciliation.compute_market_coverage(
        tables.read("markets"),
        tables.facts(),
        tables.read("settlements"),
        tables.read("quality_events"),
    )


def quote_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored books against the quotes reported by the exchange at each poll."""
    tables = Store(spark, data_dir)
    return reconciliation.reconcile_quotes(
        tables.read("market_updates"), tables.read("orderbook_snapshots")
    )


def volume_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals with missing or duplicate trades by reconciling against the exchange's cumulative volume."""
    tables = Store(spark, data_dir)
    return reconciliation.reconcile_volume(
        tables.read("market_updates"), tables.read("trades")
    )


def market_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the polls at which a market's status or result changed."""
    return statuses.detect_status_changes(Store(spark, data_dir).read("market_updates"))


def status_transition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the observed status transitions and flag those that violate the market lifecycle."""
    return statuses.audit_transitions(Store(spark, data_dir).read("market_updates"))
