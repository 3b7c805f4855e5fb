"""The monitor job, which runs health checks, logs the results and queues alerts for downstream consumers to deliver."""

from __future__ import annotations

import logging
import threading
import time
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from oddslake.functions.times import ends_at_or_after, time_literal, micros_between
from oddslake.operators import freshness, health
from oddslake.operators.health import Cycle
from oddslake.operators.keyed import KeyFilter, union_by_name, summarize
from oddslake.operators.requests import TICK_SECONDS
from oddslake.sources.scratch import short_lived, stage
from oddslake.sources.store import Store

log = logging.getLogger(__name__)


def run_checks(store: Store, cycle: Cycle) -> DataFrame:
    """Run all health checks and append every result, pass or fail, to the health log.

    Each request is counted once, whether it comes from the request log or from the store's adopted records.
    """
    requests = union_by_name(
        cycle.recent(store.read(name)).drop("week_start")
        for name in ("api_requests", "request_records")
    )
    report = health.build_health_report(
        health.count_recent_requests(requests, cycle),
        _compute_book_ages(store, cycle),
        store.facts(),
        store.read("quality_events"),
        cycle,
    )
    return store.append(
        "health_log", report.selectExpr("*", f"{time_literal(cycle.as_of)} AS as_of")
    )


def _compute_book_ages(store: Store, cycle: Cycle) -> DataFrame:
    """Compute the order book age of each open market. History is scanned only if a book is newer than the cycle."""
    markets = store.read("markets")
    last_book_times = health.get_open_markets(markets, cycle).join(
        _update_last_book_times(store), "market_id", "left"
    )
    book_ages = stage(
        last_book_times.selectExpr(
            "ticker",
            f"{micros_between('ingest_ts', time_literal(cycle.as_of))} AS age_us",
        )
    )
    if book_ages.filter("age_us < 0").isEmpty():
        return book_ages
    return stage(
        health.compute_book_ages(markets, store.read("orderbook_snapshots"), cycle)
    )


def _update_last_book_times(store: Store) -> DataFrame:
    """Update each market's latest order book ingest time from the loads since the last cycle, and return the table."""
    existing_df = store.read("last_books") if store.exists("last_books") else None
    last_processed_load = (
        None
        if existing_df is None
        else existing_df.selectExpr("max(last_load)").first()[0]
    )
    layout = store.layout("orderbook_snapshots")
    if last_processed_load != layout.last_load:
        is_incremental = (
            last_processed_load is not None
            and last_processed_load >= layout.replaced_at
        )
        last_processed_load = last_processed_load if is_incremental else None
        new_df = store.read_since(
            "orderbook_snapshots", last_processed_load
        ).selectExpr("market_id", "ingest_ts", "true AS is_fresh")
        ingest_times = (
            union_by_name([existing_df, new_df]) if is_incremental else new_df
        )
        changed_df = summarize(
            ingest_times,
            ["market_id"],
            ingest_ts="max(ingest_ts)",
            moved="any(is_fresh)",
        ).filter("moved")
        updates = changed_df.selectExpr("*", f"{layout.last_load} AS last_load")
        store.revise(
            "last_books", updates, replacing=None if is_incremental else existing_df
        )
    return store.read("last_books")


def update_activity_gaps(
    store: Store, name: str, activity_events: DataFrame, longer_than_seconds: int
) -> datetime | None:
    """Split the gaps stored in a table at new activity events, each consisting of a key and a `ts`.

    Return the earliest time from which the table may have changed, or None if there is no new activity.
    """
    spans = stage(
        freshness.compute_activity_spans(activity_events, longer_than_seconds)
    )
    min_epoch_seconds = spans.selectExpr("min(unix_seconds(first_ts))").first()[0]
    if min_epoch_seconds is None:
        return None
    since = datetime.fromtimestamp(min_epoch_seconds, UTC)
    existing_gaps = store.read(name, KeyFilter(spans, spans.columns[0])).filter(
        ends_at_or_after(since)
    )
    store.revise(
        name,
        freshness.split_pauses(existing_gaps, spans, longer_than_seconds),
        replacing=existing_gaps,
    )
    return since


def raise_alerts(store: Store, cycle: Cycle) -> DataFrame:
    """Run one cycle and append an alert for each failed check. Alerts are not deduplicated across cycles."""
    alerts = health.alerts(run_checks(store, cycle))
    return store.append(
        "alerts", alerts.selectExpr("*", f"{time_literal(cycle.as_of)} AS as_of")
    )


def serve(
    store: Store,
    next_cycle: Callable[[], Cycle],
    stop_event: threading.Event,
    interval_seconds: float = TICK_SECONDS,
) -> None:
    """Run monitor cycles until `stop_event` is set. A failed cycle is logged, and the next one runs on schedule."""
    while not stop_event.is_set():
        start_time = time.monotonic()
        try:
            cycle = next_cycle()
            with short_lived(store.spark):
                log.info(
                    "The cycle at %s raised %d alerts",
                    cycle.as_of,
                    raise_alerts(store, cycle).count(),
                )
        except Exception:
            log.exception("A monitor cycle failed")
        stop_event.wait(max(0.0, start_time + interval_seconds - time.monotonic()))
