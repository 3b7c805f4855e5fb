"""A streaming service that runs the collector and then the monitor's health checks on the newly written data.

Each batch is ingested, its requests are logged, and `alert_episodes` is updated through the latest input timestamp.
Only ticks from the batch's earliest record onward are re-evaluated, so a late record corrects the episodes it
affects without scanning older weeks. Alerts are only recorded; no notifications are sent.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from oddslake.functions.times import ends_at_or_after, to_utc
from oddslake.jobs.collector import collect
from oddslake.jobs.logs import log_requests
from oddslake.jobs.monitor import update_activity_gaps
from oddslake.operators import episodes
from oddslake.operators.catalog import Scope
from oddslake.operators.freshness import STALE_AFTER_SECONDS
from oddslake.operators.health import LAG_WARNING_SECONDS, filter_time_range
from oddslake.operators.keyed import KeyFilter, union_by_name
from oddslake.operators.requests import LOOK_BACK_MINUTES, TICK_SECONDS
from oddslake.session import run_concurrently
from oddslake.sources.scratch import stage
from oddslake.sources.store import Store
from oddslake.streaming.ordering import arrival_ordered_writer
from oddslake.streaming.runtime import Landed


@dataclass(frozen=True)
class Watch:
    """Start time and thresholds for the health checks. Keep these the same across restarts."""

    start: datetime
    look_back_minutes: int = LOOK_BACK_MINUTES
    stale_after_seconds: int = STALE_AFTER_SECONDS


def monitored_collector(
    store: Store,
    frames: Landed,
    pages: Landed,
    *requests: Landed,
    watch: Watch,
    scope: Scope = Scope(),
    until: datetime | None = None,
) -> DataStreamWriter:
    """Ingest frames and pages, log requests from one or more streams, and maintain `alert_episodes`.

    Ticks after `until` (by default, the current time) are not evaluated, regardless of record timestamps.
    """

    def process_batch(
        frames_df: DataFrame, pages_df: DataFrame, *args: DataFrame | int
    ) -> None:
        # Stage the requests: they are reused, and each use of any part of the micro-batch rescans all its sources.
        requests_df = stage(union_by_name(args[:-1]))
        batch_no = args[-1]
        batch_df = union_by_name([frames_df, pages_df, requests_df])
        _snapshot_initial_markets(store)
        epoch_expr = "unix_seconds(coalesce(received_ts, ts))"
        collected, _, (min_epoch, max_epoch) = run_concurrently(
            store.spark,
            lambda: collect(store, frames_df, pages_df, scope, batch_no),
            lambda: log_requests(store, requests_df),
            batch_df.selectExpr(f"min({epoch_expr})", f"max({epoch_expr})").first,
        )
        if min_epoch is not None:
            since = datetime.fromtimestamp(min_epoch, UTC)
            phases_df = store.read(
                "market_phases", KeyFilter(collected.market_items, "ticker")
            ).filter(ends_at_or_after(since))
            store.revise(
                "market_phases",
                episodes.market_phases(phases_df, collected.market_items),
                replacing=phases_df,
            )
            now = min(
                datetime.fromtimestamp(max_epoch, UTC),
                to_utc(until or datetime.now(UTC)),
            )
            run_checks_until(store, watch, now, since)

    return arrival_ordered_writer(
        store, "monitored_collector", [frames, pages, *requests], process_batch
    )


def run_checks_until(
    store: Store, watch: Watch, now: datetime, changed_since: datetime | None = None
) -> None:
    """Evaluate pending ticks up to `now`, and re-evaluate ticks from `changed_since` onward.

    The stream calls this after every batch. Call it between stream runs to raise alerts when no data arrives.
    """
    _snapshot_initial_markets(store)
    progress = store.read("monitor_progress").first()
    books_layout = store.layout("orderbook_snapshots")
    _record_book_pauses(store, watch, progress.last_load if progress else None)
    first_tick = math.ceil(to_utc(watch.start).timestamp() / TICK_SECONDS)
    first_tick, next_tick = progress[:2] if progress else (first_tick, first_tick)
    resume_tick = (
        next_tick
        if changed_since is None
        else min(next_tick, math.ceil(changed_since.timestamp() / TICK_SECONDS))
    )
    ticks = range(
        max(resume_tick, first_tick),
        max(next_tick, math.floor(to_utc(now).timestamp() / TICK_SECONDS) + 1),
    )
    since, end = (
        datetime.fromtimestamp(tick * TICK_SECONDS, UTC)
        for tick in (ticks.start - 1, ticks.stop)
    )

    def read_recent(name: str) -> DataFrame:
        return filter_time_range(
            store.read(name), since - timedelta(minutes=watch.look_back_minutes), end
        )

    phases_df, gaps_df = (
        store.read(name).filter(ends_at_or_after(since))
        for name in ("market_phases", "book_pauses")
    )
    failures_df = union_by_name(
        [
            episodes.find_market_failures(
                phases_df, gaps_df, store.read("markets"), watch.stale_after_seconds
            ),
            episodes.find_request_failures(
                read_recent("api_requests"), watch.look_back_minutes
            ),
            episodes.find_drift_failures(
                read_recent("quality_events"), watch.look_back_minutes
            ),
        ]
    )
    stored_df = store.read("alert_episodes").filter(
        ends_at_or_after(since, "last_tick")
    )
    store.revise(
        "alert_episodes",
        episodes.continued(stored_df, failures_df, ticks),
        replacing=stored_df,
    )
    new_progress = {
        "first_tick": first_tick,
        "next_tick": ticks.stop,
        "last_load": books_layout.last_load,
    }
    one_row_df = store.spark.range(0, 1, 1, 1)
    store.revise(
        "monitor_progress",
        one_row_df.selectExpr(
            *(f"{value} AS {name}" for name, value in new_progress.items())
        ),
    )


def _snapshot_initial_markets(store: Store) -> None:
    """Snapshot each market's state on the service's first run, before catalog updates overwrite it."""
    if not store.exists("market_phases"):
        store.replace("market_phases", store.read("markets"))


def _record_book_pauses(store: Store, watch: Watch, last_load: int | None) -> None:
    if last_load == store.layout("orderbook_snapshots").last_load:
        return
    activity_df = store.read_since("orderbook_snapshots", last_load).selectExpr(
        "market_id", "ingest_ts AS ts"
    )
    update_activity_gaps(
        store,
        "book_pauses",
        activity_df,
        min(LAG_WARNING_SECONDS, watch.stale_after_seconds),
    )
