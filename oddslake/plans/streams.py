"""Queries that replay landed data through a streaming job, restarting it between batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from oddslake.jobs.collector import CALLERS, recorded_run
from oddslake.operators.catalog import get_new_markets
from oddslake.operators.keyed import union_by_name, summarize
from oddslake.plans.books import SOURCE_COLUMN, format_book_history
from oddslake.plans.catalog import NEW_MARKET_COLUMNS
from oddslake.plans.settlements import SETTLEMENT_COLUMNS
from oddslake.plans.trades import TRADE_COLUMNS
from oddslake.sources.pages import filter_by_caller
from oddslake.sources.store import Store
from oddslake.sources.tables import MARKET_TABLES
from oddslake.streaming import health, ingest, markets, monitor
from oddslake.streaming.runtime import run_available_now, replay_batches

DEFAULT_BATCHES = 2
MONITOR_START = datetime(2025, 12, 24, 18, 20, tzinfo=UTC)


def _replay_stream(
    spark: SparkSession,
    data_dir: str,
    job: Callable[[Store, DataFrame], DataStreamWriter],
    batches: int,
    source: str = "feed_frames",
    adopt: Iterable[str] = ("markets",),
) -> Store:
    tables = Store(spark, data_dir)
    store = tables.branch(adopt)
    source_df = tables.read(source)
    for streams in replay_batches({source: source_df}, batches):
        run_available_now(job(store, *streams))
    return store


def collector_stream_restart(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Run the streaming collector with restarts between batches and return each market's final state."""
    tables = Store(spark, data_dir)
    store = tables.branch(MARKET_TABLES)
    sources = {
        "feed_frames": tables.read("feed_frames"),
        "rest_pages": filter_by_caller(tables.read("rest_pages"), *CALLERS),
    }
    for streams in replay_batches(sources, batches):
        with recorded_run(store, "demo"):
            run_available_now(ingest.collector(store, *streams))
    counter_tables = {
        "books_added": "orderbook_snapshots",
        "trades_added": "trades",
        "updates_added": "market_updates",
    }
    added_counts = summarize(
        union_by_name(
            store.read_own(name).selectExpr("*", f"1 AS {counter}")
            for counter, name in counter_tables.items()
        ),
        ["market_id"],
        **{counter: f"count({counter})" for counter in counter_tables},
        last_checksum="max_by(checksum, arrival_no * books_added)",
    )
    outcomes = store.read("settlements").selectExpr(
        "market_id", "result AS settlement_result"
    )
    final_markets = store.read("markets").selectExpr(
        "id AS market_id", "ticker", "status"
    )
    joined = final_markets.join(added_counts, "market_id", "left").join(
        outcomes, "market_id", "left"
    )
    return joined.fillna(0, list(counter_tables)).drop("market_id")


def stream_book_history(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Return the change-only book history written by the streaming job."""
    store = _replay_stream(spark, data_dir, ingest.book_history, batches)
    return format_book_history(store.read("orderbook_snapshots"), store)


def stream_polled_books(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Return the books appended from streamed frames and fallback polls, resuming from each market's latest book."""
    tables = Store(spark, data_dir)
    store = tables.branch(["markets", "orderbook_snapshots"])
    polls = filter_by_caller(tables.read("rest_pages"), "book_poll")
    for streams in replay_batches(
        {"feed_frames": tables.read("feed_frames"), "rest_pages": polls}, batches
    ):
        run_available_now(ingest.polled_books(store, *streams))
    return format_book_history(
        store.read_own("orderbook_snapshots"), store, SOURCE_COLUMN
    )


def stream_monitor_service(
    spark: SparkSession,
    data_dir: str,
    batches: int = DEFAULT_BATCHES,
    start: datetime = MONITOR_START,
    days: int = 14,
) -> DataFrame:
    """Run health checks every 30 seconds alongside the collector for `days` days and return the alert episodes."""
    tables = Store(spark, data_dir)
    store = tables.branch([*MARKET_TABLES, "quality_events"])
    config = monitor.Watch(start)
    end = start + timedelta(days=days)
    sources = {
        name: tables.read(name)
        for name in ("feed_frames", "rest_pages", "request_records")
    }
    for streams in replay_batches(
        sources | {"rest_pages": filter_by_caller(sources["rest_pages"], *CALLERS)},
        batches,
    ):
        run_available_now(
            monitor.monitored_collector(store, *streams, watch=config, until=end)
        )
    monitor.run_checks_until(store, config, end)
    return store.read("alert_episodes").drop("week_start")


def stream_trades(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Return the deduplicated feed trades appended by the streaming job."""
    store = _replay_stream(
        spark, data_dir, ingest.trades, batches, adopt=("markets", "trades")
    )
    return store.read_own("trades").select(*TRADE_COLUMNS, "market_id")


def stream_settlements(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Return the settlement table maintained by the streaming job."""
    store = _replay_stream(
        spark, data_dir, ingest.settlements, batches, adopt=("markets", "settlements")
    )
    return store.read("settlements").selectExpr(*SETTLEMENT_COLUMNS)


def stream_discovery(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Return one row per new market found by streaming discovery."""
    store = _replay_stream(
        spark, data_dir, ingest.discovery, batches, "rest_pages", adopt=MARKET_TABLES
    )
    return get_new_markets(store.read("discoveries")).select(*NEW_MARKET_COLUMNS)


def stream_market_status(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Track each watched market's status, result and close time from lifecycle messages."""
    return _replay_stream(spark, data_dir, markets.market_status, batches).read(
        "market_states"
    )


def stream_trade_candles(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Build one-minute candles incrementally from the feed, updating them for late-arriving trades."""
    return (
        _replay_stream(spark, data_dir, markets.trade_candles, batches)
        .read("minute_candles")
        .drop("week_start")
    )


def stream_trade_quotes(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Enrich each live trade with the best quotes as of its arrival."""
    return (
        _replay_stream(spark, data_dir, markets.trade_quotes, batches)
        .read("quoted_trades")
        .drop("week_start")
    )


def stream_subscription_health(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Maintain running counts of lost frames, redeliveries and reconnects per subscription."""
    return (
        _replay_stream(spark, data_dir, health.subscription_health, batches)
        .read("subscriptions")
        .drop("last_arrival_no")
    )


def stream_request_health(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Evaluate the failure-rate and rate-limit checks at every tick, incrementally from the request stream."""
    store = _replay_stream(
        spark, data_dir, health.request_health, batches, "request_records"
    )
    return store.read("request_ticks").drop("week_start")


def stream_market_silences(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Return the alerts raised when an open market has no book messages for 30 minutes."""
    return (
        _replay_stream(spark, data_dir, health.market_silences, batches)
        .read("silences")
        .drop("week_start")
    )
