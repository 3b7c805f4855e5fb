"""Queries that capture, backfill and reconcile market outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oddslake.jobs import backfill
from oddslake.jobs.intake import get_watch_list
from oddslake.jobs.settlements import capture_settlements
from oddslake.operators import catalog, settlements, trade_history
from oddslake.operators.keyed import union_by_name
from oddslake.sources.frames import LIFECYCLE, decode_frames
from oddslake.sources.pages import filter_by_caller, decode_items
from oddslake.sources.records import filter_valid
from oddslake.sources.store import Store

SETTLEMENT_COLUMNS = (
    "market_id",
    "result",
    "settlement_value",
    "settled_ts",
    "ingest_ts",
    "coalesce(source, 'stored') AS source",
)


def _read_market_items(tables: Store, caller: str) -> DataFrame:
    return decode_items(filter_by_caller(tables.read("rest_pages"), caller), ["market"])


def settlements_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the outcomes of watched markets from feed lifecycle messages."""
    tables = Store(spark, data_dir)
    decoded = decode_frames(tables.read("feed_frames"), [LIFECYCLE])
    return settlements.from_feed(
        catalog.filter_watched(decoded, get_watch_list(tables))
    )


def settlements_from_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the outcomes of watched markets from REST sweep responses."""
    tables = Store(spark, data_dir)
    return settlements.from_sweep(
        catalog.filter_watched(
            _read_market_items(tables, "sweep"), get_watch_list(tables)
        )
    )


def settlement_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the outcomes from the feed and sweeps, and return the settlement table."""
    store = Store(spark, data_dir).branch()
    merged = capture_settlements(
        store, store.read("feed_frames"), store.read("rest_pages")
    )
    return merged.selectExpr(*SETTLEMENT_COLUMNS)


def historical_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the historical and recently finalized markets of tagged series, preferring the recent record."""
    tables = Store(spark, data_dir)
    series = catalog.filter_series_by_tags(
        decode_items(
            filter_by_caller(tables.read("rest_pages"), "backfill"), ["series"]
        )
    )
    return settlements.deduplicate_historical_markets(
        _read_market_items(tables, "backfill"), series
    ).selectExpr(
        "ticker",
        "event_ticker",
        "series_ticker",
        "status",
        "result",
        "last_price_dollars AS last_price",
        "endpoint",
    )


def settlement_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill closed markets with their events and outcomes, and report the action taken for each."""
    store = Store(spark, data_dir).branch()
    return backfill.backfill_settlements(store, store.read("rest_pages"))


def settlement_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find markets with conflicting outcomes across the store, feed, sweep and backfill."""
    tables = Store(spark, data_dir)
    stored_outcomes = tables.read("settlements").selectExpr(
        "market_id", "result", "settlement_value", "'stored' AS source"
    )
    outcomes = [
        catalog.with_ticker(stored_outcomes, tables.read("markets")),
        settlements.from_feed(
            filter_valid(decode_frames(tables.read("feed_frames"), [LIFECYCLE]))
        ),
        settlements.from_sweep(filter_valid(_read_market_items(tables, "sweep"))),
        settlements.extract_backfill_outcomes(
            filter_valid(_read_market_items(tables, "backfill"))
        ),
    ]
    return settlements.find_conflicts(union_by_name(outcomes))


def closing_price_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well closing prices predicted outcomes, per series."""
    tables = Store(spark, data_dir)
    closing_prices = trade_history.get_closing_prices(
        tables.read("markets"), tables.read("trades"), tables.read("settlements")
    )
    return trade_history.compute_price_calibration(closing_prices)
