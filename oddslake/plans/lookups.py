"""Lookup queries on the store, mainly for verifying that data is being ingested."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from oddslake.operators import lookups
from oddslake.plans import TODAY
from oddslake.sources.store import Store


def latest_book(
    spark: SparkSession, data_dir: str, ticker: str | None = None
) -> DataFrame:
    """Return the latest stored book for `ticker`, or for every market if omitted."""
    tables = Store(spark, data_dir)
    return lookups.latest_book(
        tables.read("orderbook_snapshots"), tables.read("markets"), ticker
    )


def trades_today(
    spark: SparkSession, data_dir: str, ticker: str | None = None, today: date = TODAY
) -> DataFrame:
    """Return trades since midnight, oldest first, for `ticker` or for every market if omitted."""
    tables = Store(spark, data_dir)
    return lookups.get_trades_since(
        tables.read("trades"), tables.read("markets"), today, ticker
    )


def active_by_category(
    spark: SparkSession, data_dir: str, category: str = "esports"
) -> DataFrame:
    """Return the active and upcoming markets in a series category, earliest close time first."""
    tables = Store(spark, data_dir)
    return lookups.get_active_by_category(
        tables.read("markets"), tables.read("market_series"), category
    )


def active_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten active markets."""
    return lookups.get_active_markets(Store(spark, data_dir).read("markets"))


def markets_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count markets by status."""
    return lookups.count_markets_by_status(Store(spark, data_dir).read("markets"))


def book_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten markets with the most recently stored books."""
    tables = Store(spark, data_dir)
    return lookups.get_book_activity(
        tables.read("markets"), tables.read("orderbook_snapshots")
    )


def recently_traded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recently traded tickers."""
    return lookups.get_recently_traded(Store(spark, data_dir).read("trades"))


def most_traded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten tickers by trade count."""
    return lookups.get_most_traded(Store(spark, data_dir).read("trades"))


def recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three latest collector runs."""
    return lookups.recent_runs(Store(spark, data_dir).read("run_records"))


def recent_quality_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty latest data quality events."""
    return lookups.get_recent_quality_events(
        Store(spark, data_dir).read("quality_events")
    )
