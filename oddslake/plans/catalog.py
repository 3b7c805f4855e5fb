"""Queries that discover and upsert series, events and markets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oddslake.jobs import catalog as jobs
from oddslake.jobs.intake import get_watch_list
from oddslake.operators import catalog
from oddslake.operators.keyed import last_per_key, summarize
from oddslake.sources.frames import MESSAGE_TYPES, decode_frames
from oddslake.sources.pages import CATALOG_TYPES, filter_by_caller, decode_items
from oddslake.sources.records import filter_by_type, filter_valid
from oddslake.sources.scratch import stage
from oddslake.sources.store import Store

_MERGE_COLUMNS = ("ingest_ts", "last_seen_ts", "action")
_PRICE_COLUMNS = ("yes_bid", "yes_ask", "no_bid", "no_ask", "last_price")
_SIZE_COLUMNS = ("volume", "volume_24h", "open_interest")
NEW_MARKET_COLUMNS = (
    "ticker",
    "arrival_no",
    "discovered_ts",
    "event_ticker",
    "series_ticker",
    "title",
    "close_time",
)


def catalog_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid series, event and market items, with typed timestamps, quotes and volumes."""
    return filter_valid(
        decode_items(Store(spark, data_dir).read("rest_pages"), CATALOG_TYPES)
    ).selectExpr(
        "arrival_no",
        "item_no",
        "record_type AS kind",
        "IF(record_type = 'event', event_ticker, ticker) AS ticker",
        *("series_ticker", "title", "status", "open_time", "close_time"),
        "IF(record_type = 'series', array_join(tags, '|'), NULL) AS tags",
        *(f"{price}_dollars AS {price}" for price in _PRICE_COLUMNS),
        *(f"{size}_fp AS {size}" for size in _SIZE_COLUMNS),
    )


def series_by_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest landed record of each series with a tracked tag."""
    tagged_series = catalog.filter_series_by_tags(
        decode_items(Store(spark, data_dir).read("rest_pages"), ["series"])
    )
    return last_per_key(tagged_series, ["ticker"]).selectExpr(
        "ticker", "title", "category", "array_join(tags, '|') AS tags", "received_ts"
    )


def catalog_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover the open events and markets of tagged series, upsert them into the catalog, and report new entries."""
    store = Store(spark, data_dir).branch()
    return jobs.discover_catalog(store, store.read("rest_pages"))


def new_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first-seen record of each market that discovery would add to the watch list."""
    tables = Store(spark, data_dir)
    items = stage(
        filter_valid(
            decode_items(
                filter_by_caller(tables.read("rest_pages"), "discovery"), CATALOG_TYPES
            )
        )
    )
    discovered = catalog.discover(items, tables.read("discoveries"))
    observations = catalog.sightings(
        discovered, *map(tables.read, ("market_series", "market_events", "markets"))
    )
    return (
        catalog.get_new_markets(observations)
        .selectExpr("ticker", "first.*")
        .select(*NEW_MARKET_COLUMNS)
    )


def resolve_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each watched market's id and count its valid frames by record type."""
    tables = Store(spark, data_dir)
    messages = filter_by_type(decode_frames(tables.read("feed_frames")), *MESSAGE_TYPES)
    records = catalog.filter_watched(messages, get_watch_list(tables))
    return summarize(
        records,
        ["ticker", "market_id", "record_type"],
        frames="count(*)",
        last_arrival_no="max(arrival_no)",
    )


def series_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the tagged series and return the series table. The latest record takes precedence."""
    store = Store(spark, data_dir).branch()
    return jobs.upsert_series(store, store.read("rest_pages")).selectExpr(
        *("ticker", "title", "category", "array_join(tags, '|') AS tags", "frequency"),
        *("settlement_sources", "additional_metadata", *_MERGE_COLUMNS),
    )


def event_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest record per event and return the event table. An event's series is never updated."""
    store = Store(spark, data_dir).branch()
    return jobs.upsert_events(store, store.read("rest_pages")).drop(
        "additional_metadata"
    )


def market_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest record per market and return the market table. A market's id and event are never updated."""
    store = Store(spark, data_dir).branch()
    return jobs.upsert_markets(store, store.read("rest_pages")).select(
        "ticker",
        "id",
        "event_ticker",
        "series_ticker",
        "title",
        "status",
        "result",
        "open_time",
        "close_time",
        *_MERGE_COLUMNS,
    )


def metadata_poll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statuses, quotes and volumes that metadata polls append to the market update log."""
    store = Store(spark, data_dir).branch()
    tickers = store.read("markets").selectExpr("id AS market_id", "ticker")
    new_updates = jobs.poll_metadata(store, store.read("rest_pages")).join(
        tickers, "market_id"
    )
    return new_updates.select(
        "arrival_no",
        "item_no",
        "market_id",
        "ticker",
        "event_ts",
        "status",
        "result",
        *_PRICE_COLUMNS,
        *_SIZE_COLUMNS,
    )
