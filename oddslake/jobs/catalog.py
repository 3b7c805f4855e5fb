"""Jobs that maintain the series, event and market tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from oddslake.functions.ids import market_id
from oddslake.jobs.intake import admitted, admit_watched_records, quarantine_records
from oddslake.operators import catalog
from oddslake.operators.catalog import DEFAULT_TAGS, Scope
from oddslake.operators.keyed import KeyFilter, union_by_name, with_merge_actions
from oddslake.session import run_concurrently
from oddslake.sources.pages import CATALOG_TYPES, filter_by_caller, decode_items
from oddslake.sources.records import filter_by_type
from oddslake.sources.scratch import stage
from oddslake.sources.store import Store


class BatchCatalog:
    """A snapshot of the catalog rows referenced by a batch of staged items, taken before the batch is merged.

    The snapshot is resolved once per batch. Other tickers are filtered out at scan time, so sort and shuffle costs
    scale with the size of the batch rather than the catalog.
    """

    def __init__(self, store: Store, items: DataFrame) -> None:
        ticker_cols = sorted(
            {"ticker", "event_ticker", "series_ticker"} & set(items.columns)
        )
        ticker_filter = KeyFilter(
            items.selectExpr(
                f"explode(array({', '.join(ticker_cols)}, params.series_ticker)) AS ticker"
            ),
            "ticker",
        )
        self._store = store
        self.series, self.events, self.markets, self.discoveries = (
            store.read(name, ticker_filter)
            for name in ("market_series", "market_events", "markets", "discoveries")
        )

    def discover(
        self, items: DataFrame, scope: Scope = Scope()
    ) -> tuple[DataFrame, DataFrame]:
        """Run discovery and add first-seen tickers to `discoveries`. Return the discovered items and all `sightings`.

        This must run before the merges to keep reruns idempotent. It persists whether each market is new, and
        therefore when watching starts, before the market table changes.
        """
        discovered_items = stage(
            catalog.discover(
                filter_by_caller(items, "discovery"), self.discoveries, scope
            )
        )
        sightings = catalog.sightings(
            discovered_items, self.series, self.events, self.markets
        )
        first_seen = sightings.join(self.discoveries, ["kind", "ticker"], "left_anti")
        new_discoveries = self._store.add(
            "discoveries", first_seen.selectExpr("kind", "ticker", "first.*", "is_new")
        )
        self.discoveries = union_by_name([self.discoveries, new_discoveries])
        return discovered_items, sightings

    def merge_series(self, items: DataFrame) -> DataFrame:
        """Upsert series items and return the inserted or updated rows."""
        return self._store.revise(
            "market_series", catalog.merge_series(self.series, items)
        )

    def merge_events(self, items: DataFrame) -> DataFrame:
        """Upsert event items and return the inserted or updated rows."""
        return self._store.revise(
            "market_events", catalog.merge_events(self.events, items)
        )

    def merge_markets(self, items: DataFrame) -> DataFrame:
        """Upsert market items and return the inserted or updated rows."""
        markets_by_id = self._store.read(
            "markets", KeyFilter(items.selectExpr(f"{market_id('ticker')} AS id"), "id")
        )
        return self._store.revise(
            "markets", catalog.merge_markets(self.markets, items, markets_by_id)
        )

    def merge_all(self, items: DataFrame) -> None:
        """Upsert series, event and market items into their tables concurrently."""
        run_concurrently(
            self._store.spark,
            lambda: self.merge_series(filter_by_type(items, "series")),
            lambda: self.merge_events(filter_by_type(items, "event")),
            lambda: self.merge_markets(filter_by_type(items, "market")),
        )


def discover_catalog(
    store: Store, pages: DataFrame, scope: Scope = Scope()
) -> DataFrame:
    """Run discovery on landed pages, upsert the results and return a summary of each discovered ticker."""
    with admitted(
        store, decode_items(filter_by_caller(pages, "discovery"), CATALOG_TYPES)
    ) as items:
        batch_catalog = BatchCatalog(store, items)
        discovered_items, sightings = batch_catalog.discover(items, scope)
        batch_catalog.merge_all(discovered_items)
    return sightings.selectExpr(
        "kind",
        "ticker",
        "last.series_ticker",
        "sightings",
        "first.discovered_ts AS first_seen_ts",
        "last.received_ts AS last_seen_ts",
        "is_new",
    )


def upsert_series(
    store: Store, pages: DataFrame, tags: Sequence[str] = DEFAULT_TAGS
) -> DataFrame:
    """Upsert every landed series that has at least one of the given tags."""
    with admitted(store, decode_items(pages, ["series"])) as items:
        existing_df = store.read("market_series")
        batch_catalog = BatchCatalog(store, items)
        return with_merge_actions(
            existing_df,
            batch_catalog.merge_series(catalog.filter_series_by_tags(items, tags)),
            "ticker",
        )


def upsert_events(store: Store, pages: DataFrame) -> DataFrame:
    """Upsert every landed event whose series can be resolved."""
    with admitted(store, decode_items(pages, ["event"])) as items:
        existing_df = store.read("market_events")
        batch_catalog = BatchCatalog(store, items)
        return with_merge_actions(
            existing_df,
            batch_catalog.merge_events(catalog.resolve_event_series(items)),
            "ticker",
        )


def upsert_markets(store: Store, pages: DataFrame) -> DataFrame:
    """Upsert the markets landed by discovery, metadata polls and backfills.

    A market without a series inherits the one its event would have after `upsert_events`, regardless of arrival
    order. If the series is still unresolved, the item is quarantined.
    """
    with admitted(store, decode_items(pages, ["event", "market"])) as items:
        existing_df = store.read("markets")
        batch_catalog = BatchCatalog(store, items)
        market_items = filter_by_caller(
            filter_by_type(items, "market"), "discovery", "metadata", "backfill"
        )
        markets = catalog.resolve_market_series(
            market_items, batch_catalog.events, catalog.resolve_event_series(items)
        )
        merged_df, _ = run_concurrently(
            store.spark,
            lambda: batch_catalog.merge_markets(
                markets.filter("series_ticker IS NOT NULL")
            ),
            lambda: quarantine_records(
                store,
                markets.filter("series_ticker IS NULL"),
                "parent",
                "the series is unknown",
            ),
        )
    return with_merge_actions(existing_df, merged_df, "ticker")


def poll_metadata(store: Store, pages: DataFrame) -> DataFrame:
    """Log every poll of a watched market, refresh the market table and return the appended updates."""
    with admit_watched_records(
        store, decode_items(filter_by_caller(pages, "metadata"), ["market"])
    ) as polls:
        batch_catalog = BatchCatalog(store, polls)
        appended_df, _ = run_concurrently(
            store.spark,
            lambda: store.append("market_updates", catalog.market_updates(polls)),
            lambda: batch_catalog.merge_markets(
                catalog.extract_polled_markets(
                    polls, batch_catalog.events, batch_catalog.discoveries
                )
            ),
        )
    return appended_df
