"""Streaming versions of the collector and its stages. Each micro-batch runs the corresponding batch job.

State between batches is kept in the store's tables rather than in per-key streaming state. A high-volume market
is therefore split across tasks exactly as in a batch run, and trades are deduplicated against the full history
without unbounded streaming state.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from oddslake.jobs.books import load_books
from oddslake.jobs.catalog import discover_catalog
from oddslake.jobs.collector import collect
from oddslake.jobs.settlements import capture_settlements
from oddslake.jobs.trades import ingest_trades
from oddslake.operators.catalog import Scope
from oddslake.sources.store import Store
from oddslake.streaming.ordering import arrival_ordered_writer
from oddslake.streaming.runtime import Landed


def collector(
    store: Store, frames: Landed, pages: Landed, scope: Scope = Scope()
) -> DataStreamWriter:
    """Keep all seven market tables up to date. The frame and page streams are synchronized to advance together."""

    def process_batch(frames_df: DataFrame, pages_df: DataFrame, batch_no: int) -> None:
        collect(store, frames_df, pages_df, scope, batch_no)

    return arrival_ordered_writer(store, "collector", [frames, pages], process_batch)


def book_history(store: Store, frames: Landed) -> DataStreamWriter:
    """Maintain one order book per watched market, and append a snapshot to the history on every change."""
    return arrival_ordered_writer(
        store,
        "books",
        [frames],
        lambda df, batch_no: load_books(store, df, batch_no=batch_no),
    )


def polled_books(store: Store, frames: Landed, pages: Landed) -> DataStreamWriter:
    """Like `book_history`, but also apply fallback polls to the same books. Polls that arrive too late are quarantined."""
    return arrival_ordered_writer(
        store, "polled_books", [frames, pages], partial(load_books, store)
    )


def trades(store: Store, frames: Landed) -> DataStreamWriter:
    """Append the feed's trades, deduplicating redeliveries no matter how late they arrive."""
    return arrival_ordered_writer(
        store, "trades", [frames], lambda df, _: ingest_trades(store, df)
    )


def settlements(store: Store, frames: Landed) -> DataStreamWriter:
    """Merge the feed's settlements into the settlement table."""
    return arrival_ordered_writer(
        store, "settlements", [frames], lambda df, _: capture_settlements(store, df)
    )


def discovery(store: Store, pages: Landed, scope: Scope = Scope()) -> DataStreamWriter:
    """Merge catalog pages as they land. Each new market is added to the watch list and recorded in `discoveries`."""
    return arrival_ordered_writer(
        store, "discovery", [pages], lambda df, _: discover_catalog(store, df, scope)
    )
