"""The collector job, which ingests landed frames and pages into all seven market tables."""

from __future__ import annotations

import os
import socket
import time
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, lit

from oddslake import __version__
from oddslake.jobs.books import bootstrap_current_books, record_books
from oddslake.jobs.catalog import BatchCatalog
from oddslake.jobs.logs import follow_subscriptions, save_progress
from oddslake.jobs.settlements import record_settlements
from oddslake.jobs.trades import record_trades
from oddslake.operators import catalog, feed, quality, settlements
from oddslake.operators.catalog import Scope
from oddslake.operators.keyed import KeyFilter, union_by_name, summarize
from oddslake.session import is_broadcastable, run_concurrently
from oddslake.sources.frames import BOOK_TYPES, LIFECYCLE, TRADE, decode_frames
from oddslake.sources.pages import filter_by_caller, decode_items
from oddslake.sources.records import filter_by_type, to_quarantine_rows, filter_valid
from oddslake.sources.scratch import stage
from oddslake.sources.store import Store
from oddslake.sources.tables import FACT_TABLES, MARKET_TABLES

ENVIRONMENTS = ("demo", "prod")
CALLERS = ("discovery", "metadata", "sweep")


class CollectionResult(NamedTuple):
    """The result of one batch: the rows `added` to each fact table and the `market_items` that were merged."""

    added: dict[str, DataFrame]
    market_items: DataFrame


def collect(
    store: Store,
    frames: DataFrame,
    pages: DataFrame,
    scope: Scope = Scope(),
    batch_no: int | None = None,
) -> CollectionResult:
    """Ingest one batch, with the same result as processing its records sequentially in arrival order.

    Discovery runs first, in parallel with frame decoding, because it determines the arrival from which each new
    market is watched. After that, the tables are independent and are written concurrently. Tables with no incoming
    data are neither read nor written. Rejected records, schema drift and dropped frames are logged as quality
    events.
    """
    pages = filter_by_caller(
        pages, *CALLERS, *(["book_poll"] if scope.polled_books else [])
    )
    (items, batch_catalog, discovered_items), decoded_frames, _ = run_concurrently(
        store.spark,
        lambda: _run_discovery(store, pages, scope),
        lambda: stage(decode_frames(frames)),
        lambda: bootstrap_current_books(store),
    )
    all_records = union_by_name([decoded_frames, items])
    watch_list, batch_sources = run_concurrently(
        store.spark,
        lambda: _build_batch_watch_list(store, all_records, discovered_items),
        all_records.selectExpr("coalesce(caller, record_type)").distinct().collect,
    )
    watched_items, messages = catalog.filter_watched(
        items, watch_list
    ), catalog.filter_watched(decoded_frames, watch_list)
    messages = messages if is_broadcastable(watch_list) else stage(messages)
    polls = filter_by_caller(watched_items, "metadata")
    market_items = union_by_name(
        [
            filter_by_type(discovered_items, "market"),
            catalog.extract_polled_markets(
                polls, batch_catalog.events, batch_catalog.discoveries
            ),
        ]
    )
    book_records = (
        union_by_name([messages, filter_by_caller(watched_items, "book_poll")])
        if scope.polled_books
        else messages
    )
    outcomes = settlements.from_feed(messages), settlements.from_sweep(watched_items)
    # Map each table to its sources (message types or callers) and its write step.
    steps = {
        "orderbook_snapshots": (
            [*BOOK_TYPES, "book_poll"],
            lambda: record_books(store, book_records, batch_no),
        ),
        "trades": ([TRADE], lambda: record_trades(store, messages)),
        "market_series": (
            ["discovery"],
            lambda: batch_catalog.merge_series(
                filter_by_type(discovered_items, "series")
            ),
        ),
        "market_events": (
            ["discovery"],
            lambda: batch_catalog.merge_events(
                filter_by_type(discovered_items, "event")
            ),
        ),
        "markets": (
            ["discovery", "metadata"],
            lambda: batch_catalog.merge_markets(market_items),
        ),
        "market_updates": (
            ["metadata"],
            lambda: store.append("market_updates", catalog.market_updates(polls)),
        ),
        "settlements": (
            [LIFECYCLE, "sweep"],
            lambda: record_settlements(store, *outcomes),
        ),
        "channel_progress": (
            [*BOOK_TYPES, TRADE],
            lambda: save_progress(store, feed.progress_writes(messages)),
        ),
    }
    active_steps = {
        name: step
        for name, (sources, step) in steps.items()
        if any(source in sources for (source,) in batch_sources)
    }
    results = run_concurrently(
        store.spark,
        *active_steps.values(),
        lambda: follow_subscriptions(
            store, all_records, quality.record_events(all_records, watch_list)
        ),
        lambda: store.append("quarantine", to_quarantine_rows(all_records)),
    )
    return CollectionResult(
        {name: df for name, df in zip(active_steps, results) if name in FACT_TABLES},
        market_items,
    )


def _run_discovery(
    store: Store, pages: DataFrame, scope: Scope
) -> tuple[DataFrame, BatchCatalog, DataFrame]:
    """Decode the pages and run discovery. Return the staged items, their batch catalog and the discovered items."""
    items = stage(decode_items(pages))
    batch_catalog = BatchCatalog(store, items)
    candidates = filter_by_caller(filter_valid(items), "discovery")
    return (
        items,
        batch_catalog,
        (
            candidates.limit(0)
            if candidates.isEmpty()
            else batch_catalog.discover(candidates, scope)[0]
        ),
    )


def _build_batch_watch_list(
    store: Store, records: DataFrame, discovered_items: DataFrame
) -> DataFrame:
    """Build the watch list for the tickers in `records`, including markets that are discovered but not yet merged.

    Every step of the batch joins against it, so it is pruned to those tickers even after a full catalog scan.
    """
    ticker_filter = KeyFilter(records, "ticker")
    markets = catalog.get_market_ids(
        store.read("markets", ticker_filter), discovered_items
    )
    watch_list = catalog.build_watch_list(
        markets, store.read("discoveries", ticker_filter)
    )
    return stage(watch_list.join(records.select("ticker").distinct(), "ticker"))


@contextmanager
def recorded_run(store: Store, env: str) -> Iterator[int]:
    """Record the start of a run and yield its ID. The stop is recorded only if the block exits without an error."""
    if env not in ENVIRONMENTS:
        raise ValueError(f"env must be one of {ENVIRONMENTS}, not {env!r}")
    run_id = time.time_ns() // 1000

    def append_run_record(**values: str | int) -> None:
        columns = {name: lit(value) for name, value in values.items()} | {
            "ts": current_timestamp()
        }
        store.append(
            "run_records",
            store.spark.range(run_id, run_id + 1, 1, 1)
            .toDF("run_id")
            .withColumns(columns),
        )

    append_run_record(
        kind="start",
        env=env,
        version=__version__,
        host=socket.gethostname(),
        pid=os.getpid(),
    )
    yield run_id
    append_run_record(kind="stop")


def run_collector(
    store: Store, landing_store: Store, env: str = "demo", scope: Scope = Scope()
) -> DataFrame:
    """Ingest all data in `landing_store` as one recorded run and report the growth of each market table."""
    tables_before = {name: store.read(name) for name in MARKET_TABLES}
    with recorded_run(store, env):
        result = collect(
            store,
            landing_store.read("feed_frames"),
            landing_store.read("rest_pages"),
            scope,
        )
    return _compute_table_growth(
        tables_before, {name: store.read(name) for name in MARKET_TABLES}, result.added
    )


def _compute_table_growth(
    before: dict[str, DataFrame],
    after: dict[str, DataFrame],
    added: dict[str, DataFrame],
) -> DataFrame:
    """Return each table's row counts before and after, and the number of rows and distinct markets or tickers added.

    For the stored fact tables, only file-level row counts are read.
    """

    def select_with_table_name(
        tables: dict[str, DataFrame], column_expr: str
    ) -> list[DataFrame]:
        return [
            df.selectExpr(f"'{name}' AS table_name", column_expr)
            for name, df in tables.items()
        ]

    spark = before["markets"].sparkSession
    table_names_expr = f"explode(array{tuple(before)}) AS table_name"
    table_names_df = spark.range(0, 1, 1, 1).selectExpr(
        table_names_expr, "NULL AS market_id"
    )
    combined_df = union_by_name(
        [
            table_names_df,
            *select_with_table_name(before, "1 AS was"),
            *select_with_table_name(after, "1 AS now"),
            *select_with_table_name(added, "market_id"),
        ]
    )
    return summarize(
        combined_df,
        ["table_name"],
        rows_before="count(was)",
        rows_added="count(now) - count(was)",
        rows_after="count(now)",
        tickers_added=f"IF(table_name IN {FACT_TABLES}, count(DISTINCT market_id), count(now) - count(was))",
    )
