"""Backfill markets that closed before they were collected, along with their settlements and trades."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from oddslake.jobs.catalog import BatchCatalog
from oddslake.jobs.intake import admitted, quarantine_records
from oddslake.jobs.settlements import record_settlements
from oddslake.jobs.trades import record_trades
from oddslake.operators import catalog, settlements
from oddslake.operators.catalog import DEFAULT_TAGS
from oddslake.operators.keyed import join_lookup, union_by_name, summarize
from oddslake.session import run_concurrently
from oddslake.sources.pages import CATALOG_TYPES, filter_by_caller, decode_items
from oddslake.sources.scratch import stage
from oddslake.sources.store import Store


def backfill_settlements(
    store: Store,
    pages: DataFrame,
    series: Sequence[str] | None = None,
    tags: Sequence[str] = DEFAULT_TAGS,
) -> DataFrame:
    """Backfill resolved markets with their events and settlements, and return the action taken for each market.

    Processes `series` if given, otherwise the series matching any of `tags`. Only series selected by tag are merged
    into the catalog. Per-series and total counts of the markets written are saved to `backfill_counts`.
    """
    with admitted(
        store, decode_items(filter_by_caller(pages, "backfill"), CATALOG_TYPES)
    ) as items:
        selected_series_df = tagged_series_df = catalog.filter_series_by_tags(
            items, tags
        )
        if series is not None:
            selected_series_df = store.spark.createDataFrame(
                [(ticker,) for ticker in series], "ticker string"
            )
            tagged_series_df = tagged_series_df.limit(0)
        batch_catalog = BatchCatalog(store, items)
        markets_df = settlements.get_backfilled_markets(
            items, selected_series_df, batch_catalog.events
        )
        markets_df = stage(
            settlements.with_backfill_action(
                markets_df, batch_catalog.markets, store.read("settlements")
            )
        )
        valid_df = markets_df.filter("NOT is_orphan")
        counts_df = valid_df.rollup("series_ticker").count()
        run_concurrently(
            store.spark,
            lambda: batch_catalog.merge_all(
                union_by_name(
                    [tagged_series_df, _get_parent_events(items, valid_df), valid_df]
                )
            ),
            lambda: record_settlements(
                store, settlements.extract_backfill_outcomes(valid_df)
            ),
            lambda: quarantine_records(
                store, markets_df.filter("is_orphan"), "parent", "the event is unknown"
            ),
            lambda: store.replace(
                "backfill_counts",
                counts_df.selectExpr(
                    "*", "series_ticker IS NULL AS is_total", "count AS markets_written"
                ),
            ),
        )
    return markets_df.selectExpr(
        *("ticker", "event_ticker", "series_ticker", "result"),
        "last_price_dollars AS settlement_value",
        "received_ts AS settled_ts",
        "action",
    )


def _get_parent_events(items: DataFrame, markets_df: DataFrame) -> DataFrame:
    """Return the parent event items for the given markets, filling a null `series_ticker` from the child markets."""
    event_series_df = summarize(
        markets_df, ["event_ticker"], child_series="min(series_ticker)"
    )
    events_df = join_lookup(
        catalog.resolve_event_series(items), event_series_df, "event_ticker"
    )
    return events_df.selectExpr(
        "* EXCEPT (series_ticker, child_series)",
        "coalesce(series_ticker, child_series) AS series_ticker",
    )


def backfill_trades(store: Store, pages: DataFrame) -> DataFrame:
    """Append historical trades for known markets to their weekly partitions, regardless of age. Return the new rows.

    Run `backfill_settlements` first so that trades for the backfilled markets are included.
    """
    decoded_df = decode_items(
        pages.filter("endpoint = '/historical/trades'"), ["polled_trade"]
    )
    with admitted(
        store, decoded_df, catalog.build_watch_list(store.read("markets"))
    ) as records:
        return record_trades(store, records)
