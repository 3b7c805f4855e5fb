"""Tests for trade ingestion from the feed, polls and backfills."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from oddslake.jobs.backfill import backfill_trades
from oddslake.jobs.trades import ingest_trades, poll_trades
from tests.support.made_up import (
    at,
    market,
    page,
    trade,
    trade_fields,
    make_landing_tables,
)
from tests.support.results import rows


def trades_page(*trades, caller="trade_poll", endpoint="/markets/trades"):
    return page(
        caller,
        endpoint,
        *(trade_fields(*trade_args) | {"ticker": "M"} for trade_args in trades),
    )


def test_deduplicates_by_id_and_timestamp_keeping_first_arrival(make_store):
    landing_tables = make_landing_tables(
        trade(7, 0, "0.1"),
        trades_page(("7", 0, "0.2"), ("7", 0.5, "0.3")),
        trade("8", 0, ticker="UNWATCHED"),
    )
    store = make_store(markets=[market()], **landing_tables)
    for expected_inserts in ([(Decimal("0.1"),), (Decimal("0.3"),)], []):
        assert (
            sorted(
                rows(
                    ingest_trades(
                        store, store.read("feed_frames"), store.read("rest_pages")
                    ),
                    "yes_price",
                )
            )
            == expected_inserts
        )


def test_polling_resumes_from_saved_watermark(make_store):
    landing_tables = make_landing_tables(
        trades_page(("a", 10.9), ("b", 5)),
        trades_page(("c", 10.2), ("d", 9.9)),
        trade("newer", 500),
    )
    store = make_store(markets=[market()], **landing_tables)
    poll_trades(store, store.read("rest_pages").filter("arrival_no = 1"))
    ingest_trades(store, store.read("feed_frames"))
    assert rows(
        poll_trades(store, store.read("rest_pages").filter("arrival_no = 2"))
    ) == [("M", 1, 1, 1, 1, at(10.9), at(10.2))]
    assert rows(store.read("channel_progress"), "channel", "last_ts") == [
        ("poll_trades", at(10.2))
    ]
    assert sorted(rows(store.read("trades"), "trade_id")) == [
        ("a",),
        ("b",),
        ("c",),
        ("newer",),
    ]


def test_backfill_partitions_by_trade_week_and_is_idempotent(make_store):
    backfill_page = trades_page(
        ("old", -at(0).timestamp()), caller="backfill", endpoint="/historical/trades"
    )
    store = make_store(markets=[market()], **make_landing_tables(backfill_page))
    for expected_inserts in ([(date(1969, 12, 29),)], []):
        assert (
            rows(backfill_trades(store, store.read("rest_pages")), "week_start")
            == expected_inserts
        )
