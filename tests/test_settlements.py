"""Test settlement ingestion from the feed, REST sweeps and backfills."""

from __future__ import annotations

from decimal import Decimal

import pytest

from oddslake.jobs.backfill import backfill_settlements
from oddslake.jobs.settlements import capture_settlements
from tests.support.made_up import NOW, at, lifecycle, market, page, make_landing_tables
from tests.support.results import assert_same_rows, rows


def finalized(ticker, result, event="E", **overrides):
    return {
        "ticker": ticker,
        "event_ticker": event,
        "status": "finalized",
        "result": result,
        "last_price_dollars": "0.99",
    } | overrides


def test_sweep_overwrites_feed_settlement_but_preserves_first_ingest_time(make_store):
    sweep = page(
        "sweep", "/markets", finalized("M", "", close_time=at(0.9).isoformat())
    )
    store = make_store(
        markets=[market()],
        **make_landing_tables(
            lifecycle("settled", result="yes", settlement_value="1"), sweep
        ),
    )
    for _ in range(2):
        settlements_df = capture_settlements(
            store, store.read("feed_frames"), store.read("rest_pages")
        )
        assert rows(settlements_df.drop("id")) == [
            (1, NOW, at(1), "unknown", Decimal("0.99"), "sweep")
        ]


@pytest.fixture
def backfill_store(make_store):
    historical = [
        finalized("A", "no"),
        finalized("B", "yes"),
        finalized("C", "yes", event="UNKNOWN"),
        {"ticker": 1},
    ]
    return make_store(
        **make_landing_tables(
            page("backfill", "/series", {"ticker": "S", "tags": ["Esports"]}),
            page(
                "backfill",
                "/markets",
                finalized("A", "yes"),
                finalized("B", ""),
                series_ticker="S",
            ),
            page("backfill", "/historical/markets", *historical, series_ticker="S"),
            page(
                "backfill",
                "/historical/markets",
                finalized("D", "no"),
                series_ticker="UNTAGGED",
            ),
            page("backfill", "/events/E")
            | {"raw": '{"event": {"event_ticker": "E", "series_ticker": ""}}'},
        )
    )


def test_backfill_writes_event_market_and_settlement_and_quarantines_orphans(
    backfill_store,
):
    store = backfill_store
    table_names = (
        "market_series",
        "market_events",
        "markets",
        "settlements",
        "quarantine",
    )
    report_df = backfill_settlements(store, store.read("rest_pages"))
    assert sorted(rows(report_df, "ticker", "result", "action")) == [
        ("A", "yes", "inserted"),
        ("C", "yes", "orphan"),
    ]
    assert rows(store.read("market_events"), "ticker", "series_ticker") == [("E", "S")]
    assert rows(store.read("settlements"), "market_id") == rows(
        store.read("markets"), "id"
    )
    assert sorted(rows(store.read("quarantine"), "item_no", "stage")) == [
        (2, "parent"),
        (3, "item"),
    ]
    assert_same_rows(store.read("backfill_counts"), [("S", False, 1), (None, True, 1)])
    first_run_rows = [rows(store.read(name)) for name in table_names]
    backfill_settlements(store, store.read("rest_pages"))
    for name, expected in zip(table_names, first_run_rows):
        assert_same_rows(store.read(name), expected)


def test_backfill_with_explicit_series_ignores_tags(backfill_store):
    report_df = backfill_settlements(
        backfill_store, backfill_store.read("rest_pages"), series=["UNTAGGED"]
    )
    assert rows(report_df, "ticker", "series_ticker") == [("D", "UNTAGGED")]
    assert rows(backfill_store.read("market_series")) == []
