"""Tests for catalog discovery, upserts and metadata polling."""

from __future__ import annotations

import hashlib

import pytest

from oddslake.jobs.catalog import (
    discover_catalog,
    poll_metadata,
    upsert_events,
    upsert_markets,
    upsert_series,
)
from oddslake.operators.catalog import Scope
from tests.support.made_up import NOW, at, market, page, make_landing_tables
from tests.support.results import assert_same_rows, rows


def test_discovery_reports_each_market_as_new_once(make_store):
    markets = [
        {"ticker": ticker, "event_ticker": event, "status": "active"}
        for ticker, event in ("AE", "BE", "CF")
    ]
    events = [
        {"event_ticker": event, "series_ticker": series, "status": "open"}
        for event, series in (("E", ""), ("F", "T"))
    ]
    store = make_store(
        **make_landing_tables(
            page(
                "discovery",
                "/markets",
                {"ticker": "EARLY", "event_ticker": "E", "status": "active"},
            ),
            page(
                "discovery",
                "/series",
                {"ticker": "S", "tags": ["shooter"]},
                {"ticker": "T", "tags": ["football"]},
            ),
            page("discovery", "/events", *events, series_ticker="S"),
            page("discovery", "/markets", *markets),
        )
    )
    first_run_df = discover_catalog(
        store, store.read("rest_pages"), Scope(tags=("shooter",))
    )
    catalog = rows(store.read("markets"))
    second_run_df = discover_catalog(
        store, store.read("rest_pages"), Scope(tags=("shooter",))
    )
    assert sorted(rows(first_run_df, "ticker", "series_ticker", "is_new")) == [
        (ticker, "S", True) for ticker in "ABES"
    ]
    assert sorted(rows(second_run_df, "ticker", "is_new")) == [
        (ticker, False) for ticker in "ABES"
    ]
    assert_same_rows(store.read("markets"), catalog)
    assert len({market_id for market_id, *_ in catalog if market_id > 0}) == 2


def test_series_upsert_keeps_latest_record_and_stores_empty_json_as_null(make_store):
    first = {
        "ticker": "S",
        "title": "Old",
        "tags": ["Esports"],
        "additional_metadata": {"a": 1},
    }
    last = first | {
        "title": "New",
        "tags": ["x", "Esports"],
        "additional_metadata": {},
        "settlement_sources": [],
    }
    store = make_store(
        **make_landing_tables(
            page("discovery", "/series", first), page("backfill", "/series", last)
        )
    )
    upsert_series(store, store.read("rest_pages"))
    assert rows(store.read("market_series")) == [
        ("S", "New", None, ("x", "Esports"), None, None, None, at(1), at(2))
    ]


def test_event_upsert_overwrites_with_null_but_preserves_series(make_store):
    items = [
        {"event_ticker": "E", "series_ticker": "S", "title": "Final"},
        {"event_ticker": "E", "series_ticker": "T"},
    ]
    store = make_store(**make_landing_tables(page("discovery", "/events", *items)))
    for action in ("inserted", "updated"):
        assert rows(
            upsert_events(store, store.read("rest_pages")),
            "series_ticker",
            "title",
            "action",
        ) == [("S", None, action)]


def test_market_inherits_event_series_or_is_quarantined(make_store):
    items = [
        {"ticker": "M", "event_ticker": "F"},
        {"ticker": "N", "event_ticker": "UNKNOWN"},
    ]
    catalog_tables = {
        "markets": [market()],
        "market_events": [{"ticker": "F", "series_ticker": "T"}],
    }
    store = make_store(
        **catalog_tables, **make_landing_tables(page("metadata", "/markets", *items))
    )
    upsert_markets(store, store.read("rest_pages"))
    assert rows(
        store.read("markets"), "id", "event_ticker", "series_ticker", "ingest_ts"
    ) == [(1, "E", "T", NOW)]
    assert rows(
        store.read("quarantine"), "item_no", "stage", "contains(raw, 'UNKNOWN')"
    ) == [(1, "parent", True)]


def test_market_upsert_with_id_collision_is_not_committed(make_store):
    colliding_id = 1 + int(hashlib.sha256(b"N").hexdigest()[:15], 16)
    markets_page = page(
        "discovery",
        "/markets",
        {"ticker": "N", "event_ticker": "E", "series_ticker": "S"},
    )
    store = make_store(
        markets=[market(colliding_id)], **make_landing_tables(markets_page)
    )
    with pytest.raises(Exception, match="shares the id"):
        upsert_markets(store, store.read("rest_pages"))
    assert rows(store.read("markets"), "ticker") == [("M",)]


def test_each_poll_is_logged_once_and_latest_updates_market(make_store):
    polls = [
        {"ticker": t, "event_ticker": "E", "status": s, "additional_metadata": {}}
        for t, s in ("Ma", "Ma", "Mb", "Xc")
    ]
    store = make_store(
        markets=[market()], **make_landing_tables(page("metadata", "/markets", *polls))
    )
    for _ in range(2):
        poll_metadata(store, store.read("rest_pages"))
    assert sorted(
        rows(store.read("market_updates"), "status", "additional_metadata")
    ) == [("a", None), ("a", None), ("b", None)]
    assert rows(store.read("markets"), "ticker", "series_ticker", "status") == [
        ("M", "S", "b")
    ]


def test_market_inherits_series_from_event_request_parameter(make_store):
    event = {"event_ticker": "E", "series_ticker": ""}
    store = make_store(
        **make_landing_tables(
            page("discovery", "/markets", {"ticker": "M", "event_ticker": "E"}),
            page("discovery", "/events", event),
            page("discovery", "/events", event, series_ticker="ASKED"),
            page("discovery", "/events", event | {"series_ticker": "LATER"}),
        )
    )
    assert rows(
        upsert_markets(store, store.read("rest_pages")), "series_ticker", "ingest_ts"
    ) == [("ASKED", at(1))]
