"""End-to-end tests for the collector."""

from __future__ import annotations

import pytest

from oddslake.jobs.collector import run_collector
from oddslake.operators.runs import build_runs
from oddslake.sources.store import Store
from oddslake.sources.tables import MARKET_TABLES
from tests.support.made_up import delta, lifecycle, page, trade, make_landing_tables
from tests.support.results import assert_same_rows, rows

NEW_MARKET = {"ticker": "M", "event_ticker": "E", "status": "active"}
LANDING_ROWS = make_landing_tables(
    page("discovery", "/series", {"ticker": "S", "tags": ["Esports"]}),
    page(
        "discovery",
        "/events",
        {"event_ticker": "E", "series_ticker": "S", "status": "open"},
    ),
    delta("0.9", "1"),
    trade("too early", 0),
    page("metadata", "/markets", NEW_MARKET),
    page("discovery", "/markets", NEW_MARKET),
    delta("0.5", "1", seq=1),
    delta("made-up junk", "1"),
    delta("0.4", "1", seq=2),
    trade("in time", 0),
    page("metadata", "/markets", NEW_MARKET | {"status": "closed"}),
    lifecycle("settled", result="yes"),
)
EXPECTED_ROW_COUNTS = dict.fromkeys(MARKET_TABLES, 1) | {"orderbook_snapshots": 2}


def test_collection_starts_at_market_discovery_and_is_idempotent(make_store):
    landing_store = make_store(**LANDING_ROWS)
    store = landing_store.branch()
    assert_same_rows(
        run_collector(store, landing_store, "prod"),
        [(name, 0, n, n, 1) for name, n in EXPECTED_ROW_COUNTS.items()],
    )
    assert_same_rows(
        run_collector(store, landing_store, "prod"),
        [(name, n, 0, n, 0) for name, n in EXPECTED_ROW_COUNTS.items()],
    )
    assert rows(store.read("trades"), "trade_id") == [("in time",)]
    assert sorted(rows(store.read("orderbook_snapshots"), "array_size(yes_bids)")) == [
        (1,),
        (2,),
    ]
    assert rows(store.read("markets"), "series_ticker", "status") == [("S", "closed")]
    assert rows(store.read("channel_progress"), "last_seq") == [(2,)]
    assert rows(store.read("quarantine"), "arrival_no") == [(8,)]
    assert (
        rows(build_runs(store.read("run_records")), "env", "end_ts > start_ts")
        == [("prod", True)] * 2
    )


@pytest.mark.parametrize("failing_table", ["markets", "orderbook_snapshots"])
def test_rerun_recovers_from_write_failure(make_store, monkeypatch, failing_table):
    landing_store = make_store(**LANDING_ROWS)
    store = landing_store.branch()
    original_write = Store._write

    def write_or_fail(self, name, *args, **kwargs):
        if name == failing_table:
            raise OSError("made-up crash")
        return original_write(self, name, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Store, "_write", write_or_fail)
        run_collector(store, landing_store)
    assert (
        dict(rows(run_collector(store, landing_store), "table_name", "rows_after"))
        == EXPECTED_ROW_COUNTS
    )
    assert rows(store.read("trades"), "market_id") == rows(store.read("markets"), "id")
    assert rows(
        build_runs(store.read("run_records")).orderBy("run_id"), "end_ts IS NOT NULL"
    ) == [(False,), (True,)]


def test_rejects_unknown_environment(make_store):
    with pytest.raises(ValueError, match="env"):
        run_collector(make_store(), make_store(), "staging")
