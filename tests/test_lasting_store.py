"""Tests for incremental loads into a persistent store: batch boundaries, large arrival numbers, I/O and shuffles."""

from __future__ import annotations

from decimal import Decimal
from itertools import pairwise
from pathlib import Path

import pytest

from oddslake.jobs import intake
from oddslake.jobs.archive import write_weeks
from oddslake.jobs.books import load_books
from oddslake.jobs.collector import collect
from oddslake.jobs.compaction import compact, lay_out
from oddslake.jobs.monitor import run_checks
from oddslake.jobs.settlements import capture_settlements
from oddslake.jobs.trades import ingest_trades, poll_trades
from oddslake.operators.catalog import Scope
from oddslake.operators.health import Cycle
from oddslake.plans import named_queries
from oddslake.session import run_concurrently
from oddslake.sources.store import Store
from oddslake.sources.tables import FACT_TABLES, MARKET_TABLES
from tests.support.made_up import (
    at,
    book_poll,
    corrupt_files,
    delta,
    lifecycle,
    market,
    millis,
    page,
    trade,
    trade_fields,
    make_landing_tables,
)
from tests.support.results import assert_same_rows, rows, count_shuffled_rows


def collect_range(store, arrival_filter="true", scope=Scope()):
    collect(
        store,
        store.read("feed_frames").filter(arrival_filter),
        store.read("rest_pages").filter(arrival_filter),
        scope,
    )


def metadata_page(ticker, event_ticker, **fields):
    return page(
        "metadata",
        "/markets",
        {"ticker": ticker, "event_ticker": event_ticker} | fields,
    )


def stored_book(row_id, market_id, *prices):
    ladders = {
        "yes_bids": [{"price": Decimal(price), "qty": Decimal(1)} for price in prices],
        "no_bids": [],
    }
    return {
        "id": row_id,
        "market_id": market_id,
        "event_ts": at(-(10**7)),
        "ingest_ts": at(-(10**7)),
    } | ladders


def test_results_are_independent_of_batch_boundaries(spark, make_store):
    landing_store = make_store(
        markets=[market(1, "M"), market(2, "N"), market(3, "O")],
        market_events=[{"ticker": "E", "series_ticker": "EV"}],
        **make_landing_tables(
            metadata_page("M", "E", series_ticker="B"),
            metadata_page("N", "F", series_ticker="B"),
            delta("0.5", "1", seq=1),
            metadata_page("M", "E"),
            metadata_page("N", "F", status="closed"),
            lifecycle("settled", result="no", seq=4, ticker="NEW", surprise=1),
            page("discovery", "/series", {"ticker": "T", "tags": ["Esports"]}),
            page(
                "discovery",
                "/events",
                {"event_ticker": "F", "series_ticker": "T", "status": "open"},
            ),
            page(
                "discovery",
                "/markets",
                {"ticker": "NEW", "event_ticker": "F", "status": "open"},
            ),
            metadata_page("O", "F"),
            trade("t", 0, ticker="NEW"),
            delta("0.4", "1", seq=9),
            lifecycle("settled", result="yes", ticker="NEW"),
        ),
    )

    def collect_in_batches(*boundaries):
        store = landing_store.branch()
        for low, high in pairwise([0, *boundaries, 99]):
            collect_range(store, f"arrival_no > {low} AND arrival_no <= {high}")
        return {
            name: rows(store.read(name)) for name in (*MARKET_TABLES, "quality_events")
        }

    baseline, *batched_results = run_concurrently(
        spark,
        collect_in_batches,
        lambda: collect_in_batches(3),
        lambda: collect_in_batches(5, 8),
    )
    assert {row[1]: row[3] for row in baseline["markets"]} == {
        "M": "EV",
        "N": "B",
        "O": "T",
        "NEW": "T",
    }
    for tables in batched_results:
        for name, expected in baseline.items():
            assert expected, name
            assert_same_rows(tables[name], expected)


@pytest.mark.parametrize("first", [2**46 + 1, 2**62 - 6])
def test_latest_arrival_breaks_timestamp_ties_with_large_arrival_numbers(
    spark, make_store, first
):
    records = [
        record
        for n in range(1, 9)
        for record in (delta("0.5", str(n), ts_ms=millis(0)), trade(n, 0, f"0.{n}"))
    ]
    frames = [
        frame | {"arrival_no": first + n}
        for n, frame in enumerate(make_landing_tables(*records)["feed_frames"])
    ]
    store = make_store(markets=[market()], feed_frames=frames)
    collect_range(store)
    books_df, candles_df, trades_today_df, trades_with_quotes_df = (
        named_queries()[name](spark, store.root)
        for name in (
            "latest_book",
            "trade_candles",
            "trades_today",
            "trades_with_quotes",
        )
    )
    assert rows(books_df, "yes_bids") == [('[["0.5000", "8.00"]]',)]
    assert rows(candles_df, "open_price", "close_price") == [
        (Decimal("0.1"), Decimal("0.8"))
    ]
    assert all(
        10 * price == trade_no
        for price, trade_no in rows(trades_today_df, "yes_price", "trade_no")
    )
    assert rows(trades_with_quotes_df, "snapshot_id") == 8 * rows(
        books_df, "snapshot_id"
    )


def test_batch_writes_only_affected_markets_and_empty_batch_is_noop(make_store):
    store = make_store(
        markets=[market(n, f"M{n}") for n in range(2000)],
        settlements=[{"id": n, "market_id": n, "result": "no"} for n in range(2000)],
        orderbook_snapshots=[stored_book(n, n) for n in range(2000)],
        **make_landing_tables(
            metadata_page("M7", "E"),
            delta("0.5", "1", ticker="M7", seq=1),
            lifecycle("settled", "M7", result="yes"),
        ),
    )
    collect_range(store)
    read_parquet = store.spark.read.parquet
    assert rows(read_parquet(f"{store.root}/markets"), "ticker") == [("M7",)]
    for folder in ("settlements", "channel_progress", "current_books/load=2"):
        assert rows(read_parquet(f"{store.root}/{folder}"), "market_id") == [(7,)]
    paths = set(Path(store.root).rglob("*"))
    collect_range(store, "false")
    assert set(Path(store.root).rglob("*")) == paths


def test_single_market_upserts_do_not_shuffle_unrelated_keys(make_store, monkeypatch):
    def make_market_records(ticker, seq, run_id):
        frames = delta("0.5", str(seq), ticker=ticker, seq=seq), lifecycle(
            "settled", ticker, result="yes"
        )
        return metadata_page(ticker, "E", status="closed"), *(
            frame | {"run_id": run_id} for frame in frames
        )

    initial_records = [
        record for n in range(300) for record in make_market_records(f"M{n}", 1, n)
    ]
    store = make_store(
        markets=[market(n, f"M{n}") for n in range(300)],
        **make_landing_tables(*initial_records, *make_market_records("M7", 3, 7)),
    )
    collect_range(store, "arrival_no <= 900")
    updates_by_table = {}
    original_revise = Store.revise

    def capture_updates(self, name, updates_df, **kwargs):
        updates_by_table[name] = updates_df
        return original_revise(self, name, updates_df, **kwargs)

    monkeypatch.setattr(Store, "revise", capture_updates)
    collect_range(store, "arrival_no > 900")
    keys = {
        "markets": "ticker",
        "settlements": "market_id",
        "channel_progress": "market_id",
        "subscriptions": "sid",
    }
    assert {
        name: count_shuffled_rows(updates_by_table[name], key) < 10
        for name, key in keys.items()
    } == dict.fromkeys(keys, True)
    assert rows(store.read("subscriptions").filter("gaps > 0"), "run_id", "frames") == [
        (7, 2)
    ]


@pytest.mark.parametrize("job", [load_books, ingest_trades, capture_settlements])
def test_single_market_lookup_does_not_shuffle_full_watchlist(
    make_store, make_table, monkeypatch, job
):
    frames = (
        delta("0.5", "1", ticker="M7"),
        trade("t", 0, ticker="M7"),
        lifecycle("settled", "M7", result="yes"),
    )
    store = make_store(
        markets=[market(n, f"M{n}") for n in range(300)],
        **make_landing_tables(*frames, trade("u", 0, ticker="X")),
    )
    store.revise("markets", make_table("markets", [market(8, "M8")]))
    staged_dfs, original_stage = [], intake.stage
    monkeypatch.setattr(
        intake, "stage", lambda df: staged_dfs.append(df) or original_stage(df)
    )
    assert rows(job(store, store.read("feed_frames")), "market_id") == [(7,)]
    assert 0 < sum(count_shuffled_rows(df, "ticker") for df in staged_dfs) < 10


def test_current_books_are_fully_scanned_only_after_possible_market_removal(
    make_store, make_table, monkeypatch
):
    initial_deltas = (delta("0.5", "1", ticker=ticker) for ticker in "MNO")
    markets = [market(market_id, ticker) for market_id, ticker in enumerate("MNO", 1)]
    store = make_store(
        markets=markets,
        **make_landing_tables(*initial_deltas, *(delta("0.4", qty) for qty in "123")),
    )
    load_books(store, store.read("feed_frames").filter("arrival_no <= 3"))
    read_calls, original_read = [], store.read
    monkeypatch.setattr(
        store,
        "read",
        lambda name, keys=None: read_calls.append((name, keys))
        or original_read(name, keys),
    )

    def load_and_get_market_ids(arrival_no):
        load_books(
            store, original_read("feed_frames").filter(f"arrival_no = {arrival_no}")
        )
        return sorted(
            market_id
            for (market_id,) in rows(original_read("current_books"), "market_id")
        )

    store.revise("markets", make_table("markets", [market(4, "P")]))
    assert (
        load_and_get_market_ids(4) == [1, 2, 3]
        and ("current_books", None) not in read_calls
    )
    store.revise(
        "markets",
        make_table("markets", []),
        replacing=original_read("markets").filter("ticker = 'N'"),
    )
    assert load_and_get_market_ids(5) == [1, 3]
    store.revise(
        "markets",
        make_table("markets", []),
        replacing=original_read("markets").filter("ticker = 'O'"),
    )
    compact(store, None, names=["markets"])
    assert load_and_get_market_ids(6) == [1]


def test_market_readded_to_watchlist_resumes_from_stored_book(make_store, make_table):
    store = make_store(
        markets=[market(1, "M"), market(2, "N")],
        orderbook_snapshots=[stored_book(1, 1, "0.1"), stored_book(2, 3, "0.9")],
        **make_landing_tables(
            *(delta(price, "1", ticker="N") for price in ("0.5", "0.4")),
            delta("0.2", "1"),
            *(delta("0.3", "1", ticker=ticker) for ticker in "NOPQ"),
            *(delta("0.05", "1", ticker=ticker) for ticker in "MNOPQ"),
        ),
    )
    lay_out(store, "orderbook_snapshots")

    def load_with_watchlist(tickers, arrival_filter):
        store.replace(
            "markets",
            make_table("markets", [market(1 + "MNOPQ".index(t), t) for t in tickers]),
        )
        return load_books(store, store.read("feed_frames").filter(arrival_filter))

    load_with_watchlist("MN", "arrival_no <= 2")
    load_with_watchlist("M", "arrival_no = 3")
    assert rows(store.read("current_books"), "market_id") == [(1,)]
    write_weeks(
        store,
        "orderbook_snapshots",
        make_table("orderbook_snapshots", [stored_book(3, 4, "0.8")]),
    )
    resumed_df = load_with_watchlist("MNOPQ", "arrival_no BETWEEN 4 AND 7")
    prices = sorted(
        rows(resumed_df, "market_id", "cast(yes_bids.price AS array<double>)")
    )
    assert prices == [
        (2, (0.5, 0.4, 0.3)),
        (3, (0.9, 0.3)),
        (4, (0.8, 0.3)),
        (5, (0.3,)),
    ]
    corrupt_files(store.root, "orderbook_snapshots/*/week_start=2025-08-*/*.parquet")
    assert sorted(
        rows(load_with_watchlist("MNOPQ", "arrival_no > 7"), "size(yes_bids)")
    ) == [(2,), (3,), (3,), (3,), (4,)]


def test_incremental_runs_do_not_read_old_partitions(make_store):
    historical_row = {
        "id": 1,
        "market_id": 1,
        "event_ts": at(-(10**7)),
        "ingest_ts": at(-(10**7)),
    }
    trade_poll = page(
        "trade_poll",
        "/markets/trades",
        trade_fields("before the mark", -(10**8)) | {"ticker": "M"},
    )
    store = make_store(
        markets=[market()],
        market_updates=[historical_row],
        trades=[historical_row | {"trade_id": "old"}],
        orderbook_snapshots=[
            historical_row
            | {
                "yes_bids": [{"price": Decimal("0.1"), "qty": Decimal(1)}],
                "no_bids": [],
            }
        ],
        **make_landing_tables(
            *(
                r
                for n in "23"
                for r in (
                    delta(f"0.{n}", "1"),
                    trade(n, 0),
                    metadata_page("M", "E"),
                    trade_poll,
                )
            )
        ),
    )
    run_concurrently(
        store.spark, *(lambda name=name: lay_out(store, name) for name in FACT_TABLES)
    )
    watchlist_df = store.read("markets")
    for arrival_filter, lag in (("arrival_no <= 4", 399), ("arrival_no > 4", 395)):
        collect_range(store, arrival_filter)
        store.revise("markets", watchlist_df)
        assert rows(
            poll_trades(store, store.read("rest_pages").filter(arrival_filter)),
            "mark_after",
        ) == [(at(0),)]
        assert rows(
            run_checks(store, Cycle(at(400))).filter("name = 'ingestion_lag'"),
            "observed",
        ) == [(lag,)]
        corrupt_files(store.root, "*/compacted=0.1/week_start=*/*.parquet")
    assert rows(store.read("current_books"), "size(yes_bids) AS levels") == [(3,)]


def test_polled_books_are_appended_to_history_or_quarantined(make_store):
    landing_store = make_store(
        markets=[market()],
        **make_landing_tables(
            delta("0.5", "1"), book_poll(), delta("0.4", "1"), book_poll()
        ),
    )
    combined_store = landing_store.branch()
    feed_first_store = landing_store.branch()
    cases = (combined_store, Scope(polled_books=True), "1234", []), (
        feed_first_store,
        Scope(),
        "134",
        [2],
    )
    for store, scope, stored_arrivals, quarantined_arrivals in cases:
        collect_range(store, scope=scope)
        load_books(store, store.read("feed_frames"), store.read("rest_pages"))
        assert sorted(rows(store.read("orderbook_snapshots"), "arrival_no")) == [
            (int(n),) for n in stored_arrivals
        ]
        assert rows(store.read("quarantine"), "arrival_no", "stage") == [
            (n, "order") for n in quarantined_arrivals
        ]
