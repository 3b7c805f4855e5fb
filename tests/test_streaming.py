"""Tests for streaming-specific behavior: batch replay, restarts, and table state between micro-batches."""

from __future__ import annotations

import os
import time
from decimal import Decimal
from functools import partial
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from oddslake.jobs.books import load_books
from oddslake.jobs.collector import collect
from oddslake.jobs.monitor import raise_alerts
from oddslake.jobs.settlements import capture_settlements
from oddslake.jobs.trades import ingest_trades
from oddslake.sources.tables import MARKET_TABLES
from oddslake.streaming import health, ingest, markets, monitor, ordering, runtime
from oddslake.streaming.runtime import Landed, run_available_now
from tests.support.made_up import (
    arrow_table,
    at,
    book_poll,
    delta,
    lifecycle,
    market,
    page,
    trade,
    make_landing_tables,
)
from tests.support.results import assert_same_rows, rows


@pytest.fixture
def feed(spark, tmp_path):
    """Write landing files and run a job from its checkpoint until caught up. By default, don't wait for more data."""
    file_numbers = count()

    def write_and_run(
        store, job, sources=("feed_frames",), timeout_seconds=0, **landing_tables
    ):
        for name in sources:
            source_dir = tmp_path / f"{name}.parquet"
            source_dir.mkdir(exist_ok=True)
            if landing_tables.get(name):
                pq.write_table(
                    arrow_table(name, landing_tables[name]),
                    source_dir / f"{next(file_numbers)}.parquet",
                )
        run_available_now(
            job(
                store,
                *(
                    Landed(spark, tmp_path, name, patience_seconds=timeout_seconds)
                    for name in sources
                ),
            )
        )

    return write_and_run


@pytest.mark.parametrize(
    ("module", "job", "sources", "tables"),
    [
        (
            ingest,
            "collector",
            ("feed_frames", "rest_pages"),
            (*MARKET_TABLES, "quarantine", "current_books", "discoveries"),
        ),
        (markets, "market_status", ("feed_frames",), ("market_states",)),
        (markets, "trade_candles", ("feed_frames",), ("minute_candles",)),
        (
            markets,
            "trade_quotes",
            ("feed_frames",),
            ("quoted_trades", "quote_books", "quarantine"),
        ),
        (
            health,
            "subscription_health",
            ("feed_frames",),
            ("subscriptions", "quality_events"),
        ),
        (health, "market_silences", ("feed_frames",), ("feed_pauses",)),
        (health, "request_health", ("request_records",), ("request_ticks",)),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_batch_replay_after_crash_is_idempotent(
    make_store, feed, monkeypatch, module, job, sources, tables
):
    def crash_after_batch(store, name, stream, handler):
        return runtime.each_batch(
            store, name, stream, lambda *args: (handler(*args), 1 / 0)
        )

    landing_tables = make_landing_tables(
        page("discovery", "/series", {"ticker": "S", "tags": ["Esports"]}),
        page(
            "discovery",
            "/events",
            {"event_ticker": "E", "series_ticker": "S", "status": "open"},
        ),
        page("metadata", "/markets", {"ticker": "M", "event_ticker": "E"}),
        delta("0.5", "1", seq=1),
        trade("t", 0, seq=5),
        delta("0.6", "1", seq=6),
        lifecycle("settled", result="yes"),
        {"raw": "made-up junk"},
    )
    store = make_store(markets=[market()])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="ZeroDivisionError"
    ):
        for target_module in (ordering, health, markets):
            patch.setattr(target_module, "each_batch", crash_after_batch)
        feed(
            store,
            getattr(module, job),
            sources,
            request_records=[{"request_no": 1, "ts": at(0)}],
            **landing_tables,
        )
    rows_before_replay = {name: rows(store.read(name)) for name in tables}
    feed(store, getattr(module, job), sources)
    for name, expected in rows_before_replay.items():
        assert expected, name
        assert_same_rows(store.read(name), expected)


def land_files(landing_dir, table_name, rows_by_file, spacing_seconds=1.0):
    """Write each list of rows to a Parquet file, staggering modification times. Return the largest size in bytes."""
    (landing_dir / f"{table_name}.parquet").mkdir(exist_ok=True)
    paths = [
        landing_dir / f"{table_name}.parquet/backlog {index}.parquet"
        for index in range(len(rows_by_file))
    ]
    base_mtime = time.time() - 600
    for index, (path, file_rows) in enumerate(zip(paths, rows_by_file)):
        pq.write_table(arrow_table(table_name, file_rows), path)
        os.utime(path, 2 * (base_mtime + index * spacing_seconds,))
    return max(path.stat().st_size for path in paths)


@pytest.mark.parametrize(
    ("job", "in_one_batch", "table"),
    [
        (ingest.book_history, load_books, "orderbook_snapshots"),
        (ingest.trades, ingest_trades, "trades"),
        (ingest.settlements, capture_settlements, "settlements"),
    ],
    ids=["books", "trades", "settlements"],
)
def test_backlog_in_bounded_micro_batches_matches_batch_job(
    make_store, tmp_path, job, in_one_batch, table
):
    frame_factories = (
        lambda n: delta(f"0.{n % 7 + 1}", str(n % 3)),
        lambda n: trade(n % 20, 0, f"0.{n + 10}"),
        lambda n: lifecycle("settled", result=f"result {n}"),
    )
    frames = make_landing_tables(
        *(make_frame(n) for n in range(50) for make_frame in frame_factories)
    )["feed_frames"]
    max_file_bytes = land_files(
        tmp_path,
        "feed_frames",
        [frames[start : start + 3] for start in range(0, 150, 3)],
    )
    base_store = make_store(markets=[market()], feed_frames=frames)
    stream_store = base_store.branch()
    batch_store = base_store.branch()
    source = Landed(
        base_store.spark, tmp_path, "feed_frames", max_bytes=17 * max_file_bytes
    )
    query = job(stream_store, source).trigger(availableNow=True).start()
    query.awaitTermination()
    in_one_batch(batch_store, base_store.read("feed_frames"))
    assert len(query.recentProgress) == 3
    assert_same_rows(stream_store.read(table), batch_store.read(table))


def make_recording_handler(batches):
    """Return a job that only appends each micro-batch's sorted arrival numbers to `batches`."""

    def record_batch(*args):
        batches.append(
            sorted(
                arrival_no
                for df in args[:-1]
                for (arrival_no,) in rows(df, "arrival_no")
            )
        )

    return lambda store, *sources: ordering.arrival_ordered_writer(
        store, "noting", sources, record_batch
    )


@pytest.mark.parametrize(
    "spacing_seconds", [1, 0, -1], ids=["in order", "all at once", "in reverse"]
)
def test_records_are_delivered_exactly_once_in_order_regardless_of_batching(
    make_store, tmp_path, spacing_seconds
):
    arrivals_by_source = {
        "feed_frames": [n for n in range(72) if n % 4],
        "rest_pages": [*range(0, 72, 4), 71],
    }
    store, sources, batches = make_store(), [], []
    for name, arrivals in arrivals_by_source.items():
        rows_by_file = [
            [{"arrival_no": n} for n in arrivals[start : start + 6]]
            for start in range(0, len(arrivals), 6)
        ]
        max_file_bytes = land_files(
            tmp_path, name, [*rows_by_file, []], spacing_seconds
        )
        sources.append(
            Landed(store.spark, tmp_path, name, 2 * max_file_bytes, patience_seconds=0)
        )
    run_available_now(make_recording_handler(batches)(store, *sources))
    assert [arrival_no for batch in batches for arrival_no in batch] == sorted(
        [*range(72), 71]
    )
    assert spacing_seconds < 1 or max(map(len, batches)) <= 18


def test_waits_for_lagging_source_across_restarts_until_timeout(make_store, feed):
    batches = []
    run = partial(
        feed,
        make_store(),
        make_recording_handler(batches),
        ("feed_frames", "rest_pages"),
    )
    run(600, feed_frames=[{"arrival_no": n} for n in (2, 5, 8)])
    run(600, rest_pages=[{"arrival_no": n} for n in (1, 5)])
    run(600, feed_frames=[{"arrival_no": n} for n in (3, 9)])
    run(0.001, feed_frames=[{"arrival_no": 10}], rest_pages=[])
    run(600, rest_pages=[{"arrival_no": 12}])
    run(0)
    assert batches == [[1, 2, 5, 5], [3], [8, 9, 10], [12]]


def test_frames_landing_before_market_discovery_page_are_not_dropped(make_store, feed):
    landing_tables = make_landing_tables(
        page("discovery", "/series", {"ticker": "S", "tags": ["Esports"]}),
        page(
            "discovery",
            "/events",
            {"event_ticker": "E", "series_ticker": "S", "status": "open"},
        ),
        trade("too early", 0),
        page(
            "discovery",
            "/markets",
            {"ticker": "M", "event_ticker": "E", "status": "active"},
        ),
        delta("0.5", "1"),
        page(
            "sweep",
            "/markets",
            {"ticker": "M", "event_ticker": "E", "status": "finalized", "result": "no"},
        ),
        trade("in time", 0),
        lifecycle("settled", result="yes"),
    )
    base_store = make_store(**landing_tables)
    stream_store = base_store.branch()
    batch_store = base_store.branch()
    run = partial(feed, stream_store, ingest.collector, tuple(landing_tables))
    run(600, feed_frames=landing_tables["feed_frames"])
    run(600, rest_pages=landing_tables["rest_pages"])
    assert [
        stream_store.read(name).count() for name in ("orderbook_snapshots", "trades")
    ] == [1, 0]
    run(0)
    collect(batch_store, *map(base_store.read, landing_tables))
    assert rows(stream_store.read("settlements"), "result") == [("yes",)]
    for name in MARKET_TABLES:
        assert_same_rows(stream_store.read(name), batch_store.read(name))


def test_trade_quote_uses_order_book_from_earlier_batch(make_store, feed):
    store = make_store(markets=[market()])
    feed(store, markets.trade_quotes, **make_landing_tables(delta("0.5", "1")))
    feed(store, markets.trade_quotes, **make_landing_tables(trade("t", 0), first=2))
    assert rows(store.read("quoted_trades"), "book_arrival_no", "yes_bid") == [
        (1, Decimal("0.5"))
    ]


def test_quarantines_late_frames_and_evicts_untracked_books(
    make_store, make_table, feed
):
    store = make_store(markets=[market(), market(2, "N")])
    feed(
        store,
        ingest.book_history,
        **make_landing_tables(
            delta("0.5", "1", ticker="N"), delta("0.5", "1"), first=10
        ),
    )
    store.replace("markets", make_table("markets", [market()]))
    feed(
        store,
        ingest.book_history,
        **make_landing_tables(
            delta("0.9", "1"), delta("0.8", "1"), delta("0.4", "2"), first=10
        ),
    )
    assert sorted(rows(store.read("quarantine"), "arrival_no", "stage")) == [
        (10, "order"),
        (11, "order"),
    ]
    expected_bids = ((Decimal("0.5"), 1), (Decimal("0.4"), 2))
    assert rows(store.read("current_books"), "market_id", "arrival_no", "yes_bids") == [
        (1, 12, expected_bids)
    ]


def test_inactivity_alarm_is_raised_closed_and_retracted_as_frames_arrive(
    make_store, feed
):
    store = make_store(markets=[market()])
    steps = [
        ([(delta("0.5", "1"), 0), (trade("t", 0), 1801)], [(at(0), at(1800), None)]),
        ([(delta("0.5", "1"), 3000)], [(at(0), at(1800), at(3000))]),
        ([(delta("0.5", "1"), 1200)], []),
    ]
    for index, (frames, expected_alarms) in enumerate(steps):
        feed(
            store,
            health.market_silences,
            **make_landing_tables(
                *(frame | {"received_ts": at(seconds)} for frame, seconds in frames),
                first=10 * index,
            ),
        )
        assert (
            rows(store.read("silences"), "from_ts", "alarm_ts", "to_ts")
            == expected_alarms
        )


def test_candles_include_late_trades_and_ignore_conflicting_duplicates(
    make_store, feed
):
    store = make_store(markets=[market()])
    feed(
        store,
        markets.trade_candles,
        **make_landing_tables(trade("a", 50, "0.5"), trade("b", 10**7, "0.7")),
    )
    feed(
        store,
        markets.trade_candles,
        **make_landing_tables(trade("c", 1, "0.2"), trade("b", 10**7, "0.9"), first=3),
    )
    candles = rows(
        store.read("minute_candles").orderBy("minute_ts"),
        "open_price",
        "close_price",
        "trade_count",
    )
    assert candles == [
        (Decimal("0.2"), Decimal("0.5"), 2),
        (Decimal("0.7"), Decimal("0.7"), 1),
    ]


def test_late_request_updates_historical_ticks(make_store, feed):
    store = make_store()
    for attempts in (
        [(1, -3000, 200), (2, 4000, 200), (3, 10**6, 200)],
        [(4, 500, 429), (3, 10**6, 200)],
    ):
        records = [
            {"request_no": request_no, "ts": at(seconds), "status_code": code}
            for request_no, seconds, code in attempts
        ]
        feed(store, health.request_health, ["request_records"], request_records=records)
    ticks = {
        ts: counts
        for ts, *counts in rows(
            store.read("request_ticks"), "tick_ts", "requests", "rate_limited"
        )
    }
    assert [ticks[at(seconds)] for seconds in (480, 600, 630, 4080, 4110)] == [
        [1, 0],
        [2, 1],
        [1, 1],
        [2, 1],
        [1, 0],
    ]


def test_book_stream_applies_polled_snapshots_and_quarantines_late_polls(
    make_store, feed
):
    store = make_store(markets=[market()])
    sources = ("feed_frames", "rest_pages")
    feed(
        store,
        ingest.polled_books,
        sources,
        **make_landing_tables(delta("0.9", "1"), book_poll([["0.5", "1"]]), first=10),
    )
    tables_with_late_poll = make_landing_tables(
        book_poll() | {"arrival_no": 9}, delta("0.4", "2"), first=20
    )
    feed(store, ingest.polled_books, sources, **tables_with_late_poll)
    assert rows(store.read("quarantine"), "arrival_no", "stage") == [(9, "order")]
    assert rows(store.read("current_books"), "yes_bids") == [
        (((Decimal("0.5"), 1), (Decimal("0.4"), 2)),)
    ]


def test_monitored_collector_creates_and_updates_alert_episodes_after_crash(
    make_store, feed, monkeypatch
):
    store = make_store(markets=[market()])
    config = monitor.Watch(at(0))
    job = partial(monitor.monitored_collector, watch=config, until=at(10**6))
    run = partial(feed, store, job, ("feed_frames", "rest_pages", "request_records"))

    def read_episodes():
        return sorted(
            rows(
                store.read("alert_episodes"), "name", "level", "first_tick", "last_tick"
            )
        )

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="ZeroDivisionError"
    ):
        patch.setattr(monitor.episodes, "continued", lambda *_: 1 / 0)
        run(
            **make_landing_tables(
                delta("0.5", "1"), trade("t", 0) | {"received_ts": at(600)}
            )
        )
    run()
    stale_market_episode = ("stale_market", "warning", at(0), at(0))
    assert read_episodes() == [
        ("ingestion_lag", "warning", at(330), at(600)),
        stale_market_episode,
    ]
    late_request = {
        "request_no": 1,
        "ts": at(100),
        "url": "/markets",
        "status_code": 500,
    }
    run(
        request_records=[late_request],
        **make_landing_tables(delta("0.5", "2") | {"received_ts": at(300)}, first=3),
    )
    monitor.run_checks_until(store, config, at(1300))
    assert read_episodes() == [
        ("api_failure_rate", "error", at(120), at(1290)),
        ("ingestion_lag", "error", at(1230), at(1290)),
        ("ingestion_lag", "warning", at(630), at(1200)),
        stale_market_episode,
    ]
