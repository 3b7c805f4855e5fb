"""Test health check threshold boundaries and the monitor job that runs the checks."""

from __future__ import annotations

import threading
from datetime import UTC, date, datetime

from oddslake.jobs import monitor
from oddslake.operators import health
from oddslake.operators.health import Cycle
from oddslake.sources.tables import FACT_TABLES
from tests.support.made_up import NOW, at, market
from tests.support.results import rows

CYCLE = Cycle(NOW)
CHECK_STATUS_SQL = "IF(ok, 'ok', level)"


def make_request_counts(spark, *counts):
    return spark.createDataFrame(
        counts, "requests bigint, failures bigint, rate_limited bigint"
    )


def test_failure_rate_uses_exclusive_thresholds_and_half_even_rounding(spark):
    counts = make_request_counts(
        spark, (0, 0, 0), (100, 5, 0), (16, 1, 0), (100, 10, 0), (100, 11, 0)
    )
    assert rows(
        health.check_failure_rate(counts, CYCLE), CHECK_STATUS_SQL, "message"
    ) == [
        ("ok", "No API requests in window"),
        ("ok", "5/100 requests failed (5.0%) in last 60m"),
        ("warning", "1/16 requests failed (6.2%) in last 60m"),
        ("warning", "10/100 requests failed (10.0%) in last 60m"),
        ("error", "11/100 requests failed (11.0%) in last 60m"),
    ]


def test_rate_limit_thresholds_are_exclusive(spark):
    counts = make_request_counts(spark, *((100, hits, hits) for hits in (0, 1, 50, 51)))
    assert rows(health.check_rate_limits(counts, CYCLE), CHECK_STATUS_SQL) == [
        ("ok",),
        ("warning",),
        ("warning",),
        ("error",),
    ]


def test_lookback_window_is_inclusive_and_deduplicates_requests(make_table):
    attempts = [
        (1, -3600.000001, 500),
        (2, -3600, 429),
        (2, -3600, 429),
        (3, -5, None),
        (4, 0, 399),
        (5, 0.000001, 500),
    ]
    requests_df = make_table(
        "request_records",
        [
            {"request_no": n, "ts": at(s), "status_code": code}
            for n, s, code in attempts
        ],
    )
    assert rows(health.count_recent_requests(requests_df, CYCLE)) == [(3, 1, 1)]


def test_lag_and_staleness_of_open_markets(make_table):
    ages = [300, 300.5, 900, 900.5, 1800, 90000.5]
    markets = [market(n, f"M{n}") for n in range(len(ages) + 1)]
    markets += [
        market(10, "CLOSED", status="closed"),
        market(11, "UNTIMED", close_time=None),
    ]
    books = [
        {"market_id": n, "ingest_ts": ts}
        for n, age in enumerate(ages)
        for ts in (at(-age), at(1))
    ]
    ages_df = health.compute_book_ages(
        make_table("markets", markets), make_table("orderbook_snapshots", books), CYCLE
    )
    lag_statuses = dict(
        rows(health.check_ingestion_lag(ages_df), "ticker", CHECK_STATUS_SQL)
    )
    assert lag_statuses == {
        "M1": "warning",
        "M2": "warning",
        "M3": "error",
        "M4": "error",
        "M5": "error",
    }
    assert sorted(rows(health.check_stale_markets(ages_df, CYCLE), "message")) == [
        ("Market M5 stale: last snapshot 90000s ago (threshold 1800s)",),
        ("Market M6 stale: last snapshot never (threshold 1800s)",),
    ]


def test_missing_partitions_are_named_by_iso_year(make_store):
    store = make_store(
        orderbook_snapshots=[{"event_ts": datetime(2025, 1, 5, 23, 59, tzinfo=UTC)}]
    )
    assert rows(
        health.check_partitions(store.facts(), Cycle(NOW, week=date(2024, 12, 31))),
        CHECK_STATUS_SQL,
        "message",
    ) == [
        (
            "error",
            "Missing partitions for upcoming week: market_updates_2025_w01, trades_2025_w01",
        )
    ]


def test_healthy_store_logs_six_results_and_no_alerts(make_store):
    store = make_store(
        **dict.fromkeys(FACT_TABLES, [{"event_ts": datetime(2025, 12, 29, tzinfo=UTC)}])
    )
    assert rows(monitor.raise_alerts(store, CYCLE)) == []
    check_names = [
        "api_failure_rate",
        "rate_limit_hits",
        "stale_markets",
        "ingestion_lag",
        "missing_partitions",
        "schema_drift",
    ]
    assert rows(
        store.read("health_log").orderBy("check_no"), "name", "ok", "level"
    ) == [(n, True, "warning") for n in check_names]


def test_alert_text_is_truncated_to_webhook_limits(spark):
    results_df = spark.range(1).selectExpr(
        "repeat('n', 300) AS name",
        "'' AS ticker",
        "false AS ok",
        "'odd' AS level",
        "repeat('m', 5000) AS message",
    )
    assert rows(health.alerts(results_df), "title", "description", "colour") == [
        ("[ODD] " + "n" * 250, "m" * 4096, 0xAAAAAA)
    ]


def test_service_continues_after_failed_cycle_and_repeats_alerts(make_store):
    store = make_store()
    stop_event = threading.Event()
    cycle_times = [at(60), None, NOW]

    def get_next_cycle():
        as_of = cycle_times.pop()
        if not cycle_times:
            stop_event.set()
        if as_of is None:
            raise OSError("made-up outage")
        return Cycle(as_of)

    monitor.serve(store, get_next_cycle, stop_event, interval_seconds=0)
    assert sorted(rows(store.read("alerts"), "as_of", "title")) == [
        (ts, "[ERROR] missing_partitions") for ts in (NOW, at(60))
    ]
