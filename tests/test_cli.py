"""End-to-end CLI tests that run operational workflows against a single store."""

from __future__ import annotations

from itertools import count

import pyarrow.parquet as pq
import pytest

from oddslake.cli import main
from tests.support.made_up import (
    arrow_table,
    at,
    book_poll,
    delta,
    market,
    page,
    trade,
    trade_fields,
    make_landing_tables,
    write_tables,
)
from tests.support.results import rows


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a CLI command against the test store and returns its result, if any."""
    counter = count()

    def run_command(*args):
        result_path = tmp_path / f"result-{next(counter)}"
        main(
            [
                *map(str, args),
                "--store",
                str(tmp_path / "store"),
                "--save",
                str(result_path),
            ]
        )
        return spark.read.parquet(str(result_path)) if result_path.exists() else None

    return run_command


def test_daily_workflow_end_to_end(run, tmp_path):
    landing_tables = make_landing_tables(
        delta("0.5", "1", surprise=1),
        delta("0.6", "1", ticker="N"),
        trade("t", 0),
        page("trade_poll", "/markets/trades", trade_fields("p", 5) | {"ticker": "N"}),
        page(
            "backfill",
            "/markets",
            {"ticker": "OLD", "event_ticker": "E", "result": "no"},
            series_ticker="S",
        ),
        book_poll([["0.6", "2"]], ticker="N"),
        delta("0.6", "1", ticker="N"),
    )
    catalog_tables = {
        "markets": [market(), market(2, "N")],
        "market_events": [{"ticker": "E", "series_ticker": "S"}],
    }
    input_args = (
        "--input",
        write_tables(tmp_path / "landed", **catalog_tables, **landing_tables),
    )
    as_of_args = ("--as-of", at(100).isoformat())

    assert (
        dict(
            rows(
                run("collect", *input_args, "--env", "prod"), "table_name", "rows_added"
            )
        )["orderbook_snapshots"]
        == 4
    )
    assert rows(run("poll", *input_args), "ticker", "trades_added") == [("N", 1)]
    assert rows(
        run("backfill", *input_args, "--series", "S").filter("is_total"),
        "markets_written",
    ) == [(1,)]
    assert rows(run("sql", "SELECT event_type, severity FROM quality_events")) == [
        ("schema_drift", "warning")
    ]
    assert rows(run("logs", *input_args)) == []
    alerts_df = run(
        "monitor",
        *as_of_args,
        "--stale-after",
        98,
        "--look-back",
        5,
        "--week",
        "2025-12-24",
    )
    assert sorted(rows(alerts_df, "description")) == [
        ("1 schema_drift events in last 5m",),
        ("Market M stale: last snapshot 99s ago (threshold 98s)",),
        ("Missing partitions for upcoming week: market_updates_2025_w52",),
    ]
    assert run("partitions", *as_of_args, "--weeks-ahead", 1).count() == 4
    assert rows(run("query", "latest_book", "--ticker", "N"), "yes_bids") == [
        ('[["0.6000", "1.00"]]',)
    ]
    assert rows(
        run("query", "trades_today", *as_of_args, "--ticker", "M"), "ticker", "trade_no"
    ) == [("M", 1)]
    assert rows(run("query", "recent_runs"), "env") == [("prod",)]
    assert run("train", *as_of_args).count() == 1
    assert rows(run("compact", "trades", *as_of_args), "action") == [("open",)]
    compacted_df = run("compact", *as_of_args, "--open-weeks").filter(
        "action = 'compacted'"
    )
    assert {("trades", 1), ("run_records", 1)} <= set(
        rows(compacted_df, "table_name", "files_after")
    )
    assert run("superseded").filter("table_name = 'trades'").count() == 2
    assert run("archive", "--as-of", "2029-01-01", "--shrink").count() == 2
    assert rows(run("sql", "SELECT count_if(is_archived) AS archived FROM trades")) == [
        (2,)
    ]


def test_stream_processes_backlog_and_records_run(run, tmp_path):
    (tmp_path / "landed/feed_frames.parquet").mkdir(parents=True)
    pq.write_table(
        arrow_table("markets", [market()]), tmp_path / "landed/markets.parquet"
    )
    frames = arrow_table(
        "feed_frames", make_landing_tables(trade("t", 0))["feed_frames"]
    )
    pq.write_table(frames, tmp_path / "landed/feed_frames.parquet/0.parquet")
    run("stream", "trades", "--input", tmp_path / "landed", "--once")
    assert rows(
        run(
            "sql",
            "SELECT trade_id, (SELECT count(*) FROM run_records) AS records FROM trades",
        )
    ) == [("t", 2)]
