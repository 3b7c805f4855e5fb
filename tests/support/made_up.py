"""Test data builders for small, hand-written feed frames, REST pages and tables."""

from __future__ import annotations

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from oddslake.sources.tables import TABLES
from tests.support.results import INPUT_TABLES

NOW = datetime(2025, 12, 24, 18, tzinfo=UTC)


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after `NOW`."""
    return NOW + timedelta(seconds=seconds)


def millis(seconds: float) -> int:
    """Return the timestamp `seconds` after `NOW` in epoch milliseconds."""
    return int(at(seconds).timestamp() * 1000)


def arrow_table(table_name: str, rows) -> pa.Table:
    """Build an Arrow table from rows using the named table's schema. Missing columns are filled with nulls."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(TABLES[table_name].ddl))
    )


def write_tables(output_dir, **tables) -> str:
    """Write every input table to a directory as Parquet. Tables without supplied rows are written empty."""
    Path(output_dir).mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLES:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def frame(frame_type: str, seq: int | None = None, **msg) -> dict:
    return {
        "run_id": 1,
        "raw": json.dumps({"type": frame_type, "sid": 1, "seq": seq, "msg": msg}),
    }


def snapshot(yes=(), no=(), ticker="M", **kwargs) -> dict:
    return frame(
        "orderbook_snapshot",
        market_ticker=ticker,
        yes_dollars_fp=yes,
        no_dollars_fp=no,
        **kwargs,
    )


def delta(price, qty, side="yes", ticker="M", **kwargs) -> dict:
    return frame(
        "orderbook_delta",
        market_ticker=ticker,
        price_dollars=price,
        delta_fp=qty,
        side=side,
        **kwargs,
    )


def trade_fields(trade_id, seconds, price="0.60") -> dict:
    prices = {"yes_price_dollars": price, "no_price_dollars": "0.40"}
    return {"trade_id": trade_id, "ts_ms": millis(seconds), "count_fp": "1"} | prices


def trade(trade_id, seconds, price="0.60", ticker="M", **overrides) -> dict:
    return frame(
        "trade",
        market_ticker=ticker,
        **trade_fields(trade_id, seconds, price) | overrides,
    )


def lifecycle(event_type, ticker="M", **kwargs) -> dict:
    return frame(
        "market_lifecycle_v2", market_ticker=ticker, event_type=event_type, **kwargs
    )


def page(caller: str, endpoint: str, *items, next_cursor: str = "", **params) -> dict:
    body = {endpoint.rsplit("/")[-1]: items, "cursor": next_cursor}
    return {
        "caller": caller,
        "endpoint": endpoint,
        "params": params,
        "raw": json.dumps(body),
    }


def book_poll(yes=(), ticker="M") -> dict:
    base_page = page("book_poll", f"/markets/{ticker}/orderbook", ticker=ticker)
    return base_page | {"raw": json.dumps({"orderbook_fp": {"yes_dollars": yes}})}


def market(market_id: int = 1, ticker: str = "M", **overrides) -> dict:
    base_fields = {
        "event_ticker": "E",
        "series_ticker": "S",
        "ingest_ts": NOW,
        "last_seen_ts": NOW,
    }
    lifecycle_fields = {
        "status": "active",
        "open_time": at(-(10**6)),
        "close_time": at(10**6),
    }
    return (
        {"id": market_id, "ticker": ticker} | base_fields | lifecycle_fields | overrides
    )


def make_landing_tables(*records: dict, first: int = 1) -> dict[str, list[dict]]:
    """Split frames and pages into the two landing tables, numbered in input order and received one second apart."""
    landing_records = [
        {
            "arrival_no": arrival_no,
            "received_ts": at(arrival_no),
            "request_id": f"r{arrival_no}",
            "page_no": 1,
        }
        | record
        for arrival_no, record in enumerate(records, first)
    ]
    return {
        "feed_frames": [
            record for record in landing_records if "endpoint" not in record
        ],
        "rest_pages": [record for record in landing_records if "endpoint" in record],
    }


def corrupt_files(data_dir, pattern: str) -> None:
    """Corrupt the Parquet files matching `pattern` so that any job reading them fails. At least one must match."""
    files = list(Path(data_dir).glob(pattern))
    assert files, pattern
    for file in files:
        file.write_text("made-up damage, which would fail any read")
