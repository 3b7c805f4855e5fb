"""Schemas, keys and partitioning for all tables."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from oddslake.functions.ladders import LADDER, PRICE, QUANTITY


@dataclass(frozen=True)
class Table:
    """A table definition.

    Attributes:
        ddl: The schema as a DDL string, with columns separated by a comma and a space.
        key: The primary key columns. Appends skip keys that already exist in the table.
        weekly_by: The timestamp column used to partition files by week. Reads include a `week_start` column.
        revised: Whether the table supports upserts, with the latest revision of each key being the current row.
    """

    ddl: str
    key: tuple[str, ...] = ()
    weekly_by: str | None = None
    revised: bool = False

    @cached_property
    def types(self) -> dict[str, str]:
        """The SQL type of each column, in column order."""
        return dict(column.split() for column in self.ddl.split(", "))

    @property
    def partitions(self) -> list[str]:
        """The partition columns, whose values are read from folder names."""
        return ["week_start"] if self.weekly_by else []

    @property
    def file_order(self) -> list[str]:
        """The file sort columns, which enable row group skipping: market and time if weekly, otherwise the key."""
        if not self.weekly_by:
            return list(self.key)
        return (
            ["market_id", self.weekly_by]
            if "market_id" in self.types
            else [self.weekly_by]
        )


# A record's position in arrival order. Frames have item_no -1, so a frame sorts before a page with the same arrival_no.
POSITION_COLUMNS = ("arrival_no", "item_no")

# Tie-breaker for facts with equal timestamps. Adopted rows have no position, so they sort first, ordered by id.
WRITE_ORDER = (*POSITION_COLUMNS, "id")

# Lineage from a fact to its source landing record. Null for rows adopted from an earlier store.
_POSITION_DDL = "arrival_no bigint, item_no int"
_TIMESTAMPS_DDL = "event_ts timestamp, ingest_ts timestamp"
_SEEN_TIMESTAMPS_DDL = "ingest_ts timestamp, last_seen_ts timestamp"
_BOOK_DDL = f"yes_bids {LADDER}, no_bids {LADDER}"
# High-water mark: the last load of the source table that a row reflects.
_LAST_LOAD_DDL = "last_load int"
_FRAMES_TABLE = Table(
    "arrival_no bigint, received_ts timestamp, run_id bigint, market_key string, raw string"
)
_REQUEST_PARAMS = (
    "tags",
    "series_ticker",
    "event_ticker",
    "ticker",
    "tickers",
    "status",
    "min_ts",
    "cursor",
)

LANDING_TABLES = {
    "feed_frames": _FRAMES_TABLE,
    "match_frames": _FRAMES_TABLE,
    "rest_pages": Table(
        "arrival_no bigint, received_ts timestamp, request_id string, page_no int, caller string, endpoint string, "
        f"params struct<{','.join(name + ':string' for name in _REQUEST_PARAMS)}>, raw string"
    ),
    "request_records": Table(
        "request_no bigint, run_id bigint, ts timestamp, url string, method string, status_code int, "
        "latency_ms int, retry_count int, error_message string"
    ),
    "run_records": Table(
        "run_id bigint, kind string, ts timestamp, env string, version string, host string, pid int"
    ),
}

MARKET_TABLES = {
    "market_series": Table(
        "ticker string, title string, category string, tags array<string>, frequency string, "
        f"settlement_sources string, additional_metadata string, {_SEEN_TIMESTAMPS_DDL}",
        key=("ticker",),
        revised=True,
    ),
    "market_events": Table(
        "ticker string, series_ticker string, title string, category string, status string, open_time timestamp, "
        f"close_time timestamp, additional_metadata string, {_SEEN_TIMESTAMPS_DDL}",
        key=("ticker",),
        revised=True,
    ),
    "markets": Table(
        "id bigint, ticker string, event_ticker string, series_ticker string, market_type string, title string, "
        "subtitle string, yes_sub_title string, no_sub_title string, open_time timestamp, close_time timestamp, "
        "status string, result string, rules_primary string, rules_secondary string, price_level_structure string, "
        f"additional_metadata string, {_SEEN_TIMESTAMPS_DDL}",
        key=("ticker",),
        revised=True,
    ),
    "market_updates": Table(
        f"id bigint, market_id bigint, {_TIMESTAMPS_DDL}, status string, result string, yes_bid {PRICE}, "
        f"yes_ask {PRICE}, no_bid {PRICE}, no_ask {PRICE}, last_price {PRICE}, volume {QUANTITY}, "
        f"volume_24h {QUANTITY}, open_interest {QUANTITY}, additional_metadata string, {_POSITION_DDL}",
        key=POSITION_COLUMNS,
        weekly_by="event_ts",
    ),
    "orderbook_snapshots": Table(
        f"id bigint, market_id bigint, {_TIMESTAMPS_DDL}, {_BOOK_DDL}, checksum string, {_POSITION_DDL}",
        key=POSITION_COLUMNS,
        weekly_by="event_ts",
    ),
    "trades": Table(
        f"id bigint, trade_id string, market_id bigint, ticker string, {_TIMESTAMPS_DDL}, yes_price {PRICE}, "
        f"no_price {PRICE}, quantity decimal(12,2), taker_side string, taker_book_side string, "
        f"is_block_trade boolean, {_POSITION_DDL}",
        key=("trade_id", "event_ts"),
        weekly_by="event_ts",
    ),
    "settlements": Table(
        "id bigint, market_id bigint, settled_ts timestamp, ingest_ts timestamp, result string, "
        f"settlement_value {PRICE}, source string",
        key=("market_id",),
        revised=True,
    ),
}

FACT_TABLES = ("market_updates", "orderbook_snapshots", "trades")
FACT_COLUMNS = ("week_start", "market_id", "event_ts", "ingest_ts")

OPERATIONAL_TABLES = {
    "quality_events": Table(
        "id bigint, ts timestamp, market_id bigint, event_type string, severity string, message string, "
        "payload string",
        key=("id", "ts"),
        weekly_by="ts",
    ),
    "quarantine": Table(
        f"source string, {_POSITION_DDL}, stage string, received_ts timestamp, reason string, raw string",
        key=("source", *POSITION_COLUMNS),
        weekly_by="received_ts",
    ),
    "orphan_quarantine": Table(
        "table_name string, row_no bigint, item_no int, column_name string, missing_value string"
    ),
    "discoveries": Table(
        f"kind string, ticker string, {_POSITION_DDL}, discovered_ts timestamp, event_ticker string, "
        "series_ticker string, title string, close_time timestamp, is_new boolean",
        key=("kind", "ticker"),
    ),
    "channel_progress": Table(
        "market_id bigint, channel string, last_seq bigint, last_ts timestamp, updated_ts timestamp",
        key=("market_id", "channel"),
        revised=True,
    ),
    "api_requests": Table(
        "request_no bigint, run_id bigint, ts timestamp, endpoint string, method string, status_code int, "
        "latency_ms int, retry_count int, rate_limited boolean, error_message string",
        key=("request_no",),
        weekly_by="ts",
    ),
    "ingestion_runs": Table(
        "run_id bigint, start_ts timestamp, end_ts timestamp, env string, version string, host string, pid int, "
        "requests bigint, frames bigint",
        key=("run_id",),
    ),
    "health_log": Table(
        "as_of timestamp, check_no int, name string, ticker string, ok boolean, level string, observed double, "
        "message string",
        weekly_by="as_of",
    ),
    "alerts": Table(
        "as_of timestamp, name string, ticker string, level string, title string, description string, colour int",
        weekly_by="as_of",
    ),
    "last_books": Table(
        f"market_id bigint, ingest_ts timestamp, {_LAST_LOAD_DDL}",
        key=("market_id",),
        revised=True,
    ),
    "backfill_counts": Table(
        "series_ticker string, is_total boolean, markets_written bigint"
    ),
    "archive_manifest": Table(
        "partition_name string, table_name string, week_start date, live_rows bigint, archived_rows bigint, "
        f"archived_at timestamp, path string, {_LAST_LOAD_DDL}",
        key=("partition_name",),
        revised=True,
    ),
    "weekly_sketches": Table(
        "week_start date, trade_rows bigint, markets binary, trade_ids binary",
        key=("week_start",),
        revised=True,
    ),
}

_BOOK_STATE_TABLE = Table(
    f"market_id bigint, {_POSITION_DDL}, {_BOOK_DDL}, last_frame_no bigint, last_poll_no bigint, batch_no bigint",
    key=("market_id",),
    revised=True,
)


def _interval_table(ddl: str, *key: str) -> Table:
    """Define an interval table, partitioned by `to_ts` so old intervals can be pruned. Open ones have a null `to_ts`."""
    return Table(ddl, key=(*key, "to_ts"), weekly_by="to_ts", revised=True)


STREAM_TABLES = {
    "current_books": _BOOK_STATE_TABLE,
    "quote_books": _BOOK_STATE_TABLE,
    # Markets that have stored order books but may be missing from `current_books`.
    "dormant_books": Table("market_id bigint", key=("market_id",)),
    "market_states": Table(
        "ticker string, status string, result string, close_time timestamp, messages bigint, updated_ts timestamp",
        key=("ticker",),
        revised=True,
    ),
    "subscriptions": Table(
        "run_id bigint, sid bigint, frames bigint, gaps bigint, missing_frames bigint, redeliveries bigint, "
        "reconnects bigint, last_seq bigint, last_arrival_no bigint",
        key=("run_id", "sid"),
        revised=True,
    ),
    "feed_pauses": _interval_table(
        "ticker string, from_ts timestamp, to_ts timestamp", "ticker"
    ),
    "silences": _interval_table(
        "ticker string, from_ts timestamp, alarm_ts timestamp, to_ts timestamp",
        "ticker",
    ),
    "book_pauses": _interval_table(
        "market_id bigint, from_ts timestamp, to_ts timestamp", "market_id"
    ),
    "market_phases": _interval_table(
        f"ticker string, {_POSITION_DDL}, status string, open_time timestamp, close_time timestamp, from_ts timestamp, "
        "to_ts timestamp",
        "ticker",
    ),
    "alert_episodes": Table(
        "name string, ticker string, first_tick timestamp, last_tick timestamp, level string, alerts bigint",
        key=("name", "ticker", "last_tick"),
        weekly_by="last_tick",
        revised=True,
    ),
    "monitor_progress": Table(
        f"first_tick bigint, next_tick bigint, {_LAST_LOAD_DDL}",
        ("first_tick",),
        revised=True,
    ),
    "counted_requests": Table(
        "request_no bigint, ts timestamp, status_code int",
        ("request_no",),
        weekly_by="ts",
    ),
    "request_ticks": Table(
        "tick_ts timestamp, requests bigint, failures bigint, rate_limited bigint, failure_level string, "
        "rate_limit_level string",
        key=("tick_ts",),
        weekly_by="tick_ts",
        revised=True,
    ),
    "candle_trades": Table(
        f"trade_id string, event_ts timestamp, ticker string, yes_price {PRICE}, quantity decimal(12,2), "
        "taker_side string, arrival_no bigint",
        key=("trade_id", "event_ts"),
        weekly_by="event_ts",
    ),
    "minute_candles": Table(
        f"ticker string, minute_ts timestamp, open_price {PRICE}, high_price {PRICE}, low_price {PRICE}, "
        f"close_price {PRICE}, trade_count bigint, volume decimal(28,2)",
        key=("ticker", "minute_ts"),
        weekly_by="minute_ts",
        revised=True,
    ),
    "quoted_trades": Table(
        f"trade_id string, event_ts timestamp, ticker string, yes_price {PRICE}, book_arrival_no bigint, "
        f"yes_bid {PRICE}, yes_ask decimal(11,4)",
        key=("trade_id", "event_ts"),
        weekly_by="event_ts",
    ),
}

MODEL_TABLES = {
    "calibration_model": Table(
        "intercept double, slope double, trained_before timestamp, later_markets bigint, model_log_loss double, "
        "price_log_loss double"
    ),
    "activity_centres": Table(
        "cluster int, log_snapshots double, log_trades double, log_volume double"
    ),
    "latency_model": Table("endpoint_class string, condition string, factor double"),
}

TABLES = (
    LANDING_TABLES | MARKET_TABLES | OPERATIONAL_TABLES | STREAM_TABLES | MODEL_TABLES
)
