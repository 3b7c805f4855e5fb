"""Queries that ingest, audit and analyse trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oddslake.jobs import archive, backfill
from oddslake.jobs import trades as jobs
from oddslake.operators import sketches, trade_history, trades
from oddslake.operators.keyed import union_by_name
from oddslake.plans.books import SOURCE_COLUMN
from oddslake.sources.frames import TRADE, decode_frames
from oddslake.sources.pages import filter_by_caller, decode_items
from oddslake.sources.records import filter_valid
from oddslake.sources.store import Store
from oddslake.sources.tables import WRITE_ORDER

TRADE_COLUMNS = (
    *(
        "trade_id",
        "event_ts",
        "ticker",
        "ingest_ts",
        "yes_price",
        "no_price",
        "quantity",
    ),
    *("taker_side", "taker_book_side", "is_block_trade"),
)


def _read_streamed_and_polled(store: Store) -> list[DataFrame]:
    streamed_df = decode_frames(store.read("feed_frames"), [TRADE])
    polled_df = decode_items(
        filter_by_caller(store.read("rest_pages"), "trade_poll"), ["polled_trade"]
    )
    return [
        trades.normalize_trades(filter_valid(decoded_df))
        for decoded_df in (streamed_df, polled_df)
    ]


def trade_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize valid streamed and polled trades to one schema, keeping duplicates and unwatched markets."""
    return union_by_name(_read_streamed_and_polled(Store(spark, data_dir))).selectExpr(
        SOURCE_COLUMN, "arrival_no", "item_no", *TRADE_COLUMNS
    )


def trade_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest streamed and polled trades and return the newly inserted rows, deduplicated."""
    store = Store(spark, data_dir).branch()
    inserted_df = jobs.ingest_trades(
        store, store.read("feed_frames"), store.read("rest_pages")
    )
    return inserted_df.selectExpr(*TRADE_COLUMNS, "market_id", SOURCE_COLUMN)


def trades_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load polled trades from each market's high-water mark and report how the marks change."""
    store = Store(spark, data_dir).branch()
    return jobs.poll_trades(store, store.read("rest_pages"))


def trade_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill historical trades for stored and backfilled markets and return the new rows with `week_start`."""
    store = Store(spark, data_dir).branch()
    backfill.backfill_settlements(store, store.read("rest_pages"))
    return backfill.backfill_trades(store, store.read("rest_pages")).select(
        *TRADE_COLUMNS, "week_start"
    )


def trade_capture_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile streamed and polled trades, reporting mismatches and trades missing from either source."""
    return trades.audit_capture(*_read_streamed_and_polled(Store(spark, data_dir)))


def trade_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly candles of price, volume and taker flow for each market."""
    return trade_history.candles(
        Store(spark, data_dir).read("trades"), "market_id", "hour", *WRITE_ORDER
    )


def trades_with_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each trade to the order book as of the trade time."""
    store = Store(spark, data_dir)
    return trade_history.trades_with_quotes(
        store.read("trades"), store.read("orderbook_snapshots")
    )


def rolling_volume_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling 24-hour volume and mean price at each trade."""
    return trade_history.compute_rolling_volume(
        Store(spark, data_dir).read("trades"), hours=24
    )


def volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up traded volume and dollar value by market, event and series, with a grand total."""
    store = Store(spark, data_dir)
    return trade_history.roll_up_volume(store.read("trades"), store.read("markets"))


def weekly_distinct_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct markets and trade IDs per week and trailing four weeks from persisted weekly sketches."""
    return sketches.estimate_trailing_distinct_counts(
        archive.update_weekly_sketches(Store(spark, data_dir).branch()), weeks=4
    )
