"""Queries that rebuild, audit and analyse order books."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oddslake.functions.ladders import ladder_to_json
from oddslake.jobs import books as jobs
from oddslake.jobs.intake import get_watch_list
from oddslake.operators import book_audits, books, stored_books
from oddslake.operators.catalog import filter_watched, with_ticker
from oddslake.operators.keyed import union_by_name
from oddslake.operators.replay import DELTA, SIDES
from oddslake.sources.frames import BOOK_TYPES, decode_frames
from oddslake.sources.pages import filter_by_caller, decode_items
from oddslake.sources.scratch import stage
from oddslake.sources.store import Store

LADDER_TEXT_COLUMNS = tuple(f"{ladder_to_json(side)} AS {side}" for side in SIDES)
SOURCE_COLUMN = "IF(item_no < 0, 'feed', 'poll') AS source"


def format_book_history(
    snapshots: DataFrame, store: Store, *leading_columns: str
) -> DataFrame:
    """Add the ticker to book snapshots and serialize their ladders as JSON."""
    formatted = snapshots.selectExpr(
        *leading_columns,
        "arrival_no",
        "market_id",
        "event_ts",
        "ingest_ts",
        *LADDER_TEXT_COLUMNS,
        "checksum",
    )
    return with_ticker(formatted, store.read("markets"))


def read_feed_messages(tables: Store, source: str = "feed_frames") -> DataFrame:
    """Read the feed's normalized book messages for watched markets."""
    return books.normalize_book_messages(
        filter_watched(
            decode_frames(tables.read(source), BOOK_TYPES), get_watch_list(tables)
        )
    )


def book_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each watched market's full order book at every change, using only the feed."""
    store = Store(spark, data_dir).branch(["markets", "feed_frames"])
    return format_book_history(jobs.load_books(store, store.read("feed_frames")), store)


def book_history_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume each market from its latest stored book and return the snapshots appended from the feed."""
    store = Store(spark, data_dir).branch()
    return format_book_history(jobs.load_books(store, store.read("feed_frames")), store)


def book_polled_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a single change-only book history from the feed and the polling fallback."""
    store = Store(spark, data_dir).branch(["markets", "feed_frames", "rest_pages"])
    return format_book_history(
        jobs.load_books(store, store.read("feed_frames"), store.read("rest_pages")),
        store,
        SOURCE_COLUMN,
    )


def book_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the snapshots, deltas and polled books of watched markets into one table of typed messages."""
    tables = Store(spark, data_dir)
    decoded = union_by_name(
        [
            decode_frames(tables.read("feed_frames"), BOOK_TYPES),
            decode_items(
                filter_by_caller(tables.read("rest_pages"), "book_poll"),
                ["polled_book"],
            ),
        ]
    )
    return books.normalize_book_messages(
        filter_watched(decoded, get_watch_list(tables))
    ).selectExpr(
        SOURCE_COLUMN,
        "arrival_no",
        "market_id",
        f"IF(kind = {DELTA}, 'delta', 'snapshot') AS kind",
        *("event_ts", "ingest_ts", "side", "price", "qty", *LADDER_TEXT_COLUMNS),
    )


def book_ladders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each watched market's final book after replaying the feed, best price first."""
    tables = Store(spark, data_dir)
    final_books = books.compute_final_books(read_feed_messages(tables)).selectExpr(
        "market_id", "arrival_no", *LADDER_TEXT_COLUMNS
    )
    return with_ticker(final_books, tables.read("markets"))


def book_level_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lifetime of each price level, from the message that set it to the one that ended it."""
    tables = Store(spark, data_dir)
    return with_ticker(
        books.compute_level_lifetimes(stage(read_feed_messages(tables))),
        tables.read("markets"),
    )


def book_resync_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift between each rebuilt book and the exchange's next snapshot."""
    tables = Store(spark, data_dir)
    return with_ticker(
        book_audits.audit_resyncs(stage(read_feed_messages(tables))),
        tables.read("markets"),
    )


def book_gap_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per market, the deltas applied to a book that may have missed messages."""
    tables = Store(spark, data_dir)
    decoded = decode_frames(tables.read("feed_frames"))
    frame_metadata = stage(
        decoded.select(
            "arrival_no",
            "received_ts",
            "run_id",
            "sid",
            "seq",
            "record_type",
            "ticker",
            "reason",
        )
    )
    return book_audits.compute_gap_exposure(frame_metadata).join(
        tables.read("markets"), "ticker", "left_semi"
    )


def book_change_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the stored history by dropping consecutive duplicate books, and report what is retained."""
    return jobs.compact_books(Store(spark, data_dir).branch())


def book_checksum_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored books whose checksum does not match their ladders."""
    return stored_books.find_checksum_mismatches(
        Store(spark, data_dir).read("orderbook_snapshots")
    )


def implied_asks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the implied ask ladders, best quotes and spread of each stored book."""
    return stored_books.compute_implied_asks(
        Store(spark, data_dir).read("orderbook_snapshots")
    )


def book_level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert stored book snapshots into per-level changes."""
    return stored_books.compute_level_changes(
        Store(spark, data_dir).read("orderbook_snapshots")
    )


def book_minute_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample to one book per market and minute, forward-filling until the book becomes stale."""
    return stored_books.resample_to_minutes(
        Store(spark, data_dir).read("orderbook_snapshots")
    )


def crossed_book_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in which a stored book was locked or crossed, which suggests an incorrect rebuild."""
    return stored_books.find_crossed_episodes(
        Store(spark, data_dir).read("orderbook_snapshots")
    )


def time_weighted_liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's spread and depth, weighted by how long each book was in effect."""
    return stored_books.compute_time_weighted_liquidity(
        Store(spark, data_dir).read("orderbook_snapshots")
    )
