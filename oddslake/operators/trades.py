"""Trade ingestion: a common schema for streamed and polled trades, deduplication, and high-water marks."""

from __future__ import annotations

from pyspark.sql import DataFrame

from oddslake.functions.ids import landed_record_id
from oddslake.functions.text import first_non_empty
from oddslake.operators.keyed import (
    first_per_key,
    join_lookup,
    union_by_name,
    summarize,
)
from oddslake.operators.timeline import Timeline, greatest
from oddslake.sources.frames import TRADE
from oddslake.sources.records import filter_by_type
from oddslake.sources.tables import POSITION_COLUMNS, TABLES

TRADE_KEY = TABLES["trades"].key
POLL_CHANNEL = "poll_trades"


def normalize_trades(records: DataFrame) -> DataFrame:
    """Select the streamed or polled trades from valid records and map them to the trade table schema.

    `market_id` and `request_id` are passed through when present.
    """
    event_ts_sql = "timestamp_millis(ts_ms)"
    if "created_time" in records.columns:
        event_ts_sql = f"coalesce({event_ts_sql}, created_time)"
    return filter_by_type(records, TRADE, "polled_trade").selectExpr(
        "trade_id",
        f"{event_ts_sql} AS event_ts",
        "ticker",
        "received_ts AS ingest_ts",
        "yes_price_dollars AS yes_price",
        "no_price_dollars AS no_price",
        "count_fp AS quantity",
        f"coalesce({first_non_empty('taker_outcome_side', 'taker_side')}, '') AS taker_side",
        "coalesce(taker_book_side, '') AS taker_book_side",
        "is_block_trade",
        *(
            column
            for column in ("market_id", "request_id")
            if column in records.columns
        ),
        *POSITION_COLUMNS,
    )


def deduplicate_trades(trades: DataFrame) -> DataFrame:
    """Keep the first arrival of each trade and assign it an id.

    Rows with the same `trade_id` but different event times are distinct trades.
    """
    return first_per_key(trades.drop("request_id"), TRADE_KEY).selectExpr(
        "*", f"{landed_record_id()} AS id"
    )


def get_initial_high_water_marks(
    stored_trades: DataFrame, progress: DataFrame
) -> DataFrame:
    """Return each market's `mark_before`: its last saved high-water mark, or else its latest stored trade time."""
    candidates = union_by_name(
        [
            stored_trades.selectExpr("market_id", "event_ts AS traded"),
            progress.filter(f"channel = '{POLL_CHANNEL}'").selectExpr(
                "market_id", "last_ts AS saved"
            ),
        ]
    )
    return summarize(
        candidates, ["market_id"], mark_before="coalesce(max(saved), max(traded))"
    )


def apply_high_water_marks(polled: DataFrame, high_water_marks: DataFrame) -> DataFrame:
    """Set `keeps` on polled trades at or after their market's high-water mark, truncated to the second.

    A poll that keeps any trades moves the mark to its latest trade. The truncated mark never decreases, so polls
    need not be processed sequentially: each poll's lower bound is the running maximum over the preceding polls.
    """
    position = f"struct({', '.join(POSITION_COLUMNS)})"
    polls = summarize(
        polled,
        ["market_id", "request_id"],
        poll=f"min({position})",
        newest="max(event_ts)",
    )
    with_running_max = Timeline(polled, ["market_id"], POSITION_COLUMNS).forward(
        polls.selectExpr("*", "poll.*"),
        newest_before=greatest("newest", exclusive=True),
    )
    lower_bounds = join_lookup(
        with_running_max, high_water_marks, "market_id", "left"
    ).selectExpr(
        "market_id",
        "request_id",
        "poll",
        "mark_before",
        "date_trunc('second', greatest(mark_before, newest_before)) AS bound",
    )
    return join_lookup(polled, lower_bounds, ["market_id", "request_id"]).selectExpr(
        "* EXCEPT (bound)",
        f"{position} = poll AS opens_poll",
        "(event_ts >= bound) IS NOT FALSE AS keeps",
    )


def summarize_polls(flagged_trades: DataFrame) -> DataFrame:
    """Aggregate `apply_high_water_marks` output into per-market counts and the resulting high-water mark."""
    return summarize(
        flagged_trades,
        ["ticker", "market_id"],
        polls="count_if(opens_poll)",
        items_kept="count_if(keeps)",
        items_skipped="count_if(NOT keeps)",
        mark_before="max(mark_before)",
        mark_after="coalesce(max(IF(keeps, struct(poll, event_ts), NULL)).event_ts, max(mark_before))",
        last_item="max(struct(arrival_no, item_no, ingest_ts))",
    )


def build_high_water_mark_updates(poll_summary: DataFrame) -> DataFrame:
    """Build progress table updates from the high-water marks of the polled markets."""
    return poll_summary.selectExpr(
        "market_id",
        f"'{POLL_CHANNEL}' AS channel",
        "CAST(NULL AS BIGINT) AS last_seq",
        "mark_after AS last_ts",
        "last_item.ingest_ts AS updated_ts",
        "last_item.arrival_no",
        "last_item.item_no",
    )


def audit_capture(streamed: DataFrame, polled: DataFrame) -> DataFrame:
    """Reconcile streamed and polled trades, counting matched, unmatched and conflicting ids per polled ticker."""
    combined = union_by_name(
        [
            streamed.selectExpr("*", "true AS on_feed"),
            polled.selectExpr("*", "false AS on_feed"),
        ]
    )
    record_sql = "struct(arrival_no, item_no, event_ts, struct(yes_price, no_price, quantity) AS terms)"
    per_trade = summarize(
        combined,
        ["ticker", "trade_id"],
        feed=f"min({record_sql}) FILTER (WHERE on_feed)",
        poll=f"min({record_sql}) FILTER (WHERE NOT on_feed)",
    )
    return summarize(
        per_trade,
        ["ticker"],
        in_both="count_if(feed IS NOT NULL AND poll IS NOT NULL)",
        feed_only="count_if(poll IS NULL)",
        poll_only="count_if(feed IS NULL)",
        time_conflicts="count_if(feed.event_ts <> poll.event_ts)",
        value_conflicts="count_if(feed.terms <> poll.terms)",
    ).filter("in_both + poll_only > 0")
