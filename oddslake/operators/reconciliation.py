"""Reconcile captured data against the values reported by the exchange."""

from __future__ import annotations

from pyspark.sql import DataFrame

from oddslake.operators.keyed import union_by_name, summarize
from oddslake.operators.timeline import Timeline, latest
from oddslake.operators.trade_history import VOLUME_TYPE, with_prevailing_book
from oddslake.sources.tables import WRITE_ORDER


def reconcile_quotes(updates: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Count mismatches per market between polled best bids and the stored order book as of each poll."""
    matched = with_prevailing_book(
        updates.select(*WRITE_ORDER, "market_id", "event_ts", "yes_bid", "no_bid"),
        snapshots,
    )
    differences = matched.selectExpr(
        "*",
        "abs(yes_bid - book.yes_bid) AS yes_off",
        "abs(no_bid - book.no_bid) AS no_off",
    )
    return summarize(
        differences,
        ["market_id"],
        updates="count(*)",
        without_book="count_if(book IS NULL)",
        compared="count(yes_off) + count(no_off)",
        mismatched="count_if(yes_off > 0) + count_if(no_off > 0)",
        max_difference="CAST(max(greatest(yes_off, no_off)) AS decimal(11,4))",
    )


def reconcile_volume(updates: DataFrame, trades: DataFrame) -> DataFrame:
    """Return the poll intervals in which the change in the exchange's cumulative volume differs from captured trades."""
    common_columns = (*WRITE_ORDER, "market_id", "event_ts")
    events = union_by_name(
        [
            trades.selectExpr(*common_columns, "false AS is_poll", "quantity"),
            updates.filter("volume IS NOT NULL").selectExpr(
                *common_columns, "true AS is_poll", "volume"
            ),
        ]
    )
    # An interval's trades and its closing poll share the same previous poll, which serves as the grouping key.
    with_opening_poll = Timeline(
        events, ["market_id"], ["event_ts", "is_poll", *WRITE_ORDER]
    ).forward(
        events,
        opening=latest(
            "IF(is_poll, struct(id, event_ts, volume), NULL)", exclusive=True
        ),
    )
    intervals = summarize(
        with_opening_poll.filter("opening IS NOT NULL"),
        ["market_id", "opening.id AS opening_id"],
        update_id="max(id) FILTER (WHERE is_poll)",
        from_ts="max(opening.event_ts)",
        to_ts="max(event_ts)",
        reported=f"CAST(max(volume - opening.volume) AS {VOLUME_TYPE})",
        captured=f"CAST(coalesce(sum(quantity), 0) AS {VOLUME_TYPE})",
        trade_count="count_if(NOT is_poll)",
    )
    return intervals.filter("reported <> captured").selectExpr(
        *(
            "update_id",
            "market_id",
            "from_ts",
            "to_ts",
            "reported",
            "captured",
            "trade_count",
        ),
        f"CAST(reported - captured AS {VOLUME_TYPE}) AS shortfall",
    )


def compute_market_coverage(
    markets: DataFrame,
    facts: DataFrame,
    settlements: DataFrame,
    quality_events: DataFrame,
) -> DataFrame:
    """Return each market's record counts and settlement state (`settled`, `pending`, `missing` or `conflict`)."""
    count_exprs = {
        "snapshots": "count_if(table_name = 'orderbook_snapshots')",
        "trade_count": "count_if(table_name = 'trades')",
        "updates": "count_if(table_name = 'market_updates')",
        "quality_event_count": "count_if(table_name = 'quality_events')",
    }
    records = union_by_name(
        [
            facts,
            quality_events.selectExpr("'quality_events' AS table_name", "market_id"),
        ]
    )
    record_counts = summarize(
        records, ["market_id"], **count_exprs, last_ingest_ts="max(ingest_ts)"
    )
    joined = (
        markets.selectExpr("id AS market_id", "ticker", "status", "result")
        .join(record_counts, "market_id", "left")
        .join(
            settlements.selectExpr("market_id", "result AS settled_as"),
            "market_id",
            "left",
        )
    )
    return joined.selectExpr(
        "ticker",
        "status",
        *(f"coalesce({name}, 0) AS {name}" for name in count_exprs),
        "last_ingest_ts",
        """CASE WHEN settled_as IS NULL THEN IF(status = 'finalized', 'missing', 'pending')
            WHEN result <> '' AND result <> settled_as THEN 'conflict' ELSE 'settled' END AS settlement_state""",
    )
