"""Estimate order book state for periods in which feed messages were lost.

If a level in the next snapshot or poll differs from the rebuilt book, a delta was lost after that level's last
update. The delta is reinserted at the last sequence gap in between. If no gap was observed, as in an outage, it is
reinserted at the last trade at that price. With neither as evidence, the change stays unknown until the snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from oddslake.operators.book_audits import (
    compare_levels_at_resync,
    with_last_gap,
    with_snapshot_segment,
)
from oddslake.operators.books import normalize_book_messages, attach_books
from oddslake.operators.keyed import join_lookup, union_by_name, summarize
from oddslake.operators.replay import DELTA, PROBE, SIDES, SNAPSHOT
from oddslake.sources import frames
from oddslake.sources.records import filter_by_type
from oddslake.sources.scratch import stage
from oddslake.sources.tables import POSITION_COLUMNS

_SEGMENT_KEY = ["market_id", "since"]


def repair_books(records: DataFrame) -> DataFrame:
    """Return the estimated book at every arrival from a restored delta up to the snapshot that revealed its loss.

    `records` contains all decoded frames and polled books, with `market_id` set on valid records of watched markets.
    `evidence` is `gap` or `trade` where a delta was restored, and `carried` for the received deltas that follow.
    `confirmed_no` is the arrival number of the confirming snapshot or poll.
    """
    watched_records = records.filter("market_id IS NOT NULL")
    messages = normalize_book_messages(watched_records)
    trades = filter_by_type(watched_records, frames.TRADE).selectExpr(
        "market_id",
        *POSITION_COLUMNS,
        f"{PROBE} AS kind",
        "received_ts AS ingest_ts",
        "yes_price_dollars",
        "no_price_dollars",
    )
    segmented = stage(with_snapshot_segment(union_by_name([messages, trades])))
    received = segmented.filter(f"kind <> {PROBE}")
    gaps = (
        with_last_gap(records.filter("source = 'frame'"))
        .filter("last_gap IS NOT NULL")
        .select(*POSITION_COLUMNS, "last_gap")
    )
    restored_deltas = stage(
        _infer_lost_deltas(received, segmented.filter(f"kind = {PROBE}"), gaps)
    )

    repaired_segments = summarize(
        restored_deltas,
        _SEGMENT_KEY,
        from_no="min(arrival_no)",
        confirmed_no="max(confirmed_no)",
    )
    rekeyed_messages = received.selectExpr(
        "* EXCEPT (since)", f"IF(kind = {SNAPSHOT}, arrival_no, since) AS since"
    )
    affected_messages = join_lookup(rekeyed_messages, repaired_segments, _SEGMENT_KEY)
    arrivals = summarize(
        union_by_name(
            [restored_deltas, affected_messages.filter("arrival_no >= from_no")]
        ),
        ["market_id", "arrival_no"],
        received_ts="max(ingest_ts)",
        evidence="coalesce(min(evidence), 'carried')",
        levels_restored="count(evidence)",
        confirmed_no="max(confirmed_no)",
    )
    # Order within an arrival: restored deltas (item -2), then the frame (item -1), then the book lookup (item 0).
    replay_messages = union_by_name(
        [
            affected_messages,
            restored_deltas.selectExpr("*", "-2 AS item_no", f"{DELTA} AS kind"),
        ]
    )
    books = attach_books(
        stage(arrivals).selectExpr("*", "0 AS item_no"),
        stage(replay_messages.select(*messages.columns)),
    )
    return books.select(*arrivals.columns, *SIDES)


def _infer_lost_deltas(
    received: DataFrame, trades: DataFrame, gaps: DataFrame
) -> DataFrame:
    confirmed_segments = summarize(
        received.join(gaps, list(POSITION_COLUMNS), "left"),
        _SEGMENT_KEY,
        confirmed_no=f"max(arrival_no) FILTER (WHERE kind = {SNAPSHOT})",
        last_gap="max(last_gap)",
    ).filter("confirmed_no IS NOT NULL")
    trades_by_side = trades.selectExpr(
        "* EXCEPT (side, price)",
        "stack(2, 'yes', yes_price_dollars, 'no', no_price_dollars) AS (side, price)",
    )
    last_trades = summarize(
        trades_by_side,
        [*_SEGMENT_KEY, "side", "price"],
        last_trade="max(struct(arrival_no, ingest_ts AS received_ts))",
    )
    mismatched_levels = (
        compare_levels_at_resync(received)
        .filter("NOT rebuilt <=> sent")
        .join(confirmed_segments, _SEGMENT_KEY)
    )
    levels_with_evidence = mismatched_levels.join(
        last_trades, [*_SEGMENT_KEY, "side", "price"], "left"
    ).selectExpr(
        "*",
        """CASE WHEN last_gap.arrival_no > coalesce(written_no, since) THEN 'gap'
            WHEN last_trade.arrival_no > coalesce(written_no, since) THEN 'trade' END AS evidence""",
    )
    return levels_with_evidence.filter("evidence IS NOT NULL").selectExpr(
        *_SEGMENT_KEY,
        "confirmed_no",
        "evidence",
        "IF(evidence = 'gap', last_gap, last_trade).arrival_no AS arrival_no",
        "IF(evidence = 'gap', last_gap, last_trade).received_ts AS ingest_ts",
        "side",
        "price",
        "coalesce(sent, 0) AS qty",
    )
