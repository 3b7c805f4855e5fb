"""Data quality audits for order books rebuilt from the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from oddslake.operators.books import explode_level_writes
from oddslake.operators.feed import IS_GAP, SUBSCRIPTION
from oddslake.operators.keyed import summarize
from oddslake.operators.replay import DELTA, SNAPSHOT
from oddslake.operators.timeline import Timeline, greatest, latest
from oddslake.sources import frames
from oddslake.sources.tables import POSITION_COLUMNS


def with_snapshot_segment(messages: DataFrame) -> DataFrame:
    """Add `since`, each message's segment key: the arrival number of its market's previous snapshot."""
    previous_snapshot_no = latest(
        f"IF(kind = {SNAPSHOT}, arrival_no, NULL)", exclusive=True
    )
    return Timeline(messages, ["market_id"], POSITION_COLUMNS).forward(
        messages, since=previous_snapshot_no
    )


def audit_resyncs(messages: DataFrame) -> DataFrame:
    """Compare each snapshot, level by level, with the book rebuilt since the previous snapshot."""
    segmented = with_snapshot_segment(messages)
    segments = summarize(
        segmented.filter("since IS NOT NULL"),
        ["market_id", "since"],
        arrival_no=f"max(arrival_no) FILTER (WHERE kind = {SNAPSHOT})",
        deltas_since=f"count_if(kind = {DELTA})",
    ).filter("arrival_no IS NOT NULL")
    count_exprs = {
        "levels_missing": "count_if(rebuilt IS NULL AND sent IS NOT NULL)",
        "levels_extra": "count_if(rebuilt IS NOT NULL AND sent IS NULL)",
        "levels_differing": "count_if(rebuilt <> sent)",
        "levels_equal": "count_if(rebuilt = sent)",
    }
    level_counts = summarize(
        compare_levels_at_resync(segmented), ["since"], **count_exprs
    )
    return segments.join(level_counts, "since", "left").selectExpr(
        "arrival_no",
        "market_id",
        "deltas_since",
        *(f"coalesce({name}, 0) AS {name}" for name in count_exprs),
        "coalesce(levels_missing + levels_extra + levels_differing, 0) = 0 AS in_sync",
    )


def compare_levels_at_resync(messages: DataFrame) -> DataFrame:
    """Return, per segment and level, the final `rebuilt` quantity and the quantity `sent` in the closing snapshot.

    Expects the output of `with_snapshot_segment`. A snapshot closes its own segment and opens the one keyed by its
    arrival number. `written_no` is the arrival number of the last write to the rebuilt level.
    """
    segment_assignments = f"""IF(kind = {DELTA}, array(struct(since, false AS closes)),
        array(struct(arrival_no AS since, false AS closes), struct(since, true AS closes)))"""
    writes = explode_level_writes(messages).selectExpr(
        "market_id",
        "side",
        "price",
        "arrival_no",
        "IF(is_delete, NULL, qty) AS qty",
        f"inline({segment_assignments})",
    )
    return summarize(
        writes.filter("since IS NOT NULL"),
        ["market_id", "since", "side", "price"],
        rebuilt="max_by(qty, arrival_no) FILTER (WHERE NOT closes)",
        written_no="max(arrival_no) FILTER (WHERE NOT closes)",
        sent="max(qty) FILTER (WHERE closes)",
    )


def with_last_gap(decoded: DataFrame) -> DataFrame:
    """Add `last_gap`: when the subscription's latest sequence gap at or before each frame was detected, or null."""
    timeline = Timeline(decoded, SUBSCRIPTION, ["arrival_no"])
    seq_expr = "IF(run_id IS NULL OR sid IS NULL, NULL, seq)"
    with_previous_seq = timeline.forward(
        decoded, previous_seq=latest(seq_expr, exclusive=True)
    )
    return timeline.forward(
        with_previous_seq,
        last_gap=latest(f"IF({IS_GAP}, struct(arrival_no, received_ts), NULL)"),
    )


def compute_gap_exposure(decoded: DataFrame) -> DataFrame:
    """Count, per ticker, the deltas that arrived between a sequence gap in their subscription and the next snapshot.

    `decoded` must include frames of every type, valid or not, because all of them carry sequence numbers.
    """
    is_book = f"reason IS NULL AND record_type IN {frames.BOOK_TYPES}"
    book_frames = Timeline(decoded.filter(is_book), ["ticker"], ["arrival_no"]).forward(
        with_last_gap(decoded).filter(is_book),
        last_snapshot_no=greatest(
            f"IF(record_type = '{frames.SNAPSHOT}', arrival_no, NULL)"
        ),
    )
    is_suspect = (
        "last_gap IS NOT NULL AND (last_gap.arrival_no > last_snapshot_no) IS NOT FALSE"
    )
    deltas = book_frames.filter(f"record_type = '{frames.DELTA}'").selectExpr(
        "ticker", f"IF({is_suspect}, arrival_no, NULL) AS suspect_no"
    )
    return summarize(
        deltas,
        ["ticker"],
        deltas="count(*)",
        suspect_deltas="count(suspect_no)",
        first_suspect_no="min(suspect_no)",
        last_suspect_no="max(suspect_no)",
    )
