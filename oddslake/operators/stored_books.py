"""Operators on stored order book snapshots: compaction, checksums, quotes, resampling and liquidity."""

from __future__ import annotations

from pyspark.sql import DataFrame

from oddslake.functions.ladders import (
    EMPTY_LADDER,
    asks_from,
    best_bid,
    checksum,
    depth,
    ladder_to_json,
    opposite_price,
)
from oddslake.functions.times import MINUTE_US, SECOND_US, ceil_to, micros_between
from oddslake.operators.books import CANONICAL_SIDES
from oddslake.operators.freshness import STALE_AFTER_SECONDS
from oddslake.operators.keyed import summarize
from oddslake.operators.replay import SIDES
from oddslake.operators.timeline import Timeline, latest, adjacent_value
from oddslake.session import spread
from oddslake.sources.tables import WRITE_ORDER

_INGEST_ORDER = ("ingest_ts", *WRITE_ORDER)
_EVENT_TIME_ORDER = ("event_ts", *WRITE_ORDER)


def _canonicalize_ladders(snapshots: DataFrame) -> DataFrame:
    return snapshots.selectExpr(f"* EXCEPT ({', '.join(SIDES)})", *CANONICAL_SIDES)


def with_best_bids(snapshots: DataFrame) -> DataFrame:
    """Add `yes_bid` and `no_bid`, the best bid of each side."""
    return snapshots.selectExpr(
        "*", f"{best_bid('yes_bids')} AS yes_bid", f"{best_bid('no_bids')} AS no_bid"
    )


def compute_implied_asks(snapshots: DataFrame) -> DataFrame:
    """Compute the best quotes, spread and both ask ladders of each book. A crossed book has a negative spread."""
    return _canonicalize_ladders(with_best_bids(spread(snapshots, "id"))).selectExpr(
        "id",
        "market_id",
        "event_ts",
        "yes_bid",
        "no_bid",
        f"{opposite_price('no_bid')} AS yes_ask",
        f"{opposite_price('yes_bid')} AS no_ask",
        "CAST(1 - no_bid - yes_bid AS decimal(12,4)) AS spread",
        f"{ladder_to_json(asks_from('no_bids'))} AS yes_asks",
        f"{ladder_to_json(asks_from('yes_bids'))} AS no_asks",
    )


def find_checksum_mismatches(snapshots: DataFrame) -> DataFrame:
    """Find snapshots whose stored checksum differs from the one recomputed from their ladders."""
    # The explode() generator blocks predicate pushdown, which would compute every checksum twice.
    recomputed = _canonicalize_ladders(spread(snapshots, "id")).selectExpr(
        "id",
        "market_id",
        "event_ts",
        "checksum AS stored_checksum",
        f"explode(array({checksum(*SIDES)})) AS expected_checksum",
    )
    return recomputed.filter("NOT stored_checksum <=> expected_checksum")


def drop_unchanged_books(snapshots: DataFrame) -> DataFrame:
    """Drop snapshots whose book matches the market's previous one in ingest order. All columns are preserved."""
    books = snapshots.selectExpr("*", f"struct({', '.join(CANONICAL_SIDES)}) AS _book")
    with_previous = Timeline(snapshots, ["market_id"], _INGEST_ORDER).forward(
        books, _before=adjacent_value("_book")
    )
    return with_previous.filter("NOT _book <=> _before").select(*snapshots.columns)


def count_consecutive_duplicates(
    retained: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Count the dropped snapshots that directly follow each `retained` snapshot."""
    flagged = snapshots.select(*WRITE_ORDER, "market_id", "event_ts", "ingest_ts").join(
        retained.selectExpr("id", "true AS is_kept"), "id", "left"
    )
    filled = Timeline(snapshots, ["market_id"], _INGEST_ORDER).forward(
        flagged, kept_id=latest("IF(is_kept, id, NULL)")
    )
    return summarize(
        filled,
        ["kept_id", "market_id"],
        event_ts="max(event_ts) FILTER (WHERE is_kept)",
        ingest_ts="min(ingest_ts)",
        repeats="count(*) - 1",
    ).withColumnRenamed("kept_id", "id")


def compute_level_changes(snapshots: DataFrame) -> DataFrame:
    """Return one row per price level that changed between consecutive books. A null quantity means no such level."""
    books = _canonicalize_ladders(
        snapshots.select(*WRITE_ORDER, "market_id", "event_ts", "ingest_ts", *SIDES)
    )
    with_previous = Timeline(snapshots, ["market_id"], _INGEST_ORDER).forward(
        books,
        old_yes_bids=adjacent_value("yes_bids"),
        old_no_bids=adjacent_value("no_bids"),
    )
    diffs_sql = ", ".join(f"""IF(old_{side}_bids = {side}_bids, array(), filter(
            map_values(map_zip_with(
                map_from_entries(coalesce(old_{side}_bids, {EMPTY_LADDER})), map_from_entries({side}_bids),
                (price, old, new) -> named_struct('side', '{side}', 'price', price, 'old_qty', old, 'new_qty', new))),
            level -> NOT level.old_qty <=> level.new_qty))""" for side in ("yes", "no"))
    changes = with_previous.selectExpr(
        "id AS snapshot_id", "market_id", "event_ts", f"inline(concat({diffs_sql}))"
    )
    return changes.select(
        "snapshot_id", "side", "price", "market_id", "event_ts", "old_qty", "new_qty"
    )


def _with_next_book_ts(snapshots: DataFrame, *columns: str) -> DataFrame:
    quotes = _canonicalize_ladders(with_best_bids(snapshots)).selectExpr(
        *WRITE_ORDER, "market_id", "event_ts", *columns
    )
    return Timeline(snapshots, ["market_id"], _EVENT_TIME_ORDER).backward(
        quotes, until_ts=adjacent_value("event_ts")
    )


def resample_to_minutes(
    snapshots: DataFrame, stale_after_seconds: int = STALE_AFTER_SECONDS
) -> DataFrame:
    """Resample best quotes to minute boundaries, forward-filling each snapshot until it is replaced or stale."""
    intervals = _with_next_book_ts(snapshots, "yes_bid", "no_bid").selectExpr(
        "*",
        f"{ceil_to('unix_micros(event_ts)', MINUTE_US)} AS first_us",
        f"least(unix_micros(until_ts) - 1, unix_micros(event_ts) + {stale_after_seconds * SECOND_US}) AS last_us",
    )
    minutes = intervals.filter("first_us <= last_us").selectExpr(
        "*", f"explode(sequence(first_us, last_us, {MINUTE_US}L)) AS minute_us"
    )
    return minutes.selectExpr(
        "market_id",
        "timestamp_micros(minute_us) AS minute_ts",
        "id AS snapshot_id",
        "minute_us - unix_micros(event_ts) AS age_us",
        "yes_bid",
        f"{opposite_price('no_bid')} AS yes_ask",
    )


def compute_time_weighted_liquidity(snapshots: DataFrame) -> DataFrame:
    """Compute each market's mean spread and depth, weighting each snapshot by the time until the next one."""
    intervals = _with_next_book_ts(
        snapshots,
        "1 - yes_bid - no_bid AS spread",
        f"{depth('yes_bids')} + {depth('no_bids')} AS depth",
    ).selectExpr(
        "*", f"coalesce({micros_between('event_ts', 'until_ts')}, 0) AS stood_us"
    )
    two_sided_us = "sum(IF(spread IS NULL, 0, stood_us))"
    return summarize(
        intervals,
        ["market_id"],
        covered_us="sum(stood_us)",
        two_sided_us=two_sided_us,
        mean_spread=f"try_divide(CAST(sum(spread * stood_us) AS DOUBLE), {two_sided_us})",
        mean_depth="try_divide(CAST(sum(depth * stood_us) AS DOUBLE), sum(stood_us))",
    )


def find_crossed_episodes(snapshots: DataFrame) -> DataFrame:
    """Find episodes of consecutive crossed books (best bids sum to 1 or more), which should only be transient."""
    overlap_sql = "yes_bid + no_bid - 1 AS overlap"
    books = with_best_bids(snapshots).selectExpr(
        *WRITE_ORDER, "market_id", "event_ts", overlap_sql
    )
    # Books in one episode share the same next uncrossed book, so it serves as the grouping key.
    with_next_uncrossed = Timeline(
        snapshots, ["market_id"], _EVENT_TIME_ORDER
    ).backward(books, next_sound=latest("IF(overlap >= 0, NULL, struct(id, event_ts))"))
    episodes = summarize(
        with_next_uncrossed.filter("overlap >= 0"),
        ["market_id", "next_sound.id AS sound_id", "next_sound.event_ts AS to_ts"],
        first=f"min(struct({', '.join(_EVENT_TIME_ORDER)}))",
        snapshots="count(*)",
        max_overlap="CAST(max(overlap) AS decimal(12,4))",
    )
    return episodes.selectExpr(
        "first.id AS first_snapshot_id",
        "market_id",
        "first.event_ts AS from_ts",
        "to_ts",
        "snapshots",
        "max_overlap",
    )
