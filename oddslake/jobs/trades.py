"""Jobs that maintain the trade table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from oddslake.jobs.intake import admit_watched_records
from oddslake.jobs.logs import save_progress
from oddslake.operators import trades
from oddslake.operators.keyed import KeyFilter, join_lookup, union_by_name, summarize
from oddslake.sources.frames import TRADE, decode_frames
from oddslake.sources.pages import filter_by_caller, decode_items
from oddslake.sources.scratch import stage
from oddslake.sources.store import Store


def record_trades(store: Store, records: DataFrame) -> DataFrame:
    """Deduplicate the trades in validated records, append those not already stored and return them."""
    incoming_trades = trades.normalize_trades(records)
    return store.append(
        "trades", trades.deduplicate_trades(incoming_trades), times_of=incoming_trades
    )


def ingest_trades(
    store: Store, frames: DataFrame, pages: DataFrame | None = None
) -> DataFrame:
    """Append each trade of a watched market exactly once, from the feed and, if `pages` is given, from polls."""
    decoded_df = decode_frames(frames, [TRADE])
    if pages is not None:
        decoded_df = union_by_name(
            [
                decoded_df,
                decode_items(filter_by_caller(pages, "trade_poll"), ["polled_trade"]),
            ]
        )
    with admit_watched_records(store, decoded_df) as records:
        return record_trades(store, records)


def poll_trades(store: Store, pages: DataFrame) -> DataFrame:
    """Load polled trades from each market's high-water mark onward, advance the marks and return per-ticker totals."""
    decoded_df = decode_items(filter_by_caller(pages, "trade_poll"), ["polled_trade"])
    with admit_watched_records(store, decoded_df) as records:
        watermarks = _get_starting_watermarks(store, records)
        flagged_trades = stage(
            trades.apply_high_water_marks(trades.normalize_trades(records), watermarks)
        )
        accepted_trades = flagged_trades.filter("keeps")
        poll_totals = trades.summarize_polls(flagged_trades)
        new_trades = accepted_trades.join(
            store.read_around("trades", accepted_trades),
            list(trades.TRADE_KEY),
            "left_anti",
        )
        added_counts = summarize(
            new_trades, ["ticker"], trades_added="count(DISTINCT trade_id, event_ts)"
        )
        store.append(
            "trades",
            trades.deduplicate_trades(accepted_trades),
            times_of=accepted_trades,
        )
        save_progress(store, trades.build_high_water_mark_updates(poll_totals))
    return poll_totals.join(added_counts, "ticker", "left").selectExpr(
        "ticker",
        "polls",
        "items_kept",
        "items_skipped",
        "coalesce(trades_added, 0) AS trades_added",
        "mark_before",
        "mark_after",
    )


def _get_starting_watermarks(store: Store, records: DataFrame) -> DataFrame:
    """Return the high-water marks of the polled markets. Trade history is read only for those with no saved mark."""
    saved_watermarks = store.read(
        "channel_progress", KeyFilter(records, "market_id")
    ).filter(f"channel = '{trades.POLL_CHANNEL}'")
    markets_without_watermark = (
        records.select("market_id")
        .distinct()
        .join(saved_watermarks, "market_id", "left_anti")
    )
    history = join_lookup(
        store.read("trades"), markets_without_watermark, "market_id", "left_semi"
    )
    return trades.get_initial_high_water_marks(
        history.limit(0) if markets_without_watermark.isEmpty() else history,
        saved_watermarks,
    )
