"""Streaming health checks for missing frames, failing requests and stale markets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from oddslake.functions.times import MINUTE_US, ends_at_or_after, floor_to
from oddslake.jobs.logs import follow_subscriptions
from oddslake.jobs.monitor import update_activity_gaps
from oddslake.operators import feed, freshness, requests
from oddslake.operators.freshness import STALE_AFTER_SECONDS
from oddslake.operators.keyed import union_by_name
from oddslake.operators.requests import LOOK_BACK_MINUTES
from oddslake.sources.frames import BOOK_TYPES, decode_envelopes, decode_frames
from oddslake.sources.scratch import stage
from oddslake.sources.store import Store
from oddslake.streaming.ordering import arrival_ordered_writer
from oddslake.streaming.runtime import Landed, each_batch


def subscription_health(store: Store, frames: Landed) -> DataStreamWriter:
    """Count each subscription's sequence gaps, redeliveries and reconnects in `subscriptions`, and log every gap."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        follow_subscriptions(
            store, stage(feed.numbered_frames(decode_envelopes(batch_df)))
        )

    return arrival_ordered_writer(store, "subscription_health", [frames], process_batch)


def request_health(
    store: Store, *records: Landed, look_back_minutes: int = LOOK_BACK_MINUTES
) -> DataStreamWriter:
    """Maintain per-tick failure-rate and rate-limit checks in `request_ticks`. Records may arrive out of order.

    Every tick whose look-back window contains a request from the batch is recomputed from all requests in that
    window, so late records correct earlier ticks.
    """
    look_back_us = look_back_minutes * MINUTE_US

    def period_start(ts: str) -> str:
        return floor_to(f"unix_micros({ts})", look_back_us)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        incoming_df = stage(
            requests.deduplicate_requests(batch_df, "ts", "status_code")
        )
        store.append("counted_requests", incoming_df)
        # A request affects ticks in its own period and the next, and those ticks look back into the previous period.
        periods_df = incoming_df.selectExpr(
            f"explode(array({period_start('ts')}, {period_start('ts')} + {look_back_us})) AS period"
        )
        nearby_df = store.read_around("counted_requests", incoming_df, 2 * look_back_us)
        ticks_df = requests.request_ticks(nearby_df, look_back_minutes).selectExpr(
            "*", f"{period_start('tick_ts')} AS period"
        )
        store.revise(
            "request_ticks", ticks_df.join(periods_df.distinct(), "period", "left_semi")
        )

    return each_batch(
        store,
        "request_health",
        union_by_name(source.stream() for source in records),
        process_batch,
    )


def market_silences(
    store: Store, frames: Landed, stale_after_seconds: int = STALE_AFTER_SECONDS
) -> DataStreamWriter:
    """Record an alarm in `silences` whenever an open market has no order book message for `stale_after_seconds`.

    Long activity gaps are tracked per ticker in `feed_pauses`. Each batch reads only the gaps that had not ended
    before it and writes only those that changed. Other frames get a null ticker and only advance the clock, so an
    alarm is raised without waiting for the market's next message, and a late frame can retract it.
    """
    ticker_expr = (
        f"IF(reason IS NULL AND record_type IN {BOOK_TYPES}, ticker, NULL) AS ticker"
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        activity_df = decode_frames(batch_df).selectExpr(
            ticker_expr, "received_ts AS ts"
        )
        if since := update_activity_gaps(
            store, "feed_pauses", activity_df, stale_after_seconds
        ):
            gaps_df, stored_alarms_df = (
                store.read(name).filter(ends_at_or_after(since))
                for name in ("feed_pauses", "silences")
            )
            alarms_df = freshness.detect_silence_alarms(
                gaps_df, store.read("markets"), stale_after_seconds
            )
            store.revise("silences", alarms_df, replacing=stored_alarms_df)

    return each_batch(store, "silences", frames.stream(), process_batch)
