"""Detect gaps in market activity. Unchanged books are not stored, so an idle market looks like a stalled feed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from oddslake.functions.times import SECOND_US, floor_to, time_literal, micros_between
from oddslake.operators.keyed import union_by_name, summarize
from oddslake.operators.timeline import Timeline, adjacent_value

STALE_AFTER_SECONDS = 1800


def _compute_pauses(spans: DataFrame) -> DataFrame:
    """Return the pause after each of a ticker's disjoint activity spans; `to_ts` is null after the last span.

    There is at most one span per threshold-sized time bucket, so the window size is bounded by the time range
    rather than by data volume.
    """
    return spans.selectExpr(
        "* EXCEPT (first_ts, last_ts)",
        "last_ts AS from_ts",
        "lead(first_ts) OVER (PARTITION BY ticker ORDER BY first_ts) AS to_ts",
    )


def find_stale_episodes(
    markets: DataFrame,
    snapshots: DataFrame,
    as_of: datetime,
    stale_after_seconds: int = STALE_AFTER_SECONDS,
) -> DataFrame:
    """Return the intervals up to `as_of` in which an open market had no snapshot for longer than the threshold."""
    threshold_us = stale_after_seconds * SECOND_US
    trading_windows = (
        markets.filter("close_time IS NOT NULL")
        .selectExpr(
            "id AS market_id",
            "ticker",
            "open_time",
            f"least(close_time, {time_literal(as_of)}) AS end_ts",
        )
        .filter("open_time < end_ts")
    )
    snapshot_times = snapshots.selectExpr("market_id", "ingest_ts AS ts").join(
        trading_windows, "market_id"
    )
    timestamps = union_by_name(
        [
            snapshot_times.filter("ts > open_time AND ts < end_ts"),
            trading_windows.selectExpr("*", "explode(array(open_time, end_ts)) AS ts"),
        ]
    )
    # A pause over the threshold cannot fit in a threshold-sized bucket, so each bucket's min and max are sufficient.
    bucket_expr = f"{floor_to('unix_micros(ts)', threshold_us)} AS bucket"
    spans = summarize(
        timestamps,
        ["ticker", "end_ts", bucket_expr],
        first_ts="min(ts)",
        last_ts="max(ts)",
    )
    episodes = _compute_pauses(spans).selectExpr(
        "ticker",
        "from_ts",
        "to_ts",
        f"{micros_between('from_ts', 'to_ts')} AS silent_us",
        "to_ts < end_ts AS recovered",
    )
    return episodes.filter(f"silent_us > {threshold_us}")


def compute_activity_spans(events: DataFrame, window_seconds: int) -> DataFrame:
    """Return the first and last `ts` per key and tumbling window. The key is the first column of `events`."""
    period_expr = f"{floor_to('unix_micros(ts)', window_seconds * SECOND_US)} AS period"
    return summarize(
        events, [events.columns[0], period_expr], first_ts="min(ts)", last_ts="max(ts)"
    ).drop("period")


def split_pauses(
    pauses: DataFrame, spans: DataFrame, threshold_seconds: int
) -> DataFrame:
    """Subtract new spans (from `compute_activity_spans`) from each key's latest long pauses and return the remainder.

    The pause before a key's first event has a null `from_ts`, and the one after its last event has a null `to_ts`.
    Shorter pauses are dropped because later events cannot lengthen them. Reapplying the same spans is idempotent.
    """
    key = spans.columns[0]
    # Reconstruct the known activity spans, which run from the end of one pause to the start of the next.
    existing_spans = pauses.selectExpr(
        key,
        f"lag(to_ts) OVER (PARTITION BY {key} ORDER BY from_ts) AS first_ts",
        "from_ts AS last_ts",
    ).filter("last_ts IS NOT NULL")
    key_window = f"OVER (PARTITION BY {key} ORDER BY first_ts, last_ts)"
    ordered_spans = union_by_name([existing_spans, spans]).selectExpr(
        "*",
        f"row_number() {key_window} AS n",
        f"max(last_ts) {key_window} AS until",
        f"lead(first_ts) {key_window} AS next",
    )
    gaps = ordered_spans.selectExpr(
        key,
        "stack(2, until, next, NULL, IF(n = 1, first_ts, NULL)) AS (from_ts, to_ts)",
    )
    is_long = f"({micros_between('from_ts', 'to_ts')} > {threshold_seconds * SECOND_US}) IS NOT FALSE"
    return gaps.filter(f"coalesce(from_ts, to_ts) IS NOT NULL AND {is_long}")


def detect_silence_alarms(
    pauses: DataFrame,
    markets: DataFrame,
    stale_after_seconds: int = STALE_AFTER_SECONDS,
) -> DataFrame:
    """Return the ticker pauses that exceed the threshold while their market is open.

    The latest pause start is used as the current time, so an ongoing pause raises an alarm with a null `to_ts`.
    """
    threshold_us = stale_after_seconds * SECOND_US
    pauses = pauses.withColumn("now_ts", pauses.selectExpr("max(from_ts)").scalar())
    long_pauses = pauses.filter(
        f"{micros_between('from_ts', 'coalesce(to_ts, now_ts)')} > {threshold_us}"
    ).selectExpr(
        "ticker",
        "from_ts",
        f"timestamp_micros(unix_micros(from_ts) + {threshold_us}) AS alarm_ts",
        "to_ts",
    )
    with_market_hours = long_pauses.join(
        markets.select("ticker", "open_time", "close_time"), "ticker"
    )
    return with_market_hours.filter(
        "open_time <= alarm_ts AND alarm_ts <= close_time"
    ).select(*long_pauses.columns)


def compute_pause_quantiles(
    snapshots: DataFrame,
    markets: DataFrame,
    stale_after_seconds: int = STALE_AFTER_SECONDS,
) -> DataFrame:
    """Compute the approximate p90 and p99 pause between a market's snapshots per series, within 0.01% rank error."""
    ingest_times = snapshots.select("market_id", "ingest_ts", "id")
    with_previous = Timeline(ingest_times, ["market_id"], ["ingest_ts", "id"]).forward(
        ingest_times, before_ts=adjacent_value("ingest_ts")
    )
    pauses = with_previous.filter("before_ts < ingest_ts").selectExpr(
        "market_id", f"{micros_between('before_ts', 'ingest_ts')} AS pause_us"
    )
    series_stats = summarize(
        pauses.join(
            markets.selectExpr("id AS market_id", "series_ticker"), "market_id"
        ),
        ["series_ticker"],
        pauses="count(*)",
        over_default=f"count_if(pause_us > {stale_after_seconds * SECOND_US})",
        quantiles="percentile_approx(pause_us, array(0.9, 0.99), 10000)",
    )
    return series_stats.selectExpr(
        "* EXCEPT (quantiles)", "quantiles[0] AS p90_us", "quantiles[1] AS p99_us"
    )
