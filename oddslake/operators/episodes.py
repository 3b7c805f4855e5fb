"""Evaluate the monitor's checks over a range of ticks as episodes: consecutive ticks with the same failure.

Ticks occur every 30 seconds and are numbered from the epoch. Nothing here materializes a row per market and tick.
An *interval* is the half-open tick range [`first`, `end`), so the cost scales with the number of changes. Windows
partitioned by ticker see at most one row per tick, however busy a market is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from oddslake.functions.times import MINUTE_US, SECOND_US, ceil_to
from oddslake.operators.health import IS_TRADING, LAG_ERROR_SECONDS, LAG_WARNING_SECONDS
from oddslake.operators.keyed import last_per_key, join_lookup, union_by_name, summarize
from oddslake.operators.requests import TICK_SECONDS, request_ticks
from oddslake.sources.tables import POSITION_COLUMNS

_TICK_US = TICK_SECONDS * SECOND_US
_UNBOUNDED_TICK = 2**62
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_CHECK_KEY = ("name", "ticker", "level")


def _ceil_tick_sql(ts: str, offset_us: int = 0) -> str:
    """Return SQL for the number of the first tick at or after `ts` plus `offset_us` microseconds."""
    return f"({ceil_to(f'(unix_micros({ts}) + {offset_us})', _TICK_US)} DIV {_TICK_US})"


def _tick_timestamp_sql(tick: str) -> str:
    return f"timestamp_seconds(({tick}) * {TICK_SECONDS})"


def _merge_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's adjacent or overlapping intervals and drop empty ones."""
    window = f"PARTITION BY {', '.join(keys)} ORDER BY first"
    max_previous_end = f"max(end) OVER ({window} {_PRECEDING_ROWS_FRAME})"
    deduplicated = summarize(
        intervals.filter("first < end"), [*keys, "first"], end="max(end)"
    )
    flagged = deduplicated.selectExpr(
        "*", f"IF(first <= {max_previous_end}, NULL, first) AS opens"
    )
    with_merged_start = flagged.selectExpr(
        *keys, "end", f"max(opens) OVER ({window}) AS first"
    )
    return summarize(with_merged_start, [*keys, "first"], end="max(end)")


def intersect_intervals(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Intersect two tables of intervals, keeping the other columns of both. Each table must be disjoint per key.

    This is a single sweep over the interleaved starts of both sides. Every overlap begins at one of those starts and
    can only involve the latest interval of each side, so the output never has more rows than both inputs combined.
    """

    def pack_intervals(intervals: DataFrame, side: str) -> DataFrame:
        return intervals.filter("first < end").selectExpr(
            key, "first", f"struct(* EXCEPT ({key}, first)) AS {side}"
        )

    running_window = f"OVER (PARTITION BY {key} ORDER BY first, _left IS NULL ROWS UNBOUNDED PRECEDING)"
    forward_filled = union_by_name(
        [pack_intervals(left, "_left"), pack_intervals(right, "_right")]
    ).selectExpr(
        key,
        "first",
        f"last(_left, true) {running_window} AS _left",
        f"last(_right, true) {running_window} AS _right",
    )
    return forward_filled.filter("first < _left.end AND first < _right.end").selectExpr(
        key,
        "first",
        "least(_left.end, _right.end) AS end",
        "_left.* EXCEPT (end)",
        "_right.* EXCEPT (end)",
    )


def market_phases(phases: DataFrame, market_items: DataFrame) -> DataFrame:
    """Extend each market's phase history (status and times, valid `from_ts` until `to_ts`) with newly merged items.

    An item takes effect at the first tick at or after its receipt, and from then on supersedes all earlier arrivals.
    """
    state_columns = ("status", "open_time", "close_time")
    updates = market_items.selectExpr(
        "ticker",
        *POSITION_COLUMNS,
        *state_columns,
        f"{_tick_timestamp_sql(_ceil_tick_sql('received_ts'))} AS from_ts",
    )
    phase_starts = last_per_key(
        union_by_name([phases.select(*updates.columns), updates]), ["ticker", "from_ts"]
    )
    later_arrivals_window = f"PARTITION BY ticker ORDER BY arrival_no DESC, item_no DESC {_PRECEDING_ROWS_FRAME}"
    return phase_starts.selectExpr(
        "*", f"min(from_ts) OVER ({later_arrivals_window}) AS to_ts"
    ).filter("(from_ts < to_ts) IS NOT FALSE")


def find_market_failures(
    phases: DataFrame, pauses: DataFrame, markets: DataFrame, stale_after_seconds: int
) -> DataFrame:
    """Return the intervals in which an open market lags or is stale, given its phases and the pauses between books."""
    trading_intervals = phases.filter(
        f"{IS_TRADING} AND open_time <= close_time"
    ).selectExpr(
        "ticker",
        f"greatest({_ceil_tick_sql('from_ts')}, {_ceil_tick_sql('open_time')}) AS first",
        f"least({_ceil_tick_sql('to_ts')}, {_ceil_tick_sql('close_time', 1)}) AS end",
    )
    open_intervals = _merge_intervals(trading_intervals, ["ticker"])
    open_markets = markets.selectExpr("ticker", "id AS market_id").join(
        open_intervals, "ticker", "left_semi"
    )
    # A market that has never had a book gets a single unbounded pause.
    pause_intervals = join_lookup(
        pauses, open_markets, "market_id", "right"
    ).selectExpr(
        "ticker",
        "from_ts",
        f"coalesce({_ceil_tick_sql('from_ts')}, {-_UNBOUNDED_TICK}) AS first",
        f"coalesce({_ceil_tick_sql('to_ts')}, {_UNBOUNDED_TICK}) AS end",
    )

    def breach_tick_sql(max_age_seconds: int, default_tick: int) -> str:
        return f"coalesce({_ceil_tick_sql('from_ts', max_age_seconds * SECOND_US + 1)}, {default_tick})"

    warning_tick = breach_tick_sql(LAG_WARNING_SECONDS, _UNBOUNDED_TICK)
    error_tick = breach_tick_sql(LAG_ERROR_SECONDS, _UNBOUNDED_TICK)
    failures = intersect_intervals(
        open_intervals, pause_intervals, "ticker"
    ).selectExpr(
        "*",
        f"""stack(3,
            'ingestion_lag', 'warning', {warning_tick}, {error_tick},
            'ingestion_lag', 'error', {error_tick}, {_UNBOUNDED_TICK},
            'stale_market', 'warning', {breach_tick_sql(stale_after_seconds, -_UNBOUNDED_TICK)}, {_UNBOUNDED_TICK}
        ) AS (name, level, begins, ends)""",
    )
    return failures.selectExpr(
        *_CHECK_KEY, "greatest(first, begins) AS first", "least(end, ends) AS end"
    )


def find_request_failures(requests: DataFrame, look_back_minutes: int) -> DataFrame:
    """Return the intervals in which too many of the logged requests failed or were rate-limited."""
    unpivot_levels = "stack(2, 'api_failure_rate', failure_level, 'rate_limit_hits', rate_limit_level) AS (name, level)"
    ticks = request_ticks(requests, look_back_minutes).selectExpr(
        f"{_ceil_tick_sql('tick_ts')} AS first", unpivot_levels
    )
    return ticks.filter("level <> 'ok'").selectExpr(
        "*", "first + 1 AS end", "'' AS ticker"
    )


def find_drift_failures(quality_events: DataFrame, look_back_minutes: int) -> DataFrame:
    """Return the intervals whose look-back window contains a schema drift event (an unexpected field)."""
    return quality_events.filter("event_type = 'schema_drift'").selectExpr(
        "'schema_drift' AS name",
        "'' AS ticker",
        "'warning' AS level",
        f"{_ceil_tick_sql('ts')} AS first",
        f"{_ceil_tick_sql('ts', look_back_minutes * MINUTE_US + 1)} AS end",
    )


def continued(episodes: DataFrame, failures: DataFrame, ticks: range) -> DataFrame:
    """Truncate existing episodes at the start of `ticks` and merge them with the failures within that range."""
    prior_intervals = episodes.selectExpr(
        *_CHECK_KEY,
        f"{_ceil_tick_sql('first_tick')} AS first",
        f"least({_ceil_tick_sql('last_tick', 1)}, {ticks.start}) AS end",
    )
    new_intervals = failures.selectExpr(
        *_CHECK_KEY,
        f"greatest(first, {ticks.start}) AS first",
        f"least(end, {ticks.stop}) AS end",
    )
    return _merge_intervals(
        union_by_name([prior_intervals, new_intervals]), _CHECK_KEY
    ).selectExpr(
        *_CHECK_KEY,
        f"{_tick_timestamp_sql('first')} AS first_tick",
        f"{_tick_timestamp_sql('end - 1')} AS last_tick",
        "end - first AS alerts",
    )
