"""The monitor's six health checks and the alerts raised when they fail.

Every check returns `(name, ticker, ok, level, observed, message)`. `ticker` is empty unless a specific market fails.
`level` is the failure severity and defaults to `warning` on passing rows. Data after `as_of` is ignored.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame

from oddslake.functions import times
from oddslake.functions.times import SECOND_US, time_literal
from oddslake.operators.freshness import STALE_AFTER_SECONDS
from oddslake.operators.keyed import join_lookup, union_by_name, summarize
from oddslake.operators.requests import (
    FAILURE_LEVEL,
    LOOK_BACK_MINUTES,
    RATE_LIMIT_LEVEL,
    REQUEST_COUNTS,
    deduplicate_requests,
)
from oddslake.sources.tables import FACT_TABLES

LAG_WARNING_SECONDS = 300
LAG_ERROR_SECONDS = 900
IS_TRADING = "status IN ('active', 'initialized')"

# Payload requirements of the chat webhook that receives alerts: a colour per level, and text length limits.
LEVEL_COLOURS = {"info": 0x5865F2, "warning": 0xFEE75C, "error": 0xED4245}
DEFAULT_COLOUR = 0xAAAAAA
TITLE_LIMIT = 256
DESCRIPTION_LIMIT = 4096


@dataclass(frozen=True)
class Cycle:
    """Parameters of one monitor cycle. `week` is any date in the target week; the default is the week after `as_of`."""

    as_of: datetime
    look_back_minutes: int = LOOK_BACK_MINUTES
    stale_after_seconds: int = STALE_AFTER_SECONDS
    week: date | None = None

    @property
    def week_start(self) -> date:
        """The Monday of the week whose partitions must exist."""
        return (
            times.week_start_date(self.week)
            if self.week
            else times.week_start_date(times.to_utc(self.as_of).date(), weeks_ahead=1)
        )

    def recent(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose `ts` is in the look-back window (inclusive), pruning weekly partitions if present."""
        return filter_time_range(
            df, self.as_of - timedelta(minutes=self.look_back_minutes), self.as_of
        )


def filter_time_range(df: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Filter to rows whose `ts` is between `start` and `end` (inclusive), pruning weekly partitions if present."""
    if "week_start" in df.columns:
        df = df.filter(
            f"week_start BETWEEN {times.week_start(time_literal(start))} AND {times.week_start(time_literal(end))}"
        )
    return df.filter(f"ts >= {time_literal(start)} AND ts <= {time_literal(end)}")


def _build_check_results(
    df: DataFrame,
    name: str,
    level: str,
    observed: str,
    message: str,
    ticker: str = "''",
) -> DataFrame:
    return df.selectExpr("*", f"{level} AS _level").selectExpr(
        f"'{name}' AS name",
        f"{ticker} AS ticker",
        "_level = 'ok' AS ok",
        "IF(_level = 'ok', 'warning', _level) AS level",
        f"CAST({observed} AS DOUBLE) AS observed",
        f"{message} AS message",
    )


def _with_ok_fallback(failures: DataFrame, name: str, message: str) -> DataFrame:
    no_failures = failures.selectExpr("count(*) AS failures").filter("failures = 0")
    return failures.unionByName(
        _build_check_results(no_failures, name, "'ok'", "NULL", repr(message))
    )


def count_recent_requests(request_records: DataFrame, cycle: Cycle) -> DataFrame:
    """Return one row with the request, failure and rate-limit counts for the look-back window."""
    return summarize(
        deduplicate_requests(cycle.recent(request_records), "status_code"),
        [],
        **REQUEST_COUNTS,
    )


def get_open_markets(markets: DataFrame, cycle: Cycle) -> DataFrame:
    """Return the `market_id` and `ticker` of markets that are open at `as_of` and expected to produce snapshots."""
    now = time_literal(cycle.as_of)
    is_open = f"{IS_TRADING} AND open_time <= {now} AND {now} <= close_time"
    return markets.filter(is_open).selectExpr("id AS market_id", "ticker")


def compute_book_ages(
    markets: DataFrame, snapshots: DataFrame, cycle: Cycle
) -> DataFrame:
    """Compute `age_us`, the time since each open market's latest snapshot was ingested, or null if it has none."""
    now = time_literal(cycle.as_of)
    open_markets = get_open_markets(markets, cycle)
    market_snapshots = join_lookup(
        snapshots.filter(f"ingest_ts <= {now}"),
        open_markets.select("market_id"),
        "market_id",
        "left_semi",
    )
    joined = open_markets.join(
        summarize(market_snapshots, ["market_id"], last_ts="max(ingest_ts)"),
        "market_id",
        "left",
    )
    return joined.selectExpr(
        "ticker", f"{times.micros_between('last_ts', now)} AS age_us"
    )


def check_failure_rate(request_counts: DataFrame, cycle: Cycle) -> DataFrame:
    """Check the API failure rate against its thresholds, using the output of `count_recent_requests`."""
    failure_pct = "bround(CAST(100 * failures AS decimal(20,0)) / CAST(requests AS decimal(19,0)), 1)"
    message = f"""IF(requests = 0, 'No API requests in window',
        concat(failures, '/', requests, ' requests failed (', {failure_pct}, '%) in last {cycle.look_back_minutes}m'))"""
    return _build_check_results(
        request_counts,
        "api_failure_rate",
        FAILURE_LEVEL,
        "try_divide(failures, requests)",
        message,
    )


def check_rate_limits(request_counts: DataFrame, cycle: Cycle) -> DataFrame:
    """Check whether any request hit the exchange's rate limit, using the output of `count_recent_requests`."""
    message = (
        f"concat(rate_limited, ' rate-limit hits in last {cycle.look_back_minutes}m')"
    )
    return _build_check_results(
        request_counts, "rate_limit_hits", RATE_LIMIT_LEVEL, "rate_limited", message
    )


def check_stale_markets(book_ages: DataFrame, cycle: Cycle) -> DataFrame:
    """Return a warning for each market from `compute_book_ages` whose latest snapshot is missing or stale."""
    stale_markets = book_ages.filter(
        f"(age_us > {cycle.stale_after_seconds * SECOND_US}) IS NOT FALSE"
    )
    age_text = f"coalesce(concat(age_us DIV {SECOND_US}, 's ago'), 'never')"
    message = f"concat('Market ', ticker, ' stale: last snapshot ', {age_text}, ' (threshold {cycle.stale_after_seconds}s)')"
    failures = _build_check_results(
        stale_markets,
        "stale_market",
        "'warning'",
        f"age_us / {SECOND_US}",
        message,
        "ticker",
    )
    return _with_ok_fallback(
        failures, "stale_markets", "All active markets have fresh data"
    )


def check_ingestion_lag(book_ages: DataFrame) -> DataFrame:
    """Return a failure for each market from `compute_book_ages` whose latest snapshot exceeds the lag threshold.

    Markets with no snapshot are reported only by `check_stale_markets`.
    """
    lagging_markets = book_ages.filter(f"age_us > {LAG_WARNING_SECONDS * SECOND_US}")
    level = f"IF(age_us > {LAG_ERROR_SECONDS * SECOND_US}, 'error', 'warning')"
    message = f"concat('Market ', ticker, ' ingest lag: ', age_us DIV {SECOND_US}, 's')"
    failures = _build_check_results(
        lagging_markets,
        "ingestion_lag",
        level,
        f"age_us / {SECOND_US}",
        message,
        "ticker",
    )
    return _with_ok_fallback(failures, "ingestion_lag", "Ingest lag within bounds")


def check_partitions(facts: DataFrame, cycle: Cycle) -> DataFrame:
    """Check that every fact table has rows in the cycle's week, and report an error listing any missing partitions."""
    week = cycle.week_start
    week_facts = facts.filter(
        f"{times.since(week)} AND {times.before(times.week_start_date(week, weeks_ahead=1))}"
    )
    missing_tables = week_facts.selectExpr(
        f"array_except(array{FACT_TABLES}, collect_set(table_name)) AS tables"
    )
    partition_names = f"array_join(sort_array(transform(tables, t -> {times.partition_name('t', time_literal(week))})), ', ')"
    message = f"""IF(array_size(tables) = 0, 'Partitions ready for {week:%G-W%V}',
        concat('Missing partitions for upcoming week: ', {partition_names}))"""
    return _build_check_results(
        missing_tables,
        "missing_partitions",
        "IF(array_size(tables) = 0, 'ok', 'error')",
        "array_size(tables)",
        message,
    )


def check_schema_drift(quality_events: DataFrame, cycle: Cycle) -> DataFrame:
    """Check whether any schema drift events (unexpected fields) were logged in the look-back window."""
    drift_count = (
        cycle.recent(quality_events)
        .filter("event_type = 'schema_drift'")
        .selectExpr("count(*) AS events")
    )
    message = (
        f"concat(events, ' schema_drift events in last {cycle.look_back_minutes}m')"
    )
    return _build_check_results(
        drift_count,
        "schema_drift",
        "IF(events = 0, 'ok', 'warning')",
        "events",
        message,
    )


def build_health_report(
    request_counts: DataFrame,
    book_ages: DataFrame,
    facts: DataFrame,
    quality_events: DataFrame,
    cycle: Cycle,
) -> DataFrame:
    """Union the results of all six checks, adding a `check_no` column for ordering."""
    checks = (
        check_failure_rate(request_counts, cycle),
        check_rate_limits(request_counts, cycle),
        check_stale_markets(book_ages, cycle),
        check_ingestion_lag(book_ages),
        check_partitions(facts, cycle),
        check_schema_drift(quality_events, cycle),
    )
    return union_by_name(
        results.selectExpr(f"{check_no} AS check_no", "*")
        for check_no, results in enumerate(checks, start=1)
    )


def alerts(results: DataFrame) -> DataFrame:
    """Build one webhook-ready alert for each failed check result."""
    colour_cases = " ".join(
        f"WHEN '{level}' THEN {colour}" for level, colour in LEVEL_COLOURS.items()
    )
    return results.filter("NOT ok").selectExpr(
        "name",
        "ticker",
        "level",
        f"left(concat('[', upper(level), '] ', name), {TITLE_LIMIT}) AS title",
        f"left(message, {DESCRIPTION_LIMIT}) AS description",
        f"CASE level {colour_cases} ELSE {DEFAULT_COLOUR} END AS colour",
    )
