"""Weekly and daily fact table metrics: coverage, retention tiers, growth and ingest delay.

These functions take the output of `Store.facts()`. Each first aggregates to one row per table and week or day,
so the size of any subsequent window partition is bounded by the date range.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from oddslake.functions import times
from oddslake.functions.times import time_literal
from oddslake.operators.keyed import summarize
from oddslake.sources.tables import FACT_TABLES

COLD_AFTER_MONTHS = 12
ARCHIVE_AFTER_MONTHS = 36
WEEKS_AHEAD = 4

PARTITION_NAME = f"{times.partition_name('table_name', 'week_start')} AS partition_name"


def summarize_weeks(facts: DataFrame) -> DataFrame:
    """Return the row count, market count and event time range of each non-empty weekly partition."""
    weekly_stats = summarize(
        facts,
        ["table_name", "week_start"],
        row_count="count(*)",
        market_count="count(DISTINCT market_id)",
        first_event_ts="min(event_ts)",
        last_event_ts="max(event_ts)",
    )
    return weekly_stats.selectExpr(
        "table_name", "week_start", PARTITION_NAME, "* EXCEPT (table_name, week_start)"
    )


def compute_week_coverage(
    facts: DataFrame, today: date, weeks_ahead: int = WEEKS_AHEAD
) -> DataFrame:
    """List each table's weekly partitions from the earliest data to `weeks_ahead` weeks out, flagging missing ones."""
    current_week = times.week_start_date(today)
    last_week = times.week_start_date(today, weeks_ahead)
    in_range = facts.filter(times.before(times.week_start_date(today, weeks_ahead + 1)))
    counts = summarize(in_range, ["table_name", "week_start"], row_count="count(*)")
    first_week = counts.selectExpr(
        f"least(min(week_start) FILTER (WHERE row_count > 0), {time_literal(current_week)}) AS first"
    )
    weeks = first_week.selectExpr(
        f"explode(sequence(first, {time_literal(last_week)}, INTERVAL 7 DAYS)) AS week_start"
    )
    expected = weeks.selectExpr(
        f"explode(array{FACT_TABLES}) AS table_name", "week_start"
    )
    return expected.join(counts, ["table_name", "week_start"], "left").selectExpr(
        "table_name",
        "week_start",
        PARTITION_NAME,
        "coalesce(row_count, 0) AS row_count",
        "row_count IS NULL AS is_missing",
        f"week_start > {time_literal(current_week)} AS is_upcoming",
    )


def assign_retention_tiers(facts: DataFrame, today: date) -> DataFrame:
    """Assign each non-empty week to the live, cold or archive tier. A week on a boundary goes to the older tier."""
    tier_sql = f"""CASE WHEN week_start <= {time_literal(times.subtract_months(today, ARCHIVE_AFTER_MONTHS))} THEN 'archive'
        WHEN week_start <= {time_literal(times.subtract_months(today, COLD_AFTER_MONTHS))} THEN 'cold' ELSE 'live' END"""
    weekly_counts = summarize(facts, ["table_name", "week_start"], row_count="count(*)")
    tiered = weekly_counts.selectExpr(
        "table_name", "week_start", f"{tier_sql} AS tier", "row_count"
    )
    return tiered.selectExpr(
        "*", "sum(row_count) OVER (PARTITION BY table_name, tier) AS tier_rows"
    )


def compute_storage_growth(facts: DataFrame) -> DataFrame:
    """Compute rows ingested per table and day, their skew across markets, and late arrivals for earlier weeks."""
    per_market = summarize(
        facts,
        ["table_name", "CAST(ingest_ts AS DATE) AS ingest_day", "market_id"],
        added="count(*)",
        late=f"count_if(week_start < {times.week_start('ingest_ts')})",
    )
    daily_stats = summarize(
        per_market,
        ["table_name", "ingest_day"],
        rows_added="sum(added)",
        market_count="count(market_id)",
        busiest_market_rows="max(added)",
        late_rows="sum(late)",
    )
    return daily_stats.selectExpr(
        "*",
        "sum(rows_added) OVER (PARTITION BY table_name ORDER BY ingest_day) AS rows_total",
    )


def compute_ingest_delays(facts: DataFrame) -> DataFrame:
    """Compute quantiles of the event-to-ingest delay per table and ingest week, with at most 0.05% rank error."""
    delay_sql = times.micros_between("event_ts", "ingest_ts")
    weekly_delays = summarize(
        facts.selectExpr(
            "table_name",
            f"{times.week_start('ingest_ts')} AS week_start",
            f"{delay_sql} AS delay_us",
        ),
        ["table_name", "week_start"],
        row_count="count(*)",
        max_us="max(delay_us)",
        quantiles="percentile_approx(delay_us, array(0.5, 0.95, 0.99), 2000)",
    )
    return weekly_delays.selectExpr(
        "* EXCEPT (quantiles)",
        "quantiles[0] AS p50_us",
        "quantiles[1] AS p95_us",
        "quantiles[2] AS p99_us",
    )
