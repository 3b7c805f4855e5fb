"""Helpers for weekly partitions, durations and time literals. All times are UTC, and weeks start on Monday."""

from __future__ import annotations

import calendar
from datetime import UTC, date, datetime, timedelta

SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US


def week_start(ts: str) -> str:
    """Truncate a timestamp to the Monday of its week."""
    return f"trunc(CAST({ts} AS DATE), 'week')"


def partition_name(table: str, week: str) -> str:
    """Format a weekly partition name, e.g. `trades_2025_w01`. The ISO year keeps names unique at year boundaries."""
    return f"format_string('%s_%d_w%02d', {table}, extract(YEAROFWEEK FROM {week}), weekofyear({week}))"


def micros_between(start: str, end: str) -> str:
    """Return the number of microseconds from `start` to `end`."""
    return f"(unix_micros({end}) - unix_micros({start}))"


def floor_to(value: str, step: int) -> str:
    """Round an integer down to a multiple of `step`."""
    return f"({value} - pmod({value}, {step}))"


def ceil_to(value: str, step: int) -> str:
    """Round an integer up to a multiple of `step`."""
    return f"({value} + pmod(-({value}), {step}))"


def time_literal(value: date | datetime) -> str:
    """Format a date or datetime as a SQL literal."""
    if isinstance(value, datetime):
        return f"TIMESTAMP '{to_utc(value).isoformat()}'"
    return f"DATE '{value.isoformat()}'"


def since(day: date) -> str:
    """Build a predicate for fact rows on or after `day` that allows partition and row group pruning."""
    return f"(week_start >= {time_literal(week_start_date(day))} AND event_ts >= TIMESTAMP '{day.isoformat()}')"


def before(day: date) -> str:
    """Build a predicate for fact rows before `day` that allows partition and row group pruning."""
    return f"(week_start < {time_literal(day)} AND event_ts < TIMESTAMP '{day.isoformat()}')"


def ends_at_or_after(cutoff: datetime, end_col: str = "to_ts") -> str:
    """Build a predicate for intervals that are open or end at or after `cutoff`. Prunes partitions by end week."""
    partition_filter = (
        f"week_start IS NULL OR week_start >= {week_start(time_literal(cutoff))}"
    )
    return f"(({partition_filter}) AND ({end_col} IS NULL OR {end_col} >= {time_literal(cutoff)}))"


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be UTC."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def week_start_date(day: date, weeks_ahead: int = 0) -> date:
    """Return the Monday of the week containing `day`, offset by `weeks_ahead` weeks."""
    return day + timedelta(days=7 * weeks_ahead - day.weekday())


def subtract_months(day: date, months: int) -> date:
    """Subtract months from a date, clamping to the last day of the resulting month."""
    year, month = divmod(day.year * 12 + day.month - 1 - months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))
