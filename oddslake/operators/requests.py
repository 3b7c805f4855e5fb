"""Build the HTTP request log and derive failure-rate and rate-limit alert levels from it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from oddslake.functions.text import endpoint, endpoint_class
from oddslake.functions.times import MINUTE_US, SECOND_US, ceil_to, floor_to
from oddslake.operators.keyed import summarize

LOOK_BACK_MINUTES = 60
TICK_SECONDS = 30

# A request with no response has a null status code. It counts as a request but not as a failure.
IS_FAILED = "status_code >= 400"
IS_RATE_LIMITED = "status_code = 429"
REQUEST_COUNTS = {
    "requests": "count(*)",
    "failures": f"count_if({IS_FAILED})",
    "rate_limited": f"count_if({IS_RATE_LIMITED})",
}

# All alert thresholds are exclusive. A failure rate over 5% is a warning and over 10% is an error. Any rate-limit
# hit is a warning and more than 50 is an error.
FAILURE_LEVEL = "CASE WHEN failures > 0.10 * requests THEN 'error' WHEN failures > 0.05 * requests THEN 'warning' ELSE 'ok' END"
RATE_LIMIT_LEVEL = "CASE WHEN rate_limited > 50 THEN 'error' WHEN rate_limited > 0 THEN 'warning' ELSE 'ok' END"

_TICK_US = TICK_SECONDS * SECOND_US
_BLOCK_US = 24 * 60 * MINUTE_US


def deduplicate_requests(records: DataFrame, *columns: str) -> DataFrame:
    """Select columns or expressions once per request. Delivery is at-least-once, and duplicates are exact copies."""
    return records.selectExpr("request_no", *columns).distinct()


def build_request_log(records: DataFrame) -> DataFrame:
    """Return one row per request that has a URL, with a normalized endpoint, defaults and a rate-limit flag."""
    return deduplicate_requests(
        records.filter("url <> ''"),
        "run_id",
        "ts",
        f"{endpoint('url')} AS endpoint",
        "coalesce(method, 'GET') AS method",
        "status_code",
        "latency_ms",
        "coalesce(retry_count, 0) AS retry_count",
        f"({IS_RATE_LIMITED}) IS TRUE AS rate_limited",
        "error_message",
    )


def quarantine_requests_without_url(records: DataFrame) -> DataFrame:
    """Return the records with a null or empty URL in the quarantine table schema."""
    return (
        records.filter("(url <> '') IS NOT TRUE")
        .distinct()
        .selectExpr(
            "'request' AS source",
            "request_no AS arrival_no",
            "-1 AS item_no",
            "'record' AS stage",
            "ts AS received_ts",
            "'the request has no url' AS reason",
            "to_json(struct(*)) AS raw",
        )
    )


def compute_endpoint_health(records: DataFrame) -> DataFrame:
    """Compute failures, rate-limit hits and exact p95 latency per endpoint class and hour.

    Requests are pre-aggregated into a latency histogram, so the window stays small even for the busiest hour.
    """
    group_keys = ["endpoint_class", "hour_ts"]
    requests = deduplicate_requests(
        records.filter("url <> ''"),
        f"{endpoint_class('url')} AS endpoint_class",
        "date_trunc('hour', ts) AS hour_ts",
        "status_code",
        "latency_ms",
    )
    count_exprs = REQUEST_COUNTS | {"no_reply": "count_if(status_code IS NULL)"}
    histogram = summarize(
        requests, [*group_keys, "latency_ms"], **count_exprs, timed="count(latency_ms)"
    ).selectExpr(
        "*",
        "sum(timed) OVER (PARTITION BY endpoint_class, hour_ts ORDER BY latency_ms) AS timed_up_to",
        "sum(timed) OVER (PARTITION BY endpoint_class, hour_ts) AS timed_in_all",
    )
    hourly_stats = summarize(
        histogram,
        group_keys,
        **{name: f"sum({name})" for name in count_exprs},
        p95_latency_ms="min(latency_ms) FILTER (WHERE 100 * timed_up_to >= 95 * timed_in_all)",
    )
    return hourly_stats.selectExpr(
        *group_keys,
        *count_exprs,
        "failures / requests AS failure_rate",
        f"{FAILURE_LEVEL} AS level",
        "p95_latency_ms",
    )


def request_ticks(
    requests: DataFrame, look_back_minutes: int = LOOK_BACK_MINUTES
) -> DataFrame:
    """Compute request counts and alert levels at every 30-second tick with a non-empty look-back window (inclusive).

    `requests` must be deduplicated. Instead of exploding each request into the 120 ticks whose window contains it,
    this adds it at the first tick and subtracts it after the last. The running sums are partitioned by day, so no
    window partition exceeds one day of ticks.
    """
    tick_ranges = summarize(
        requests,
        [
            f"{ceil_to('unix_micros(ts)', _TICK_US)} AS first_us",
            f"{floor_to(f'(unix_micros(ts) + {look_back_minutes * MINUTE_US})', _TICK_US)} AS last_us",
        ],
        **REQUEST_COUNTS,
    )
    daily_ranges = tick_ranges.selectExpr(
        "*",
        f"explode(sequence({floor_to('first_us', _BLOCK_US)}, last_us, {_BLOCK_US})) AS day_us",
    )
    boundaries = daily_ranges.selectExpr(
        "*",
        f"""inline(array(
            struct(greatest(first_us, day_us) AS edge_us, 1 AS sign),
            struct(least(last_us + {_TICK_US}, day_us + {_BLOCK_US}) AS edge_us, -1 AS sign)))""",
    )
    deltas = summarize(
        boundaries,
        ["day_us", "edge_us"],
        **{name: f"sum(sign * {name})" for name in REQUEST_COUNTS},
    )
    day_window = "OVER (PARTITION BY day_us ORDER BY edge_us)"
    running_totals = deltas.selectExpr(
        "edge_us",
        f"lead(edge_us) {day_window} AS next_us",
        *(f"sum({name}) {day_window} AS {name}" for name in REQUEST_COUNTS),
    ).filter("requests > 0")
    ticks = running_totals.selectExpr(
        "*", f"explode(sequence(edge_us, next_us - 1, {_TICK_US}L)) AS tick_us"
    )
    return ticks.selectExpr(
        "timestamp_micros(tick_us) AS tick_ts",
        *REQUEST_COUNTS,
        f"{FAILURE_LEVEL} AS failure_level",
        f"{RATE_LIMIT_LEVEL} AS rate_limit_level",
    )


def alert_episodes(ticks: DataFrame) -> DataFrame:
    """Group `request_ticks` output into episodes of consecutive ticks at which a check fails at the same level.

    Episodes are computed within each day first, and only those partial results are then merged across midnight.
    """
    failing_ticks = ticks.selectExpr(
        "tick_ts",
        "CAST(tick_ts AS DATE) AS day",
        """inline(array(
            struct('api_failure_rate' AS name, failure_level AS level, failures / requests AS observed),
            struct('rate_limit_hits' AS name, rate_limit_level AS level, CAST(rate_limited AS DOUBLE) AS observed)))""",
    ).filter("level <> 'ok'")
    # Gaps and islands: ticks are consecutive exactly when timestamp minus cumulative failing time is constant.
    day_window = "OVER (PARTITION BY name, level, day ORDER BY tick_ts)"
    daily_episodes = summarize(
        failing_ticks.selectExpr(
            "*",
            f"unix_seconds(tick_ts) - {TICK_SECONDS} * row_number() {day_window} AS run",
        ),
        ["name", "level", "day", "run"],
        first_tick="min(tick_ts)",
        last_tick="max(tick_ts)",
        alerts="count(*)",
        peak="max(observed)",
    )
    cross_day_window = "OVER (PARTITION BY name, level ORDER BY first_tick)"
    episodes = summarize(
        daily_episodes.selectExpr(
            "*",
            f"unix_seconds(last_tick) - {TICK_SECONDS} * sum(alerts) {cross_day_window} AS episode",
        ),
        ["name", "level", "episode"],
        first_tick="min(first_tick)",
        last_tick="max(last_tick)",
        alerts="sum(alerts)",
        peak="max(peak)",
    )
    return episodes.select("name", "first_tick", "last_tick", "level", "alerts", "peak")
