"""Tests that compare approximate query results with exact results from DuckDB."""

from __future__ import annotations

from oddslake.plans.monitoring import stale_threshold_tuning
from oddslake.plans.storage import ingest_delay_quantiles
from oddslake.plans.trades import weekly_distinct_estimates
from oddslake.sources.tables import FACT_TABLES
from tests.support.results import run_duckdb, rows


def assert_near_rank(estimate, values, quantile, tolerance):
    assert estimate in values
    assert sum(value <= estimate for value in values) >= (quantile - tolerance) * len(
        values
    )
    assert sum(value < estimate for value in values) <= (quantile + tolerance) * len(
        values
    )


def test_ingest_delay_quantiles(spark, data_dir):
    sql = " UNION ALL ".join(
        f"SELECT '{name}', date_trunc('week', ingest_ts)::DATE, list(epoch_us(ingest_ts) - epoch_us(event_ts)) "
        f"FROM {name} GROUP BY ALL"
        for name in FACT_TABLES
    )
    exact = {
        (name, week): delays
        for name, week, delays in run_duckdb(data_dir, sql).fetchall()
    }
    for name, week, row_count, max_delay, *estimates in rows(
        ingest_delay_quantiles(spark, data_dir)
    ):
        delays = exact.pop((name, week))
        assert (row_count, max_delay) == (len(delays), max(delays))
        for estimate, quantile in zip(estimates, (0.5, 0.95, 0.99), strict=True):
            assert_near_rank(estimate, delays, quantile, 0.005)
    assert not exact


def test_pause_quantiles(spark, data_dir):
    sql = """SELECT series_ticker, list(pause) FROM markets JOIN (
        SELECT market_id, us - lag(us) OVER (PARTITION BY market_id ORDER BY us) AS pause
        FROM (SELECT DISTINCT market_id, epoch_us(ingest_ts) AS us FROM orderbook_snapshots)
    ) ON market_id = id WHERE pause IS NOT NULL GROUP BY ALL"""
    exact = dict(run_duckdb(data_dir, sql).fetchall())
    for series, pause_count, over_threshold_count, p90, p99 in rows(
        stale_threshold_tuning(spark, data_dir)
    ):
        pauses = exact.pop(series)
        assert (pause_count, over_threshold_count) == (
            len(pauses),
            sum(pause > 1800 * 10**6 for pause in pauses),
        )
        assert_near_rank(p90, pauses, 0.9, 0.002)
        assert_near_rank(p99, pauses, 0.99, 0.002)
    assert not exact


def test_distinct_counts_from_weekly_sketches(spark, data_dir):
    sql = """WITH t AS (SELECT *, date_trunc('week', event_ts)::DATE AS week FROM trades)
        SELECT w.week, count(*) FILTER (t.week = w.week), count(DISTINCT market_id) FILTER (t.week = w.week),
            count(DISTINCT trade_id) FILTER (t.week = w.week), count(DISTINCT market_id), count(DISTINCT trade_id)
        FROM (SELECT DISTINCT week FROM t) w JOIN t ON t.week BETWEEN w.week - 21 AND w.week GROUP BY w.week"""
    exact = sorted(run_duckdb(data_dir, sql).fetchall())
    estimated = sorted(rows(weekly_distinct_estimates(spark, data_dir)))
    assert [week[:2] for week in estimated] == [week[:2] for week in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert all(
            abs(estimate - expected) <= max(2, 0.05 * expected)
            for estimate, expected in zip(estimated_row[2:], exact_row[2:])
        )
