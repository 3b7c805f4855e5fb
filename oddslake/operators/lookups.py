"""Common operational queries against the stored tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col

from oddslake.functions import times
from oddslake.functions.ladders import ladder_to_json
from oddslake.operators.books import CANONICAL_SIDES, last_books
from oddslake.operators.catalog import with_ticker
from oddslake.operators.keyed import summarize, top_n
from oddslake.operators.replay import SIDES
from oddslake.operators.runs import build_runs
from oddslake.operators.timeline import Timeline, total
from oddslake.sources.scratch import stage
from oddslake.sources.tables import WRITE_ORDER


def _filter_by_ticker(
    facts: DataFrame, markets: DataFrame, ticker: str | None
) -> DataFrame:
    """Filter facts to a ticker, if given. Its id is resolved first so the scan can skip other markets' row groups."""
    if ticker is None:
        return facts
    return facts.filter(
        col("market_id")
        == markets.filter(col("ticker") == ticker).selectExpr("min(id)").scalar()
    )


def latest_book(
    snapshots: DataFrame, markets: DataFrame, ticker: str | None = None
) -> DataFrame:
    """Return each market's latest order book by exchange time, optionally filtered to one ticker."""
    books = _filter_by_ticker(snapshots, markets, ticker).select(
        "week_start", "market_id", *WRITE_ORDER, "event_ts", *SIDES
    )
    selected_markets = (
        markets if ticker is None else markets.filter(col("ticker") == ticker)
    )
    latest_books = last_books(
        books,
        selected_markets.selectExpr("id AS market_id"),
        ["event_ts", *WRITE_ORDER],
    ).selectExpr("market_id", "id AS snapshot_id", "event_ts", *CANONICAL_SIDES)
    serialized = latest_books.selectExpr(
        "* EXCEPT (yes_bids, no_bids)",
        *(f"{ladder_to_json(side)} AS {side}" for side in SIDES),
    )
    return with_ticker(serialized, markets)


def get_trades_since(
    trades: DataFrame, markets: DataFrame, start_date: date, ticker: str | None = None
) -> DataFrame:
    """Return trades on or after `start_date`, numbered chronologically per market, optionally for one ticker."""
    trade_columns = ("event_ts", "yes_price", "no_price", "quantity", "taker_side")
    recent_trades = (
        _filter_by_ticker(trades, markets, ticker)
        .filter(times.since(start_date))
        .select(*WRITE_ORDER, "market_id", *trade_columns)
    )
    numbered = Timeline(
        recent_trades, ["market_id"], ["event_ts", *WRITE_ORDER]
    ).forward(recent_trades, trade_no=total("1L"))
    return with_ticker(
        numbered.select("id", "market_id", "trade_no", *trade_columns), markets
    )


def get_active_by_category(
    markets: DataFrame, series: DataFrame, category: str
) -> DataFrame:
    """Return the active and upcoming markets in a series category, ranked by earliest close time with nulls last."""
    category_series = series.filter(col("category") == category).selectExpr(
        "ticker AS series_ticker"
    )
    active_markets = markets.filter("status IN ('active', 'initialized')").join(
        category_series, "series_ticker", "left_semi"
    )
    # Avoid ranking in a single task: sort globally, number the rows in each partition, then add partition offsets.
    ordered = active_markets.select("ticker", "title", "status", "close_time").orderBy(
        asc_nulls_last("close_time"), "ticker"
    )
    indexed = stage(
        ordered.selectExpr(
            "*",
            "spark_partition_id() AS part",
            "monotonically_increasing_id() AS row_id",
        )
    )
    partition_sizes = summarize(
        indexed, ["part"], size="count(*)", last_row_id="max(row_id)"
    )
    offsets = partition_sizes.selectExpr(
        "part", "sum(size) OVER (ORDER BY part) - last_row_id AS offset"
    )
    return indexed.join(offsets, "part").selectExpr(
        "ticker", "row_id + offset AS rank_no", "title", "status", "close_time"
    )


def get_active_markets(markets: DataFrame, limit: int = 10) -> DataFrame:
    """Return the first `limit` active markets, ordered by ticker."""
    return (
        markets.filter("status = 'active'")
        .select("ticker", "status", "close_time")
        .orderBy("ticker")
        .limit(limit)
    )


def count_markets_by_status(markets: DataFrame) -> DataFrame:
    """Count markets by status, including null."""
    return summarize(markets, ["status"], market_count="count(*)")


def get_book_activity(
    markets: DataFrame, snapshots: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the markets with the most recently ingested snapshots, along with their snapshot counts."""
    activity = summarize(
        snapshots,
        ["market_id"],
        snapshots="count(*)",
        latest_ingest_ts="max(ingest_ts)",
    )
    ranked = top_n(
        with_ticker(activity, markets), limit, "latest_ingest_ts DESC", "ticker"
    )
    return ranked.select("ticker", "rank_no", "snapshots", "latest_ingest_ts")


def _rank_traded_tickers(trades: DataFrame, limit: int, sort_column: str) -> DataFrame:
    ticker_stats = summarize(
        trades, ["ticker"], trade_count="count(*)", last_trade_ts="max(event_ts)"
    )
    return top_n(ticker_stats, limit, f"{sort_column} DESC", "ticker").select(
        "ticker", "rank_no", "trade_count", "last_trade_ts"
    )


def get_recently_traded(trades: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most recently traded tickers."""
    return _rank_traded_tickers(trades, limit, "last_trade_ts")


def get_most_traded(trades: DataFrame, limit: int = 10) -> DataFrame:
    """Return the tickers with the most trades."""
    return _rank_traded_tickers(trades, limit, "trade_count")


def recent_runs(run_records: DataFrame, limit: int = 3) -> DataFrame:
    """Return the most recently started collector runs."""
    ranked = top_n(build_runs(run_records), limit, "start_ts DESC", "run_id DESC")
    return ranked.select("run_id", "rank_no", "start_ts", "env", "version", "host")


def get_recent_quality_events(quality_events: DataFrame, limit: int = 20) -> DataFrame:
    """Return the most recent quality events of any type and severity."""
    ranked = top_n(
        quality_events.select("id", "ts", "event_type", "severity", "message"),
        limit,
        "ts DESC",
        "id DESC",
    )
    return ranked.select("id", "rank_no", "ts", "event_type", "severity", "message")
