"""Operators on stored trades: candles, rolling and total volume, and joins to quotes and outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from oddslake.functions.ladders import opposite_price
from oddslake.functions.times import micros_between
from oddslake.operators.keyed import join_lookup, summarize
from oddslake.operators.stored_books import with_best_bids
from oddslake.operators.timeline import Timeline, as_of_join, total
from oddslake.sources.tables import WRITE_ORDER

VOLUME_TYPE = "decimal(28,2)"


def _volume_sum_sql(condition: str = "true") -> str:
    return f"CAST(sum(IF({condition}, quantity, 0)) AS {VOLUME_TYPE})"


def candles(trades: DataFrame, key: str, period: str, *tie_breakers: str) -> DataFrame:
    """Build YES price candles per `key` and calendar `period` (minute, hour or day), starting at `<period>_ts`."""
    sort_key = f"struct(event_ts, {', '.join(tie_breakers)})"
    return summarize(
        trades,
        [key, f"date_trunc('{period}', event_ts) AS {period}_ts"],
        open_price=f"min_by(yes_price, {sort_key})",
        high_price="max(yes_price)",
        low_price="min(yes_price)",
        close_price=f"max_by(yes_price, {sort_key})",
        trade_count="count(*)",
        volume=_volume_sum_sql(),
        taker_yes_volume=_volume_sum_sql("taker_side = 'yes'"),
        vwap="try_divide(CAST(sum(yes_price * quantity) AS DOUBLE), CAST(sum(quantity) AS DOUBLE))",
    )


def compute_rolling_volume(trades: DataFrame, hours: int = 24) -> DataFrame:
    """For each trade, compute its market's trade count, volume and VWAP over the trailing `hours`.

    Each trade emits three events: an add to the running sum at its timestamp, a subtract `hours` later, and a
    read that sorts after all adds and subtracts at its timestamp. The cost is linear regardless of how many
    trades a window contains.
    """
    window_events = trades.selectExpr(
        "id",
        "market_id",
        "quantity",
        "yes_price * quantity AS dollars",
        f"""inline(array(
            struct(event_ts AS ts, 1 AS sign, false AS reads),
            struct(event_ts + INTERVAL {hours} HOURS AS ts, -1 AS sign, false AS reads),
            struct(event_ts AS ts, 0 AS sign, true AS reads)))""",
    )
    deltas = window_events.selectExpr(
        "id", "market_id", "ts", "reads", "sign", "quantity", "dollars"
    )
    running_sums = Timeline(
        window_events, ["market_id"], ["ts", "reads", "id"]
    ).forward(
        deltas,
        trades_in=total("sign"),
        volume_in=total("CASE sign WHEN 1 THEN quantity WHEN -1 THEN -quantity END"),
        dollars_in=total("CASE sign WHEN 1 THEN dollars WHEN -1 THEN -dollars END"),
    )
    return running_sums.filter("reads").selectExpr(
        "id",
        "market_id",
        "ts AS event_ts",
        f"trades_in AS trades_{hours}h",
        f"CAST(volume_in AS {VOLUME_TYPE}) AS volume_{hours}h",
        f"try_divide(CAST(dollars_in AS DOUBLE), CAST(volume_in AS DOUBLE)) AS vwap_{hours}h",
    )


def roll_up_volume(trades: DataFrame, markets: DataFrame) -> DataFrame:
    """Roll up volume and taker dollars by market, event, series and total. Rolled-up columns are empty strings."""
    taker_price_sql = (
        "CASE taker_side WHEN 'yes' THEN yes_price WHEN 'no' THEN no_price END"
    )
    per_market = summarize(
        trades,
        ["market_id AS id"],
        trade_count="count(*)",
        volume=_volume_sum_sql(),
        block_volume=_volume_sum_sql("is_block_trade"),
        taker_dollars=f"sum(quantity * {taker_price_sql})",
    )
    levels = ("series_ticker", "event_ticker", "ticker")
    totals = (
        per_market.join(markets.select("id", *levels), "id")
        .rollup(*levels)
        .agg(
            expr(
                "array('market', 'event', 'series', 'total')[bit_count(grouping_id())] AS grain"
            ),
            expr("count(*) AS market_count"),
            expr("sum(trade_count) AS trade_count"),
            expr(f"CAST(sum(volume) AS {VOLUME_TYPE}) AS volume"),
            expr(f"CAST(sum(block_volume) AS {VOLUME_TYPE}) AS block_volume"),
            expr(
                "CAST(coalesce(sum(taker_dollars), 0) AS decimal(38,6)) AS taker_dollars"
            ),
        )
    )
    return totals.selectExpr(
        "grain",
        *(f"coalesce({level}, '') AS {level}" for level in levels),
        f"* EXCEPT (grain, {', '.join(levels)})",
    )


def with_prevailing_book(df: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add a `book` struct with the id, time and best bids of the market's latest snapshot as of each row's time."""
    quotes = with_best_bids(snapshots).select(
        *WRITE_ORDER, "market_id", "event_ts", "yes_bid", "no_bid"
    )
    return as_of_join(df, quotes, "market_id", "event_ts", "book", WRITE_ORDER)


def trades_with_quotes(trades: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Join each trade to the prevailing best quotes and classify its price relative to the bid and ask."""
    matched = with_prevailing_book(
        trades.select(*WRITE_ORDER, "market_id", "event_ts", "yes_price"), snapshots
    )
    with_quotes = matched.selectExpr(
        "* EXCEPT (arrival_no, item_no, book)",
        "book.id AS snapshot_id",
        f"{micros_between('book.event_ts', 'event_ts')} AS book_age_us",
        "book.yes_bid",
        f"{opposite_price('book.no_bid')} AS yes_ask",
    )
    return with_quotes.selectExpr(
        "*",
        """CASE WHEN yes_bid IS NULL OR yes_ask IS NULL THEN 'no_quote'
            WHEN yes_price = yes_ask THEN 'at_ask'
            WHEN yes_price = yes_bid THEN 'at_bid'
            WHEN yes_bid < yes_price AND yes_price < yes_ask THEN 'inside'
            ELSE 'outside' END AS placement""",
    )


def get_closing_prices(
    markets: DataFrame, trades: DataFrame, settlements: DataFrame
) -> DataFrame:
    """Return the outcome and the last trade price at or before close for each market that settled yes or no."""
    outcomes = settlements.filter("result IN ('yes', 'no')").selectExpr(
        "market_id", "result = 'yes' AS settled_yes"
    )
    settled = markets.selectExpr(
        "id AS market_id", "ticker", "series_ticker", "close_time"
    ).join(outcomes, "market_id")
    joined = join_lookup(
        trades.select(*WRITE_ORDER, "market_id", "event_ts", "yes_price"),
        settled,
        "market_id",
    )
    return summarize(
        joined.filter("event_ts <= close_time"),
        ["market_id", "ticker", "series_ticker", "close_time", "settled_yes"],
        closing_price=f"max_by(yes_price, struct(event_ts, {', '.join(WRITE_ORDER)}))",
    )


def compute_price_calibration(closing_prices: DataFrame) -> DataFrame:
    """Compute outcome counts, mean price and Brier score per series and 0.1-wide price bucket.

    `closing_prices` is the output of `get_closing_prices`.
    """
    return summarize(
        closing_prices.selectExpr(
            "*", "closing_price - IF(settled_yes, 1, 0) AS error"
        ),
        [
            "series_ticker",
            "CAST(least(greatest(floor(10 * closing_price), 0), 9) AS INT) AS bucket",
        ],
        market_count="count(*)",
        yes_count="count_if(settled_yes)",
        mean_price="CAST(sum(closing_price) AS DOUBLE) / count(*)",
        brier="CAST(sum(error * error) AS DOUBLE) / count(*)",
    )
