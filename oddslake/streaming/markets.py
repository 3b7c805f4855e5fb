"""Streaming views of the watched markets: status, candles, and trades enriched with quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from oddslake.functions.times import MINUTE_US
from oddslake.jobs.books import advancing_books
from oddslake.jobs.intake import admit_watched_records
from oddslake.operators import books, feed, trade_history, trades
from oddslake.operators.keyed import KeyFilter, join_lookup
from oddslake.sources.frames import BOOK_TYPES, LIFECYCLE, TRADE, decode_frames
from oddslake.sources.records import filter_valid
from oddslake.sources.scratch import stage
from oddslake.sources.store import Store
from oddslake.sources.tables import POSITION_COLUMNS
from oddslake.streaming.ordering import arrival_ordered_writer
from oddslake.streaming.runtime import Landed, each_batch


def market_status(store: Store, frames: Landed) -> DataStreamWriter:
    """Upsert each watched market's status, result and close time into `market_states` from its lifecycle messages.

    The streaming state holds one row per ticker. Fields that no message has set yet fall back to the `markets` table.
    """

    def process_batch(updates_df: DataFrame, _: int) -> None:
        state_columns = ("status", "result", "close_time")
        updates_df = stage(updates_df)
        markets_df = store.read("markets", KeyFilter(updates_df, "ticker"))
        merged_df = updates_df.join(
            markets_df.selectExpr("ticker", f"({', '.join(state_columns)}) AS stored"),
            "ticker",
        ).selectExpr(
            "ticker",
            *(f"coalesce({name}, stored.{name}) AS {name}" for name in state_columns),
            "messages",
            "updated_ts",
        )
        store.revise("market_states", merged_df)

    states_df = feed.lifecycle_states(
        filter_valid(decode_frames(frames.stream(), [LIFECYCLE]))
    )
    return each_batch(store, "market_status", states_df, process_batch).outputMode(
        "update"
    )


def trade_candles(store: Store, frames: Landed) -> DataStreamWriter:
    """Maintain one-minute candles in `minute_candles`.

    Every candle affected by a batch is recomputed from all its trades, so a late trade corrects its candle and a
    duplicate has no effect.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with admit_watched_records(
            store, decode_frames(batch_df, [TRADE])
        ) as records_df:
            incoming_df = trades.normalize_trades(records_df)
            store.append(
                "candle_trades",
                trades.deduplicate_trades(incoming_df),
                times_of=incoming_df,
            )
            minute_expr = "date_trunc('minute', event_ts) AS minute"
            nearby_df = store.read_around(
                "candle_trades", incoming_df, MINUTE_US
            ).selectExpr("*", minute_expr)
            affected_df = join_lookup(
                nearby_df,
                incoming_df.selectExpr("ticker", minute_expr).distinct(),
                ["ticker", "minute"],
            )
            store.revise(
                "minute_candles",
                trade_history.candles(affected_df, "ticker", "minute", "arrival_no"),
            )

    return arrival_ordered_writer(store, "trade_candles", [frames], process_batch)


def trade_quotes(store: Store, frames: Landed) -> DataStreamWriter:
    """Append each trade to `quoted_trades` with the order book's best bid and ask as of the trade's arrival."""

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        with admit_watched_records(
            store, decode_frames(batch_df, [*BOOK_TYPES, TRADE])
        ) as records_df:
            incoming_df = trades.normalize_trades(records_df).select(
                "market_id", *POSITION_COLUMNS, *trades.TRADE_KEY, "ticker", "yes_price"
            )
            market_filter = KeyFilter(records_df, "market_id")
            with advancing_books(
                store, "quote_books", records_df, market_filter, batch_no
            ) as (messages_df, initial_books_df):
                quoted_df = trades.deduplicate_trades(
                    books.attach_quotes(incoming_df, messages_df, initial_books_df)
                )
                store.append("quoted_trades", quoted_df, times_of=incoming_df)

    return arrival_ordered_writer(store, "trade_quotes", [frames], process_batch)
