"""Extract and merge market outcomes from three sources: the feed, the finalized-market sweep, and the backfill.

The sources have slightly different semantics. The feed provides the payout and settlement time. The other two
only provide the last price, and use the close time or receipt time as the settlement time. Merges are
last-write-wins, and `source` records the origin of the latest write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from oddslake.functions.ids import hashed_id, market_id
from oddslake.functions.text import first_non_empty
from oddslake.operators.keyed import (
    last_per_key,
    join_lookup,
    merge,
    union_by_name,
    summarize,
)
from oddslake.sources.frames import LIFECYCLE
from oddslake.sources.records import filter_by_type, filter_valid
from oddslake.sources.tables import POSITION_COLUMNS

SOURCES = ("stored", "feed", "sweep", "backfill")


def _normalize_outcomes(
    records: DataFrame, source: str, value_sql: str, settled_ts_sql: str
) -> DataFrame:
    return records.selectExpr(
        *(column for column in ("market_id", "ticker") if column in records.columns),
        "coalesce(nullif(result, ''), 'unknown') AS result",
        f"{value_sql} AS settlement_value",
        f"coalesce({settled_ts_sql}, received_ts) AS settled_ts",
        "received_ts AS ingest_ts",
        f"'{source}' AS source",
        *POSITION_COLUMNS,
    )


def from_feed(records: DataFrame) -> DataFrame:
    """Extract outcomes from `settled` lifecycle messages."""
    settled = filter_by_type(records, LIFECYCLE).filter("event_type = 'settled'")
    return _normalize_outcomes(
        settled, "feed", "settlement_value", "timestamp_seconds(settled_ts)"
    )


def from_sweep(records: DataFrame) -> DataFrame:
    """Extract outcomes from the finalized markets listed by a sweep, to cover settlements the feed missed."""
    finalized = filter_by_type(records, "market").filter(
        "caller = 'sweep' AND status = 'finalized' AND result IS NOT NULL"
    )
    return _normalize_outcomes(
        finalized, "sweep", "last_price_dollars", "date_trunc('second', close_time)"
    )


def extract_backfill_outcomes(records: DataFrame) -> DataFrame:
    """Extract outcomes from backfilled markets that have a result."""
    resolved = filter_by_type(records, "market").filter(
        "caller = 'backfill' AND result <> ''"
    )
    return _normalize_outcomes(resolved, "backfill", "last_price_dollars", "NULL")


def merge_settlements(current: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the rows to upsert into the settlement table, which holds one row per market."""
    updates = outcomes.selectExpr("*", f"{hashed_id('market_id')} AS id")
    return merge(current, updates, ["market_id"], insert_only=["id", "ingest_ts"])


def deduplicate_historical_markets(items: DataFrame, series: DataFrame) -> DataFrame:
    """Return one item per market from the listings of the given series.

    Recently finalized items take precedence over historical ones.
    """
    market_items = filter_valid(items, "market").selectExpr(
        "*", "params.series_ticker AS _asked", "endpoint = '/markets' AS _recent"
    )
    candidates = join_lookup(
        market_items,
        series.selectExpr("ticker AS _asked").distinct(),
        "_asked",
        "left_semi",
    )
    return last_per_key(
        candidates, ["ticker"], ["_recent", *POSITION_COLUMNS]
    ).selectExpr(
        "* EXCEPT (series_ticker, _asked, _recent)",
        f"coalesce({first_non_empty('series_ticker')}, _asked) AS series_ticker",
    )


def get_backfilled_markets(
    items: DataFrame, series: DataFrame, events: DataFrame
) -> DataFrame:
    """Return the historical markets that have a result.

    `is_orphan` flags markets whose parent event is in neither the stored events nor the landed items.
    """
    parents = union_by_name(
        [
            events.selectExpr("ticker AS event_ticker"),
            filter_valid(items, "event").select("event_ticker"),
        ]
    )
    resolved = deduplicate_historical_markets(items, series).filter("result <> ''")
    joined = join_lookup(
        resolved,
        parents.distinct().selectExpr("*", "true AS _has_event"),
        "event_ticker",
        "left",
    )
    return joined.selectExpr(*resolved.columns, "_has_event IS NULL AS is_orphan")


def with_backfill_action(
    backfilled: DataFrame, markets: DataFrame, settlements: DataFrame
) -> DataFrame:
    """Add each backfilled market's `market_id` and settlement `action`: inserted, updated or orphan."""
    settled_ids = settlements.selectExpr("market_id AS id", "true AS _is_settled")
    stored_markets = markets.select("ticker", "id").join(settled_ids, "id", "left")
    return backfilled.join(stored_markets, "ticker", "left").selectExpr(
        *backfilled.columns,
        f"coalesce(id, {market_id('ticker')}) AS market_id",
        "CASE WHEN is_orphan THEN 'orphan' WHEN _is_settled THEN 'updated' ELSE 'inserted' END AS action",
    )


def find_conflicts(outcomes: DataFrame) -> DataFrame:
    """Find tickers where sources disagree on the result or value, comparing each source's latest known outcome."""
    latest_outcome_sql = (
        f"max(struct({', '.join(POSITION_COLUMNS)}, result, settlement_value))"
    )
    latest_by_source = summarize(
        outcomes.filter("result NOT IN ('', 'unknown')"),
        ["ticker"],
        **{
            source: f"{latest_outcome_sql} FILTER (WHERE source = '{source}')"
            for source in SOURCES
        },
    )

    def has_conflict_sql(field: str) -> str:
        values = ", ".join(f"{source}.{field}" for source in SOURCES)
        return f"(least({values}) <> greatest({values})) IS TRUE"

    return latest_by_source.selectExpr(
        "ticker",
        *(f"{source}.result AS {source}_result" for source in SOURCES),
        *(f"{source}.settlement_value AS {source}_value" for source in SOURCES),
        f"{has_conflict_sql('result')} AS result_conflict",
        f"{has_conflict_sql('settlement_value')} AS value_conflict",
    ).filter("result_conflict OR value_conflict")
