"""Discovery and upserts for the catalog of series, events and markets, and the watch list derived from it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_overlap, col, expr, lit

from oddslake.functions.ids import landed_record_id, market_id
from oddslake.functions.text import first_non_empty, null_if_empty_json
from oddslake.operators.keyed import (
    first_per_key,
    join_lookup,
    merge,
    union_by_name,
    summarize,
)
from oddslake.sources.records import filter_by_type, filter_valid
from oddslake.sources.tables import POSITION_COLUMNS

DEFAULT_TAGS = ("Esports", "Video games")

_SEEN_TS_COLUMNS = ("received_ts AS ingest_ts", "received_ts AS last_seen_ts")
_METADATA_COLUMN = f"{null_if_empty_json('additional_metadata')} AS additional_metadata"


@dataclass(frozen=True)
class Scope:
    """Filters that select which part of the exchange to track. All values are matched exactly.

    If `polled_books` is set, the collector also ingests the books fetched by the polling fallback.
    """

    tags: tuple[str, ...] = DEFAULT_TAGS
    event_statuses: tuple[str, ...] = ("open",)
    market_statuses: tuple[str, ...] = ("open", "active")
    polled_books: bool = False


def build_watch_list(
    markets: DataFrame, discoveries: DataFrame | None = None
) -> DataFrame:
    """Return the watched tickers with their `market_id`.

    A market added by discovery is watched only after the page that found it, whose arrival number is `watched_after`.
    """
    known_markets = markets.selectExpr("ticker", "id AS market_id")
    if discoveries is None:
        return known_markets.selectExpr("*", "CAST(NULL AS BIGINT) AS watched_after")
    return known_markets.join(
        get_new_markets(discoveries).selectExpr(
            "ticker", "arrival_no AS watched_after"
        ),
        "ticker",
        "left",
    )


def get_market_ids(markets: DataFrame, discovered: DataFrame) -> DataFrame:
    """Return the `ticker` and `id` of the stored markets and of those that discovery is about to add."""
    combined = union_by_name(
        [
            markets.select("ticker", "id"),
            filter_by_type(discovered, "market").select("ticker"),
        ]
    )
    return summarize(
        combined, ["ticker"], id=f"coalesce(max(id), {market_id('ticker')})"
    )


def with_market_id(decoded: DataFrame, watch: DataFrame) -> DataFrame:
    """Add `market_id` to decoded records. It is null unless the record is valid and its ticker was being watched."""
    joined = join_lookup(decoded, watch, "ticker", "left")
    is_valid_and_watched = (
        "reason IS NULL AND (arrival_no > watched_after) IS NOT FALSE"
    )
    return joined.selectExpr(
        *decoded.columns, f"IF({is_valid_and_watched}, market_id, NULL) AS market_id"
    )


def filter_watched(decoded: DataFrame, watch: DataFrame) -> DataFrame:
    """Return the valid records of watched markets, with their `market_id`."""
    joined = join_lookup(filter_valid(decoded), watch, "ticker")
    return joined.filter("(arrival_no > watched_after) IS NOT FALSE").drop(
        "watched_after"
    )


def with_ticker(df: DataFrame, markets: DataFrame) -> DataFrame:
    """Replace `market_id` with the market's ticker, dropping rows of unknown markets."""
    joined = df.join(markets.selectExpr("id AS market_id", "ticker"), "market_id")
    return joined.selectExpr(
        *("ticker" if column == "market_id" else column for column in df.columns)
    )


def filter_series_by_tags(
    items: DataFrame, tags: Sequence[str] = DEFAULT_TAGS
) -> DataFrame:
    """Return the valid series items that have any of the given tags."""
    return filter_valid(items, "series").filter(arrays_overlap("tags", lit(list(tags))))


def resolve_event_series(items: DataFrame) -> DataFrame:
    """Return the valid event items. An empty `series_ticker` falls back to the request parameter, or else to null."""
    series_expr = first_non_empty("series_ticker", "params.series_ticker")
    return filter_valid(items, "event").selectExpr(
        "* EXCEPT (series_ticker)", f"{series_expr} AS series_ticker"
    )


def resolve_market_series(
    market_items: DataFrame, events: DataFrame, event_items: DataFrame
) -> DataFrame:
    """Fill a market's missing series from its stored event, or else from the first `resolve_event_series` item."""
    parent_events = union_by_name(
        [
            events.selectExpr("ticker AS event_ticker", "series_ticker"),
            event_items.select("event_ticker", "series_ticker", *POSITION_COLUMNS),
        ]
    )
    first_per_event = first_per_key(
        parent_events.filter("series_ticker IS NOT NULL"), ["event_ticker"]
    )
    series_lookup = first_per_event.selectExpr(
        "event_ticker", "series_ticker AS _inherited"
    )
    return _inherit_series(
        join_lookup(market_items, series_lookup, "event_ticker", "left")
    )


def _inherit_series(items: DataFrame) -> DataFrame:
    series_expr = first_non_empty("series_ticker", "_inherited")
    return items.selectExpr(
        "* EXCEPT (series_ticker, _inherited)", f"{series_expr} AS series_ticker"
    )


def discover(
    items: DataFrame, prior_discoveries: DataFrame, scope: Scope = Scope()
) -> DataFrame:
    """Traverse from tagged series to their open events to those events' open markets, and return the items found.

    A child is discovered only if its parent was discovered on an earlier page, in this batch or in
    `prior_discoveries`. Each item gets a `kind`, its own `ticker` and a resolved `series_ticker`.
    """

    def find_children(
        candidates: DataFrame, parents: DataFrame, parent_kind: str
    ) -> DataFrame:
        columns = ("ticker", "series_ticker", *POSITION_COLUMNS)
        all_parents = parents.select(*columns).unionByName(
            prior_discoveries.filter(f"kind = '{parent_kind}'").select(*columns)
        )
        first_seen = first_per_key(all_parents, ["ticker"]).selectExpr(
            f"ticker AS {parent_kind}_ticker",
            "arrival_no AS _parent_no",
            "series_ticker AS _inherited",
        )
        children = join_lookup(candidates, first_seen, f"{parent_kind}_ticker").filter(
            "_parent_no < arrival_no"
        )
        return _inherit_series(children.drop("_parent_no"))

    series = filter_series_by_tags(items, scope.tags).withColumn(
        "series_ticker", col("ticker")
    )
    open_events = resolve_event_series(items).filter(
        col("status").isin(*scope.event_statuses)
    )
    events = find_children(open_events, series, "series").withColumn(
        "ticker", col("event_ticker")
    )
    open_markets = filter_valid(items, "market").filter(
        col("status").isin(*scope.market_statuses)
    )
    return union_by_name(
        [series, events, find_children(open_markets, events, "event")]
    ).selectExpr("*", "record_type AS kind")


def sightings(
    discovered: DataFrame, series: DataFrame, events: DataFrame, markets: DataFrame
) -> DataFrame:
    """Return one row per discovered kind and ticker: its `first` and `last` item, and whether it is new to the catalog."""
    position = f"struct({', '.join(POSITION_COLUMNS)})"
    summary = summarize(
        discovered,
        ["kind", "ticker"],
        sightings="count(*)",
        first=f"""min_by(struct(arrival_no, item_no, received_ts AS discovered_ts, event_ticker, series_ticker, title,
            close_time), {position})""",
        last=f"max_by(struct(series_ticker, received_ts), {position})",
    )
    stored_keys = union_by_name(
        table.selectExpr(f"'{kind}' AS kind", "ticker", "true AS is_stored")
        for kind, table in (("series", series), ("event", events), ("market", markets))
    ).distinct()
    return summary.join(stored_keys, ["kind", "ticker"], "left").selectExpr(
        *summary.columns, "is_stored IS NULL AS is_new"
    )


def get_new_markets(discoveries: DataFrame) -> DataFrame:
    """Return the discoveries that added a market to the watch list. Each market appears once, when first seen."""
    return discoveries.filter("kind = 'market' AND is_new")


def merge_series(current: DataFrame, items: DataFrame) -> DataFrame:
    """Return the rows to upsert into the series table for these items."""
    updates = items.selectExpr(
        "* EXCEPT (settlement_sources, additional_metadata)",
        f"{null_if_empty_json('settlement_sources')} AS settlement_sources",
        _METADATA_COLUMN,
        *_SEEN_TS_COLUMNS,
    )
    return merge(current, updates, ["ticker"], insert_only=["ingest_ts"])


def merge_events(current: DataFrame, items: DataFrame) -> DataFrame:
    """Return the rows to upsert into the event table for items that have a series. An event's series is immutable."""
    updates = items.filter("series_ticker IS NOT NULL").selectExpr(
        "event_ticker AS ticker",
        *("series_ticker", "title", "category", "status", "open_time", "close_time"),
        _METADATA_COLUMN,
        *_SEEN_TS_COLUMNS,
        *POSITION_COLUMNS,
    )
    return merge(
        current, updates, ["ticker"], insert_only=["series_ticker", "ingest_ts"]
    )


def merge_markets(
    current: DataFrame, items: DataFrame, id_owners: DataFrame | None = None
) -> DataFrame:
    """Return the rows to upsert into the market table for these items.

    A market's id and event are immutable, and it keeps its series if an item has none. Evaluating the result fails
    on an id collision between two tickers, so such rows are never published. If `current` holds only the items'
    tickers, pass the stored markets whose ids could collide with theirs as `id_owners`.
    """
    updates = items.selectExpr(
        "* EXCEPT (additional_metadata)",
        f"{market_id('ticker')} AS id",
        _METADATA_COLUMN,
        *_SEEN_TS_COLUMNS,
    )
    merged = merge(
        current,
        updates,
        ["ticker"],
        ["id", "event_ticker", "ingest_ts"],
        keep_if_null=["series_ticker"],
    )
    with_owner = merged.join(
        (current if id_owners is None else id_owners).selectExpr(
            "id", "ticker AS _owner"
        ),
        "id",
        "left",
    )
    has_collision = "_owner <> ticker OR count(*) OVER (PARTITION BY id) > 1"
    collision_error = "raise_error(concat('Market ', ticker, ' shares the id ', id, ' with another ticker'))"
    return with_owner.withColumn(
        "id", expr(f"IF({has_collision}, {collision_error}, id)")
    ).drop("_owner")


def extract_polled_markets(
    records: DataFrame, events: DataFrame, discoveries: DataFrame
) -> DataFrame:
    """Return the market items among watched records, filling a missing series from the event if known on arrival.

    An event added by discovery is known only after the page that found it, regardless of batch boundaries.
    """
    new_events = discoveries.filter("kind = 'event' AND is_new").select(
        "ticker", "series_ticker", "arrival_no"
    )
    series_lookup = summarize(
        union_by_name([events.select("ticker", "series_ticker"), new_events]),
        ["ticker AS event_ticker"],
        _inherited="max(series_ticker)",
        _known_after="max(arrival_no)",
    )
    joined = join_lookup(
        filter_by_type(records, "market"), series_lookup, "event_ticker", "left"
    )
    as_of_arrival = joined.withColumn(
        "_inherited", expr("IF(arrival_no <= _known_after, NULL, _inherited)")
    )
    return _inherit_series(as_of_arrival.drop("_known_after"))


def market_updates(records: DataFrame) -> DataFrame:
    """Return status, quotes and volumes for every watched market item, changed or not, timestamped at receipt."""
    return filter_by_type(records, "market").selectExpr(
        f"{landed_record_id()} AS id",
        "market_id",
        "received_ts AS event_ts",
        "received_ts AS ingest_ts",
        "status",
        "result",
        *(
            f"{price}_dollars AS {price}"
            for price in ("yes_bid", "yes_ask", "no_bid", "no_ask", "last_price")
        ),
        *(f"{size}_fp AS {size}" for size in ("volume", "volume_24h", "open_interest")),
        _METADATA_COLUMN,
        *POSITION_COLUMNS,
    )
