"""Decode API response pages containing a list of items or a single item. Supports batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from oddslake.functions import strict_json
from oddslake.session import spread
from oddslake.sources.records import declared_fields, decode


class Endpoint(NamedTuple):
    """An API endpoint's path pattern and response format."""

    pattern: str
    body_field: str
    record_type: str
    is_list: bool

    @property
    def matches(self) -> str:
        """SQL predicate that matches pages from this endpoint."""
        return rf"endpoint RLIKE r'^({self.pattern})\z'"


# The exchange's REST endpoints.
ENDPOINTS = (
    Endpoint("/series", "series", "series", True),
    Endpoint("/events", "events", "event", True),
    Endpoint("/events/[^/]+", "event", "event", False),
    Endpoint("/markets|/historical/markets", "markets", "market", True),
    Endpoint("/markets/trades|/historical/trades", "trades", "polled_trade", True),
    Endpoint("/markets/[^/]+/orderbook", "orderbook_fp", "polled_book", False),
)
CATALOG_TYPES = ("series", "event", "market")
ITEM_TYPES = (*CATALOG_TYPES, "polled_trade", "polled_book")


def filter_by_caller(pages_df: DataFrame, *callers: str) -> DataFrame:
    """Return the pages, or decoded items, requested by the given jobs."""
    return pages_df.filter(col("caller").isin(*callers))


def decode_pages(
    pages_df: DataFrame, record_types: Sequence[str] = ITEM_TYPES
) -> DataFrame:
    """Return one row per page, with `record_type`, `is_list`, `unreadable`, `next_cursor` and undecoded `items`.

    When a subset of record types is requested, pages from other endpoints are filtered out before parsing.
    """
    endpoints = [
        endpoint for endpoint in ENDPOINTS if endpoint.record_type in record_types
    ]
    if len(endpoints) < len(ENDPOINTS):
        pages_df = pages_df.filter(
            " OR ".join(endpoint.matches for endpoint in endpoints)
        )
    body_schema = strict_json.build_struct_type(
        ["cursor", *(endpoint.body_field for endpoint in endpoints)]
    )
    document_sql = strict_json.parse_document(
        strict_json.tag_strings("raw"), body_schema
    )
    endpoint_cases = " ".join(
        f"WHEN {e.matches} THEN struct('{e.record_type}' AS record_type, {e.is_list} AS is_list, "
        f"{strict_json.field('body', e.body_field)} AS content)"
        for e in endpoints
    )
    parsed_df = (
        spread(pages_df, "arrival_no")
        .selectExpr("*", f"{document_sql} AS doc")
        .selectExpr("*", f"{strict_json.extract_document_object('doc')} AS body")
        .selectExpr("*", f"inline(array(CASE {endpoint_cases} END))")
    )
    items_sql = f"CASE WHEN is_list THEN {strict_json.as_list('content')} WHEN content IS NOT NULL THEN array(content) END"
    return parsed_df.selectExpr(
        *pages_df.columns,
        "record_type",
        "is_list IS TRUE AS is_list",
        "body IS NULL AS unreadable",
        f"nullif({strict_json.as_string(strict_json.field('body', 'cursor'))}, '') AS next_cursor",
        f"coalesce({items_sql}, array()) AS items",
    )


def decode_items(
    pages_df: DataFrame, record_types: Sequence[str] = ITEM_TYPES
) -> DataFrame:
    """Return one row per item or malformed page, with a typed column for each field of the given record types.

    A rejected row has a `reason`, a `stage` (json for a page, item for an item) and its `raw` text. A polled order
    book does not identify its market, so its `ticker` comes from the request parameters.
    """
    items_df = decode_pages(pages_df, record_types).selectExpr(
        "* EXCEPT (raw, items, is_list, next_cursor)",
        "posexplode(IF(unreadable, array(raw), items)) AS (position, item)",
    )
    fields_sql = strict_json.as_object(
        "IF(unreadable, NULL, item)",
        strict_json.build_struct_type(declared_fields(record_types)),
    )
    decoded_df = decode(
        items_df.selectExpr("*", f"{fields_sql} AS fields"),
        record_types,
        "item",
        "item",
    ).selectExpr(
        "'page' AS source",
        "IF(unreadable, -1, position) AS item_no",
        "* EXCEPT (unreadable, position, item, fields, reason)",
        "CASE WHEN unreadable THEN 'json' WHEN reason IS NOT NULL THEN 'item' END AS stage",
        "IF(unreadable, 'page: must be an object', reason) AS reason",
        f"CASE WHEN unreadable THEN item WHEN reason IS NOT NULL THEN ltrim({strict_json.untag_strings('item')}) END AS raw",
    )
    if "polled_book" not in record_types:
        return decoded_df
    item_ticker_sql = "ticker" if "ticker" in decoded_df.columns else "NULL"
    return decoded_df.withColumn(
        "ticker",
        expr(f"IF(record_type = 'polled_book', params.ticker, {item_ticker_sql})"),
    )
