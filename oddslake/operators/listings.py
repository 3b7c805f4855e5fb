"""Flatten paginated listings and audit their cursor chains for missing pages."""

from __future__ import annotations

from pyspark.sql import DataFrame

from oddslake.functions.strict_json import (
    as_object,
    as_string,
    field,
    build_struct_type,
)
from oddslake.operators.keyed import first_per_key, union_by_name, summarize
from oddslake.operators.timeline import Timeline, total
from oddslake.sources.scratch import stage

_KEY_FIELDS = {
    "series": "ticker",
    "event": "event_ticker",
    "market": "ticker",
    "polled_trade": "trade_id",
}


def extract_list_pages(pages: DataFrame) -> DataFrame:
    """Filter decoded pages to list pages, replacing each item with its key.

    A listing ends at a page that is unreadable, empty or has no cursor; `next_cursor` is null for that page.
    """
    key_cases = " ".join(
        f"WHEN '{record_type}' THEN {field(as_object('item', build_struct_type([key_field])), key_field)}"
        for record_type, key_field in _KEY_FIELDS.items()
    )
    return pages.filter("is_list").selectExpr(
        "request_id",
        "page_no",
        "arrival_no",
        "endpoint",
        "unreadable",
        "params.cursor AS cursor",
        "IF(array_size(items) > 0, next_cursor, NULL) AS next_cursor",
        f"transform(transform(items, item -> CASE record_type {key_cases} END), key -> {as_string('key')}) AS item_keys",
    )


def flatten(pages: DataFrame) -> DataFrame:
    """Explode `extract_list_pages` output into items numbered per listing, through its first terminal page."""
    unique_pages = first_per_key(
        pages.drop("cursor", "unreadable"), ["request_id", "page_no"], ["arrival_no"]
    )
    with_offsets = Timeline(pages, ["request_id"], ["page_no"]).forward(
        unique_pages,
        items_before=total("array_size(item_keys)", exclusive=True),
        ends_before=total("IF(next_cursor IS NULL, 1, NULL)", exclusive=True),
    )
    items = with_offsets.filter("ends_before IS NULL").selectExpr(
        "*", "posexplode(item_keys) AS (item_no, item_key)"
    )
    return items.selectExpr(
        "request_id",
        "coalesce(items_before, 0) + item_no AS result_no",
        "page_no",
        "endpoint",
        "item_key",
    )


def audit_cursor_chains(pages: DataFrame) -> DataFrame:
    """Traverse each listing's cursor chain from the page requested without a cursor, and report how it ends.

    `ending` is one of `complete`, `broken` (a cursor has no matching page), `unreadable`, `loop` or `no_start`.
    """
    cursor_pages = stage(
        summarize(
            pages,
            ["request_id", "cursor"],
            page="min(struct(arrival_no, unreadable, next_cursor, array_size(item_keys) AS items))",
            landed="count(*)",
        ).selectExpr("request_id", "cursor", "landed", "page.*")
    )
    successors = cursor_pages.selectExpr(
        "request_id", "cursor AS next_cursor", "arrival_no AS next_no"
    )
    linked_pages = cursor_pages.join(successors, ["request_id", "next_cursor"], "left")
    reachable = _find_reachable_nodes(
        linked_pages.selectExpr(
            "arrival_no AS node", "next_no AS jump", "cursor IS NULL AS reached"
        )
    )
    flagged_pages = linked_pages.join(
        reachable.selectExpr("node AS arrival_no", "true AS _reached"),
        "arrival_no",
        "left",
    )
    return summarize(
        flagged_pages.selectExpr("*", "_reached IS TRUE OR cursor IS NULL AS reached"),
        ["request_id"],
        ending="""CASE
            WHEN NOT bool_or(reached) THEN 'no_start'
            WHEN bool_or(reached AND unreadable) THEN 'unreadable'
            WHEN bool_or(reached AND next_cursor IS NULL) THEN 'complete'
            WHEN bool_or(reached AND next_no IS NULL) THEN 'broken'
            ELSE 'loop' END""",
        pages_landed="sum(landed)",
        pages_reached="count_if(reached)",
        items_reached="sum(IF(reached, items, 0))",
    )


def _find_reachable_nodes(nodes: DataFrame) -> DataFrame:
    """Return the nodes reachable through `jump` pointers from those marked `reached`.

    Uses pointer jumping: each iteration doubles the jump length, so a chain of n pages takes about log2(n) iterations
    and is never collected into one task. Fully traversed chains keep their rows but cannot cause extra iterations.
    """
    nodes = nodes.filter("jump IS NOT NULL")
    while True:
        next_hops = nodes.selectExpr("node AS jump", "jump AS next_jump")
        doubled_jumps = (
            nodes.filter("jump IS NOT NULL")
            .join(next_hops, "jump")
            .selectExpr("node", "next_jump AS jump")
        )
        visited = nodes.filter("reached").selectExpr(
            "inline(array(struct(node, true AS old), struct(jump AS node, false AS old)))"
        )
        merged = summarize(
            union_by_name([doubled_jumps, visited.filter("node IS NOT NULL")]),
            ["node"],
            jump="max(jump)",
            reached="count(old) > 0",
            is_new="bool_or(old) IS FALSE",
        )
        nodes = stage(merged)
        if not nodes.selectExpr(
            "bool_or(is_new) AND bool_or(reached AND jump IS NOT NULL)"
        ).first()[0]:
            return nodes.filter("reached").select("node")
