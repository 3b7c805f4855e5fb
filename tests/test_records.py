"""Test validation of raw JSON in the landing tables. All malformed payloads here are synthetic."""

from __future__ import annotations

import json
from datetime import UTC, datetime
from decimal import Decimal

from oddslake.functions import strict_json
from oddslake.sources.frames import TRADE, decode_frames, route_frames
from oddslake.sources.pages import decode_items
from oddslake.sources.records import to_quarantine_rows, filter_valid
from tests.support.made_up import delta, page, snapshot, trade, make_landing_tables
from tests.support.results import rows


def landed(make_table, *records):
    tables = make_landing_tables(
        *(record if isinstance(record, dict) else {"raw": record} for record in records)
    )
    table_name = "rest_pages" if tables["rest_pages"] else "feed_frames"
    return make_table(table_name, tables[table_name])


def test_frames_are_rejected_at_first_failing_validation_stage(make_table):
    message = json.loads(delta("0.5", "1")["raw"])["msg"]
    cases = [
        *(
            (raw, "json")
            for raw in (
                None,
                "",
                "pong",
                "null",
                '[{"type":"x"}]',
                '{"type":"x"',
                "{'type':'x'}",
            )
        ),
        *(
            ('{"type":"x"}' + suffix, "json")
            for suffix in (" x", ",{}", "]}", ',{"last":1}]}')
        ),
        ('{"type":"x","other":NaN}', "json"),
        ('{"type":"x","msg":{"market_ticker":[tru],"side":"yes"}}', "json"),
        *(
            (raw, "envelope")
            for raw in ("{}", '{"type":7}', '{"Type":"x"}', '{"type":"x","type":null}')
        ),
        *(
            (f'{{"type":"x","seq":{seq}}}', "envelope")
            for seq in ("1.0", "1e3", "true", '"-1"', '""', 2**63)
        ),
        *(
            (json.dumps({"type": "orderbook_delta", "msg": m}), "envelope")
            for m in (None, [], 7, "", json.dumps(message))
        ),
        ('{"type":"trade"}', "message"),
        *(
            (delta(price, "1"), "message")
            for price in (0.5, "", "abc", "1e-1", " 0.5", "NaN", "999999.99995")
        ),
        *(
            (snapshot(yes=levels), "message")
            for levels in (None, "[]", [["0.5"]], [["0.5", 1]], [["0.5", "1"], None])
        ),
        (trade("t", 0, is_block_trade=None), "message"),
        (trade("t", 0, is_block_trade="true"), "message"),
        (trade("t", 0, ts_ms=-1), "message"),
        (trade("t", 0, count_fp="10000000000"), "message"),
        (' {"type":7,"type":"x","seq":"007"}\n', None),
        (delta("0.5", "-3", ts_ms="17", note="null"), None),
        (trade(12345678901234567890123, 0, taker_side=None), None),
    ]
    decoded_df = decode_frames(landed(make_table, *(raw for raw, _ in cases))).orderBy(
        "arrival_no"
    )
    assert list(zip(cases, rows(decoded_df, "stage"))) == [
        (case, (case[1],)) for case in cases
    ]


def test_duplicate_json_key_uses_last_value_even_when_types_differ(make_table):
    frame = delta("0.5", "1")
    listing = page("discovery", "/series", {"ticker": "S"})
    frames_df = landed(
        make_table,
        *(
            f'{{"msg": {first}, {frame["raw"][1:]}'
            for first in ("7", "[1]", "null", "{}")
        ),
    )
    pages_df = landed(
        make_table, listing | {"raw": '{"series": {"a": 1}, ' + listing["raw"][1:]}
    )
    assert rows(decode_frames(frames_df), "reason", "ticker") == [(None, "M")] * 4
    assert rows(decode_items(pages_df), "reason", "ticker") == [(None, "S")]


def test_decoding_preserves_quotes_backslashes_and_whitespace(make_table):
    titles = [
        " padded ",
        'say "hi" ',
        "back\\",
        '\\" ',
        '" ',
        "",
        "\U0001f3ae\n",
        '{"a": 1}',
        "\\u0022",
    ]
    markets = [
        {
            "ticker": "M",
            "event_ticker": "E",
            "title": t,
            "additional_metadata": {t: [t, 1]},
        }
        for t in titles
    ]
    valid_df = filter_valid(
        decode_items(landed(make_table, page("metadata", "/markets", *markets)))
    ).orderBy("item_no")
    actual = [
        (title, json.loads(metadata))
        for title, metadata in rows(valid_df, "title", "additional_metadata")
    ]
    assert actual == [(title, {title: [title, 1]}) for title in titles]


def test_decimals_and_timestamps_are_parsed_with_expected_precision(make_table):
    markets = [
        {
            "yes_bid_dollars": "0.6500",
            "volume_fp": "12345.67",
            "close_time": "2025-01-01T10:00:00.000001Z",
        },
        {
            "yes_bid_dollars": "0.65005",
            "volume_fp": "-0.005",
            "close_time": "2025-01-01T10:30+05:30",
        },
        {"yes_bid_dollars": "", "volume_fp": None},
    ]
    listing = page(
        "metadata",
        "/markets",
        *({"ticker": "M", "event_ticker": "E"} | market for market in markets),
    )
    valid_df = filter_valid(decode_items(landed(make_table, listing))).orderBy(
        "item_no"
    )
    assert rows(valid_df, "yes_bid_dollars", "volume_fp", "close_time") == [
        (Decimal("0.65"), Decimal("12345.67"), datetime(2025, 1, 1, 10, 0, 0, 1, UTC)),
        (Decimal("0.6501"), Decimal("-0.01"), datetime(2025, 1, 1, 5, tzinfo=UTC)),
        (None, None, None),
    ]


def test_invalid_items_are_quarantined_with_raw_text_without_affecting_valid_items(
    make_table,
):
    listing = page(
        "discovery",
        "/series",
        {"ticker": "A"},
        {"ticker": "B", "tags": None},
        42,
        {"ticker": "C"},
    )
    decoded = decode_items(
        landed(
            make_table,
            listing,
            listing | {"raw": "<html>"},
            listing | {"raw": '{"series": 1}'},
        )
    )
    assert sorted(rows(filter_valid(decoded), "item_no", "ticker", "tags")) == [
        (0, "A", ()),
        (3, "C", ()),
    ]
    assert sorted(
        rows(to_quarantine_rows(decoded), "arrival_no", "item_no", "stage", "raw")
    ) == [
        (1, 1, "item", '{"ticker":"B","tags":null}'),
        (1, 2, "item", "42"),
        (2, -1, "json", "<html>"),
    ]


def test_type_filter_retains_all_matching_frames(make_table):
    ambiguous_json = trade("a", 0, note="orderbook_delta")["raw"]
    escaped_json = ambiguous_json.replace('"trade', '"tr\\u0061de')
    frames_df = landed(make_table, ambiguous_json, escaped_json, delta("0.5", "1"))
    assert sorted(
        rows(filter_valid(decode_frames(frames_df, [TRADE]), TRADE), "arrival_no")
    ) == [(1,), (2,)]


def test_routing_depends_only_on_envelope(make_table):
    frames = landed(
        make_table,
        delta("abc", "1"),
        '{"type":"trade"}',
        '{"type":"TRADE"}',
        '{"type":"trade","sid":"x"}',
    )
    assert rows(route_frames(frames).orderBy("arrival_no"), "route") == [
        ("book",),
        ("trade",),
        ("ignored",),
        ("dropped",),
    ]


def test_frame_with_only_declared_fields_is_not_reparsed_for_field_names(
    make_table, monkeypatch
):
    monkeypatch.setattr(
        strict_json, "field_names", lambda text: "array(' parsed again')"
    )
    frames_without_nulls = (
        delta("0.5", "1", seq=1),
        trade("t", 0, seq=2),
        snapshot([["0.5", "1"]], seq=3),
    )
    decoded_df = decode_frames(landed(make_table, *frames_without_nulls))
    assert (
        rows(decoded_df, "reason", "envelope_unlisted", "unlisted")
        == [(None, (), ())] * 3
    )
