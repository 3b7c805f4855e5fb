"""Plain Python validation of raw records, implemented independently of the library to cross-check it."""

from __future__ import annotations

import json
import re
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
LIST_ENDPOINTS = {
    "/series": "series",
    "/events": "event",
    "/markets": "market",
    "/historical/markets": "market",
    "/markets/trades": "polled_trade",
    "/historical/trades": "polled_trade",
}
MESSAGE_TYPES = (
    "orderbook_snapshot",
    "orderbook_delta",
    "trade",
    "market_lifecycle_v2",
)

# Each field is name[!*][:type]. "!" is required, and "*" may be missing but not null.
_TRADE_FIELDS = "yes_price_dollars!:px no_price_dollars!:px count_fp!:count taker_side taker_outcome_side taker_book_side"
FIELDS = {
    "envelope": "type! sid:int seq:int msg*:object",
    "orderbook_snapshot": "market_ticker! market_id yes_dollars_fp*:levels no_dollars_fp*:levels",
    "orderbook_delta": "market_ticker! market_id price_dollars!:px delta_fp!:qty side! ts_ms:ms",
    "trade": f"trade_id!:id market_ticker! {_TRADE_FIELDS} ts_ms!:ms is_block_trade*:boolean",
    "market_lifecycle_v2": "event_type! market_ticker! open_ts:sec close_ts:sec determination_ts:sec settled_ts:sec "
    "result settlement_value:px is_deactivated:boolean price_level_structure additional_metadata:object",
    "series": "ticker! title category tags*:strings frequency settlement_sources:objects additional_metadata:object",
    "event": "event_ticker! series_ticker! title category status open_time:time close_time:time "
    "additional_metadata:object markets:list",
    "market": "ticker! event_ticker! series_ticker market_type title subtitle yes_sub_title no_sub_title "
    "open_time:time close_time:time status result rules_primary rules_secondary price_level_structure "
    "additional_metadata:object yes_bid_dollars:px yes_ask_dollars:px no_bid_dollars:px no_ask_dollars:px "
    "last_price_dollars:px volume_fp:qty volume_24h_fp:qty open_interest_fp:qty",
    "polled_trade": f"trade_id! ticker! {_TRADE_FIELDS} is_block_trade*:boolean ts_ms:ms created_time:time",
    "polled_book": "yes_dollars*:levels no_dollars*:levels",
}
FIELD_SPECS = {
    name: re.findall(r"(\w+)([!*]?)(?::(\w+))?", spec) for name, spec in FIELDS.items()
}


def _require(condition, value):
    if not condition:
        raise ValueError(value)
    return value


def _type_parser(expected_type):
    return lambda value: _require(type(value) is expected_type, value)


def _parse_integer(value):
    number = (
        int(value)
        if type(value) is str and re.fullmatch("[0-9]+", value)
        else _type_parser(int)(value)
    )
    return _require(-(2**63) <= number < 2**63, number)


def _epoch_parser(unit):
    return (
        lambda value: EPOCH
        + _require(_parse_integer(value) >= 0, _parse_integer(value)) * unit
    )


def _decimal_parser(precision, scale):
    def parse(value):
        _require(
            re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", _type_parser(str)(value)),
            value,
        )
        number = (
            Decimal(value).quantize(
                Decimal(10) ** -scale, ROUND_HALF_UP, Context(prec=200)
            )
            + 0
        )
        return _require(abs(number) < 10 ** (precision - scale), number)

    return parse


def _parse_timestamp(value):
    timestamp = datetime.fromisoformat(_type_parser(str)(value))
    return _require(timestamp.tzinfo, timestamp).astimezone(UTC)


def _parse_levels(value):
    return [
        (PARSERS["px"](price), PARSERS["qty"](qty))
        for price, qty in map(_type_parser(list), _type_parser(list)(value))
    ]


PARSERS = {
    "": _type_parser(str),
    "id": lambda value: str(value) if type(value) is int else _type_parser(str)(value),
    "int": _parse_integer,
    "ms": _epoch_parser(timedelta(milliseconds=1)),
    "sec": _epoch_parser(timedelta(seconds=1)),
    "px": _decimal_parser(10, 4),
    "qty": _decimal_parser(16, 2),
    "count": _decimal_parser(12, 2),
    "time": _parse_timestamp,
    "levels": _parse_levels,
    "boolean": _type_parser(bool),
    "object": _type_parser(dict),
    "list": _type_parser(list),
    "strings": lambda value: list(map(_type_parser(str), _type_parser(list)(value))),
    "objects": lambda value: list(map(_type_parser(dict), _type_parser(list)(value))),
}
_DEFAULTS = {"object": {}, "levels": [], "strings": [], "boolean": False}


def validate(record_type, payload):
    """Return the payload's typed fields, or None if it fails schema validation."""
    if type(payload) is not dict:
        return None
    parsed = {}
    for name, modifier, field_type in FIELD_SPECS[record_type]:
        value = payload.get(name, _DEFAULTS[field_type] if modifier == "*" else None)
        if value is None or (value == "" and field_type in ("px", "qty", "count")):
            if modifier:
                return None
            parsed[name] = None
            continue
        try:
            parsed[name] = PARSERS[field_type](value)
        except (ValueError, OverflowError):
            return None
    return (
        None
        if record_type == "polled_trade"
        and not (parsed["ts_ms"] or parsed["created_time"])
        else parsed
    )


def parse_object(raw):
    """Parse a JSON string, returning None if it is malformed or not an object."""
    try:
        value = json.loads(raw, parse_constant=lambda name: _require(False, name))
    except (TypeError, ValueError):
        return None
    return value if type(value) is dict else None


@dataclass
class Record:
    """A message or item with its source frame or page. Key lookup tries the parsed fields, then the source row."""

    landed: dict
    item_no: int
    type: str | None
    sent: object
    fields: dict | None = field(init=False)

    def __post_init__(self):
        self.fields = (
            validate(self.type, self.sent) if self.type in FIELD_SPECS else None
        )

    def __getitem__(self, name):
        return (
            self.fields[name]
            if self.fields and name in self.fields
            else self.landed.get(name)
        )

    @property
    def position(self):
        return self.landed["arrival_no"], self.item_no

    @property
    def ticker(self):
        if self.type == "polled_book":
            return self.param("ticker")
        if self.type in MESSAGE_TYPES:
            return self["market_ticker"]
        return self["event_ticker" if self.type == "event" else "ticker"]

    def param(self, name):
        return (self.landed["params"] or {}).get(name)


def page_items(page):
    """Return a REST page's items as records, including invalid ones."""
    body = parse_object(page["raw"]) or {}
    endpoint = page["endpoint"]
    if endpoint in LIST_ENDPOINTS:
        items = body.get(endpoint.rsplit("/")[-1])
        return [
            Record(page, item_no, LIST_ENDPOINTS[endpoint], item)
            for item_no, item in enumerate(items if type(items) is list else [])
        ]
    for pattern, body_key, record_type in (
        ("/events/[^/]+", "event", "event"),
        ("/markets/[^/]+/orderbook", "orderbook_fp", "polled_book"),
    ):
        if re.fullmatch(pattern, endpoint) and body.get(body_key) is not None:
            return [Record(page, 0, record_type, body[body_key])]
    return []
