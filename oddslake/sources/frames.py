"""Decode feed frames, each a JSON envelope around one message. Supports batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from oddslake.functions import strict_json
from oddslake.functions.text import quote_literals
from oddslake.session import spread
from oddslake.sources.records import declared_fields, decode

SNAPSHOT = "orderbook_snapshot"
DELTA = "orderbook_delta"
TRADE = "trade"
LIFECYCLE = "market_lifecycle_v2"

# Maps each message type to its channel, ordered from most to least frequent.
ROUTES = {DELTA: "book", TRADE: "trade", SNAPSHOT: "book", LIFECYCLE: "lifecycle"}
BOOK_TYPES = (DELTA, SNAPSHOT)
MESSAGE_TYPES = tuple(ROUTES)

_TAGGED_FRAME_TEXT = strict_json.tag_strings("raw")
_MESSAGE_TEXT = strict_json.field(
    strict_json.parse_object(
        _TAGGED_FRAME_TEXT, strict_json.build_struct_type(["msg"])
    ),
    "msg",
)


def decode_envelopes(
    frames_df: DataFrame, message_fields: Iterable[str] = ("market_ticker",)
) -> DataFrame:
    """Return one row per frame with `frame_type`, `sid`, `seq` and a `msg` struct of the untyped `message_fields`.

    All four are null for a rejected frame, which has a `reason` and a `stage` (json or envelope) instead.
    `most_msg_fields` is an upper bound on the message's total field count.
    """
    envelope_fields = declared_fields(["envelope"])
    message_fields = list(message_fields)
    envelope_schema = strict_json.build_struct_type(
        envelope_fields, {"msg": strict_json.build_struct_type(message_fields)}
    )
    documents_df = spread(frames_df, "arrival_no").selectExpr(
        "*", f"{strict_json.parse_document(_TAGGED_FRAME_TEXT, envelope_schema)} AS doc"
    )
    last_msg_is_object = f"{strict_json.is_object_document(_TAGGED_FRAME_TEXT)} AND {strict_json.is_object(_MESSAGE_TEXT)}"
    parsed_df = documents_df.selectExpr(
        *frames_df.columns,
        "'envelope' AS record_type",
        f"{strict_json.extract_document_object('doc', last_msg_is_object)} AS fields",
        f"{strict_json.most_fields('raw')} AS most_fields",
    )
    msg_field_count_sql = strict_json.count_non_null_fields(
        strict_json.field("fields", "msg"), message_fields
    )
    return decode(
        parsed_df,
        ["envelope"],
        _TAGGED_FRAME_TEXT,
        "raw",
        f"most_fields - {msg_field_count_sql}",
    ).selectExpr(
        *frames_df.columns,
        *(
            f"IF(reason IS NULL, {column}, NULL) AS {column}"
            for column in ("frame_type", "sid", "seq", "unlisted")
        ),
        f"IF(reason IS NULL, {strict_json.field('fields', 'msg')}, NULL) AS msg",
        f"most_fields - {strict_json.count_non_null_fields('fields', envelope_fields)} AS most_msg_fields",
        f"IF(reason IS NULL, NULL, IF({strict_json.is_object_document(_TAGGED_FRAME_TEXT)}, 'envelope', 'json')) AS stage",
        "IF(fields IS NULL, 'the frame and its msg must be JSON objects', reason) AS reason",
    )


def route_frames(frames_df: DataFrame) -> DataFrame:
    """Add the envelope columns and `route`: the frame's channel, `ignored` for other types, or `dropped` if invalid."""
    route_cases = " ".join(
        f"WHEN frame_type = '{frame_type}' THEN '{route}'"
        for frame_type, route in ROUTES.items()
    )
    route_sql = f"CASE WHEN reason IS NOT NULL THEN 'dropped' {route_cases} ELSE 'ignored' END AS route"
    return decode_envelopes(frames_df).selectExpr(
        *frames_df.columns, "frame_type", "sid", "seq", "reason", route_sql
    )


def decode_frames(
    frames_df: DataFrame, message_types: Sequence[str] = MESSAGE_TYPES
) -> DataFrame:
    """Return one row per frame, with a typed column for each field of the given message types.

    `record_type` is the message type, or null if that type was not requested. A rejected frame has a `reason`, a
    `stage` (json, envelope or message) and its `raw` text. When a subset of types is requested, frames that clearly
    belong to the other types are filtered out before parsing.
    """
    if set(message_types) != set(MESSAGE_TYPES):
        frames_df = frames_df.filter(_type_prefilter_sql(message_types))
    raw_df = frames_df.select("arrival_no", "received_ts", "run_id", "raw")
    messages_df = decode_envelopes(raw_df, declared_fields(message_types)).selectExpr(
        "* EXCEPT (frame_type, msg, unlisted, stage, reason)",
        f"IF(frame_type IN ({quote_literals(message_types)}), frame_type, NULL) AS record_type",
        "msg AS fields",
        "unlisted AS envelope_unlisted",
        "stage AS envelope_stage",
        "reason AS envelope_reason",
    )
    return decode(
        messages_df, message_types, _MESSAGE_TEXT, "raw", "most_msg_fields"
    ).selectExpr(
        "'frame' AS source",
        "-1 AS item_no",
        "* EXCEPT (raw, fields, most_msg_fields, reason, envelope_stage, envelope_reason)",
        "coalesce(envelope_stage, IF(reason IS NULL, NULL, 'message')) AS stage",
        "coalesce(envelope_reason, reason) AS reason",
        "IF(coalesce(envelope_reason, reason) IS NULL, NULL, raw) AS raw",
    )


def _type_prefilter_sql(message_types: Sequence[str]) -> str:
    """Build a substring predicate that skips most frames of other types before parsing, with no false negatives.

    A frame of a requested type contains either the literal type name or a Unicode escape. Frames with no known
    type name also pass, so every job sees the malformed ones.
    """
    contains_requested = " OR ".join(
        f"contains(raw, '{name}')" for name in message_types
    )
    contains_other = " OR ".join(
        f"contains(raw, '{name}')"
        for name in MESSAGE_TYPES
        if name not in message_types
    )
    return f"{contains_requested} OR ({contains_other}) IS NOT TRUE OR contains(raw, concat(chr(92), 'u'))"
